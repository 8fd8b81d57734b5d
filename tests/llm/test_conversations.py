"""Conversation repair against a search through all edits, on turns made up for the test."""

import hashlib
import heapq
import random
import re

from collospark.llm.conversations import repair_reports, repair_turns

SOUND = re.compile("(s?(ua)+)?")


def cheapest_by_search(turns):
    """(cost, audit, repaired lines) by trying edits in order of cost, then letters."""
    faults, seen = [], set()
    for role, text in turns:
        last = re.sub("[ \t-\r]+$", "", text)
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap = [(0, "", 0, "", ())]
    while True:
        cost, audit, i, said, lines = heapq.heappop(heap)
        if i == len(turns) and SOUND.fullmatch(said):
            return cost, audit, lines, faults
        if cost > 3 * len(turns):
            continue
        stays = [("user", "u"), ("assistant", "a")]
        for role, letter in stays:
            heapq.heappush(heap, (cost + 2, audit + "I", i, said + letter, lines + (f"{role}:",)))
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, said, lines))
            if faults[i] in ("", "truncated"):
                extra = int(faults[i] == "truncated")
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, said + role[:1], lines + (f"{role}:{text}",)))
                for new, letter in stays:
                    heapq.heappush(heap, (cost + 2 + extra, audit + "R", i + 1, said + letter, lines + (f"{new}:{text}",)))


def reports(spark, rows):
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, cost string, fault string")
    return {r["conversation"]: r for r in repair_reports(repair_turns(frame)).collect()}


def test_repairs_are_the_cheapest_and_alphabetically_first(spark):
    rng = random.Random(5)
    talks = {c: [(rng.choice(["user", "user", "assistant", "assistant", "system", "tool"]), rng.choice(["Yes.", "No", " ", "Why?", "Go on!"]))
                 for _ in range(rng.randint(1, 4))] for c in range(150)}
    got = reports(spark, [(c, i, *turn, "x", "y") for c, talk in talks.items() for i, turn in enumerate(talk)])
    for c, talk in talks.items():
        cost, audit, lines, faults = cheapest_by_search(talk)
        assert (got[c]["cost"], got[c]["audit"]) == (cost, audit), talk
        assert got[c]["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [got[c][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]


def test_long_conversations_cross_batches(spark):
    """Turns beyond a batch's rows: user and assistant alternate but for one missing answer."""
    n, size = 3001, spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    try:
        rows = [(7, i, ("user", "assistant")[i % 2], f"Line {i}.", None, None) for i in range(n) if i != 1999]
        got = reports(spark, rows)[7]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert (got["gaps"], got["illegal"], got["cost"]) == (1, 1, 4)
    assert got["audit"] == "K" * 1999 + "I" + "K" * 1001 + "I"


def test_odd_turns(spark):
    assert reports(spark, []) == {}
    big = 2 ** 60 + 1
    got = reports(spark, [(None, None, None, None, None, None), (big, None, "user", "Hi.", None, None), (big, 4, "assistant", "Yes. " * 50_000, None, None),
                          (big, 4, "assistant", "Yes. " * 50_000, None, None)])
    assert got[None]["audit"] == "D" and got[None]["blank"] == 1
    assert got[big]["audit"] == "KKD" and got[big]["gaps"] == 0 and got[big]["duplicate"] == 1
