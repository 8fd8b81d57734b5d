"""The training-text operators on small made-up rows, odd ones included, against brute-force results."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from collospark.llm.backoff import score_documents
from collospark.llm.bagminhash import bag_signatures
from collospark.llm.containment import find_contained
from collospark.llm.decontaminate import drop_contaminated
from collospark.llm.licenses import scan_licenses
from collospark.llm.near_duplicates import near_duplicate_groups, overlaps, weighted_jaccard
from collospark.llm.packing import SEQUENCE_OVERHEAD, best_fit, cheapest_opening, pack_documents, pack_group
from collospark.llm.quality_rules import judge_quality
from collospark.llm.repeated_spans import remove_repeated_spans
from collospark.llm.sharding import assign_shards
from collospark.llm.toxicity import fit_toxicity, score_toxicity
from collospark.llm.url_rules import SITE_RULES, judge_urls

SCHEMA = "doc_id bigint, text string, doc string, score string"


def prose(seed, n):
    """Made-up words; no two seeds share a run of them."""
    rng = random.Random(seed)
    made = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 8))) for _ in range(n)]
    return " ".join(w + ("." if i % 8 == 7 else "") for i, w in enumerate(made))


def frame(spark, texts):
    """Documents with columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, "kept", "kept") for i, t in texts], SCHEMA)


ODD = [(None, "no id"), (901, None), (902, ""), (903, " \n\t"), (904, "one"), (904, "one")]


def operators(spark):
    known = spark.createDataFrame([(1, prose(1, 30)), (2, None), (3, "too short")], "item_id bigint, text string")
    return {
        "contained": lambda d: find_contained(d, known), "leaks": lambda d: drop_contaminated(d, known), "licenses": scan_licenses,
        "groups": near_duplicate_groups, "spans": remove_repeated_spans, "packing": pack_documents,
        "shards": assign_shards, "quality": judge_quality, "backoff": score_documents,
    }


@pytest.mark.parametrize("name", ["contained", "leaks", "licenses", "groups", "spans", "packing", "shards", "quality", "backoff"])
def test_empty_tables_and_odd_rows(spark, name):
    apply = operators(spark)[name]
    assert apply(frame(spark, [])).collect() == []
    rows = apply(frame(spark, ODD)).collect()
    if name in ("leaks", "spans", "shards", "quality"):
        assert len(rows) == len(ODD)


def test_known_texts_are_found_inside_long_documents(spark):
    items = {i: prose(i, n) for i, n in ((1, 6), (2, 12), (3, 40), (4, 200))}
    docs = [(i, f"{prose(100 + i, 3000)} {items[i]} {prose(200 + i, 500)}") for i in items] + [(9, prose(9, 4000))]
    known = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in find_contained(frame(spark, docs), known).collect()}
    assert found == {(i, i): 1.0 for i in items}


def test_license_notice(spark):
    found = scan_licenses(frame(spark, [(1, prose(1, 60) + "\nReleased under the MIT License.\n" + prose(2, 60)), (2, prose(3, 60))])).collect()
    assert [(r.doc_id, r.license) for r in found] == [(1, "MIT")]


def test_gnu_licenses_are_told_apart(spark):
    """Notices in their usual wordings, between made-up prose."""
    names = {"GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.0": ("Library General", "2"), "LGPL-2.1": ("Lesser General", "2.1"),
             "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3"), "GPL": ("General", None), "LGPL": ("Lesser General", None), "AGPL": ("Affero General", None)}
    texts = []
    for license, (name, version) in names.items():
        header = f"you can redistribute it and/or modify it under the terms of the GNU {name} Public License"
        texts.append((license, f"This work is licensed under the GNU {name} Public License" + (f", version {version}." if version else ".")))
        texts.append((license, f"{header} as published by the Free Software Foundation" + (f"; either version {version} of the License, or (at your option) any later version." if version else ".")))
        if version:
            texts.append((license, f"{header} version {version} as published by the Free Software Foundation."))
    docs = [(i, f"{prose(300 + i, 40)}\n{t}\n{prose(400 + i, 40)}") for i, (_, t) in enumerate(texts)]
    found = {(r.doc_id, r.license) for r in scan_licenses(frame(spark, docs)).collect()}
    assert found == {(i, license) for i, (license, _) in enumerate(texts)}


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 6, 80), rng.integers(0, 6, 80)
    owner, element, weight = [], [], []
    for trial in range(200):
        for side, bag in enumerate((a, b)):
            at = np.flatnonzero(bag)
            owner += [2 * trial + side] * len(at)
            element += [int(x) * 1_000_003 + trial * 7_919_777 for x in at]
            weight += bag[at].tolist()
    s = bag_signatures(np.array(owner), np.array(element, dtype=np.uint64), np.array(weight), 400, 64)
    assert abs((s[::2] == s[1::2]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.02


def test_near_copies_form_groups(spark):
    base = prose(5, 300).split()
    edited = base[:150] + ["changed"] + base[151:]
    half = base[:150] + prose(6, 150).split()
    docs = [(3, " ".join(base)), (1, " ".join(edited)), (7, " ".join(base)), (8, " ".join(half)), (9, prose(7, 300)), (10, "same words"), (11, "same words")]
    got = {r.doc_id: r.group_id for r in near_duplicate_groups(frame(spark, docs)).collect()}
    assert got == {1: 1, 3: 1, 7: 1, 8: 8, 9: 9, 10: 10, 11: 10}
    assert weighted_jaccard(np.array([1, 1, 2]), np.array([1, 2, 3])) == 0.5


def test_block_overlaps_equal_pairwise_ones():
    rng = np.random.default_rng(4)
    bags = [np.sort(rng.integers(0, 40, rng.integers(1, 60))) for _ in range(30)]
    shared = overlaps(bags[:12], bags[12:])
    for i, a in enumerate(bags[:12]):
        for j, b in enumerate(bags[12:]):
            assert shared[i, j] / (len(a) + len(b) - shared[i, j]) == pytest.approx(weighted_jaccard(a, b))


def test_groups_of_many_borderline_copies_equal_brute_force(spark):
    """Edited copies of one text, mostly just below the threshold to each other."""
    rng = random.Random(8)
    base = prose(21, 200).split()
    docs = {}
    for i in range(150):
        copy = list(base)
        for at in rng.sample(range(200), 2 + i % 3):
            copy[at] = f"edit{i}x{at}"
        docs[i] = " ".join(copy)
    bags = [Counter(zip(*[re.sub("[.]", "", t).split()[k:] for k in range(5)])) for t in docs.values()]
    group = list(range(150))
    for i in range(150):
        for j in range(i):
            if group[i] != group[j] and (bags[i] & bags[j]).total() >= 0.8 * (bags[i] | bags[j]).total():
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < 150
    assert {r.doc_id: r.group_id for r in near_duplicate_groups(frame(spark, docs.items())).collect()} == dict(enumerate(group))


def test_later_copies_of_a_passage_are_cut(spark):
    passage = prose(11, 64) + "\n"
    docs = [(1, prose(12, 40) + "\n" + passage + prose(13, 40)), (2, prose(14, 40) + "\n" + passage + prose(15, 40)), (3, prose(16, 80))]
    got = {r.doc_id: r.text for r in remove_repeated_spans(frame(spark, docs)).collect()}
    assert got == {1: docs[0][1], 2: docs[1][1].replace(passage, ""), 3: docs[2][1]}


def test_passages_are_cut_wherever_they_begin(spark):
    """Two long sentences inside other sentences, lines of one word, and a text without any sentence."""
    long = f"{prose(31, 30).replace('.', '')}. {prose(32, 30).replace('.', '')}"
    lines = "\n".join(prose(33, 60).replace(".", "").split())
    flat = prose(34, 50).replace(".", "")
    docs = [(1, f"before {long} after"), (2, f"other words {long} go on"), (3, lines), (4, lines), (5, flat), (6, f"{flat} new"),
            (7, flat.rsplit(" ", 1)[0] + " changed")]
    got = {r.doc_id: (r.text, r.removed_sentences) for r in remove_repeated_spans(frame(spark, docs)).collect()}
    assert got == {i: (t, 0) for i, t in docs} | {2: ("other words go on", 2), 4: ("", 60), 6: ("new", 1)}


def test_packing_keeps_every_word_once_within_capacity(spark):
    docs = [(i, "w " * n) for i, n in enumerate([1, 5, 9, 33, 16, 15, 8, 7, 3, 40])]
    rows = pack_documents(frame(spark, docs), (8, 16)).collect()
    total = Counter()
    for r in rows:
        total[r.doc_id] += r.length
        assert r.offset + r.length <= r.capacity
    assert total == {i: len(t.split()) for i, t in docs}
    assert best_fit([8, 5, 3], (8, 16), 8) == ([0, 1, 1], [8, 8])


def test_shards_are_even_and_numbered(spark):
    rows = assign_shards(frame(spark, [(i, prose(i % 150, 20 + i % 60)) for i in range(300)]), 4).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
    assert max(sizes.values()) < 1.05 * min(sizes.values())
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_quality_counts(spark):
    text = "a b c a b c\nx # y\nx # y\n\n" + prose(1, 50)
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    row = judge_quality(frame(spark, [(1, text)])).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
        len(words), sum(map(len, words)), 2, 1, len(repeated))


def test_longest_url_rule_decides(spark):
    rules = spark.createDataFrame(SITE_RULES, "rule string, verdict string")
    cases = {"http://a.NET/x": "block", "http://www.example.net/en/1": "allow", "http://example.net/de/": "block", "http://net": "allow",
             "http://a.org/fr/1?x": "allow", "http://notexample.com/de/": "allow", "http://example.com/de/?q": "block", "net/": "allow", None: "allow"}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id bigint, url string")
    assert [r.verdict for r in judge_urls(pages, rules).orderBy("page_id").collect()] == list(cases.values())


@pytest.mark.parametrize("order, shares", [(2, [0.4 * 2 / 4, 2 / 2, 1 / 2, 2 / 2]), (3, [0.4 ** 2 * 2 / 4, 0.4 * 2 / 2, 1 / 2, 1 / 1])])
def test_backoff_scores_by_hand(spark, order, shares):
    got = {r.doc_id: (r.n_words, r.score) for r in score_documents(frame(spark, [(1, "a b a b"), (2, None)]), order=order).collect()}
    assert got[1] == (4, pytest.approx(np.mean(np.log(shares)))) and got[2] == (0, None)


def test_toxicity_without_examples_and_with(spark):
    """The insult is made up for the test."""
    empty = spark.createDataFrame([], "text string, toxic int")
    assert {r.score for r in score_toxicity(frame(spark, ODD), fit_toxicity(empty)).collect()} == {0.0}
    rows = [(prose(i, 40) + (" you zorgling zorgling" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(400)]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    scored = {r.doc_id: r.score for r in score_toxicity(frame(spark, [(1, prose(900, 40) + " zorgling zorgling"), (2, prose(901, 40)), (3, None)]).drop("score"), model).collect()}
    assert scored[1] > 0.7 and scored[2] < 0.3 and scored[3] < 0.3


def test_working_columns_never_clash(spark):
    """A page table with the names that the rules use for their own columns."""
    pages = spark.createDataFrame([(1, "http://a.example.net/en/x", "mine", "mine"), (1, "http://a.example.net/en/x", "mine", "mine"), (2, None, "mine", "mine")],
                                  "page_id bigint, url string, best string, seen_url string")
    rules = spark.createDataFrame(SITE_RULES, "rule string, verdict string")
    got = sorted((r.page_id, r.host, r.path, r.rule, r.verdict, r.best, r.seen_url) for r in judge_urls(pages, rules).collect())
    assert got == [(1, "a.example.net", "/en/x", "example.net/en/", "allow", "mine", "mine")] * 2 + [(2, "", "", None, "allow", "mine", "mine")]
    assert judge_urls(pages.limit(0), rules).collect() == []


def test_sequences_open_at_the_least_cost():
    # Full, the long sequence has the least overhead per word; pieces that leave it half empty rather fill a shorter one.
    assert cheapest_opening([9, 7, 8, 8], 0, (16, 32)) == 32
    assert cheapest_opening([9, 7, 1], 0, (16, 32)) == 16
    rng = random.Random(5)
    for _ in range(30):
        lengths = sorted((rng.randint(1, 64) for _ in range(40)), reverse=True)
        cost = lambda packed: sum(packed[1]) + SEQUENCE_OVERHEAD * len(packed[1])
        chosen = pack_group(lengths, (16, 32, 64))
        assert cost(chosen) <= min(cost(best_fit(lengths, (16, 32, 64), usual)) for usual in (None, 16, 32, 64))
        held = Counter()
        for length, at in zip(lengths, chosen[0]):
            held[at] += length
        assert all(min(c for c in (16, 32, 64) if c >= held[at]) == size for at, size in enumerate(chosen[1]))


def test_a_few_large_texts_leave_shards_even(spark):
    rng = random.Random(11)
    sizes = [40_000, 30_000, 30_000] + [rng.randint(1, 9000) for _ in range(400)]
    rows = assign_shards(frame(spark, [(i, "x" * n) for i, n in enumerate(sizes)]), 20).collect()
    held = Counter()
    for r in rows:
        held[r.shard] += r.size
    mean = sum(held.values()) / 20
    assert len(held) == 20 and max(held.values()) - min(held.values()) <= 0.02 * mean
