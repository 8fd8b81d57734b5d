"""Repairing conversations with the cheapest edits that make speakers alternate.

A sound conversation is empty or holds one optional system turn, then pairs of a user
and an assistant turn. Turns are judged by the first letter of their role. An edit
keeps a turn (K, free), gives it the role that is due (R, 2), deletes it (D, 3) or
inserts an empty turn with the role that is due (I, 2). Blank and repeated turns must
go; a turn that breaks off costs 1 if it stays. Of several cheapest ways the one whose
letters come first in the alphabet is taken.

The edits form a graph: a node is a turn and the speaker state before it, an arc an
edit. A pass from the last turn to the first finds every node's cheapest cost. Nodes are
then ranked by the letters that follow them, first one, then two, four and so on; ranks
choose among the cheapest arcs. A pass from the first turn to the last follows the
chosen arcs by doubled pointers. Both passes stream over sorted partitions and carry a
few numbers from one batch to the next, so a conversation of any length needs no more
memory than a batch. Texts are shuffled once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP_TRUNCATED, REROLE, DELETE, INSERT = 1, 2, 3, 2
LETTERS = np.array(["D", "I", "K", "R"])
BLANK_CHARS = "\\x20\\x09-\\x0D"
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn with the role that is due.
DUE = np.array([USER, USER, ASSISTANT, USER])
DUE_ROLE = np.array(["user", "user", "assistant", "user"])
#: The state after a kept turn, by state and role initial (s, u, a, other); -1 where it may not stand.
AFTER = np.array([[SYSTEM, USER, -1, -1], [-1, USER, -1, -1], [-1, -1, ASSISTANT, -1], [-1, USER, -1, -1]])
#: What inserting turns costs after the last one: two after a system turn, one after a user turn.
CLOSING = np.array([0, 2 * INSERT, INSERT, 0])
NEVER = 1 << 40


def marked_turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Every turn with its place, its first fault and what a report counts, all from one shuffle by conversation."""
    plain = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit(" ")).alias("role"),
                         F.coalesce(F.col(text), F.lit(" ")).alias("text")).repartition("conversation")
    order = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    numbered = plain.select("*", F.row_number().over(order).alias("place"), F.lag("turn").over(order).alias("turn_before"),
                            F.substring(F.lag("role").over(order), 1, 1).alias("initial_before"))
    again = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy("place")) > 1
    initial = F.substring("role", 1, 1)
    fault = (F.when(~F.col("text").rlike(f"[^{BLANK_CHARS}]"), "blank").when(again, "duplicate")
             .when(~F.col("text").rlike(f"[.!?][{BLANK_CHARS}]*\\z"), "truncated").otherwise(""))
    pair = F.concat("initial_before", initial)
    gap = F.when(F.col("turn") > F.col("turn_before"), F.col("turn") - F.col("turn_before") - 1).otherwise(0)
    return numbered.select("conversation", "place", "role", "text", fault.alias("fault"), F.coalesce(gap, F.lit(0)).cast("bigint").alias("gap"),
                           F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"))


def cheapest(after: np.ndarray, initial: np.ndarray, doomed: np.ndarray, truncated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least cost from every state before some turns, given that after them; and the cost of each edit (in the order of ``LETTERS``)."""
    rows = np.arange(len(after))[:, None]
    stays = np.where(doomed, NEVER, truncated * KEEP_TRUNCATED)[:, None]
    kept = AFTER[:, initial].T
    costs = np.full((len(after), 4, 4), NEVER)
    costs[:, :, 0] = after + DELETE
    costs[:, :, 2] = np.where(kept >= 0, after[rows, kept] + stays, NEVER)
    costs[:, :, 3] = after[:, DUE] + REROLE + stays
    least = costs.min(axis=2)
    for _ in range(3):
        least = np.minimum(least, least[:, DUE] + INSERT)
    costs[:, :, 1] = least[:, DUE] + INSERT
    return least, costs


def least_arcs(cheap: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For every node the cheapest arc whose letters, followed to the end, come first.

    ``cheap`` marks a node's arcs of least cost, one column per letter in the order of the
    alphabet; ``target`` holds where each leads, the last index standing for the end.
    """
    end = len(cheap)
    choice = cheap.argmax(axis=1)
    rank = np.append(choice + 1, 0)
    jump = np.append(target[np.arange(end), choice], end)
    while (jump != end).any():
        # Ranks now compare twice as many letters: a node's own, then those from where they lead.
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        choice = np.where(cheap, np.arange(4) * (rank.max() + 1) + rank[target], NEVER).argmin(axis=1)
        jump = jump[jump]
    return choice


def choose_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add every state's best edit and the cost from the first turn on; turns come last to first within a conversation."""
    later, place_before = CLOSING, 1
    for batch in batches:
        size = len(batch)
        if not size:
            continue
        place = batch["place"].to_numpy()
        first = np.append(place_before, place[:-1]) == 1
        begins = np.unique(np.append(0, np.flatnonzero(first)))
        depth = np.arange(size) - np.repeat(begins, np.diff(np.append(begins, size)))
        initial = batch["role"].str[:1].map({"s": 0, "u": 1, "a": 2}).fillna(3).to_numpy(dtype=int)
        doomed = batch["fault"].isin(["blank", "duplicate"]).to_numpy()
        truncated = (batch["fault"] == "truncated").to_numpy()
        least, costs = np.empty((size, 4), dtype=np.int64), np.empty((size, 4, 4), dtype=np.int64)
        by_depth = np.argsort(depth, kind="stable")
        for rows in np.split(by_depth, np.cumsum(np.bincount(depth))[:-1]):
            after = np.where(first[rows, None], CLOSING, least[rows - 1] if depth[rows[0]] else later)
            least[rows], costs[rows] = cheapest(after, initial[rows], doomed[rows], truncated[rows])
        next_turn = np.where(depth > 0, np.arange(size) - 1, size)[:, None]
        node = lambda turn, state: np.where((turn < size) & (state >= 0), turn * 4 + state, size * 4)
        states = np.broadcast_to(np.arange(4), (size, 4))
        target = np.stack([node(next_turn, states), node(np.arange(size)[:, None], DUE[states]), node(next_turn, AFTER[:, initial].T), node(next_turn, DUE[states])], axis=2)
        cheap = (costs == least[:, :, None]).reshape(-1, 4)
        edits = least_arcs(cheap, target.reshape(-1, 4)).reshape(size, 4)
        later, place_before = least[-1], place[-1]
        yield batch.assign(edits=edits @ (4 ** np.arange(4)), last=first, cost=least[:, START])


def follow(step: np.ndarray) -> np.ndarray:
    """The state after every turn, where ``step`` maps the state before a turn to the one after it.

    Every conversation's first turn maps all states alike. Pointers reach back over
    one turn, then two, four and so on, until they all cross a first turn.
    """
    reach, back = step.copy(), 1
    while back < len(reach) and (reach != reach[:, :1]).any():
        reach[back:] = np.take_along_axis(reach[back:], reach[:-back], axis=1)
        back *= 2
    return reach[:, 0]


def apply_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edit log, in order; turns come first to last within a conversation."""
    state = START
    for batch in batches:
        size = len(batch)
        if not size:
            continue
        edits = batch["edits"].to_numpy()[:, None] // 4 ** np.arange(4) % 4
        initial = batch["role"].str[:1].map({"s": 0, "u": 1, "a": 2}).fillna(3).to_numpy(dtype=int)
        begins, every = (batch["place"] == 1).to_numpy(), np.arange(size)
        # From each state: turns inserted before this one, then what happens to it.
        stand, inserted = np.tile(np.arange(4), (size, 1)), np.zeros((size, 4), dtype=int)
        for _ in range(3):
            inserts = edits[every[:, None], stand] == 1
            stand, inserted = np.where(inserts, DUE[stand], stand), inserted + inserts
        edit = edits[every[:, None], stand]
        step = np.select([edit == 0, edit == 2], [stand, AFTER[stand, initial[:, None]]], DUE[stand])
        step[begins] = step[begins, START][:, None]
        if not begins[0]:
            step[0] = step[0, state]
        after = follow(step)
        before = np.where(begins, START, np.append(state, after[:-1]))
        state = after[-1]
        own, n_before = edit[every, before], inserted[every, before]
        n_after = np.where(batch["last"], CLOSING[after] // INSERT, 0)
        rows = np.repeat(every, n_before + 1 + n_after)
        nth = np.arange(len(rows)) - np.repeat(np.cumsum(n_before + 1 + n_after) - (n_before + 1 + n_after), n_before + 1 + n_after)
        turn_itself = nth == n_before[rows]
        speaker = np.where(nth <= n_before[rows], before[rows], after[rows])
        for k in range(1, 4):
            moved = (nth >= k) & (nth <= n_before[rows]) | (nth - n_before[rows] > k)
            speaker = np.where(moved, DUE[speaker], speaker)
        letter = np.where(turn_itself, LETTERS[own[rows]], "I")
        log = batch.iloc[rows]
        yield pd.DataFrame({
            "conversation": log["conversation"], "step": log["place"].to_numpy() * 8 + nth, "edit": letter,
            "role": np.where(letter == "K", log["role"], np.where(letter == "D", None, DUE_ROLE[speaker])),
            "text": np.where(letter == "D", None, np.where(letter == "I", "", log["text"])), "fault": np.where(turn_itself, log["fault"], ""),
            "gap": np.where(turn_itself, log["gap"], 0), "illegal": log["illegal"].to_numpy() & turn_itself, "cost": log["cost"]})


def repair_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The edit log of every conversation: one row per turn kept, changed, deleted or inserted.

    Columns: conversation, step (rises within a conversation), edit (D, I, K or R), role and
    text of the repaired turn (null if deleted), and of the original turn its fault (blank,
    duplicate, truncated or empty), the turn numbers missing before it (gap) and whether its
    speaker may not follow the one before (illegal). ``cost`` is, on a conversation's first
    row, the cost of all its edits.

    Turns go by number, those without one first; equal numbers by role and text. A null role
    or text counts as one space. Rows without a conversation form one of their own. Other
    columns are ignored. Rows come sorted by conversation and step within partitions.
    """
    marked = marked_turns(turns, conversation, turn, role, text).withColumn("conversation", F.col("conversation").cast("string"))
    columns = ", ".join(f"{c} {t}" for c, t in marked.dtypes)
    chosen = marked.sortWithinPartitions("conversation", F.desc("place")).mapInPandas(choose_edits, f"{columns}, edits int, last boolean, cost bigint")
    log = chosen.sortWithinPartitions("conversation", "place").mapInPandas(
        apply_edits, "conversation string, step bigint, edit string, role string, text string, fault string, gap bigint, illegal boolean, cost bigint")
    return log.withColumn("conversation", F.col("conversation").cast(turns.schema[conversation].dataType))


def repair_reports(log: DataFrame) -> DataFrame:
    """One row per conversation of an edit log as ``repair_turns`` returns it, unsorted since.

    gaps, blank, duplicate, truncated and illegal count faults; cost is that of the edits,
    audit their letters in order, repaired_sha256 the hash of the repaired ``role:text``
    lines. Texts are hashed as they stream by.
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
        held, digest, letters, step_before = None, None, [], 0

        def closed() -> tuple:
            return (*held, "".join(letters), digest.hexdigest())

        for batch in batches:
            done = []
            for who, step, edit, role, text, fault, gap, illegal, cost in batch.itertuples(index=False, name=None):
                if held is None or step <= step_before:
                    if held is not None:
                        done.append(closed())
                    held, digest, letters, lines = [who, 0, 0, 0, 0, 0, cost], hashlib.sha256(), [], 0
                step_before = step
                letters.append(edit)
                held[1] += gap
                held[5] += illegal
                if fault:
                    held[("blank", "duplicate", "truncated").index(fault) + 2] += 1
                if edit != "D":
                    digest.update((("\n" if lines else "") + f"{role}:{text}").encode())
                    lines += 1
            yield pd.DataFrame(done, columns=names)
        if held is not None:
            yield pd.DataFrame([closed()], columns=names)

    columns = ["conversation", "step", "edit", "role", "text", "fault", "gap", "illegal", "cost"]
    reports = log.withColumn("conversation", F.col("conversation").cast("string")).select(columns).mapInPandas(
        summarize, "conversation string, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
                   "audit string, repaired_sha256 string")
    return reports.withColumn("conversation", F.col("conversation").cast(log.schema["conversation"].dataType))
