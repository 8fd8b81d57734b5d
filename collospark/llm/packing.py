"""Packing documents into training sequences of several permitted lengths.

Best fit with variable capacities: pieces go, longest first, into the open
sequence that they fill best; if none has room, a new one opens, of the length that
costs least per token when filled with the pieces still to come. Every sequence is
finally cut down to the shortest length that holds its contents. As openings also
shape what later pieces find, one usual length for all of them is tried too, and the cheapest
outcome stands. Groups of a fixed number of pieces are packed
independently, so the work spreads over tasks and no task grows with the data.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from operator import neg

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark.session import materialize, scratch_path

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)
#: Cost of a sequence beyond its length, in tokens.
SEQUENCE_OVERHEAD = 16
GROUP_PIECES = 20_000


def cheapest_opening(lengths: list[int], at: int, capacities: tuple[int, ...]) -> int:
    """The capacity that costs least per token if piece ``at`` opens it and later ones fill it, longest first; ties go to the longest."""
    least, chosen = float("inf"), capacities[-1]
    for capacity in reversed(capacities):
        used, following = lengths[at], at + 1
        if used > capacity:
            break
        while (following := bisect_left(lengths, used - capacity, following, key=neg)) < len(lengths):
            used += lengths[following]
            following += 1
        cost = (next(c for c in capacities if c >= used) + SEQUENCE_OVERHEAD) / used
        if cost < least:
            least, chosen = cost, capacity
    return chosen


def best_fit(lengths: list[int], capacities: tuple[int, ...], usual: int | None = None) -> tuple[list[int], list[int]]:
    """Bin of each piece (given longest first) and the final capacity of each bin.

    Bins open with the ``usual`` capacity where the piece fits it, or with the cheapest at that moment.
    """
    room: dict[int, list[int]] = {}
    rooms: list[int] = []
    used: list[int] = []
    bins = []
    for number, length in enumerate(lengths):
        at = bisect_left(rooms, length)
        if at < len(rooms):
            left = rooms[at]
            chosen = room[left].pop()
            if not room[left]:
                del room[left], rooms[at]
        else:
            left = next(c for c in capacities if c >= max(length, usual)) if usual else cheapest_opening(lengths, number, capacities)
            chosen = len(used)
            used.append(0)
        used[chosen] += length
        left -= length
        if left:
            if left not in room:
                room[left] = []
                insort(rooms, left)
            room[left].append(chosen)
        bins.append(chosen)
    return bins, [next(c for c in capacities if c >= u) for u in used]


def pack_group(lengths: list[int], capacities: tuple[int, ...]) -> tuple[list[int], list[int]]:
    """The cheapest packing: each bin opened at its least cost, or all with one usual capacity."""
    packed = [best_fit(lengths, capacities, usual) for usual in (None, *capacities)]
    return min(packed, key=lambda p: sum(p[1]) + SEQUENCE_OVERHEAD * len(p[1]))


def pack_documents(docs: DataFrame, capacities: tuple[int, ...] = SEQUENCE_LENGTHS, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Where each part of each document goes.

    Returns ``doc_id``, ``start`` and ``length`` (a run of the document's words,
    white space separated), ``sequence_id``, ``capacity`` (a permitted length) and
    ``offset`` in the sequence. Documents longer than the longest sequence are
    cut into full sequences and a rest. Null and wordless texts take no room and
    have no row; repeated rows are packed each on its own.
    """
    spark = docs.sparkSession
    capacities = tuple(sorted(capacities))
    longest = capacities[-1]
    work = scratch_path(spark, "packing")
    plain = F.translate(F.coalesce(F.col(text), F.lit("")), "\n\t\r", "   ")
    counted = docs.select(F.col(doc_id).alias("doc"), F.size(F.array_remove(F.split(plain, " "), "")).alias("n")).where(F.col("n") > 0)
    cut = counted.select("doc", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(longest))).alias("start"))
    pieces = materialize(cut.select("doc", "start", F.least(F.lit(longest), F.col("n") - F.col("start")).alias("length"),
                                    F.monotonically_increasing_id().alias("piece")), f"{work}/pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "piece"], ascending=[False, True], ignore_index=True)
        bins, sizes = pack_group(part["length"].tolist(), capacities)
        part["bin"] = bins
        part["offset"] = part.groupby("bin")["length"].cumsum() - part["length"]
        part["capacity"] = np.asarray(sizes)[part["bin"]]
        part["sequence_id"] = part["group"].astype("int64") * GROUP_PIECES * 4 + part["bin"]
        return part[["doc", "start", "length", "sequence_id", "capacity", "offset"]]

    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("piece"), F.lit(groups)))
    kind = counted.schema["doc"].dataType.simpleString()
    packed = grouped.groupBy("group").applyInPandas(
        pack, f"doc {kind}, start int, length int, sequence_id bigint, capacity int, offset int")
    return packed.withColumnRenamed("doc", doc_id)
