"""Hard negatives: for an anchor and each of its positives, rows of another label that score nearly as high.

Scores are inner products of whole-numbered vectors, so they are exact. Candidates lie in
Parquet blocks along a Hilbert curve, label by label, each with the least and greatest
value of every dimension. From these and an anchor follow bounds on all scores in a
block: a block is only compared with the anchors whose windows of scores it may reach,
and folders of blocks that no anchor needs are not read.

Anchors are taken some thousands at a time. For each such set, candidates are read twice,
for positives and then for negatives, and only the best few of each task are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collospark.session import materialize, scratch_path

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: A negative scores at least and at most so many hundredths of its positive.
LEAST, MOST = 50, 95
BLOCK_ROWS, TASK_ROWS = 512, 2048
#: Folders of blocks; their bounds are held by the driver.
MAX_SHELVES = 1024
ANCHORS_AT_ONCE = 10_000
HILBERT_BITS = 4
BLOCKS = "shelf int, label string, ids binary, vectors binary, low binary, high binary"


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Place of each row of ``cells`` (whole numbers below 2**bits) on a Hilbert curve, as bytes that sort alike (after Skilling, 2004)."""
    x = cells.T.astype(np.uint32)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(len(x)):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap).astype(np.uint32)
            x[i] ^= swap.astype(np.uint32)
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], dtype=np.uint32)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & q, q - 1, 0).astype(np.uint32)
    x ^= turn
    planes = np.stack([x >> b & 1 for b in range(bits - 1, -1, -1)]).astype(np.uint8)
    return [row.tobytes() for row in np.packbits(planes.transpose(2, 0, 1).reshape(x.shape[1], -1), axis=1)]


def whole_vectors(rows: DataFrame, row_id: str, label: str, vector: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` in whole numbers, of the rows where all are known and finite."""
    known = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return rows.where(F.col(row_id).isNotNull() & F.col(label).isNotNull() & known).select(
        F.col(row_id).cast("bigint").alias("id"), F.col(label).cast("string").alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("bigint")).alias("vector"))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def along_curve(rows: DataFrame, width: int, low: int, high: int, parts: int) -> DataFrame:
    """``rows`` sorted by label and place on the curve, dealt into ``parts`` ranges numbered in ``part``."""
    @F.pandas_udf("binary")
    def key(vectors: pd.Series) -> pd.Series:
        cells = (matrix(vectors, width) - low) * (1 << HILBERT_BITS) // (high - low + 1)
        return pd.Series(hilbert_keys(np.clip(cells, 0, (1 << HILBERT_BITS) - 1), HILBERT_BITS))

    order = ["label", "key", "id"]
    return rows.withColumn("key", key("vector")).repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id() % parts)


def pack_blocks(rows: DataFrame, width: int, parts: int) -> DataFrame:
    """Sorted rows in blocks of one label, each with the range of every dimension."""
    shelves = min(parts, MAX_SHELVES)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors, out = matrix(batch["vector"], width), []
            shelf = batch["part"].iloc[0] * shelves // parts if len(batch) else 0
            for label, at in batch.groupby("label", sort=False).indices.items():
                for rows_at in np.split(at, range(BLOCK_ROWS, len(at), BLOCK_ROWS)):
                    block = vectors[rows_at]
                    out.append((shelf, label, batch["id"].to_numpy()[rows_at].tobytes(), block.astype(np.int32 if abs(block).max(initial=0) < 2 ** 31 else np.int64).tobytes(),
                                block.min(axis=0).tobytes(), block.max(axis=0).tobytes()))
            yield pd.DataFrame(out, columns=["shelf", "label", "ids", "vectors", "low", "high"])

    return rows.mapInPandas(pack, BLOCKS)


def shelf_bounds(blocks: DataFrame) -> pd.DataFrame:
    """Per folder of blocks: its rows, the range of every dimension, and its label if it has but one."""
    def widen(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        ends = [fold(np.stack([np.frombuffer(b, dtype=np.int64) for b in group[c]]), axis=0).tobytes() for c, fold in (("low", np.min), ("high", np.max))]
        labels = group["label"].unique()
        return pd.DataFrame([(key[0], int(group["rows"].sum()), labels[0] if len(labels) == 1 else None, *ends)])

    sizes = blocks.select("shelf", "label", (F.octet_length("ids") / 8).cast("bigint").alias("rows"), "low", "high")
    return sizes.groupBy("shelf").applyInPandas(widen, "shelf int, rows bigint, label string, low binary, high binary").toPandas()


@dataclass
class ScoreWindows:
    """Ranges of scores to fill with the ``keep`` best candidates, of the anchor's own label or of all others."""

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    anchor: np.ndarray
    floor: np.ndarray
    ceiling: np.ndarray
    own_label: bool
    keep: int

    def reach(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of every anchor with vectors between ``low`` and ``high``."""
        above, below = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        return above @ low + below @ high, above @ high + below @ low

    def fits(self, label: str) -> np.ndarray:
        return ((self.labels == label) == self.own_label)[self.anchor]

    def shelves(self, bounds: pd.DataFrame) -> list[int]:
        """Folders that some window reaches, after raising the windows' floors to what whole folders guarantee."""
        reached = []
        for shelf, rows, label, low, high in bounds.itertuples(index=False, name=None):
            least, most = self.reach(*(np.frombuffer(b, dtype=np.int64).astype(float) for b in (low, high)))
            fits = np.ones(len(self.anchor), dtype=bool) if label is None else self.fits(label)
            reached.append((shelf, fits, least[self.anchor], most[self.anchor]))
            # One row may be the anchor itself.
            sure = fits & (label is not None) & (rows > self.keep) & (reached[-1][2] >= self.floor) & (reached[-1][3] <= self.ceiling)
            self.floor = np.where(sure, reached[-1][2], self.floor)
        return [int(shelf) for shelf, fits, least, most in reached if (fits & (most >= self.floor) & (least <= self.ceiling)).any()]

    def fill(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The best candidates among some blocks, for every window."""
        floor = self.floor.copy()
        score, found = np.full((len(floor), self.keep), -np.inf), np.zeros((len(floor), self.keep), dtype=np.int64)
        for batch in batches:
            for label, ids, vectors, low, high in batch[["label", "ids", "vectors", "low", "high"]].itertuples(index=False, name=None):
                ids = np.frombuffer(ids, dtype=np.int64)
                block = np.frombuffer(vectors, dtype=f"i{len(vectors) // max(1, len(ids) * self.vectors.shape[1]) or 4}").reshape(len(ids), -1).astype(float)
                least, most = self.reach(*(np.frombuffer(b, dtype=np.int64).astype(float) for b in (low, high)))
                near = np.flatnonzero(self.fits(label) & (most[self.anchor] >= floor) & (least[self.anchor] <= self.ceiling))
                for some in np.split(near, range(4096, len(near), 4096)):
                    self.compare(some, ids, block, floor, score, found)
        window, rank = np.nonzero(score > -np.inf)
        yield pd.DataFrame({"window": window, "score": score[window, rank].astype(np.int64), "id": found[window, rank]})

    def compare(self, some: np.ndarray, ids: np.ndarray, block: np.ndarray, floor: np.ndarray, score: np.ndarray, found: np.ndarray) -> None:
        """Merge a block's scores into the best of ``some`` windows and raise their floors."""
        anchors, place = np.unique(self.anchor[some], return_inverse=True)
        scores = (self.vectors[anchors] @ block.T)[place]
        inside = (scores >= floor[some, None]) & (scores <= self.ceiling[some, None])
        if self.own_label:
            inside &= ids != self.ids[self.anchor[some], None]
        hit = np.flatnonzero(inside.any(axis=1))
        if not len(hit):
            return
        some, scores = some[hit], np.where(inside[hit], scores[hit], -np.inf)
        if scores.shape[1] > self.keep:
            last = np.partition(scores, -self.keep, axis=1)[:, -self.keep, None]
            scores = np.where(scores >= last, scores, -np.inf)
        row, at = np.nonzero(scores > -np.inf)
        owner = np.concatenate([row, np.repeat(np.arange(len(some)), self.keep)])
        value = np.concatenate([scores[row, at], score[some].ravel()])
        name = np.concatenate([ids[at], found[some].ravel()])
        order = np.lexsort((name, -value, owner))
        owner, value, name = owner[order], value[order], name[order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        best = rank < self.keep
        score[some[owner[best]], rank[best]], found[some[owner[best]], rank[best]] = value[best], name[best]
        floor[some] = np.maximum(floor[some], score[some, -1])


def search(blocks: DataFrame, bounds: pd.DataFrame, windows: ScoreWindows) -> DataFrame:
    """window, rank, id and score of the best candidates; equal scores go by id."""
    shelves = windows.shelves(bounds)
    read = blocks.where(F.col("shelf").isin(shelves)) if len(shelves) < len(bounds) else blocks
    found = read.mapInPandas(windows.fill, "window bigint, score bigint, id bigint")
    order = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= windows.keep)


def mine_hard_negatives(rows: DataFrame, is_anchor: str, row_id: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score for the rows that meet ``is_anchor``.

    ``is_anchor`` is a SQL condition. Positives are the ``POSITIVES`` best rows of the
    anchor's label other than itself; each gets up to ``NEGATIVES`` rows of other labels that
    score between ``LEAST`` and ``MOST`` hundredths of it. Equal scores go by smaller id.
    Rows with a null id or label, or a vector that is null or has a null or infinite
    component, take no part. Shorter vectors count as if they ended in zeros. Scores are
    exact below 2**53. Without anchors or partners there are no rows.
    """
    spark = rows.sparkSession
    work = scratch_path(spark, "hard-negatives")
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    candidates = whole_vectors(rows, row_id, label, vector)
    seen = candidates.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    if not seen[0]:
        return spark.createDataFrame([], schema)
    count, width, low, high = seen[0], max(1, seen[1]), seen[2] or 0, seen[3] or 0
    parts = -(-count // TASK_ROWS)
    pack_blocks(along_curve(candidates, width, low, high, parts), width, parts).write.partitionBy("shelf").parquet(f"{work}/blocks")
    blocks = spark.read.schema(BLOCKS).parquet(f"{work}/blocks")
    bounds = shelf_bounds(blocks)
    chosen = whole_vectors(rows.where(is_anchor), row_id, label, vector)
    sets = -(-chosen.count() // ANCHORS_AT_ONCE)
    if not sets:
        return spark.createDataFrame([], schema)
    anchors = materialize(along_curve(chosen, width, low, high, sets), f"{work}/anchors")
    for part in sorted(r["part"] for r in anchors.select("part").distinct().collect()):
        some = anchors.where(F.col("part") == part).select("id", "label", "vector").toPandas()
        vectors, ids, labels = matrix(some["vector"], width).astype(float), some["id"].to_numpy(), some["label"].to_numpy()
        every = np.arange(len(ids))
        wide = ScoreWindows(vectors, ids, labels, every, np.full(len(ids), -np.inf), np.full(len(ids), np.inf), True, POSITIVES)
        positives = search(blocks, bounds, wide).orderBy("window", "rank").toPandas()
        score, owner = positives["score"].to_numpy(), positives["window"].to_numpy()
        narrow = ScoreWindows(vectors, ids, labels, owner, -(-LEAST * score // 100).astype(float), (MOST * score // 100).astype(float), False, NEGATIVES)
        pairs = spark.createDataFrame(pd.DataFrame({"window": np.arange(len(owner)), "anchor_id": ids[owner], "positive_id": positives["id"], "positive_score": score}),
                                      "window bigint, anchor_id bigint, positive_id bigint, positive_score bigint")
        mined = search(blocks, bounds, narrow).join(pairs, "window")
        mined.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score",
                     F.col("score").alias("negative_score")).write.mode("append").parquet(f"{work}/mined")
    return spark.read.schema(schema).parquet(f"{work}/mined")
