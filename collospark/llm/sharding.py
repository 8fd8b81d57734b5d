"""Dealing documents into shards that are even in bytes, tokens and rows at once.

Vector bin packing: an item's size is its share of all bytes, tokens and rows,
and each item goes, largest first, to the shard where the dot product of its size
with the shard's remaining capacity is highest. Where a few large items leave the bytes
uneven, items then move or swap places. Copies of a text form one item
and stay together unless they exceed a whole shard; then they are split.

The placement itself handles a bounded number of items, whatever the input: only
groups that matter for the balance are placed one by one, the others in bundles
of similar text length. Item sizes are summed in Spark, and rows find their shard
through broadcasts of that bounded table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collospark.session import materialize, scratch_path

SHARDS = 40
#: A group is placed on its own if it holds this part of a shard in bytes, tokens or rows.
GRAIN = 64
#: Bundles per class of text length and shard.
BUNDLES = 8
ROW_OVERHEAD = 16
#: Difference between the fullest and the emptiest shard, as a part of the mean, up to which bytes count as even.
EVEN_BYTES = 0.01
SLOT_ROWS = 500_000


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each item; ``sizes`` holds its shares of each dimension, which sum to 1 over all items."""
    room = np.full((shards, sizes.shape[1]), 1.0 / shards)
    chosen = np.zeros(len(sizes), dtype=int)
    for i in np.argsort(-sizes.max(axis=1), kind="stable"):
        chosen[i] = int(np.argmax(room @ sizes[i]))
        room[chosen[i]] -= sizes[i]
    return chosen


def even_out(size: np.ndarray, chosen: np.ndarray, shards: int) -> np.ndarray:
    """``chosen`` after moving or swapping items between the fullest and the emptiest shard, while that evens their bytes."""
    chosen = chosen.copy()
    held = np.bincount(chosen, weights=size, minlength=shards)
    while (gap := held.max() - held.min()) > EVEN_BYTES * held.mean():
        full, empty = int(held.argmax()), int(held.argmin())
        gives = np.flatnonzero(chosen == full)
        takes = np.flatnonzero(chosen == empty)
        takes = takes[np.argsort(size[takes], kind="stable")]
        # An item may also move without one in return.
        back = np.append(0.0, size[takes])
        near = np.searchsorted(back, size[gives] - gap / 2)
        pairs = [(give, at) for shift in (0, 1) for give, at in zip(gives, np.clip(near - shift, 0, len(takes)))]
        give, at = min(pairs, key=lambda p: abs(size[p[0]] - back[p[1]] - gap / 2))
        moved = size[give] - back[at]
        if not 0.01 * gap < moved < 0.99 * gap:
            break
        chosen[give] = empty
        if at:
            chosen[takes[at - 1]] = full
        held = np.bincount(chosen, weights=size, minlength=shards)
    return chosen


def assign_shards(docs: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``size``, ``text_crc32``, ``n_tokens``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 length of the text plus ``ROW_OVERHEAD``; null and empty
    texts have no bytes and count as copies of each other. ``slot`` numbers a
    shard's rows without gaps from 0. Repeated rows are separate rows.
    """
    spark = docs.sparkSession
    work = scratch_path(spark, "sharding")
    body = F.coalesce(F.col(text), F.lit(""))
    rows = materialize(docs.select(
        F.col(doc_id).alias("doc"), (F.octet_length(body) + ROW_OVERHEAD).cast("bigint").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.size(F.array_remove(F.split(F.translate(body, "\n\t\r", "   "), " "), "")).cast("bigint").alias("n_tokens"),
        F.xxhash64(body).alias("k1"), F.xxhash64(F.lit(1), body).alias("k2"), F.monotonically_increasing_id().alias("row")), f"{work}/rows")
    total = rows.agg(F.sum("size"), F.sum("n_tokens"), F.count(F.lit(1))).first()
    if not total[2]:
        return rows.select(F.col("doc").alias(doc_id), "size", "text_crc32", "n_tokens", F.lit(0).alias("shard"), F.lit(0).cast("bigint").alias("slot"))

    length_class = F.length(F.bin("size"))
    groups = rows.groupBy("k1", "k2").agg(F.sum("size").alias("size"), F.sum("n_tokens").alias("n_tokens"), F.count(F.lit(1)).alias("n"),
                                          F.first(length_class).alias("class"))
    tokens = max(total[1], 1)
    share = F.greatest(F.col("size") / total[0], F.col("n_tokens") / tokens, F.col("n") / total[2])
    groups = groups.withColumn("share", share).withColumn("alone", share * shards * GRAIN >= 1)
    sized = materialize(groups, f"{work}/groups")
    alone = sized.where("alone").select("k1", "k2", F.ceil(F.col("share") * shards).cast("int").alias("parts"))
    bundle = F.concat_ws("/", length_class, F.pmod("k1", F.lit(shards * BUNDLES)))
    item = F.when(F.col("parts").isNotNull(), F.concat_ws(":", "k1", "k2", F.pmod(F.xxhash64("row"), "parts"))).otherwise(bundle)
    itemised = rows.join(F.broadcast(alone), ["k1", "k2"], "left").withColumn("item", item)
    items = itemised.groupBy("item").agg(F.sum("size"), F.sum("n_tokens"), F.count(F.lit(1))).orderBy("item").collect()
    sizes = np.array([[r[1] / total[0], r[2] / tokens, r[3] / total[2]] for r in items], dtype=float)
    placed = spark.createDataFrame([(r[0], int(s)) for r, s in zip(items, even_out(sizes[:, 0], place(sizes, shards), shards))], "item string, shard int")

    parts = -(-total[2] // (shards * SLOT_ROWS))
    dealt = itemised.join(F.broadcast(placed), "item").withColumn("part", F.pmod(F.xxhash64("row", F.lit(2)), F.lit(parts)))
    before = dealt.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "part", (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("before"))
    slot = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return dealt.withColumn("at", slot).join(F.broadcast(before), ["shard", "part"]).select(
        F.col("doc").alias(doc_id), "size", "text_crc32", "n_tokens", "shard", (F.col("before") + F.col("at")).cast("bigint").alias("slot"))
