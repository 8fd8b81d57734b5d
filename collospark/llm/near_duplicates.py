"""Groups of near-identical documents by weighted similarity of their five-word shingles.

A document is the multiset of its shingles. Documents with the same multiset
form a class at once; the classes get BagMinHash signatures, meet in band
buckets, and pairs of them are linked if their exact weighted Jaccard
similarity reaches the threshold. Groups are the connected components.

Buckets are not expanded into all their pairs. Every member is compared with one
pivot of its bucket, which joins most groups; then only members whose components
still differ are compared, so no link is lost. Small buckets do that pair by
pair. Large ones are cut into blocks of bounded size, and the overlaps of two
blocks come from one matrix product. Buckets, links and components are tables on
shared storage; nothing returns to the driver program.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark.llm.bagminhash import bag_signatures, band_hashes, mix
from collospark.llm.text import shingle_hashes, unused, word_hashes
from collospark.operators.graph import connected_components
from collospark.session import materialize, scratch_path

MIN_SIMILARITY = 0.8
#: 16 bands of 4 registers: a pair at 0.8 shares a bucket with probability 0.9998.
REGISTERS = 64
BANDS = 16
#: Documents whose signatures are computed together; bounds a task's working memory.
SLICE_SHINGLES = 2_000_000
#: Buckets of more members are compared block by block.
PAIRED_MEMBERS = 16
#: Members and shingles of a block, on average; bound the memory of a comparison.
BLOCK_MEMBERS = 2_000
BLOCK_SHINGLES = 400_000
#: Shingles per matrix product.
BLOCK_COLUMNS = 4_096


def _shingle_bag(text):
    """Sorted shingle hashes of a text; the whole text is one shingle if it has fewer than five words."""
    bag = shingle_hashes(text)
    return F.when(F.size(bag) > 0, F.sort_array(bag)).otherwise(
        F.when(F.size(word_hashes(text)) > 0, F.array(F.xxhash64(word_hashes(text)))).otherwise(F.array().cast("array<bigint>")))


def _weighted(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, element and multiplicity of sorted bags laid end to end."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    first = np.ones(len(values), dtype=bool)
    first[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(first)
    return owner[at], values[at].view(np.uint64), np.diff(np.append(at, len(values)))


def _band_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bags = batch.column("bag")
        ends = np.cumsum(bags.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_SHINGLES)))
            part = batch.slice(start, stop - start)
            bag = part.column("bag")
            lengths = bag.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            owner, element, weight = _weighted(bag.flatten().to_numpy(zero_copy_only=False), lengths)
            bands = band_hashes(bag_signatures(owner, element, weight, len(lengths), REGISTERS), BANDS)
            lists = pa.ListArray.from_arrays(np.arange(len(lengths) + 1, dtype=np.int32) * BANDS, pa.array(bands.reshape(-1)))
            yield pa.RecordBatch.from_arrays([part.column(c) for c in ("doc", "k1", "k2")] + [lists], ["doc", "k1", "k2", "bands"])
            start = stop


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two bags of hashes."""
    both, counts = np.unique(np.concatenate([a, b]), return_counts=True)
    of_a = np.searchsorted(a, both, "right") - np.searchsorted(a, both, "left")
    shared = np.minimum(of_a, counts - of_a).sum()
    return float(shared) / (len(a) + len(b) - shared)


def _similarities(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        score = [weighted_jaccard(a, b) for a, b in zip(batch["bag_a"], batch["bag_b"])]
        yield pd.DataFrame({"a": batch["a"], "b": batch["b"], "similarity": score})


def _verified(pairs: DataFrame, bags: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs (a, b) whose bags are similar enough."""
    both = (pairs.join(bags.select(F.col("doc").alias("a"), F.col("bag").alias("bag_a")), "a")
            .join(bags.select(F.col("doc").alias("b"), F.col("bag").alias("bag_b")), "b"))
    scored = both.select("a", "b", "bag_a", "bag_b").mapInPandas(_similarities, "a bigint, b bigint, similarity double")
    return scored.where(F.col("similarity") >= min_similarity).select("a", "b")


def _components(links: DataFrame) -> DataFrame:
    found = connected_components(links.select(F.lit(0).alias("part"), "a", "b"), "part")
    return found.select(F.col("vertex").alias("doc"), F.col("component").alias("root"))


def _apart(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of the buckets whose members do not all belong to one component yet.

    ``members`` is the size of the bucket and ``main`` its most frequent component.
    """
    placed = shared.join(roots, "doc", "left").select("band", "value", "doc", F.coalesce("root", "doc").alias("root"))
    parts = placed.groupBy("band", "value", "root").agg(F.count(F.lit(1)).alias("n"))
    split = parts.groupBy("band", "value").agg(F.sum("n").alias("members"), F.max_by("root", "n").alias("main"), F.count(F.lit(1)).alias("roots"))
    return placed.join(split.where(F.col("roots") > 1).drop("roots"), ["band", "value"])


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Shared elements, with multiplicity, of every bag on the left with every bag on the right; bags are sorted."""
    lengths = np.array([len(b) for b in left + right])
    owner, element, weight = _weighted(np.concatenate(left + right), lengths)
    copy = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
    owner, element = np.repeat(owner, weight), np.repeat(element, weight)
    element = np.where(copy > 0, mix(element ^ mix(copy.astype(np.uint64))), element)
    column = np.unique(element, return_inverse=True)[1]
    on_left = owner < len(left)
    both = np.bincount(column[on_left], minlength=column.max() + 1).astype(bool) & np.bincount(column[~on_left], minlength=column.max() + 1).astype(bool)
    column = np.where(both[column], np.cumsum(both)[column] - 1, -1)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, int(both.sum()), BLOCK_COLUMNS):
        at = slice(*np.searchsorted(column, [start, start + BLOCK_COLUMNS]))
        holds = np.zeros((len(lengths), BLOCK_COLUMNS), dtype=np.float32)
        holds[owner[at], column[at] - start] = 1
        shared += holds[:len(left)] @ holds[len(left):].T
    return shared


def _linked_blocks(min_similarity: float):
    """Links that join the components met in two blocks, as few as it takes."""
    def compare(part: pd.DataFrame) -> pd.DataFrame:
        left, right = part[part["is_left"]], part[~part["is_left"]]
        links = []
        if len(left) and len(right):
            shared = overlaps(left["bag"].tolist(), right["bag"].tolist())
            sizes = [side["bag"].map(len).to_numpy() for side in (left, right)]
            near = shared >= min_similarity * (sizes[0][:, None] + sizes[1][None, :] - shared.astype(np.float64))
            label = np.unique(np.concatenate([left["root"], right["root"]]), return_inverse=True)[1]
            of_left, of_right = np.arange(len(left)), len(left) + np.arange(len(right))
            docs = right["doc"].to_numpy()
            for i in of_left[near.any(axis=1)]:
                linked = np.flatnonzero(near[i])
                found, first = np.unique(label[of_right[linked]], return_index=True)
                new = found != label[i]
                links += [(left["doc"].iat[i], docs[linked[k]]) for k in first[new]]
                if new.any():
                    label[np.isin(label, found)] = label[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return compare


def _block_links(apart: DataFrame, bags: DataFrame, min_similarity: float) -> DataFrame:
    """Links between the components in large buckets.

    Members outside a bucket's main component stand on the left, all members on the
    right, and every block of the left meets every block of the right.
    """
    held = apart.join(bags, "doc")
    stray = F.col("root") != F.col("main")
    sizes = apart.join(bags.select("doc", F.size("bag").alias("n")), "doc").groupBy("band", "value").agg(*[
        F.ceil(F.greatest(F.sum(F.when(of, 1)) / BLOCK_MEMBERS, F.sum(F.when(of, F.col("n"))) / BLOCK_SHINGLES)).cast("int").alias(name)
        for name, of in (("lefts", stray), ("rights", F.lit(True)))])
    sized = held.join(sizes, ["band", "value"])
    own = [F.pmod(F.xxhash64("doc"), F.col(n)).cast("int") for n in ("lefts", "rights")]
    every = [F.sequence(F.lit(0), F.col(n) - 1) for n in ("lefts", "rights")]
    as_left = sized.where(stray).select("*", F.lit(True).alias("is_left"), own[0].alias("i"), F.explode(every[1]).alias("j"))
    as_right = sized.select("*", F.lit(False).alias("is_left"), F.explode(every[0]).alias("i"), own[1].alias("j"))
    rows = as_left.unionByName(as_right).select("band", "value", "i", "j", "is_left", "doc", "root", "bag")
    # Without this, rows stay dealt by bucket and one task compares all blocks of a large one.
    return rows.repartition("band", "value", "i", "j").groupBy("band", "value", "i", "j").applyInPandas(_linked_blocks(min_similarity), "a bigint, b bigint")


def _link_buckets(shared: DataFrame, bags: DataFrame, min_similarity: float, work: str) -> DataFrame:
    """Components (doc, root) of the graph of similar pairs that share a bucket.

    Each member is compared with one pivot of its bucket first; then those that
    are still in different components.
    """
    pivots = shared.groupBy("band", "value").agg(F.min("doc").alias("a"))
    stars = shared.join(pivots, ["band", "value"]).where(F.col("doc") != F.col("a")).select("a", F.col("doc").alias("b")).distinct()
    links = materialize(_verified(stars, bags, min_similarity), f"{work}/star-links")
    apart = materialize(_apart(shared, materialize(_components(links), f"{work}/star-roots")), f"{work}/apart")
    small = apart.where(F.col("members") <= PAIRED_MEMBERS)
    left, right = (small.select("band", "value", F.col("doc").alias(n), F.col("root").alias(f"root_{n}")) for n in "ab")
    rest = left.join(right, ["band", "value"]).where((F.col("a") < F.col("b")) & (F.col("root_a") != F.col("root_b"))).select("a", "b").distinct()
    links = links.unionByName(materialize(_verified(rest.join(stars, ["a", "b"], "left_anti"), bags, min_similarity), f"{work}/pair-links"))
    large = apart.where(F.col("members") > PAIRED_MEMBERS)
    links = links.unionByName(materialize(_block_links(large, bags, min_similarity), f"{work}/block-links"))
    return materialize(_components(links), f"{work}/roots")


def near_duplicate_groups(docs: DataFrame, min_similarity: float = MIN_SIMILARITY,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (``doc_id``, ``group_id``, ``group_size``) per distinct document id.

    ``group_id`` is the smallest id of the group; a document without near copies is
    its own group. Texts of one to four words group with texts of the same words;
    null and wordless texts stay alone. Rows that repeat an id count once, by
    any one of their texts. Rows with a null id are left out. Ids are integers.
    """
    spark = docs.sparkSession
    work = scratch_path(spark, "near-duplicates")
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc"), F.col(text).alias("body")).where(F.col("doc").isNotNull())
    bagged = docs.select("doc", _shingle_bag(F.col("body")).alias("bag"))
    keyed = bagged.select("doc", "bag", F.xxhash64("bag").alias("k1"), F.xxhash64(F.lit(1), "bag").alias("k2"))
    signed = materialize(keyed.mapInArrow(_band_batches, "doc bigint, k1 bigint, k2 bigint, bands array<bigint>"), f"{work}/signed")

    wordless = F.get("bands", F.lit(0)) == F.get("bands", F.lit(1))
    classes = materialize(signed.where(~wordless).groupBy("k1", "k2").agg(F.min("doc").alias("head"), F.first("bands").alias("bands")),
                          f"{work}/classes")
    buckets = classes.select(F.col("head").alias("doc"), F.posexplode("bands").alias("band", "value"))
    full = buckets.groupBy("band", "value").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1)
    shared = materialize(buckets.join(full.select("band", "value"), ["band", "value"]), f"{work}/shared")
    candidates = shared.select("doc").distinct()
    bags = materialize(docs.dropDuplicates(["doc"]).join(candidates, "doc", "left_semi").select("doc", _shingle_bag(F.col("body")).alias("bag")),
                       f"{work}/bags")
    roots = _link_buckets(shared, bags, min_similarity, work)

    grouped = classes.join(roots.withColumnRenamed("doc", "head"), "head", "left").select("k1", "k2", F.coalesce("root", "head").alias("root"))
    members = signed.select("doc", F.when(wordless, F.col("doc")).alias("own"), "k1", "k2").join(grouped, ["k1", "k2"], "left")
    members = members.groupBy("doc").agg(F.min(F.coalesce("own", "root")).alias("group_id"))
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return members.join(sizes, "group_id").select(F.col("doc").alias(doc_id), "group_id", "group_size")


def keep_one_per_group(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` without near copies: of each group, only the document with the smallest ``doc_id`` stays.

    Rows that share an id, or have none, stay once per text.
    """
    extra = near_duplicate_groups(docs, min_similarity).where(F.col("doc_id") != F.col("group_id")).select(F.col("doc_id").alias(unused("copy_id", docs.columns)))
    kept = docs.join(extra, docs["doc_id"] == extra[extra.columns[0]], "left_anti")
    shared = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("doc_id").alias("shared_id"))
    if shared.isEmpty():
        return kept
    same = kept["doc_id"].eqNullSafe(shared["shared_id"])
    return kept.join(shared, same, "left_anti").unionByName(kept.join(shared, same, "left_semi").dropDuplicates(["doc_id", "text"]))
