"""Finding short known texts inside long documents by MinHash, without Python.

The known texts are partitioned by size. Those of ``WINDOW`` distinct word
shingles or more are searched through overlapping document windows of that many
shingles; smaller ones through windows of a single shingle. Every window and
every known text has a MinHash signature: band ``b`` holds the shingle hash that
is nearest to the band's mask by XOR. A copied text meets a window of its copy in
a band unless that band's one shingle was edited away or a neighbour at the
window's edge undercuts it; the number of bands per size class is set so that
the chance of missing a text at the required containment stays below ``MISS``.
Candidates are verified exactly: the share of the known text's distinct shingles
that the whole document holds.

Signatures of the known texts are broadcast only if their measured size allows;
the search is otherwise a shuffle join on the band value. Window rows carry two
longs, never text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collospark.llm.text import SHINGLE_WORDS, shingle_at, shingle_hashes, word_hashes
from collospark.operators.joins import join_small
from collospark.session import materialize, scratch_path

MIN_CONTAINMENT = 0.8
MISS = 1e-4
WINDOW = 8
STRIDE = WINDOW // 2
_GOLDEN = 0x9E3779B97F4A7C15


def bands_for(window: int, min_containment: float = MIN_CONTAINMENT, miss: float = MISS) -> int:
    """Bands that a size class needs so that a text at ``min_containment`` is missed with chance ``miss`` at most.

    At most half of the best window around a shingle lies outside the copied text.
    """
    foreign = window // 2
    hit = min_containment * window / (window + foreign)
    return 1 if hit >= 1 else math.ceil(math.log(miss) / math.log(1 - hit))


def band_masks(count: int) -> list[int]:
    """Well-spread signed 64-bit masks, one per band."""
    spread = [(i * _GOLDEN + 0x5DEECE66D) % 2 ** 64 for i in range(count)]
    return [m - 2 ** 64 if m >= 2 ** 63 else m for m in spread]


def _nearest(mask: Column, *hashes: Column) -> Column:
    return F.least(*[h.bitwiseXOR(mask) for h in hashes]).bitwiseXOR(mask)


def known_bands(sets: DataFrame, min_containment: float) -> DataFrame:
    """Rows (known, band_value): the signature of each known text, by its size class."""
    masks = {w: F.array(*[F.lit(m) for m in band_masks(bands_for(w, min_containment))]) for w in (1, WINDOW)}
    rows = sets.select("known", "set", F.explode(F.when(F.size("set") < WINDOW, masks[1]).otherwise(masks[WINDOW])).alias("mask"))
    nearest = F.array_min(F.transform("set", lambda x: x.bitwiseXOR(F.col("mask")))).bitwiseXOR(F.col("mask"))
    return rows.select("known", nearest.alias("band_value")).distinct()


def window_bands(docs: DataFrame, min_containment: float, short: bool, long: bool) -> DataFrame:
    """Rows (doc, band_value): signatures of the windows of every text, for short known texts, long ones or both.

    One row per window start holds the window's shingles as plain columns, so
    that hashing and minima run as generated code. Runs that the end of a text cuts
    short hash to values that no full shingle has, so they need no filter.
    """
    rows = docs.select("doc", word_hashes(F.col("body")).alias("h"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("h") - F.lit(SHINGLE_WORDS), F.lit(0)), F.lit(STRIDE))
    rows = rows.select("doc", "h", F.explode(starts).alias("s"))
    rows = rows.select("doc", *[shingle_at(F.col("h"), F.col("s") + F.lit(i)).alias(f"s{i}") for i in range(WINDOW)])
    shingles = [F.col(f"s{i}") for i in range(WINDOW)]
    masks = band_masks(bands_for(WINDOW, min_containment)) if long else []
    rows = rows.select("*", F.posexplode(F.array(*[F.lit(m) for m in masks + [0] * (STRIDE if short else 0)])).alias("band", "mask"))
    value = _nearest(F.col("mask"), *shingles)
    if short:
        for i in range(STRIDE):
            value = F.when(F.col("band") == len(masks) + i, shingles[i]).otherwise(value)
    return rows.select("doc", value.alias("band_value"))


def find_contained(docs: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   known_id: str = "item_id", known_text: str = "text",
                   min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Every (document, known text) pair whose document holds the known text.

    Returns ``doc_id``, ``known_id``, ``n_shingles`` (distinct five-word
    shingles of the known text), ``n_found`` (those the document holds) and
    ``containment``, their ratio, at least ``min_containment``. One row per pair,
    also for repeated rows: rows that share an id count as that id's versions,
    and the fullest match stands. A null id is a value like any other. Known
    texts and documents of fewer than five words, null ones included, have no
    shingle and match nothing; other columns are ignored, whatever their names.
    """
    spark = docs.sparkSession
    work = scratch_path(spark, "contained")
    docs = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("body"))
    sets = known.select(F.col(known_id).alias("known"), F.array_distinct(shingle_hashes(F.col(known_text))).alias("set"))
    sets = materialize(sets.where(F.size("set") > 0), f"{work}/known")
    sizes = sets.agg(F.min(F.size("set")).alias("least"), F.max(F.size("set")).alias("most")).first()
    bands = window_bands(docs, min_containment, (sizes["least"] or 0) < WINDOW, (sizes["most"] or 0) >= WINDOW)
    pairs = materialize(join_small(bands, known_bands(sets, min_containment), "band_value").select("doc", "known").distinct(),
                        f"{work}/candidates")

    wanted = pairs.groupBy(F.col("doc").alias("wanted_doc")).agg(F.collect_list(F.struct("known")).alias("candidates"))
    held = docs.join(wanted, F.col("doc").eqNullSafe(F.col("wanted_doc")))
    held = held.select("doc", F.array_distinct(shingle_hashes(F.col("body"))).alias("held"), "candidates")
    held = held.select("doc", "held", F.explode("candidates").alias("c")).select("doc", "held", F.col("c.known").alias("wanted_known"))
    found = join_small(held, sets.select("known", "set"), F.col("wanted_known").eqNullSafe(F.col("known")))
    found = found.select("doc", "known", F.size("set").cast("bigint").alias("n_shingles"),
                         F.size(F.array_intersect("held", "set")).cast("bigint").alias("n_found"))
    share = F.col("n_found") / F.col("n_shingles")
    best = found.where(share >= min_containment).groupBy("doc", "known").agg(F.max_by(F.struct("n_shingles", "n_found"), share).alias("m"))
    return best.select(F.col("doc").alias(doc_id), F.col("known").alias(known_id), "m.n_shingles", "m.n_found",
                       (F.col("m.n_found") / F.col("m.n_shingles")).alias("containment"))
