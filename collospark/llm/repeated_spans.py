"""Removing passages that repeat within and across documents.

Two kinds of passages keep only their first place, by document id and position:
every run of ``SPAN_SENTENCES`` consecutive sentences, and every run of
``PASSAGE_WORDS`` words wherever it begins, so a passage is also found in the
middle of a sentence or in a text without any. Passages travel as hashes: the
first places come from a map-side combined aggregation, and the join back is an
ordinary one whose hot keys adaptive execution can split.

Hashing the passage at every word would move a row per word. Only places around
a repeated seed are hashed: seeds are short runs of words whose hash is the least
of all that fit into some passage (winnowing, Schleimer et al. 2003). Equal
passages have equal seeds, so none is missed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from collospark.llm.text import OTHER_BLANKS, unused
from collospark.operators.joins import join_small
from collospark.session import materialize, scratch_path

SPAN_SENTENCES = 3
#: Shorter runs, such as three one-word sentences, recur by chance.
MIN_SPAN_CHARS = 60
PASSAGE_WORDS = 50
SEED_WORDS = 16
#: A sentence ends with a stop and white space or at a line break, which stay with it.
SENTENCE_BREAK = r"(?:(?<=[.!?]\s)|(?<=\n))(?=\S)"
_BREAK = re.compile(SENTENCE_BREAK, re.ASCII)
_WORD = re.compile(f"[^ {OTHER_BLANKS}]+")
#: Texts whose words are hashed together; bounds a task's working memory.
SLICE_TEXTS = 256
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def sentences(text: Column) -> Column:
    """The sentences of a text; joined together they are the text again."""
    return F.split(F.coalesce(text, F.lit("")), SENTENCE_BREAK)


def sentence_spans(docs: DataFrame, size: int) -> DataFrame:
    """Rows (doc, pos, span): hash of each run of ``size`` sentences, by the position of its first."""
    parts = docs.select("doc", F.transform(sentences(F.col("body")), lambda s: F.struct(
        F.xxhash64(F.btrim(s, F.lit(" \n\r\t"))).alias("h"), F.length(s).alias("n"))).alias("s"))
    rows = parts.select("doc", "s", F.explode(F.sequence(F.lit(0), F.greatest(F.size("s") - F.lit(size), F.lit(0)))).alias("pos"))
    at = [F.get("s", F.col("pos") + F.lit(k)) for k in range(size)]
    long_enough = sum((a.getField("n") for a in at[1:]), at[0].getField("n")) >= MIN_SPAN_CHARS
    return rows.where(long_enough).select("doc", "pos", F.xxhash64(*[a.getField("h") for a in at]).alias("span"))


def exact_word_hashes(text: Column) -> Column:
    """64-bit hash of every run of characters between blanks, as written."""
    for blank in OTHER_BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.transform(F.array_remove(F.split(text, " "), ""), lambda w: F.xxhash64(w))


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    both = (left * _FACTOR + right) * _FACTOR
    return both ^ (both >> np.uint64(32))


def sliding(values: np.ndarray, width: int, join=_mixed) -> np.ndarray:
    """``join`` over every run of ``width`` values, by doubling; the last step may overlap."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = join(values[:len(values) - step], values[step:])
        reach += step
    return values


def seed_places(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the seeds of a text: at least one lies in each of its passages."""
    if len(words) < PASSAGE_WORDS:
        return np.empty(0, np.int64), words[:0]
    runs, width = sliding(words, SEED_WORDS), PASSAGE_WORDS - SEED_WORDS + 1
    least = np.pad(sliding(runs, width, np.minimum), width - 1)
    at = np.flatnonzero(sliding(least, width, np.maximum) == runs)
    return at, runs[at]


def passage_places(words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the passages that hold one of the seeds at the given positions."""
    if len(words) < PASSAGE_WORDS:
        return np.empty(0, np.int64), words[:0]
    passages, back = sliding(words, PASSAGE_WORDS), PASSAGE_WORDS - SEED_WORDS
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, np.maximum(seeds[seeds < len(words)] - back, 0), 1)
    np.add.at(change, seeds[seeds < len(words)] + 1, -1)
    at = np.flatnonzero(np.cumsum(change)[:len(passages)])
    return at, passages[at]


def _rows(docs: DataFrame, places) -> DataFrame:
    """Rows (doc, pos, span) from ``places`` of each text's word hashes and the columns after them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_TEXTS):
                part = batch.slice(start, SLICE_TEXTS)
                lists = [[x.values.to_numpy(zero_copy_only=False) for x in column] for column in part.columns[1:]]
                found = [places(words.view(np.uint64), *more) for words, *more in zip(*lists)]
                owner = np.repeat(np.arange(len(found)), [len(at) for at, _ in found])
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(owner)), pa.array(np.concatenate([at for at, _ in found]).astype(np.int32)),
                    pa.array(np.concatenate([h for _, h in found]).view(np.int64))], names=["doc", "pos", "span"])

    return docs.mapInArrow(run, T.StructType([T.StructField("doc", docs.schema["doc"].dataType), T.StructField("pos", T.IntegerType()),
                                              T.StructField("span", T.LongType())]))


def repeated_passages(docs: DataFrame, work: str) -> DataFrame:
    """Rows (doc, pos, span): the hash of every passage of ``PASSAGE_WORDS`` words that may occur twice, by its first word."""
    docs = docs.where(F.col("body").isNotNull())
    seeds = materialize(_rows(docs.select("doc", exact_word_hashes(F.col("body")).alias("h")), seed_places), f"{work}/seeds")
    twice = materialize(seeds.groupBy("span").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("span"), f"{work}/repeated-seeds")
    around = materialize(join_small(seeds, twice, "span").groupBy(F.col("doc").alias("seed_doc")).agg(F.collect_set("pos").alias("seeds")), f"{work}/seed-places")
    held = join_small(docs, around, F.col("doc").eqNullSafe(F.col("seed_doc")))
    return materialize(_rows(held.select("doc", exact_word_hashes(F.col("body")).alias("h"), "seeds"), passage_places), f"{work}/passages")


def without(text: str, runs: list[int], passages: list[int], size: int) -> tuple[str, int]:
    """``text`` without the sentence runs and passages at these positions, and the number of sentences that lost words."""
    ends = [m.start() for m in _BREAK.finditer(text)] + [len(text)]
    starts = [0, *ends[:-1]]
    gone = np.zeros(len(text) + 1, np.int64)
    for at in runs:
        if at < len(starts):
            gone[starts[at]] += 1
            gone[ends[min(at + size, len(ends)) - 1]] -= 1
    if len(passages):
        words = [m.start() for m in _WORD.finditer(text)] + [len(text)]
        for at in passages:
            if at < len(words):
                gone[words[at]] += 1
                gone[words[min(at + PASSAGE_WORDS, len(words) - 1)]] -= 1
    gone = np.cumsum(gone)[:-1] > 0
    edges = np.flatnonzero(np.diff(gone, prepend=True, append=True))
    left = "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return left, int(np.logical_or.reduceat(gone, starts).sum()) if len(text) else 0


def _cut(size: int):
    @F.pandas_udf("text string, removed int")
    def cut(text: pd.Series, runs: pd.Series, passages: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if t is None else without(t, r, p, size) for t, r, p in zip(text, runs, passages)]
        return pd.DataFrame(rows, columns=["text", "removed"])

    return cut


def remove_repeated_spans(docs: DataFrame, size: int = SPAN_SENTENCES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``text`` cut to its first-seen passages, and ``removed_sentences``, the sentences cut in whole or in part.

    Every row and all other columns stay. A text that only repeats others becomes
    empty; null texts stay null, and texts of fewer sentences than a run are cut only where they repeat
    ``PASSAGE_WORDS`` words. Rows with the same id are taken as one document: equal positions in them are
    the same place. A column named ``removed_sentences`` is replaced.
    """
    spark = docs.sparkSession
    work = scratch_path(spark, "repeated-spans")
    named = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("body"))
    spans = sentence_spans(named, size).withColumn("by_word", F.lit(False)).unionByName(
        repeated_passages(named, work).withColumn("by_word", F.lit(True)))
    seen = spans.groupBy("span").agg(F.min(F.struct("doc", "pos")).alias("first"), F.max(F.struct("doc", "pos")).alias("last"))
    repeated = materialize(seen.where(~F.col("first").eqNullSafe(F.col("last"))).select("span", "first"), f"{work}/repeated")
    later = join_small(spans, repeated, "span").where(~F.struct("doc", "pos").eqNullSafe(F.col("first")))
    runs, passages = (F.collect_set(F.when(F.col("by_word") == by_word, F.col("pos"))) for by_word in (False, True))
    cut_doc, found, rest = (unused(name, docs.columns) for name in ("cut_doc", "cuts", "shorter"))
    cuts = materialize(later.groupBy(F.col("doc").alias(cut_doc)).agg(F.struct(runs.alias("runs"), passages.alias("passages")).alias(found)), f"{work}/cuts")

    kept = [c for c in docs.columns if c != "removed_sentences"]
    joined = join_small(docs.select(*kept), cuts, F.col(doc_id).eqNullSafe(F.col(cut_doc)), "left")
    shorter = _cut(size)(F.when(F.col(found).isNotNull(), F.col(text)), F.col(f"{found}.runs"), F.col(f"{found}.passages"))
    parts = joined.select(*kept, found, shorter.alias(rest))
    return parts.select(*[F.when(F.col(found).isNull(), F.col(c)).otherwise(F.col(f"{rest}.text")).alias(c) if c == text else F.col(c) for c in kept],
                        F.col(f"{rest}.removed").alias("removed_sentences"))
