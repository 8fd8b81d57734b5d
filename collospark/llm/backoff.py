"""Language-model scores of documents by stupid backoff, as joins and sums.

After Brants et al. (2007). The model is a table of n-grams with their relative
frequency given the words before, those seen once included. A word is scored by
the longest n-gram in the table that ends at it, times ``BACKOFF`` for each shorter
step, and a document by the mean logarithm over its words.

Counts cover the whole corpus and are combined map-side; tables are partitioned
by the hash of the n-gram, and adaptive execution splits frequent ones. Scoring a corpus
under its own three-word counts takes the shorter way of ``backoff_batches``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark.llm.backoff_batches import score_within
from collospark.llm.text import word_hashes
from collospark.operators.joins import join_small
from collospark.session import materialize, scratch_path

BACKOFF = 0.4
ORDER = 3


def exploded_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """One row per word: ``doc`` and the hashes ``g1``..``g<order>`` of the n-grams ending at it (null before the start)."""
    hashed = docs.select("doc", word_hashes(F.col("body")).alias("h"))
    rows = hashed.select("doc", "h", F.posexplode("h").alias("i", "g1"))
    longer = [F.when(F.col("i") >= n - 1, F.xxhash64(*[F.get("h", F.col("i") - F.lit(k)) for k in range(n - 1, -1, -1)])).alias(f"g{n}")
              for n in range(2, order + 1)]
    before = [F.when(F.col("i") >= n - 1, F.get("h", F.col("i") - 1) if n == 2 else
                     F.xxhash64(*[F.get("h", F.col("i") - F.lit(k)) for k in range(n - 1, 0, -1)])).alias(f"context{n}") for n in range(2, order + 1)]
    return rows.select("doc", "g1", *longer, *before)


def ngram_model(corpus: DataFrame, order: int, work: str) -> list[DataFrame]:
    """Tables (gram, weight) of log relative frequencies, for 1 to ``order`` words."""
    grams = exploded_ngrams(corpus, order)
    counts = [materialize(grams.groupBy(F.col("g1").alias("gram")).agg(F.count(F.lit(1)).alias("n")), f"{work}/count-1")]
    total = counts[0].agg(F.sum("n")).first()[0] or 1
    tables = [counts[0].select("gram", F.log(F.col("n") / total).alias("weight"))]
    for n in range(2, order + 1):
        seen = grams.where(F.col(f"g{n}").isNotNull()).groupBy(F.col(f"g{n}").alias("gram"), F.col(f"context{n}").alias("context"))
        counts.append(materialize(seen.agg(F.count(F.lit(1)).alias("n")), f"{work}/count-{n}"))
        context = counts[n - 2].select(F.col("gram").alias("context"), F.col("n").alias("context_n"))
        tables.append(join_small(counts[n - 1], context, "context").select("gram", F.log(F.col("n") / F.col("context_n")).alias("weight")))
    return tables


def score_documents(docs: DataFrame, corpus: DataFrame | None = None, order: int = ORDER, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``score`` (mean log score per word) of every document id.

    The model is counted over ``corpus``, by default ``docs`` themselves. Rows with the
    same id add up to one document. Null and wordless texts have 0 words and a null
    score. Words that the corpus lacks score like a word seen once.
    """
    work = scratch_path(docs.sparkSession, "backoff")
    named = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("body"))
    if corpus is None and order == 3:
        scored = named.select("doc").distinct().join(score_within(named, work), F.xxhash64("doc") == F.col("seal"), "left")
        return scored.select(F.col("doc").alias(doc_id), F.coalesce("n_words", F.lit(0)).alias("n_words"), "score")
    source = named if corpus is None else corpus.select(F.lit(0).alias("doc"), F.col(text).alias("body"))
    tables = ngram_model(source, order, work)
    least = tables[0].agg(F.min("weight")).first()[0] or 0.0
    rows = exploded_ngrams(named, order).select("doc", *[f"g{n}" for n in range(1, order + 1)])
    for n in range(order, 0, -1):
        rows = join_small(rows, tables[n - 1].select(F.col("gram").alias(f"g{n}"), F.col("weight").alias(f"w{n}")), f"g{n}", "left").drop(f"g{n}")
    steps = [F.col(f"w{n}") + (order - n) * math.log(BACKOFF) for n in range(order, 0, -1)]
    sums = rows.groupBy("doc").agg(F.count(F.lit(1)).alias("n_words"), F.avg(F.coalesce(*steps, F.lit(least + (order - 1) * math.log(BACKOFF)))).alias("score"))
    every = named.select("doc").distinct().join(sums.withColumnRenamed("doc", "scored"), F.col("doc").eqNullSafe(F.col("scored")), "left")
    return every.select(F.col("doc").alias(doc_id), F.coalesce("n_words", F.lit(0)).alias("n_words"), "score")
