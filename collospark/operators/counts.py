"""Counting: decade pair counts, positional marginals and decade sizes.

Every aggregate here is a ``groupBy`` that Spark plans as partial (map-side)
plus final aggregation, so a hot word is collapsed to one row per map task
before anything crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark.functions.expressions import decade_of
from collospark.operators.stopwords import remove_stopword_pairs


def countable_records(records: DataFrame) -> DataFrame:
    """Rows that can be counted: a year and a count are present."""
    return records.where(F.col("year").isNotNull() & F.col("match_count").isNotNull())


def with_decade(records: DataFrame, year: str = "year") -> DataFrame:
    """Add ``decade``: the year divided by 10, times 10, truncated toward zero."""
    return records.withColumn("decade", decade_of(year))


def filtered_records(records: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Countable rows without stop-word rows, with their decade: the input of every count."""
    kept = remove_stopword_pairs(countable_records(records.select("w1", "w2", "year", "match_count")), stop_words)
    return with_decade(kept)


def count_pairs(decade_records: DataFrame) -> DataFrame:
    """One row per (decade, w1, w2) with c12, the sum of its yearly counts.

    Words compare case-sensitively, by exact code points; repeated rows add up.
    """
    return (decade_records.groupBy("decade", "w1", "w2")
            .agg(F.sum("match_count").cast("bigint").alias("c12")))


def first_word_counts(pairs: DataFrame) -> DataFrame:
    """c1: each word's pair counts in first position, per decade."""
    return pairs.groupBy("decade", "w1").agg(F.sum("c12").cast("bigint").alias("c1"))


def second_word_counts(pairs: DataFrame) -> DataFrame:
    """c2: each word's pair counts in second position, per decade."""
    return pairs.groupBy("decade", "w2").agg(F.sum("c12").cast("bigint").alias("c2"))


def decade_sizes(pairs: DataFrame) -> DataFrame:
    """n: the number of distinct pairs of each decade, whatever their counts."""
    return pairs.groupBy("decade").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def decade_token_totals(pairs: DataFrame) -> DataFrame:
    """tokens: the sum of each decade's pair counts (the token-based n)."""
    return pairs.groupBy("decade").agg(F.sum("c12").cast("bigint").alias("tokens"))


def word_marginals(pairs: DataFrame) -> DataFrame:
    """Per decade and word: c1 (first position) and c2 (second position), 0 where absent."""
    places = F.array(F.struct(F.col("w1").alias("word"), F.col("c12").alias("c1"), F.lit(0).cast("bigint").alias("c2")),
                     F.struct(F.col("w2").alias("word"), F.lit(0).cast("bigint").alias("c1"), F.col("c12").alias("c2")))
    return (pairs.select("decade", F.inline(places)).groupBy("decade", "word")
            .agg(F.sum("c1").cast("bigint").alias("c1"), F.sum("c2").cast("bigint").alias("c2")))


def pair_occurrences(records: DataFrame, stop_words: DataFrame) -> DataFrame:
    """The filtered corpus as (decade, w1, w2, c12) rows, a pair once per row that counts it.

    Sums over words or decades take these rows as they are, which saves a shuffle
    of all distinct pairs; counting pairs needs ``decade_pairs``.
    """
    return filtered_records(records, stop_words).select("decade", "w1", "w2", F.col("match_count").cast("bigint").alias("c12"))


def decade_pairs(records: DataFrame, stop_words: DataFrame) -> DataFrame:
    """The first stage end to end: filter the corpus, roll up to decades, sum per pair."""
    return count_pairs(filtered_records(records, stop_words))
