"""The stop-word filter: a record goes if either word, lower-cased, is a stop word."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark.functions.expressions import fold_case
from collospark.operators.joins import fits_broadcast


def stop_word_set(stop_words: DataFrame) -> DataFrame:
    """Distinct lower-cased stop words with how many list entries map to each.

    Lower-casing is Unicode default case mapping; nothing is trimmed, so an entry
    with a trailing space keeps it and matches no corpus word.
    """
    return (stop_words.where(F.col("word").isNotNull())
            .groupBy(fold_case("word").alias("word"))
            .agg(F.count(F.lit(1)).alias("entries")))


def remove_stopword_pairs(records: DataFrame, stop_words: DataFrame, w1: str = "w1", w2: str = "w2") -> DataFrame:
    """Drop every row whose first or second word is a stop word, ignoring case.

    Survivors keep their case and all their columns. The stop set is anti-joined
    twice, once per word position. A list of normal size is broadcast, so the
    corpus is never shuffled for this; an unusually large list falls back to two
    shuffle anti-joins.
    """
    stop = stop_word_set(stop_words).select(F.col("word").alias("_stop_word"))
    small = fits_broadcast(stop)
    side = F.broadcast(stop) if small else stop
    kept = records.join(side, fold_case(w1) == F.col("_stop_word"), "left_anti")
    return kept.join(side, fold_case(w2) == F.col("_stop_word"), "left_anti")


def mark_stop_rows(records: DataFrame, stop_words: DataFrame, w1: str = "w1", w2: str = "w2",
                   flag: str = "is_stop") -> DataFrame:
    """Keep every row and add a boolean ``flag``: true when either word is a stop word."""
    stop = stop_word_set(stop_words).select(F.col("word").alias("_stop_word"))
    side = F.broadcast(stop) if fits_broadcast(stop) else stop
    one = side.select(F.col("_stop_word").alias("_s1"), F.lit(True).alias("_h1"))
    two = side.select(F.col("_stop_word").alias("_s2"), F.lit(True).alias("_h2"))
    marked = (records.join(one, fold_case(w1) == F.col("_s1"), "left")
              .join(two, fold_case(w2) == F.col("_s2"), "left"))
    return (marked.withColumn(flag, F.coalesce(F.col("_h1"), F.lit(False)) | F.coalesce(F.col("_h2"), F.lit(False)))
            .drop("_s1", "_h1", "_s2", "_h2"))
