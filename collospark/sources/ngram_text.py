"""Raw corpus values: split into record lines, classify, and type the good ones.

A value holds one or more records separated by newlines; a record is
``w1 SPACE w2 TAB year TAB match_count [TAB page_count TAB volume_count]``.
Splitting follows the rule of the corpus text format: a line is split on
tabs and its first field on single spaces, each dropping trailing empty items;
extra words and fields are ignored. A record is rejected, with the first
reason that applies, as

* ``short``: fewer than 2 words or 2 fields,
* ``bad_year``: the second field is not an ASCII integer within int range,
* ``short``: fewer than 3 fields,
* ``bad_count``: the third field is not an ASCII integer within bigint range.

Everything is built-in string functions, so it runs in generated code. Nearly all
records have the plain form ``PLAIN_RECORD``; one match tells so, and their parts are
cut without splitting the line. Only the others go through the whole rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark.functions.expressions import decade_of, parse_ascii_int

REJECT_REASONS = ("short", "bad_year", "bad_count")
#: A record that is surely accepted: two words, and numbers without a sign that are short enough for their types.
PLAIN_RECORD = r"\A[^ \t]++ [^ \t]++[^\t]*+\t[0-9]{1,9}+\t[0-9]{1,18}+(?:\t|\z)"


def split_ngram_values(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per non-empty line of each value: record_id, line_no (1-based), line, plus ``keep`` columns.

    Lines keep every character but the newline, including tabs, spaces and
    carriage returns; empty pieces vanish, and an empty value yields nothing.
    """
    keep = keep or []
    pieces = F.filter(F.split(F.col("value"), "\n", -1), lambda p: p != "")
    return (lines.select("record_id", *keep, F.posexplode(pieces).alias("_pos", "line"))
            .select("record_id", (F.col("_pos") + 1).cast("int").alias("line_no"), "line", *keep))


def _drop_trailing(text: F.Column, sep: str) -> F.Column:
    """Split on ``sep`` after removing trailing separators (trailing empty items vanish)."""
    return F.split(F.rtrim(text, F.lit(sep)), sep, -1)


def record_fields(line: F.Column) -> tuple[F.Column, F.Column, F.Column, F.Column]:
    """(words, fields, year, match_count) of one record line."""
    fields = _drop_trailing(line, "\t")
    words = _drop_trailing(F.get(fields, 0), " ")
    return words, fields, parse_ascii_int(F.get(fields, 1), "int"), parse_ascii_int(F.get(fields, 2), "bigint")


def record_reason(line: F.Column) -> F.Column:
    """Why a record line is rejected (short, bad_year, bad_count), or null when it is accepted."""
    words, fields, year, count = record_fields(line)
    nf, nw = F.size(fields), F.size(words)
    # An empty line's only field is "", which splits into one word.
    return (F.when(line.rlike(PLAIN_RECORD), F.lit(None).cast("string"))
            .when((nw < 2) | (nf < 2), F.lit("short"))
            .when(year.isNull(), F.lit("bad_year"))
            .when(nf < 3, F.lit("short"))
            .when(count.isNull(), F.lit("bad_count")))


def _part(text: F.Column, sep: str, number: int) -> F.Column:
    """The part with this number, from 1, of a text that has at least so many."""
    return F.substring_index(F.substring_index(text, sep, number), sep, -1)


def classify_records(record_lines: DataFrame) -> DataFrame:
    """Add w1, w2, year, match_count and ``reason`` (null for an accepted record)."""
    line = F.col("line")
    words, _, year, count = record_fields(line)
    names = _part(line, "\t", 1)
    either = lambda plain, other: F.when(line.rlike(PLAIN_RECORD), plain).otherwise(other)
    return record_lines.select("*", either(_part(names, " ", 1), F.get(words, 0)).alias("w1"), either(_part(names, " ", 2), F.get(words, 1)).alias("w2"),
                               either(_part(line, "\t", 2).try_cast("int"), year).alias("year"),
                               either(_part(line, "\t", 3).try_cast("bigint"), count).alias("match_count"), record_reason(line).alias("reason"))


def value_outcomes(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Per raw value: its number of record lines and of rejected ones, without exploding it."""
    pieces = F.filter(F.split(F.col("value"), "\n", -1), lambda p: p != "")
    reasons = F.transform(pieces, record_reason)
    return lines.select(*keep, F.size(pieces).cast("bigint").alias("records"),
                        F.size(F.filter(reasons, lambda r: r.isNotNull())).cast("bigint").alias("rejected"))


def accepted_records(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed records: record_id, line_no, w1, w2, year, match_count, decade (plus ``keep`` columns)."""
    return (classified.where(F.col("reason").isNull())
            .select("record_id", "line_no", *(keep or []), "w1", "w2", "year", "match_count")
            .withColumn("decade", decade_of("year")))


def rejected_records(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Malformed records: record_id, line_no, line, reason (plus ``keep`` columns)."""
    keep = keep or []
    return classified.where(F.col("reason").isNotNull()).select("record_id", "line_no", *keep, "line", "reason")


def parse_ngram_values(lines: DataFrame) -> DataFrame:
    """Split and classify raw values in one pass: every record line with its reason."""
    return classify_records(split_ngram_values(lines))


def read_ngram_sequencefile(spark, path: str, min_partitions: int | None = None) -> DataFrame:
    """Raw values from Hadoop SequenceFiles (a common container for such corpora): record_id, value.

    The key (a byte offset or record number) becomes ``record_id``; the Text
    value is the raw value that ``split_ngram_values`` takes. Spark has no
    built-in SequenceFile table source, so the files are read through
    ``SparkContext.sequenceFile`` and turned into a DataFrame on the executors;
    the records never pass through the driver.
    """
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("record_id", T.LongType()), T.StructField("value", T.StringType())])
    rdd = spark.sparkContext.sequenceFile(path, minSplits=min_partitions)
    return spark.createDataFrame(rdd.map(lambda kv: (int(kv[0]), str(kv[1]))), schema, verifySchema=False)
