"""Stage tables as headerless, unquoted tab-separated text, and per-decade result files.

Text stages keep every word as is: quotes, backslashes, empty words and
non-ASCII text survive the round trip because lines are joined with
``concat_ws`` and split on the tab, never passed through a CSV quoting layer.
Words holding a tab or a line break cannot be stored this way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from collospark.functions.expressions import java_double_text
from collospark.operators.joins import join_small

# Column layout of each stage table, in file order.
STAGE_SCHEMAS = {
    "pairs": T.StructType([
        T.StructField("decade", T.IntegerType()), T.StructField("w1", T.StringType()),
        T.StructField("w2", T.StringType()), T.StructField("c12", T.LongType())]),
    "pairs_c1": T.StructType([
        T.StructField("decade", T.IntegerType()), T.StructField("w1", T.StringType()),
        T.StructField("w2", T.StringType()), T.StructField("c12", T.LongType()),
        T.StructField("c1", T.LongType())]),
    "scores": T.StructType([
        T.StructField("decade", T.IntegerType()), T.StructField("w1", T.StringType()),
        T.StructField("w2", T.StringType()), T.StructField("npmi", T.DoubleType())]),
}

# Lines per result file; a file is read back whole, so this bounds one row's size.
LINES_PER_FILE = 100000


def _field_text(field: T.StructField) -> F.Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.DoubleType):
        return F.coalesce(java_double_text(c), F.lit("NaN"))
    return c.cast("string")


def write_stage_table(df: DataFrame, path: str, stage: str) -> None:
    """Save a stage relation as ``col TAB col ...`` lines; a null score is written as NaN."""
    schema = STAGE_SCHEMAS[stage]
    line = F.concat_ws("\t", *[_field_text(f) for f in schema.fields])
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_stage_table(spark: SparkSession, path: str, stage: str) -> DataFrame:
    """Read a text stage back with its explicit schema; ``NaN`` scores read as null."""
    schema = STAGE_SCHEMAS[stage]
    parts = F.split(F.col("value"), "\t", -1)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.get(parts, i)
        if isinstance(f.dataType, T.StringType):
            cols.append(raw.alias(f.name))
        elif isinstance(f.dataType, T.DoubleType):
            cols.append(F.when(raw != "NaN", raw.try_cast("double")).alias(f.name))
        else:
            cols.append(raw.try_cast(f.dataType.simpleString()).alias(f.name))
    return spark.read.text(path).select(*cols)


def collocation_line(df: DataFrame) -> F.Column:
    """``decade TAB npmi TAB w1 TAB w2`` with the score as its shortest decimal text."""
    return F.concat_ws("\t", F.col("decade").cast("string"), java_double_text("npmi"), F.col("w1"), F.col("w2"))


def write_collocation_files(ranked: DataFrame, path: str) -> None:
    """One ``decade=<d>`` folder per decade, holding its lines in position order.

    The rows are range-sorted by (decade, position) across tasks; each task
    writes its slice of a decade into that decade's folder, and file names
    follow task order, so reading a folder's files in name order gives the
    decade's lines in rank order. No task ever holds a whole decade.
    """
    ordered = (ranked.select("decade", "position", collocation_line(ranked).alias("line"))
               .orderBy("decade", "position")
               .sortWithinPartitions("decade", "position"))
    (ordered.select("decade", "line").write.mode("errorifexists")
     .option("maxRecordsPerFile", LINES_PER_FILE)
     .partitionBy("decade").text(path))


def read_collocation_files(spark: SparkSession, path: str) -> DataFrame:
    """Read result folders back: decade (from the folder), line_no (1-based within the decade) and line."""
    files = (spark.read.text(path, wholetext=True)
             .select(F.col("decade").cast("int").alias("decade"),
                     F.input_file_name().alias("_file"), F.col("value")))
    lines = files.select("decade", "_file", F.posexplode(
        F.filter(F.split(F.col("value"), "\n", -1), lambda x: x != "")).alias("_idx", "line"))
    per_file = lines.groupBy("decade", "_file").agg(F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("decade").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    per_file = per_file.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    numbered = join_small(lines, per_file.select("decade", "_file", "_before"), ["decade", "_file"])
    return numbered.select("decade", (F.col("_before") + F.col("_idx") + 1).cast("int").alias("line_no"), "line")


def write_collocations(collocations: DataFrame, path: str, order: str = "numeric") -> None:
    """Write kept pairs (decade, npmi, w1, w2) as per-decade folders of ranked lines.

    Rows that carry no ``position`` yet are numbered first, by score as a
    number (``order="numeric"``) or as text (``order="text"``).
    """
    from collospark.operators.selection import order_collocations

    ranked = collocations if "position" in collocations.columns else order_collocations(collocations, order)
    write_collocation_files(ranked, path)
