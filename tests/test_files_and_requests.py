"""Result files, text stage round trips, resuming a stopped run, and threshold requests."""

import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from collospark.plans import corpus, files
from collospark.plans.collocation import CollocationJob
from collospark.sources.stage_files import read_stage_table, write_stage_table
from tests.support import assert_same_rows, duck_frame


def java_double_text(x: float) -> str:
    """Brute-force reference: the shortest round-trip digits, laid out as Java prints a double."""
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        s = repr(x)
        return s if "." in s else s + ".0"
    sign, digits, exp = Decimal(repr(x)).as_tuple()
    digits = "".join(map(str, digits)).rstrip("0") or "0"
    exponent = exp + len("".join(map(str, Decimal(repr(x)).as_tuple()[1]))) - 1
    mantissa = digits[0] + "." + (digits[1:] or "0")
    return ("-" if sign else "") + f"{mantissa}E{exponent}"


def test_double_text_matches_java_layout(spark):
    values = [0.58496250072, 1.0, 9e-4, 2.0, 12.5, 0.25, -0.8, -0.1, 1e7, 1234567.0, 0.001, 1e-5,
              0.30000000000000004, -1.261859507142915, 123456789.0, 2.2250738585072014e-308]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.selectExpr("cast(x as string)").collect()]
    assert got == [java_double_text(v) for v in values]


PAIRS = T.StructType([T.StructField("decade", T.IntegerType()), T.StructField("w1", T.StringType()),
                      T.StructField("w2", T.StringType()), T.StructField("c12", T.LongType())])


def test_text_stage_round_trip_keeps_odd_words(spark, tmp_path):
    # Made-up words with quotes, backslashes, empty words and non-ASCII text.
    rows = [(1970, '"', "a\\b", 3), (1970, "", "x", 1), (1980, "café", "café", 2),
            (1990, "中文", "\U0001f600", 4000000000), (1990, "a,b", " ", 1)]
    df = spark.createDataFrame(rows, PAIRS)
    path = str(tmp_path / "pairs")
    write_stage_table(df, path, "pairs")
    back = sorted(tuple(r) for r in read_stage_table(spark, path, "pairs").collect())
    assert back == sorted(rows)


def test_stage_round_trip_equals_pairs(spark, small_tables):
    back = files.stage_table_round_trip(spark, small_tables).toPandas()
    expected = duck_frame(small_tables, corpus.COUNT_PAIRS_SQL)
    assert_same_rows(back, expected)


def test_result_files_are_in_rank_order(spark, small_tables):
    lines = files.write_collocation_files(spark, small_tables).toPandas()
    ranked = corpus.extract_collocations(spark, small_tables).toPandas()
    expected = {(r.decade, r.position): f"{r.decade}\t{java_double_text(r.npmi)}\t{r.w1}\t{r.w2}"
                for r in ranked.itertuples()}
    got = {(r.decade, r.line_no): r.line for r in lines.itertuples()}
    assert got == expected


RECORDS = T.StructType([T.StructField("w1", T.StringType()), T.StructField("w2", T.StringType()),
                        T.StructField("year", T.IntegerType()), T.StructField("match_count", T.LongType())])
STOP = T.StructType([T.StructField("word", T.StringType()), T.StructField("category", T.StringType())])

# A small golden corpus: case and stop words in the 1970s, c12 > n in the 1980s, a negative total in the 1990s.
GOLDEN = [("new", "york", 1975, 1), ("new", "york", 1977, 2), ("new", "car", 1971, 1), ("red", "car", 1979, 1),
          ("red", "wine", 1970, 2), ("New", "York", 1972, 1), ("old", "car", 1973, 1), ("The", "car", 1974, 9),
          ("car", "of", 1974, 9), ("new", "york", 1980, 5), ("new", "car", 1981, 1), ("red", "car", 1989, 1),
          ("hot", "tea", 1990, 3), ("hot", "milk", 1991, 1), ("cold", "tea", 1992, 2), ("cold", "milk", 1999, 2)]
GOLDEN_KEPT = {(1970, "New", "York"): 1.0, (1970, "red", "wine"): 0.630930, (1970, "new", "york"): 0.584963,
               (1980, "new", "york"): 1.356915, (1980, "red", "car"): 0.369070,
               (1990, "cold", "tea"): -1.321928, (1990, "hot", "tea"): -1.775660}


def golden(spark):
    return (spark.createDataFrame(GOLDEN, RECORDS),
            spark.createDataFrame([("the", "core"), ("of", "core")], STOP))


def test_golden_corpus(spark, tmp_path):
    records, stop = golden(spark)
    job = CollocationJob(spark, str(tmp_path / "run"), 0.5, 0.2)
    got = {(r.decade, r.w1, r.w2): (r.npmi, r.position) for r in job.run(records, stop).collect()}
    assert set(got) == set(GOLDEN_KEPT)
    for key, score in GOLDEN_KEPT.items():
        assert got[key][0] == pytest.approx(score, abs=1e-6)
    assert [k for k, _ in sorted(got.items(), key=lambda kv: (kv[0][0], kv[1][1]))] == [
        (1970, "New", "York"), (1970, "red", "wine"), (1970, "new", "york"),
        (1980, "new", "york"), (1980, "red", "car"), (1990, "cold", "tea"), (1990, "hot", "tea")]
    units = {r.decade: r.npmi_units for r in job.decade_totals().collect()}
    assert units == {1970: 198959, 1980: 46413, 1990: -447502}


def test_resume_after_a_stop_gives_the_same_rows(spark, tmp_path):
    records, stop = golden(spark)
    whole = {tuple(r) for r in CollocationJob(spark, str(tmp_path / "a"), 0.5, 0.2).run(records, stop).collect()}
    first = CollocationJob(spark, str(tmp_path / "b"), 0.5, 0.2)
    first.run(records, stop, stop_after="pairs_c1")
    # A stage stopped half way leaves an attempt without a commit marker.
    first.pairs().limit(2).write.parquet(str(tmp_path / "b" / "scores" / "attempt-stopped"))
    again = CollocationJob(spark, str(tmp_path / "b"), 0.5, 0.2)
    resumed = [tuple(r) for r in again.run(None, None).collect()]
    assert len(resumed) == len(set(resumed))
    assert set(resumed) == whole


def test_violations_fail_when_asked(spark, tmp_path):
    rows = [("x", "y", 1970, 0), ("u", "v", 1970, 1)]
    records = spark.createDataFrame(rows, RECORDS)
    stop = spark.createDataFrame([], STOP)
    job = CollocationJob(spark, str(tmp_path / "f"), 0.5, 0.2, on_violation="fail")
    with pytest.raises(Exception):
        job.run(records, stop)
    lenient = CollocationJob(spark, str(tmp_path / "g"), 0.5, 0.2)
    scores = {(r.w1, r.w2): r.npmi for r in lenient.scores(records, stop).collect()}
    assert scores[("x", "y")] is None


def test_thresholds_are_checked_first(spark, tmp_path):
    for bad in (None, float("nan"), "abc", float("inf")):
        with pytest.raises(ValueError):
            CollocationJob(spark, str(tmp_path / "t"), bad, 0.2)


def test_write_collocations_ranks_and_writes_each_decade(spark, tmp_path):
    from collospark.sources.stage_files import read_collocation_files, write_collocations

    kept = spark.createDataFrame([(1970, 0.6, "b", "c"), (1970, 0.9, "a", "b"), (1970, 0.6, "a", "z"),
                                  (1980, 0.5, "x", "y")], "decade int, npmi double, w1 string, w2 string")
    path = str(tmp_path / "out")
    write_collocations(kept, path)
    got = sorted(tuple(r) for r in read_collocation_files(spark, path).collect())
    assert got == [(1970, 1, "1970\t0.9\ta\tb"), (1970, 2, "1970\t0.6\ta\tz"), (1970, 3, "1970\t0.6\tb\tc"),
                   (1980, 1, "1980\t0.5\tx\ty")]
