"""Raw corpus parsing: hand-built lines for every rule, and DuckDB checks over the tables."""

import os
from itertools import product

import pytest
from pyspark.sql import types as T

from collospark.plans import ingest
from collospark.sources import ngram_text
from collospark.sources.ngram_text import accepted_records, classify_records, split_ngram_values
from tests.support import assert_same_rows, rerank_without_ties, duck_frame

LINES_SCHEMA = T.StructType([T.StructField("record_id", T.LongType()), T.StructField("value", T.StringType())])

# Each value is one record line and the outcome the parsing rules give it.
CASES = [
    ("new york\t1975\t3\t2\t1", None),
    ("new york\t1975\t3", None),
    ("new york city\t1975\t3", None),
    ("new  york\t1975\t3", None),
    (" york\t1975\t3", None),
    ('" *\t1975\t3', None),
    ("new \t1975\t3", "short"),
    ("york\t1975\t3", "short"),
    ("new york\t1975", "short"),
    ("new york\t1975\t\t", "short"),
    ("new york", "short"),
    ("york\tabc\t3", "short"),
    ("new york\tabc\t3", "bad_year"),
    ("new york\tabc", "bad_year"),
    ("the car\tabc\t3", "bad_year"),
    ("new york\t 1975\t3", "bad_year"),
    ("new york\t1975\tx", "bad_count"),
    ("the car\t1975\tx", "bad_count"),
    ("new york\t1975\t3000000000", None),
    ("new york\t1975\t3\r", "bad_count"),
    ("new york\t99999999999\t3", "bad_year"),
    ("new york\t+1975\t-3", None),
    ("new york\t19.5\t3", "bad_year"),
    ("new york\t1975\t3.0", "bad_count"),
]


def test_reject_reasons(spark):
    lines = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], LINES_SCHEMA)
    got = {r["record_id"]: r["reason"] for r in classify_records(split_ngram_values(lines)).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(CASES)}


def test_words_and_numbers(spark):
    lines = spark.createDataFrame([(0, "new  york\t1975\t3"), (1, " york\t-15\t+7\t1"),
                                   (2, "a b c\t2009\t3000000000")], LINES_SCHEMA)
    rows = {r["record_id"]: r for r in accepted_records(classify_records(split_ngram_values(lines))).collect()}
    assert (rows[0]["w1"], rows[0]["w2"], rows[0]["year"], rows[0]["decade"]) == ("new", "", 1975, 1970)
    assert (rows[1]["w1"], rows[1]["w2"], rows[1]["decade"], rows[1]["match_count"]) == ("", "york", -10, 7)
    assert (rows[2]["w2"], rows[2]["match_count"]) == ("b", 3000000000)


def test_splitting_values(spark):
    lines = spark.createDataFrame([(0, "a b\t1\t1\n\nc d\t2\t2\n"), (1, ""), (2, "\n\n"), (3, "x y\t1\t1\r\n")],
                                  LINES_SCHEMA)
    got = sorted((r["record_id"], r["line_no"], r["line"]) for r in split_ngram_values(lines).collect())
    assert got == [(0, 1, "a b\t1\t1"), (0, 2, "c d\t2\t2"), (3, 1, "x y\t1\t1\r")]


SQL_CASES = [
    ("split_ngram_values_table", ingest.SPLIT_NGRAM_VALUES_SQL),
    ("parse_ngram_records", ingest.PARSE_NGRAM_RECORDS_SQL),
    ("rejected_ngram_records", ingest.REJECTED_NGRAM_RECORDS_SQL),
    ("reject_counts_by_shard", ingest.REJECT_COUNTS_BY_SHARD_SQL),
    ("build_decade_pairs", ingest.BUILD_DECADE_PAIRS_SQL),
    ("extract_collocations_from_lines", ingest.EXTRACT_COLLOCATIONS_FROM_LINES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_reference_sql(spark, tables_root, folder, name, sql):
    tables = os.path.join(tables_root, folder)
    actual = getattr(ingest, name)(spark, tables).toPandas()
    expected = duck_frame(tables, sql)
    assert list(actual.columns) == list(expected.columns)
    if name in ('extract_collocations_from_lines',):
        actual, expected = rerank_without_ties(actual), rerank_without_ties(expected)
    assert_same_rows(actual, expected)


def test_sequencefile_values_parse_like_table_values(spark, tmp_path):
    from collospark.sources.ngram_text import parse_ngram_values, read_ngram_sequencefile

    # Made-up raw values: two records, a blank line, a malformed record and an empty value.
    values = [(0, "dog barks\t1975\t3\t2\t1\n\ncat purrs\t1983\t7"), (61, "lonely\t1990\t1"), (80, "")]
    path = str(tmp_path / "seq")
    spark.sparkContext.parallelize(values, 2).saveAsSequenceFile(path)
    read = read_ngram_sequencefile(spark, path)
    assert sorted(tuple(r) for r in read.collect()) == sorted(values)
    typed = sorted((r.record_id, r.line_no, r.w1, r.w2, r.year, r.match_count, r.reason)
                   for r in parse_ngram_values(read).collect())
    assert typed == [(0, 1, "dog", "barks", 1975, 3, None), (0, 2, "cat", "purrs", 1983, 7, None),
                     (61, 1, "lonely", None, 1990, 1, "short")]


def test_strict_run_blockers_match_sql(spark, tables_root):
    for folder in ("sf0.001", "odd"):
        tables = os.path.join(tables_root, folder)
        want = duck_frame(tables, ingest.STRICT_RUN_BLOCKERS_SQL)
        assert len(want) > 0
        assert_same_rows(ingest.strict_run_blockers(spark, tables).toPandas(), want)


# Made-up raw values; the unreadable count stands beside a stop word, so it stops no run.
SOUND = ["red fox\t1990\t4\ngrey owl\t1990\t2", "the car\t1990\tx", "lonely\t1990\t1"]


def test_a_strict_run_stops_before_it_writes(spark, tmp_path):
    stop = spark.createDataFrame([("The",)], "word string")
    bad = spark.createDataFrame(list(enumerate(SOUND + ["blue jay\t199O\t3", "blue jay\t1990\t3.5"])), LINES_SCHEMA)
    folder = tmp_path / "run"
    with pytest.raises(ValueError, match="record 3, line 1: bad_year: 'blue jay"):
        ingest.extract_from_values(spark, bad, stop, str(folder), on_error="fail")
    with pytest.raises(ValueError, match="min_npmi"):
        ingest.extract_from_values(spark, bad, stop, str(folder), min_npmi="high")
    assert not folder.exists()
    sound = spark.createDataFrame(list(enumerate(SOUND)), LINES_SCHEMA)
    strict = ingest.extract_from_values(spark, sound, stop, str(folder), on_error="fail")
    assert sorted(strict.collect()) == sorted(ingest.extract_from_values(spark, bad.where("record_id < 3"), stop).collect()) != []


def test_a_stopped_run_goes_on_without_its_input(spark, tmp_path, small_tables):
    whole = ingest.extract_collocations_from_lines(spark, small_tables, work_dir=str(tmp_path / "run"))
    again = ingest.extract_from_values(spark, spark.createDataFrame([], LINES_SCHEMA), None, str(tmp_path / "run"))
    assert again.count() == whole.count() > 0


def test_without_a_list_common_english_words_are_dropped(spark):
    lines = spark.createDataFrame([(1, "The fox\t1990\t4\nred fox\t1990\t5\ngrey owl\t1990\t7")], LINES_SCHEMA)
    assert {(r.w1, r.w2) for r in ingest.extract_from_values(spark, lines, min_npmi=-1).collect()} == {("red", "fox"), ("grey", "owl")}


def test_plain_records_are_read_as_the_whole_rule_reads_them(spark, monkeypatch):
    # Lines made up for the test, with malformed ones among them.
    names, numbers = ["a b", "a", "a  b", " a b", "a b ", "a b c", "", "a b\r"], ["1990", "+5", "-5", "", "x", "2147483648", "0000000005", "99999999999999999999", "1 "]
    lines = ["\t".join(p) for n in (0, 1, 2) for p in product(names, *[numbers] * n)] + ["a b\t1990\t7\t1\t1", "a b\t1990\t7\t\t"]
    frame = spark.createDataFrame([(i, 1, line) for i, line in enumerate(lines)], "record_id bigint, line_no int, line string")
    got = ngram_text.classify_records(frame).collect()
    monkeypatch.setattr(ngram_text, "PLAIN_RECORD", "(?!)")
    assert got == ngram_text.classify_records(frame).collect()
    assert {r.reason for r in got} == {None, *ngram_text.REJECT_REASONS}
