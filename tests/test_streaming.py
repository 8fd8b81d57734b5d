"""Stream jobs end in the same state as the batch outputs, in one micro-batch or many."""

import os
import shutil

import pytest

from collospark.plans import ingest
from collospark.streaming import corpus_stream as cs
from tests.support import assert_same_rows, duck_frame, rerank_without_ties

CASES = [
    ("stream_reject_quarantine", cs.STREAM_REJECT_QUARANTINE_SQL),
    ("stream_decade_pair_counts", ingest.BUILD_DECADE_PAIRS_SQL),
    ("stream_ingest_monitor", cs.STREAM_INGEST_MONITOR_SQL),
    ("stream_collocations", ingest.EXTRACT_COLLOCATIONS_FROM_LINES_SQL),
]


def check(spark, tables, name, sql, expected_tables=None):
    actual = getattr(cs, name)(spark, tables).toPandas()
    expected = duck_frame(expected_tables or tables, sql)
    assert list(actual.columns) == list(expected.columns)
    if name == "stream_collocations":
        actual, expected = rerank_without_ties(actual), rerank_without_ties(expected)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_final_state_matches_batch(spark, small_tables, name, sql):
    check(spark, small_tables, name, sql)


@pytest.fixture(scope="module")
def split_tables(spark, tables_root, tmp_path_factory):
    """The odd tables with the raw values split into five files, arriving in shuffled order."""
    src = os.path.join(tables_root, "odd")
    out = tmp_path_factory.mktemp("split")
    lines = spark.read.parquet(os.path.join(src, "ngram_lines.parquet"))
    lines.repartition(5).write.parquet(str(out / "ngram_lines.parquet"))
    shutil.copy(os.path.join(src, "stop_words.parquet"), out / "stop_words.parquet")
    return str(out), src


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_many_batches_end_in_the_same_state(spark, split_tables, name, sql, monkeypatch):
    # Each file exceeds the limit, so that it forms a batch of its own.
    monkeypatch.setattr(cs, "BATCH_BYTES", 1)
    tables, src = split_tables
    check(spark, tables, name, sql, expected_tables=src)


def test_small_files_share_a_batch(spark, split_tables, tmp_path):
    seen = []
    cs.follow(cs.corpus_stream(spark, cs.table_stream_path(split_tables[0], "ngram_lines")), str(tmp_path), lambda values, batch: seen.append(batch))
    assert seen == [0]
