"""Standing tables: publishing results, merging and withdrawing batches, rescoring touched decades."""

import os

import pytest
from pyspark.sql import functions as F

from collospark.plans import ingest, upkeep
from collospark.plans.collocation import CollocationJob
from collospark.plans.corpus import EXTRACT_COLLOCATIONS_SQL, new_job
from collospark.plans.stages import StageStore
from collospark.sources.tables import read_ngram_lines, read_stop_words
from tests.support import assert_same_rows, duck, duck_frame, rerank_without_ties

COLS = ["decade", "npmi", "w1", "w2", "position"]


def rows(df):
    return sorted(tuple(r) for r in df.select(*COLS).collect())


def frame(spark, data):
    return spark.createDataFrame(data, upkeep.COLLOCATIONS)


def test_publish_inserts_updates_deletes_and_is_idempotent(spark, tmp_path):
    table = upkeep.collocations_table(spark, str(tmp_path / "table"))
    first = [(1970, 0.9, "a", "b", 1), (1970, 0.6, "c", "d", 2), (1980, 0.7, "e", "f", 1),
             (1990, 0.8, "g", "h", 1)]
    assert upkeep.publish_collocations(table, frame(spark, first))
    assert rows(upkeep.current_collocations(table)) == sorted(first)
    # 1970: one pair rescored, one dropped, one added; 1980 unchanged; 1990 loses every pair; 2000 is new.
    second = [(1970, 0.95, "a", "b", 1), (1970, 0.55, "x", "y", 2), (1980, 0.7, "e", "f", 1),
              (2000, 0.5, "p", "q", 1)]
    assert upkeep.publish_collocations(table, frame(spark, second))
    assert rows(upkeep.current_collocations(table)) == sorted(second)
    last = table.read().agg(F.max("attempt")).first()[0]
    assert {r.decade for r in table.read().where(F.col("attempt") == last).collect()} == {1970, 1990, 2000}
    assert not upkeep.publish_collocations(table, frame(spark, second))
    assert table.read().agg(F.max("attempt")).first()[0] == last


def test_publish_moves_positions(spark, tmp_path):
    table = upkeep.collocations_table(spark, str(tmp_path / "table"))
    upkeep.publish_collocations(table, frame(spark, [(1970, 0.9, "a", "b", 1), (1970, 0.8, "c", "d", 2)]))
    swapped = [(1970, 0.9, "a", "b", 2), (1970, 0.8, "c", "d", 1)]
    assert upkeep.publish_collocations(table, frame(spark, swapped))
    assert rows(upkeep.current_collocations(table)) == sorted(swapped)


def test_replaced_rows_are_not_read_again(spark, tmp_path):
    table = upkeep.collocations_table(spark, str(tmp_path / "table"))
    for score in (0.6, 0.7):
        upkeep.publish_collocations(table, frame(spark, [(1990, score, "red", "fox", 1), (None, score, "old", "owl", 1)]))
    standing = upkeep.current_collocations(table)
    # The files of the first version are corrupted on purpose.
    for part in min(tmp_path.glob("table/batch=0/attempt=*")).glob("*.parquet"):
        part.write_bytes(b"not a table")
    assert rows(standing) == [(1990, 0.7, "red", "fox", 1)]


def test_publish_query_equals_a_fresh_run(spark, small_tables):
    got = upkeep.publish_collocations_table(spark, small_tables).toPandas()
    want = duck_frame(small_tables, EXTRACT_COLLOCATIONS_SQL)
    assert_same_rows(rerank_without_ties(got[COLS]), rerank_without_ties(want[COLS]))


def test_publishing_a_finished_run_again_does_not_count_anew(spark, small_tables, tmp_path, monkeypatch):
    job, root = new_job(spark, "publish"), str(tmp_path / "table")
    first = rows(upkeep.publish_collocations_table(spark, small_tables, root, job))
    monkeypatch.setattr(job.store, "write", lambda *_, **__: pytest.fail("a stage was written again"))
    assert rows(upkeep.publish_collocations_table(spark, small_tables, root, job)) == first
    assert upkeep.collocations_table(spark, root).read().select("attempt").distinct().count() == 1
    assert rows(upkeep.publish_collocations_table(spark, small_tables, str(tmp_path / "other"), job)) == first


def lines_and_stop(spark, tables):
    return (read_ngram_lines(spark, tables, ["record_id", "shard", "arrived_at", "value"]),
            read_stop_words(spark, tables))


def test_arrival_batches_cover_every_value(spark, small_tables):
    lines, _ = lines_and_stop(spark, small_tables)
    batches = upkeep.arrival_batches(lines, upkeep.dt.timedelta(days=1))
    assert batches[0][0] is None and all(a < b for a, b in batches[1:])
    assert all(b1 == a2 for (_, b1), (a2, _) in zip(batches, batches[1:]))
    total = sum(upkeep.in_window(lines, a, b).count() for a, b in batches)
    assert total == lines.count()


def test_upsert_batches_equal_whole_table_counts(spark, tables_root, tmp_path):
    for folder in ("sf0.001", "odd"):
        tables = os.path.join(tables_root, folder)
        got = upkeep.upsert_decade_pair_counts(spark, tables, str(tmp_path / folder),
                                               interval=upkeep.dt.timedelta(hours=18)).toPandas()
        want = duck_frame(tables, ingest.BUILD_DECADE_PAIRS_SQL)
        assert_same_rows(got, want)


def test_upsert_resumes_without_counting_a_batch_twice(spark, small_tables, tmp_path):
    lines, stop = lines_and_stop(spark, small_tables)
    batches = upkeep.arrival_batches(lines, upkeep.dt.timedelta(hours=12))
    assert len(batches) >= 3
    root = str(tmp_path / "pairs")
    stopped = upkeep.PairCountUpkeep(spark, root, stop)
    for start, end in batches[:2]:
        stopped.merge(upkeep.in_window(lines, start, end), end)
    # The run stopped while it wrote the third batch: only a few of its values are there.
    start, end = batches[2]
    stopped.merge(upkeep.in_window(lines, start, end).limit(5), end)
    restarted = upkeep.PairCountUpkeep(spark, root, stop)
    restarted.merge_all(lines, upkeep.dt.timedelta(hours=12))
    restarted.merge_all(lines, upkeep.dt.timedelta(hours=12))
    got = restarted.current().toPandas()
    want = duck_frame(small_tables, ingest.BUILD_DECADE_PAIRS_SQL)
    assert_same_rows(got, want)
    rejected = restarted.rejected()
    assert rejected.count() == duck_frame(small_tables, ingest.REJECTED_NGRAM_RECORDS_SQL).shape[0]
    assert rejected.groupBy("record_id", "line_no").count().where(F.col("count") > 1).count() == 0


def test_incremental_collocations_equal_a_whole_run(spark, tables_root, tmp_path):
    for folder in ("sf0.001", "odd"):
        tables = os.path.join(tables_root, folder)
        got = upkeep.incremental_collocations(spark, tables, str(tmp_path / folder),
                                              interval=upkeep.dt.timedelta(days=1)).toPandas()
        want = duck_frame(tables, ingest.EXTRACT_COLLOCATIONS_FROM_LINES_SQL)
        assert_same_rows(rerank_without_ties(got[COLS]), rerank_without_ties(want[COLS]))


def test_incremental_tracks_touched_decades_and_resumes(spark, small_tables, tmp_path):
    lines, stop = lines_and_stop(spark, small_tables)
    root = str(tmp_path / "inc")
    interval = upkeep.dt.timedelta(days=1)
    stopped = upkeep.CollocationUpkeep(spark, root, stop)
    first = upkeep.arrival_batches(lines, interval)[0]
    # Stopped after merging the first batch's counts, before rescoring its decades.
    stopped.pairs.merge(upkeep.in_window(lines, *first), first[1])
    restarted = upkeep.CollocationUpkeep(spark, root, stop)
    got = restarted.run(lines, interval).toPandas()
    want = duck_frame(small_tables, ingest.EXTRACT_COLLOCATIONS_FROM_LINES_SQL)
    assert_same_rows(rerank_without_ties(got[COLS]), rerank_without_ties(want[COLS]))
    touched = restarted.pairs.touched_decades().toPandas()
    batches = upkeep.arrival_batches(lines, interval)
    assert set(touched.batch) <= {end for _, end in batches}
    con = duck(small_tables)
    path = os.path.join(small_tables, "ngram_lines.parquet")
    for start, end in batches:
        con.execute(f"CREATE OR REPLACE VIEW ngram_lines AS SELECT * FROM read_parquet('{path}') "
                    f"WHERE epoch_us(arrived_at) > {start or 0} AND epoch_us(arrived_at) <= {end}")
        want_decades = set(con.execute(ingest.BUILD_DECADE_PAIRS_SQL).df().decade)
        assert set(touched[touched.batch == end].decade) == want_decades


def test_values_that_arrive_later_in_a_merged_interval_are_merged(spark, tmp_path):
    at = upkeep.dt.datetime(2026, 3, 2, 8)
    # The last value arrives at the same time as the one before it, but only after the first run.
    values = [(i, "s", at + upkeep.dt.timedelta(hours=min(i, 1)), f"red fox\t1990\t{i + 1}") for i in range(3)]
    lines = spark.createDataFrame(values, "record_id bigint, shard string, arrived_at timestamp, value string").coalesce(1)
    stop = spark.createDataFrame([("the",)], "word string")
    table = upkeep.PairCountUpkeep(spark, str(tmp_path / "table"), stop)
    table.merge_all(lines.where("record_id < 2"), upkeep.dt.timedelta(days=1))
    table.merge_all(lines, upkeep.dt.timedelta(days=1))
    assert [tuple(r) for r in table.current().collect()] == [(1990, "red", "fox", 6)]


def test_a_pass_over_many_batches_that_stopped_half_way_is_repeated(spark, tmp_path, monkeypatch):
    # Values made up for the test.
    at = upkeep.dt.datetime(2026, 3, 2, 8)
    lines = spark.createDataFrame([(i, "s", at + upkeep.dt.timedelta(days=i), f"red fox\t1990\t{10 ** i}\nbad") for i in range(5)],
                                  "record_id bigint, shard string, arrived_at timestamp, value string")
    table = upkeep.PairCountUpkeep(spark, str(tmp_path / "table"), spark.createDataFrame([("the",)], "word string"))
    # The first and the fourth day were written when the run stopped, the others were not.
    whole = table.changes.write_each
    with monkeypatch.context() as stopped:
        stopped.setattr(table.changes, "write_each", lambda rows: whole(rows.where(F.dayofmonth(F.timestamp_micros("batch")).isin(2, 5))))
        stopped.setattr(table.finished, "write", lambda *_: None)
        table.merge_all(lines)
    assert len(table.known_batches()) == 2
    for _ in range(2):
        table.merge_all(lines)
        assert [tuple(r) for r in table.current().collect()] == [(1990, "red", "fox", 11111)]
        assert len(table.known_batches()) == 5 and table.rejected().count() == 5
    # The first whole pass wrote all days at once, the second one only the last day again.
    assert table.changes.newest("batch").select("attempt").distinct().count() == 2


def kept_pairs(frame):
    return {(int(r.decade), r.w1, r.w2): r.npmi for r in frame.itertuples()}


def test_withdrawn_copies_leave_no_trace(spark, tables_root, tmp_path):
    for folder in ("sf0.001", "odd"):
        tables = os.path.join(tables_root, folder)
        got = upkeep.withdraw_resent_values(spark, tables, str(tmp_path / folder)).toPandas()
        want = duck_frame(tables, upkeep.WITHDRAW_RESENT_VALUES_SQL)
        assert_same_rows(rerank_without_ties(got[COLS]), rerank_without_ties(want[COLS]))


def test_withdrawing_again_and_pairs_with_a_record_left(spark, tmp_path):
    at = upkeep.dt.datetime(2026, 3, 2, 8)
    texts = ["red fox\t1990\t4\ngrey owl\t1990\t0", "red fox\t1990\t4\ngrey owl\t1990\t0", "red fox\t1990\t4", "red fox\t1990\t4"]
    lines = spark.createDataFrame([(i, "s", at + upkeep.dt.timedelta(hours=3 - i), t) for i, t in enumerate(texts)],
                                  "record_id bigint, shard string, arrived_at timestamp, value string")
    table = upkeep.PairCountUpkeep(spark, str(tmp_path / "table"), spark.createDataFrame([("the",)], "word string"))
    table.merge_all(lines)
    for _ in range(2):
        table.withdraw_copies(lines)
        assert sorted(tuple(r) for r in table.current().collect()) == [(1990, "grey", "owl", 0), (1990, "red", "fox", 8)]
        assert sorted((r.record_id, r.stays) for r in table.withdrawn.newest("batch").collect()) == [(0, 1), (2, 3)]


def test_copies_are_sought_once_and_odd_values_stay(spark, tmp_path):
    at = upkeep.dt.datetime(2026, 3, 2, 8)
    # Values made up for the test: a row that comes twice, its copy, two without text and one without a time.
    values = [(0, at, "red fox\t1990\t4"), (0, at, "red fox\t1990\t4"), (1, at + upkeep.dt.timedelta(hours=1), "red fox\t1990\t4"),
              (2, at, None), (3, at, None), (4, None, "red fox\t1990\t4")]
    lines = spark.createDataFrame([(i, "s", t, text) for i, t, text in values], "record_id bigint, shard string, arrived_at timestamp, value string")
    table = upkeep.PairCountUpkeep(spark, str(tmp_path / "table"), spark.createDataFrame([("the",)], "word string"))
    table.merge_all(lines)
    read = spark.sparkContext.accumulator(0)
    counted = F.udf(lambda text: read.add(1) or text, "string").asNondeterministic()
    table.withdraw_copies(lines.where("arrived_at is not null").withColumn("value", counted("value")))
    assert read.value == 2 * 5
    assert [(r.record_id, r.stays) for r in table.withdrawn.newest("batch").collect()] == [(1, 0)]
    assert [tuple(r) for r in table.current().collect()] == [(1990, "red", "fox", 8)]


def test_daily_changes_replay_to_each_days_collocations(spark, small_tables):
    log = upkeep.daily_collocation_changes(spark, small_tables).toPandas()
    con = duck(small_tables)
    path = os.path.join(small_tables, "ngram_lines.parquet")
    days = [d for d, in con.execute("SELECT DISTINCT CAST(arrived_at AS DATE) AS d FROM ngram_lines ORDER BY d").fetchall()]
    state = set()
    assert set(log.arrival_date) <= set(days) and len(days) > 1
    for day in days:
        con.execute(f"CREATE OR REPLACE VIEW ngram_lines AS SELECT * FROM read_parquet('{path}') WHERE CAST(arrived_at AS DATE) <= DATE '{day}'")
        want = kept_pairs(con.execute(ingest.EXTRACT_COLLOCATIONS_FROM_LINES_SQL).df())
        today = log[log.arrival_date == day]
        entered, left = (kept_pairs(today[today.change == c]) for c in ("entered", "left"))
        assert not entered.keys() & state and left.keys() <= state
        state = (state | entered.keys()) - left.keys()
        assert state == want.keys()
        assert all(abs(score - want[pair]) < 1e-9 for pair, score in entered.items())


def test_piled_up_batches_are_rescored_together(spark, tmp_path, monkeypatch):
    # Values made up for the test; on the third day no decade but 1990 gets any, and on the fifth none is readable.
    days = ["red fox\t1990\t4\nred owl\t1990\t1\nold owl\t1990\t2\nsea bird\t1980\t3\nsea fish\t1980\t1", "red owl\t1990\t9\nsea bird\t1980\t1\nbig fish\t1980\t5",
            "old fox\t1990\t7\nold owl\t1990\t1", "red fox\t1990\t30\nsea fish\t1980\t20\nfar sea\t1970\t2", "unreadable", "big bird\t1980\t2\nold red\t1990\t1"]
    at = upkeep.dt.datetime(2026, 3, 2, 8)
    lines = spark.createDataFrame([(i, "s", at + upkeep.dt.timedelta(days=i), text) for i, text in enumerate(days)],
                                  "record_id bigint, shard string, arrived_at timestamp, value string")
    stop = spark.createDataFrame([("the",)], "word string")
    calls, logs, rescore = [], [], upkeep.collocations_after
    monkeypatch.setattr(upkeep, "collocations_after", lambda changes, batches, *rest: calls.append(len(batches)) or rescore(changes, batches, *rest))
    for together in (16, 2):
        monkeypatch.setattr(upkeep, "BATCHES_AT_ONCE", together)
        table = upkeep.CollocationUpkeep(spark, str(tmp_path / str(together)), stop, log_changes=True)
        kept = rows(table.run(lines))
        logs.append((kept, sorted(tuple(r) for r in table.changes().collect())))
    assert calls == [5, 2, 2, 1]
    assert logs[0] == logs[1] and {r[4] for r in logs[0][1]} == {"entered", "left"}


def test_a_half_written_marker_does_not_block_a_restart(spark, tmp_path):
    store = StageStore(spark, str(tmp_path))
    (tmp_path / "numbers" / "_committed").mkdir(parents=True)
    store.write("numbers", spark.range(3))
    assert StageStore(spark, str(tmp_path)).read("numbers").count() == 3


def test_a_run_folder_keeps_its_settings(spark, tmp_path):
    CollocationJob(spark, str(tmp_path), 0.5, 0.2)
    CollocationJob(spark, str(tmp_path), 0.5, 0.2)
    with pytest.raises(ValueError, match="other settings"):
        CollocationJob(spark, str(tmp_path), 0.1, 0.2)
