"""Measured sizes of tables before a broadcast, and scores whose last bits matter."""

import math

from pyspark.sql import functions as F

from collospark.operators.joins import estimated_bytes, fits_broadcast
from collospark.operators.scores import decade_npmi_totals, with_npmi


def test_large_arrays_are_not_broadcast(spark):
    few = spark.range(100)
    long_arrays = few.select("id", F.sequence(F.lit(1), F.lit(10_000)).alias("numbers"))
    assert estimated_bytes(long_arrays) >= 100 * 10_000 * 4
    assert not fits_broadcast(long_arrays, 1_000_000) and fits_broadcast(few, 1_000_000)


def test_nested_values_count(spark):
    text = "'" + "x" * 1000 + "'"
    nested = spark.range(10).select(
        F.expr(f"array({text}, null)").alias("texts"), F.expr(f"named_struct('a', {text}, 'b', array(1, 2))").alias("pair"),
        F.expr(f"map('k', {text})").alias("map"), F.expr("cast(null as array<string>)").alias("nothing"))
    assert 30_000 <= estimated_bytes(nested) <= 32_500
    assert estimated_bytes(nested.limit(0)) == 0


def test_literal_scores_keep_the_bits_of_four_logarithms(spark):
    counts = [(c12, c1, c2, 81) for c12 in range(1, 7) for c1 in range(c12, 10) for c2 in range(c12, 10)]
    table = spark.createDataFrame([(1990, *row) for row in counts], "decade int, c12 bigint, c1 bigint, c2 bigint, n bigint")
    scored = with_npmi(table, literal=True)
    want = {row: (math.log(row[0]) + math.log(row[3]) - math.log(row[1]) - math.log(row[2])) / -math.log(row[0] / row[3]) for row in counts}
    got = {(r.c12, r.c1, r.c2, r.n): r.npmi for r in scored.collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-14 for k in want)
    total = decade_npmi_totals(scored, stabilize=False).first()
    assert total.npmi_units == sum(int(score * 100000) for score in got.values())


def test_rows_are_numbered_in_each_of_their_lists(spark):
    from collospark.operators.ranking import number_within_lists

    rows = [(i % 3, (i * 37) % 101, [k for k in (2, 3, 5, 5) if i % k == 0]) for i in range(101)]
    df = spark.createDataFrame(rows, "decade int, x int, lists array<bigint>").repartition(5)
    got = sorted((r.decade, e["list"], e["position"], r.x) for r in number_within_lists(df, "decade", "lists", [F.col("x").desc()]).collect() for e in r.lists)
    want = []
    for decade in range(3):
        for k in (2, 3, 5):
            members = sorted((x for d, x, lists in rows if d == decade for entry in lists if entry == k), reverse=True)
            want += [(decade, k, place, x) for place, x in enumerate(members, 1)]
    assert got == sorted(want)
