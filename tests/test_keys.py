from pyspark.sql import functions as F

from lodestar.operators import keys
from lodestar.operators.checks import duplicate_report
from lodestar.operators.keys import assign_keys, bounded_broadcast, lookup, row_bound, with_range


def test_assign_keys_dense_unique_and_ordered_across_ranges(spark):
    ids = [7, 3, 100, 55, 56, 1000, 2, 999, 500, None]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    keyed, n, last = assign_keys(df, "k", "id", [F.col("id").asc_nulls_first()], start=10, rows_per_range=3)
    rows = sorted(keyed.collect(), key=lambda r: r.k)
    assert n == len(ids) and last == 10 + len(ids)
    assert [r.k for r in rows] == list(range(11, 11 + len(ids)))
    assert [r.id for r in rows] == [None] + sorted(i for i in ids if i is not None)


def test_key_ranges_are_even_when_ids_are_not(spark):
    # Two dense stretches of ids far apart, as versions of two dates give, and one id far off.
    df = spark.range(4000).select(F.when(F.col("id") < 2000, F.col("id")).otherwise(F.col("id") + 20 * 10**15).alias("id"))
    df = df.unionByName(spark.createDataFrame([(9 * 10**18,)], "id long"))
    sizes = [r["count"] for r in with_range(df, "id", 8).groupBy("__range").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * 500
    rows = assign_keys(df, "k", "id", ["id"], rows_per_range=500)[0].orderBy("id").collect()
    assert [r.k for r in rows] == list(range(1, 4002))


def test_no_task_of_the_check_for_repeated_keys_grows_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 10)
    ids = spark.range(1000).unionByName(spark.createDataFrame([(7,), (7,), (8,)], "id long"))
    report = duplicate_report(ids, "t", "id", 1003)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert ", 101), REPARTITION_BY_NUM" in plan and plan.count("hashpartitioning(") == 1
    assert [tuple(r) for r in report.collect()] == [("t", "id", 2)]


def test_assign_keys_empty(spark):
    df = spark.createDataFrame([], "id long")
    keyed, n, last = assign_keys(df, "k", "id", ["id"], start=5)
    assert (n, last, keyed.count()) == (0, 5, 0)


def test_lookup_never_multiplies_and_misses_give_null(spark):
    facts = spark.createDataFrame([(1,), (2,), (None,), (1,)], "nk long")
    dim = spark.createDataFrame([(1, 10), (3, 30)], "dim_nk long, dim_key long")
    got = sorted(lookup(facts, dim, "nk", "dim_nk", ["dim_key"]).collect(), key=lambda r: (r.nk is None, r.nk or 0))
    assert [(r.nk, r.dim_key) for r in got] == [(1, 10), (1, 10), (2, None), (None, None)]


def test_row_bound_probe(spark):
    df = spark.range(10)
    assert row_bound(df, 5) is None
    assert row_bound(df, 10) == 10


def test_bounded_broadcast_keeps_rows(spark):
    df = spark.range(10)
    assert bounded_broadcast(df, 20).count() == 10
    assert bounded_broadcast(df, 5).count() == 10


def test_assign_keys_with_row_hint_numbers_in_one_pass(spark):
    df = spark.createDataFrame([(i,) for i in (5, 1, 9, 3)], "id long")
    keyed, n, last = assign_keys(df, "k", "id", ["id"], start=100, rows_hint=10)
    assert (n, last) == (None, None)
    assert sorted((r.id, r.k) for r in keyed.collect()) == [(1, 101), (3, 102), (5, 103), (9, 104)]
