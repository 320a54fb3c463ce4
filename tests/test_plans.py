"""Plan shape: the heavy plans stay inside the JVM and never collapse onto one task."""

import pytest

from lodestar.plans import jobs as J
from lodestar.plans import load as L
from lodestar.plans import reports as R
from lodestar.plans import sales as S
from lodestar.sources import ParquetSource, Warehouse, new_scratch_folder

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def loaded(spark, data_dir):
    return J.loaded_warehouse(spark, f"{data_dir}/sf0.001")


def test_sales_batch_plan(spark, data_dir, loaded):
    src = ParquetSource(spark, f"{data_dir}/sf0.001")
    plan = _plan(S.sales_candidate(src, L.dims_for_facts(loaded)))
    assert not any(b in plan for b in BANNED)
    assert "SortAggregate" not in plan
    assert plan.count("SortMergeJoin") <= 1
    assert "Window" not in plan or "SinglePartition" not in plan


def test_reports_aggregate_without_sorting_the_fact(loaded):
    plans = [_plan(report(loaded)) for report in (
        R.sales_by_promotion_month, R.revenue_by_employee_month, R.delivery_by_ship_method_month,
        R.purchases_by_vendor_month, R.revenue_by_store_month)]
    plans.append(_plan(R.inventory_on_hand_by_location(loaded, 20250701)))
    for plan in plans:
        assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_wide_rows_are_not_interpreted(spark):
    limit = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(limit)
    for chosen, used in (("65535", "8000"), ("20000", "20000")):  # Spark's default, and one that somebody set
        spark.conf.set(limit, chosen)
        Warehouse(spark, new_scratch_folder(spark, "limit"), fresh=True)
        assert spark.conf.get(limit) == used
    spark.conf.set(limit, before)


def test_sales_batches_are_written_unsorted(spark):
    files, folder = "spark.sql.maxConcurrentOutputFileWriters", new_scratch_folder(spark, "parts")
    before = spark.conf.get(files)
    spark.conf.set(files, "0")
    Warehouse(spark, new_scratch_folder(spark, "files"), fresh=True)
    # A task that has opened so many files sorts the rest of its rows after all.
    assert int(spark.conf.get(files)) > len(("fact", "quarantine"))
    spark.sql(f"CREATE TABLE batch_parts (id BIGINT, part STRING) USING parquet PARTITIONED BY (part) LOCATION '{folder}'")
    plan = spark.sql("EXPLAIN INSERT INTO batch_parts SELECT id, IF(id % 9 = 0, 'quarantine', 'fact') FROM range(99)").first()[0]
    spark.sql("DROP TABLE batch_parts")
    spark.conf.set(files, before)
    assert "Insert" in plan and "Sort" not in plan
