import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F
from fixtures import golden_sales
from lodestar.plans import load as L
from lodestar.sources import Warehouse, new_scratch_folder
from lodestar.streaming.sales_stream import SalesStream, order_line_stream, resolve


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_stream_reads_a_file_and_a_folder_and_moves_a_line_to_another_order(spark):
    src = golden_sales(spark)
    root = new_scratch_folder(spark, "stream-folder")
    lines = src.table("order_line")
    lines.repartition(3).write.parquet(f"{root}/order_line.parquet")
    # Made up for the test: a later version of line 1 that belongs to the order of June.
    moved = lines.where("salesorderdetailid = 1").withColumns(
        {"salesorderid": F.lit(3).cast("long"), "modifieddate": F.lit(dt.datetime(2012, 1, 1)).cast("timestamp_ntz")})
    moved.coalesce(1).write.parquet(f"{root}/order_line_other.parquet")
    wh = Warehouse(spark, new_scratch_folder(spark, "stream-wh"), fresh=True)
    wh.create()
    L.load_calendar(wh, dt.date(2011, 1, 1), dt.date(2012, 12, 31))
    L.load_dimensions(wh, src, dt.date(2012, 1, 1))
    stream, checkpoint = SalesStream(wh, src), new_scratch_folder(spark, "stream-checkpoint")
    stream.start(order_line_stream(spark, root), checkpoint).awaitTermination()
    before = {r["month"]: r["net_sales"] for r in stream.kpi_rows().collect()}
    stream.process(moved, 1)
    after = {r["month"]: r["net_sales"] for r in stream.kpi_rows().collect()}
    assert len(before) == 2 and before[5] - after[5] == 100 and after[6] - before[6] == 100


def test_rows_and_figures_survive_a_stop_together(spark, monkeypatch):
    src = golden_sales(spark)
    wh = Warehouse(spark, new_scratch_folder(spark, "stream-wh"), fresh=True)
    wh.create()
    L.load_calendar(wh, dt.date(2011, 1, 1), dt.date(2012, 12, 31))
    L.load_dimensions(wh, src, dt.date(2012, 1, 1))
    stream, lines = SalesStream(wh, src), src.table("order_line")
    with monkeypatch.context() as stop:  # stops before it publishes
        stop.setattr(wh, "commit", lambda written: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            stream.process(lines, 0)
    assert stream.fact_rows().count() == 0 and stream.kpi_rows().count() == 0
    stream.process(lines, 0)  # stops after it published, before Spark notes the micro-batch as done
    facts, months = stream.fact_rows().count(), sorted(map(str, stream.kpi_rows().collect()))
    assert facts == 5 and len(months) == 2
    stream.process(lines, 0)
    stream.compact()
    stream.process(lines, 0)
    assert stream.fact_rows().count() == facts and sorted(map(str, stream.kpi_rows().collect())) == months


def test_whole_rows_are_not_sorted_to_find_the_latest_versions(spark):
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    rows = spark.createDataFrame([
        (1, early, 0, None, "a"), (1, early, 0, None, "b"),  # came once, with two offers
        (2, early, 0, None, "old"), (2, late, 1, None, "new"), (2, late, 2, None, "copy"),
        (3, late, 0, None, "new"), (3, early, 1, None, "old"),
        (4, early, 0, None, "loads"), (4, late, 1, "missing_order", "does not"),
    ], "sales_order_line_id long, line_modifieddate timestamp_ntz, epoch long, reason string, row string")
    found = resolve(rows)
    assert sorted((r.sales_order_line_id, r.row) for r in found.collect()) == [(1, "a"), (1, "b"), (2, "new"), (3, "new")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "SortMergeJoin" not in plan
