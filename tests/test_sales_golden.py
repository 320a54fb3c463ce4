import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import golden_sales
from lodestar.operators import keys
from lodestar.plans import load as L
from lodestar.plans import reports as R
from lodestar.plans import sales as S
from lodestar.schemas import SOURCE_SCHEMAS
from lodestar.sources import Warehouse, new_scratch_folder

PARAMS = L.LoadParams(load_date=dt.date(2011, 7, 1), calendar_start=dt.date(2011, 1, 1),
                      calendar_end=dt.date(2011, 12, 31))


def _load(spark, grain="offer"):
    src = golden_sales(spark)
    wh = Warehouse(spark, new_scratch_folder(spark, "golden"), fresh=True)
    wh.create()
    L.load_calendar(wh, PARAMS.calendar_start, PARAMS.calendar_end)
    L.load_dimensions(wh, src, PARAMS.load_date)
    L.load_sales(wh, src, PARAMS, incremental=False, grain=grain)
    return wh


@pytest.fixture(scope="module")
def golden(spark):
    return _load(spark)


def test_fact_rows_and_measures(golden):
    rows = sorted(R.fact_sales_rows(golden).collect(), key=lambda r: (r.sales_order_line_id, r.promotion_nk))
    got = [(r.sales_order_line_id, r.promotion_nk, r.line_subtotal, r.tax_amount_alloc, r.freight_amount_alloc,
            r.total_due_line, r.gross_margin_amount, r.shipping_days, r.on_time_delivery) for r in rows]
    d = Decimal
    assert got == [
        (1, 1, d("100.0000"), d("3.3333"), d("3.3333"), d("106.6667"), d("40.0000"), 7, True),
        (2, 1, d("200.0000"), d("6.6667"), d("6.6667"), d("213.3333"), d("60.0000"), 7, True),
        (2, 2, d("200.0000"), d("6.6667"), d("6.6667"), d("213.3333"), d("60.0000"), 7, True),
        (3, None, d("50.0000"), d("0.0000"), d("0.0000"), d("50.0000"), d("50.0000"), None, None),
        (4, 1, d("0.0000"), d("0.0000"), d("0.0000"), d("0.0000"), d("-60.0000"), 13, False),
    ]
    unknown = [r for r in rows if r.sales_order_line_id == 3][0]
    assert unknown.product_nk is None and unknown.territory_nk is None
    assert all(r.employee_nk is None and r.credit_card_nk is None for r in rows)


def test_watermark_counts_skipped_line(golden):
    assert L.read_mark(golden) == "5"
    reasons = {r.sales_order_line_id: r.reason for r in golden.read("sales_line_quarantine").collect()}
    assert reasons == {5: "no_order_date"}


def test_fact_ids_follow_line_order(golden):
    rows = sorted(golden.read("fact_sales").collect(), key=lambda r: r.fact_sales_id)
    ids = [r.fact_sales_id for r in rows]
    assert ids[0] == 1 and len(set(ids)) == len(ids) == 5
    assert [r.sales_order_line_id for r in rows] == [1, 2, 2, 3, 4]
    assert [r.promotion_key is not None for r in rows] == [True, True, True, False, True]


def test_latest_versions_are_found_where_lines_meet_their_order(spark):
    first, second = dt.datetime(2011, 6, 1), dt.datetime(2011, 6, 2)
    versions = [
        (1, 10, 1, first), (1, 10, 2, second), (1, 10, 2, second),  # changed, and extracted twice
        (2, 10, 3, second), (2, 20, 4, first),  # moved to another order
        (3, None, 5, first), (3, 20, 6, second), (4, None, 7, first), (5, 20, 8, first),
    ]
    names = ("salesorderdetailid", "salesorderid", "orderqty", "modifieddate")
    schema = SOURCE_SCHEMAS["order_line"]
    lines = spark.createDataFrame([tuple(dict(zip(names, v)).get(f.name) for f in schema.fields) for v in versions], schema)
    found = S.current_lines(lines)
    assert sorted((r.salesorderdetailid, r.salesorderid, r.orderqty) for r in found.collect()) == [
        (1, 10, 2), (2, 10, 3), (3, 20, 6), (4, None, 7), (5, 20, 8)]

    settled = S.current_lines(lines.where("salesorderdetailid IN (1, 5)"))
    orders = spark.createDataFrame([(10,), (20,)], "salesorderid long").hint("merge")
    plan = settled.join(orders, "salesorderid")._jdf.queryExecution().executedPlan().toString()
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert len(moves) == 2 and all("(salesorderid#" in line for line in moves)  # one for lines, one for orders
    assert "Aggregate" not in plan and plan.count(" Sort [") == 2


def test_a_task_gets_no_more_lines_when_there_are_more(spark, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 10)
    schema = SOURCE_SCHEMAS["order_line"]
    day = F.lit(dt.datetime(2011, 6, 1))
    given = {"salesorderdetailid": F.col("id"), "salesorderid": F.call_function("div", "id", F.lit(4)), "modifieddate": day}
    lines = spark.range(1000).select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])
    found = S.current_lines(lines)
    assert found.rdd.getNumPartitions() == 100
    assert found.count() == 1000 and found.select("salesorderdetailid").distinct().count() == 1000
