"""Edited orders, purchase increments, nightly runs, dated stock and analyses on a small made-up warehouse."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import T0, frames, golden_sales, ts
from lodestar.operators.keys import lookup
from lodestar.plans import analyses as A
from lodestar.plans import load as L
from lodestar.schemas import SOURCE_SCHEMAS
from lodestar.sources import FrameSource, Warehouse, new_scratch_folder

PARAMS = L.LoadParams(load_date=dt.date(2012, 1, 1), calendar_start=dt.date(2011, 1, 1), calendar_end=dt.date(2012, 12, 31))


def warehouse(spark, src):
    wh = Warehouse(spark, new_scratch_folder(spark, "revisions"), fresh=True)
    L.full_load(wh, src, PARAMS, mark_purchases=True)
    return wh


def header(spark, **changes):
    """A made-up header version: order 1 as it was, with some values changed."""
    row = dict(salesorderid=1, salesordernumber="SO1", status=5, onlineorderflag=False, orderdate=ts(2011, 5, 31),
               duedate=ts(2011, 6, 12), shipdate=ts(2011, 6, 7), customerid=1, salespersonid=0, territoryid=1, shipmethodid=1,
               creditcardid=0, subtotal=Decimal(300), taxamt=Decimal(10), freight=Decimal(10), modifieddate=ts(2011, 7, 1)) | changes
    schema = SOURCE_SCHEMAS["order_header"]
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields)], schema)


def stored(wh):
    return {r.fact_sales_id: (r.sales_order_line_id, r.order_date_key, r.ship_date_key, r.tax_amount_alloc) for r in wh.read("fact_sales").collect()}


def with_purchases(spark, *ids):
    lines = [dict(purchaseorderdetailid=i, purchaseorderid=i // 2, orderdate=ts(2011, 5, i), vendorid=7, productid=1 + i % 2, orderqty=i,
                  unitprice=Decimal("1.5"), duedate=T0, modifieddate=T0) for i in ids]
    stock = [dict(productid=1, locationid=1, shelf="A", bin=1, quantity=5, modifieddate=T0), dict(productid=1, locationid=2, shelf="A", bin=1, quantity=-1, modifieddate=T0)]
    more = frames(spark, purchase_line=lines, product_inventory=stock)
    return FrameSource({t: more.table(t) for t in ("purchase_line", "product_inventory")}, base=golden_sales(spark))


def test_purchase_increments_and_nightly_run(spark, monkeypatch):
    wh = warehouse(spark, with_purchases(spark, 1, 2, 3))
    first = {r.fact_purchases_id: r for r in wh.read("fact_purchases").collect()}
    assert sorted(r.purchase_order_line_id for r in first.values()) == [1, 2, 2, 3]  # product 1 lies in two places
    assert sum(r.line_total for r in first.values()) == Decimal("12.0000")
    assert L.read_mark(wh, L.PURCHASE_PIPELINE) == "3"
    assert L.load_purchases(wh, with_purchases(spark, 1, 2, 3), PARAMS, incremental=True).skipped
    lost = {tuple(r) for r in A.unresolved_ids({t: wh.read_stored(t) for t in ("fact_sales", "fact_purchases")}).collect()}
    assert {("fact_sales", "product_nk", 99, 1), ("fact_purchases", "vendor_nk", 7, 4)} <= lost
    assert not any(source_id == 0 for _, _, source_id, _ in lost)

    more = with_purchases(spark, 1, 2, 3, 4, 5)
    next_day = L.LoadParams(load_date=dt.date(2012, 1, 2), calendar_start=PARAMS.calendar_start, calendar_end=PARAMS.calendar_end)
    with monkeypatch.context() as stop:  # the run stops just before its facts are published
        stop.setattr(L, "_commit_with_marks", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            L.nightly_refresh(wh, more, next_day)
    assert {r.fact_purchases_id: r for r in wh.read("fact_purchases").collect()} == first
    for _ in range(2):
        L.nightly_refresh(wh, more, next_day)
        rows = {r.fact_purchases_id: r for r in wh.read("fact_purchases").collect()}
        assert {i: rows[i] for i in first} == first and min(set(rows) - set(first)) > max(first)
        assert sorted(r.purchase_order_line_id for r in rows.values()) == [1, 2, 2, 3, 4, 4, 5]
        days = wh.read("fact_inventory_snapshot").groupBy("snapshot_date_key").count().collect()
        assert {(d.snapshot_date_key, d["count"]) for d in days} == {(20120101, 2), (20120102, 2)}
        marks = {r.pipeline_name: r.last_watermark_value for r in wh.read("etl_run_control").collect()}
        assert marks == {"fact_sales": "5", "fact_purchases": "5"}


def test_dated_stock_in_any_order(spark):
    wh = warehouse(spark, golden_sales(spark))
    stock = lambda *rows: spark.createDataFrame([(dt.date(2011, m, 1), p, 1, "A", 1, q, T0) for m, p, q in rows], SOURCE_SCHEMAS["stock_extract"])
    L.load_stock_history(wh, stock((3, 1, 7), (3, 1, 7), (3, 2, -2), (5, 1, 0)), PARAMS)
    L.load_stock_history(wh, stock((4, 99, 4), (3, 1, 8)), PARAMS)
    assert L.load_stock_history(wh, stock((3, 1, 8)).limit(0), PARAMS) == []
    found = {r.snapshot_date_key: (r.quantity, r.products, r.stock_rows) for r in A.stock_by_location_and_date(wh).collect()}
    assert found == {20110301: (8, 1, 1), 20110401: (4, 0, 1), 20110501: (0, 1, 1)}
    ids = [r[0] for r in wh.read("fact_inventory_snapshot").select("fact_inventory_snapshot_id").collect()]
    assert len(ids) == len(set(ids)) == 3


def test_margin_takes_the_version_of_the_order_date(spark):
    line = "sales_order_line_id long, order_date_key int, product_nk long, unknown_product_nk long, order_qty int, line_subtotal decimal(18,4), gross_margin_amount decimal(18,4)"
    ten = Decimal(10)
    fact = spark.createDataFrame([(1, 20110101, 1, None, 2, ten, ten), (2, 20110301, 1, None, 2, ten, ten), (3, 20110302, 1, None, 2, ten, ten),
                                  (4, 20110302, None, 2, 1, ten, ten), (5, 20110302, None, 3, 1, ten, ten), (6, 20110302, None, None, 1, ten, ten)], line)
    day = lambda m, d: dt.date(2011, m, d)
    history = spark.createDataFrame([(1, day(2, 1), day(3, 2), "a", Decimal(1)), (1, day(3, 2), None, "b", Decimal(3)), (2, day(1, 1), None, None, None)],
                                    "product_nk long, valid_from date, valid_to date, category string, standard_cost decimal(18,4)")
    for max_rows in (100, 0):  # broadcast, and spread over tasks
        rows = {r.sales_order_line_id: r for r in A.margin_as_of_order(fact, history, 3, max_rows).collect()}
        assert {i: (r.product_nk, r.category, r.gross_margin_amount, r.margin_change) for i, r in rows.items()} == {
            1: (1, "a", 8, -2), 2: (1, "a", 8, -2), 3: (1, "b", 4, -6), 4: (2, None, 10, 0), 5: (None, None, 10, 0), 6: (None, None, 10, 0)}


def test_facts_of_one_key_are_spread_when_a_dimension_is_large(spark):
    facts = spark.range(20_000).select("id", F.lit(7).cast("long").alias("key"))
    dim = spark.range(50).select(F.col("id").alias("nk"), (F.col("id") * 10).alias("found"))
    joined = lookup(facts, dim, "key", "nk", ["found"], dim_rows=50, spread="id", max_rows=10).repartition(8, "id")
    assert joined.where("found = 70").count() == 20_000
    plan = lookup(facts, dim, "key", "nk", ["found"], dim_rows=50, spread="id", max_rows=10)
    assert "__copy" in plan._jdf.queryExecution().toString()


def test_retention_by_cohort(spark):
    fact = spark.createDataFrame([(1, 20110105, Decimal(5)), (1, 20110120, Decimal(5)), (2, 20110131, Decimal(1)), (1, 20120101, Decimal(2)), (3, 20120201, Decimal(4)), (None, 20120201, Decimal(9))],
                                 "customer_nk long, order_date_key int, total_due_line decimal(18,4)")
    assert sorted(tuple(r) for r in A.customer_retention(fact).collect()) == [(201101, 0, 2, 2, 11), (201101, 12, 2, 1, 2), (201202, 0, 1, 1, 4)]
