"""Changed lines, sales cube, basket rules, forecast and stock reconciliation on small made-up tables."""

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fixtures import T0, golden_sales, ts
from lodestar.plans import jobs as J
from lodestar.plans import load as L
from lodestar.plans import planning as P
from lodestar.plans.cube import sales_cube, store_sales_cube
from lodestar.schemas import SOURCE_SCHEMAS
from lodestar.sources import Warehouse, new_scratch_folder

PARAMS = L.LoadParams(load_date=dt.date(2012, 1, 1), calendar_start=dt.date(2011, 1, 1), calendar_end=dt.date(2012, 12, 31))


def loaded(spark, src):
    wh = Warehouse(spark, new_scratch_folder(spark, "planning"), fresh=True)
    L.full_load(wh, src, PARAMS)
    return wh


def test_cube_is_replaced_and_adds_up(spark):
    wh = loaded(spark, golden_sales(spark))
    rows = store_sales_cube(wh).collect()
    assert len(store_sales_cube(wh).collect()) == len(rows)
    total = next(r for r in rows if (r.period_level, r.product_level, r.territory_level) == ("all", "all", "all"))
    facts = wh.read("fact_sales").collect()
    assert (total.revenue, total.orders, total.customers) == (sum(r.total_due_line for r in facts), 3, 1)
    for level in {(r.period_level, r.product_level, r.territory_level) for r in rows}:
        cells = [r for r in rows if (r.period_level, r.product_level, r.territory_level) == level]
        assert sum(r.revenue for r in cells) == total.revenue and sum(r.units for r in cells) == total.units
    unknown = [r for r in rows if (r.period_level, r.product_level, r.territory_level) == ("all", "all", "territory") and r.territory is None]
    assert [(r.orders, r.units) for r in unknown] == [(1, 1)]


def test_cube_moves_each_order_and_customer_once(spark):
    plan = sales_cube(loaded(spark, golden_sales(spark)))._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    for column in ("sales_order_number", "customer_nk"):
        assert sum(f"{column}#" in line.partition("hashpartitioning(")[2] for line in moved) == 1, column


def test_basket_rules_equal_counting_every_subset(spark):
    baskets = [{1, 2, 3}] * 6 + [{1, 2}] * 3 + [{3, 4}] * 4 + [{4}] * 5 + [{2, 5}] * 5
    rows = [(o, p) for o, basket in enumerate(baskets) for p in [*basket, *basket, None]] + [(99, None)]
    got = P.basket_rules(spark.createDataFrame(rows, "sales_order_id long, product_nk long")).collect()
    freq = Counter(s for basket in baskets for n in (1, 2, 3) for s in combinations(sorted(basket), n))
    n, want = len(baskets), {}
    for items, count in freq.items():
        for consequent in items if len(items) > 1 and count >= 5 else ():
            rest = tuple(i for i in items if i != consequent)
            want[rest, consequent] = (count, count / n, count / freq[rest], count / freq[rest] / (freq[consequent,] / n))
    assert {(tuple(r.antecedent), r.consequent): pytest.approx(tuple(r)[2:]) for r in got} == want and len(got) == len(want)
    assert P.basket_rules(spark.createDataFrame([], "sales_order_id long, product_nk long")).collect() == []


def test_forecast_learns_from_earlier_months_only(spark):
    steady = [(1, year * 10000 + month * 100 + 5, 10) for year in (2009, 2010) for month in range(1, 13)]
    later = [(1, 20110105, 7), (1, 20110331, 9), (3, 20110201, 4), (None, 20101201, 5)]
    new = [(2, 20101201, 6)]
    products = spark.createDataFrame([(1,), (2,), (3,), (4,)], "product_nk long")
    schema = "product_nk long, order_date_key int, order_qty int"

    def forecast(rows):
        out = P.demand_forecast(spark.createDataFrame(rows, schema), products, dt.date(2011, 1, 1)).collect()
        return {(r.product_nk, r.month): (r.units_forecast, r.units_actual) for r in out}

    got = forecast(steady + new + later)
    assert len(got) == 12 and [got[1, m] for m in (201101, 201102, 201103)] == [(pytest.approx(10), n) for n in (7, 0, 9)]
    assert 1 < got[2, 201101][0] < 6 and got[3, 201102] == (0, 4) and got[4, 201103] == (0, 0)
    assert {k: v[0] for k, v in forecast(steady + new).items()} == {k: v[0] for k, v in got.items()}


def test_stock_that_movements_do_not_explain(spark):
    day = lambda d: dt.date(2011, 3, d)
    stock = spark.createDataFrame(
        [(day(d), p, place, "A", 1, q, T0) for d, p, place, q in [(1, 1, 1, 10), (1, 1, 1, 10), (1, 1, 2, 5), (8, 1, 1, 12), (15, 1, 1, 12), (1, 2, 1, 3), (15, 2, 1, 3), (8, 9, 1, 1), (15, 9, 1, 1)]],
        SOURCE_SCHEMAS["stock_extract"])
    schema = SOURCE_SCHEMAS["purchase_line"]
    arrivals = [dict(purchaseorderdetailid=i, productid=1, orderqty=q, duedate=ts(2011, 3, d, 23)) for i, (d, q) in enumerate([(1, 4), (7, 1), (8, 2)])]
    bought = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in arrivals], schema)
    fact = spark.createDataFrame([(1, 20110307, 6), (1, 20110308, 1), (1, None, 50), (None, 20110307, 50), (1, 20110315, 50)], "product_nk long, ship_date_key int, order_qty int")
    rows = P.stock_reconciliation(fact, bought, stock, spark.createDataFrame([(1,), (2,)], "product_nk long")).collect()
    assert sorted(tuple(r) for r in rows) == [(1, 20110308, 15, 5, 6, 12, -2), (1, 20110315, 12, 2, 1, 12, -1)]


def test_forecast_beats_last_years_sales(spark, data_dir):
    """On months held out, its errors add up to less than those of repeating the same month of the year before."""
    this, last = (J.demand_forecast(spark, f"{data_dir}/sf0.001", dt.date(year, 4, 1)) for year in (2025, 2024))
    last = last.select("product_nk", (F.col("month") + 100).alias("month"), F.col("units_actual").alias("repeated"))
    error = lambda c: F.sum(F.abs(F.col(c) - F.col("units_actual")))
    ours, naive = this.join(last, ["product_nk", "month"]).agg(error("units_forecast"), error("repeated")).first()
    assert ours <= 0.85 * naive
