"""Analyses that look across facts, dates and dimension versions, and what loads left behind."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions import date_key_of, money_times_qty
from lodestar.operators.keys import lookup
from lodestar.plans import dimensions as D
from lodestar.plans import load as L
from lodestar.plans import sales as S
from lodestar.schemas import MONEY, SUM_MONEY
from lodestar.sources import written_once

# Products whose versions may be broadcast; a row holds all versions of one.
VERSIONS_MAX_ROWS = 200_000
COVER_DAYS = 90


def margin_as_of_order(fact: DataFrame, history: DataFrame, products: int | None = None, max_rows: int = VERSIONS_MAX_ROWS) -> DataFrame:
    """Cost and margin of each sales line by the product version that was valid on its order date.

    ``fact`` holds stored sales rows (with natural keys and unknown ids), ``history`` every
    version of the product dimension, ``products`` bounds their number. A day before the
    first version takes the first. Versions are gathered per product, at most one for each
    extract, so a line meets one row, and lines of a hot product are spread over tasks.
    """
    version = F.struct("valid_from", "valid_to", "category", "standard_cost")
    versions = history.groupBy("product_nk").agg(F.array_sort(F.collect_list(version)).alias("versions"))
    lines = fact.withColumn("product_id", F.coalesce("product_nk", "unknown_product_nk")).drop("product_nk")
    lines = lookup(lines, versions, "product_id", "product_nk", ["product_nk", "versions"], dim_rows=products,
                   spread="sales_order_line_id", max_rows=max_rows)
    day = F.to_date(F.col("order_date_key").cast("string"), "yyyyMMdd")
    lines = lines.withColumn("day", day)
    valid = F.filter("versions", lambda v: (v["valid_from"] <= F.col("day")) & (v["valid_to"].isNull() | (F.col("day") < v["valid_to"])))
    lines = lines.withColumn("v", F.coalesce(F.get(valid, F.lit(0)), F.get("versions", F.lit(0))))
    cost = F.coalesce(money_times_qty("v.standard_cost", "order_qty"), F.lit(0).cast(MONEY))
    margin = (F.col("line_subtotal") - cost).cast(MONEY)
    return lines.select(
        "sales_order_line_id", "order_date_key", "product_nk", F.col("v.valid_from").alias("product_valid_from"),
        F.col("v.category").alias("category"), "order_qty", "line_subtotal", cost.cast(MONEY).alias("standard_cost_amount"),
        margin.alias("gross_margin_amount"), (margin - F.col("gross_margin_amount")).cast(MONEY).alias("margin_change"),
    )


def stock_by_location_and_date(wh) -> DataFrame:
    """Stock on hand per location over all snapshot dates; unknown locations form the NULL group."""
    fact = wh.read("fact_inventory_snapshot").groupBy("snapshot_date_key", "location_key").agg(
        F.sum("quantity_on_hand").cast(T.LongType()).alias("quantity"),
        F.count_distinct("product_key").alias("products"),
        F.count(F.lit(1)).alias("stock_rows"),
    )
    fact = lookup(fact, wh.read("dim_location"), "location_key", "location_key", ["location_nk", "location_name"],
                  dim_rows=wh.row_count("dim_location"))
    return fact.select("snapshot_date_key", "location_nk", "location_name", "quantity", "products", "stock_rows")


def late_lines(wh, source) -> DataFrame:
    """Current lines at or below the stored mark that have no fact row, so that no increment loads them.

    ``loadable`` ones would come with a full load. Without a mark there are none.
    """
    mark = L.parse_mark(L.read_mark(wh))
    lines = source.table("order_line").where(F.col("salesorderdetailid") <= (mark if mark is not None else -1))
    loaded = wh.read("fact_sales").select(F.col("sales_order_line_id").alias("salesorderdetailid"))
    missing = lines.select("salesorderdetailid", *S.LINE_COLUMNS).join(loaded, "salesorderdetailid", "left_anti")
    missing = S.current_lines(written_once(missing, "missing-lines"))
    missing = S.add_measures(S.with_reason(missing, S.order_context(source.table("order_header"), source.table("sales_customer"))))
    loadable = F.col("reason").isNull()
    return missing.select(
        F.col("salesorderdetailid").alias("sales_order_line_id"), F.col("salesorderid").alias("sales_order_id"),
        loadable.alias("loadable"), F.when(loadable, F.col("total_due_line")).alias("total_due_line"),
    )


def unresolved_ids(facts: dict[str, DataFrame]) -> DataFrame:
    """Source ids that no dimension knows, with the fact rows that lost their key to each.

    ``facts`` maps a table name to its stored rows, which keep such ids. All columns of a
    fact are counted in one pass.
    """
    reports = []
    for table, rows in facts.items():
        names = [c for c in rows.columns if c.startswith("unknown_")]
        pairs = F.array(*[F.struct(F.lit(c.removeprefix("unknown_")).alias("column_name"), F.col(c).alias("source_id")) for c in names])
        lost = rows.select(F.explode(F.filter(pairs, lambda p: p["source_id"].isNotNull())).alias("lost")).select("lost.*")
        counted = lost.groupBy("column_name", "source_id").agg(F.count(F.lit(1)).alias("fact_rows"))
        reports.append(counted.select(F.lit(table).alias("table_name"), "column_name", "source_id", "fact_rows"))
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out


def customer_retention(fact: DataFrame) -> DataFrame:
    """How many customers of each cohort order again in later months, and for how much.

    ``fact`` holds stored sales rows. A customer belongs to the month of their first order.
    Rows are added up per customer and month before customers are looked at as a whole.
    """
    ym = F.call_function("div", F.col("order_date_key"), F.lit(100)).cast("int")
    months = F.call_function("div", F.col("ym"), F.lit(100)) * 12 + F.col("ym") % 100
    active = fact.where("customer_nk IS NOT NULL").groupBy("customer_nk", ym.alias("ym")).agg(F.sum("total_due_line").alias("spent"))
    customer = Window.partitionBy("customer_nk")
    active = active.withColumn("month", months.cast("int"))
    active = active.withColumn("cohort_month", F.min("ym").over(customer)).withColumn("months_since", F.col("month") - F.min("month").over(customer))
    found = active.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("spent").cast(SUM_MONEY).alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return found.select("cohort_month", "months_since", size.alias("cohort_customers"), "active_customers", "revenue")


def stock_cover(wh, snapshot_date: _dt.date, days: int = COVER_DAYS) -> DataFrame:
    """How long each current product's stock lasts at the sales of the ``days`` before a snapshot.

    Expects facts at line grain, so that no offer or location repeats a line. Every fact is
    added up per product before it meets the dimension.
    """
    first, last = date_key_of(snapshot_date - _dt.timedelta(days=days)), date_key_of(snapshot_date - _dt.timedelta(days=1))
    recent = F.col("order_date_key").between(first, last)

    def total(rows: DataFrame, column: str, name: str) -> DataFrame:
        return rows.groupBy("product_key").agg(F.sum(column).cast(T.LongType()).alias(name))

    stock = wh.read("fact_inventory_snapshot").where(F.col("snapshot_date_key") == date_key_of(snapshot_date))
    out = wh.read("dim_product").where("is_current").select("product_key", "product_nk", "product_name")
    for part in (total(stock, "quantity_on_hand", "quantity_on_hand"),
                 total(wh.read("fact_sales").where(recent), "order_qty", "units_sold"),
                 total(wh.read("fact_purchases").where(recent), "order_qty", "units_purchased")):
        out = out.join(part, "product_key", "left")
    out = out.fillna(0, ["quantity_on_hand", "units_sold", "units_purchased"])
    cover = F.when(F.col("units_sold") != 0, days * F.col("quantity_on_hand") / F.col("units_sold"))
    return out.select("product_nk", "product_name", "quantity_on_hand", "units_sold", "units_purchased", cover.cast("double").alias("days_of_cover"))


# --------------------------------------------------------------------------- reference SQL

SALES_MARGIN_AS_OF_ORDER_SQL = "WITH hist AS (" + D.DIM_PRODUCT_HISTORY_SQL + ")," + S.fact_sales_cte("line") + """,
dated AS (
  SELECT fs.*, cur.productid AS source_product, strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d')::DATE AS day
  FROM fs JOIN cur ON cur.salesorderdetailid = fs.sales_order_line_id
),
firsts AS (SELECT product_nk, min(valid_from) AS first_from FROM hist GROUP BY product_nk)
SELECT d.sales_order_line_id, d.order_date_key, h.product_nk, h.valid_from AS product_valid_from, h.category, d.order_qty, d.line_subtotal,
  CAST(coalesce(h.standard_cost * d.order_qty, 0) AS DECIMAL(18,4)) AS standard_cost_amount,
  CAST(d.line_subtotal - coalesce(h.standard_cost * d.order_qty, 0) AS DECIMAL(18,4)) AS gross_margin_amount,
  CAST(d.standard_cost_amount - coalesce(h.standard_cost * d.order_qty, 0) AS DECIMAL(18,4)) AS margin_change
FROM dated d
LEFT JOIN firsts f ON f.product_nk = d.source_product
LEFT JOIN hist h ON h.product_nk = d.source_product
  AND h.valid_from <= greatest(d.day, f.first_from) AND (h.valid_to IS NULL OR greatest(d.day, f.first_from) < h.valid_to)"""

SNAPSHOT_HISTORY_SQL = """
WITH known AS (SELECT DISTINCT productid FROM product WHERE extract_date = (SELECT max(extract_date) FROM product)),
places AS (SELECT code_id, any_value(name) AS name FROM code_list WHERE code_set = 'location' GROUP BY code_id),
stock AS (SELECT DISTINCT extract_date, productid, locationid, quantity FROM stock_extract)
SELECT CAST(strftime(s.extract_date, '%Y%m%d') AS INTEGER) AS snapshot_date_key, p.code_id AS location_nk,
  any_value(p.name) AS location_name, CAST(sum(s.quantity) AS BIGINT) AS quantity,
  count(DISTINCT k.productid) AS products, count(*) AS stock_rows
FROM stock s LEFT JOIN places p ON p.code_id = s.locationid LEFT JOIN known k ON k.productid = s.productid
GROUP BY s.extract_date, p.code_id"""

# Lines changed before the first of June 2025 were loaded.
LATE_LINES_SQL = "WITH " + S.SALES_LINES_CTE + """,
early AS (SELECT DISTINCT l.salesorderdetailid, x.orderdate FROM order_line l JOIN ctx x ON x.salesorderid = l.salesorderid
          WHERE l.modifieddate < TIMESTAMP '2025-06-01 00:00:00')
SELECT c.salesorderdetailid AS sales_order_line_id, c.salesorderid AS sales_order_id,
  m.salesorderdetailid IS NOT NULL AS loadable, m.total_due_line
FROM cur c LEFT JOIN measured m ON m.salesorderdetailid = c.salesorderdetailid
WHERE c.salesorderdetailid <= (SELECT max(salesorderdetailid) FROM early)
  AND c.salesorderdetailid NOT IN (SELECT salesorderdetailid FROM early WHERE orderdate IS NOT NULL)"""


def _lost(table: str, nk: str, source_id: str, rows: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{nk}' AS column_name, {source_id} AS source_id, count(*) AS fact_rows "
            f"FROM {rows} WHERE {nk} IS NULL AND {source_id} IS NOT NULL GROUP BY {source_id}")


UNRESOLVED_DIMENSION_IDS_SQL = (
    "WITH " + S.fact_sales_cte("line") + "," + L.fact_purchases_cte("line") + """,
sold AS (SELECT fs.*, m.productid, m.customerid, m.territoryid, nullif(m.salespersonid, 0) AS salespersonid, nullif(m.storeid, 0) AS storeid,
           nullif(m.shipmethodid, 0) AS shipmethodid, nullif(m.creditcardid, 0) AS creditcardid, nullif(o.specialofferid, 0) AS specialofferid
         FROM fs JOIN measured m ON m.salesorderdetailid = fs.sales_order_line_id LEFT JOIN offers o ON o.productid = m.productid),
bought AS (SELECT fp.*, l.vendorid, l.productid, nullif(i.locationid, 0) AS locationid
           FROM fp JOIN purchase_line l ON l.purchaseorderdetailid = fp.purchase_order_line_id LEFT JOIN inv i ON i.productid = l.productid),
held AS (SELECT i.productid, i.locationid,
           CASE WHEN i.productid IN (SELECT productid FROM prod_p) THEN i.productid END AS product_nk,
           CASE WHEN i.locationid IN (SELECT code_id FROM codes_p WHERE code_set = 'location') THEN i.locationid END AS location_nk
         FROM product_inventory i)
""" + "\nUNION ALL ".join(
        [_lost("fact_sales", nk, c, "sold") for nk, c in {
            "promotion_nk": "specialofferid", "product_nk": "productid", "customer_nk": "customerid", "territory_nk": "territoryid",
            "employee_nk": "salespersonid", "store_nk": "storeid", "ship_method_nk": "shipmethodid", "credit_card_nk": "creditcardid"}.items()]
        + [_lost("fact_purchases", nk, c, "bought") for nk, c in {
            "vendor_nk": "vendorid", "product_nk": "productid", "location_nk": "locationid"}.items()]
        + [_lost("fact_inventory_snapshot", nk, c, "held") for nk, c in {"product_nk": "productid", "location_nk": "locationid"}.items()]
    )
)

CUSTOMER_RETENTION_SQL = "WITH " + S.fact_sales_cte("line") + """,
rows AS (SELECT customer_nk, order_date_key // 100 AS ym, order_date_key // 10000 * 12 + order_date_key // 100 % 100 AS m, total_due_line
         FROM fs WHERE customer_nk IS NOT NULL),
firsts AS (SELECT customer_nk, min(ym) AS cohort, min(m) AS first_m FROM rows GROUP BY customer_nk),
sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY cohort)
SELECT CAST(f.cohort AS INTEGER) AS cohort_month, CAST(r.m - f.first_m AS INTEGER) AS months_since, any_value(s.n) AS cohort_customers,
  count(DISTINCT r.customer_nk) AS active_customers, CAST(sum(r.total_due_line) AS DECIMAL(38,4)) AS revenue
FROM rows r JOIN firsts f USING (customer_nk) JOIN sizes s ON s.cohort = f.cohort
GROUP BY f.cohort, r.m - f.first_m"""

# The 90 days before the first of July 2025.
PRODUCT_STOCK_COVER_SQL = "WITH dp AS (" + D.DIM_PRODUCT_SQL + ")," + S.fact_sales_cte("line") + "," + L.fact_purchases_cte("line") + """,
sold AS (SELECT product_nk, sum(order_qty) AS n FROM fs WHERE order_date_key BETWEEN 20250402 AND 20250630 GROUP BY product_nk),
bought AS (SELECT product_nk, sum(order_qty) AS n FROM fp WHERE order_date_key BETWEEN 20250402 AND 20250630 GROUP BY product_nk),
held AS (SELECT productid, sum(quantity) AS n FROM product_inventory GROUP BY productid)
SELECT dp.product_nk, dp.product_name, CAST(coalesce(h.n, 0) AS BIGINT) AS quantity_on_hand, CAST(coalesce(s.n, 0) AS BIGINT) AS units_sold,
  CAST(coalesce(b.n, 0) AS BIGINT) AS units_purchased, 90 * CAST(coalesce(h.n, 0) AS DOUBLE) / nullif(s.n, 0) AS days_of_cover
FROM dp LEFT JOIN held h ON h.productid = dp.product_nk LEFT JOIN sold s ON s.product_nk = dp.product_nk
LEFT JOIN bought b ON b.product_nk = dp.product_nk"""
