"""Reports over the loaded warehouse: facts by natural key and monthly breakdowns.

Facts store surrogate keys.  Reports name business ids and labels, so each
joins the few dimension columns it needs on the surrogate key, broadcasting a
dimension only under a known size bound.  Year and month come straight from
the ``yyyymmdd`` order date key, with no calendar join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.operators.keys import lookup
from lodestar.plans.sales import FACT_NK_COLUMNS
from lodestar.schemas import SUM_MONEY

PURCHASE_NK_COLUMNS = [
    "purchase_order_line_id", "location_nk", "purchase_order_number", "order_date_key",
    "vendor_nk", "product_nk", "order_qty", "unit_price", "line_total",
]
SNAPSHOT_NK_COLUMNS = ["snapshot_date_key", "product_nk", "location_nk", "quantity_on_hand"]

_SALES_KEYS = {
    "product_key": ("dim_product", "product_nk"),
    "customer_key": ("dim_customer", "customer_nk"),
    "territory_key": ("dim_territory", "territory_nk"),
    "employee_key": ("dim_employee", "employee_nk"),
    "store_key": ("dim_store", "store_nk"),
    "ship_method_key": ("dim_shipmethod", "ship_method_nk"),
    "promotion_key": ("dim_promotion", "promotion_nk"),
    "credit_card_key": ("dim_creditcard", "credit_card_nk"),
}


def year_month(date_key_col: str = "order_date_key") -> list:
    k = F.col(date_key_col)
    return [
        F.call_function("div", k, F.lit(10000)).cast(T.IntegerType()).alias("year"),
        F.pmod(F.call_function("div", k, F.lit(100)), F.lit(100)).cast(T.IntegerType()).alias("month"),
    ]


def _key_to_nk(wh, df: DataFrame, key_col: str, table: str, nk: str) -> DataFrame:
    return lookup(df, wh.read(table), key_col, key_col, [nk], dim_rows=wh.row_count(table))


def with_natural_keys(wh, fact: DataFrame, keys: dict[str, tuple[str, str]]) -> DataFrame:
    out = fact
    for key_col, (table, nk) in keys.items():
        out = _key_to_nk(wh, out, key_col, table, nk)
    return out


def fact_sales_rows(wh, segment: str | None = None) -> DataFrame:
    """``fact_sales`` (or one of its segments) with natural keys instead of surrogate keys."""
    fact = wh.read_segment("fact_sales", segment) if segment else wh.read("fact_sales")
    if fact is None:
        fact = wh.read("fact_sales").limit(0)
    return with_natural_keys(wh, fact, _SALES_KEYS).select(*FACT_NK_COLUMNS)


def fact_purchases_rows(wh, segment: str | None = None) -> DataFrame:
    """``fact_purchases`` (or one of its segments) with natural keys."""
    fact = wh.read_segment("fact_purchases", segment) if segment else wh.read("fact_purchases")
    if fact is None:
        fact = wh.read("fact_purchases").limit(0)
    keys = {
        "location_key": ("dim_location", "location_nk"),
        "vendor_key": ("dim_vendor", "vendor_nk"),
        "product_key": ("dim_product", "product_nk"),
    }
    return with_natural_keys(wh, fact, keys).select(*PURCHASE_NK_COLUMNS)


def snapshot_rows(wh, snapshot_date_key: int) -> DataFrame:
    fact = wh.read("fact_inventory_snapshot").where(F.col("snapshot_date_key") == snapshot_date_key)
    keys = {"product_key": ("dim_product", "product_nk"), "location_key": ("dim_location", "location_nk")}
    return with_natural_keys(wh, fact, keys).select(*SNAPSHOT_NK_COLUMNS)


def _money(c: str):
    return F.sum(c).cast(SUM_MONEY)


def revenue_by_category_month(wh) -> DataFrame:
    """Revenue, net sales, margin and units per product category and month."""
    fact = lookup(wh.read("fact_sales"), wh.read("dim_product"), "product_key", "product_key", ["category"],
                  dim_rows=wh.row_count("dim_product"))
    return fact.select(*year_month(), "*").groupBy("year", "month", "category").agg(
        _money("total_due_line").alias("revenue"),
        _money("line_subtotal").alias("net_sales"),
        _money("gross_margin_amount").alias("gross_margin"),
        F.sum("order_qty").cast(T.LongType()).alias("units"),
    )


def revenue_by_customer_type_month(wh) -> DataFrame:
    """Revenue and distinct orders by the current customer type of each fact's customer."""
    dim = wh.read("dim_customer")
    n = wh.row_count("dim_customer")
    fact = lookup(wh.read("fact_sales"), dim, "customer_key", "customer_key", ["customer_nk"], dim_rows=n)
    current = dim.where(F.col("is_current"))
    fact = lookup(fact, current, "customer_nk", "customer_nk", ["customer_type"], dim_rows=n)
    return fact.select(*year_month(), "*").groupBy("year", "month", "customer_type").agg(
        _money("total_due_line").alias("revenue"),
        F.count_distinct("sales_order_number").cast(T.LongType()).alias("orders"),
    )


def _labelled(wh, totals: DataFrame, key: str, table: str, columns: list[str], rename: dict | None = None) -> DataFrame:
    """Name the groups of a small result; text inside the aggregate would make Spark sort the whole fact."""
    return lookup(totals, wh.read(table), key, key, columns, rename=rename, dim_rows=wh.row_count(table))


def sales_by_promotion_month(wh) -> DataFrame:
    """Revenue, units and fact rows per promotion; lines without an offer form the NULL group."""
    agg = wh.read("fact_sales").select(*year_month(), "*").groupBy("year", "month", "promotion_key").agg(
        _money("total_due_line").alias("revenue"),
        F.sum("order_qty").cast(T.LongType()).alias("units"),
        F.count(F.lit(1)).cast(T.LongType()).alias("fact_rows"),
    )
    agg = _labelled(wh, agg, "promotion_key", "dim_promotion", ["promotion_nk", "description"])
    return agg.select("year", "month", "promotion_nk", "description", "revenue", "units", "fact_rows")


def revenue_by_employee_month(wh) -> DataFrame:
    """Revenue and distinct orders per salesperson; orders without one form the NULL group."""
    agg = wh.read("fact_sales").select(*year_month(), "*").groupBy("year", "month", "employee_key").agg(
        _money("total_due_line").alias("revenue"),
        F.count_distinct("sales_order_number").cast(T.LongType()).alias("orders"),
    )
    agg = _labelled(wh, agg, "employee_key", "dim_employee", ["employee_nk", "employee_name"])
    return agg.select("year", "month", "employee_nk", "employee_name", "revenue", "orders")


def delivery_by_ship_method_month(wh) -> DataFrame:
    """Average shipping days and share delivered on time per ship method."""
    agg = wh.read("fact_sales").select(*year_month(), "*").groupBy("year", "month", "ship_method_key").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("fact_rows"),
        F.avg("shipping_days").cast(T.DoubleType()).alias("avg_shipping_days"),
        (F.count_if(F.col("on_time_delivery")) / F.count(F.lit(1))).cast(T.DoubleType()).alias("on_time_rate"),
    )
    agg = _labelled(wh, agg, "ship_method_key", "dim_shipmethod", ["ship_method_nk", "name"], {"name": "ship_method_name"})
    return agg.select("year", "month", "ship_method_nk", "ship_method_name", "fact_rows",
                      "avg_shipping_days", "on_time_rate")


def purchases_by_vendor_month(wh) -> DataFrame:
    """Amount and units purchased per vendor."""
    agg = wh.read("fact_purchases").select(*year_month(), "*").groupBy("year", "month", "vendor_key").agg(
        _money("line_total").alias("total_purchases"),
        F.sum("order_qty").cast(T.LongType()).alias("units"),
    )
    agg = _labelled(wh, agg, "vendor_key", "dim_vendor", ["vendor_nk", "vendor_name"])
    return agg.select("year", "month", "vendor_nk", "vendor_name", "total_purchases", "units")


def inventory_on_hand_by_location(wh, snapshot_date_key: int) -> DataFrame:
    """Stock, distinct products and stock rows per location on one snapshot date."""
    rows = wh.read("fact_inventory_snapshot").where(F.col("snapshot_date_key") == snapshot_date_key)
    rows = lookup(rows, wh.read("dim_product"), "product_key", "product_key", ["product_nk"],
                  dim_rows=wh.row_count("dim_product"))
    agg = rows.groupBy("location_key").agg(
        F.sum("quantity_on_hand").cast(T.LongType()).alias("quantity"),
        F.count_distinct("product_nk").cast(T.LongType()).alias("products"),
        F.count(F.lit(1)).cast(T.LongType()).alias("stock_rows"),
    )
    agg = _labelled(wh, agg, "location_key", "dim_location", ["location_nk", "location_name"])
    return agg.select("location_nk", "location_name", "quantity", "products", "stock_rows")


def inventory_value_by_category(wh, snapshot_date_key: int) -> DataFrame:
    """Stock quantity and value at the current standard cost, per product category."""
    rows = wh.read("fact_inventory_snapshot").where(F.col("snapshot_date_key") == snapshot_date_key)
    dim = wh.read("dim_product")
    n = wh.row_count("dim_product")
    rows = lookup(rows, dim, "product_key", "product_key", ["product_nk"], dim_rows=n)
    current = dim.where(F.col("is_current"))
    rows = lookup(rows, current, "product_nk", "product_nk", ["category", "standard_cost"], dim_rows=n)
    value = F.coalesce(F.col("quantity_on_hand") * F.col("standard_cost"), F.lit(0))
    return rows.groupBy("category").agg(
        F.sum("quantity_on_hand").cast(T.LongType()).alias("quantity"),
        F.sum(value).cast(SUM_MONEY).alias("stock_value"),
    )


def revenue_by_store_month(wh) -> DataFrame:
    """Monthly revenue, orders and units per store customer; other customers form the NULL group."""
    agg = wh.read("fact_sales").select(*year_month(), "*").groupBy("year", "month", "store_key").agg(
        _money("total_due_line").alias("revenue"),
        F.count_distinct("sales_order_number").cast(T.LongType()).alias("orders"),
        F.sum("order_qty").cast(T.LongType()).alias("units"),
    )
    agg = _labelled(wh, agg, "store_key", "dim_store", ["store_nk", "store_name"])
    return agg.select("year", "month", "store_nk", "store_name", "revenue", "orders", "units")


def revenue_by_card_type_month(wh) -> DataFrame:
    """Monthly revenue and orders per card type as stored (variants stay apart); no card is NULL."""
    fact = lookup(wh.read("fact_sales"), wh.read("dim_creditcard"), "credit_card_key", "credit_card_key",
                  ["card_type"], dim_rows=wh.row_count("dim_creditcard"))
    return fact.select(*year_month(), "*").groupBy("year", "month", "card_type").agg(
        _money("total_due_line").alias("revenue"),
        F.count_distinct("sales_order_number").cast(T.LongType()).alias("orders"),
    )


def as_of(dim: DataFrame, day, columns: list[str]) -> DataFrame:
    """Versions of a type 2 dimension valid on ``day``: ``valid_from <= day < valid_to``."""
    d = F.lit(day)
    valid = (F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (d < F.col("valid_to")))
    return dim.where(valid).select(*columns)


# --------------------------------------------------------------------------- reference SQL
# DuckDB SQL over the source tables for each report after a full load on
# default parameters.


def _report_sql(body: str) -> str:
    from lodestar.plans.load import SNAPSHOT_CTE, fact_purchases_cte
    from lodestar.plans.sales import fact_sales_cte

    return "WITH " + fact_sales_cte("offer") + "," + fact_purchases_cte("location") + "," + SNAPSHOT_CTE + """,
fsm AS (SELECT CAST(order_date_key // 10000 AS INTEGER) AS year,
               CAST(order_date_key // 100 % 100 AS INTEGER) AS month, * FROM fs),
fpm AS (SELECT CAST(order_date_key // 10000 AS INTEGER) AS year,
               CAST(order_date_key // 100 % 100 AS INTEGER) AS month, * FROM fp),
sub_r AS (SELECT code_id, any_value(parent_id) AS parent_id, any_value(name) AS name FROM code_list
          WHERE code_set = 'product_subcategory' GROUP BY code_id),
cat_r AS (SELECT code_id, any_value(name) AS name FROM code_list WHERE code_set = 'product_category'
          GROUP BY code_id),
prod_cat AS (
  SELECT p.productid, c.name AS category, p.standardcost
  FROM (SELECT productid, any_value(productsubcategoryid) AS productsubcategoryid,
               any_value(standardcost) AS standardcost
        FROM product WHERE extract_date = (SELECT max(extract_date) FROM product) GROUP BY productid) p
  LEFT JOIN sub_r s ON s.code_id = p.productsubcategoryid LEFT JOIN cat_r c ON c.code_id = s.parent_id
),
cust_type AS (
  SELECT c.customerid,
    CASE WHEN c.storeid IN (SELECT businessentityid FROM retail_store) THEN 'Store'
         WHEN c.personid IN (SELECT businessentityid FROM person) THEN 'Individual' END AS customer_type
  FROM (SELECT customerid, any_value(personid) AS personid, any_value(storeid) AS storeid
        FROM sales_customer GROUP BY customerid) c
)
""" + body


REVENUE_BY_CATEGORY_MONTH_SQL = _report_sql("""
SELECT f.year, f.month, p.category, CAST(sum(f.total_due_line) AS DECIMAL(38,4)) AS revenue,
  CAST(sum(f.line_subtotal) AS DECIMAL(38,4)) AS net_sales,
  CAST(sum(f.gross_margin_amount) AS DECIMAL(38,4)) AS gross_margin, CAST(sum(f.order_qty) AS BIGINT) AS units
FROM fsm f LEFT JOIN prod_cat p ON p.productid = f.product_nk
GROUP BY f.year, f.month, p.category""")

REVENUE_BY_CUSTOMER_TYPE_MONTH_SQL = _report_sql("""
SELECT f.year, f.month, t.customer_type, CAST(sum(f.total_due_line) AS DECIMAL(38,4)) AS revenue,
  count(DISTINCT f.sales_order_number) AS orders
FROM fsm f LEFT JOIN cust_type t ON t.customerid = f.customer_nk
GROUP BY f.year, f.month, t.customer_type""")

SALES_BY_PROMOTION_MONTH_SQL = _report_sql("""
SELECT f.year, f.month, f.promotion_nk, any_value(o.description) AS description,
  CAST(sum(f.total_due_line) AS DECIMAL(38,4)) AS revenue, CAST(sum(f.order_qty) AS BIGINT) AS units,
  count(*) AS fact_rows
FROM fsm f LEFT JOIN special_offer o ON o.specialofferid = f.promotion_nk
GROUP BY f.year, f.month, f.promotion_nk""")

REVENUE_BY_EMPLOYEE_MONTH_SQL = _report_sql("""
SELECT f.year, f.month, f.employee_nk,
  any_value(CASE WHEN p.businessentityid IS NULL THEN NULL
                 WHEN p.firstname IS NULL OR p.lastname IS NULL THEN 'N/A'
                 ELSE p.firstname || ' ' || p.lastname END) AS employee_name,
  CAST(sum(f.total_due_line) AS DECIMAL(38,4)) AS revenue, count(DISTINCT f.sales_order_number) AS orders
FROM fsm f LEFT JOIN person p ON p.businessentityid = f.employee_nk AND p.persontype = 'SP'
GROUP BY f.year, f.month, f.employee_nk""")

DELIVERY_BY_SHIP_METHOD_MONTH_SQL = _report_sql("""
SELECT f.year, f.month, f.ship_method_nk, any_value(s.name) AS ship_method_name, count(*) AS fact_rows,
  CAST(avg(f.shipping_days) AS DOUBLE) AS avg_shipping_days,
  CAST(count(*) FILTER (WHERE f.on_time_delivery) AS DOUBLE) / count(*) AS on_time_rate
FROM fsm f LEFT JOIN (SELECT code_id, any_value(name) AS name FROM code_list WHERE code_set = 'ship_method'
                      GROUP BY code_id) s ON s.code_id = f.ship_method_nk
GROUP BY f.year, f.month, f.ship_method_nk""")

PURCHASES_BY_VENDOR_MONTH_SQL = _report_sql("""
SELECT f.year, f.month, f.vendor_nk, any_value(v.name) AS vendor_name,
  CAST(sum(f.line_total) AS DECIMAL(38,4)) AS total_purchases, CAST(sum(f.order_qty) AS BIGINT) AS units
FROM fpm f LEFT JOIN (SELECT code_id, any_value(name) AS name FROM code_list WHERE code_set = 'vendor'
                      GROUP BY code_id) v ON v.code_id = f.vendor_nk
GROUP BY f.year, f.month, f.vendor_nk""")

INVENTORY_ON_HAND_BY_LOCATION_SQL = _report_sql("""
SELECT s.location_nk, any_value(l.name) AS location_name, CAST(sum(s.quantity_on_hand) AS BIGINT) AS quantity,
  count(DISTINCT s.product_nk) AS products, count(*) AS stock_rows
FROM snap s LEFT JOIN loc_s l ON l.code_id = s.location_nk
GROUP BY s.location_nk""")

INVENTORY_VALUE_BY_CATEGORY_SQL = _report_sql("""
SELECT p.category, CAST(sum(s.quantity_on_hand) AS BIGINT) AS quantity,
  CAST(sum(coalesce(s.quantity_on_hand * p.standardcost, 0)) AS DECIMAL(38,4)) AS stock_value
FROM snap s LEFT JOIN prod_cat p ON p.productid = s.product_nk
GROUP BY p.category""")

REVENUE_BY_STORE_MONTH_SQL = _report_sql("""
SELECT f.year, f.month, f.store_nk, any_value(s.name) AS store_name,
  CAST(sum(f.total_due_line) AS DECIMAL(38,4)) AS revenue, count(DISTINCT f.sales_order_number) AS orders,
  CAST(sum(f.order_qty) AS BIGINT) AS units
FROM fsm f LEFT JOIN retail_store s ON s.businessentityid = f.store_nk
GROUP BY f.year, f.month, f.store_nk""")

REVENUE_BY_CARD_TYPE_MONTH_SQL = _report_sql("""
SELECT f.year, f.month, c.cardtype AS card_type, CAST(sum(f.total_due_line) AS DECIMAL(38,4)) AS revenue,
  count(DISTINCT f.sales_order_number) AS orders
FROM fsm f LEFT JOIN credit_card c ON c.creditcardid = f.credit_card_nk
GROUP BY f.year, f.month, c.cardtype""")
