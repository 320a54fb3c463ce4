"""The sales fact: current lines, exact measures, dimension keys and offer fan-out.

Plan shape, chosen for large line tables:

* current lines: lines are dealt out by order, once, and sorted for the join with
  their order, which also puts the latest version of each line first;
* order context: headers joined to customers once, and the six order-level
  dimension keys, dates and delivery times found on headers, which are several
  times fewer than lines;
* lines join that context on the order id where they already lie (so theirs is the
  one large shuffle);
* the product key and cost, then the offers of the line's product, are added
  with size-checked broadcasts (a product with a tenth of all lines then costs
  nothing extra); beyond the bound Spark shuffles and adaptive execution
  splits skewed keys.

Lines that cannot load are kept in the same pass with a ``reason``, so one
staged batch yields both the fact rows and the quarantine side table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions import date_key, elapsed_days, id_or_null, line_subtotal, money_times_qty
from lodestar.functions.columns import ratio_round4_units, to_long_units
from lodestar.operators.keys import bounded_broadcast, dealt_out, lookup, unknown_ids
from lodestar.schemas import MONEY
from lodestar.sources import written_once

LINE_COLUMNS = ["salesorderid", "productid", "orderqty", "unitprice", "unitpricediscount", "modifieddate"]

FACT_NK_COLUMNS = [
    "sales_order_line_id", "promotion_nk", "sales_order_number", "order_date_key", "due_date_key",
    "ship_date_key", "product_nk", "customer_nk", "territory_nk", "employee_nk", "store_nk",
    "ship_method_nk", "credit_card_nk", "order_qty", "unit_price", "unit_price_discount",
    "line_subtotal", "tax_amount_alloc", "freight_amount_alloc", "total_due_line",
    "standard_cost_amount", "gross_margin_amount", "shipping_days", "on_time_delivery",
]

# The source id behind each dimension key, and those of them in which 0 means missing.
SOURCE_IDS = {
    "promotion_nk": "specialofferid", "product_nk": "productid", "customer_nk": "customerid", "territory_nk": "territoryid",
    "employee_nk": "salespersonid", "store_nk": "storeid", "ship_method_nk": "shipmethodid", "credit_card_nk": "creditcardid",
}
ORDER_LEVEL = {nk: c for nk, c in SOURCE_IDS.items() if nk not in ("promotion_nk", "product_nk")}
ZERO_IS_MISSING = ("promotion_nk", "employee_nk", "store_nk", "ship_method_nk", "credit_card_nk")


@dataclass
class Dim:
    """A dimension's rows that facts resolve against (current rows for type 2)."""

    rows: DataFrame
    count: int | None = None


@dataclass
class SalesDims:
    product: Dim
    customer: Dim
    territory: Dim
    store: Dim
    employee: Dim
    shipmethod: Dim
    promotion: Dim
    creditcard: Dim


def in_several(rows: DataFrame, key: str, group: str, n: int | None = None) -> DataFrame:
    """The values of ``key``, as ``__key``, whose rows differ in ``group``; NULL is a value too.

    For keys that seldom repeat: combining rows where they are read would fill a task's
    memory and save nothing, so two narrow columns are dealt out first. ``n`` is the number of rows if known.
    """
    dealt = dealt_out(rows.select(F.col(key).alias("__key"), F.col(group).alias("__group")), n, "__key")
    ends = dealt.groupBy("__key").agg(F.min(F.struct("__group")).alias("first"), F.max(F.struct("__group")).alias("last"))
    return ends.where("first < last").select("__key")


def current_lines(order_line: DataFrame, above: int | None = None, upto: int | None = None) -> DataFrame:
    """The latest version of each sales line id; exact repeats count once.

    Versions are compared within their order: lines are moved and sorted once, for this and
    for the join with their order, and no task holds a table of its lines. Lines whose
    versions belong to several orders are looked for first, and only their latest version
    takes part. Rows tied on the latest ``modifieddate`` are exact copies.
    ``above`` and ``upto`` bound the line ids (exclusive, inclusive); the
    filters reach the Parquet scan or the JDBC query.
    """
    lines = order_line
    if above is not None:
        lines = lines.where(F.col("salesorderdetailid") > F.lit(above))
    if upto is not None:
        lines = lines.where(F.col("salesorderdetailid") <= F.lit(upto))
    # What a version without a date says does not count.
    dated = F.col("modifieddate").isNotNull()
    lines = lines.select("salesorderdetailid", *[F.when(dated, F.col(c)).alias(c) for c in LINE_COLUMNS])
    rows = lines.count()
    moved = written_once(in_several(lines, "salesorderdetailid", "salesorderid", rows), "moved-lines")
    n = moved.count()
    if n:
        moved, same = bounded_broadcast(moved, known_rows=n), F.col("salesorderdetailid").eqNullSafe(F.col("__key"))
        latest = [F.max_by(c, "modifieddate").alias(c) for c in LINE_COLUMNS[:-1]]
        latest = lines.join(moved, same, "left_semi").groupBy("salesorderdetailid").agg(*latest, F.max("modifieddate").alias("modifieddate"))
        lines = lines.join(moved, same, "left_anti").unionByName(latest)
    versions = Window.partitionBy("salesorderid", "salesorderdetailid").orderBy(F.desc("modifieddate"))
    lines = dealt_out(lines, rows, "salesorderid").withColumn("__version", F.row_number().over(versions))
    return lines.where("__version = 1").drop("__version")


def order_context(order_header: DataFrame, sales_customer: DataFrame, customer_rows: int | None = None) -> DataFrame:
    """Headers with ``__customer_known``, the customer's ``storeid`` and what all lines of an order share.

    That is date keys, shipping days, timeliness, and the amounts as counts of 0.0001 units.

    ``customer_rows`` bounds the customer table when known; the customer side
    is then broadcast, otherwise both sides shuffle on the customer id.
    """
    h = order_header.select(
        "salesorderid", "salesordernumber", "orderdate", "duedate", "shipdate", "customerid",
        "salespersonid", "territoryid", "shipmethodid", "creditcardid", "subtotal", "taxamt", "freight",
    )
    c = (
        sales_customer.select("customerid", "storeid")
        .dropDuplicates(["customerid"])
        .withColumn("__customer_known", F.lit(True))
    )
    context = h.join(bounded_broadcast(c, known_rows=customer_rows) if customer_rows is not None else c,
                     "customerid", "left")
    date_type = h.schema["orderdate"].dataType
    return context.select(
        "salesorderid", "salesordernumber", "customerid", "salespersonid", "territoryid", "shipmethodid", "creditcardid",
        "storeid", "__customer_known",
        date_key("orderdate").alias("order_date_key"),
        date_key("duedate").alias("due_date_key"),
        date_key("shipdate").alias("ship_date_key"),
        elapsed_days("orderdate", "shipdate", date_type).alias("shipping_days"),
        (F.col("shipdate") <= F.col("duedate")).alias("on_time_delivery"),
        to_long_units("subtotal").alias("__su"), to_long_units("taxamt").alias("__tu"), to_long_units("freight").alias("__fu"),
    )


def newer_headers(order_header: DataFrame, edits: DataFrame) -> DataFrame:
    """The header versions of ``edits`` that count: the latest of an order, unless the known one is later.

    On a tie the edit counts. Orders that only ``edits`` know are included.
    """
    columns = order_header.columns
    latest = edits.groupBy("salesorderid").agg(F.max_by(F.struct(*columns), "modifieddate").alias("__edit")).select("__edit.*")
    known = order_header.join(latest.select("salesorderid"), "salesorderid", "left_semi")
    known = known.select(F.col("salesorderid").alias("__id"), F.col("modifieddate").alias("__known"))
    return latest.join(known, F.col("salesorderid") == F.col("__id"), "left").where(
        F.col("__known").isNull() | (F.col("modifieddate") >= F.col("__known"))
    ).select(*columns)


def current_headers(order_header: DataFrame, edits: DataFrame) -> DataFrame:
    """Every order's header as the edits leave it."""
    newer = newer_headers(order_header, edits)
    return order_header.join(newer.select("salesorderid"), "salesorderid", "left_anti").unionByName(newer)


def with_reason(lines: DataFrame, context: DataFrame) -> DataFrame:
    """Lines joined to their order context, with the reason a line cannot load."""
    ctx = context.withColumn("__order_known", F.lit(True))
    joined = lines.join(ctx, "salesorderid", "left")
    reason = (
        F.when(F.col("__order_known").isNull(), F.lit("missing_order"))
        .when(F.col("__customer_known").isNull(), F.lit("missing_customer"))
        .when(F.col("order_date_key").isNull(), F.lit("no_order_date"))
    )
    return joined.withColumn("reason", reason)


def add_measures(df: DataFrame) -> DataFrame:
    """Exact line subtotal, allocated tax and freight, and total due.

    Tax and freight are ``line_subtotal * charge / header subtotal``, each
    rounded once; both are 0 when the header subtotal is 0 or NULL or the
    charge is NULL.  The total adds the unrounded allocations before rounding.
    """
    sub = line_subtotal("orderqty", "unitprice", "unitpricediscount")
    df = df.withColumn("line_subtotal", sub)
    # The subtotal is turned into a long count of 0.0001 units once, as the order's
    # amounts were; the three allocations then share them.
    df = df.withColumn("__lu", to_long_units("line_subtotal"))
    lu, su, tu, fu = F.col("__lu"), F.col("__su"), F.col("__tu"), F.col("__fu")
    guard = su.isNull() | (su == 0)
    zero = F.lit(0).cast(MONEY)
    charges = su + F.coalesce(tu, F.lit(0)) + F.coalesce(fu, F.lit(0))
    return df.select(
        "*",
        F.when(guard | tu.isNull(), zero).otherwise(ratio_round4_units(lu, tu, su)).alias("tax_amount_alloc"),
        F.when(guard | fu.isNull(), zero).otherwise(ratio_round4_units(lu, fu, su)).alias("freight_amount_alloc"),
        F.when(guard, F.col("line_subtotal")).otherwise(ratio_round4_units(lu, charges, su)).alias("total_due_line"),
    ).drop("__lu", "__su", "__tu", "__fu")


def measures_view(df: DataFrame) -> DataFrame:
    """Project measured lines to the per-line measure columns."""
    return df.select(
        F.col("salesorderdetailid").alias("sales_order_line_id"),
        F.col("salesorderid").alias("sales_order_id"),
        F.col("salesordernumber").alias("sales_order_number"),
        F.col("orderqty").alias("order_qty"),
        F.col("unitprice").alias("unit_price"),
        F.col("unitpricediscount").alias("unit_price_discount"),
        "line_subtotal", "tax_amount_alloc", "freight_amount_alloc", "total_due_line",
        "shipping_days", "on_time_delivery",
    )


def sales_line_measures(order_line: DataFrame, order_header: DataFrame, sales_customer: DataFrame) -> DataFrame:
    """One row per current line that loads, with its exact measures."""
    lines = with_reason(current_lines(order_line), order_context(order_header, sales_customer))
    return measures_view(add_measures(lines.where(F.col("reason").isNull())))


def quarantine(order_line: DataFrame, order_header: DataFrame, sales_customer: DataFrame) -> DataFrame:
    """Current lines that yield no fact row, with the reason for each."""
    lines = with_reason(current_lines(order_line), order_context(order_header, sales_customer))
    return lines.where(F.col("reason").isNotNull()).select(
        F.col("salesorderdetailid").alias("sales_order_line_id"),
        F.col("salesorderid").alias("sales_order_id"),
        "reason",
    )


def allocation_residuals(order_line: DataFrame, order_header: DataFrame, sales_customer: DataFrame) -> DataFrame:
    """Header subtotal, tax and freight minus the sums of their lines' stored amounts."""
    lines = with_reason(current_lines(order_line), order_context(order_header, sales_customer))
    measured = add_measures(lines.where(F.col("reason").isNull()))
    zero = F.lit(0).cast(MONEY)
    per_order = measured.groupBy("salesorderid").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("line_subtotal").alias("__sub"),
        F.sum("tax_amount_alloc").alias("__tax"),
        F.sum("freight_amount_alloc").alias("__fr"),
    )
    heads = order_header.select("salesorderid", "subtotal", "taxamt", "freight").dropDuplicates(["salesorderid"])
    out = per_order.join(heads, "salesorderid", "inner")
    return out.select(
        F.col("salesorderid").alias("sales_order_id"),
        F.col("line_count").cast(T.LongType()),
        (F.coalesce(F.col("subtotal"), zero) - F.col("__sub")).cast(MONEY).alias("subtotal_residual"),
        (F.coalesce(F.col("taxamt"), zero) - F.col("__tax")).cast(MONEY).alias("tax_residual"),
        (F.coalesce(F.col("freight"), zero) - F.col("__fr")).cast(MONEY).alias("freight_residual"),
    )


def _resolve_context(context: DataFrame, dims: SalesDims) -> DataFrame:
    """Order-level dimension keys, resolved once per header, with the ids that no dimension knows."""
    ctx = lookup(context, dims.customer.rows, "customerid", "customer_nk", ["customer_nk", "customer_key"],
                 dim_rows=dims.customer.count)
    ctx = lookup(ctx, dims.territory.rows, "territoryid", "territory_nk", ["territory_nk", "territory_key"],
                 dim_rows=dims.territory.count)
    ctx = lookup(ctx, dims.store.rows, id_or_null("storeid"), "store_nk", ["store_nk", "store_key"],
                 dim_rows=dims.store.count)
    ctx = lookup(ctx, dims.employee.rows, id_or_null("salespersonid"), "employee_nk",
                 ["employee_nk", "employee_key"], dim_rows=dims.employee.count)
    ctx = lookup(ctx, dims.shipmethod.rows, id_or_null("shipmethodid"), "ship_method_nk",
                 ["ship_method_nk", "ship_method_key"], dim_rows=dims.shipmethod.count)
    ctx = lookup(ctx, dims.creditcard.rows, id_or_null("creditcardid"), "credit_card_nk",
                 ["credit_card_nk", "credit_card_key"], dim_rows=dims.creditcard.count)
    return ctx.select("*", *unknown_ids(ORDER_LEVEL, ZERO_IS_MISSING)).drop(*ORDER_LEVEL.values())


def _bound(source, name: str) -> int | None:
    probe = getattr(source, "bound", None)
    return probe(name) if probe is not None else None


def product_offers(offer_product: DataFrame, promotion: Dim, grain: str = "offer") -> DataFrame:
    """Offers per product with their resolved promotion.

    ``grain="offer"`` keeps every offer row of a product (each fans a line out
    into one fact row); ``grain="line"`` keeps only the lowest offer id.
    """
    offers = offer_product.select(F.col("productid").alias("__offer_product"), "specialofferid")
    offers = offers.where(F.col("__offer_product").isNotNull())
    if grain == "line":
        offers = offers.groupBy("__offer_product").agg(F.min("specialofferid").alias("specialofferid"))
    elif grain != "offer":
        raise ValueError(f"unknown grain {grain!r}")
    # Position of each offer within its product (from 0), which orders a line's fact rows.
    pos = Window.partitionBy("__offer_product").orderBy(F.col("specialofferid").asc_nulls_first())
    offers = offers.withColumn("__offer_pos", F.row_number().over(pos) - 1)
    return lookup(offers, promotion.rows, id_or_null("specialofferid"), "promotion_nk",
                  ["promotion_nk", "promotion_key"], dim_rows=promotion.count)


def sales_candidate(
    source,
    dims: SalesDims,
    above: int | None = None,
    upto: int | None = None,
    grain: str = "offer",
    offers: DataFrame | None = None,
    few_lines: bool = False,
) -> DataFrame:
    """Every current line with id in ``(above, upto]``: fact columns or a ``reason``.

    Rows with a NULL ``reason`` are fact rows (with both natural and surrogate
    keys); other rows are quarantined lines, one per line, without offers.
    For an increment (``above`` is given) or a batch of ``few_lines``, only the headers of
    those lines' orders are resolved, so the cost follows the new lines, not all history.
    """
    headers = source.table("order_header")
    if few_lines or above is not None:
        new = source.table("order_line").where(F.col("salesorderdetailid") > F.lit(above)) if above is not None else source.table("order_line")
        headers = headers.join(new.select("salesorderid"), "salesorderid", "left_semi")
    context = order_context(headers, source.table("sales_customer"),
                            _bound(source, "sales_customer"))
    context = _resolve_context(context, dims)
    lines = with_reason(current_lines(source.table("order_line"), above, upto), context)
    lines = add_measures(lines)
    lines = lookup(lines, dims.product.rows, "productid", "product_nk",
                   ["product_nk", "product_key", "standard_cost"], dim_rows=dims.product.count, spread="salesorderdetailid")
    if offers is None:
        offers = product_offers(source.table("offer_product"), dims.promotion, grain)
    offers = bounded_broadcast(offers, known_rows=_bound(source, "offer_product"))
    loads = F.col("reason").isNull()
    lines = lines.join(offers, (F.col("productid") == F.col("__offer_product")) & loads, "left")
    cost = F.coalesce(money_times_qty("standard_cost", "orderqty"), F.lit(0).cast(MONEY))
    return lines.select(
        F.col("salesorderdetailid").alias("sales_order_line_id"),
        F.col("salesorderid").alias("sales_order_id"),
        "reason",
        "specialofferid", "__offer_pos",
        "promotion_nk", "promotion_key",
        F.col("salesordernumber").alias("sales_order_number"),
        "order_date_key", "due_date_key", "ship_date_key",
        "product_nk", "product_key", "customer_nk", "customer_key", "territory_nk", "territory_key",
        "employee_nk", "employee_key", "store_nk", "store_key", "ship_method_nk", "ship_method_key",
        "credit_card_nk", "credit_card_key",
        F.col("orderqty").alias("order_qty"),
        F.col("unitprice").alias("unit_price"),
        F.col("unitpricediscount").alias("unit_price_discount"),
        "line_subtotal", "tax_amount_alloc", "freight_amount_alloc", "total_due_line",
        cost.cast(MONEY).alias("standard_cost_amount"),
        (F.col("line_subtotal") - cost).cast(MONEY).alias("gross_margin_amount"),
        "shipping_days", "on_time_delivery",
        F.col("modifieddate").alias("line_modifieddate"),
        *unknown_ids({nk: c for nk, c in SOURCE_IDS.items() if nk not in ORDER_LEVEL}, ZERO_IS_MISSING),
        *[f"unknown_{nk}" for nk in ORDER_LEVEL],
    )


def fact_view(candidate: DataFrame) -> DataFrame:
    """Fact rows of a candidate batch, with natural keys."""
    return candidate.where(F.col("reason").isNull()).select(*FACT_NK_COLUMNS)


# --------------------------------------------------------------------------- reference SQL
#
# DuckDB SQL over the source tables (registered as views under their own
# names) stating what the per-line and fact queries return.  Tests compare the
# Spark results with it.  Exact money uses HUGEINT counts of 0.0001 and
# rounds half away from zero, as the Spark code does.

SALES_LINES_CTE = """
cur AS (
  SELECT salesorderdetailid, salesorderid, productid, orderqty, unitprice, unitpricediscount
  FROM (SELECT *, row_number() OVER (PARTITION BY salesorderdetailid ORDER BY modifieddate DESC) AS rn
        FROM order_line) WHERE rn = 1
),
cust AS (SELECT customerid, any_value(storeid) AS storeid FROM sales_customer GROUP BY customerid),
ctx AS (SELECT h.*, c.storeid FROM order_header h JOIN cust c ON c.customerid = h.customerid),
lines AS (
  SELECT l.*, x.salesordernumber, x.orderdate, x.duedate, x.shipdate, x.customerid, x.salespersonid,
         x.territoryid, x.shipmethodid, x.creditcardid, x.subtotal, x.taxamt, x.freight, x.storeid,
         CAST(CAST(l.orderqty * l.unitprice AS DECIMAL(18,4)) * (1 - l.unitpricediscount) AS DECIMAL(18,4))
           AS line_subtotal
  FROM cur l JOIN ctx x ON x.salesorderid = l.salesorderid
  WHERE x.orderdate IS NOT NULL
),
units AS (
  SELECT *, CAST(line_subtotal * 10000 AS HUGEINT) AS lu, CAST(subtotal * 10000 AS HUGEINT) AS su,
         CAST(taxamt * 10000 AS HUGEINT) AS tu, CAST(freight * 10000 AS HUGEINT) AS fu
  FROM lines
),
measured AS (
  SELECT *,
    CASE WHEN su IS NULL OR su = 0 OR tu IS NULL THEN CAST(0 AS DECIMAL(18,4))
         ELSE CAST(CAST(sign(lu * tu) * sign(su) * ((2 * abs(lu * tu) + abs(su)) // (2 * abs(su)))
                        AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) END AS tax_amount_alloc,
    CASE WHEN su IS NULL OR su = 0 OR fu IS NULL THEN CAST(0 AS DECIMAL(18,4))
         ELSE CAST(CAST(sign(lu * fu) * sign(su) * ((2 * abs(lu * fu) + abs(su)) // (2 * abs(su)))
                        AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) END AS freight_amount_alloc,
    CASE WHEN su IS NULL OR su = 0 THEN line_subtotal
         ELSE CAST(CAST(sign(lu * (su + coalesce(tu, 0) + coalesce(fu, 0))) * sign(su)
                        * ((2 * abs(lu * (su + coalesce(tu, 0) + coalesce(fu, 0))) + abs(su)) // (2 * abs(su)))
                        AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) END AS total_due_line,
    CAST(floor((epoch_us(shipdate) - epoch_us(orderdate)) / 86400000000.0) AS INTEGER) AS shipping_days,
    shipdate <= duedate AS on_time_delivery
  FROM units
)"""

SALES_LINE_MEASURES_SQL = "WITH " + SALES_LINES_CTE + """
SELECT salesorderdetailid AS sales_order_line_id, salesorderid AS sales_order_id,
       salesordernumber AS sales_order_number, orderqty AS order_qty, unitprice AS unit_price,
       unitpricediscount AS unit_price_discount, line_subtotal, tax_amount_alloc, freight_amount_alloc,
       total_due_line, shipping_days, on_time_delivery
FROM measured"""

SALES_LINE_QUARANTINE_SQL = """
WITH cur AS (
  SELECT salesorderdetailid, salesorderid
  FROM (SELECT *, row_number() OVER (PARTITION BY salesorderdetailid ORDER BY modifieddate DESC) AS rn
        FROM order_line) WHERE rn = 1
),
r AS (
  SELECT l.salesorderdetailid, l.salesorderid,
    CASE WHEN NOT EXISTS (SELECT 1 FROM order_header h WHERE h.salesorderid = l.salesorderid) THEN 'missing_order'
         WHEN NOT EXISTS (SELECT 1 FROM order_header h JOIN sales_customer c ON c.customerid = h.customerid
                          WHERE h.salesorderid = l.salesorderid) THEN 'missing_customer'
         WHEN EXISTS (SELECT 1 FROM order_header h WHERE h.salesorderid = l.salesorderid AND h.orderdate IS NULL)
           THEN 'no_order_date'
    END AS reason
  FROM cur l
)
SELECT salesorderdetailid AS sales_order_line_id, salesorderid AS sales_order_id, reason
FROM r WHERE reason IS NOT NULL"""

ALLOCATION_RESIDUALS_SQL = "WITH " + SALES_LINES_CTE + """
SELECT salesorderid AS sales_order_id, count(*) AS line_count,
       CAST(coalesce(any_value(subtotal), 0) - sum(line_subtotal) AS DECIMAL(18,4)) AS subtotal_residual,
       CAST(coalesce(any_value(taxamt), 0) - sum(tax_amount_alloc) AS DECIMAL(18,4)) AS tax_residual,
       CAST(coalesce(any_value(freight), 0) - sum(freight_amount_alloc) AS DECIMAL(18,4)) AS freight_residual
FROM measured GROUP BY salesorderid"""


def fact_sales_cte(grain: str = "offer") -> str:
    """DuckDB CTEs ending in ``fs``: the fact rows with natural keys, for one grain."""
    offers = (
        "SELECT productid, specialofferid FROM offer_product WHERE productid IS NOT NULL"
        if grain == "offer" else
        "SELECT productid, min(specialofferid) AS specialofferid FROM offer_product "
        "WHERE productid IS NOT NULL GROUP BY productid"
    )
    return SALES_LINES_CTE + f""",
latest AS (SELECT max(extract_date) AS e FROM product),
prod AS (SELECT productid, any_value(standardcost) AS standardcost FROM product
         WHERE extract_date = (SELECT e FROM latest) GROUP BY productid),
codes AS (SELECT DISTINCT code_set, code_id FROM code_list),
people AS (SELECT DISTINCT personid FROM sales_customer c JOIN person p ON p.businessentityid = c.personid),
stores_c AS (SELECT DISTINCT storeid FROM sales_customer c JOIN retail_store s ON s.businessentityid = c.storeid),
dim_cust AS (SELECT DISTINCT customerid FROM sales_customer
             WHERE personid IN (SELECT personid FROM people) OR storeid IN (SELECT storeid FROM stores_c)),
offers AS ({offers}),
fs AS (
  SELECT m.salesorderdetailid AS sales_order_line_id,
    CASE WHEN o.specialofferid <> 0 AND o.specialofferid IN (SELECT specialofferid FROM special_offer)
         THEN o.specialofferid END AS promotion_nk,
    m.salesordernumber AS sales_order_number,
    CAST(year(m.orderdate) * 10000 + month(m.orderdate) * 100 + day(m.orderdate) AS INTEGER) AS order_date_key,
    CAST(year(m.duedate) * 10000 + month(m.duedate) * 100 + day(m.duedate) AS INTEGER) AS due_date_key,
    CAST(year(m.shipdate) * 10000 + month(m.shipdate) * 100 + day(m.shipdate) AS INTEGER) AS ship_date_key,
    p.productid AS product_nk,
    CASE WHEN m.customerid IN (SELECT customerid FROM dim_cust) THEN m.customerid END AS customer_nk,
    CASE WHEN m.territoryid IN (SELECT code_id FROM codes WHERE code_set = 'territory')
         THEN m.territoryid END AS territory_nk,
    CASE WHEN m.salespersonid <> 0 AND m.salespersonid IN
              (SELECT businessentityid FROM person WHERE persontype = 'SP') THEN m.salespersonid END AS employee_nk,
    CASE WHEN m.storeid <> 0 AND m.storeid IN (SELECT businessentityid FROM retail_store)
         THEN m.storeid END AS store_nk,
    CASE WHEN m.shipmethodid <> 0 AND m.shipmethodid IN (SELECT code_id FROM codes WHERE code_set = 'ship_method')
         THEN m.shipmethodid END AS ship_method_nk,
    CASE WHEN m.creditcardid <> 0 AND m.creditcardid IN (SELECT creditcardid FROM credit_card)
         THEN m.creditcardid END AS credit_card_nk,
    m.orderqty AS order_qty, m.unitprice AS unit_price, m.unitpricediscount AS unit_price_discount,
    m.line_subtotal, m.tax_amount_alloc, m.freight_amount_alloc, m.total_due_line,
    CAST(coalesce(p.standardcost * m.orderqty, 0) AS DECIMAL(18,4)) AS standard_cost_amount,
    CAST(m.line_subtotal - coalesce(p.standardcost * m.orderqty, 0) AS DECIMAL(18,4)) AS gross_margin_amount,
    m.shipping_days, m.on_time_delivery
  FROM measured m
  LEFT JOIN prod p ON p.productid = m.productid
  LEFT JOIN offers o ON o.productid = m.productid
)"""


FACT_SALES_SQL = "WITH " + fact_sales_cte("offer") + "\nSELECT * FROM fs"
FACT_SALES_LINE_GRAIN_SQL = "WITH " + fact_sales_cte("line") + "\nSELECT * FROM fs"
