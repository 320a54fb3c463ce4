"""Runnable jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds one Parquet extract per source table.  Jobs that need a
warehouse build one in a fresh folder under the session's
``spark.checkpoint.dir`` (shared by every executor).  Jobs that only read a
fully loaded warehouse share one load per session, source folder and
parameters, so a series of reports pays for the load once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions import date_key_of
from lodestar.operators import checks as C
from lodestar.operators.scd import classify_changes
from lodestar.plans import analyses as A
from lodestar.plans import cube
from lodestar.plans import dimensions as D
from lodestar.plans import kpis as K
from lodestar.plans import load as L
from lodestar.plans import planning as P
from lodestar.plans import reports as R
from lodestar.plans import revisions as V
from lodestar.plans import sales as S
from lodestar.schemas import (
    PRIMARY_KEYS, TYPE1_NATURAL_KEYS, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES, required_columns,
)
from lodestar.sources import FrameSource, ParquetSource, Warehouse, new_scratch_folder

AS_OF_DATE = _dt.date(2025, 4, 15)
RERUN_DATES = (_dt.date(2025, 7, 1), _dt.date(2025, 7, 2))
LATE_CUTOFF = _dt.datetime(2025, 6, 1)
FORECAST_FROM = _dt.date(2025, 4, 1)
REFERENCE_CALENDAR = (_dt.date(2000, 1, 1), _dt.date(2015, 12, 31))

_loaded: dict[tuple, str] = {}


def _session_key(spark: SparkSession, source_dir: str, *more) -> tuple:
    """Names a session and the state of its source files, so that changed files are loaded anew."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source_dir)
    state = files.agg(F.expr("bit_xor(xxhash64(path, modificationTime, length))")).first()[0]
    return (spark.sparkContext.applicationId, source_dir.rstrip("/"), state, *more)


def source(spark: SparkSession, source_dir: str) -> ParquetSource:
    return ParquetSource(spark, source_dir)


def fresh_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    wh = Warehouse(spark, new_scratch_folder(spark, f"warehouse-{purpose}"), fresh=True)
    wh.create()
    return wh


def loaded_warehouse(spark: SparkSession, source_dir: str, grain: str = "default") -> Warehouse:
    """A warehouse after :func:`full_load` on default parameters (shared per session)."""
    key = _session_key(spark, source_dir, grain)
    if key not in _loaded:
        wh = fresh_warehouse(spark, "full" if grain == "default" else "line-grain")
        src = source(spark, source_dir)
        params = L.LoadParams()
        if grain == "default":
            L.full_load(wh, src, params)
        else:
            L.load_calendar(wh, params.calendar_start, params.calendar_end)
            L.load_dimensions(wh, src, params.load_date, params.extract_date)
            L.load_sales(wh, src, params, incremental=False, grain="line")
            L.load_purchases(wh, src, params, truncate=True, grain="line")
            L.load_inventory_snapshot(wh, src, params)
        _loaded[key] = wh.root
    return Warehouse(spark, _loaded[key])


def _dims_only(spark: SparkSession, src, purpose: str, load_date=L.DEFAULT_LOAD_DATE) -> Warehouse:
    wh = fresh_warehouse(spark, purpose)
    L.load_calendar(wh, *L.DEFAULT_CALENDAR)
    L.load_dimensions(wh, src, load_date)
    return wh


# --------------------------------------------------------------------------- per-line sales


def sales_line_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    src = source(spark, source_dir)
    return S.sales_line_measures(src.table("order_line"), src.table("order_header"), src.table("sales_customer"))


def allocation_residuals(spark: SparkSession, source_dir: str) -> DataFrame:
    src = source(spark, source_dir)
    return S.allocation_residuals(src.table("order_line"), src.table("order_header"), src.table("sales_customer"))


def sales_line_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines the sales load drops, as written to the side table next to the fact."""
    wh = loaded_warehouse(spark, source_dir)
    return wh.read("sales_line_quarantine").select("sales_order_line_id", "sales_order_id", "reason")


# --------------------------------------------------------------------------- dimensions


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    src = source(spark, source_dir)
    wh = fresh_warehouse(spark, "dim-product")
    inc = D.product_rows(src.table("product"), src.table("code_list"), D.latest_extract_date(src.table("product")))
    inc = inc.withColumn("load_date", F.lit(L.DEFAULT_LOAD_DATE))
    wh.commit([L.merge_product_dimension(wh, inc, rows_hint=src.bound("product"))])
    return wh.read("dim_product")


def product_history(spark: SparkSession, src) -> Warehouse:
    """Dimension after replaying every product extract in date order, each on its own date."""
    wh = fresh_warehouse(spark, "product-history")
    L.replay_product_history(wh, src)
    return wh


def dim_product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_history(spark, source(spark, source_dir)).read("dim_product")


def product_as_of(spark: SparkSession, source_dir: str, as_of: _dt.date = AS_OF_DATE) -> DataFrame:
    dim = dim_product_history(spark, source_dir)
    d = F.lit(as_of)
    valid = (F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (d < F.col("valid_to")))
    return dim.where(valid).select(
        "product_nk", "product_name", "product_number", "color", "size", "style", "subcategory",
        "category", "standard_cost", "list_price", "valid_from",
    )


def product_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status of each product of the newest extract against a dimension built from the one before."""
    src = source(spark, source_dir)
    product, codes = src.table("product"), src.table("code_list")
    dates = D.extract_dates(product)
    if len(dates) < 2:
        e1, e2 = None, dates[-1] if dates else None
    else:
        e1, e2 = dates[-2], dates[-1]
    new = D.product_rows(product, codes, e2)
    old = D.product_rows(product, codes, e1) if e1 is not None else new.limit(0)
    out = classify_changes(old, new, "product_nk", D.PRODUCT_ATTRS)
    return out.select("product_nk", "status")


def _customer_dim(spark: SparkSession, source_dir: str, dates, last_only: bool) -> DataFrame:
    src = source(spark, source_dir)
    wh = fresh_warehouse(spark, "dim-customer")
    rows = D.customer_rows(src.table("sales_customer"), src.table("person"), src.table("retail_store"))
    if last_only:
        rows = D.last_customer_rows(rows)
    for d in dates:
        out, last = D.merge_customer(wh.read("dim_customer"), rows, d, wh.max_id("dim_customer"))
        wh.write_and_commit("dim_customer", out, max_id=last, max_id_col="customer_key")
    return wh.read("dim_customer")


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _customer_dim(spark, source_dir, [L.DEFAULT_LOAD_DATE], last_only=False)


def dim_customer_last_only(spark: SparkSession, source_dir: str) -> DataFrame:
    return _customer_dim(spark, source_dir, [L.DEFAULT_LOAD_DATE], last_only=True)


def dim_customer_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    return _customer_dim(spark, source_dir, list(RERUN_DATES), last_only=False)


def _type1(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        src = source(spark, source_dir)
        wh = fresh_warehouse(spark, name.replace("_", "-"))
        out, last = D.merge_type1(name, wh.read(name), D.type1_rows(name, src), wh.max_id(name),
                                  rows_hint=src.bound(D.TYPE1_SOURCE[name]))
        wh.write_and_commit(name, out, max_id=last, max_id_col=D.TYPE1[name].key)
        return wh.read(name)

    job.__name__ = name
    job.__doc__ = f"Load the type 1 dimension {name} into an empty warehouse."
    return job


dim_territory = _type1("dim_territory")
dim_employee = _type1("dim_employee")
dim_store = _type1("dim_store")
dim_shipmethod = _type1("dim_shipmethod")
dim_promotion = _type1("dim_promotion")
dim_vendor = _type1("dim_vendor")
dim_creditcard = _type1("dim_creditcard")
dim_location = _type1("dim_location")


def load_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, "dimensions")
    stats = L.load_dimensions(wh, source(spark, source_dir), L.DEFAULT_LOAD_DATE)
    rows = [(name, int(n), int(c)) for name, (n, c) in stats.items()]
    return spark.createDataFrame(rows, "dimension string, rows bigint, current_rows bigint")


def create_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the namespace and fifteen empty typed tables; report each table's columns."""
    wh = Warehouse(spark, new_scratch_folder(spark, "warehouse-new"), fresh=True)
    created = set(wh.create(materialize=True))
    rows = [
        (t, t in created, len(WAREHOUSE_SCHEMAS[t].fields), wh.row_count(t) or 0)
        for t in WAREHOUSE_TABLES
    ]
    return spark.createDataFrame(rows, "table_name string, created boolean, columns int, row_count bigint")


# --------------------------------------------------------------------------- facts


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.fact_sales_rows(loaded_warehouse(spark, source_dir))


def fact_sales_line_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.fact_sales_rows(loaded_warehouse(spark, source_dir, grain="line"))


def fact_sales_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append sales above the stored mark (none stored: all lines); return the appended rows."""
    src = source(spark, source_dir)
    wh = _dims_only(spark, src, "sales-increment")
    result = L.load_sales(wh, src, L.LoadParams(), incremental=True)
    return R.fact_sales_rows(wh, segment=result.segment)


def fact_sales_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interrupt a sales increment after staging and again after publishing, then rerun it.

    The result is the fact rows above the starting mark after the restarts:
    each line's rows once.  A last rerun after completion appends nothing.
    """
    src = source(spark, source_dir)
    wh = _dims_only(spark, src, "sales-restart")
    params = L.LoadParams()
    L.load_sales(wh, src, params, incremental=True, stop_after="stage")
    L.load_sales(wh, src, params, incremental=True, stop_after="publish")
    L.load_sales(wh, src, params, incremental=True)
    L.load_sales(wh, src, params, incremental=True)
    return R.fact_sales_rows(wh)


def full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, "full-load")
    counts = L.full_load(wh, source(spark, source_dir), L.LoadParams())
    return spark.createDataFrame([(t, int(n)) for t, n in counts.items()], "table_name string, row_count bigint")


def daily_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily run on a loaded warehouse: re-merge dimensions, append sales above the mark.

    The day before loaded the lines of the first nine tenths of the id range.
    """
    src = source(spark, source_dir)
    wh = _dims_only(spark, src, "daily", load_date=RERUN_DATES[0])
    lines = src.table("order_line")
    known = (lines.agg(F.max("salesorderdetailid")).first()[0] or 0) * 9 // 10
    before = FrameSource({"order_line": lines.where(F.col("salesorderdetailid") <= known)}, base=src)
    L.load_sales(wh, before, L.LoadParams(load_date=RERUN_DATES[0]), incremental=False)
    result = L.daily_incremental(wh, src, L.LoadParams(load_date=RERUN_DATES[1]))
    return R.fact_sales_rows(wh, segment=result.segment)


def fact_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.fact_purchases_rows(loaded_warehouse(spark, source_dir))


def fact_purchases_line_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.fact_purchases_rows(loaded_warehouse(spark, source_dir, grain="line"))


def fact_purchases_append(spark: SparkSession, source_dir: str, runs: int = 2) -> DataFrame:
    src = source(spark, source_dir)
    wh = _dims_only(spark, src, "purchases-append")
    for _ in range(runs):
        L.load_purchases(wh, src, L.LoadParams(), truncate=False)
    return R.fact_purchases_rows(wh)


def _half_of_ids(lines: DataFrame, column: str) -> int:
    return (lines.agg(F.max(column)).first()[0] or 0) // 2


def fact_purchases_incremental(spark: SparkSession, source_dir: str, mark: str | None = None) -> DataFrame:
    """Append purchases above a stored mark (default: half the largest id); return the appended rows."""
    src = source(spark, source_dir)
    lines = src.table("purchase_line")
    mark = str(_half_of_ids(lines, "purchaseorderdetailid")) if mark is None else mark
    wh = _dims_only(spark, src, "purchase-increment")
    known = lines.where(F.col("purchaseorderdetailid") <= (L.parse_mark(mark) or 0))
    L.load_purchases(wh, FrameSource({"purchase_line": known}, base=src), L.LoadParams(), truncate=True)
    L.write_mark(wh, mark, L.PURCHASE_PIPELINE)
    result = L.load_purchases(wh, src, L.LoadParams(), incremental=True)
    return R.fact_purchases_rows(wh, segment=result.segment)


def revise_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact after a full load and the header edits that arrived later."""
    src = source(spark, source_dir)
    wh = _dims_only(spark, src, "revised")
    L.load_sales(wh, src, L.LoadParams(), incremental=False)
    V.revise_sales(wh, src, src.table("order_header_edit"), L.LoadParams())
    return R.fact_sales_rows(wh)


def nightly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and purchases as the published views show them before and after a nightly run.

    The day before, the warehouse was loaded with the lines of the first half of the ids.
    """
    src = source(spark, source_dir)
    sales, purchases = src.table("order_line"), src.table("purchase_line")
    before = FrameSource({
        "order_line": sales.where(F.col("salesorderdetailid") <= _half_of_ids(sales, "salesorderdetailid")),
        "purchase_line": purchases.where(F.col("purchaseorderdetailid") <= _half_of_ids(purchases, "purchaseorderdetailid")),
    }, base=src)
    wh = fresh_warehouse(spark, "nightly")
    L.full_load(wh, before, L.LoadParams(load_date=RERUN_DATES[0]), mark_purchases=True)
    K.register_views(spark, wh)

    def shown(suffix: str) -> DataFrame:
        """What the views show now: one row a month, kept as it is while they move on."""
        revenue = spark.sql(f"SELECT year, month, total_revenue AS revenue_{suffix} FROM v_kpi_sales_revenue")
        bought = spark.sql(f"SELECT year, month, total_purchases AS purchases_{suffix} FROM v_kpi_total_purchases")
        months = revenue.join(bought, ["year", "month"], "full_outer")
        return spark.createDataFrame(months.collect(), months.schema)

    first = shown("before")
    L.nightly_refresh(wh, src, L.LoadParams(load_date=RERUN_DATES[1]))
    return first.join(shown("after"), ["year", "month"], "full_outer").select(
        "year", "month", "revenue_before", "revenue_after", "purchases_before", "purchases_after")


def snapshot_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock on hand per location on every date of the stock extracts."""
    src = source(spark, source_dir)
    wh = _dims_only(spark, src, "stock-history")
    L.load_stock_history(wh, src.table("stock_extract"), L.LoadParams())
    return A.stock_by_location_and_date(wh)


def late_lines_report(spark: SparkSession, source_dir: str, cutoff: _dt.datetime = LATE_CUTOFF) -> DataFrame:
    """Lines that came after a load (of all changes before ``cutoff``) with ids below its mark."""
    src = source(spark, source_dir)
    wh = _dims_only(spark, src, "late-lines")
    early = src.table("order_line").where(F.col("modifieddate") < F.lit(cutoff))
    L.load_sales(wh, FrameSource({"order_line": early}, base=src), L.LoadParams(), incremental=False)
    return A.late_lines(wh, src)


def catch_up_fact_sales(spark: SparkSession, source_dir: str, cutoff: _dt.datetime = LATE_CUTOFF) -> DataFrame:
    """Months that change when a fact loaded from the changes before ``cutoff`` catches up with all lines."""
    src = source(spark, source_dir)
    wh = _dims_only(spark, src, "catch-up")
    early = src.table("order_line").where(F.col("modifieddate") < F.lit(cutoff))
    L.load_sales(wh, FrameSource({"order_line": early}, base=src), L.LoadParams(), incremental=False)
    return V.catch_up_sales(wh, src, L.LoadParams())


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales totals at every level of period, product and territory, stored as a warehouse table."""
    return cube.store_sales_cube(loaded_warehouse(spark, source_dir))


def basket_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that are bought together, as association rules over all orders."""
    return P.basket_rules(loaded_warehouse(spark, source_dir, grain="line").read_stored("fact_sales"))


def demand_forecast(spark: SparkSession, source_dir: str, first: _dt.date = FORECAST_FROM) -> DataFrame:
    """Expected and actual units per product in the three months from ``first``."""
    wh = loaded_warehouse(spark, source_dir, grain="line")
    return P.demand_forecast(wh.read_stored("fact_sales"), wh.read("dim_product").where("is_current"), first)


def stock_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock counts that the goods received and shipped since the count before do not explain."""
    src, wh = source(spark, source_dir), loaded_warehouse(spark, source_dir, grain="line")
    return P.stock_reconciliation(wh.read_stored("fact_sales"), src.table("purchase_line"), src.table("stock_extract"),
                                  wh.read("dim_product").where("is_current"))


def sales_margin_as_of_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Margin of each line by the product version of its order date, and how it differs from the stored one."""
    fact = loaded_warehouse(spark, source_dir, grain="line").read_stored("fact_sales")
    products = source(spark, source_dir).bound("product")
    return A.margin_as_of_order(fact, dim_product_history(spark, source_dir), products)


def unresolved_dimension_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, source_dir, grain="line")
    return A.unresolved_ids({t: wh.read_stored(t) for t in ("fact_sales", "fact_purchases", "fact_inventory_snapshot")})


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.customer_retention(loaded_warehouse(spark, source_dir, grain="line").read_stored("fact_sales"))


def product_stock_cover(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.stock_cover(loaded_warehouse(spark, source_dir, grain="line"), L.DEFAULT_LOAD_DATE)


def fact_inventory_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, source_dir)
    return R.snapshot_rows(wh, date_key_of(L.DEFAULT_LOAD_DATE))


# --------------------------------------------------------------------------- streaming

_streams: dict[tuple, object] = {}


def sales_stream(spark: SparkSession, source_dir: str):
    """Run the sales stream over the line files in ``source_dir`` until caught up (shared per session)."""
    from lodestar.streaming.sales_stream import SalesStream, order_line_stream

    key = _session_key(spark, source_dir)
    if key not in _streams:
        src = source(spark, source_dir)
        stream = SalesStream(_dims_only(spark, src, "stream"), src)
        query = stream.start(order_line_stream(spark, source_dir), new_scratch_folder(spark, "stream-checkpoint"))
        query.awaitTermination()
        _streams[key] = stream
    return _streams[key]


def fact_sales_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact maintained from the sales line files read as a stream."""
    return sales_stream(spark, source_dir).fact_rows()


def kpi_sales_revenue_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue kept current by the sales stream."""
    return sales_stream(spark, source_dir).kpi_rows()


# --------------------------------------------------------------------------- KPIs


def _kpi(fn, **kw):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        wh = loaded_warehouse(spark, source_dir)
        return fn(wh.read("fact_sales"), wh.read("dim_date"), days=wh.row_count("dim_date"), **kw)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


kpi_sales_revenue = _kpi(K.kpi_sales_revenue)
kpi_units_sold = _kpi(K.kpi_units_sold)
kpi_aov = _kpi(K.kpi_aov)
kpi_avg_discount = _kpi(K.kpi_avg_discount)
kpi_shipping_days = _kpi(K.kpi_shipping_days)
kpi_on_time_delivery = _kpi(K.kpi_on_time_delivery)


def kpi_aov_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, source_dir)
    return K.kpi_aov(wh.read("fact_sales"), wh.read("dim_date"), days=wh.row_count("dim_date"), approx=True)


def kpi_revenue_by_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, source_dir)
    return K.kpi_revenue_by_territory(
        wh.read("fact_sales"), wh.read("dim_date"), wh.read("dim_territory"),
        days=wh.row_count("dim_date"), territories=wh.row_count("dim_territory"),
    )


def kpi_total_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, source_dir)
    return K.kpi_total_purchases(wh.read("fact_purchases"), wh.read("dim_date"), days=wh.row_count("dim_date"))


def kpi_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, source_dir)
    return K.monthly_summary(wh.read("fact_sales"), wh.read("fact_purchases"), wh.read("dim_date"),
                             days=wh.row_count("dim_date"))


def kpi_monthly_summary_line_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, source_dir, grain="line")
    return K.monthly_summary(wh.read("fact_sales"), wh.read("fact_purchases"), wh.read("dim_date"),
                             days=wh.row_count("dim_date"))


def register_views(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, source_dir)
    names = K.register_views(spark, wh)
    counts = [
        spark.sql(f"SELECT '{n}' AS view_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {n}") for n in names
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# --------------------------------------------------------------------------- breakdowns


def _report(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(loaded_warehouse(spark, source_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


revenue_by_category_month = _report(R.revenue_by_category_month)
revenue_by_customer_type_month = _report(R.revenue_by_customer_type_month)
sales_by_promotion_month = _report(R.sales_by_promotion_month)
revenue_by_employee_month = _report(R.revenue_by_employee_month)
delivery_by_ship_method_month = _report(R.delivery_by_ship_method_month)
purchases_by_vendor_month = _report(R.purchases_by_vendor_month)
revenue_by_store_month = _report(R.revenue_by_store_month)
revenue_by_card_type_month = _report(R.revenue_by_card_type_month)


CUSTOMER_COLUMNS = [
    "customer_nk", "customer_type", "person_nk", "store_nk", "customer_name", "email_address", "phone",
    "territory_nk", "valid_from",
]


def customer_as_of(spark: SparkSession, source_dir: str, as_of: _dt.date = RERUN_DATES[0]) -> DataFrame:
    """Customer attributes as they stood on a date, from the customer history after two loads.

    Zero-length versions (opened and closed on the same load date) are never valid.
    """
    return R.as_of(dim_customer_rerun(spark, source_dir), as_of, CUSTOMER_COLUMNS)


def inventory_on_hand_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.inventory_on_hand_by_location(loaded_warehouse(spark, source_dir), date_key_of(L.DEFAULT_LOAD_DATE))


def inventory_value_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.inventory_value_by_category(loaded_warehouse(spark, source_dir), date_key_of(L.DEFAULT_LOAD_DATE))


# --------------------------------------------------------------------------- checks


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, source_dir)
    parts = [C.null_report(wh.read(t), t, required_columns(t)) for t in WAREHOUSE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, source_dir)
    rules = [(t, k) for t, k in PRIMARY_KEYS.items()]
    rules += [(t, k) for t, k in TYPE1_NATURAL_KEYS.items()]
    rules.append(("dim_date", "full_date"))
    parts = [C.duplicate_report(wh.read(t), t, k, wh.row_count(t)) for t, k in rules]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_single_current(spark: SparkSession, source_dir: str) -> DataFrame:
    products = dim_product_history(spark, source_dir)
    customers = dim_customer_rerun(spark, source_dir)
    return C.multiple_current_report(products, "dim_product", "product_nk").unionByName(
        C.multiple_current_report(customers, "dim_customer", "customer_nk")
    )


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign-key violations of the candidate fact batches, against the default calendar."""
    src = source(spark, source_dir)
    wh = fresh_warehouse(spark, "fk-check")
    L.load_calendar(wh, *REFERENCE_CALENDAR)
    L.load_dimensions(wh, src, L.DEFAULT_LOAD_DATE)
    cal = L.calendar_bounds(wh)

    def dim(table: str, key: str):
        return wh.read(table), key, wh.row_count(table)

    sales = S.sales_candidate(src, L.dims_for_facts(wh)).where(F.col("reason").isNull())
    sales_dims = {
        "product_key": dim("dim_product", "product_key"),
        "customer_key": dim("dim_customer", "customer_key"),
        "territory_key": dim("dim_territory", "territory_key"),
        "employee_key": dim("dim_employee", "employee_key"),
        "store_key": dim("dim_store", "store_key"),
        "ship_method_key": dim("dim_shipmethod", "ship_method_key"),
        "promotion_key": dim("dim_promotion", "promotion_key"),
        "credit_card_key": dim("dim_creditcard", "credit_card_key"),
    }
    dates = {c: cal for c in ["order_date_key", "due_date_key", "ship_date_key"]}
    purchases = L.purchase_candidate(src, wh)
    stock = L.inventory_candidate(src, wh, L.DEFAULT_LOAD_DATE)
    reports = [
        _ordered(C.foreign_key_report(sales, "fact_sales", sales_dims, dates),
                 ["order_date_key", "due_date_key", "ship_date_key", *sales_dims]),
        _ordered(C.foreign_key_report(
            purchases, "fact_purchases",
            {"vendor_key": dim("dim_vendor", "vendor_key"), "product_key": dim("dim_product", "product_key"),
             "location_key": dim("dim_location", "location_key")},
            {"order_date_key": cal},
        ), ["order_date_key", "vendor_key", "product_key", "location_key"]),
        _ordered(C.foreign_key_report(
            stock, "fact_inventory_snapshot",
            {"product_key": dim("dim_product", "product_key"), "location_key": dim("dim_location", "location_key")},
            {"snapshot_date_key": cal},
        ), ["snapshot_date_key", "product_key", "location_key"]),
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def _ordered(report: DataFrame, columns: list[str]) -> DataFrame:
    return report.where(F.col("column_name").isin(columns))



# DuckDB SQL stating the result of queries whose output SQL can express,
# over the source tables registered as views under their own names.
# Sales facts of the last tenth of the line ids.
DAILY_INCREMENTAL_SQL = f"""WITH facts AS MATERIALIZED ({S.FACT_SALES_SQL})
SELECT * FROM facts WHERE sales_order_line_id > (SELECT max(salesorderdetailid) * 9 // 10 FROM order_line)"""

# Purchases above half the largest line id.
FACT_PURCHASES_INCREMENTAL_SQL = f"""WITH facts AS MATERIALIZED ({L.FACT_PURCHASES_SQL})
SELECT * FROM facts WHERE purchase_order_line_id > (SELECT max(purchaseorderdetailid) // 2 FROM purchase_line)"""

# Monthly totals of the lines up to half the largest id, and of all.
NIGHTLY_REFRESH_SQL = "WITH " + S.fact_sales_cte("offer") + "," + L.fact_purchases_cte("location") + """,
s AS (SELECT order_date_key // 100 AS ym, CAST(sum(total_due_line) AS DECIMAL(38,4)) AS revenue_after,
        CAST(sum(total_due_line) FILTER (sales_order_line_id <= (SELECT max(salesorderdetailid) // 2 FROM order_line)) AS DECIMAL(38,4)) AS revenue_before
      FROM fs GROUP BY ym),
p AS (SELECT order_date_key // 100 AS ym, CAST(sum(line_total) AS DECIMAL(38,4)) AS purchases_after,
        CAST(sum(line_total) FILTER (purchase_order_line_id <= (SELECT max(purchaseorderdetailid) // 2 FROM purchase_line)) AS DECIMAL(38,4)) AS purchases_before
      FROM fp GROUP BY ym)
SELECT CAST(ym // 100 AS INTEGER) AS year, CAST(ym % 100 AS INTEGER) AS month, revenue_before, revenue_after, purchases_before, purchases_after
FROM s FULL JOIN p USING (ym)"""

ORACLE_SQL: dict[str, str] = {
    "fact_purchases_incremental": FACT_PURCHASES_INCREMENTAL_SQL,
    "revise_fact_sales": V.REVISE_FACT_SALES_SQL,
    "catch_up_fact_sales": V.CATCH_UP_FACT_SALES_SQL,
    "sales_cube": cube.SALES_CUBE_SQL,
    "basket_rules": P.BASKET_RULES_SQL,
    "stock_reconciliation": P.STOCK_RECONCILIATION_SQL,
    "nightly_refresh": NIGHTLY_REFRESH_SQL,
    "snapshot_history": A.SNAPSHOT_HISTORY_SQL,
    "late_lines_report": A.LATE_LINES_SQL,
    "sales_margin_as_of_order": A.SALES_MARGIN_AS_OF_ORDER_SQL,
    "unresolved_dimension_ids": A.UNRESOLVED_DIMENSION_IDS_SQL,
    "customer_retention": A.CUSTOMER_RETENTION_SQL,
    "product_stock_cover": A.PRODUCT_STOCK_COVER_SQL,
    "sales_line_measures": S.SALES_LINE_MEASURES_SQL,
    "sales_line_quarantine": S.SALES_LINE_QUARANTINE_SQL,
    "allocation_residuals": S.ALLOCATION_RESIDUALS_SQL,
    "fact_sales": S.FACT_SALES_SQL,
    "fact_sales_line_grain": S.FACT_SALES_LINE_GRAIN_SQL,
    "fact_sales_incremental": S.FACT_SALES_SQL,
    "fact_sales_restart": S.FACT_SALES_SQL,
    "daily_incremental": DAILY_INCREMENTAL_SQL,
    "fact_purchases": L.FACT_PURCHASES_SQL,
    "fact_purchases_line_grain": L.FACT_PURCHASES_LINE_GRAIN_SQL,
    "fact_purchases_append": L.FACT_PURCHASES_APPEND_SQL,
    "fact_inventory_snapshot": L.FACT_INVENTORY_SNAPSHOT_SQL,
    "kpi_sales_revenue": K.KPI_SALES_REVENUE_SQL,
    "kpi_units_sold": K.KPI_UNITS_SOLD_SQL,
    "kpi_aov": K.KPI_AOV_SQL,
    "kpi_avg_discount": K.KPI_AVG_DISCOUNT_SQL,
    "kpi_shipping_days": K.KPI_SHIPPING_DAYS_SQL,
    "kpi_on_time_delivery": K.KPI_ON_TIME_DELIVERY_SQL,
    "kpi_revenue_by_territory": K.KPI_REVENUE_BY_TERRITORY_SQL,
    "kpi_total_purchases": K.KPI_TOTAL_PURCHASES_SQL,
    "kpi_monthly_summary": K.KPI_MONTHLY_SUMMARY_SQL,
    "kpi_monthly_summary_line_grain": K.KPI_MONTHLY_SUMMARY_LINE_GRAIN_SQL,
    "register_views": K.REGISTER_VIEWS_SQL,
    "revenue_by_category_month": R.REVENUE_BY_CATEGORY_MONTH_SQL,
    "revenue_by_customer_type_month": R.REVENUE_BY_CUSTOMER_TYPE_MONTH_SQL,
    "sales_by_promotion_month": R.SALES_BY_PROMOTION_MONTH_SQL,
    "revenue_by_employee_month": R.REVENUE_BY_EMPLOYEE_MONTH_SQL,
    "delivery_by_ship_method_month": R.DELIVERY_BY_SHIP_METHOD_MONTH_SQL,
    "purchases_by_vendor_month": R.PURCHASES_BY_VENDOR_MONTH_SQL,
    "inventory_on_hand_by_location": R.INVENTORY_ON_HAND_BY_LOCATION_SQL,
    "inventory_value_by_category": R.INVENTORY_VALUE_BY_CATEGORY_SQL,
    "dim_territory": D.DIM_TERRITORY_SQL,
    "dim_employee": D.DIM_EMPLOYEE_SQL,
    "dim_store": D.DIM_STORE_SQL,
    "dim_shipmethod": D.DIM_SHIPMETHOD_SQL,
    "dim_promotion": D.DIM_PROMOTION_SQL,
    "dim_vendor": D.DIM_VENDOR_SQL,
    "dim_creditcard": D.DIM_CREDITCARD_SQL,
    "dim_location": D.DIM_LOCATION_SQL,
    "dim_product": D.DIM_PRODUCT_SQL,
    "dim_product_history": D.DIM_PRODUCT_HISTORY_SQL,
    "product_as_of": D.PRODUCT_AS_OF_SQL,
    "product_change_report": D.PRODUCT_CHANGE_REPORT_SQL,
    "dim_customer": D.DIM_CUSTOMER_SQL,
    "dim_customer_last_only": D.DIM_CUSTOMER_LAST_ONLY_SQL,
    "dim_customer_rerun": D.DIM_CUSTOMER_RERUN_SQL,
    "revenue_by_store_month": R.REVENUE_BY_STORE_MONTH_SQL,
    "check_not_null": L.CHECK_NOT_NULL_SQL,
    "check_unique": L.CHECK_UNIQUE_SQL,
    "check_single_current": L.CHECK_SINGLE_CURRENT_SQL,
    "check_foreign_keys": L.CHECK_FOREIGN_KEYS_SQL,
    "load_dimensions": L.LOAD_DIMENSIONS_SQL,
    "full_load": L.FULL_LOAD_SQL,
    "revenue_by_card_type_month": R.REVENUE_BY_CARD_TYPE_MONTH_SQL,
    "fact_sales_stream": S.FACT_SALES_SQL,
    "kpi_sales_revenue_stream": K.KPI_SALES_REVENUE_SQL,
}
