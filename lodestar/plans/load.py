"""Warehouse loads: calendar, dimensions, facts, watermark and the pipelines.

Every fact load follows write-audit-publish:

1. the candidate batch, with its fact ids, is computed once and written to a
   fresh folder of the fact table, which no reader sees yet;
2. while it is written, an observation counts NULLs in required columns and
   date keys outside the calendar (the only foreign keys that can fail, as
   dimension keys come from joins with the dimensions themselves), and also
   yields the row count, the largest id and the batch's watermark;
3. a violating batch is refused: its folder is never published;
4. a clean batch is published by committing the folder, together with the
   new watermark for sales, so the mark never runs ahead of the rows.

A batch is named after the mark it starts from, so rerunning an interrupted
increment rewrites the same segment and the newest commit of it wins: no row
is lost or repeated.  The batch's upper line id is fixed in the staging
commit, so a restart reads exactly the same lines even if the source grew.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions import date_key, date_key_of, id_or_null, money_times_qty
from lodestar.operators.checks import IntegrityError, duplicate_report, null_report, refuse_violations
from lodestar.operators.keys import bounded_broadcast, lookup, unknown_ids
from lodestar.plans import dimensions as D
from lodestar.plans import sales as S
from lodestar.schemas import MONEY, PRIMARY_KEYS, TYPE1_NATURAL_KEYS, WAREHOUSE_SCHEMAS, required_columns
from lodestar.sources.tables import FrameSource
from lodestar.sources.warehouse import Warehouse, Written

DEFAULT_LOAD_DATE = _dt.date(2025, 7, 1)
DEFAULT_CALENDAR = (_dt.date(2021, 1, 1), _dt.date(2025, 12, 31))
SALES_PIPELINE = "fact_sales"
PURCHASE_PIPELINE = "fact_purchases"
# Independent dimension or fact jobs submitted to Spark at the same time.
DIMENSION_WORKERS = 6


@dataclass
class LoadParams:
    """Parameters of one load: load date, product extract and calendar range."""

    load_date: _dt.date = DEFAULT_LOAD_DATE
    extract_date: _dt.date | None = None
    calendar_start: _dt.date = DEFAULT_CALENDAR[0]
    calendar_end: _dt.date = DEFAULT_CALENDAR[1]
    load_time: _dt.datetime | None = None

    def created_at(self):
        if self.load_time is None:
            return F.current_timestamp()
        return F.lit(self.load_time).cast(T.TimestampType())


@dataclass
class BatchResult:
    """Outcome of one fact batch."""

    table: str
    segment: str
    rows: int
    staged: DataFrame | None = None
    mark: str | None = None
    skipped: bool = False
    extra: dict = field(default_factory=dict)


# --------------------------------------------------------------------------- control table


def read_mark(wh: Warehouse, pipeline: str = SALES_PIPELINE) -> str | None:
    rows = wh.read("etl_run_control").where(F.col("pipeline_name") == pipeline).collect()
    return rows[0]["last_watermark_value"] if rows else None


def write_mark(wh: Warehouse, value: str, pipeline: str = SALES_PIPELINE) -> None:
    """Upsert the control row of ``pipeline`` as a new version of the control table."""
    wh.commit([_mark_version(wh, value, pipeline)])


def parse_mark(mark: str | None) -> int | None:
    if mark is None or str(mark).strip() == "":
        return None
    return int(mark)


# --------------------------------------------------------------------------- calendar & dims


def checked(wh: Warehouse, w: Written) -> Written:
    """Refuse a dimension that was written with NULLs in required columns or with repeated keys.

    Nothing is published yet at that point, so readers keep the previous version.
    """
    table = w.table_name
    rows = wh.spark.read.schema(WAREHOUSE_SCHEMAS[table]).parquet(w.path)
    report = null_report(rows, table, required_columns(table))
    for key in {PRIMARY_KEYS.get(table), TYPE1_NATURAL_KEYS.get(table)} - {None}:
        report = report.union(duplicate_report(rows, table, key))
    refuse_violations(report.collect(), f"{table} write", 2)
    return w


def load_calendar(wh: Warehouse, start: _dt.date, end: _dt.date) -> Written:
    """Insert the days of ``[start, end]`` that the calendar lacks."""
    days = D.calendar(wh.spark, start, end)
    existing = wh.read("dim_date")
    out = D.extend_calendar(existing, days) if wh.row_count("dim_date") else days
    w = checked(wh, wh.write("dim_date", out.coalesce(1)))
    wh.commit([w])
    return w


def calendar_bounds(wh: Warehouse) -> tuple[int, int] | None:
    """First and last ``date_key`` of the stored calendar, if it is gap-free."""
    r = wh.read("dim_date").agg(
        F.min("full_date").alias("lo"), F.max("full_date").alias("hi"), F.count(F.lit(1)).alias("n")
    ).first()
    if not r["n"]:
        return None
    if (r["hi"] - r["lo"]).days + 1 != r["n"]:
        raise IntegrityError("calendar has gaps; date-key checks need a contiguous calendar")
    return date_key_of(r["lo"]), date_key_of(r["hi"])


def current_rows_metric() -> list:
    """Rows flagged current, counted while a type 2 dimension is written."""
    return [F.count_if(F.col("is_current")).alias("current_rows")]


def _counted(w: Written) -> tuple[Written, int]:
    """A written dimension with its row count and current rows, observed during the write."""
    return w, int(w.metrics.get("current_rows", w.rows))


def merge_product_dimension(wh: Warehouse, incoming: DataFrame, rows_hint: int | None = None) -> Written:
    existing = wh.read("dim_product")
    out, last = D.merge_product(existing, incoming, wh.max_id("dim_product"), rows_hint=rows_hint)
    return checked(wh, wh.write("dim_product", out, max_id=last, max_id_col="product_key", sort_within=["product_nk"],
                                observe=current_rows_metric()))


def _bound(source, name: str) -> int | None:
    probe = getattr(source, "bound", None)
    return probe(name) if probe is not None else None


def _run_concurrently(tasks: dict, workers: int = DIMENSION_WORKERS) -> dict:
    """Run independent Spark jobs from a thread pool; Spark schedules them side by side."""
    if workers <= 1 or len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def _product_task(wh: Warehouse, source, load_date: _dt.date, e: _dt.date):
    def run():
        inc = D.product_rows(source.table("product"), source.table("code_list"), e, _bound(source, "code_list"))
        inc = inc.withColumn("load_date", F.lit(load_date))
        return _counted(merge_product_dimension(wh, inc, rows_hint=_bound(source, "product")))

    return run


def _customer_task(wh: Warehouse, source, load_date: _dt.date, last_only: bool):
    def run():
        rows = D.customer_rows(source.table("sales_customer"), source.table("person"), source.table("retail_store"))
        if last_only:
            rows = D.last_customer_rows(rows)
        out, last = D.merge_customer(wh.read("dim_customer"), rows, load_date, wh.max_id("dim_customer"))
        return _counted(checked(wh, wh.write("dim_customer", out, max_id=last, max_id_col="customer_key",
                                             sort_within=["customer_nk"], observe=current_rows_metric())))

    return run


def _type1_task(wh: Warehouse, source, name: str):
    def run():
        out, last = D.merge_type1(name, wh.read(name), D.type1_rows(name, source), wh.max_id(name),
                                  rows_hint=_bound(source, D.TYPE1_SOURCE[name]))
        spec = D.TYPE1[name]
        return _counted(checked(wh, wh.write(name, out, max_id=last, max_id_col=spec.key, sort_within=[spec.nk])))

    return run


def load_dimensions(
    wh: Warehouse,
    source,
    load_date: _dt.date,
    extract_date: _dt.date | None = None,
    customer_last_only: bool = False,
) -> dict[str, tuple[int, int]]:
    """Merge all ten dimensions from full extracts and publish them together.

    The ten merges are independent jobs and run concurrently.  Each dimension
    is written as a new complete version; readers keep seeing the previous
    versions until the single commit at the end.  Returns
    ``{dimension: (rows, current_rows)}``.
    """
    e = extract_date or D.latest_extract_date(source.table("product"))
    tasks = {"dim_product": _product_task(wh, source, load_date, e),
             "dim_customer": _customer_task(wh, source, load_date, customer_last_only)}
    tasks.update({name: _type1_task(wh, source, name) for name in D.TYPE1})
    done = _run_concurrently(tasks)
    wh.commit([done[name][0] for name in tasks])
    return {name: (done[name][0].rows, done[name][1]) for name in tasks}


PRODUCT_HISTORY_PIPELINE = "dim_product_history"


def replay_product_history(wh: Warehouse, source, through: _dt.date | None = None) -> list[_dt.date]:
    """Merge every product extract after the last one merged, each on its own date.

    All pending extracts go through one set-based type 2 merge (rows ordered by
    extract date per product), and the new dimension version is published in
    the same commit as the control row naming the last merged extract date, so
    a failed run changes nothing and a rerun continues after the last date that
    was published.  ``through`` stops at that extract date.  Returns the dates
    merged.
    """
    done = read_mark(wh, PRODUCT_HISTORY_PIPELINE)
    product = source.table("product")
    if done:
        product = product.where(F.col("extract_date") > F.lit(_dt.date.fromisoformat(done)))
    if through is not None:
        product = product.where(F.col("extract_date") <= F.lit(through))
    dates = D.extract_dates(product)
    if not dates:
        return []
    inc = D.product_rows(product, source.table("code_list"), code_rows=_bound(source, "code_list"))
    w = merge_product_dimension(wh, inc, rows_hint=_bound(source, "product"))
    wh.commit([w, _mark_version(wh, dates[-1].isoformat(), PRODUCT_HISTORY_PIPELINE)])
    return dates


def dims_for_facts(wh: Warehouse) -> S.SalesDims:
    """Current dimension rows that facts resolve against, with known sizes."""

    def dim(table: str, cols: list[str], current: bool = False) -> S.Dim:
        rows = wh.read(table)
        if current:
            rows = rows.where(F.col("is_current"))
        count = wh.row_count(table)
        return S.Dim(rows.select(*cols), count)

    return S.SalesDims(
        product=dim("dim_product", ["product_nk", "product_key", "standard_cost"], True),
        customer=dim("dim_customer", ["customer_nk", "customer_key"], True),
        territory=dim("dim_territory", ["territory_nk", "territory_key"]),
        store=dim("dim_store", ["store_nk", "store_key"]),
        employee=dim("dim_employee", ["employee_nk", "employee_key"]),
        shipmethod=dim("dim_shipmethod", ["ship_method_nk", "ship_method_key"]),
        promotion=dim("dim_promotion", ["promotion_nk", "promotion_key"]),
        creditcard=dim("dim_creditcard", ["credit_card_nk", "credit_card_key"]),
    )


# --------------------------------------------------------------------------- facts


def audit_metrics(table: str, columns: list[str], is_fact, date_cols: list[str], bounds) -> list:
    """Aggregates that audit a candidate batch while it is being written.

    NULLs in the table's required columns and date keys outside the calendar
    (a date key from a real date is in a gap-free calendar exactly when it lies
    within its first and last key), counted over the batch's fact rows.
    Dimension keys need no check here: they come from joins with the
    dimensions themselves.
    """
    required = [c for c in required_columns(table) if c in columns]
    out = [F.count_if(is_fact & F.col(c).isNull()).alias(f"null__{c}") for c in required]
    if bounds is not None:
        lo, hi = bounds
        out += [
            F.count_if(is_fact & F.col(c).isNotNull() & ~F.col(c).between(lo, hi)).alias(f"fk__{c}")
            for c in date_cols
        ]
    return out


def refuse_if_violated(table: str, metrics: dict) -> None:
    problems = [(table, k.split("__", 1)[1], v) for k, v in metrics.items() if k.startswith(("null__", "fk__"))]
    refuse_violations(problems, f"{table} batch", 2)


def refuse_repeated_keys(wh: Warehouse, table: str, path: str, rows: int) -> None:
    """Refuse a written batch in which a primary key occurs twice; reads only that column."""
    key = PRIMARY_KEYS[table]
    if path:
        refuse_violations(duplicate_report(wh.spark.read.parquet(path), table, key, rows).collect(), f"{table} batch", 2)


def sparse_ids(line_id, position, start: int, base: int, fanout: int, upto: int):
    """Unique ids in ``(line_id, position)`` order, computed row by row.

    ``start + (line_id - base) * fanout + position + 1``: each line owns a block
    of ``fanout`` ids, so no window or extra pass over the batch is needed.
    The first id of a batch starting at ``base`` is ``start + 1``.
    """
    if (upto - base + 1) * fanout + start >= 2**63 - 1:
        raise OverflowError("fact ids would exceed 64 bits; split the batch")
    return (F.lit(start) + (line_id - F.lit(base)) * F.lit(fanout) + F.coalesce(position, F.lit(0)) + F.lit(1)).cast(
        T.LongType()
    )


def _part(path: str, name: str, rows: int) -> str:
    return f"{path}/__part={name}" if rows else ""


def load_sales(
    wh: Warehouse,
    source,
    params: LoadParams,
    incremental: bool,
    grain: str = "offer",
    stop_after: str | None = None,
    hold: list[Written] | None = None,
) -> BatchResult:
    """Load sales facts in full (replace) or above the stored watermark (append).

    The batch is written once, split into fact and quarantine parts, while one
    observation audits it; a clean batch is published by committing those
    folders, together with the new watermark, or handed over in ``hold`` for the
    caller to publish with others and with the mark in the result.  An increment fixes its upper line id before it
    writes and closes that record when it is published, so only an interrupted
    batch is taken up again.  ``stop_after`` ends the run
    early after ``"stage"`` or ``"publish"``, leaving the warehouse as a crash
    at that point would; a later call with the same inputs completes the batch.
    """
    mark = parse_mark(read_mark(wh)) if incremental else None
    segment = f"after-{mark if mark is not None else 'start'}" if incremental else "full"
    stage_table = "_sales_batches"
    planned = [c for c in wh.live(stage_table) if c.segment == segment and c.max_id is not None] if incremental else []
    lines = source.table("order_line")
    if mark is not None:
        lines = lines.where(F.col("salesorderdetailid") > F.lit(mark))
    if planned:
        upto = planned[-1].max_id
        lines = lines.where(F.col("salesorderdetailid") <= F.lit(upto))
    r = lines.agg(F.min("salesorderdetailid").alias("lo"), F.max("salesorderdetailid").alias("hi")).first()
    base, upto = r["lo"], (upto if planned else r["hi"])
    if upto is None:
        if incremental:
            return BatchResult("fact_sales", segment, 0, skipped=True)
        base = upto = 0
    if incremental and not planned:
        wh.commit([Written(stage_table, segment, "", "segment", 0, upto)])

    dims = dims_for_facts(wh)
    offers = S.product_offers(source.table("offer_product"), dims.promotion, grain)
    fanout = (offers.agg(F.max("__offer_pos")).first()[0] or 0) + 1 if grain == "offer" else 1
    start = wh.max_id("fact_sales", exclude_segment=segment) if incremental else 0
    bounds = calendar_bounds(wh)
    candidate = S.sales_candidate(source, dims, above=mark, upto=upto, grain=grain, offers=offers)
    is_fact = F.col("reason").isNull()
    extracted = is_fact | (F.col("reason") == "no_order_date")
    candidate = candidate.select(
        "*",
        F.when(is_fact, sparse_ids(F.col("sales_order_line_id"), F.col("__offer_pos"), start, base, fanout, upto))
        .alias("fact_sales_id"),
        params.created_at().alias("created_at"),
        F.when(is_fact, F.lit("fact")).otherwise(F.lit("quarantine")).alias("__part"),
    )
    observe = audit_metrics("fact_sales", candidate.columns, is_fact,
                            ["order_date_key", "due_date_key", "ship_date_key"], bounds)
    observe += [
        F.count_if(is_fact).alias("facts"),
        F.max("fact_sales_id").alias("max_fact_id"),
        F.max(F.when(extracted, F.col("sales_order_line_id"))).alias("mark"),
    ]
    written = wh.write("fact_sales", candidate, segment=segment, mode="segment" if incremental else "replace",
                       max_id=upto, partition_by=["__part"], observe=observe, conform=False)
    m = written.metrics
    n_facts, n_quarantined = int(m["facts"]), int(m["rows"]) - int(m["facts"])
    if stop_after == "stage":
        return BatchResult("fact_sales", segment, 0)
    refuse_if_violated("fact_sales", m)
    mode = "segment" if incremental else "replace"
    fact_w = Written("fact_sales", segment, _part(written.path, "fact", n_facts), mode, n_facts,
                     int(m["max_fact_id"]) if m["max_fact_id"] is not None else None)
    refuse_repeated_keys(wh, "fact_sales", fact_w.path, n_facts)
    q_w = Written("sales_line_quarantine", segment, _part(written.path, "quarantine", n_quarantined), mode,
                  n_quarantined)
    result = BatchResult("fact_sales", segment, n_facts, mark=str(m["mark"]) if m["mark"] is not None else None)
    if stop_after == "publish":
        wh.commit([fact_w, q_w])
        result.mark = None
        return result
    # The new watermark and the end of the batch are published in the same log
    # append as the rows they cover: all become visible together.
    published = [fact_w, q_w]
    if incremental:
        published.append(Written(stage_table, segment, "", "segment", 0, None))
    if result.mark is not None and hold is None:
        published.append(_mark_version(wh, result.mark))
    _publish(wh, published, hold)
    return result


def _publish(wh: Warehouse, written: list[Written], hold: list[Written] | None) -> None:
    if hold is None:
        wh.commit(written)
    else:
        hold.extend(written)


def _mark_version(wh: Warehouse, value: str, pipeline: str = SALES_PIPELINE) -> Written:
    return _marks_version(wh, {pipeline: value})


def _marks_version(wh: Warehouse, marks: dict[str, str]) -> Written:
    """The control table with the marks of some pipelines replaced."""
    spark = wh.spark
    old = wh.read("etl_run_control").where(~F.col("pipeline_name").isin(list(marks)))
    new = spark.createDataFrame(list(marks.items()), "pipeline_name string, last_watermark_value string")
    new = new.withColumn("updated_at", F.current_timestamp())
    return wh.write("etl_run_control", old.unionByName(new).coalesce(1))


def _positions(df: DataFrame, key: str | list[str], order: str, out: str) -> DataFrame:
    """Number the rows of each ``key`` from 0 by ``order`` (a small lookup table)."""
    w = Window.partitionBy(*([key] if isinstance(key, str) else key)).orderBy(F.col(order).asc_nulls_first())
    return df.withColumn(out, F.row_number().over(w) - 1)


def stock_locations(source, grain: str = "location") -> DataFrame:
    """Stocking locations per product with their position, for the purchase fan-out."""
    inv = source.table("product_inventory").select(F.col("productid").alias("__inv_product"), "locationid")
    inv = inv.where(F.col("__inv_product").isNotNull())
    if grain == "line":
        inv = inv.groupBy("__inv_product").agg(F.min("locationid").alias("locationid"))
    elif grain != "location":
        raise ValueError(f"unknown grain {grain!r}")
    return _positions(inv, "__inv_product", "locationid", "__loc_pos")


def purchase_candidate(source, wh: Warehouse, grain: str = "location", locations: DataFrame | None = None) -> DataFrame:
    """Purchase lines times the stocking locations of their product, resolved."""
    lines = source.table("purchase_line")
    inv = locations if locations is not None else stock_locations(source, grain)
    df = lines.join(bounded_broadcast(inv, known_rows=_bound(source, "product_inventory")),
                    F.col("productid") == F.col("__inv_product"), "left")
    loc = wh.read("dim_location")
    df = lookup(df, loc, id_or_null("locationid"), "location_nk", ["location_nk", "location_key"],
                dim_rows=wh.row_count("dim_location"))
    df = lookup(df, wh.read("dim_vendor"), "vendorid", "vendor_nk", ["vendor_nk", "vendor_key"],
                dim_rows=wh.row_count("dim_vendor"))
    prod = wh.read("dim_product").where(F.col("is_current"))
    df = lookup(df, prod, "productid", "product_nk", ["product_nk", "product_key"],
                dim_rows=wh.row_count("dim_product"))
    return df.select(
        F.col("purchaseorderdetailid").alias("purchase_order_line_id"),
        "__loc_pos",
        "location_nk", "location_key",
        F.col("purchaseorderid").cast(T.StringType()).alias("purchase_order_number"),
        date_key("orderdate").alias("order_date_key"),
        "vendor_nk", "vendor_key", "product_nk", "product_key",
        F.col("orderqty").alias("order_qty"),
        F.col("unitprice").alias("unit_price"),
        money_times_qty("unitprice", "orderqty").cast(MONEY).alias("line_total"),
        *unknown_ids({"vendor_nk": "vendorid", "product_nk": "productid", "location_nk": "locationid"}, ("location_nk",)),
    )


def load_purchases(wh: Warehouse, source, params: LoadParams, truncate: bool = True, grain: str = "location",
                   incremental: bool = False, hold: list[Written] | None = None) -> BatchResult:
    """Reload (``truncate=True``: ids restart at 1) or append the purchase fact.

    ``incremental`` appends only the lines above the stored mark of ``PURCHASE_PIPELINE``
    (all without one) and publishes the new mark with them; without such a line nothing
    is written. Written once with an observed audit, then published by one commit, or
    handed over in ``hold`` with the mark in the result, so a run that stops leaves no trace.
    """
    mark = parse_mark(read_mark(wh, PURCHASE_PIPELINE)) if incremental else None
    truncate = truncate and not incremental
    run = 1 + sum(1 for c in wh.live("fact_purchases") if c.segment.startswith("run-")) if not truncate else 0
    segment = "full" if truncate else f"run-{run:06d}"
    lines = source.table("purchase_line")
    if incremental:
        segment = f"after-{mark if mark is not None else 'start'}"
        lines = lines.where(F.col("purchaseorderdetailid") > mark) if mark is not None else lines
        source = FrameSource({"purchase_line": lines}, base=source)
    r = lines.agg(F.min("purchaseorderdetailid").alias("lo"), F.max("purchaseorderdetailid").alias("hi")).first()
    if incremental and r["hi"] is None:
        return BatchResult("fact_purchases", segment, 0, skipped=True)
    base, upto = (r["lo"], r["hi"]) if r["hi"] is not None else (0, 0)
    locations = stock_locations(source, grain)
    fanout = (locations.agg(F.max("__loc_pos")).first()[0] or 0) + 1
    start = 0 if truncate else wh.max_id("fact_purchases", exclude_segment=segment)
    cand = purchase_candidate(source, wh, grain, locations)
    cand = cand.select(
        "*",
        sparse_ids(F.col("purchase_order_line_id"), F.col("__loc_pos"), start, base, fanout, upto)
        .alias("fact_purchases_id"),
        params.created_at().alias("created_at"),
    ).drop("__loc_pos")
    observe = audit_metrics("fact_purchases", cand.columns, F.lit(True), ["order_date_key"], calendar_bounds(wh))
    observe.append(F.max("fact_purchases_id").alias("max_fact_id"))
    staged_w = wh.write("fact_purchases", cand, segment=segment, mode="segment", observe=observe, conform=False)
    m = staged_w.metrics
    refuse_if_violated("fact_purchases", m)
    path = staged_w.path if staged_w.rows else ""
    refuse_repeated_keys(wh, "fact_purchases", path, staged_w.rows)
    max_id = int(m["max_fact_id"]) if m["max_fact_id"] is not None else None
    published = [Written("fact_purchases", segment, path, "replace" if truncate else "segment", staged_w.rows, max_id)]
    if incremental and hold is None:
        published.append(_mark_version(wh, str(upto), PURCHASE_PIPELINE))
    _publish(wh, published, hold)
    return BatchResult("fact_purchases", segment, staged_w.rows, mark=str(upto) if r["hi"] is not None else None)


def inventory_candidate(source, wh: Warehouse, snapshot_date: _dt.date) -> DataFrame:
    """Present stock, stamped with a date and resolved."""
    day = F.lit(date_key_of(snapshot_date)).cast(T.IntegerType())
    return stock_candidate(wh, source.table("product_inventory").select(day.alias("snapshot_date_key"), "productid", "locationid", "quantity"))


def stock_candidate(wh: Warehouse, stock: DataFrame) -> DataFrame:
    """Fact columns for ``snapshot_date_key, productid, locationid, quantity``."""
    inv = _positions(stock, ["snapshot_date_key", "productid"], "locationid", "__loc_pos")
    df = lookup(inv, wh.read("dim_location"), "locationid", "location_nk", ["location_nk", "location_key"],
                dim_rows=wh.row_count("dim_location"))
    prod = wh.read("dim_product").where(F.col("is_current"))
    df = lookup(df, prod, "productid", "product_nk", ["product_nk", "product_key"],
                dim_rows=wh.row_count("dim_product"))
    return df.select(
        "snapshot_date_key", "productid", "__loc_pos", "product_nk", "product_key", "location_nk", "location_key",
        F.col("quantity").alias("quantity_on_hand"),
        *unknown_ids({"product_nk": "productid", "location_nk": "locationid"}),
    )


def load_inventory_snapshot(wh: Warehouse, source, params: LoadParams, snapshot_date: _dt.date | None = None,
                            hold: list[Written] | None = None) -> BatchResult:
    """Stamp present stock with ``snapshot_date``; a rerun replaces that date only."""
    snap = snapshot_date or params.load_date
    k = date_key_of(snap)
    bounds = calendar_bounds(wh)
    if bounds is None or not (bounds[0] <= k <= bounds[1]):
        raise IntegrityError(f"snapshot date {snap} is outside the calendar")
    segment = f"snapshot_date_key={k}"
    cand = inventory_candidate(source, wh, snap)
    r = cand.agg(F.min("productid").alias("lo"), F.max("productid").alias("hi"),
                 F.max("__loc_pos").alias("pos")).first()
    base, upto = (r["lo"], r["hi"]) if r["hi"] is not None else (0, 0)
    fanout = (r["pos"] or 0) + 1
    start = wh.max_id("fact_inventory_snapshot", exclude_segment=segment)
    cand = cand.select(
        "*",
        sparse_ids(F.col("productid"), F.col("__loc_pos"), start, base, fanout, upto)
        .alias("fact_inventory_snapshot_id"),
        params.created_at().alias("created_at"),
    ).drop("productid", "__loc_pos")
    observe = audit_metrics("fact_inventory_snapshot", cand.columns, F.lit(True), ["snapshot_date_key"], bounds)
    observe.append(F.max("fact_inventory_snapshot_id").alias("max_fact_id"))
    staged_w = wh.write("fact_inventory_snapshot", cand, segment=segment, mode="segment", observe=observe, conform=False)
    m = staged_w.metrics
    refuse_if_violated("fact_inventory_snapshot", m)
    refuse_repeated_keys(wh, "fact_inventory_snapshot", staged_w.path if staged_w.rows else "", staged_w.rows)
    max_id = int(m["max_fact_id"]) if m["max_fact_id"] is not None else None
    _publish(wh, [Written("fact_inventory_snapshot", segment, staged_w.path if staged_w.rows else "", "segment",
                          staged_w.rows, max_id)], hold)
    return BatchResult("fact_inventory_snapshot", segment, staged_w.rows)


def load_stock_history(wh: Warehouse, stock_extract: DataFrame, params: LoadParams) -> list[int]:
    """Store every dated extract as the snapshot of its own day; returns the date keys.

    All dates are written by one job, rows of a date together, and published in one commit
    that replaces just these dates. So the order in which dates come, and a date that comes
    again, make no difference. Exact repeats within an extract count once; a date outside
    the calendar refuses the whole batch.
    """
    stock = stock_extract.dropDuplicates(["extract_date", "productid", "locationid"])
    r = stock.agg(F.min("extract_date").alias("first"), F.max("extract_date").alias("last"),
                  F.min("productid").alias("lo"), F.max("productid").alias("hi")).first()
    if r["first"] is None:
        return []
    span, days = r["hi"] - r["lo"] + 1, (r["last"] - r["first"]).days + 1
    fanout = stock.groupBy("extract_date", "productid").count().agg(F.max("count")).first()[0]
    day = date_key("extract_date").alias("snapshot_date_key")
    rows = stock_candidate(wh, stock.select(day, "productid", "locationid", "quantity"))
    passed = F.datediff(F.to_date(F.col("snapshot_date_key").cast("string"), "yyyyMMdd"), F.lit(r["first"]))
    place = passed.cast("long") * span + F.col("productid") - r["lo"]
    rows = rows.select(
        "*",
        sparse_ids(place, F.col("__loc_pos"), wh.max_id("fact_inventory_snapshot"), 0, fanout, days * span)
        .alias("fact_inventory_snapshot_id"),
        params.created_at().alias("created_at"),
        F.col("snapshot_date_key").alias("__date"),
    ).drop("productid", "__loc_pos").hint("rebalance", "snapshot_date_key")
    observe = audit_metrics("fact_inventory_snapshot", rows.columns, F.lit(True), ["snapshot_date_key"], calendar_bounds(wh))
    written = wh.write("fact_inventory_snapshot", rows, segment="history", mode="segment", observe=observe,
                       partition_by=["__date"], conform=False)
    refuse_if_violated("fact_inventory_snapshot", written.metrics)
    refuse_repeated_keys(wh, "fact_inventory_snapshot", written.path, written.rows)
    dates = wh.spark.read.parquet(written.path).groupBy("snapshot_date_key").agg(
        F.count("*").alias("n"), F.max("fact_inventory_snapshot_id").alias("last")).collect()
    wh.commit([
        Written("fact_inventory_snapshot", f"snapshot_date_key={d['snapshot_date_key']}",
                f"{written.path}/__date={d['snapshot_date_key']}", "segment", d["n"], d["last"])
        for d in dates
    ])
    return sorted(d["snapshot_date_key"] for d in dates)


# --------------------------------------------------------------------------- pipelines


def full_load(wh: Warehouse, source, params: LoadParams | None = None, mark_purchases: bool = False) -> dict[str, int]:
    """Calendar, ten dimensions, all sales (replace), purchases (truncate), today's stock.

    The three facts and the watermark are published in one commit, so if one of them
    fails, none has changed. ``mark_purchases`` also stores the mark that purchase
    increments start from. Returns the row count of every warehouse table afterwards.
    """
    params = params or LoadParams()
    wh.create()
    load_calendar(wh, params.calendar_start, params.calendar_end)
    load_dimensions(wh, source, params.load_date, params.extract_date)
    facts: list[Written] = []
    done = _run_concurrently({
        "sales": lambda: load_sales(wh, source, params, incremental=False, hold=facts),
        "purchases": lambda: load_purchases(wh, source, params, truncate=True, hold=facts),
        "inventory": lambda: load_inventory_snapshot(wh, source, params, hold=facts),
    })
    _commit_with_marks(wh, facts, {SALES_PIPELINE: done["sales"].mark,
                                   PURCHASE_PIPELINE: done["purchases"].mark if mark_purchases else None})
    return table_counts(wh)


def _commit_with_marks(wh: Warehouse, facts: list[Written], marks: dict[str, str | None]) -> None:
    """Publish fact batches and the marks they reach, all at once; a mark of None stays as it is."""
    reached = {pipeline: mark for pipeline, mark in marks.items() if mark is not None}
    wh.commit([*facts, *([_marks_version(wh, reached)] if reached else [])])


def daily_incremental(wh: Warehouse, source, params: LoadParams) -> BatchResult:
    """Re-merge all dimensions on the load date, then append sales above the mark."""
    load_dimensions(wh, source, params.load_date, params.extract_date)
    return load_sales(wh, source, params, incremental=True)


def nightly_refresh(wh: Warehouse, source, params: LoadParams) -> dict[str, BatchResult]:
    """Bring a loaded warehouse up to the load date: dimensions, new sales, new purchases, today's stock.

    Dimensions are merged and published first, as facts need their keys. The three fact
    batches and both marks follow in one commit. A run that stops before it is started
    again from the old marks, one that is repeated after it finds no new line and replaces
    the snapshot of its own date.
    """
    load_dimensions(wh, source, params.load_date, params.extract_date)
    facts: list[Written] = []
    done = _run_concurrently({
        "sales": lambda: load_sales(wh, source, params, incremental=True, hold=facts),
        "purchases": lambda: load_purchases(wh, source, params, incremental=True, hold=facts),
        "inventory": lambda: load_inventory_snapshot(wh, source, params, hold=facts),
    })
    _commit_with_marks(wh, facts, {SALES_PIPELINE: done["sales"].mark, PURCHASE_PIPELINE: done["purchases"].mark})
    return done


def table_counts(wh: Warehouse) -> dict[str, int]:
    """Row count of every warehouse table, from the commit log where recorded."""
    out = {}
    for t in WAREHOUSE_SCHEMAS:
        n = wh.row_count(t)
        out[t] = n if n is not None else wh.read(t).count()
    return out


# --------------------------------------------------------------------------- reference SQL
# DuckDB SQL over the source tables for the purchase and stock facts, with
# natural keys; tests compare the loaded facts with it.


def fact_purchases_cte(grain: str = "location") -> str:
    """DuckDB CTEs ending in ``fp``: purchase fact rows with natural keys."""
    inv = (
        "SELECT productid, locationid FROM product_inventory WHERE productid IS NOT NULL"
        if grain == "location" else
        "SELECT productid, min(locationid) AS locationid FROM product_inventory "
        "WHERE productid IS NOT NULL GROUP BY productid"
    )
    return f"""
latest_p AS (SELECT max(extract_date) AS e FROM product),
prod_p AS (SELECT DISTINCT productid FROM product WHERE extract_date = (SELECT e FROM latest_p)),
codes_p AS (SELECT DISTINCT code_set, code_id FROM code_list),
inv AS ({inv}),
fp AS (
  SELECT pl.purchaseorderdetailid AS purchase_order_line_id,
    CASE WHEN i.locationid <> 0 AND i.locationid IN (SELECT code_id FROM codes_p WHERE code_set = 'location')
         THEN i.locationid END AS location_nk,
    CAST(pl.purchaseorderid AS VARCHAR) AS purchase_order_number,
    CAST(year(pl.orderdate) * 10000 + month(pl.orderdate) * 100 + day(pl.orderdate) AS INTEGER) AS order_date_key,
    CASE WHEN pl.vendorid IN (SELECT code_id FROM codes_p WHERE code_set = 'vendor') THEN pl.vendorid END AS vendor_nk,
    CASE WHEN pl.productid IN (SELECT productid FROM prod_p) THEN pl.productid END AS product_nk,
    pl.orderqty AS order_qty, pl.unitprice AS unit_price,
    CAST(pl.orderqty * pl.unitprice AS DECIMAL(18,4)) AS line_total
  FROM purchase_line pl LEFT JOIN inv i ON i.productid = pl.productid
)"""


FACT_PURCHASES_SQL = "WITH " + fact_purchases_cte("location") + "\nSELECT * FROM fp"
FACT_PURCHASES_LINE_GRAIN_SQL = "WITH " + fact_purchases_cte("line") + "\nSELECT * FROM fp"
FACT_PURCHASES_APPEND_SQL = (
    "WITH " + fact_purchases_cte("location") + "\nSELECT fp.* FROM fp, range(2) AS runs(r)"
)

SNAPSHOT_CTE = """
latest_s AS (SELECT max(extract_date) AS e FROM product),
prod_s AS (SELECT productid, any_value(standardcost) AS standardcost FROM product
           WHERE extract_date = (SELECT e FROM latest_s) GROUP BY productid),
loc_s AS (SELECT code_id, any_value(name) AS name FROM code_list WHERE code_set = 'location' GROUP BY code_id),
snap AS (
  SELECT 20250701 AS snapshot_date_key,
    CASE WHEN i.productid IN (SELECT productid FROM prod_s) THEN i.productid END AS product_nk,
    CASE WHEN i.locationid IN (SELECT code_id FROM loc_s) THEN i.locationid END AS location_nk,
    i.quantity AS quantity_on_hand
  FROM product_inventory i
)"""

FACT_INVENTORY_SNAPSHOT_SQL = "WITH " + SNAPSHOT_CTE + "\nSELECT * FROM snap"


def _values(rows: list[tuple], columns: str) -> str:
    body = ", ".join("(" + ", ".join(repr(v) if isinstance(v, str) else str(v) for v in r) + ")" for r in rows)
    return f"SELECT * FROM (VALUES {body}) AS t({columns})"


def _null_report_sql() -> str:
    rows = [(t, c, 0) for t, schema in WAREHOUSE_SCHEMAS.items() for c in required_columns(t)]
    return f"SELECT table_name, column_name, CAST(null_count AS BIGINT) AS null_count FROM ({_values(rows, 'table_name, column_name, null_count')})"


def _unique_report_sql() -> str:
    from lodestar.schemas import PRIMARY_KEYS, TYPE1_NATURAL_KEYS

    rules = list(PRIMARY_KEYS.items()) + list(TYPE1_NATURAL_KEYS.items()) + [("dim_date", "full_date")]
    rows = [(t, k, 0) for t, k in rules]
    return ("SELECT table_name, key_column, CAST(duplicate_values AS BIGINT) AS duplicate_values FROM ("
            + _values(rows, "table_name, key_column, duplicate_values") + ")")


# A full load that meets its rules leaves no NULL in a required column and no
# duplicated key.
CHECK_NOT_NULL_SQL = _null_report_sql()
CHECK_UNIQUE_SQL = _unique_report_sql()
CHECK_SINGLE_CURRENT_SQL = """
SELECT CAST(NULL AS VARCHAR) AS dimension, CAST(NULL AS BIGINT) AS natural_key, CAST(NULL AS BIGINT) AS current_rows
WHERE false"""


def _fk_sql() -> str:
    from lodestar.plans.sales import fact_sales_cte

    cal = "BETWEEN 20000101 AND 20151231"
    return "WITH " + fact_sales_cte("offer") + "," + fact_purchases_cte("location") + "," + SNAPSHOT_CTE + f"""
SELECT 'fact_sales' AS table_name, 'order_date_key' AS column_name,
       count(*) FILTER (WHERE order_date_key IS NOT NULL AND NOT order_date_key {cal}) AS violations FROM fs
UNION ALL SELECT 'fact_sales', 'due_date_key',
       count(*) FILTER (WHERE due_date_key IS NOT NULL AND NOT due_date_key {cal}) FROM fs
UNION ALL SELECT 'fact_sales', 'ship_date_key',
       count(*) FILTER (WHERE ship_date_key IS NOT NULL AND NOT ship_date_key {cal}) FROM fs
UNION ALL SELECT 'fact_sales', k, 0 FROM (VALUES ('product_key'), ('customer_key'), ('territory_key'),
       ('employee_key'), ('store_key'), ('ship_method_key'), ('promotion_key'), ('credit_card_key')) AS t(k)
UNION ALL SELECT 'fact_purchases', 'order_date_key',
       count(*) FILTER (WHERE order_date_key IS NOT NULL AND NOT order_date_key {cal}) FROM fp
UNION ALL SELECT 'fact_purchases', k, 0 FROM (VALUES ('vendor_key'), ('product_key'), ('location_key')) AS t(k)
UNION ALL SELECT 'fact_inventory_snapshot', 'snapshot_date_key', count(*) FROM snap
UNION ALL SELECT 'fact_inventory_snapshot', k, 0 FROM (VALUES ('product_key'), ('location_key')) AS t(k)"""


# Violations of the candidate batches against the 2000-2015 calendar: every
# non-NULL date key lies outside it, and resolved dimension keys never violate.
CHECK_FOREIGN_KEYS_SQL = _fk_sql()


def _dimension_counts_cte() -> str:
    from lodestar.plans import dimensions as Dm

    return Dm.CUSTOMER_ROWS_CTE + """,
cflag AS (
  SELECT *, row_number() OVER w = 1 OR """ + Dm._CUSTOMER_CHANGED + """ AS keep
  FROM incoming WINDOW w AS (PARTITION BY customer_nk ORDER BY branch, email_pos, phone_pos)
),
dim_counts AS (
  SELECT 'dim_product' AS dimension, count(DISTINCT productid) AS rows, count(DISTINCT productid) AS current_rows
  FROM product WHERE extract_date = (SELECT max(extract_date) FROM product)
  UNION ALL SELECT 'dim_customer', count(*), count(DISTINCT customer_nk) FROM cflag WHERE keep
  UNION ALL SELECT 'dim_territory', count(DISTINCT code_id), count(DISTINCT code_id) FROM code_list
            WHERE code_set = 'territory'
  UNION ALL SELECT 'dim_employee', count(DISTINCT businessentityid), count(DISTINCT businessentityid) FROM person
            WHERE persontype = 'SP'
  UNION ALL SELECT 'dim_store', count(DISTINCT businessentityid), count(DISTINCT businessentityid) FROM retail_store
  UNION ALL SELECT 'dim_shipmethod', count(DISTINCT code_id), count(DISTINCT code_id) FROM code_list
            WHERE code_set = 'ship_method'
  UNION ALL SELECT 'dim_promotion', count(DISTINCT specialofferid), count(DISTINCT specialofferid) FROM special_offer
  UNION ALL SELECT 'dim_vendor', count(DISTINCT code_id), count(DISTINCT code_id) FROM code_list
            WHERE code_set = 'vendor'
  UNION ALL SELECT 'dim_creditcard', count(DISTINCT creditcardid), count(DISTINCT creditcardid) FROM credit_card
  UNION ALL SELECT 'dim_location', count(DISTINCT code_id), count(DISTINCT code_id) FROM code_list
            WHERE code_set = 'location'
)"""


LOAD_DIMENSIONS_SQL = "WITH " + _dimension_counts_cte() + "\nSELECT dimension, rows, current_rows FROM dim_counts"


def _full_load_sql() -> str:
    from lodestar.plans.sales import fact_sales_cte

    days = (DEFAULT_CALENDAR[1] - DEFAULT_CALENDAR[0]).days + 1
    return "WITH " + _dimension_counts_cte() + "," + fact_sales_cte("offer") + "," + fact_purchases_cte(
        "location") + "," + SNAPSHOT_CTE + f"""
SELECT dimension AS table_name, rows AS row_count FROM dim_counts
UNION ALL SELECT 'dim_date', {days}
UNION ALL SELECT 'fact_sales', count(*) FROM fs
UNION ALL SELECT 'fact_purchases', count(*) FROM fp
UNION ALL SELECT 'fact_inventory_snapshot', count(*) FROM snap
UNION ALL SELECT 'etl_run_control', CASE WHEN EXISTS (SELECT 1 FROM measured) THEN 1 ELSE 0 END"""


# Row count of every table after a full load from an empty warehouse.
FULL_LOAD_SQL = _full_load_sql()
