import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import golden_sales
from lodestar.operators.checks import IntegrityError
from lodestar.plans import jobs as J
from lodestar.plans import load as L
from lodestar.plans import reports as R
from lodestar.sources import FrameSource, ParquetSource, Warehouse, new_scratch_folder

FACT_COLS = ["sales_order_line_id", "promotion_nk", "line_subtotal", "total_due_line", "product_nk", "customer_nk"]


@pytest.fixture(scope="module")
def src(spark, data_dir):
    return ParquetSource(spark, f"{data_dir}/sf0.001")


def _dims(spark, src, load_date=L.DEFAULT_LOAD_DATE):
    wh = Warehouse(spark, new_scratch_folder(spark, "loads"), fresh=True)
    wh.create()
    L.load_calendar(wh, *L.DEFAULT_CALENDAR)
    L.load_dimensions(wh, src, load_date)
    return wh


def _rows(df):
    return sorted(tuple(r) for r in df.select(*FACT_COLS).collect())


def test_two_increments_equal_one_full_load(spark, src):
    lines = src.table("order_line")
    cut = lines.agg(F.percentile_approx("salesorderdetailid", 0.5)).first()[0]
    early = FrameSource({"order_line": lines.where(F.col("salesorderdetailid") <= cut)}, base=src)
    wh = _dims(spark, src)
    first = L.load_sales(wh, early, L.LoadParams(), incremental=True)
    second = L.load_sales(wh, src, L.LoadParams(), incremental=True)
    assert int(first.mark) <= cut < int(second.mark)
    full = _dims(spark, src)
    L.load_sales(full, src, L.LoadParams(), incremental=False)
    assert _rows(R.fact_sales_rows(wh)) == _rows(R.fact_sales_rows(full))
    ids = [r.fact_sales_id for r in wh.read("fact_sales").collect()]
    assert len(ids) == len(set(ids))
    assert L.read_mark(wh) == L.read_mark(full)


def test_restart_after_each_stop_point_leaves_one_clean_run(spark, src):
    clean = _dims(spark, src)
    L.load_sales(clean, src, L.LoadParams(), incremental=True)
    for stop in ("stage", "publish"):
        wh = _dims(spark, src)
        L.load_sales(wh, src, L.LoadParams(), incremental=True, stop_after=stop)
        assert L.read_mark(wh) is None
        L.load_sales(wh, src, L.LoadParams(), incremental=True)
        assert _rows(R.fact_sales_rows(wh)) == _rows(R.fact_sales_rows(clean))
        assert L.read_mark(wh) == L.read_mark(clean)
        ids = sorted(r.fact_sales_id for r in wh.read("fact_sales").collect())
        assert ids == sorted(r.fact_sales_id for r in clean.read("fact_sales").collect())
        assert ids[0] == 1 and len(set(ids)) == len(ids)
    again = L.load_sales(clean, src, L.LoadParams(), incremental=True)
    assert again.skipped and L.read_mark(clean) == L.read_mark(wh)


def test_purchases_append_twice_and_reload(spark, src):
    wh = _dims(spark, src)
    L.load_purchases(wh, src, L.LoadParams(), truncate=False)
    L.load_purchases(wh, src, L.LoadParams(), truncate=False)
    rows = wh.read("fact_purchases").collect()
    once = src.table("purchase_line").join(src.table("product_inventory").select("productid"), "productid", "left")
    assert len(rows) == 2 * once.count()
    assert len({r.fact_purchases_id for r in rows}) == len(rows)
    first_run_max = max(r.fact_purchases_id for r in rows if r.fact_purchases_id <= len(rows) * 10**6)
    assert min(r.fact_purchases_id for r in rows) == 1 and first_run_max > 0
    L.load_purchases(wh, src, L.LoadParams(), truncate=True)
    reloaded = wh.read("fact_purchases").collect()
    ids = sorted(r.fact_purchases_id for r in reloaded)
    assert len(reloaded) == once.count() and ids[0] == 1 and len(set(ids)) == len(ids)
    by_line = sorted(reloaded, key=lambda r: (r.purchase_order_line_id, r.fact_purchases_id))
    assert [r.fact_purchases_id for r in by_line] == ids


def test_snapshot_rerun_replaces_its_date_only(spark, src):
    wh = _dims(spark, src)
    L.load_inventory_snapshot(wh, src, L.LoadParams(), dt.date(2025, 7, 1))
    L.load_inventory_snapshot(wh, src, L.LoadParams(), dt.date(2025, 7, 2))
    L.load_inventory_snapshot(wh, src, L.LoadParams(), dt.date(2025, 7, 1))
    counts = {r.snapshot_date_key: r["count"] for r in
              wh.read("fact_inventory_snapshot").groupBy("snapshot_date_key").count().collect()}
    n = src.table("product_inventory").count()
    assert counts == {20250701: n, 20250702: n}


def test_snapshot_outside_calendar_is_refused(spark, src):
    wh = _dims(spark, src)
    with pytest.raises(IntegrityError):
        L.load_inventory_snapshot(wh, src, L.LoadParams(), dt.date(2030, 1, 1))


def test_sales_outside_calendar_is_refused_before_writing(spark, src):
    wh = Warehouse(spark, new_scratch_folder(spark, "refuse"), fresh=True)
    wh.create()
    L.load_calendar(wh, dt.date(2000, 1, 1), dt.date(2015, 12, 31))
    L.load_dimensions(wh, src, L.DEFAULT_LOAD_DATE)
    with pytest.raises(IntegrityError):
        L.load_sales(wh, src, L.LoadParams(), incremental=False)
    assert wh.read("fact_sales").count() == 0 and L.read_mark(wh) is None


def test_create_is_idempotent(spark):
    wh = Warehouse(spark, new_scratch_folder(spark, "create"), fresh=True)
    assert len(wh.create()) == 15
    assert wh.create() == []


def test_full_load_twice_adds_no_rows(spark, data_dir):
    src = ParquetSource(spark, f"{data_dir}/sf0.001")
    wh = Warehouse(spark, new_scratch_folder(spark, "twice"), fresh=True)
    first = L.full_load(wh, src)
    second = L.full_load(wh, src)
    for t in ("fact_sales", "fact_purchases", "fact_inventory_snapshot"):
        assert first[t] == second[t] > 0
    assert len(wh.read("etl_run_control").collect()) == 1


def test_dimension_rerun_keeps_keys(spark, src):
    wh = _dims(spark, src, dt.date(2025, 7, 1))
    before = {r.customer_key: r for r in wh.read("dim_customer").collect()}
    L.load_dimensions(wh, src, dt.date(2025, 7, 2))
    after = {r.customer_key: r for r in wh.read("dim_customer").collect()}
    assert set(before) <= set(after)
    assert all(after[k].customer_nk == before[k].customer_nk for k in before)
    cur = [r.customer_nk for r in after.values() if r.is_current]
    assert len(cur) == len(set(cur))


def test_jobs_return_contract_columns(spark, data_dir):
    df = J.load_dimensions(spark, f"{data_dir}/sf0.001")
    assert df.columns == ["dimension", "rows", "current_rows"]
    assert {r.dimension for r in df.collect()} == {
        "dim_product", "dim_customer", "dim_territory", "dim_employee", "dim_store", "dim_shipmethod",
        "dim_promotion", "dim_vendor", "dim_creditcard", "dim_location"}


def test_customer_as_of_keeps_only_versions_valid_that_day(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    full = J.dim_customer_rerun(spark, folder).collect()
    got = sorted(tuple(r) for r in J.customer_as_of(spark, folder, dt.date(2025, 7, 1)).collect())
    want = sorted(
        tuple(r[c] for c in J.CUSTOMER_COLUMNS) for r in full
        if r.valid_from <= dt.date(2025, 7, 1) and (r.valid_to is None or dt.date(2025, 7, 1) < r.valid_to)
    )
    assert got == want
    keys = [r[0] for r in got]
    assert len(keys) == len(set(keys))


def test_product_history_replay_resumes_after_last_published_date(spark, src):
    dates = sorted(r[0] for r in src.table("product").select("extract_date").distinct().collect())
    whole = Warehouse(spark, new_scratch_folder(spark, "history"), fresh=True)
    whole.create()
    assert L.replay_product_history(whole, src) == dates
    parts = Warehouse(spark, new_scratch_folder(spark, "history"), fresh=True)
    parts.create()
    assert L.replay_product_history(parts, src, through=dates[1]) == dates[:2]
    assert L.replay_product_history(parts, src) == dates[2:]
    assert L.replay_product_history(parts, src) == []
    cols = ["product_key", "product_nk", "product_name", "standard_cost", "valid_from", "valid_to", "is_current"]
    rows = lambda wh: sorted(tuple(r) for r in wh.read("dim_product").select(*cols).collect())
    assert rows(parts) == rows(whole)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approximate_order_value_within_three_percent(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    exact = {(r.year, r.month): r.avg_order_value for r in J.kpi_aov(spark, path).collect()}
    approx = {(r.year, r.month): r.avg_order_value for r in J.kpi_aov_approx(spark, path).collect()}
    assert set(exact) == set(approx)
    for month, value in exact.items():
        if value is None:
            assert approx[month] is None
        else:
            assert abs(approx[month] - value) <= 0.03 * abs(value)


def test_calendar_extension_inserts_only_missing_days(spark):
    wh = Warehouse(spark, new_scratch_folder(spark, "calendar"), fresh=True)
    wh.create()
    L.load_calendar(wh, dt.date(2021, 1, 1), dt.date(2021, 12, 31))
    L.load_calendar(wh, dt.date(2021, 7, 1), dt.date(2022, 6, 30))
    rows = wh.read("dim_date").collect()
    keys = [r.date_key for r in rows]
    assert len(keys) == len(set(keys)) == (dt.date(2022, 6, 30) - dt.date(2021, 1, 1)).days + 1
    assert L.calendar_bounds(wh) == (20210101, 20220630)


def test_type1_rename_keeps_key_and_absent_keys_stay(spark, src):
    wh = _dims(spark, src)
    before = {r.territory_nk: r for r in wh.read("dim_territory").collect()}
    codes = src.table("code_list")
    first = min(before)
    # A made-up rename of one territory, and another territory dropped from the extract.
    dropped = max(before)
    renamed = codes.withColumn(
        "name", F.when((F.col("code_set") == "territory") & (F.col("code_id") == first), F.lit("Renamed"))
        .otherwise(F.col("name"))
    ).where(~((F.col("code_set") == "territory") & (F.col("code_id") == dropped)))
    L.load_dimensions(wh, FrameSource({"code_list": renamed}, base=src), dt.date(2025, 7, 2))
    after = {r.territory_nk: r for r in wh.read("dim_territory").collect()}
    assert set(after) == set(before)
    assert after[first].name == "Renamed" and after[first].territory_key == before[first].territory_key
    assert after[dropped] == before[dropped]
    assert all(after[k].territory_key == before[k].territory_key for k in before)


def _golden(spark, calendar_end=dt.date(2012, 12, 31)):
    wh, src = Warehouse(spark, new_scratch_folder(spark, "golden"), fresh=True), golden_sales(spark)
    return wh, src, L.LoadParams(load_date=dt.date(2012, 1, 1), calendar_start=dt.date(2011, 1, 1), calendar_end=calendar_end)


def _with_lines(src, *changed):
    """The source with some lines only; each of ``changed`` is a line id and the order it is given."""
    lines = src.table("order_line")
    rows = [lines.where(F.col("salesorderdetailid") == 1).withColumns(
        {"salesorderdetailid": F.lit(i).cast("long"), "salesorderid": F.lit(o).cast("long")}) for i, o in changed]
    for more in rows:
        lines = lines.unionByName(more)
    return FrameSource({"order_line": lines}, base=src)


def test_lines_after_an_increment_of_orphans_are_loaded(spark):
    wh, src, params = _golden(spark)
    L.full_load(wh, src, params)
    before = wh.read("fact_sales").count()
    orphan = _with_lines(src, (100, 999))
    assert L.load_sales(wh, orphan, params, incremental=True).mark is None
    L.load_sales(wh, _with_lines(src, (100, 999), (101, 1)), params, incremental=True)
    assert wh.read("fact_sales").count() == before + 1 and L.read_mark(wh) == "101"


def test_full_load_that_fails_at_the_snapshot_publishes_no_fact(spark):
    wh, src, params = _golden(spark, calendar_end=dt.date(2011, 12, 31))
    with pytest.raises(IntegrityError):
        L.full_load(wh, src, params)
    assert wh.read("fact_sales").count() == 0 and L.read_mark(wh) is None
    L.daily_incremental(wh, src, params)
    rows = wh.read("fact_sales")
    assert rows.count() == rows.select("fact_sales_id").distinct().count() > 0


def test_dimension_with_a_repeated_key_or_a_missing_value_is_refused(spark):
    wh = Warehouse(spark, new_scratch_folder(spark, "checked"), fresh=True)
    wh.create()
    L.load_calendar(wh, dt.date(2021, 1, 1), dt.date(2021, 1, 3))
    days = wh.read("dim_date")
    for bad in (days.unionByName(days.limit(1)), days.withColumn("full_date", F.lit(None).cast("date"))):
        with pytest.raises(IntegrityError):
            L.checked(wh, wh.write("dim_date", bad))
    assert wh.read("dim_date").count() == 3


def test_daily_run_keeps_the_keys_of_older_facts(spark):
    wh, src, params = _golden(spark)
    L.full_load(wh, src, params)
    before = {r.fact_sales_id: r for r in wh.read("fact_sales").collect()}
    L.daily_incremental(wh, _with_lines(src, (101, 1)), params)
    after = {r.fact_sales_id: r for r in wh.read("fact_sales").collect()}
    assert {i: after[i] for i in before} == before
    assert {r.sales_order_line_id for i, r in after.items() if i not in before} == {101}
