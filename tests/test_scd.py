import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from lodestar.operators.scd import classify_changes, scd1_upsert, scd2_merge

D1, D2, D3 = dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)
DIM = "k long, nk long, color string, qty long, cost decimal(18,4), valid_from date, valid_to date, is_current boolean"
INC = "nk long, color string, qty long, cost decimal(18,4), load_date date, pos long"
ATTRS = ["color", "qty", "cost"]


def merge(spark, existing_rows, incoming_rows, max_key=None):
    existing = spark.createDataFrame(existing_rows, DIM)
    incoming = spark.createDataFrame(incoming_rows, INC)
    start = max_key if max_key is not None else max([r[0] for r in existing_rows], default=0)
    out, last = scd2_merge(existing, incoming, "nk", "k", ATTRS, "load_date", ["pos"], start)
    return sorted(out.collect(), key=lambda r: r.k), last


def test_new_key_opens_current_version(spark):
    rows, last = merge(spark, [], [(1, "red", 1, Decimal("1"), D2, 0)])
    assert [(r.k, r.color, r.valid_from, r.valid_to, r.is_current) for r in rows] == [(1, "red", D2, None, True)]
    assert last == 1


def test_unchanged_and_blank_equal_null(spark):
    existing = [(1, 1, None, 0, Decimal("10.0000"), D1, None, True)]
    rows, last = merge(spark, existing, [(1, "", None, Decimal("10.00"), D2, 0)])
    assert len(rows) == 1 and rows[0].color is None and rows[0].is_current and last == 1


def test_money_null_differs_from_zero(spark):
    existing = [(1, 1, "red", 1, None, D1, None, True)]
    rows, _ = merge(spark, existing, [(1, "red", 1, Decimal("0"), D2, 0)])
    assert [(r.cost, r.valid_to, r.is_current) for r in rows] == [(None, D2, False), (Decimal("0.0000"), None, True)]


def test_change_closes_on_load_date_and_opens_new_key(spark):
    existing = [(5, 1, "red", 1, Decimal("1"), D1, None, True)]
    rows, last = merge(spark, existing, [(1, "blue", 1, Decimal("1"), D2, 0)])
    assert [(r.k, r.color, r.valid_from, r.valid_to, r.is_current) for r in rows] == [
        (5, "red", D1, D2, False), (6, "blue", D2, None, True)]
    assert last == 6


def test_same_batch_repeats_apply_in_order(spark):
    existing = [(1, 1, "red", 1, Decimal("1"), D1, None, True)]
    incoming = [(1, "blue", 1, Decimal("1"), D2, 0), (1, "red", 1, Decimal("1"), D2, 1)]
    rows, _ = merge(spark, existing, incoming)
    assert [(r.color, r.valid_from, r.valid_to, r.is_current) for r in rows] == [
        ("red", D1, D2, False), ("blue", D2, D2, False), ("red", D2, None, True)]


def test_absent_key_stays_current(spark):
    existing = [(1, 1, "red", 1, Decimal("1"), D1, None, True), (2, 2, "red", 1, Decimal("1"), D1, None, True)]
    rows, _ = merge(spark, existing, [(1, "red", 1, Decimal("1"), D2, 0)])
    assert all(r.is_current for r in rows) and len(rows) == 2


def test_scd1_overwrites_nulls_and_keeps_keys(spark):
    existing = spark.createDataFrame([(1, 10, "A"), (2, 20, "B")], "k long, nk long, name string")
    incoming = spark.createDataFrame([(10, None), (30, "C")], "nk long, name string")
    out, last = scd1_upsert(existing, incoming, "nk", "k", ["name"], 2)
    assert sorted((r.k, r.nk, r.name) for r in out.collect()) == [(1, 10, None), (2, 20, "B"), (3, 30, "C")]
    assert last == 3


def test_classify_changes(spark):
    current = spark.createDataFrame([(1, "red"), (2, None)], "nk long, color string")
    incoming = spark.createDataFrame([(1, "Red"), (2, ""), (3, "x")], "nk long, color string")
    got = {r.nk: r.status for r in classify_changes(current, incoming, "nk", ["color"]).collect()}
    assert got == {1: "changed", 2: "unchanged", 3: "new"}


def _norm(v):
    return None if v in ("", 0) else v


def reference_merge(existing, incoming):
    """Row-by-row type 2 merge, the way a per-row loader applies it."""
    versions = [dict(r) for r in existing]
    next_key = max([v["k"] for v in versions], default=0)
    for row in sorted(incoming, key=lambda r: (r["load_date"], r["pos"])):
        cur = [v for v in versions if v["nk"] == row["nk"] and v["is_current"]]
        if cur and all(_norm(cur[0][a]) == _norm(row[a]) if a != "cost" else cur[0][a] == row[a] for a in ATTRS):
            continue
        if cur:
            cur[0]["valid_to"], cur[0]["is_current"] = row["load_date"], False
        next_key += 1
        versions.append(dict(k=next_key, nk=row["nk"], **{a: row[a] for a in ATTRS},
                             valid_from=row["load_date"], valid_to=None, is_current=True))
    return versions


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["red", "", None, "Red"]), st.sampled_from([0, 1, None]),
                          st.sampled_from([None, Decimal("0"), Decimal("1.5")]), st.sampled_from([D1, D2, D3])),
                max_size=12))
def test_merge_equals_row_by_row_model(spark, raw):
    incoming = [dict(nk=n, color=c, qty=q, cost=m, load_date=d, pos=i) for i, (n, c, q, m, d) in enumerate(raw)]
    inc_rows = [(r["nk"], r["color"], r["qty"], r["cost"], r["load_date"], r["pos"]) for r in incoming]
    got, _ = merge(spark, [], inc_rows, max_key=0)
    want = reference_merge([], incoming)
    key = lambda v: (v["nk"], v["valid_from"], v["is_current"], str(v["color"]), str(v["qty"]), str(v["cost"]))
    got_d = sorted(({f: r[f] for f in ["nk", "color", "qty", "cost", "valid_from", "valid_to", "is_current"]}
                    for r in got), key=key)
    want_d = sorted(({f: v[f] for f in ["nk", "color", "qty", "cost", "valid_from", "valid_to", "is_current"]}
                     for v in want), key=key)
    assert got_d == want_d
    current = [r.nk for r in got if r.is_current]
    assert len(current) == len(set(current))
    assert len({r.k for r in got}) == len(got)
