import datetime as dt
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions import elapsed_days, full_name, line_subtotal, ratio_round4
from lodestar.plans.dimensions import calendar

MONEY = st.integers(min_value=-(10**12), max_value=10**12).map(lambda u: Decimal(u) / 10000)
NONZERO = MONEY.filter(lambda d: d != 0)


def round4(fr: Fraction) -> Decimal:
    """Round half away from zero to four places."""
    x = fr * 10000
    sign = -1 if x < 0 else 1
    x = abs(x)
    return Decimal(sign * ((x.numerator * 2 + x.denominator) // (2 * x.denominator))) / 10000


def _fits_money(row) -> bool:
    """The exact ratio of a row is representable as decimal(18,4)."""
    l, t, s = row
    return abs(Fraction(l) * Fraction(t) / Fraction(s)) < 10**13


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(MONEY, MONEY, NONZERO).filter(_fits_money), min_size=1, max_size=40))
def test_ratio_round4_is_exact(spark, rows):
    schema = "l decimal(18,4), t decimal(18,4), s decimal(18,4)"
    got = spark.createDataFrame(rows, schema).select(
        "l", "t", "s", ratio_round4(F.col("l"), F.col("t"), F.col("s")).alias("r")
    ).collect()
    for r in got:
        assert r.r == round4(Fraction(r.l) * Fraction(r.t) / Fraction(r.s))


def test_ratio_out_of_money_range_raises(spark):
    df = spark.createDataFrame([(Decimal("99999999.0000"), Decimal("99999999.0000"), Decimal("0.0001"))],
                               "l decimal(18,4), t decimal(18,4), s decimal(18,4)")
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE|cannot be represented"):
        df.select(ratio_round4(F.col("l"), F.col("t"), F.col("s"))).collect()


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 999), st.integers(0, 10**8).map(lambda u: Decimal(u) / 10000),
                          st.integers(0, 10**6).map(lambda u: Decimal(u) / 10**6)), min_size=1, max_size=40))
def test_line_subtotal_rounds_once(spark, rows):
    schema = "q int, p decimal(18,4), d decimal(18,6)"
    got = spark.createDataFrame(rows, schema).select("q", "p", "d", line_subtotal("q", "p", "d").alias("s")).collect()
    for r in got:
        assert r.s == round4(Fraction(r.q) * Fraction(r.p) * (1 - Fraction(r.d)))


def test_calendar_golden_days(spark):
    rows = {r.full_date: r for r in calendar(spark, dt.date(2000, 1, 1), dt.date(2010, 12, 31)).collect()}
    assert len(rows) == (dt.date(2010, 12, 31) - dt.date(2000, 1, 1)).days + 1
    d = rows[dt.date(2000, 1, 1)]
    assert (d.date_key, d.year, d.week, d.day_of_week, d.is_weekend) == (20000101, 2000, 52, 6, True)
    d = rows[dt.date(2000, 1, 3)]
    assert (d.date_key, d.week, d.day_of_week, d.is_weekend) == (20000103, 1, 1, False)
    d = rows[dt.date(2008, 12, 29)]
    assert (d.date_key, d.year, d.week, d.day_of_week) == (20081229, 2008, 1, 1)
    d = rows[dt.date(2010, 1, 3)]
    assert (d.week, d.day_of_week, d.is_weekend, d.quarter) == (53, 7, True, 1)


def test_reversed_calendar_is_empty(spark):
    assert calendar(spark, dt.date(2001, 1, 2), dt.date(2001, 1, 1)).count() == 0


def test_full_name_needs_both_parts(spark):
    rows = [("Ana", None), ("Ana", "Lima"), (None, "Lima"), ("  Ana", "LIMA ")]
    got = spark.createDataFrame(rows, "f string, l string").select(full_name("f", "l").alias("n")).collect()
    assert [r.n for r in got] == ["N/A", "Ana Lima", "N/A", "  Ana LIMA "]


def test_elapsed_days_floor_with_time_of_day(spark):
    rows = [
        (dt.datetime(2020, 1, 1, 23), dt.datetime(2020, 1, 2, 1)),
        (dt.datetime(2020, 1, 2, 1), dt.datetime(2020, 1, 1, 23)),
        (dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 8)),
        (None, dt.datetime(2020, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r.d for r in df.select(elapsed_days("a", "b", T.TimestampNTZType()).alias("d")).collect()]
    assert got == [0, -1, 7, None]
