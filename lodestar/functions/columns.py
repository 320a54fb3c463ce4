"""Scalar column expressions shared by the dimension and fact builders.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so it
stays inside whole-stage code generation; nothing calls back into Python.

Money is exact.  Spark narrows the scale of a decimal result that would need
more than 38 digits, which makes the obvious ``a / b * c`` round twice.  The
helpers below therefore either keep products inside 38 digits (``line_subtotal``)
or work in integer units of 0.0001 with an exact integral division
(``ratio_round4``), rounding half away from zero exactly once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.schemas import MONEY

_INT38 = T.DecimalType(38, 0)
_MICROS_PER_DAY = 86_400_000_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """Date or timestamp -> ``yyyymmdd`` integer; NULL stays NULL."""
    d = _c(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast(T.IntegerType())


def date_key_of(value) -> int:
    """Python date -> ``yyyymmdd`` integer, for literals."""
    return value.year * 10000 + value.month * 100 + value.day


def iso_day_of_week(d: Column | str) -> Column:
    """ISO weekday, Monday = 1 ... Sunday = 7 (``dayofweek`` would make Sunday 1)."""
    return (F.weekday(_c(d)) + 1).cast(T.IntegerType())


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; ``'N/A'`` when either part is NULL.

    ``concat`` yields NULL if any input is NULL, unlike ``concat_ws``, which
    would silently drop the missing part.
    """
    return F.coalesce(F.concat(_c(first), F.lit(" "), _c(last)), F.lit("N/A"))


def id_or_null(c: Column | str) -> Column:
    """Treat an id of 0 as missing."""
    c = _c(c)
    return F.when(c != 0, c)


def falsy_to_null(c: Column | str, data_type: T.DataType) -> Column:
    """Normalise a value for change detection: ``''`` and integer ``0`` equal NULL.

    Money is compared by value and keeps 0 distinct from NULL.
    """
    c = _c(c)
    if isinstance(data_type, T.StringType):
        return F.when(c != F.lit(""), c)
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.when(c != F.lit(0), c)
    return c


def to_units(c: Column | str) -> Column:
    """Money (scale 4) -> exact integer count of 0.0001 units as ``decimal(38,0)``."""
    return (_c(c) * F.lit(10000)).cast(_INT38)


def from_units(c: Column) -> Column:
    """Integer count of 0.0001 units -> ``decimal(18,4)``."""
    return (c.cast(_INT38) * F.lit(Decimal("0.0001"))).cast(MONEY)


def div_round_half_away(n: Column, k: Column) -> Column:
    """Exact ``round(n / k)`` to an integer, halves away from zero.

    ``n`` and ``k`` are integral decimals.  Spark's integral ``div`` divides
    decimals exactly; it runs on absolute values and the sign is restored.
    """
    sign = F.when((n < 0) != (k < 0), F.lit(-1)).otherwise(F.lit(1))
    num = (F.abs(n) * F.lit(2) + F.abs(k)).cast(_INT38)
    den = (F.abs(k) * F.lit(2)).cast(_INT38)
    return F.call_function("div", num, den) * sign


def ratio_round4(money: Column, numerator: Column, denominator: Column) -> Column:
    """``round4(money * numerator / denominator)``, exact on ``decimal(18,4)`` inputs."""
    return ratio_round4_units(to_long_units(money), to_long_units(numerator), to_long_units(denominator))


def to_long_units(c: Column | str) -> Column:
    """Money (scale 4, at most 18 digits) -> exact count of 0.0001 units as a long."""
    return (_c(c) * F.lit(10000)).cast(T.LongType())


# Products of units below this bound fit a long with room for the rounding terms.
_LONG_SAFE = 4.0e18


def ratio_round4_units(m: Column, n: Column, k: Column) -> Column:
    """``round4(m * n / k)`` from long unit counts, rounding half away from zero once.

    When ``|m| * |n|`` provably fits in 64 bits (checked with a double product
    kept well below the limit) the whole computation is long integer
    arithmetic; otherwise it falls back to 38-digit decimals.  Both are exact,
    and Spark evaluates only the branch a row takes.
    """
    fits = (F.abs(m).cast(T.DoubleType()) * F.abs(n).cast(T.DoubleType())) < F.lit(_LONG_SAFE)
    prod = m * n
    sign = F.when((prod < 0) != (k < 0), F.lit(-1)).otherwise(F.lit(1))
    quick = F.call_function("div", F.abs(prod) * 2 + F.abs(k), F.abs(k) * 2) * sign
    wide = div_round_half_away((m.cast(_INT38) * n.cast(_INT38)).cast(_INT38), k.cast(_INT38))
    units = F.when(fits, quick.cast(_INT38)).otherwise(wide.cast(_INT38))
    return from_units(units)


def line_subtotal(qty: Column | str, price: Column | str, discount: Column | str) -> Column:
    """``round4(qty * price * (1 - discount))`` with a single rounding.

    ``qty * price`` is exact at scale 4; casting it to ``decimal(18,4)`` keeps the
    following product at ``decimal(38,10)``, which Spark computes without loss.
    """
    gross = (_c(qty) * _c(price)).cast(MONEY)
    return (gross * (F.lit(1) - _c(discount))).cast(MONEY)


def money_times_qty(money: Column | str, qty: Column | str) -> Column:
    """``round4(money * qty)``; exact, as the product already has scale 4."""
    return (_c(money) * _c(qty)).cast(MONEY)


def elapsed_days(start: Column | str, end: Column | str, data_type: T.DataType) -> Column:
    """Whole days from ``start`` to ``end``, floored, negative allowed; NULL if either is NULL.

    On dates this is ``datediff``.  On timestamps the time of day counts: the
    elapsed microseconds are floor-divided by a day in exact integer arithmetic.
    """
    start, end = _c(start), _c(end)
    if isinstance(data_type, T.DateType):
        return F.datediff(end, start).cast(T.IntegerType())
    micros = F.timestamp_diff("MICROSECOND", start, end)
    day = F.lit(_MICROS_PER_DAY)
    return F.call_function("div", micros - F.pmod(micros, day), day).cast(T.IntegerType())
