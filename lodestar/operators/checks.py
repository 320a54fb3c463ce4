"""Integrity rules as queries that return their violations.

Parquet enforces no constraint, so each rule the warehouse schema declares is
a DataFrame that counts violating rows.  Each report is a single aggregate
over the table, computed with partial (map-side) aggregation; foreign keys are
checked with one left join per dimension and one aggregate for all key columns
of a fact.  Loads count the same violations while writing a candidate batch
(see :func:`lodestar.plans.load.audit_metrics`) and refuse it with
:func:`refuse_violations` before it is published.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.operators.keys import bounded_broadcast, dealt_out

NULL_REPORT = "table_name string, column_name string, null_count bigint"
UNIQUE_REPORT = "table_name string, key_column string, duplicate_values bigint"
FK_REPORT = "table_name string, column_name string, violations bigint"


class IntegrityError(RuntimeError):
    """A candidate batch broke a warehouse rule and was not written."""


def null_report(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """``(table_name, column_name, null_count)`` for ``columns`` of ``df``, lazily."""
    if not columns:
        return df.sparkSession.createDataFrame([], NULL_REPORT)
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(columns)}, {pairs}) as (column_name, null_count)"),
    ).select("table_name", "column_name", F.col("null_count").cast(T.LongType()))


def duplicate_report(df: DataFrame, table: str, key: str, rows: int | None = None) -> DataFrame:
    """Number of distinct ``key`` values occurring in more than one row, lazily.

    ``rows`` is the size of ``df`` if known. A task then holds a bounded number of keys.
    """
    dup = (df if rows is None else dealt_out(df.select(key), rows, key)).groupBy(key).count().where(F.col("count") > 1)
    return dup.agg(F.count(F.lit(1)).alias("duplicate_values")).select(
        F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
        F.col("duplicate_values").cast(T.LongType()),
    )


def multiple_current_report(dim: DataFrame, dimension: str, nk: str) -> DataFrame:
    """Natural keys with more than one current row."""
    return (
        dim.where(F.col("is_current"))
        .groupBy(nk)
        .count()
        .where(F.col("count") > 1)
        .select(
            F.lit(dimension).alias("dimension"),
            F.col(nk).cast(T.LongType()).alias("natural_key"),
            F.col("count").cast(T.LongType()).alias("current_rows"),
        )
    )


def foreign_key_report(
    fact: DataFrame,
    table: str,
    dims: Mapping[str, tuple[DataFrame, str, int | None]],
    date_ranges: Mapping[str, tuple[int, int]] | None = None,
) -> DataFrame:
    """Violations per foreign-key column of ``fact``, from one pass over it.

    ``dims`` maps a fact column to ``(dimension, key column, known row count)``.
    ``date_ranges`` maps a date-key column to the first and last ``yyyymmdd``
    of a contiguous calendar: a date key derived from a real date is in the
    calendar exactly when it lies in that range, so no join is needed.
    """
    date_ranges = date_ranges or {}
    flagged = fact
    checks = []
    for col, (dim, key, rows) in dims.items():
        flag = f"__hit_{col}"
        side = bounded_broadcast(dim.select(F.col(key).alias(f"__k_{col}")).distinct(), known_rows=rows)
        side = side.withColumn(flag, F.lit(True))
        flagged = flagged.join(side, F.col(col) == F.col(f"__k_{col}"), "left")
        checks.append((col, F.count_if(F.col(col).isNotNull() & F.col(flag).isNull())))
    for col, (lo, hi) in date_ranges.items():
        checks.append((col, F.count_if(F.col(col).isNotNull() & ~F.col(col).between(lo, hi))))
    if not checks:
        return fact.sparkSession.createDataFrame([], FK_REPORT)
    agg = flagged.agg(*[c.alias(name) for name, c in checks])
    names = [name for name, _ in checks]
    pairs = ", ".join(f"'{c}', `{c}`" for c in names)
    return agg.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(names)}, {pairs}) as (column_name, violations)"),
    ).select("table_name", "column_name", F.col("violations").cast(T.LongType()))


def refuse_violations(report_rows: Sequence, what: str, count_field: int | str) -> None:
    """Raise :class:`IntegrityError` listing every rule with a count above 0."""
    bad = [r for r in report_rows if (r[count_field] or 0) > 0]
    if bad:
        detail = "; ".join(f"{r[0]}.{r[1]}={r[count_field]}" for r in bad)
        raise IntegrityError(f"{what} refused: {detail}")
