"""Slowly changing dimension merges as set operations.

Type 1 (:func:`scd1_upsert`) overwrites the attributes of known natural keys,
NULLs included, keeps their surrogate keys, inserts new keys and leaves keys
missing from the source alone.

Type 2 (:func:`scd2_merge`) keeps one row per version.  Incoming rows of a key
are applied in order: a row equal to the key's current version changes
nothing; any other row closes the current version on its load date and opens a
new current version.  Instead of a row-by-row loop, the current version
(sequence 0) and the incoming rows (1, 2, ...) of each key are put in order
with one window; a row survives when it differs from the row before it.
Because "equal after normalisation" is transitive, comparing with the previous
row gives the same survivors as comparing with the last surviving version.
Survivors then get ``valid_to`` from the next survivor's ``valid_from``.

Equality for change detection: text is compared exactly, except that ``''``
equals NULL; integer ids treat ``0`` as NULL; money is compared by value and
NULL differs from 0.  Columns are compared one by one with null-safe
equality, never through a hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions import falsy_to_null
from lodestar.operators.keys import assign_keys


def _types(df: DataFrame, cols: Sequence[str]) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields if f.name in cols}


def differs(left: dict[str, Column], right: dict[str, Column], types: dict[str, T.DataType]) -> Column:
    """True when any attribute differs under the change-detection equality."""
    conds = [
        ~falsy_to_null(left[c], types[c]).eqNullSafe(falsy_to_null(right[c], types[c]))
        for c in types
    ]
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def dedupe_last(rows: DataFrame, nk: str, order_col: str | None = None) -> DataFrame:
    """One row per natural key: the one with the greatest ``order_col`` (any if None)."""
    if order_col is None:
        return rows.dropDuplicates([nk])
    others = [c for c in rows.columns if c != nk]
    return (
        rows.groupBy(nk)
        .agg(F.max_by(F.struct(*others), F.col(order_col)).alias("__r"))
        .select(nk, "__r.*")
    )


def scd1_upsert(
    existing: DataFrame,
    incoming: DataFrame,
    nk: str,
    key: str,
    attrs: Sequence[str],
    max_key: int,
    order_col: str | None = None,
    rows_hint: int | None = None,
) -> tuple[DataFrame, int | None]:
    """Type 1 merge of ``incoming`` into ``existing``; returns ``(dimension, max_key)``.

    ``rows_hint`` bounds the incoming rows (see :func:`assign_keys`); the
    returned max key is then None and must be observed when writing.
    """
    inc = dedupe_last(incoming.select(nk, *attrs, *([order_col] if order_col else [])), nk, order_col)
    inc = inc.select(nk, *[F.col(a).alias(f"__in_{a}") for a in attrs], F.lit(True).alias("__present"))
    ex = existing.select(key, nk, *attrs)
    merged = ex.join(inc, nk, "full_outer")
    merged = merged.select(
        key,
        nk,
        *[F.when(F.col("__present"), F.col(f"__in_{a}")).otherwise(F.col(a)).alias(a) for a in attrs],
    )
    new_rows = merged.where(F.col(key).isNull())
    old_rows = merged.where(F.col(key).isNotNull())
    keyed, _, last = assign_keys(new_rows.drop(key), key, nk, [F.col(nk)], start=max_key, rows_hint=rows_hint)
    out = old_rows.unionByName(keyed.select(*old_rows.columns))
    return out, last


def classify_changes(
    current: DataFrame,
    incoming: DataFrame,
    nk: str,
    attrs: Sequence[str],
) -> DataFrame:
    """Incoming rows with ``status`` 'new', 'changed' or 'unchanged' against ``current``."""
    types = _types(incoming, attrs)
    cur = current.select(nk, *[F.col(a).alias(f"__cur_{a}") for a in attrs], F.lit(True).alias("__known"))
    joined = incoming.join(cur, nk, "left")
    change = differs({a: F.col(a) for a in attrs}, {a: F.col(f"__cur_{a}") for a in attrs}, types)
    status = (
        F.when(F.col("__known").isNull(), F.lit("new"))
        .when(change, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(*incoming.columns, status.alias("status"))


def scd2_merge(
    existing: DataFrame,
    incoming: DataFrame,
    nk: str,
    key: str,
    attrs: Sequence[str],
    load_date_col: str,
    order_cols: Sequence[Column | str],
    max_key: int,
    rows_hint: int | None = None,
) -> tuple[DataFrame, int | None]:
    """Type 2 merge; returns ``(dimension, max_key)`` (None when ``rows_hint`` was used).

    ``existing`` holds every version (``valid_from``, ``valid_to``,
    ``is_current``).  ``incoming`` holds ``nk``, ``attrs``, the load date of
    each row in ``load_date_col`` and ``order_cols`` giving the order of a
    key's rows within one load.  Rows are applied by load date, then by
    ``order_cols``.  New versions get keys above ``max_key`` in order of load
    date, natural key and position.
    """
    types = _types(incoming, attrs)
    hist_cols = [key, nk, *attrs, "valid_from", "valid_to", "is_current"]
    history = existing.select(*hist_cols)
    closed = history.where(~F.col("is_current"))
    current = history.where(F.col("is_current"))

    n_order = len(order_cols)
    order_names = [f"__o{i}" for i in range(n_order)]
    cur = current.select(
        F.col(key), F.col(nk), *[F.col(a) for a in attrs],
        F.col("valid_from"), F.lit(0).alias("__src"),
        *[F.lit(None).cast(T.LongType()).alias(o) for o in order_names],
    )
    inc = incoming.select(
        F.lit(None).cast(T.LongType()).alias(key), F.col(nk), *[F.col(a) for a in attrs],
        F.col(load_date_col).cast(T.DateType()).alias("valid_from"), F.lit(1).alias("__src"),
        *[(F.col(c) if isinstance(c, str) else c).cast(T.LongType()).alias(o) for c, o in zip(order_cols, order_names)],
    )
    seq = [F.col("__src"), F.col("valid_from"), *[F.col(o) for o in order_names]]
    w = Window.partitionBy(nk).orderBy(*seq)
    both = cur.unionByName(inc)
    prev = {a: F.lag(a).over(w) for a in attrs}
    first = F.lag("__src").over(w).isNull()
    keep = first | differs({a: F.col(a) for a in attrs}, prev, types)
    survivors = both.withColumn("__keep", keep).where(F.col("__keep")).drop("__keep")
    nxt = F.lead("valid_from").over(w)
    versions = survivors.withColumn("valid_to", nxt).withColumn("is_current", nxt.isNull())

    kept_current = versions.where(F.col("__src") == 0).select(*hist_cols)
    new_versions = versions.where(F.col("__src") == 1)
    range_expr = "__range_key"
    # A numeric stand-in for the (load date, natural key) order, so numbering
    # ranges split one load's versions by key instead of piling them on one date.
    new_versions = new_versions.withColumn(
        range_expr,
        F.unix_date(F.col("valid_from")).cast(T.LongType()) * F.lit(10**12) + F.col(nk).cast(T.LongType()),
    )
    keyed, _, last = assign_keys(
        new_versions.drop(key),
        key,
        range_expr,
        [F.col(range_expr), F.col(nk), *[F.col(o) for o in order_names]],
        start=max_key,
        rows_hint=rows_hint,
    )
    out = closed.unionByName(kept_current).unionByName(keyed.select(*hist_cols))
    return out, last


def current_rows(dim: DataFrame) -> DataFrame:
    """The current version of each natural key of a type 2 dimension."""
    return dim.where(F.col("is_current"))
