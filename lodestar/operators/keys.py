"""Surrogate keys and dimension-key lookups.

``assign_keys`` numbers rows ``start + 1, start + 2, ...`` in a given order
without ever moving all rows into one task (a global ``row_number`` would).
Rows are cut into ranges of about equal size, at quantiles of a numeric ordering
column, so uneven ids give even tasks; one small aggregate counts each range, a running sum of those counts (one value per
range) gives each range its offset, and ``row_number`` runs inside each range.

``lookup`` resolves a natural key to a dimension's surrogate key with a left
join.  The dimension side is broadcast only when its row count is known to be
under a bound; otherwise Spark shuffles both sides.  A key that many facts share
would then fill one task, so the facts can be spread over copies of the dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions import id_or_null

# Most rows a lookup side may have to be broadcast (narrow key projections).
BROADCAST_MAX_ROWS = 2_000_000
# Target rows per numbering range when assigning surrogate keys, and the most
# ranges one assignment uses (their counts come back to the driver).
ROWS_PER_RANGE = 100_000
MAX_RANGES = 20_000
# Copies of a dimension that the facts of one key are spread over.
SPREAD = 16
# Rows that one task sorts or groups, on average, when a large table is dealt out by a key.
ROWS_PER_TASK = 500_000


def row_bound(df: DataFrame, max_rows: int) -> int | None:
    """Row count of ``df`` if it is at most ``max_rows``, else None.

    Stops reading once ``max_rows + 1`` rows are seen, so the probe of a large
    side costs little.
    """
    n = df.limit(max_rows + 1).count()
    return n if n <= max_rows else None


def dealt_out(df: DataFrame, rows: int | None, key: str) -> DataFrame:
    """``df`` with the rows of one ``key`` together, in more parts the more ``rows`` it has.

    Spark's own number of parts is fixed, or follows their compressed size, so a task would need
    more memory the larger the table. Small tables, and those of unknown size, are left to Spark.
    """
    if rows is None or rows <= ROWS_PER_TASK:
        return df.repartition(key)
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK)), key)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, known_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when ``df`` provably has at most ``max_rows`` rows, else ``df``."""
    n = known_rows if known_rows is not None else row_bound(df, max_rows)
    if n is not None and n <= max_rows:
        return F.broadcast(df)
    return df


def lookup(
    facts: DataFrame,
    dim: DataFrame,
    fact_col: Column | str,
    dim_nk: str,
    take: Sequence[str],
    rename: dict[str, str] | None = None,
    dim_rows: int | None = None,
    spread: str | None = None,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left join ``facts`` to ``dim`` on ``fact_col = dim_nk``, adding columns ``take``.

    ``dim`` must be unique on ``dim_nk`` (a type 1 dimension or the current rows
    of a type 2 one), so the join never multiplies fact rows.  A NULL or unknown
    natural key yields NULLs.  When ``dim`` has more than ``max_rows`` rows, ``spread``
    names a fact column by which the facts of one key are dealt to ``SPREAD`` tasks.
    """
    rename = rename or {}
    fact_col = F.col(fact_col) if isinstance(fact_col, str) else fact_col
    tmp = f"__nk_{dim_nk}"
    side = dim.select(F.col(dim_nk).alias(tmp), *[F.col(c).alias(rename.get(c, c)) for c in take])
    rows = dim_rows if dim_rows is not None else row_bound(side, max_rows)
    if rows is not None and rows <= max_rows:
        side = F.broadcast(side)
    elif spread is not None:
        side = side.withColumn("__copy", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        share = F.pmod(F.xxhash64(spread), F.lit(SPREAD))
        return facts.join(side, (fact_col == F.col(tmp)) & (share == F.col("__copy")), "left").drop(tmp, "__copy")
    return facts.join(side, fact_col == F.col(tmp), "left").drop(tmp)


def unknown_ids(source_ids: dict[str, str], zero_is_missing: Sequence[str] = ()) -> list[Column]:
    """``unknown_<nk>``: the source id of each natural key that its dimension did not know, else NULL."""
    ids = {nk: id_or_null(c) if nk in zero_is_missing else F.col(c) for nk, c in source_ids.items()}
    return [F.when(F.col(nk).isNull(), c).alias(f"unknown_{nk}") for nk, c in ids.items()]


def with_range(df: DataFrame, column: str, ranges: int) -> DataFrame:
    """Add ``__range``, the number of the range that ``column`` falls in, of at most ``ranges`` about even ones.

    Equal values share a range and greater ones never have a lower number; NULLs get -1.
    """
    shares = [i / ranges for i in range(1, ranges)]
    bounds = sorted(set(df.stat.approxQuantile(column, shares, 1 / (4 * ranges))))
    value = df.withColumn("__value", F.col(column).cast("double"))
    splits = [-float("inf"), *bounds, float("inf")]
    found = Bucketizer(splits=splits, inputCol="__value", outputCol="__found", handleInvalid="keep").transform(value)
    number = F.when(F.col("__value").isNull(), -1).otherwise(F.col("__found")).cast(T.LongType())
    return found.withColumn("__range", number).drop("__value", "__found")


def assign_keys(
    df: DataFrame,
    key_col: str,
    range_col: str,
    order_cols: Sequence[Column | str],
    start: int = 0,
    stats: tuple[int, int | None, int | None] | None = None,
    rows_per_range: int = ROWS_PER_RANGE,
    rows_hint: int | None = None,
) -> tuple[DataFrame, int | None, int | None]:
    """Add ``key_col`` numbering the rows ``start + 1 ...`` by ``order_cols``.

    ``range_col`` is a numeric column that ``order_cols`` sort by first.
    ``stats`` may pass ``(count, min, max)`` of ``range_col`` when already
    known.  Returns ``(frame, row_count, last_key)``.  ``df`` should be cheap
    to read more than once (a written table), as it is scanned two or three
    times.

    ``rows_hint`` is a proven upper bound on the row count (for example the
    size of the source the rows come from).  When it fits one range, the rows
    are numbered in one pass with no statistics job; the count and last key
    are then unknown (None) and the writer observes the largest key instead.
    """
    if stats is None and rows_hint is not None and rows_hint <= rows_per_range:
        w = Window.partitionBy(F.lit(0)).orderBy(*order_cols)
        keyed = df.withColumn(key_col, (F.lit(start) + F.row_number().over(w)).cast(T.LongType()))
        return keyed, None, None
    if stats is None:
        r = df.agg(F.count(F.lit(1)).alias("n"), F.min(range_col).alias("lo"), F.max(range_col).alias("hi")).first()
        stats = (r["n"], r["lo"], r["hi"])
    n, lo, _ = stats
    if not n:
        return df.withColumn(key_col, F.lit(None).cast(T.LongType())).limit(0), 0, start
    ranges = min(MAX_RANGES, max(1, -(-n // rows_per_range))) if lo is not None else 1
    spark = df.sparkSession
    if ranges == 1:
        framed = df.withColumn("__range", F.lit(0).cast(T.LongType()))
        offsets = spark.createDataFrame([(0, start)], "__range long, __offset long")
    else:
        framed = with_range(df, range_col, ranges)
        counts = framed.groupBy("__range").count().collect()
        acc = start
        rows = []
        for r in sorted(counts, key=lambda r: r["__range"]):
            rows.append((r["__range"], acc))
            acc += r["count"]
        offsets = spark.createDataFrame(rows, "__range long, __offset long")
    w = Window.partitionBy("__range").orderBy(*order_cols)
    keyed = (
        framed.join(F.broadcast(offsets), "__range")
        .withColumn(key_col, (F.col("__offset") + F.row_number().over(w)).cast(T.LongType()))
        .drop("__range", "__offset")
    )
    return keyed, n, start + n
