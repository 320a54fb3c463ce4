"""Source extracts read with declared schemas.

A source is anything with ``table(name) -> DataFrame``.  Three are provided:

* :class:`ParquetSource` - one Parquet file or folder per table under a root.
* :class:`JdbcSource` - a relational database over JDBC, with partitioned
  parallel reads and filters that Spark pushes into the database query.
* :class:`FrameSource` - DataFrames already in hand (used by tests and by
  streaming micro-batches that substitute one table).

Every table comes back with exactly the columns and types of
:data:`lodestar.schemas.SOURCE_SCHEMAS`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.keys import BROADCAST_MAX_ROWS, row_bound
from lodestar.schemas import SOURCE_SCHEMAS


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the declared columns of source table ``name``."""
    schema = SOURCE_SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class _Bounds:
    """Row bounds of source tables, probed once per source object."""

    def bound(self, name: str, max_rows: int = BROADCAST_MAX_ROWS) -> int | None:
        """Rows of table ``name`` if at most ``max_rows`` (probed once), else None.

        Anything derived from the table by filtering or grouping has at most
        this many rows, so one probe bounds every broadcast built from it.
        """
        cache = self.__dict__.setdefault("_bounds", {})
        if (name, max_rows) not in cache:
            cache[(name, max_rows)] = row_bound(self.table(name), max_rows)
        return cache[(name, max_rows)]


class ParquetSource(_Bounds):
    """Tables stored as ``{root}/{name}.parquet`` (a file or a folder of files)."""

    def __init__(self, spark: SparkSession, root: str, pattern: str = "{root}/{name}.parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.pattern = pattern

    def path(self, name: str) -> str:
        return self.pattern.format(root=self.root, name=name)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(self.path(name))


class JdbcSource(_Bounds):
    """Tables read from a database over JDBC.

    ``tables`` maps a source name to the database table or subquery to read.
    ``partitions`` optionally maps a name to ``(column, lower, upper, n)`` so the
    read is split into ``n`` parallel range queries on a numeric column.
    Filters on the returned DataFrame (such as the incremental id bound) are
    pushed into the database query by Spark.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        tables: Mapping[str, str],
        properties: Mapping[str, str] | None = None,
        partitions: Mapping[str, tuple[str, int, int, int]] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.tables = dict(tables)
        self.properties = dict(properties or {})
        self.partitions = dict(partitions or {})

    def table(self, name: str) -> DataFrame:
        dbtable = self.tables.get(name, name)
        if name in self.partitions:
            column, lower, upper, n = self.partitions[name]
            df = self.spark.read.jdbc(
                self.url, dbtable, column=column, lowerBound=lower, upperBound=upper,
                numPartitions=n, properties=self.properties,
            )
        else:
            df = self.spark.read.jdbc(self.url, dbtable, properties=self.properties)
        lowered = df.toDF(*[c.lower() for c in df.columns])
        return conform(lowered, name)


class FrameSource(_Bounds):
    """Source over DataFrames in hand; missing tables fall back to ``base``."""

    def __init__(self, frames: Mapping[str, DataFrame], base=None):
        self.frames = dict(frames)
        self.base = base

    def table(self, name: str) -> DataFrame:
        if name in self.frames:
            return conform(self.frames[name], name)
        if self.base is None:
            raise KeyError(f"no source table {name!r}")
        return self.base.table(name)
