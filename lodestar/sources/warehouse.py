"""Warehouse storage: Parquet tables under one root, published through a commit log.

Parquet on a shared filesystem offers no transactions, and Spark refuses to
overwrite a path that the same plan reads.  So every write goes to a fresh
folder and becomes visible only once a row naming it is appended to the
commit log ``{root}/_commits``:

* ``replace`` commits make a folder the whole content of a table (dimension
  versions, a full fact reload, the control table);
* ``segment`` commits add or replace one named part of a table (a sales
  batch, one snapshot date, one purchase run).  A retried batch writes a new
  folder under the same segment name, and the newest commit of a segment wins,
  so a rerun replaces its own earlier or partial output.

A table's content is the folders of its last ``replace`` commit and of every
later segment.  A crash before the commit leaves an orphan folder that no
reader sees.  One writer at a time is assumed.

The log also records each folder's row count and largest id, so row counts
(used to bound broadcasts) and id offsets need no scan of the data.
"""

from __future__ import annotations

import datetime as _dt
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from lodestar.schemas import SIDE_TABLE_SCHEMAS, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES

# The JVM never compiles a longer method, and interprets it for every row. Fact rows are wide enough
# for that, unless Spark is told to generate code in parts from this length on.
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
COMPILED_BYTES = 8000
# Spark sorts what it writes to several folders, whole rows of it, unless a task may keep the files of
# all its folders open and one more. A sales batch has two: facts and quarantined lines.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
BATCH_FILES = 3
# Fact rows take about a quarter less room than with Spark's default, for the same time.
COMPRESSION = "zstd"

COMMIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("max_id", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


@dataclass(frozen=True)
class Commit:
    table_name: str
    segment: str
    path: str
    mode: str
    seq: int
    rows: int | None
    max_id: int | None


@dataclass(frozen=True)
class Written:
    """A folder written but not yet published."""

    table_name: str
    segment: str
    path: str
    mode: str
    rows: int | None = None
    max_id: int | None = None
    metrics: dict = field(default_factory=dict, compare=False)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    Jobs that need working space (staging tables, stream checkpoints, a
    throwaway warehouse) take it from here, so on a cluster they land on the
    shared filesystem every executor sees.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for working space")
    return root.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh, unique folder name under :func:`scratch_root`."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new working folder and read it from there, so that later steps don't compute it again."""
    path = new_scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Warehouse:
    """The fifteen warehouse tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, fresh: bool = False):
        """Open the warehouse under ``root``; ``fresh=True`` for a root never written before."""
        self.spark = spark
        if spark.conf.get(METHOD_LIMIT) == "65535":  # Spark's default: nobody chose another one
            spark.conf.set(METHOD_LIMIT, str(COMPILED_BYTES))
        if spark.conf.get(OPEN_FILES) == "0":  # the default here too
            spark.conf.set(OPEN_FILES, str(BATCH_FILES))
        self.root = root.rstrip("/")
        self._log: list[Commit] | None = [] if fresh else None
        self._lock = threading.RLock()
        self._followers: list[Callable[[], None]] = []

    # ------------------------------------------------------------------ log

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> list[Commit]:
        with self._lock:
            return self._load_log()

    def _load_log(self) -> list[Commit]:
        if self._log is None:
            try:
                rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log_path).collect()
            except AnalysisException:
                rows = []
            self._log = sorted(
                (Commit(r.table_name, r.segment, r.path, r.mode, r.seq, r.rows, r.max_id) for r in rows),
                key=lambda c: c.seq,
            )
        return self._log

    def refresh(self) -> None:
        """Forget the cached log, e.g. after another process committed."""
        self._log = None
        self._tell_followers()

    def follow(self, publish: Callable[[], None]) -> None:
        """Call ``publish`` now and after every change of the tables, e.g. to renew views."""
        publish()
        self._followers.append(publish)

    def _tell_followers(self) -> None:
        for publish in self._followers:
            publish()

    def live(self, table: str) -> list[Commit]:
        """Commits whose folders make up ``table`` now, one per segment."""
        mine = [c for c in self.commits() if c.table_name == table]
        last_replace = max((i for i, c in enumerate(mine) if c.mode == "replace"), default=-1)
        segments: dict[str, Commit] = {}
        for c in mine[max(last_replace, 0):]:
            segments[c.segment] = c
        return sorted(segments.values(), key=lambda c: c.seq)

    def exists(self, table: str) -> bool:
        return any(c.table_name == table for c in self.commits())

    def row_count(self, table: str) -> int | None:
        """Rows of ``table`` as recorded at write time; None if unknown."""
        live = self.live(table)
        if any(c.rows is None for c in live):
            return None
        return sum(c.rows for c in live)

    def max_id(self, table: str, exclude_segment: str | None = None) -> int:
        """Largest surrogate id recorded for ``table``, 0 when empty."""
        ids = [c.max_id for c in self.live(table) if c.max_id is not None and c.segment != exclude_segment]
        return max(ids, default=0)

    def commit(self, written: list[Written]) -> None:
        """Publish folders atomically with one append to the log."""
        if not written:
            return
        with self._lock:
            self._commit(written)
            self._tell_followers()

    def _commit(self, written: list[Written]) -> None:
        start = max((c.seq for c in self._load_log()), default=0)
        now = _dt.datetime.now(_dt.timezone.utc)
        rows = [
            (w.table_name, w.segment, w.path, w.mode, start + i + 1, w.rows, w.max_id, now)
            for i, w in enumerate(written)
        ]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        self._log = self._load_log() + [
            Commit(w.table_name, w.segment, w.path, w.mode, start + i + 1, w.rows, w.max_id)
            for i, w in enumerate(written)
        ]

    # ------------------------------------------------------------------ data

    def new_path(self, table: str, segment: str) -> str:
        return f"{self.root}/{table}/{segment}/w-{uuid.uuid4().hex[:16]}"

    def write(
        self,
        table: str,
        df: DataFrame,
        segment: str = "all",
        mode: str = "replace",
        rows: int | None = None,
        max_id: int | None = None,
        sort_within: list[str] | None = None,
        observe: list | None = None,
        partition_by: list[str] | None = None,
        max_id_col: str | None = None,
        conform: bool = True,
    ) -> Written:
        """Write ``df`` to a fresh folder of ``table``; publish it with :meth:`commit`.

        ``conform`` keeps only the table's declared columns, cast to their declared
        types; with ``False`` every column is written as is (readers still
        select the declared ones).
        ``observe`` adds aggregates computed while writing (in ``metrics``).
        """
        path = self.new_path(table, segment)
        schema = WAREHOUSE_SCHEMAS.get(table) if conform else None
        out = df
        if schema is not None:
            out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        if sort_within:
            out = out.sortWithinPartitions(*sort_within)
        observe = list(observe or [])
        if max_id_col is not None and max_id is None:
            observe.append(F.max(max_id_col).alias("__max_id"))
        observed = None
        if rows is None or observe:
            # Counted while writing, so the row count costs no extra job.
            observed = Observation(f"write_{uuid.uuid4().hex[:8]}")
            out = out.observe(observed, F.count(F.lit(1)).alias("rows"), *(observe or []))
        writer = out.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        metrics = observed.get if observed is not None else {}
        if rows is None:
            rows = int(metrics["rows"])
        if max_id is None and metrics.get("__max_id") is not None:
            max_id = int(metrics["__max_id"])
        return Written(table, segment, path, mode, rows, max_id, metrics)

    def write_and_commit(self, table: str, df: DataFrame, **kwargs) -> Written:
        w = self.write(table, df, **kwargs)
        self.commit([w])
        return w

    def read(self, table: str) -> DataFrame:
        """Current content of ``table``; an empty typed frame if never written."""
        paths = [c.path for c in self.live(table) if c.path]
        schema = WAREHOUSE_SCHEMAS.get(table) or SIDE_TABLE_SCHEMAS.get(table)
        if not paths:
            if schema is None:
                raise KeyError(f"table {table!r} has never been written")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def read_stored(self, table: str) -> DataFrame | None:
        """Current content of a fact with every column its files hold; None without files."""
        paths = [c.path for c in self.live(table) if c.path]
        return self.spark.read.parquet(*paths) if paths else None

    def read_segment(self, table: str, segment: str) -> DataFrame | None:
        for c in self.live(table):
            if c.segment == segment:
                if not c.path:
                    return self.read(table).limit(0)
                reader = self.spark.read
                schema = WAREHOUSE_SCHEMAS.get(table) or SIDE_TABLE_SCHEMAS.get(table)
                if schema is not None:
                    reader = reader.schema(schema)
                return reader.parquet(c.path)
        return None

    # ------------------------------------------------------------------ setup

    def create(self, materialize: bool = False) -> list[str]:
        """Create the namespace and every missing table, empty and typed.

        Each missing table gets an empty commit, so readers see it with its
        declared schema at once.  ``materialize=True`` also writes an empty
        Parquet folder per table, for tools that read the folders directly.
        Returns the names of the tables it created; existing tables are untouched.
        """
        missing = [t for t in WAREHOUSE_TABLES if not self.exists(t)]
        if not missing:
            return []
        if not materialize:
            self.commit([Written(t, "all", "", "replace", 0, None) for t in missing])
            return missing

        def empty(t: str) -> Written:
            return self.write(t, self.spark.createDataFrame([], WAREHOUSE_SCHEMAS[t]), rows=0)

        with ThreadPoolExecutor(max_workers=min(8, len(missing))) as pool:
            written = list(pool.map(empty, missing))
        self.commit(written)
        return missing

    def register_tables(self, prefix: str = "") -> None:
        """Register every table's current content as a temp view of that name."""
        for t in WAREHOUSE_TABLES:
            self.read(t).createOrReplaceTempView(prefix + t)
