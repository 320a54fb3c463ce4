"""Keep the sales fact and monthly revenue current from a stream of sales lines.

``order_line`` arrives as files in a folder, read with Structured Streaming in
any order and any split into micro-batches.  Each micro-batch (``foreachBatch``):

1. builds the fact rows of its lines against the static order headers,
   customers, offers and dimensions (the same plan as the batch load), keeping
   each line's ``modifieddate`` and the micro-batch id;
2. writes them as the sink segment named after the micro-batch id, so a
   micro-batch replayed after a failure replaces its own output;
3. recomputes the monthly revenue figures of the months it touched and
   publishes them, as a new version of the small KPI table, together with the
   rows in one commit. A stop before it leaves neither, a stop after it both.

The sink is merge-on-read: for each line the rows of its latest version win,
and among copies of that version the earliest micro-batch wins, so a later
version replaces an earlier one, an older version arriving late changes
nothing and exact repeats add nothing.  :func:`compact` folds the segments
into one.  Progress is checkpointed by Spark; together with the idempotent
segments, a stop and restart neither loses nor repeats lines.

A micro-batch recomputes only the months of its lines and of their earlier
versions, which may belong to other orders; late lines for old months included.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.keys import bounded_broadcast
from lodestar.plans import kpis as K
from lodestar.plans import load as L
from lodestar.plans import sales as S
from lodestar.schemas import SOURCE_SCHEMAS
from lodestar.sources import FrameSource, Warehouse, Written, written_once

FACT_TABLE = "fact_sales_stream"
KPI_TABLE = "kpi_sales_revenue_stream"
KPI_COLUMNS = ["year", "month", "total_revenue", "net_sales", "gross_margin", "gross_margin_pct"]


def order_line_stream(spark: SparkSession, folder: str, pattern: str = "order_line.parque[t]",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales lines arriving in ``folder``, read as a stream with the declared schema.

    ``pattern`` names what holds them: files, or folders of part files. It has to be a
    glob, since a stream takes a plain path for a folder.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS["order_line"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{pattern}")


def winning(rows: DataFrame) -> DataFrame:
    """Rows of each line's latest version, from its earliest micro-batch.

    A micro-batch holds one version of a line, so only lines that came in several have to be
    judged. They are few: whole rows are neither moved nor sorted to find them.
    """
    line = F.col("sales_order_line_id") == F.col("__line")
    again = S.in_several(rows, "sales_order_line_id", "epoch")
    again = written_once(again.select(F.col("__key").alias("__line")), "lines-again")
    n = again.count()
    if not n:
        return rows
    newest = F.max_by("epoch", F.struct("line_modifieddate", -F.col("epoch"))).alias("__epoch")
    kept = rows.join(bounded_broadcast(again, known_rows=n), line).groupBy("__line").agg(newest)
    judged = rows.join(bounded_broadcast(kept, known_rows=n), line, "left")
    return judged.where(F.col("__epoch").isNull() | (F.col("epoch") == F.col("__epoch"))).drop("__line", "__epoch")


def resolve(rows: DataFrame) -> DataFrame:
    """The winning rows of lines that load."""
    return winning(rows).where(F.col("reason").isNull())


class SalesStream:
    """The sales stream's sink, KPI table and micro-batch function over one warehouse."""

    def __init__(self, wh: Warehouse, source, params: L.LoadParams | None = None, on_update=None):
        """``on_update(epoch_id, months)`` receives each micro-batch's recomputed months."""
        self.wh = wh
        self.source = source
        self.params = params or L.LoadParams()
        self.on_update = on_update
        self.dims = L.dims_for_facts(wh)
        self.days = wh.row_count("dim_date")

    # -------------------------------------------------------------- micro-batch

    def _compacted(self) -> int:
        """The last micro-batch that :meth:`compact` has folded in, -1 if none."""
        return max((c.max_id for c in self.wh.live(FACT_TABLE) if c.segment == "compacted"), default=-1)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        if epoch_id <= self._compacted():
            return  # a replay of what the sink already holds
        spark = batch.sparkSession
        src = FrameSource({"order_line": batch}, base=self.source)
        rows = S.sales_candidate(src, self.dims, few_lines=True).withColumn("epoch", F.lit(epoch_id).cast("long"))
        w = self.wh.write(FACT_TABLE, rows, segment=f"epoch-{epoch_id:012d}", mode="segment")
        # What the sink will hold; a replayed micro-batch replaces its own rows.
        others = [c.path for c in self.wh.live(FACT_TABLE) if c.path and c.segment != w.segment]
        sink = spark.read.parquet(w.path, *others)
        touched = spark.read.parquet(w.path).select("sales_order_line_id", "order_date_key")
        if others:
            # A new version may belong to another order; the old one's month changes too.
            earlier = spark.read.parquet(*others).select("sales_order_line_id", "order_date_key")
            touched = touched.unionByName(earlier.join(touched, "sales_order_line_id", "left_semi"))
        months = [
            r[0] for r in touched.where(F.col("order_date_key").isNotNull())
            .select(F.call_function("div", F.col("order_date_key"), F.lit(100)).alias("m")).distinct().collect()
        ]
        figures = [self._refreshed(sink, months)] if months else []
        self.wh.commit([w, *figures])
        if figures and self.on_update is not None:
            stale = (F.col("year") * 100 + F.col("month")).isin(months)
            self.on_update(epoch_id, spark.read.parquet(figures[0].path).where(stale))

    def _refreshed(self, sink: DataFrame, months: list[int]) -> Written:
        """The KPI table with the revenue of ``months`` (``yyyymm``) computed anew, written but not published."""
        in_months = F.call_function("div", F.col("order_date_key"), F.lit(100)).isin(months)
        rows = resolve(sink).where(in_months)
        fresh = K.kpi_sales_revenue(rows, self.wh.read("dim_date"), days=self.days)
        keep = self.wh.read(KPI_TABLE) if self.wh.exists(KPI_TABLE) else None
        out = fresh
        if keep is not None:
            stale = (F.col("year") * 100 + F.col("month")).isin(months)
            out = keep.where(~stale).unionByName(fresh)
        return self.wh.write(KPI_TABLE, out.select(*KPI_COLUMNS).coalesce(1))

    # -------------------------------------------------------------- reading

    def fact_rows(self) -> DataFrame:
        """The sink as a table: exactly one line version's fact rows per line."""
        if not self.wh.exists(FACT_TABLE):
            return S.fact_view(self._empty_candidate())
        return resolve(self.wh.read(FACT_TABLE)).select(*S.FACT_NK_COLUMNS)

    def kpi_rows(self) -> DataFrame:
        if not self.wh.exists(KPI_TABLE):
            return K.kpi_sales_revenue(self._empty_candidate(), self.wh.read("dim_date")).select(*KPI_COLUMNS)
        return self.wh.read(KPI_TABLE).select(*KPI_COLUMNS)

    def _empty_candidate(self) -> DataFrame:
        spark = self.wh.spark
        empty = spark.createDataFrame([], SOURCE_SCHEMAS["order_line"])
        return S.sales_candidate(FrameSource({"order_line": empty}, base=self.source), self.dims)

    def compact(self) -> None:
        """Fold every sink segment into one, keeping only each line's winning rows."""
        done = [int(c.segment.removeprefix("epoch-")) for c in self.wh.live(FACT_TABLE) if c.segment.startswith("epoch-")]
        self.wh.write_and_commit(FACT_TABLE, winning(self.wh.read(FACT_TABLE)), segment="compacted", mode="replace",
                                 max_id=max([self._compacted(), *done]))

    # -------------------------------------------------------------- running

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True, trigger_seconds: int = 60):
        """Start the streaming query; with ``available_now`` it stops once caught up."""
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
        return writer.queryName(f"sales_stream_{_dt.datetime.now():%H%M%S%f}").start()
