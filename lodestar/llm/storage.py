"""Working tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.sources import new_scratch_folder


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation,
    and Spark knows the size of what it reads when it picks a join.
    """
    path = new_scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """Rows ``doc, row``: each row of ``df`` as a struct, with a number of its own.

    The number comes from the row's Parquet file and its place there, so it stays the
    same each time ``df`` is evaluated. What was not read from files is stored first.
    One number a file is broadcast.
    """
    try:
        rows = df.select(F.struct(*df.columns).alias("doc"), F.xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index")
    except AnalysisException:
        return numbered(store(df, "rows"))
    files = rows.select("file").distinct().withColumn("file_no", F.row_number().over(Window.orderBy("file")))
    files = F.broadcast(store(files, "files"))
    return rows.join(files, "file").select("doc", (F.shiftleft(F.col("file_no").cast("long"), 40) + F.col("row_index")).alias("row"))


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{source_dir}/documents.parquet")
