"""Exact deduplication that no single group of copies can overload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.storage import documents, store

SALTS = 8


def mark_copies(docs: DataFrame, digest=lambda text: F.sha2(text, 256), salts: int = SALTS) -> DataFrame:
    """Say for each document which of its equals stays.

    Texts are equal when they are identical; a null text counts as empty. The
    largest ``doc_id`` of a group stays. Returns ``doc_id, keep_id, group_size,
    kept, digest``, one row per input row: repeated rows count as copies, and all
    that carry the largest id are kept.

    Copies meet in three steps, each of which groups by the whole text, so two
    texts that share a digest stay apart: Spark combines them inside each input
    task, then within a digest and salt, then across the salts. A hot text thus
    leaves each task as one row and spreads over ``salts`` reducers.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", digest(F.col("text")).alias("digest"), F.pmod(F.hash("doc_id"), F.lit(salts)).alias("salt")
    )
    salted = texts.groupBy("digest", "salt", "text").agg(F.max("doc_id").alias("id"), F.count("*").alias("n"))
    winners = store(
        salted.groupBy("digest", "text")
        .agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size"))
        .select("digest", "keep_id", "group_size"),
        "copies",
    )
    shared = winners.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest")
    # Stored, so that Spark sees how few these are before it decides whether texts have to be shuffled for them.
    shared = store(shared, "clashes")

    member = texts.select("doc_id", "digest")
    plain = member.join(winners.join(shared, "digest", "left_anti"), "digest")
    # Different texts under one digest are told apart by the texts themselves.
    clashing = texts.join(shared, "digest", "left_semi").select("doc_id", "digest", "text")
    groups = clashing.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    exact = clashing.join(groups, ["digest", "text"]).select("digest", "doc_id", "keep_id", "group_size")
    return plain.unionByName(exact).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "digest"
    )


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the copy that stays, its group's size and the SHA-256 of its text."""
    return mark_copies(documents(spark, source_dir)).withColumnRenamed("digest", "text_sha256")
