"""From raw documents to token ids: the stages of a training corpus, each written as Parquet.

Every stage takes ``(spark, docs, sf_dir)`` and works on all documents that the one
before it kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import language_id, mixing, sentence_pieces
from lodestar.llm.exact_dedup import mark_copies
from lodestar.llm.near_dedup import near_duplicates
from lodestar.llm.storage import documents, numbered, store

#: A text is dropped if no language is more likely than this.
LEAST_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter or in no known language; label the others with what they are written in."""
    found = language_id.identify(docs, language_id.fit(docs))
    known = found.where(F.col("fits") & (F.col("score") > LEAST_LANGUAGE_SCORE))
    return known.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with the same text: the largest doc_id, and one row of that.

    Null texts and empty ones are equal. A null doc_id is below all others.
    """
    rows = numbered(docs)
    marked = mark_copies(rows.select(F.struct("doc.doc_id", "row").alias("doc_id"), "doc.text"))
    return rows.join(marked.where("kept").select("doc_id.row"), "row", "left_semi").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree by 80 %: the smallest doc_id, null before all."""
    rows = numbered(docs)
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    groups = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc.doc_id"), "row")
    kept = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents until the sources stand in their target proportions."""
    return mixing.mixed_documents(docs)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document."""
    encoded = sentence_pieces.encode(docs, sentence_pieces.default_vocabulary())
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_ids"), "ids")


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_copies),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("SentencePiece encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``; each result is written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
