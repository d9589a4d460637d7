"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the stage before kept. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, exact, mixing, quality, simhash
from tidemark.llm.queries import BYTE_BPE, KEEP_SCORE, SOURCE_WEIGHTS, tokenizer_path
from tidemark.llm.staging import Staging
from tidemark.sources.tables import load


def _with_ids(docs: DataFrame) -> DataFrame:
    """``doc_id, text``; a document without an identifier goes by a large number taken from its text."""
    return docs.select(_id().alias("doc_id"), "text")


def _id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 1))


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that score at least as high as texts labelled good do.

    Null and empty texts are scored like any other. Repeated rows stay or go together. Different texts that
    share a ``doc_id`` stay if one of them scores well. An empty table gives no rows.
    """
    labels = load(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    kept = quality.score_quality(_with_ids(docs), labels).where(F.col("score") >= KEEP_SCORE)
    return docs.join(kept.select(F.col("doc_id").alias("_kept")), _id() == F.col("_kept"), "left_semi")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each text: that with the greatest ``doc_id``.

    Of rows that repeat this ``doc_id`` one stays, and one row without a ``doc_id`` where no copy has any.
    Null and empty texts are equal. An empty table gives no rows.
    """
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    kept = exact.exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("_kept"), F.col("text_sha256").alias("_text"))
    same = F.col("doc_id").eqNullSafe(F.col("_kept")) & (digest == F.col("_text"))
    return docs.join(kept, same, "left_semi").withColumn("_text", digest).dropDuplicates(["_text"]).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies.

    Documents without a ``doc_id`` come after all others. Rows that share the first ``doc_id`` all stay. Null and
    empty texts are near copies of each other. An empty table gives no rows.
    """
    kept = simhash.near_duplicates(_with_ids(docs)).where("doc_id = component_id")
    return docs.join(kept.select(F.col("doc_id").alias("_kept")), _id() == F.col("_kept"), "left_semi")


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their target weights; documents taken more than once are repeated.

    Rows may lack a ``doc_id`` or share it, but must not repeat both ``doc_id`` and text. Null texts and texts
    without words are in no mix. An empty table gives no rows.
    """
    rows = docs.withColumn("_doc_id", F.col("doc_id")).withColumn("doc_id", F.xxhash64("doc_id", "text"))
    mixed = mixing.mixed_texts(rows, SOURCE_WEIGHTS).withColumn("doc_id", F.col("_doc_id"))
    return mixed.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every row of the mix; a null or empty text has none. An empty table gives no rows."""
    return bpe.encode_texts(docs, bpe.Vocabulary.load(tokenizer_path(BYTE_BPE, None)))


STAGES = [
    ("quality filter", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_by_source),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    staging, docs = Staging(spark, "corpus"), load(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = staging.write(stage(spark, docs, tables_dir))
    return docs
