"""The operators with production settings, each over the whole documents table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import benchmark_overlap, bpe, class_lm, collocations, exact, hard_negatives, mixing, quality, repeats, sharding, simhash, unigram, weighted_sampling
from tidemark.sources.tables import load

SOURCE_WEIGHTS = (5, 2, 1)
KEEP_SCORE = 0.3
SHARDS = 40
BYTE_BPE = "byte_bpe_50k.json"


def tokenizer_path(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _in_fold(n_folds: int, fold: int) -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(load(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones of four folds out of five."""
    docs = load(spark, tables_dir, "documents")
    held_out = _in_fold(5, 0)
    labels = load(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    predicted = (F.col("score") >= KEEP_SCORE).cast("int")
    return quality.score_quality(docs, labels).select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a class-based model of six folds out of seven."""
    return class_lm.score_texts(load(spark, tables_dir, "documents").withColumn("held_out", F.coalesce(_in_fold(7, 2), F.lit(False))))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages of 20 words, and a digest of the rest."""
    return repeats.remove_repeats(load(spark, tables_dir, "documents"), keep_text=False).drop("kept_text")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of pieces of every document under the stored unigram vocabulary, to size token budgets."""
    # A vocabulary is small by nature; every task needs all of it.
    pieces = [tuple(row) for row in load(spark, tables_dir, "unigram_pieces").select("piece", "score").collect()]
    return unigram.count_tokens(load(spark, tables_dir, "documents"), pieces)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted fingerprints of every document and of an edited copy, with their likeness."""
    return weighted_sampling.compare_with_edited(load(spark, tables_dir, "documents"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of identical texts of every document, and which of them stays."""
    return exact.exact_duplicates(load(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix with weighted sources takes from every document."""
    return mixing.mix_sources(load(spark, tables_dir, "documents"), SOURCE_WEIGHTS)[0].drop("row")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, for shards of nearly equal bytes."""
    sharded = sharding.shard_by_bytes(load(spark, tables_dir, "documents"), SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    vocabulary = bpe.Vocabulary.load(tokenizer_path(BYTE_BPE, tokenizer_dir))
    decoded = bpe.decode_ids(bpe.encode_texts(load(spark, tables_dir, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of ten words of the benchmark, and in which items."""
    found = benchmark_overlap.find_passages(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def phrases_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language of the documents."""
    return collocations.find_collocations(load(spark, tables_dir, "documents"))


def hard_negatives_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector. Every seventh vector takes the next label, as a stand-in for wrong labels."""
    vectors, vec_id = load(spark, tables_dir, "embeddings"), F.col("vec_id")
    label = F.when(vec_id % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vector, anchor = F.col("embedding").alias("vector"), (vec_id % 100 == 0).alias("anchor")
    return hard_negatives.mine(vectors.select(vec_id.alias("id"), label.alias("label"), vector, anchor))
