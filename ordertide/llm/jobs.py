"""Ready-made jobs over a folder with the corpus tables, one per operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm import (
    language, main_text, mixing, packing, quality, repeated_lines, set_join, sharding, token_alignment, toxicity, vectors,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    found = main_text.extract_main_text(_table(spark, folder, "pages"))
    return found.select(
        F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word windows."""
    found = set_join.similar_documents(_table(spark, folder, "documents"), size=3, percent=90)
    return found.withColumnRenamed("id", "doc_id")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes; equal texts share one."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"), shards=40)
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces in training sequences of 1024 tokens."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), length=1024)
    return packed.withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sources mixed at weights 5, 2, 1 to 1.5 times the corpus, each at most twice."""
    return mixing.mix_sources(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.train(documents.where(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), language.language_of(documents, model).alias("p")
    ).select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from three quarters of the labels."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.train(documents, _table(spark, folder, "labels").where(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), toxicity.toxicity_of(documents, model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more; the smallest id of each is kept."""
    found = vectors.similar_vectors(_table(spark, folder, "embeddings"), cosine=0.95)
    return found.withColumnRenamed("id", "vec_id").withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like normal text of some language."""
    documents = _table(spark, folder, "documents")
    return quality.assess(documents, quality.learn_references(documents)).withColumnRenamed("id", "doc_id")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers match in every document."""
    return token_alignment.align_tokens(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without lines that five or more of them share."""
    kept = repeated_lines.drop_repeated_lines(_table(spark, folder, "documents"), min_chars=40, min_documents=5)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return kept.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", digest.alias("kept_sha256"))
