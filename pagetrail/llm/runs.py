"""Operators applied to whole tables below a folder; each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetrail.llm import (embeddings, licences, mixing, ngram_join, pieces, quality, secrets,
                           sharding, substrings, token_groups, toxicity, warc)
from pagetrail.session import new_work_dir, written
from pagetrail.sources.tables import table_path


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    sized = written(_table(spark, base, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    return mixing.take(sized, mixing.mix_plan(sized, F.col("size"))).select(
        "doc_id", "size", "plan.source_size", "plan.target",
        (F.col("size") * F.col("copies")).alias("taken"), "copies")


def usual_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality figures of each document and whether the rules keep it."""
    return quality.keep_usual(_table(spark, base, "documents"))


def encoded_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Digests of each document's piece ids and of the text decoded from them."""
    return pieces.encode_documents(_table(spark, base, "documents"), with_ids=False)


def found_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    return secrets.scan_documents(_table(spark, base, "documents"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to web archives, read these back and report each page's record."""
    path = new_work_dir(spark, "warc")
    warc.write_archive(_table(spark, base, "pages"), path)
    return warc.read_archive(spark, path).select(
        warc.page_of(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", warc.page_of(F.col("refers_to")).alias("refers_to"))


def _held_out(doc_id: Column) -> Column:
    """A fixed quarter of the labelled documents, which no model is fitted on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model fitted on all labels but the held-out quarter."""
    return toxicity.fit_toxicity(docs, labels.where(~_held_out(F.col("doc_id"))))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of each document, by a model that has not seen the held-out labels."""
    docs = _table(spark, base, "documents")
    model = toxicity_model(docs, _table(spark, base, "labels"))
    return docs.select(
        "doc_id", F.coalesce(_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        toxicity.toxicity_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def near_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Links and components of embeddings with equal labels and a cosine of 0.98 or more."""
    return embeddings.link_near_vectors(_table(spark, base, "embeddings"))


def licensed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents that are a known licence text or carry a known notice."""
    return licences.find_licences(_table(spark, base, "documents"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Classes of documents whose five-word shingles are at least 0.8 similar."""
    return ngram_join.join_similar(_table(spark, base, "documents"))


def unrepeated_documents(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occur earlier."""
    return substrings.remove_repeats(_table(spark, base, "documents"), with_text=False)


def aligned_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How two tokenizers cut each document, and how usual the links between their tokens are."""
    return token_groups.align_tokens(_table(spark, base, "documents"))


def sharded_documents(spark: SparkSession, base: str, shards: int = 40) -> DataFrame:
    """Shard and slot of each document, with its size and a checksum of its text."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, base, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return sharding.interleaved_shards(docs, shards).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row.source")
