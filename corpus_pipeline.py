"""Turning a folder of documents into token ids for training.

``STAGES`` names the steps in order.  Each takes a session, the documents that
the step before it left, and the folder of the tables, and returns a DataFrame.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetrail.llm import mixing, ngram_join, pieces, runs, secrets, toxicity
from pagetrail.session import written
from pagetrail.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that a model fitted on the folder's ``labels`` finds toxic.

    Every row is judged by its own text, so repeated rows and rows without an id
    are treated alike; null and empty texts are not toxic.
    """
    labels = spark.read.parquet(table_path(base, "labels"))
    return toxicity.drop_toxic(docs, runs.toxicity_model(docs, labels))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of similar texts: the one with the smallest id.

    Rows that share an id are told apart by their texts; null and empty texts,
    and rows without an id, are similar to nothing and stay.
    """
    return ngram_join.drop_similar(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace passwords, keys and tokens inside the texts.

    Every row stays, whatever its id; null texts stay null.
    """
    return secrets.redact_documents(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document, with digests to check them by."""
    return pieces.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("secret scans", redact_secrets),
    ("mixing sources", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = spark.read.parquet(table_path(base, "documents"))
    for _, stage in STAGES:
        docs = written(stage(spark, docs, base), "stage")
    return docs
