"""Relational tables over JDBC (the application dimension and archives kept
in a database).  Spark's JDBC source does connection handling, partitioned
reads and batched writes; predicates given here are pushed to the database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_table(spark: SparkSession, url: str, table: str, where: str | None = None,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read one table, optionally filtered by a SQL predicate run in the database."""
    source = f"(SELECT * FROM {table} WHERE {where}) t" if where else table
    return spark.read.jdbc(url, source, properties=properties or {})


def read_apps_jdbc(spark: SparkSession, url: str, table: str = "app",
                   properties: dict[str, str] | None = None) -> DataFrame:
    """The typed application dimension: ``app_id, app_name, app_url, department_id``."""
    df = read_jdbc_table(spark, url, table, properties=properties)
    return df.select(F.col("app_id").cast("bigint"), F.col("app_name").cast("string"),
                     F.col("app_url").cast("string"), F.col("department_id").cast("int"))


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                properties: dict[str, str] | None = None) -> None:
    """Append rows in batches of ``batch_size``; errors propagate."""
    (df.write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))
