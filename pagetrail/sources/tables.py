"""Typed readers for the tables the jobs consume.

Each table lives as Parquet at ``<base>/<name>.parquet`` (a file or a folder).
Readers apply an explicit schema so types never depend on inference, and
return lazy DataFrames: Catalyst prunes columns and pushes filters into the
scan, so a caller that selects two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "beacon_lines": "log_file string, line_no bigint, received_at timestamp, value string",
    "event_lines": "value string",
    "page_events": ("row_key string, appid string, mid string, sid string, page string, "
                    "timestamp bigint, other string, e string, bv string, ctpmenu string, "
                    "attrs map<string,string>, written_at timestamp"),
    "open_tab_events": ("event_id bigint, appid string, mid string, sid string, page string, "
                        "timestamp bigint, e string"),
    "apps": "app_id bigint, app_name string, app_url string, department_id int",
    "page_catalog": "page_url string, app_id bigint",
    "archive_numeric": ("name string, app_id bigint, date1 string, date2 string, period int, "
                        "ts_archived timestamp, value bigint"),
    "archive_blob": ("name string, app_id bigint, date1 string, date2 string, period int, "
                     "ts_archived timestamp, value string"),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one named table below ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """The named tables below one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str):
        if name in SCHEMAS:
            return lambda: read_table(self.spark, self.base, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.base, name)
