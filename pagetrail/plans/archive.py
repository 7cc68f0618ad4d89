"""Insert-only sinks: the page catalogue and the numeric and blob archives.

Each sink appends only rows whose key is not present yet, as one anti join
against the target's keys; an existing row is never updated, so the first
archived value of a day wins and a rerun adds nothing.  New rows are
written to a staging folder first, which both cuts the lineage and lets the
job return exactly the rows it added.  Errors from the writer propagate.
The scheme assumes one writer per target at a time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetrail.session import path_exists

CATALOG_SCHEMA = "page_url string, app_id bigint"
NUMERIC_SCHEMA = ("name string, app_id bigint, date1 string, date2 string, period int, "
                  "ts_archived timestamp, value bigint")
BLOB_SCHEMA = ("name string, app_id bigint, date1 string, date2 string, period int, "
               "ts_archived timestamp, value string")
ARCHIVE_KEY = ["name", "app_id", "date1", "period"]
DAILY_PERIOD = 1
MODULE_BLOB_NAME = "module"


def run_timestamp() -> _dt.datetime:
    """One archive time for every row a run adds (UTC, millisecond precision)."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return now.replace(microsecond=(now.microsecond // 1000) * 1000)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def copy_table(df: DataFrame, path: str) -> None:
    """Write a table to ``path`` (which must not exist yet)."""
    df.write.mode("errorifexists").parquet(path)


def only_new_rows(candidates: DataFrame, existing: DataFrame, keys: list[str]) -> DataFrame:
    """Candidate rows whose ``keys`` do not occur in ``existing`` (anti join)."""
    return candidates.join(existing.select(*keys), keys, "left_anti")


def append_absent(spark: SparkSession, candidates: DataFrame, target_path: str,
                  keys: list[str], schema: str, staging_path: str) -> DataFrame:
    """Append the candidate rows whose ``keys`` are absent from the target.

    Returns the added rows (read back from staging).
    """
    existing = read_or_empty(spark, target_path, schema)
    columns = [f.split()[0] for f in schema.split(", ")]
    added = only_new_rows(candidates, existing, keys).select(*columns)
    added.write.mode("errorifexists").parquet(staging_path)
    staged = spark.read.schema(schema).parquet(staging_path)
    staged.write.mode("append").parquet(target_path)
    return staged


def register_pages(spark: SparkSession, pairs: DataFrame, catalog_path: str,
                   staging_path: str) -> DataFrame:
    """Add ``(page_url, app_id)`` pairs not yet in the catalogue; returns them."""
    return append_absent(spark, pairs.select("page_url", "app_id").distinct(), catalog_path,
                         ["page_url", "app_id"], CATALOG_SCHEMA, staging_path)


def archive_rows(metrics: DataFrame, run_time: _dt.datetime) -> DataFrame:
    """Shape ``name, app_id, day, value`` rows as daily archive rows."""
    return metrics.select(
        "name", "app_id", F.col("day").alias("date1"), F.col("day").alias("date2"),
        F.lit(DAILY_PERIOD).alias("period"),
        F.lit(run_time).cast("timestamp").alias("ts_archived"), "value")


def archive_numeric(spark: SparkSession, metrics: DataFrame, archive_path: str,
                    staging_path: str, run_time: _dt.datetime | None = None) -> DataFrame:
    """Store named daily numbers whose key is not archived yet; returns them."""
    rows = archive_rows(metrics.withColumn("value", F.col("value").cast("bigint")),
                        run_time or run_timestamp())
    return append_absent(spark, rows, archive_path, ARCHIVE_KEY, NUMERIC_SCHEMA, staging_path)


def archive_blob(spark: SparkSession, blobs: DataFrame, archive_path: str,
                 staging_path: str, run_time: _dt.datetime | None = None,
                 name: str = MODULE_BLOB_NAME) -> DataFrame:
    """Store daily documents (``app_id, day, blob``) whose key is absent from
    the blob archive itself; returns the added rows."""
    rows = archive_rows(blobs.select(F.lit(name).alias("name"), "app_id", "day",
                                     F.col("blob").alias("value")),
                        run_time or run_timestamp())
    return append_absent(spark, rows, archive_path, ARCHIVE_KEY, BLOB_SCHEMA, staging_path)


def first_archived(archive: DataFrame) -> DataFrame:
    """One row per archive key: the earliest ``ts_archived``; ties keep the
    smallest value in binary order."""
    cols = archive.columns
    return (archive.groupBy(*ARCHIVE_KEY)
            .agg(F.min_by(F.struct(*cols), F.struct("ts_archived", "value")).alias("r"))
            .select(*[F.col("r")[c].alias(c) for c in cols]))


def repair_blob_archive(spark: SparkSession, archive_path: str, staging_path: str) -> DataFrame:
    """Replace the blob archive by its first archived row per key."""
    repaired = first_archived(spark.read.schema(BLOB_SCHEMA).parquet(archive_path))
    repaired.write.mode("errorifexists").parquet(staging_path)
    staged = spark.read.schema(BLOB_SCHEMA).parquet(staging_path)
    staged.write.mode("overwrite").parquet(archive_path)
    return spark.read.schema(BLOB_SCHEMA).parquet(archive_path)


# Result SQL (DuckDB dialect) for the sink results that do not depend on
# the run time, over views named after the tables.
_LOOKUP = ("(SELECT app_url AS appid, max(app_id) AS app_id FROM apps "
           "WHERE app_url IS NOT NULL GROUP BY app_url)")

REGISTER_PAGES_SQL = f"""
SELECT page_url, app_id FROM page_catalog
UNION
SELECT e.page, l.app_id FROM page_events e JOIN {_LOOKUP} l USING (appid)
WHERE e.e = 'pageload'
"""

_METRICS_SQL = f"""
WITH p AS (SELECT l.app_id, strftime(epoch_ms(e.timestamp), '%Y%m%d') AS day, e.mid, e.sid,
                  CASE WHEN contains(bv, 'MSIE 6') THEN 'IE6' WHEN contains(bv, 'MSIE 7') THEN 'IE7'
                       WHEN contains(bv, 'MSIE 8') THEN 'IE8' WHEN contains(bv, 'MSIE 9') THEN 'IE9'
                       WHEN contains(bv, 'rv:11') THEN 'IE11'
                       WHEN contains(bv, 'Chrome') THEN 'Chrome'
                       ELSE 'browser_unknown' END AS family
           FROM page_events e JOIN {_LOOKUP} l USING (appid) WHERE e.e = 'pageload'
           {{day_filter}})
SELECT 'pageview' AS name, app_id, day, count(*) AS value FROM p GROUP BY 2, 3
UNION ALL SELECT 'uniquevisitor', app_id, day, count(DISTINCT mid) FROM p GROUP BY 2, 3
UNION ALL SELECT 'session', app_id, day, count(DISTINCT sid) FROM p GROUP BY 2, 3
UNION ALL SELECT family, app_id, day, count(DISTINCT mid) FROM p GROUP BY 1, 2, 3
"""

VISITOR_REPORT_FOR_DAYS_SQL = f"""
SELECT m.name, m.app_id, m.day AS date1, m.day AS date2, 1 AS period, m.value
FROM ({_METRICS_SQL.format(day_filter=
      "AND strftime(epoch_ms(e.timestamp), '%Y%m%d') BETWEEN '20250602' AND '20250629'")}) m
WHERE NOT EXISTS (SELECT 1 FROM archive_numeric a WHERE a.name = m.name
                  AND a.app_id = m.app_id AND a.date1 = m.day AND a.period = 1)
"""

ARCHIVE_DRIFT_SQL = f"""
WITH span AS (SELECT strftime(epoch_ms(min(timestamp)), '%Y%m%d') AS lo,
                     strftime(epoch_ms(max(timestamp)), '%Y%m%d') AS hi FROM page_events),
m AS ({_METRICS_SQL.format(day_filter="")})
SELECT a.name, a.app_id, a.date1, a.value AS archived, coalesce(m.value, 0) AS recomputed,
       coalesce(m.value, 0) - a.value AS diff
FROM archive_numeric a CROSS JOIN span
LEFT JOIN m ON m.name = a.name AND m.app_id = a.app_id AND m.day = a.date1
WHERE a.period = 1 AND a.date1 BETWEEN span.lo AND span.hi
"""

REPAIR_BLOB_ARCHIVE_SQL = """
SELECT name, app_id, date1, arg_min(date2, (ts_archived, value)) AS date2, period,
       min(ts_archived) AS ts_archived, arg_min(value, (ts_archived, value)) AS value
FROM archive_blob GROUP BY name, app_id, date1, period
"""

ARCHIVE_MODULE_BLOBS_SQL = """
WITH u AS (
  SELECT l.app_id, strftime(epoch_ms(e.timestamp), '%Y%m%d') AS day, e.ctpmenu AS menu,
         count(*) AS hits, array_to_string(list_sort(list_distinct(list(e.mid))), ',') AS mids
  FROM page_events e JOIN (SELECT app_url AS appid, max(app_id) AS app_id FROM apps
                           WHERE app_url IS NOT NULL GROUP BY app_url) l USING (appid)
  WHERE e.ctpmenu IS NOT NULL GROUP BY 1, 2, 3),
b AS (SELECT app_id, day, '{' || string_agg(to_json(menu)::VARCHAR || ':[' || hits::VARCHAR
                                            || ',' || to_json(mids)::VARCHAR || ']', ','
                                            ORDER BY menu) || '}' AS blob
      FROM u GROUP BY 1, 2)
SELECT 'module' AS name, app_id, day AS date1, day AS date2, 1 AS period, blob AS value
FROM b WHERE NOT EXISTS (SELECT 1 FROM archive_blob a WHERE a.name = 'module'
                         AND a.app_id = b.app_id AND a.date1 = b.day AND a.period = 1)
"""
