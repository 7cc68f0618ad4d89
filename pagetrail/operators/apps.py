"""Resolution of event hosts to applications.

Events carry the application's URL (``appid``); reports key on the
application id.  The lookup maps each URL to the largest ``app_id`` that
lists it, so a URL shared by two applications never doubles a count.

The lookup is an aggregate of the dimension table, so it has one row per
distinct URL.  Joins against it are left to Spark's planner: with adaptive
execution on, the lookup's measured size decides whether it is broadcast
(``spark.sql.autoBroadcastJoinThreshold``), and a dimension that outgrows
that bound falls back to a shuffled join instead of exhausting memory.
Reports aggregate events by URL first and resolve afterwards, so the join
sees one row per group instead of one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def app_lookup(apps: DataFrame) -> DataFrame:
    """``appid -> app_id``: for each app URL, the largest app id listing it."""
    return (apps.where(F.col("app_url").isNotNull())
            .groupBy(F.col("app_url").alias("appid"))
            .agg(F.max("app_id").alias("app_id")))


def resolve_apps(df: DataFrame, apps: DataFrame, on_unknown: str = "drop") -> DataFrame:
    """Add ``app_id`` by exact match of ``appid`` to ``apps.app_url``.

    ``on_unknown``: ``'drop'`` leaves unmatched rows out, ``'keep'`` keeps
    them with a null ``app_id`` and ``'error'`` fails the job on the first
    unmatched row.
    """
    lookup = app_lookup(apps)
    if on_unknown == "drop":
        return df.join(lookup, "appid", "inner")
    joined = df.join(lookup, "appid", "left")
    if on_unknown == "keep":
        return joined
    if on_unknown == "error":
        return joined.withColumn("app_id", F.coalesce(
            F.col("app_id"),
            F.raise_error(F.concat(F.lit("unknown application URL: "), F.col("appid")))
            .cast("bigint")))
    raise ValueError(f"on_unknown must be drop, keep or error, not {on_unknown!r}")


def resolve_departments(df: DataFrame, apps: DataFrame) -> DataFrame:
    """Add ``department_id`` of a resolved ``app_id``."""
    return df.join(apps.select("app_id", "department_id"), "app_id", "left")


def unknown_app_hosts(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Hosts no application URL matches, and URLs listed by several apps."""
    lookup = app_lookup(apps)
    unknown = (events.select("appid", "mid", "e", "timestamp")
               .join(lookup, "appid", "left_anti")
               .groupBy("appid")
               .agg(F.count(F.lit(1)).alias("events"),
                    F.count(F.when(F.col("e") == "pageload", 1)).alias("page_loads"),
                    F.count_distinct("mid").alias("visitors"),
                    F.min("timestamp").alias("first_ts"),
                    F.max("timestamp").alias("last_ts"))
               .select("appid", F.lit(0).alias("shared_by"), "events", "page_loads",
                       "visitors", "first_ts", "last_ts"))
    null_long = F.lit(None).cast("bigint")
    shared = (apps.where(F.col("app_url").isNotNull())
              .groupBy(F.col("app_url").alias("appid"))
              .agg(F.count(F.lit(1)).cast("int").alias("shared_by"))
              .where(F.col("shared_by") >= 2)
              .select("appid", "shared_by", null_long.alias("events"),
                      null_long.alias("page_loads"), null_long.alias("visitors"),
                      null_long.alias("first_ts"), null_long.alias("last_ts")))
    return unknown.unionByName(shared)


# Result SQL (DuckDB dialect) over views named after the tables.
UNKNOWN_APP_HOSTS_SQL = """
SELECT appid, 0 AS shared_by, count(*) AS events, count(*) FILTER (WHERE e = 'pageload')
       AS page_loads, count(DISTINCT mid) AS visitors, min(timestamp) AS first_ts,
       max(timestamp) AS last_ts
FROM page_events WHERE appid NOT IN (SELECT app_url FROM apps WHERE app_url IS NOT NULL)
GROUP BY appid
UNION ALL
SELECT app_url, CAST(count(*) AS INTEGER), NULL, NULL, NULL, NULL, NULL FROM apps
WHERE app_url IS NOT NULL GROUP BY app_url HAVING count(*) >= 2
"""
