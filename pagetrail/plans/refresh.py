"""Bringing archived daily numbers up to date after late events.

The archives never change a number by themselves, so events stored after a day
was archived are missing from it.  This job finds the application days that late
events fall on, or whose numbers are not archived yet, recomputes these alone and
leaves every other day as it is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetrail.functions.columns import (BROWSER_FAMILIES, browser_family, day_label, day_number)
from pagetrail.operators.apps import app_lookup, resolve_apps
from pagetrail.operators.visitors import (METRIC_PAGEVIEW, METRIC_SESSION, METRIC_UNIQUE_VISITOR,
                                          PAGELOAD, daily_visitor_metrics)
from pagetrail.plans.archive import (ARCHIVE_KEY, DAILY_PERIOD, NUMERIC_SCHEMA, archive_rows,
                                     run_timestamp)

DAILY_NAMES = [METRIC_PAGEVIEW, METRIC_UNIQUE_VISITOR, METRIC_SESSION]
CHANGES_SCHEMA = NUMERIC_SCHEMA + ", old_value bigint"


def _days_seen(events: DataFrame, apps: DataFrame) -> DataFrame:
    """``appid, app_id, day_num, day, families, written_at``: per day, the browser
    families with page loads and when the last event of any kind was stored."""
    family = F.when(F.col("e") == PAGELOAD, browser_family("bv"))
    return resolve_apps(
        events.groupBy("appid", day_number("timestamp").alias("day_num"))
        .agg(F.collect_set(family).alias("families"), F.max("written_at").alias("written_at")),
        apps).withColumn("day", day_label("day_num"))


def refresh_archived_metrics(spark: SparkSession, events: DataFrame, apps: DataFrame,
                             archive_path: str, work_dir: str,
                             run_time: _dt.datetime | None = None) -> DataFrame:
    """Refresh the visitor report's numbers in the archive; returns the rows written anew.

    An archived number is outdated if an event of its application and UTC day was
    stored after ``ts_archived``.  It takes the value that the report computes
    now, or 0 if there is none.  Numbers that were never archived are added.
    Returned rows have the archive's columns and ``old_value``, which is null for
    added ones.  Only the days concerned are recomputed.  A run that finds nothing
    to do doesn't touch the archive.
    """
    run_time = run_time or run_timestamp()
    _days_seen(events, apps).write.mode("errorifexists").parquet(f"{work_dir}/days")
    days = spark.read.parquet(f"{work_dir}/days")
    archive = spark.read.schema(NUMERIC_SCHEMA).parquet(archive_path)

    written = days.groupBy("app_id", F.col("day").alias("date1")).agg(F.max("written_at").alias("seen"))
    ours = F.col("name").isin(*DAILY_NAMES, *BROWSER_FAMILIES) & (F.col("period") == DAILY_PERIOD)
    outdated = archive.where(ours).join(written, ["app_id", "date1"]).where("seen > ts_archived")
    names = F.when(F.size("families") > 0,
                   F.concat(F.array(*map(F.lit, DAILY_NAMES)), "families")).otherwise(F.array())
    absent = (days.select("app_id", F.col("day").alias("date1"), F.explode(names).alias("name"))
              .withColumn("period", F.lit(DAILY_PERIOD))
              .join(archive.select(*ARCHIVE_KEY), ARCHIVE_KEY, "left_anti"))
    todo = outdated.select("app_id", "date1").unionByName(absent.select("app_id", "date1"))
    (todo.distinct().withColumnRenamed("date1", "day").join(days, ["app_id", "day"])
     .select("appid", "day_num").write.mode("errorifexists").parquet(f"{work_dir}/todo"))
    todo = spark.read.parquet(f"{work_dir}/todo")
    first, last = todo.agg(F.min("day_num"), F.max("day_num")).first()
    if first is None:
        return spark.createDataFrame([], CHANGES_SCHEMA)

    # The span of days reaches the scan; the days themselves are picked by the join.
    ms = 86_400_000
    some = (events.where((F.col("timestamp") >= first * ms) & (F.col("timestamp") < (last + 1) * ms))
            .withColumn("day_num", day_number("timestamp"))
            .join(todo, ["appid", "day_num"], "left_semi").drop("day_num"))
    fresh = archive_rows(daily_visitor_metrics(some, apps), run_time)
    changed = outdated.withColumnRenamed("value", "old_value").drop("seen", "ts_archived").join(
        fresh.select(*ARCHIVE_KEY, "value"), ARCHIVE_KEY, "left").select(
        *ARCHIVE_KEY, "date2", F.lit(run_time).cast("timestamp").alias("ts_archived"),
        F.coalesce("value", F.lit(0)).cast("bigint").alias("value"), "old_value")
    added = fresh.join(archive.select(*ARCHIVE_KEY), ARCHIVE_KEY, "left_anti").withColumn(
        "old_value", F.lit(None).cast("bigint"))
    columns = [f.split()[0] for f in CHANGES_SCHEMA.split(", ")]
    (changed.unionByName(added).select(*columns)
     .write.mode("errorifexists").parquet(f"{work_dir}/changes"))
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(f"{work_dir}/changes")

    kept = archive.join(changes.select(*ARCHIVE_KEY), ARCHIVE_KEY, "left_anti")
    (kept.unionByName(changes.drop("old_value")).write.mode("errorifexists")
     .parquet(f"{work_dir}/refreshed"))
    (spark.read.schema(NUMERIC_SCHEMA).parquet(f"{work_dir}/refreshed")
     .write.mode("overwrite").parquet(archive_path))
    return changes
