"""The daily report jobs: visitor report and module report.

Both read the event store, resolve applications, and append to insert-only
archives (see :mod:`pagetrail.plans.archive`).  Event URLs that match no
application are written to a side table instead of failing the run, so a
data team can fix the dimension and rerun: the archives only gain keys.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetrail.functions.columns import MS_PER_DAY, wall_clock_ms
from pagetrail.operators.apps import app_lookup
from pagetrail.operators.modules import module_blob, visitor_hits_by_url
from pagetrail.operators.visitors import (daily_counts_by_url, daily_visitor_metrics,
                                          distinct_pages)
from pagetrail.plans import archive


def restrict_days(events: DataFrame, first_day: str | None, last_day: str | None,
                  tz: str = "UTC") -> DataFrame:
    """Events whose day in zone ``tz`` lies in ``[first_day, last_day]`` (``yyyyMMdd``).

    Their timestamps become the zone's wall clock, so that all daily figures
    count its days.  Bounds on the stored timestamp, and on the store's
    ``date`` partitions where events have that column, reach the Parquet scan.
    """
    zoned = tz.upper() != "UTC"
    bounds = []
    for label, later in ((first_day, False), (last_day, True)):
        if label:
            day = _day_number(label) + (zoned if later else -zoned)  # zones are within a day of UTC
            name = (_dt.date(1970, 1, 1) + _dt.timedelta(days=day)).strftime("%Y%m%d")
            bounds.append(F.col("timestamp") < (day + 1) * MS_PER_DAY if later
                          else F.col("timestamp") >= day * MS_PER_DAY)
            if "date" in events.columns:
                bounds.append(F.col("date") <= name if later else F.col("date") >= name)
    for bound in bounds:
        events = events.where(bound)
    if not zoned:
        return events
    events = events.withColumn("timestamp", wall_clock_ms("timestamp", tz))
    return restrict_days(events.drop("date"), first_day, last_day)


def _day_number(label: str) -> int:
    d = _dt.datetime.strptime(label, "%Y%m%d").date()
    return (d - _dt.date(1970, 1, 1)).days


def visitor_report(spark: SparkSession, events: DataFrame, apps: DataFrame,
                   catalog_path: str, archive_path: str, work_dir: str,
                   run_time: _dt.datetime | None = None,
                   first_day: str | None = None, last_day: str | None = None,
                   tz: str = "UTC") -> DataFrame:
    """Register new pages and archive the daily visitor numbers.

    Returns the rows this run added to the numeric archive.  Unknown event
    URLs go to ``<work_dir>/unknown_apps``.  Days are those of zone ``tz``.
    """
    run_time = run_time or archive.run_timestamp()
    events = restrict_days(events, first_day, last_day, tz)
    pages = distinct_pages(events, apps).select("page_url", "app_id")
    archive.register_pages(spark, pages, catalog_path, f"{work_dir}/new_pages")
    # The per-URL daily counts are small (URLs x days) and feed both the
    # metrics and the unknown-host report, so they are computed once.
    counts = daily_counts_by_url(events).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        added = archive.archive_numeric(spark, daily_visitor_metrics(events, apps, counts),
                                        archive_path, f"{work_dir}/new_metrics", run_time)
        (counts.join(app_lookup(apps), "appid", "left_anti")
         .groupBy("appid").agg(F.sum("pv").alias("events"))
         .write.mode("errorifexists").parquet(f"{work_dir}/unknown_apps"))
    finally:
        counts.unpersist()
    return added


def module_report(spark: SparkSession, events: DataFrame, apps: DataFrame,
                  blob_archive_path: str, work_dir: str,
                  run_time: _dt.datetime | None = None,
                  first_day: str | None = None, last_day: str | None = None,
                   tz: str = "UTC") -> DataFrame:
    """Archive one menu-use document per application and day not archived yet.

    Returns the rows this run added.  Unknown event URLs go to
    ``<work_dir>/unknown_apps``.  Days are those of zone ``tz``.
    """
    run_time = run_time or archive.run_timestamp()
    events = restrict_days(events, first_day, last_day, tz)
    # Menu events per URL, day, menu and visitor feed both the documents and
    # the unknown-host report, so they are aggregated once.
    hits = visitor_hits_by_url(events).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        added = archive.archive_blob(spark, module_blob(events, apps, hits), blob_archive_path,
                                     f"{work_dir}/new_blobs", run_time)
        (hits.join(app_lookup(apps), "appid", "left_anti")
         .groupBy("appid").agg(F.sum("hits").alias("events"))
         .write.mode("errorifexists").parquet(f"{work_dir}/unknown_apps"))
    finally:
        hits.unpersist()
    return added
