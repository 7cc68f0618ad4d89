"""Continuous ingest of beacon lines and live views over the event store.

The source is a folder of Parquet files with ``log_file, line_no,
received_at, value`` rows, read with Spark's file stream source; progress
(which files are done) lives in the query's checkpoint folder, so a stopped
job resumes where it left off.

Each micro-batch is handled in ``foreachBatch``:

1. the lines are flattened once and the outcome written for the batch's steps;
2. refusals are written to ``rejects/batch_id=<id>`` (overwritten on replay);
3. events are upserted into the date-partitioned store.  The store keeps the
   arrival order of every column and attribute, so a replayed batch or a
   late line converges to the same rows as a single batch run;
4. every registered view recomputes the days the batch touched from the
   store and overwrites just those partitions.

Views therefore count merged events: a re-sent beacon never counts twice,
and a late event lands in its day however late it arrives.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetrail.functions.columns import MS_PER_HOUR, event_day, utc_minute
from pagetrail.operators.apps import resolve_apps
from pagetrail.operators.beacons import beacon_outcomes, events_of, line_event_stats, rejects_of
from pagetrail.operators.merge import ordered_beacon_events
from pagetrail.operators.sessions import gap_session_starts, join_session_parts
from pagetrail.plans.archive import run_timestamp
from pagetrail.plans.store import read_store, upsert_events
from pagetrail.session import path_exists
from pagetrail.sources.tables import SCHEMAS

LINE_SCHEMA = SCHEMAS["beacon_lines"]


def beacon_stream(spark: SparkSession, inbox: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Beacon lines arriving as Parquet files in ``inbox``.

    Lines are dealt to all tasks before they are parsed: a file that holds few row
    groups would otherwise keep one core busy and leave the others idle.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(inbox).repartition("log_file", "line_no")


@dataclass
class View:
    """A table derived from the store and refreshed day by day.

    ``compute(store_rows, apps)`` returns the view rows for the store rows of some
    UTC days, with the day in ``date``; ``schema`` names the view's other columns.
    Every refreshed day also holds a marker row, so that one whose last result is
    gone is replaced too.  ``finish`` turns the kept rows into the result, for views
    whose rows can go on over midnight.
    """
    path: str
    compute: Callable[[DataFrame, DataFrame], DataFrame]
    schema: str
    finish: Callable[[DataFrame], DataFrame] | None = None

    def refresh(self, spark: SparkSession, store_path: str, new_events: DataFrame,
                apps: DataFrame) -> None:
        touched = new_events.select(event_day("timestamp").alias("date")).distinct()
        # The touched days are a short list, and filtering on it prunes the scan to them.
        days = [r["date"] for r in touched.collect()]
        rows = read_store(spark, store_path).where(F.col("date").isin(days))
        result = self.compute(rows, apps).withColumn("present", F.lit(True)).unionByName(
            touched.withColumn("present", F.lit(False)), allowMissingColumns=True)
        (result.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("date").parquet(self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], self.schema)
        rows = (spark.read.schema(f"{self.schema}, present boolean").parquet(self.path)
                .where("present").drop("present", "date"))
        return self.finish(rows) if self.finish else rows


def process_batch(spark: SparkSession, lines: DataFrame, batch_id: int, store_path: str,
                  work_dir: str, apps: DataFrame | None = None,
                  views: tuple[View, ...] = ()) -> None:
    """Ingest one micro-batch of beacon lines and refresh the views."""
    run_time = run_timestamp()
    attempt = f"{work_dir}/batches/{batch_id}-{uuid.uuid4().hex[:8]}"
    beacon_outcomes(lines).write.mode("errorifexists").parquet(f"{attempt}/outcomes")
    outcomes = spark.read.parquet(f"{attempt}/outcomes")
    (rejects_of(outcomes).withColumn("rejected_at", F.lit(run_time).cast("timestamp"))
     .write.mode("overwrite").parquet(f"{work_dir}/rejects/batch_id={batch_id}"))
    events = ordered_beacon_events(events_of(outcomes)) \
        .withColumn("written_at", F.lit(run_time).cast("timestamp"))
    upsert_events(spark, events, store_path, f"{attempt}/merged")
    for view in views:
        view.refresh(spark, store_path, events, apps)


def run_beacon_stream(spark: SparkSession, inbox: str, store_path: str, work_dir: str,
                      apps: DataFrame | None = None, views: tuple[View, ...] = (),
                      checkpoint: str | None = None,
                      max_files_per_trigger: int | None = None) -> None:
    """Process every file now in ``inbox`` and stop (``availableNow``).

    Rerunning with the same ``checkpoint`` resumes after the last completed
    batch; a batch interrupted mid-way is replayed and converges.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, batch_id, store_path, work_dir, apps, views)

    query = (beacon_stream(spark, inbox, max_files_per_trigger).writeStream
             .foreachBatch(handle)
             .option("checkpointLocation", checkpoint or f"{work_dir}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


# ------------------------------------------------------------------ views

def _is_load() -> F.Column:
    return F.col("e") == "pageload"


def pageviews_per_minute_view(path: str, late_after_ms: int = 600_000) -> View:
    """Page loads per app and UTC minute; late ones arrived more than
    ``late_after_ms`` after the minute ended."""
    def compute(rows: DataFrame, apps: DataFrame) -> DataFrame:
        minute_end_ms = (F.floor(F.col("timestamp") / 60_000) + 1) * 60_000
        received_ms = F.unix_millis(F.col("ord.received_at"))
        late = received_ms > minute_end_ms + late_after_ms
        grouped = (rows.where(_is_load())
                   .groupBy("date", "appid", utc_minute("timestamp").alias("minute"))
                   .agg(F.count(F.lit(1)).alias("pageviews"),
                        F.count(F.when(late, 1)).alias("late_pageviews")))
        return resolve_apps(grouped, apps).select("date", "app_id", "minute", "pageviews",
                                                  "late_pageviews")
    return View(path, compute, "app_id bigint, minute timestamp, pageviews bigint, "
                               "late_pageviews bigint")


def daily_unique_visitors_view(path: str) -> View:
    """Exact distinct visitors, sessions and page loads per app and day."""
    def compute(rows: DataFrame, apps: DataFrame) -> DataFrame:
        grouped = (rows.where(_is_load()).groupBy("date", "appid")
                   .agg(F.count_distinct("mid").alias("visitors"),
                        F.count_distinct("sid").alias("sessions"),
                        F.count(F.lit(1)).alias("pageviews")))
        return resolve_apps(grouped, apps).select(
            "date", "app_id", F.col("date").alias("day"), "visitors", "sessions", "pageviews")
    return View(path, compute, "app_id bigint, day string, visitors bigint, sessions bigint, "
                               "pageviews bigint")


def module_hits_view(path: str) -> View:
    """Menu events and distinct visitors per app, day and menu."""
    def compute(rows: DataFrame, apps: DataFrame) -> DataFrame:
        grouped = (rows.where(F.col("ctpmenu").isNotNull())
                   .groupBy("date", "appid", F.col("ctpmenu").alias("menu"))
                   .agg(F.count(F.lit(1)).alias("hits"),
                        F.count_distinct("mid").alias("visitors")))
        return resolve_apps(grouped, apps).select(
            "date", "app_id", F.col("date").alias("day"), "menu", "hits", "visitors")
    return View(path, compute, "app_id bigint, day string, menu string, hits bigint, "
                               "visitors bigint")


def session_windows_view(path: str, gap_ms: int = 1_800_000) -> View:
    """Inactivity-gap sessions per app and visitor.

    The view keeps each day's sessions, so a batch reads only the days of its
    events.  Those that go on over midnight are joined when the view is read.
    """
    def compute(rows: DataFrame, apps: DataFrame) -> DataFrame:
        key = ["date", "app_id", "mid"]
        resolved = resolve_apps(rows.select("date", "appid", "mid", "timestamp", "e"), apps)
        return (gap_session_starts(resolved, key, gap_ms)
                .groupBy(*key, F.col("session_start").alias("start_ts"))
                .agg(F.max("timestamp").alias("end_ts"),
                     F.count(F.lit(1)).alias("events"),
                     F.count(F.when(_is_load(), 1)).alias("pageviews")))
    return View(path, compute, "app_id bigint, mid string, start_ts bigint, end_ts bigint, "
                               "events bigint, pageviews bigint",
                finish=lambda parts: join_session_parts(parts, gap_ms))


# ------------------------------------------------------- late-line monitor


def late_beacon_monitor(lines: DataFrame, late_ms: int = 3_600_000) -> DataFrame:
    """Per collector and UTC arrival hour: lines, lines with events, lines
    arriving more than ``late_ms`` after their newest event, largest delay.

    Works on a batch or a streaming DataFrame: per-line figures come from
    array functions on the line, and the only state is the per-hour tally.
    """
    stats = line_event_stats(lines).select("log_file", "received_at", "events",
                                           "max_event_ts")
    received_ms = F.unix_millis("received_at")
    delay = F.when(F.col("events") > 0, received_ms - F.col("max_event_ts"))
    hour = F.timestamp_millis(F.floor(received_ms / MS_PER_HOUR) * MS_PER_HOUR)
    return (stats.groupBy(F.substring_index("log_file", "/", 1).alias("collector"),
                          hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("events") > 0, 1)).alias("with_events"),
                 F.count(F.when(delay > late_ms, 1)).alias("late_lines"),
                 F.max(delay).alias("max_delay_ms")))


def run_late_beacon_monitor(spark: SparkSession, inbox: str, result_path: str,
                            checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Stateful streaming tally of late lines; each trigger rewrites the
    (small) result table from the complete aggregate state."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    query = (late_beacon_monitor(beacon_stream(spark, inbox, max_files_per_trigger))
             .writeStream.outputMode("complete")
             .foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


__all__ = ["beacon_stream", "run_beacon_stream", "process_batch", "View",
           "pageviews_per_minute_view", "daily_unique_visitors_view", "module_hits_view",
           "session_windows_view", "late_beacon_monitor", "run_late_beacon_monitor"]
