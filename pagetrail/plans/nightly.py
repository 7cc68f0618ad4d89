"""The whole nightly run: ingest the logs, then archive both reports.

Each step is recorded in the run's folder when it is done.  A run that was
stopped is started again with the same folder: finished steps are skipped, and
the one that was under way is repeated.  That doubles nothing, because the store
knows every event's place in the logs and the archives only take keys that they
lack.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetrail.plans import archive, ingest, reports, store

STEPS_SCHEMA = "step string, attempt string, run_time timestamp"


@dataclass(frozen=True)
class Targets:
    """Paths of the tables that a nightly run adds to."""

    store: str
    rejects: str
    catalog: str
    numeric: str
    blob: str
    erased: str | None = None  #: ids that :mod:`pagetrail.plans.erasure` keeps, which stay out


def _record(spark: SparkSession, path: str, step: str, attempt: str, when: _dt.datetime) -> None:
    spark.createDataFrame([(step, attempt, when)], STEPS_SCHEMA).coalesce(1) \
        .write.mode("append").parquet(path)


def nightly_reports(spark: SparkSession, lines: DataFrame, apps: DataFrame, targets: Targets,
                    run_dir: str, tz: str = "Asia/Shanghai",
                    last_day: str | None = None) -> DataFrame:
    """Ingest ``lines`` and archive the visitor and module reports by days of zone ``tz``.

    Events of days after ``last_day`` are stored, but reported by a later run.
    Returns ``name, app_id, day, value`` of all rows that the run, with the
    attempts before it in the same ``run_dir``, added to the archives.  Each
    report's application URLs without an application are in
    ``<run_dir>/<step>-<attempt>/unknown_apps``.
    """
    log = f"{run_dir}/steps"
    done = {r["step"]: r for r in archive.read_or_empty(spark, log, STEPS_SCHEMA).collect()}
    attempt = uuid4().hex[:12]
    if "start" not in done:
        _record(spark, log, "start", attempt, archive.run_timestamp())
        done = {r["step"]: r for r in spark.read.schema(STEPS_SCHEMA).parquet(log).collect()}
    # All attempts share one time, by which the rows that they archive are known.
    run_time = done["start"]["run_time"].astimezone(_dt.timezone.utc)

    def events() -> DataFrame:
        return store.read_store(spark, targets.store)

    steps: dict[str, Callable[[str], object]] = {
        "ingest": lambda work: ingest.ingest_beacon_lines(
            spark, lines, targets.store, targets.rejects, work, run_time,
            erased_path=targets.erased),
        "visitors": lambda work: reports.visitor_report(
            spark, events(), apps, targets.catalog, targets.numeric, work, run_time,
            last_day=last_day, tz=tz),
        "modules": lambda work: reports.module_report(
            spark, events(), apps, targets.blob, work, run_time, last_day=last_day, tz=tz),
    }
    for step, run in steps.items():
        if step not in done:
            run(f"{run_dir}/{step}-{attempt}")
            _record(spark, log, step, attempt, run_time)

    added = [archive.read_or_empty(spark, path, schema)
             .where(F.col("ts_archived") == F.lit(run_time))
             .select("name", "app_id", F.col("date1").alias("day"), F.col("value").cast("string"))
             for path, schema in ((targets.numeric, archive.NUMERIC_SCHEMA),
                                  (targets.blob, archive.BLOB_SCHEMA))]
    return added[0].unionByName(added[1])
