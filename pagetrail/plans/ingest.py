"""Ingest jobs: beacon logs and flat event lines into the event store.

Each run parses its input once and writes the outcome (accepted events and
refusals) to the run's work folder; rejects are appended to a rejects table
and accepted events are upserted into the store, touching only their days.
Ingesting the same input again changes nothing: the latest event of each
key and the merged attributes come out the same.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetrail.functions.json import expand_payload
from pagetrail.operators.beacons import (ACTION_REFUSED, LINE_REFUSED, beacon_outcomes, events_of,
                                         rejects_of)
from pagetrail.operators.event_lines import FIELDS, parse_event_lines, recover_shifted_lines
from pagetrail.operators.merge import FIXED_COLUMNS, ordered_beacon_events
from pagetrail.operators.wrapped import wrapped_outcomes
from pagetrail.plans.archive import read_or_empty, run_timestamp
from pagetrail.plans.store import upsert_events
from pagetrail.session import path_exists


def ingest_beacon_lines(spark: SparkSession, lines: DataFrame, store_path: str,
                        rejects_path: str, work_dir: str,
                        run_time: _dt.datetime | None = None, strict: bool = False,
                        erased_path: str | None = None) -> None:
    """Flatten beacon lines (``log_file, line_no, received_at, value``),
    append refusals to ``rejects_path`` and upsert the events.

    With ``strict``, any refusal raises :class:`RefusedInput` before the store
    or the rejects table is touched.  Events of visitors listed at
    ``erased_path`` (see :mod:`pagetrail.plans.erasure`) are left out."""
    run_time = run_time or run_timestamp()
    outcome_path = f"{work_dir}/outcomes"
    beacon_outcomes(lines).write.mode("errorifexists").parquet(outcome_path)
    outcomes = spark.read.parquet(outcome_path)
    if strict:
        _require_none(rejects_of(outcomes))
    _add_rejects(spark, rejects_of(outcomes), rejects_path,
                 ["log_file", "line_no", "session_pos", "action_pos"], run_time)
    events = ordered_beacon_events(_without_erased(spark, events_of(outcomes), erased_path)) \
        .withColumn("written_at", F.lit(run_time).cast("timestamp"))
    upsert_events(spark, events, store_path, f"{work_dir}/merged")


def _without_erased(spark: SparkSession, events: DataFrame, erased_path: str | None) -> DataFrame:
    if not erased_path:
        return events
    return events.join(read_or_empty(spark, erased_path, "mid string"), "mid", "left_anti")


def ingest_whole_files(spark: SparkSession, lines: DataFrame, store_path: str, rejects_path: str,
                       failed_path: str, work_dir: str,
                       run_time: _dt.datetime | None = None) -> DataFrame:
    """Load each log file whole or not at all.

    A file fails if a line or an action in it is refused; sessions without an id
    are left out as usual.  Events of the other files are upserted.  Refusals of
    failed files are appended to ``failed_path``, once each, and returned, so
    that the files can be repaired and loaded later; those of loaded files go to
    ``rejects_path``.
    """
    run_time = run_time or run_timestamp()
    beacon_outcomes(lines).write.mode("errorifexists").parquet(f"{work_dir}/outcomes")
    outcomes = spark.read.parquet(f"{work_dir}/outcomes")
    (outcomes.where(F.col("kind").isin(LINE_REFUSED, ACTION_REFUSED)).select("log_file").distinct()
     .write.mode("errorifexists").parquet(f"{work_dir}/failed_files"))
    failed = spark.read.schema("log_file string").parquet(f"{work_dir}/failed_files")
    place = ["log_file", "line_no", "session_pos", "action_pos"]
    refused = rejects_of(outcomes)
    waiting = refused.join(failed, "log_file", "left_semi")
    _add_rejects(spark, waiting, failed_path, place, run_time)
    _add_rejects(spark, refused.join(failed, "log_file", "left_anti"), rejects_path, place, run_time)
    events = ordered_beacon_events(events_of(outcomes).join(failed, "log_file", "left_anti")) \
        .withColumn("written_at", F.lit(run_time).cast("timestamp"))
    upsert_events(spark, events, store_path, f"{work_dir}/merged")
    return waiting


def recover_wrapped_beacons(spark: SparkSession, lines: DataFrame, store_path: str,
                            rejects_path: str, work_dir: str,
                            run_time: _dt.datetime | None = None) -> DataFrame:
    """Upsert the events of beacons that lie inside other objects; returns these events.

    Refusals, with ``no_appid`` and ``no_mid`` for beacons that lack either, are
    appended to ``rejects_path``, once each.  In the store, a line's wrapped
    beacons count as earlier than the one at its top level.
    """
    run_time = run_time or run_timestamp()
    wrapped_outcomes(lines).write.mode("errorifexists").parquet(f"{work_dir}/outcomes")
    outcomes = spark.read.parquet(f"{work_dir}/outcomes")
    place = ["log_file", "line_no", "beacon_pos", "session_pos", "action_pos"]
    _add_rejects(spark, rejects_of(outcomes, "beacon_pos"), rejects_path, place, run_time)
    events = events_of(outcomes, "beacon_pos")
    # Sessions of all wrapped beacons of a line in one sequence, before its plain ones.
    in_line = Window.partitionBy("log_file", "line_no").orderBy("beacon_pos", "session_pos")
    ordered = events.withColumn("session_pos", F.dense_rank().over(in_line) - F.lit(1 << 30))
    upsert_events(spark, ordered_beacon_events(ordered)
                  .withColumn("written_at", F.lit(run_time).cast("timestamp")),
                  store_path, f"{work_dir}/merged")
    return events.select(*place, "appid", "mid", "sid", "timestamp", "page", "other")


class RefusedInput(ValueError):
    """Input of a strict run that holds something the ingest refuses."""


def _require_none(rejects: DataFrame) -> None:
    counts = rejects.groupBy("reason").count().orderBy("reason").collect()
    if counts:
        raise RefusedInput("refused: " + ", ".join(f"{r['count']} {r.reason}" for r in counts))


def _add_rejects(spark: SparkSession, rejects: DataFrame, path: str, key: list[str],
                 run_time: _dt.datetime) -> None:
    """Append the refusals that are not listed yet, so that a rerun adds none."""
    new = rejects.withColumn("rejected_at", F.lit(run_time).cast("timestamp"))
    if path_exists(spark, path):
        listed = spark.read.schema(new.schema).parquet(path).select(
            *[F.col(k).alias(f"_{k}") for k in key])
        same = F.lit(True)
        for k in key:
            same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
        new = new.join(listed, same, "left_anti")
    new.write.mode("append").parquet(path)


def event_line_order() -> F.Column:
    """Table order of event lines: file, then row inside the file.  Shaped
    like the beacon order so both sources merge into one store."""
    return F.struct(F.lit(1).alias("src"), F.lit(None).cast("timestamp").alias("received_at"),
                    F.col("_file").alias("log_file"), F.col("_row").alias("line_no"),
                    F.lit(None).cast("int").alias("session_pos"),
                    F.lit(None).cast("int").alias("action_pos"))


def with_table_order(lines: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row``: the Parquet file and row index of each line."""
    return lines.select("value", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.row_index").alias("_row"))


def ingest_event_lines(spark: SparkSession, lines: DataFrame, store_path: str,
                       rejects_path: str, work_dir: str,
                       run_time: _dt.datetime | None = None, strict: bool = False,
                       erased_path: str | None = None) -> None:
    """Parse flat event lines (with ``_file`` and ``_row`` from
    :func:`with_table_order`), reject malformed ones and upsert the rest.
    ``strict`` and ``erased_path`` are as in :func:`ingest_beacon_lines`."""
    run_time = run_time or run_timestamp()
    parsed_path = f"{work_dir}/parsed"
    parsed = parse_event_lines(lines, keep=("_file", "_row"))
    parsed = parsed.withColumn("attrs", F.when(F.col("ok"), expand_payload("other")))
    parsed = parsed.withColumn("reason", F.when(
        F.col("ok") & F.col("attrs").isNull(), "payload_not_object").otherwise(F.col("reason")))
    parsed.write.mode("errorifexists").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    if strict:
        _require_none(parsed.where(F.col("reason").isNotNull()))
    _add_rejects(spark, parsed.where(F.col("reason").isNotNull())
                 .select("_file", "_row", "raw", "reason"), rejects_path, ["_file", "_row"],
                 run_time)
    accepted = _without_erased(spark, parsed.where(F.col("reason").isNull()), erased_path)
    upsert_events(spark, _ordered_lines(accepted, run_time), store_path, f"{work_dir}/merged")


def _ordered_lines(parsed: DataFrame, run_time: _dt.datetime) -> DataFrame:
    return parsed.select(
        *FIXED_COLUMNS, event_line_order().alias("ord"),
        F.lit(run_time).cast("timestamp").alias("written_at"))


def recover_shifted_event_lines(spark: SparkSession, lines: DataFrame, store_path: str,
                                rejects_path: str, work_dir: str,
                                run_time: _dt.datetime | None = None,
                                erased_path: str | None = None) -> DataFrame:
    """Upsert the events of flat lines whose fields a comma shifted; returns their fields.

    Lines that stay unreadable are appended to ``rejects_path``, once each.
    ``lines`` and ``erased_path`` are as in :func:`ingest_event_lines`.
    """
    run_time = run_time or run_timestamp()
    (recover_shifted_lines(lines, keep=("_file", "_row")).withColumn("attrs", expand_payload("other"))
     .write.mode("errorifexists").parquet(f"{work_dir}/shifted"))
    shifted = spark.read.parquet(f"{work_dir}/shifted")
    _add_rejects(spark, shifted.where("attrs is null").select(
        "_file", "_row", "raw", F.lit("payload_not_object").alias("reason")),
        rejects_path, ["_file", "_row"], run_time)
    found = _without_erased(spark, shifted.where("attrs is not null"), erased_path)
    upsert_events(spark, _ordered_lines(found, run_time), store_path, f"{work_dir}/merged")
    return found.select(*FIELDS)


LEDGER_SCHEMA = "log_file string, ingested_at timestamp"


def ingest_new_log_files(spark: SparkSession, lines: DataFrame, store_path: str,
                         ledger_path: str, rejects_path: str, work_dir: str,
                         already_ingested: tuple[str, ...] = (),
                         run_time: _dt.datetime | None = None,
                         erased_path: str | None = None) -> int:
    """Ingest the lines of log files not yet in the ledger, then record them.

    The set of files is fixed first (written to the run's work folder), its
    lines are upserted, and only then are the files appended to the ledger.
    A run stopped anywhere can simply be run again: files not yet recorded
    are ingested again, and re-applying events already stored changes
    nothing because the store keeps every value's arrival order.  Returns
    the number of files this run recorded.
    """
    run_time = run_time or run_timestamp()
    done = read_or_empty(spark, ledger_path, LEDGER_SCHEMA).select("log_file")
    if already_ingested:
        done = done.unionByName(spark.createDataFrame(
            [(f,) for f in already_ingested], "log_file string"))
    files_path = f"{work_dir}/files"
    (lines.select("log_file").distinct().join(done, "log_file", "left_anti")
     .write.mode("errorifexists").parquet(files_path))
    files = spark.read.parquet(files_path)
    n_files = files.count()
    if n_files == 0:
        return 0
    todo = lines.join(files, "log_file", "left_semi")
    ingest_beacon_lines(spark, todo, store_path, rejects_path, work_dir, run_time,
                        erased_path=erased_path)
    (files.select("log_file", F.lit(run_time).cast("timestamp").alias("ingested_at"))
     .write.mode("append").parquet(ledger_path))
    return n_files
