"""Erasing visitors on request: from raw logs, the event store and archived documents.

The erased ids are kept in a table of their own.  Ingest jobs that are given this
table leave these visitors out, so that beacons which arrive later, or logs that
are loaded again from a copy, don't bring them back.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetrail.functions.json import decode_json_string, find_key_values
from pagetrail.plans import store
from pagetrail.plans.archive import read_or_empty
from pagetrail.sources.tables import SCHEMAS

ERASED_SCHEMA = "mid string"
REPORT_SCHEMA = "table_name string, action string, rows bigint"


def names_visitor(beacon_line: Column | str, mids: Collection[str]) -> Column:
    """Whether a raw beacon line, also a broken one, has one of the ids as ``mid`` at any depth."""
    def is_given(token: Column) -> Column:
        plain = F.substring(token, 2, F.length(token) - 2)
        return F.when(token.contains("\\"), decode_json_string(token)).otherwise(plain).isin(*mids)

    strings = F.filter(find_key_values(beacon_line, "mid"), lambda t: t.startswith('"'))
    return F.coalesce(F.exists(strings, is_given), F.lit(False))


def without_members(document: Column | str, mids: Collection[str]) -> Column:
    """An archived module document without the given ids in its lists of visitors.

    An id counts where a comma or a quote stands on both sides.  It goes together
    with one comma next to it, if there is one.
    """
    escaped = ["".join(c if c.isalnum() else f"\\{c}" for c in mid) for mid in sorted(mids)]
    one = f"(?:{'|'.join(escaped)})"
    runs = rf'(?<=")(?:{one},)*+{one}(?=")|(?<=")(?:{one},)+|(?:,{one})+(?=[,"])'
    return F.regexp_replace(document, runs, "")


def _erase_from_store(spark: SparkSession, path: str, mids: Collection[str], work_dir: str) -> int:
    """Rewrite the slices of the store that hold the visitors; returns the rows removed."""
    stored = store.read_store(spark, path)
    theirs = stored.where(F.col("mid").isin(*mids))
    slices = theirs.groupBy(*store.PARTITION_COLUMNS).count().collect()
    if not slices:
        return 0
    touched = [(r["date"], r["key_bucket"]) for r in slices]
    rest = stored.where(store.in_slices(touched)).where(
        ~F.coalesce(F.col("mid").isin(*mids), F.lit(False)))
    store.replace_slices(spark, rest, path, touched, f"{work_dir}/rest")
    return sum(r["count"] for r in slices)


def erase_visitors(spark: SparkSession, mids: Collection[str], store_path: str,
                   tables: dict[str, str], erased_path: str, work_dir: str) -> DataFrame:
    """Erase visitors by id and report ``table_name, action, rows``.

    ``tables`` gives the paths of any of ``beacon_lines``, ``event_lines``,
    ``open_tab_events`` (rows of the visitors are removed) and ``archive_blob``
    (their ids are taken out of the documents; hit counts stay, as they name
    nobody).  Tables without a trace of them aren't written, so a second run
    changes nothing.  Ids are compared exactly; empty ones aren't accepted.
    """
    mids = sorted(set(mids))
    if not all(mids):
        raise ValueError("an empty visitor id would match every event without one")
    if not mids:
        return spark.createDataFrame([], REPORT_SCHEMA)
    # First of all, so that no ingest in between brings them back.
    new = spark.createDataFrame([(m,) for m in mids], ERASED_SCHEMA).join(
        read_or_empty(spark, erased_path, ERASED_SCHEMA), "mid", "left_anti")
    new.write.mode("errorifexists").parquet(f"{work_dir}/ids")
    spark.read.schema(ERASED_SCHEMA).parquet(f"{work_dir}/ids").write.mode("append").parquet(erased_path)

    found: dict[str, Callable[[], Column]] = {
        "beacon_lines": lambda: names_visitor("value", mids),
        "event_lines": lambda: F.get(F.split("value", ",", 3), 1).isin(*mids),
        "open_tab_events": lambda: F.col("mid").isin(*mids),
        "archive_blob": lambda: without_members("value", mids) != F.col("value"),
    }
    report = [("page_events", "removed", _erase_from_store(spark, store_path, mids,
                                                           f"{work_dir}/page_events"))]
    for name, path in tables.items():
        table = spark.read.schema(SCHEMAS[name]).parquet(path)
        theirs = F.coalesce(found[name](), F.lit(False))
        rows = table.where(theirs).count()
        edited = name == "archive_blob"
        report.append((name, "changed" if edited else "removed", rows))
        if rows:
            rest = table.withColumn("value", without_members("value", mids)) if edited \
                else table.where(~theirs)
            rest.write.mode("errorifexists").parquet(f"{work_dir}/{name}")
            (spark.read.schema(SCHEMAS[name]).parquet(f"{work_dir}/{name}")
             .write.mode("overwrite").parquet(path))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def busiest_visitor(events: DataFrame) -> str | None:
    """The non-empty visitor id with most events; the smallest of equals."""
    top = (events.where("mid <> ''").groupBy("mid").count()
           .orderBy(F.desc("count"), "mid").first())
    return top["mid"] if top else None
