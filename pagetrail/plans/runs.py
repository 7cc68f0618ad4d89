"""Table-level runs: each function takes a session and the folder holding
the named tables, and returns the result as a DataFrame.

These are the entry points a scheduler or notebook calls.  Runs that write
(ingest, archives, exports) put their output in a fresh folder below the
cluster's ``spark.checkpoint.dir``; the store or archive they update starts
as a copy of the table in ``base``, so the input folder is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetrail.operators import (apps as app_ops, approx, beacons, event_lines, graph,
                                 merge, models, modules, payloads, sessions, traffic,
                                 visitors)
from pagetrail.plans import archive, erasure, ingest, nightly, refresh, repair, reports, store
from pagetrail.session import new_work_dir
from pagetrail.sources.tables import Tables

# ---------------------------------------------------------------- beacons


def flatten_beacons(spark: SparkSession, base: str) -> DataFrame:
    return beacons.flatten_beacons(Tables(spark, base).beacon_lines())


def reject_bad_beacons(spark: SparkSession, base: str) -> DataFrame:
    return beacons.reject_bad_beacons(Tables(spark, base).beacon_lines())


def ingest_quality_by_file(spark: SparkSession, base: str) -> DataFrame:
    return beacons.ingest_quality_by_file(Tables(spark, base).beacon_lines())


def duplicate_beacons(spark: SparkSession, base: str) -> DataFrame:
    return beacons.duplicate_beacons(Tables(spark, base).beacon_lines())


def merge_events_by_key(spark: SparkSession, base: str) -> DataFrame:
    flat = beacons.events_of(beacons.beacon_outcomes(Tables(spark, base).beacon_lines()))
    return merge.merge_events_by_key(flat)


def row_key_collisions(spark: SparkSession, base: str) -> DataFrame:
    return merge.row_key_collisions(beacons.flatten_beacons(Tables(spark, base).beacon_lines()))


# ------------------------------------------------------------ event lines


def read_event_lines(spark: SparkSession, base: str) -> DataFrame:
    """Parsed event lines; refused lines are also written with a reason."""
    t = Tables(spark, base)
    work = new_work_dir(spark, "read_event_lines")
    parsed = event_lines.parse_event_lines(t.event_lines())
    parsed.write.parquet(f"{work}/parsed")
    out = spark.read.parquet(f"{work}/parsed")
    out.where(~F.col("ok")).select("raw", "reason").write.parquet(f"{work}/refused")
    return out.drop("reason")


def export_event_lines(spark: SparkSession, base: str) -> DataFrame:
    """Render stored events as lines; writes the text files and the rejects."""
    t = Tables(spark, base)
    work = new_work_dir(spark, "export_event_lines")
    rendered = event_lines.render_event_lines(t.page_events())
    rendered.write.parquet(f"{work}/rendered")
    out = spark.read.parquet(f"{work}/rendered")
    out.where(F.col("reason").isNull()).select("line").write.text(f"{work}/lines")
    out.where(F.col("reason").isNotNull()).write.parquet(f"{work}/rejected")
    return out.where(F.col("reason").isNull()).select("row_key", "line")


# -------------------------------------------------------------- payloads


def extract_event_and_menu(spark: SparkSession, base: str) -> DataFrame:
    return payloads.extract_event_and_menu(Tables(spark, base).page_events())


def expand_attributes(spark: SparkSession, base: str) -> DataFrame:
    return payloads.expand_attributes(Tables(spark, base).page_events())


def nested_menu_events(spark: SparkSession, base: str) -> DataFrame:
    return payloads.nested_menu_events(Tables(spark, base).page_events())


def payload_key_inventory(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return payloads.payload_key_inventory(t.page_events(), t.apps())


# ------------------------------------------------------- visitor metrics


def _events_apps(spark: SparkSession, base: str):
    t = Tables(spark, base)
    return t.page_events(), t.apps()


def daily_pageviews(spark: SparkSession, base: str) -> DataFrame:
    return visitors.daily_pageviews(*_events_apps(spark, base))


def daily_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    return visitors.daily_unique_visitors(*_events_apps(spark, base))


def daily_sessions(spark: SparkSession, base: str) -> DataFrame:
    return visitors.daily_sessions(*_events_apps(spark, base))


def daily_browser_visitors(spark: SparkSession, base: str) -> DataFrame:
    return visitors.daily_browser_visitors(*_events_apps(spark, base))


def distinct_pages(spark: SparkSession, base: str) -> DataFrame:
    return visitors.distinct_pages(*_events_apps(spark, base))


def classify_browsers(spark: SparkSession, base: str) -> DataFrame:
    return visitors.classify_browsers(Tables(spark, base).page_events())


def daily_pageviews_in_zone(spark: SparkSession, base: str,
                            tz: str = "Asia/Shanghai") -> DataFrame:
    return visitors.daily_pageviews_in_zone(*_events_apps(spark, base), tz=tz)


def daily_event_counts(spark: SparkSession, base: str) -> DataFrame:
    return visitors.daily_event_counts(*_events_apps(spark, base))


def unknown_app_hosts(spark: SparkSession, base: str) -> DataFrame:
    return app_ops.unknown_app_hosts(*_events_apps(spark, base))


# ----------------------------------------------------------------- modules


def module_visitor_hits(spark: SparkSession, base: str) -> DataFrame:
    return modules.module_visitor_hits(*_events_apps(spark, base))


def module_usage(spark: SparkSession, base: str) -> DataFrame:
    return modules.module_usage(*_events_apps(spark, base))


def module_blob(spark: SparkSession, base: str) -> DataFrame:
    return modules.module_blob(*_events_apps(spark, base))


def module_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    return modules.module_daily_totals(*_events_apps(spark, base))


def top_menus_per_app(spark: SparkSession, base: str) -> DataFrame:
    return modules.top_menus_per_app(*_events_apps(spark, base))


def menu_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    return modules.menu_cooccurrence(*_events_apps(spark, base))


def department_module_usage(spark: SparkSession, base: str) -> DataFrame:
    return modules.department_module_usage(*_events_apps(spark, base))


# ------------------------------------------------------- sinks and jobs


def _copy_of(spark: SparkSession, df: DataFrame, path: str) -> str:
    archive.copy_table(df, path)
    return path


def register_pages(spark: SparkSession, base: str) -> DataFrame:
    """The page catalogue after adding the new pairs of page loads."""
    t = Tables(spark, base)
    work = new_work_dir(spark, "register_pages")
    catalog = _copy_of(spark, t.page_catalog(), f"{work}/page_catalog")
    pages = visitors.distinct_pages(t.page_events(), t.apps()).select("page_url", "app_id")
    archive.register_pages(spark, pages, catalog, f"{work}/new_pages")
    return spark.read.schema(archive.CATALOG_SCHEMA).parquet(catalog)


def archive_daily_metrics(spark: SparkSession, base: str) -> DataFrame:
    """The numeric archive after archiving the visitor metrics."""
    t = Tables(spark, base)
    work = new_work_dir(spark, "archive_daily_metrics")
    target = _copy_of(spark, t.archive_numeric(), f"{work}/archive_numeric")
    archive.archive_numeric(spark, visitors.daily_visitor_metrics(t.page_events(), t.apps()),
                            target, f"{work}/new_metrics")
    return spark.read.schema(archive.NUMERIC_SCHEMA).parquet(target)


def visitor_report(spark: SparkSession, base: str) -> DataFrame:
    """The numeric archive after a visitor report run (catalogue updated too)."""
    t = Tables(spark, base)
    work = new_work_dir(spark, "visitor_report")
    catalog = _copy_of(spark, t.page_catalog(), f"{work}/page_catalog")
    target = _copy_of(spark, t.archive_numeric(), f"{work}/archive_numeric")
    reports.visitor_report(spark, t.page_events(), t.apps(), catalog, target, work)
    return spark.read.schema(archive.NUMERIC_SCHEMA).parquet(target)


def visitor_report_for_days(spark: SparkSession, base: str, first_day: str = "20250602",
                            last_day: str = "20250629") -> DataFrame:
    """Rows a visitor report restricted to finished days adds."""
    t = Tables(spark, base)
    work = new_work_dir(spark, "visitor_report_for_days")
    catalog = _copy_of(spark, t.page_catalog(), f"{work}/page_catalog")
    target = _copy_of(spark, t.archive_numeric(), f"{work}/archive_numeric")
    added = reports.visitor_report(spark, t.page_events(), t.apps(), catalog, target, work,
                                   first_day=first_day, last_day=last_day)
    return added.select("name", "app_id", "date1", "date2", "period", "value")


def module_report(spark: SparkSession, base: str) -> DataFrame:
    """The blob archive after a module report run."""
    t = Tables(spark, base)
    work = new_work_dir(spark, "module_report")
    target = _copy_of(spark, t.archive_blob(), f"{work}/archive_blob")
    reports.module_report(spark, t.page_events(), t.apps(), target, work)
    return spark.read.schema(archive.BLOB_SCHEMA).parquet(target)


def archive_module_blobs(spark: SparkSession, base: str) -> DataFrame:
    """Module documents added to the blob archive by this run."""
    t = Tables(spark, base)
    work = new_work_dir(spark, "archive_module_blobs")
    target = _copy_of(spark, t.archive_blob(), f"{work}/archive_blob")
    added = archive.archive_blob(spark, modules.module_blob(t.page_events(), t.apps()),
                                 target, f"{work}/new_blobs")
    return added.select("name", "app_id", "date1", "date2", "period", "value")


def repair_blob_archive(spark: SparkSession, base: str) -> DataFrame:
    """The blob archive with repeated documents removed (first one kept)."""
    t = Tables(spark, base)
    work = new_work_dir(spark, "repair_blob_archive")
    target = _copy_of(spark, t.archive_blob(), f"{work}/archive_blob")
    return archive.repair_blob_archive(spark, target, f"{work}/repaired")


def _store_from_events(spark: SparkSession, t: Tables, work: str) -> str:
    path = f"{work}/page_events"
    store.init_store(t.page_events(), path)
    return path


def ingest_logs(spark: SparkSession, base: str) -> DataFrame:
    """The event store after ingesting every beacon line."""
    t = Tables(spark, base)
    work = new_work_dir(spark, "ingest_logs")
    path = _store_from_events(spark, t, work)
    ingest.ingest_beacon_lines(spark, t.beacon_lines(), path, f"{work}/rejects", work)
    return store.read_store(spark, path).select(*store.EVENT_COLUMNS)


def ingest_event_lines(spark: SparkSession, base: str) -> DataFrame:
    """The event store after ingesting every flat event line."""
    t = Tables(spark, base)
    work = new_work_dir(spark, "ingest_event_lines")
    path = _store_from_events(spark, t, work)
    ingest.ingest_event_lines(spark, ingest.with_table_order(t.event_lines()), path,
                              f"{work}/rejects", work)
    return store.read_store(spark, path).select(*store.EVENT_COLUMNS)


def ingest_new_log_files(spark: SparkSession, base: str,
                         already_ingested: tuple[str, ...] = ()) -> DataFrame:
    """The event store after a scheduled run over files not yet ingested."""
    t = Tables(spark, base)
    work = new_work_dir(spark, "ingest_new_log_files")
    path = _store_from_events(spark, t, work)
    ingest.ingest_new_log_files(spark, t.beacon_lines(), path, f"{work}/ledger",
                                f"{work}/rejects", f"{work}/run-1", already_ingested)
    return store.read_store(spark, path).select(*store.EVENT_COLUMNS)


def strict_ingest_by_file(spark: SparkSession, base: str) -> DataFrame:
    """The event store after loading every log file whole or not at all."""
    t = Tables(spark, base)
    work = new_work_dir(spark, "strict_ingest_by_file")
    path = _store_from_events(spark, t, work)
    ingest.ingest_whole_files(spark, t.beacon_lines(), path, f"{work}/rejects", f"{work}/failed",
                              work)
    return store.read_store(spark, path).select(*store.EVENT_COLUMNS)


def recover_wrapped_beacons(spark: SparkSession, base: str) -> DataFrame:
    """Events of beacons inside other objects, which are then in the event store too."""
    t = Tables(spark, base)
    work = new_work_dir(spark, "recover_wrapped_beacons")
    path = _store_from_events(spark, t, work)
    return ingest.recover_wrapped_beacons(spark, t.beacon_lines(), path, f"{work}/rejects", work)


def recover_shifted_event_lines(spark: SparkSession, base: str) -> DataFrame:
    """Fields of flat lines shifted by a comma, whose events are then in the event store too."""
    t = Tables(spark, base)
    work = new_work_dir(spark, "recover_shifted_event_lines")
    return ingest.recover_shifted_event_lines(
        spark, ingest.with_table_order(t.event_lines()), _store_from_events(spark, t, work),
        f"{work}/rejects", work)


def refresh_archived_metrics(spark: SparkSession, base: str) -> DataFrame:
    """The numeric archive after bringing outdated days up to date."""
    t = Tables(spark, base)
    work = new_work_dir(spark, "refresh_archived_metrics")
    target = _copy_of(spark, t.archive_numeric(), f"{work}/archive_numeric")
    refresh.refresh_archived_metrics(spark, t.page_events(), t.apps(), target, work)
    return spark.read.schema(archive.NUMERIC_SCHEMA).parquet(target)


def repair_app_hosts(spark: SparkSession, base: str) -> DataFrame:
    """The event store after giving misspelled application URLs their registered form."""
    t = Tables(spark, base)
    work = new_work_dir(spark, "repair_app_hosts")
    path = _store_from_events(spark, t, work)
    repair.repair_app_hosts(spark, path, t.apps(), f"{work}/run")
    return store.read_store(spark, path).select(*store.EVENT_COLUMNS).drop("date")


def nightly_reports_from_logs(spark: SparkSession, base: str, tz: str = "Asia/Shanghai",
                              last_day: str = "20250629") -> DataFrame:
    """Numbers and documents that a whole nightly run adds to the archives."""
    t = Tables(spark, base)
    work = new_work_dir(spark, "nightly_reports")
    targets = nightly.Targets(
        store=_store_from_events(spark, t, work), rejects=f"{work}/rejects",
        catalog=_copy_of(spark, t.page_catalog(), f"{work}/page_catalog"),
        numeric=_copy_of(spark, t.archive_numeric(), f"{work}/archive_numeric"),
        blob=_copy_of(spark, t.archive_blob(), f"{work}/archive_blob"))
    return nightly.nightly_reports(spark, t.beacon_lines(), t.apps(), targets, f"{work}/run", tz,
                                   last_day)


def erase_visitors(spark: SparkSession, base: str, mids: tuple[str, ...] = ()) -> DataFrame:
    """The blob archive after erasing visitors everywhere; by default the busiest one."""
    t = Tables(spark, base)
    work = new_work_dir(spark, "erase_visitors")
    if not mids:
        busiest = erasure.busiest_visitor(t.page_events())
        mids = (busiest,) if busiest else ()
    tables = {name: _copy_of(spark, getattr(t, name)(), f"{work}/{name}")
              for name in ("beacon_lines", "event_lines", "open_tab_events", "archive_blob")}
    erasure.erase_visitors(spark, mids, _store_from_events(spark, t, work), tables,
                           f"{work}/erased", f"{work}/run")
    return spark.read.schema(archive.BLOB_SCHEMA).parquet(tables["archive_blob"])


# ----------------------------------------------------------- archives


def explode_archived_blobs(spark: SparkSession, base: str) -> DataFrame:
    """Archived module documents as rows; unreadable ones are written aside."""
    from pagetrail.operators import archives
    t = Tables(spark, base)
    work = new_work_dir(spark, "explode_archived_blobs")
    rows, bad = archives.explode_archived_blobs(t.archive_blob())
    bad.write.parquet(f"{work}/unreadable")
    return rows


def archive_drift(spark: SparkSession, base: str) -> DataFrame:
    from pagetrail.operators import archives
    t = Tables(spark, base)
    return archives.archive_drift(t.archive_numeric(), t.page_events(), t.apps())


# ------------------------------------------------------------ sessions


def session_summary(spark: SparkSession, base: str) -> DataFrame:
    return sessions.session_summary(*_events_apps(spark, base))


def bounce_rate_daily(spark: SparkSession, base: str) -> DataFrame:
    return sessions.bounce_rate_daily(*_events_apps(spark, base))


def time_on_page(spark: SparkSession, base: str) -> DataFrame:
    return sessions.time_on_page(*_events_apps(spark, base))


def entry_exit_pages(spark: SparkSession, base: str) -> DataFrame:
    return sessions.entry_exit_pages(*_events_apps(spark, base))


def page_transitions(spark: SparkSession, base: str) -> DataFrame:
    return sessions.page_transitions(*_events_apps(spark, base))


def cross_midnight_sessions(spark: SparkSession, base: str) -> DataFrame:
    return sessions.cross_midnight_sessions(*_events_apps(spark, base))


def shared_session_ids(spark: SparkSession, base: str) -> DataFrame:
    return sessions.shared_session_ids(Tables(spark, base).page_events())


def events_per_session_histogram(spark: SparkSession, base: str) -> DataFrame:
    return sessions.events_per_session_histogram(*_events_apps(spark, base))


def inactivity_sessions(spark: SparkSession, base: str, gap_ms: int = 1_800_000) -> DataFrame:
    return sessions.inactivity_sessions(*_events_apps(spark, base), gap_ms=gap_ms)


def peak_active_visitors(spark: SparkSession, base: str, gap_ms: int = 1_800_000) -> DataFrame:
    return sessions.peak_active_visitors(*_events_apps(spark, base), gap_ms=gap_ms)


def session_windows_by_sid(spark: SparkSession, base: str,
                           gap_ms: int = 1_800_000) -> DataFrame:
    """Pauses inside client sessions, over the store and the long-lived tabs."""
    t = Tables(spark, base)
    columns = ["appid", "mid", "sid", "timestamp", "e"]
    events = t.page_events().select(*columns).unionByName(t.open_tab_events().select(*columns))
    return sessions.session_windows_by_sid(events, t.apps(), gap_ms)


def funnel_conversion(spark: SparkSession, base: str, app_id: int | None = None,
                      steps: list[str] | None = None) -> DataFrame:
    """Funnel over the given steps; by default the busiest app's three most
    loaded pages."""
    events, apps = _events_apps(spark, base)
    if app_id is None or not steps:
        default_app, default_steps = sessions.funnel_defaults(events, apps)
        app_id = default_app if app_id is None else app_id
        steps = steps or default_steps
    if app_id is None or not steps:
        return spark.createDataFrame([], "step int, page string, sessions bigint, rate double")
    return sessions.funnel_conversion(events, app_id, steps, apps)


# ------------------------------------------------------------- traffic


def app_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    return traffic.app_daily_summary(*_events_apps(spark, base))


def department_daily_traffic(spark: SparkSession, base: str) -> DataFrame:
    return traffic.department_daily_traffic(*_events_apps(spark, base))


def top_pages_per_app_day(spark: SparkSession, base: str) -> DataFrame:
    return traffic.top_pages_per_app_day(*_events_apps(spark, base))


def page_daily_views(spark: SparkSession, base: str) -> DataFrame:
    return traffic.page_daily_views(*_events_apps(spark, base))


def visitor_daily_activity(spark: SparkSession, base: str) -> DataFrame:
    return traffic.visitor_daily_activity(*_events_apps(spark, base))


def late_rows_per_day(spark: SparkSession, base: str) -> DataFrame:
    return traffic.late_rows_per_day(*_events_apps(spark, base))


def new_pages_discovered(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return traffic.new_pages_discovered(t.page_events(), t.apps(), t.page_catalog())


def stale_catalog_pages(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return traffic.stale_catalog_pages(t.page_events(), t.apps(), t.page_catalog())


def new_vs_returning_visitors(spark: SparkSession, base: str) -> DataFrame:
    return traffic.new_vs_returning_visitors(*_events_apps(spark, base))


def visitor_retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    return traffic.visitor_retention_cohorts(*_events_apps(spark, base))


def rolling_7day_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    return traffic.rolling_7day_unique_visitors(*_events_apps(spark, base))


def hourly_traffic_profile(spark: SparkSession, base: str,
                           tz: str = "Asia/Shanghai") -> DataFrame:
    return traffic.hourly_traffic_profile(*_events_apps(spark, base), tz=tz)


def browser_share_weekly(spark: SparkSession, base: str) -> DataFrame:
    return traffic.browser_share_weekly(Tables(spark, base).page_events())


def visitor_app_overlap(spark: SparkSession, base: str) -> DataFrame:
    return traffic.visitor_app_overlap(*_events_apps(spark, base))


def top_visitors_per_app(spark: SparkSession, base: str) -> DataFrame:
    return traffic.top_visitors_per_app(*_events_apps(spark, base))


def viewport_distribution(spark: SparkSession, base: str) -> DataFrame:
    return traffic.viewport_distribution(*_events_apps(spark, base))


def click_heatmap(spark: SparkSession, base: str) -> DataFrame:
    return traffic.click_heatmap(*_events_apps(spark, base))


def keyboard_activity(spark: SparkSession, base: str) -> DataFrame:
    return traffic.keyboard_activity(*_events_apps(spark, base))


def scroll_depth(spark: SparkSession, base: str) -> DataFrame:
    return traffic.scroll_depth(*_events_apps(spark, base))


# -------------------------------------------------------------- approx


def approx_daily_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_daily_unique_visitors(*_events_apps(spark, base))


def approx_distinct_pages_per_app(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_distinct_pages_per_app(*_events_apps(spark, base))


def approx_dwell_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_dwell_quantiles(*_events_apps(spark, base))


def heavy_hitter_pages(spark: SparkSession, base: str) -> DataFrame:
    return approx.heavy_hitter_pages(*_events_apps(spark, base))


def visitor_range_estimates(spark: SparkSession, base: str,
                            ranges: list[tuple[str, str]] | None = None) -> DataFrame:
    """Visitors in ranges of days, from stored daily summaries; by default weeks and months."""
    path = f"{new_work_dir(spark, 'visitor_range_estimates')}/summaries"
    approx.daily_visitor_summaries(*_events_apps(spark, base)).write.parquet(path)
    return approx.range_visitors(spark.read.parquet(path), ranges or approx.day_ranges(
        "20250602", "20250629", (7, 14, 28)))


# ------------------------------------------------------- graphs, models


def page_rank_per_app(spark: SparkSession, base: str) -> DataFrame:
    """PageRank of each application's pages over its navigation graph."""
    events, apps = _events_apps(spark, base)
    edges = sessions.page_transitions(events, apps).select(
        F.col("app_id").alias("g"), F.col("from_page").alias("src"),
        F.col("to_page").alias("dst"), F.col("moves").alias("w"))
    ranks = graph.page_rank(edges)
    return ranks.select(F.col("g").alias("app_id"), F.col("node").alias("page"), "rank",
                        F.col("in_w").alias("in_moves"))


def visitor_identity_components(spark: SparkSession, base: str) -> DataFrame:
    return models.visitor_identity_components(Tables(spark, base).page_events())


def next_page_model(spark: SparkSession, base: str) -> DataFrame:
    return models.next_page_model(*_events_apps(spark, base))


def pageview_forecast(spark: SparkSession, base: str) -> DataFrame:
    return models.pageview_forecast(*_events_apps(spark, base))


def metric_anomaly_flags(spark: SparkSession, base: str) -> DataFrame:
    return models.metric_anomaly_flags(*_events_apps(spark, base))


def robot_visitor_detection(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return models.robot_visitor_detection(t.page_events(), t.beacon_lines())


def visitor_behaviour_clusters(spark: SparkSession, base: str) -> DataFrame:
    return models.visitor_behaviour_clusters(*_events_apps(spark, base))


def module_report_for_days(spark: SparkSession, base: str, first_day: str = "20250602",
                           last_day: str = "20250629") -> DataFrame:
    """Module documents a report limited to finished days adds to the blob archive."""
    t = Tables(spark, base)
    work = new_work_dir(spark, "module_report_for_days")
    target = _copy_of(spark, t.archive_blob(), f"{work}/archive_blob")
    added = reports.module_report(spark, t.page_events(), t.apps(), target, work,
                                  first_day=first_day, last_day=last_day)
    return added.select("name", "app_id", "date1", "date2", "period", "value")


def ingest_rejects_by_reason(spark: SparkSession, base: str) -> DataFrame:
    return beacons.ingest_rejects_by_reason(Tables(spark, base).beacon_lines())


def blob_archive_drift(spark: SparkSession, base: str) -> DataFrame:
    from pagetrail.operators import archives
    t = Tables(spark, base)
    return archives.blob_archive_drift(t.archive_blob(), t.page_events(), t.apps())
