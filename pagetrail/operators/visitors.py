"""Daily visitor metrics over page loads of the event store.

A page load is an event whose top-level payload key ``e`` (after key
lower-casing) is exactly ``pageload``.  Every metric groups by app URL and
day *before* resolving applications, so the app join handles one row per
group; distinct counts are exact (``count(DISTINCT)``), and Spark plans
them as a partial aggregation on (group, value) followed by a count, which
keeps a hot visitor from landing on a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetrail.functions.columns import (browser_family, day_label, day_number,
                                         local_day)
from pagetrail.operators.apps import resolve_apps

PAGELOAD = "pageload"
METRIC_PAGEVIEW = "pageview"
METRIC_UNIQUE_VISITOR = "uniquevisitor"
METRIC_SESSION = "session"


def page_loads(events: DataFrame) -> DataFrame:
    """Events with ``e`` exactly ``pageload`` (the filter reaches the scan)."""
    return events.where(F.col("e") == PAGELOAD)


def pageload_events(events: DataFrame) -> DataFrame:
    """Page loads as ``appid, mid, sid, page, day, e, bv`` (UTC day)."""
    from pagetrail.functions.columns import event_day
    return page_loads(events).select("appid", "mid", "sid", "page",
                                     event_day("timestamp").alias("day"), "e", "bv")


def sum_daily_metric(rows: DataFrame, weight: str, name: str, apps: DataFrame) -> DataFrame:
    """Sum any weight per app URL and day (``appid, day, <weight>`` rows),
    resolve the application and name the result: ``name, app_id, day, value``.
    New daily metrics plug into the numeric archive through this."""
    summed = rows.groupBy("appid", "day").agg(F.sum(weight).cast("bigint").alias("value"))
    return resolve_apps(summed, apps).select(F.lit(name).alias("name"), "app_id", "day",
                                             "value")


def _daily(events: DataFrame, apps: DataFrame, *aggs, extra_keys=()) -> DataFrame:
    grouped = (page_loads(events)
               .groupBy("appid", day_number("timestamp").alias("day_num"), *extra_keys)
               .agg(*aggs))
    return resolve_apps(grouped, apps).withColumn("day", day_label("day_num"))


def daily_pageviews(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Page loads per application and UTC day."""
    return (_daily(events, apps, F.count(F.lit(1)).alias("pageviews"))
            .select("app_id", "day", "pageviews"))


def daily_unique_visitors(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Distinct visitors with a page load per application and UTC day."""
    return (_daily(events, apps, F.count_distinct("mid").alias("visitors"))
            .select("app_id", "day", "visitors"))


def daily_sessions(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Distinct session ids with a page load per application and UTC day."""
    return (_daily(events, apps, F.count_distinct("sid").alias("sessions"))
            .select("app_id", "day", "sessions"))


def daily_browser_visitors(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Distinct visitors per application, UTC day and browser family."""
    return (_daily(events, apps, F.count_distinct("mid").alias("visitors"),
                   extra_keys=(browser_family("bv").alias("family"),))
            .select("app_id", "day", "family", "visitors"))


def daily_counts_by_url(events: DataFrame) -> DataFrame:
    """Page loads, distinct visitors and distinct sessions per app URL and
    day number (``appid, day_num, pv, uv, ss``), before app resolution."""
    return (page_loads(events)
            .groupBy("appid", day_number("timestamp").alias("day_num"))
            .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("mid").alias("uv"),
                 F.count_distinct("sid").alias("ss")))


def daily_visitor_metrics(events: DataFrame, apps: DataFrame,
                          counts_by_url: DataFrame | None = None) -> DataFrame:
    """All named daily numbers of the visitor report in long form.

    Columns ``name, app_id, day, value``: ``pageview``, ``uniquevisitor``,
    ``session`` and one row per browser family (distinct visitors).  A caller
    that already holds :func:`daily_counts_by_url` can pass it.
    """
    counts = counts_by_url if counts_by_url is not None else daily_counts_by_url(events)
    base = resolve_apps(counts, apps).withColumn("day", day_label("day_num"))
    counts = base.select("app_id", "day", F.explode(F.array(
        F.struct(F.lit(METRIC_PAGEVIEW).alias("name"), F.col("pv").alias("value")),
        F.struct(F.lit(METRIC_UNIQUE_VISITOR).alias("name"), F.col("uv").alias("value")),
        F.struct(F.lit(METRIC_SESSION).alias("name"), F.col("ss").alias("value")),
    )).alias("m")).select(F.col("m.name").alias("name"), "app_id", "day",
                          F.col("m.value").alias("value"))
    browsers = daily_browser_visitors(events, apps).select(
        F.col("family").alias("name"), "app_id", "day", F.col("visitors").alias("value"))
    return counts.unionByName(browsers)


def distinct_pages(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Every distinct (application, page) with a page load, byte-exact."""
    grouped = (page_loads(events).groupBy("appid", "page")
               .agg(F.min("timestamp").alias("first_ts"),
                    F.count(F.lit(1)).alias("page_loads")))
    return (resolve_apps(grouped, apps)
            .select("app_id", F.col("page").alias("page_url"), "first_ts", "page_loads"))


def classify_browsers(events: DataFrame) -> DataFrame:
    """Each user agent seen on page loads with its family, loads and visitors."""
    return (page_loads(events).groupBy("bv")
            .agg(F.count(F.lit(1)).alias("page_loads"),
                 F.count_distinct("mid").alias("visitors"))
            .select("bv", browser_family("bv").alias("family"), "page_loads", "visitors"))


def daily_pageviews_in_zone(events: DataFrame, apps: DataFrame,
                            tz: str = "Asia/Shanghai") -> DataFrame:
    """Page loads per application and local day in time zone ``tz``."""
    grouped = (page_loads(events)
               .groupBy("appid", local_day("timestamp", tz).alias("day"))
               .agg(F.count(F.lit(1)).alias("pageviews")))
    return resolve_apps(grouped, apps).select("app_id", "day", "pageviews")


def daily_event_counts(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Events and distinct visitors per application, UTC day and event name."""
    grouped = (events.groupBy("appid", day_number("timestamp").alias("day_num"),
                              F.coalesce(F.col("e"), F.lit("(none)")).alias("event"))
               .agg(F.count(F.lit(1)).alias("events"),
                    F.count_distinct("mid").alias("visitors")))
    return (resolve_apps(grouped, apps)
            .select("app_id", day_label("day_num").alias("day"), "event", "events",
                    "visitors"))


# Result SQL (DuckDB dialect) stating what the metrics return, over views
# named after the tables.  Tests run it and compare with the Spark results.
APP_LOOKUP_SQL = ("(SELECT app_url AS appid, max(app_id) AS app_id FROM apps "
                  "WHERE app_url IS NOT NULL GROUP BY app_url)")

DAILY_PAGEVIEWS_SQL = f"""
SELECT l.app_id, strftime(epoch_ms(e.timestamp), '%Y%m%d') AS day, count(*) AS pageviews
FROM page_events e JOIN {APP_LOOKUP_SQL} l USING (appid)
WHERE e.e = 'pageload' GROUP BY 1, 2
"""

DAILY_UNIQUE_VISITORS_SQL = f"""
SELECT l.app_id, strftime(epoch_ms(e.timestamp), '%Y%m%d') AS day,
       count(DISTINCT e.mid) AS visitors
FROM page_events e JOIN {APP_LOOKUP_SQL} l USING (appid)
WHERE e.e = 'pageload' GROUP BY 1, 2
"""

DAILY_SESSIONS_SQL = f"""
SELECT l.app_id, strftime(epoch_ms(e.timestamp), '%Y%m%d') AS day,
       count(DISTINCT e.sid) AS sessions
FROM page_events e JOIN {APP_LOOKUP_SQL} l USING (appid)
WHERE e.e = 'pageload' GROUP BY 1, 2
"""

BROWSER_FAMILY_SQL = """CASE
  WHEN contains(bv, 'MSIE 6') THEN 'IE6' WHEN contains(bv, 'MSIE 7') THEN 'IE7'
  WHEN contains(bv, 'MSIE 8') THEN 'IE8' WHEN contains(bv, 'MSIE 9') THEN 'IE9'
  WHEN contains(bv, 'rv:11') THEN 'IE11' WHEN contains(bv, 'Chrome') THEN 'Chrome'
  ELSE 'browser_unknown' END"""

DAILY_BROWSER_VISITORS_SQL = f"""
SELECT l.app_id, strftime(epoch_ms(e.timestamp), '%Y%m%d') AS day,
       {BROWSER_FAMILY_SQL} AS family, count(DISTINCT e.mid) AS visitors
FROM page_events e JOIN {APP_LOOKUP_SQL} l USING (appid)
WHERE e.e = 'pageload' GROUP BY 1, 2, 3
"""

DISTINCT_PAGES_SQL = f"""
SELECT l.app_id, e.page AS page_url, min(e.timestamp) AS first_ts, count(*) AS page_loads
FROM page_events e JOIN {APP_LOOKUP_SQL} l USING (appid)
WHERE e.e = 'pageload' GROUP BY 1, 2
"""

CLASSIFY_BROWSERS_SQL = f"""
SELECT bv, {BROWSER_FAMILY_SQL} AS family, count(*) AS page_loads,
       count(DISTINCT mid) AS visitors
FROM page_events WHERE e = 'pageload' GROUP BY bv
"""

DAILY_PAGEVIEWS_IN_ZONE_SQL = f"""
SELECT l.app_id,
       strftime(timezone('Asia/Shanghai', to_timestamp(e.timestamp / 1000.0)), '%Y%m%d') AS day,
       count(*) AS pageviews
FROM page_events e JOIN {APP_LOOKUP_SQL} l USING (appid)
WHERE e.e = 'pageload' GROUP BY 1, 2
"""

DAILY_EVENT_COUNTS_SQL = f"""
SELECT l.app_id, strftime(epoch_ms(e.timestamp), '%Y%m%d') AS day,
       coalesce(e.e, '(none)') AS event, count(*) AS events, count(DISTINCT e.mid) AS visitors
FROM page_events e JOIN {APP_LOOKUP_SQL} l USING (appid)
GROUP BY 1, 2, 3
"""
