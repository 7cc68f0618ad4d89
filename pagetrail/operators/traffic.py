"""Traffic reports: dashboards, rankings, cohorts, rolling windows and
payload-derived breakdowns.

Rankings use ``row_number() <= k`` over a window; Spark plans that with a
partial per-partition group limit before the shuffle, so only the top rows
of each group travel.  Pair counts (apps sharing visitors) are built from
small per-visitor sets bounded by the application catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagetrail.functions.columns import (MS_PER_DAY, MS_PER_HOUR, browser_family, day_label,
                                         day_number, local_time, week_monday)
from pagetrail.operators.apps import resolve_apps, resolve_departments
from pagetrail.operators.visitors import PAGELOAD, page_loads

def _is_load() -> F.Column:
    return F.col("e") == PAGELOAD


def app_daily_summary(events: DataFrame, apps: DataFrame) -> DataFrame:
    """One dashboard row per application and UTC day."""
    grouped = events.groupBy("appid", day_number("timestamp").alias("day_num")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(_is_load(), 1)).alias("pageviews"),
        F.count_distinct("mid").alias("visitors"),
        F.count_distinct("sid").alias("sessions"),
        F.count(F.when(F.col("ctpmenu").isNotNull(), 1)).alias("module_hits"))
    resolved = resolve_apps(grouped, apps).join(apps.select("app_id", "app_name"), "app_id",
                                                "left")
    return resolved.select(
        "app_id", day_label("day_num").alias("day"), "app_name", "events", "pageviews",
        "visitors", "sessions", "module_hits",
        (F.col("pageviews") / F.col("visitors")).alias("pages_per_visitor"))


def department_daily_traffic(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Page loads and distinct visitors per department and day, plus a
    total row per day (``level`` 'all', department null)."""
    per_visitor = (page_loads(events)
                   .groupBy("appid", day_number("timestamp").alias("day_num"), "mid")
                   .agg(F.count(F.lit(1)).alias("n")))
    with_dept = resolve_departments(resolve_apps(per_visitor, apps), apps) \
        .withColumn("department_id", F.coalesce("department_id", F.lit(-1)))
    grouped = (with_dept.groupingSets([["department_id", "day_num"], ["day_num"]],
                                      "department_id", "day_num")
               .agg(F.sum("n").alias("pageviews"),
                    F.count_distinct("mid").alias("visitors"),
                    F.count_distinct("app_id").alias("apps"),
                    F.grouping("department_id").alias("g")))
    return grouped.select(
        F.when(F.col("g") == 1, "all").otherwise("department").alias("level"),
        F.col("department_id").cast("int").alias("department_id"),
        day_label("day_num").alias("day"), "pageviews", "visitors", "apps")


def top_pages_per_app_day(events: DataFrame, apps: DataFrame, top: int = 10) -> DataFrame:
    """The most loaded pages of each application and UTC day."""
    per_page = (page_loads(events)
                .groupBy("appid", day_number("timestamp").alias("day_num"), "page")
                .agg(F.count(F.lit(1)).alias("pageviews"),
                     F.count_distinct("mid").alias("visitors")))
    resolved = resolve_apps(per_page, apps)
    w = Window.partitionBy("app_id", "day_num").orderBy(F.desc("pageviews"),
                                                        F.desc("visitors"), "page")
    return (resolved.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("app_id", day_label("day_num").alias("day"), "rank", "page",
                    "pageviews", "visitors"))


def page_daily_views(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Page loads, distinct visitors and sessions per application, page and day."""
    grouped = (page_loads(events)
               .groupBy("appid", "page", day_number("timestamp").alias("day_num"))
               .agg(F.count(F.lit(1)).alias("pageviews"),
                    F.count_distinct("mid").alias("visitors"),
                    F.count_distinct("sid").alias("sessions")))
    return (resolve_apps(grouped, apps)
            .select("app_id", "page", day_label("day_num").alias("day"), "pageviews",
                    "visitors", "sessions"))


def visitor_daily_activity(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Per visitor, application and UTC day: events, page loads, sessions and
    the span of activity."""
    grouped = (events.groupBy("mid", "appid", day_number("timestamp").alias("day_num"))
               .agg(F.count(F.lit(1)).alias("events"),
                    F.count(F.when(_is_load(), 1)).alias("pageviews"),
                    F.count_distinct("sid").alias("sessions"),
                    F.min("timestamp").alias("first_ts"),
                    F.max("timestamp").alias("last_ts")))
    return (resolve_apps(grouped, apps)
            .select("mid", "app_id", day_label("day_num").alias("day"), "events",
                    "pageviews", "sessions", "first_ts", "last_ts",
                    (F.col("last_ts") - F.col("first_ts")).alias("active_ms")))


def late_rows_per_day(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Rows written at or after the UTC midnight that ends their event day."""
    day_num = day_number("timestamp")
    written_ms = F.unix_millis("written_at")
    late = written_ms >= (day_num + 1).cast("bigint") * MS_PER_DAY
    grouped = (events.groupBy("appid", day_num.alias("day_num"))
               .agg(F.count(F.lit(1)).alias("events"),
                    F.count(F.when(late, 1)).alias("late_events"),
                    F.count(F.when(late & _is_load(), 1)).alias("late_pageviews"),
                    F.max(F.when(late, written_ms - F.col("timestamp"))).alias("max_delay_ms")))
    return (resolve_apps(grouped, apps)
            .select("app_id", day_label("day_num").alias("day"), "events", "late_events",
                    "late_pageviews", "max_delay_ms"))


def new_pages_discovered(events: DataFrame, apps: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pages with page loads that the catalogue does not list, with the day
    they were first loaded."""
    grouped = (page_loads(events).groupBy("appid", "page")
               .agg(F.min("timestamp").alias("first_ts"),
                    F.count(F.lit(1)).alias("pageviews")))
    resolved = resolve_apps(grouped, apps)
    known = catalog.select(F.col("page_url").alias("page"), "app_id")
    return (resolved.join(known, ["page", "app_id"], "left_anti")
            .select("app_id", "page", day_label(day_number("first_ts")).alias("first_day"),
                    "first_ts", "pageviews"))


def stale_catalog_pages(events: DataFrame, apps: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalogue pages that no page load reached."""
    loaded = resolve_apps(page_loads(events).select("appid", "page").distinct(), apps) \
        .select(F.col("page").alias("page_url"), "app_id")
    return (catalog.join(loaded, ["page_url", "app_id"], "left_anti")
            .join(apps.select("app_id", "app_name"), "app_id", "left")
            .select("page_url", "app_id", "app_name"))


def new_vs_returning_visitors(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Each day's visitors of an application split into first-time and returning."""
    per_day = events.select("appid", "mid", day_number("timestamp").alias("day_num")).distinct()
    first = Window.partitionBy("appid", "mid")
    tagged = per_day.withColumn("first_num", F.min("day_num").over(first))
    grouped = (tagged.groupBy("appid", "day_num")
               .agg(F.count(F.lit(1)).alias("visitors"),
                    F.count(F.when(F.col("day_num") == F.col("first_num"), 1))
                    .alias("new_visitors")))
    return (resolve_apps(grouped, apps)
            .select("app_id", day_label("day_num").alias("day"), "visitors", "new_visitors",
                    (F.col("visitors") - F.col("new_visitors")).alias("returning_visitors")))


def visitor_retention_cohorts(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Weekly retention of visitors by the ISO week of their first event."""
    day_num = day_number("timestamp")
    # Monday-based week number: 1970-01-01 was a Thursday.
    week_num = F.floor((day_num + 3) / 7).cast("int")
    per_week = events.select("appid", "mid", week_num.alias("week_num")).distinct()
    tagged = per_week.withColumn("cohort_num", F.min("week_num").over(
        Window.partitionBy("appid", "mid")))
    active = (tagged.groupBy("appid", "cohort_num",
                             (F.col("week_num") - F.col("cohort_num")).alias("week_offset"))
              .agg(F.count(F.lit(1)).alias("active")))
    sizes = active.where(F.col("week_offset") == 0) \
        .select("appid", "cohort_num", F.col("active").alias("cohort_size"))
    joined = resolve_apps(active.join(sizes, ["appid", "cohort_num"]), apps)
    monday = F.date_format(F.date_from_unix_date(F.col("cohort_num") * 7 - 3), "yyyyMMdd")
    return joined.select("app_id", monday.alias("cohort_week"),
                         F.col("week_offset").cast("int").alias("week_offset"),
                         "cohort_size", "active",
                         (F.col("active") / F.col("cohort_size")).alias("retention"))


def rolling_7day_unique_visitors(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Distinct visitors with a page load over the trailing seven days, for
    every calendar day between an application's first and last load day."""
    visits = (page_loads(events)
              .select("appid", day_number("timestamp").alias("day_num"), "mid").distinct())
    # Each visitor-day counts toward itself and the six following days.
    spread = visits.select("appid", "mid", "day_num",
                           F.explode(F.sequence(F.col("day_num"), F.col("day_num") + 6))
                           .alias("target"))
    windowed = (spread.groupBy("appid", "target")
                .agg(F.count_distinct("mid").alias("visitors_7d"),
                     F.count_distinct(F.when(F.col("day_num") == F.col("target"),
                                             F.col("mid"))).alias("visitors_1d")))
    span = visits.groupBy("appid").agg(F.min("day_num").alias("lo"),
                                       F.max("day_num").alias("hi"))
    calendar = span.select("appid", F.explode(F.sequence("lo", "hi")).alias("target"))
    joined = calendar.join(windowed, ["appid", "target"], "left")
    return (resolve_apps(joined, apps)
            .select("app_id", day_label("target").alias("day"),
                    F.coalesce("visitors_1d", F.lit(0)).cast("bigint").alias("visitors_1d"),
                    F.coalesce("visitors_7d", F.lit(0)).cast("bigint").alias("visitors_7d")))


def hourly_traffic_profile(events: DataFrame, apps: DataFrame,
                           tz: str = "Asia/Shanghai") -> DataFrame:
    """Page loads and visitors per ISO weekday and local hour in zone ``tz``."""
    local = local_time("timestamp", tz)
    weekday = ((F.dayofweek(local) + 5) % 7 + 1).cast("int")
    grouped = (page_loads(events)
               .groupBy("appid", weekday.alias("weekday"), F.hour(local).alias("hour"))
               .agg(F.count(F.lit(1)).alias("pageviews"),
                    F.count_distinct("mid").alias("visitors")))
    return resolve_apps(grouped, apps).select("app_id", "weekday", "hour", "pageviews",
                                              "visitors")


def browser_share_weekly(events: DataFrame) -> DataFrame:
    """Weekly distinct visitors per browser family and their share of the
    week's visitors, over all page loads."""
    loads = page_loads(events).select(week_monday(day_number("timestamp")).alias("week"),
                                      browser_family("bv").alias("family"), "mid")
    per_family = loads.groupBy("week", "family").agg(F.count_distinct("mid").alias("visitors"))
    per_week = loads.groupBy("week").agg(F.count_distinct("mid").alias("week_visitors"))
    return (per_family.join(per_week, "week")
            .select("week", "family", "visitors",
                    (F.col("visitors") / F.col("week_visitors")).alias("share")))


def visitor_app_overlap(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Visitors shared by each pair of applications, with Jaccard similarity."""
    per_app = resolve_apps(events.select("appid", "mid").distinct(), apps) \
        .select("app_id", "mid")
    app_sizes = per_app.groupBy("app_id").agg(F.count(F.lit(1)).alias("n"))
    sets = per_app.groupBy("mid").agg(F.array_sort(F.collect_set("app_id")).alias("a"))
    shared = (sets.select("a", F.posexplode("a").alias("i", "app_a"))
              .select("app_a", F.explode(F.slice("a", F.col("i") + 2, F.size("a"))).alias("app_b"))
              .groupBy("app_a", "app_b").agg(F.count(F.lit(1)).alias("shared")))
    sa = app_sizes.select(F.col("app_id").alias("app_a"), F.col("n").alias("na"))
    sb = app_sizes.select(F.col("app_id").alias("app_b"), F.col("n").alias("nb"))
    return (shared.join(sa, "app_a").join(sb, "app_b")
            .select("app_a", "app_b", "shared",
                    (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared")))
                    .alias("jaccard")))


def top_visitors_per_app(events: DataFrame, apps: DataFrame, top: int = 20) -> DataFrame:
    """The busiest visitors of each application by events."""
    per_visitor = (events.groupBy("appid", "mid")
                   .agg(F.count(F.lit(1)).alias("events"),
                        F.count(F.when(_is_load(), 1)).alias("pageviews"),
                        F.count_distinct(day_number("timestamp")).alias("active_days")))
    resolved = resolve_apps(per_visitor, apps)
    totals = resolved.groupBy("app_id").agg(F.sum("events").alias("app_events"))
    w = Window.partitionBy("app_id").orderBy(F.desc("events"), "mid")
    ranked = resolved.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return (ranked.join(totals, "app_id")
            .select("app_id", "rank", "mid", "events", "pageviews", "active_days",
                    (F.col("events") / F.col("app_events")).alias("share")))


_INT = r"(-?(?:0|[1-9][0-9]*))"


def viewport_distribution(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Page loads per application and 100-pixel window-size bucket."""
    vp = F.try_element_at("attrs", F.lit("viewport"))
    pattern = r"^\s*\[\s*" + _INT + r"\s*,\s*" + _INT + r"\s*\]\s*$"
    w = F.regexp_extract(vp, pattern, 1).try_cast("bigint")
    h = F.regexp_extract(vp, pattern, 2).try_cast("bigint")
    sized = (page_loads(events)
             .select("appid", "mid", w.alias("w"), h.alias("h"))
             .where(F.col("w").isNotNull() & F.col("h").isNotNull()))
    grouped = (sized.groupBy("appid",
                             (F.floor(F.col("w") / 100) * 100).cast("int").alias("width_bucket"),
                             (F.floor(F.col("h") / 100) * 100).cast("int").alias("height_bucket"))
               .agg(F.count(F.lit(1)).alias("page_loads"),
                    F.count_distinct("mid").alias("visitors")))
    return resolve_apps(grouped, apps).select("app_id", "width_bucket", "height_bucket",
                                              "page_loads", "visitors")


def click_heatmap(events: DataFrame, apps: DataFrame, cells: int = 20) -> DataFrame:
    """Clicks and visitors per application, page and cell of the browser window.

    The window is cut into ``cells`` columns and as many rows; clicks beyond it keep
    their higher cell numbers.  Its size is that of the session's latest page load up
    to the click, on any page, that sent a usable one.  Clicks without a position (two
    whole numbers of at most 17 digits) or without a window are left out.

    A session's timeline is cut into hours, so that one that never ends is still
    spread over many tasks.
    """
    def attr(name: str) -> F.Column:
        return F.try_element_at("attrs", F.lit(name))

    def number(text: F.Column) -> F.Column:
        return F.when(text.rlike(r"^0*[0-9]{1,17}\z"), text).cast("bigint")

    size = r"^\s*\[\s*([1-9][0-9]{0,16})\s*,\s*([1-9][0-9]{0,16})\s*\]\s*\z"
    w, h = [number(F.regexp_extract(attr("viewport"), size, i)) for i in (1, 2)]
    is_load = F.col("e") == PAGELOAD
    window = F.when(is_load & w.isNotNull(), F.struct("timestamp", "row_key", w.alias("w"), h.alias("h")))
    session = ["appid", "mid", "sid"]
    rows = (events.where(is_load | (F.col("e") == "click"))
            .select(*session, "page", "timestamp", F.floor(F.col("timestamp") / MS_PER_HOUR).alias("hour"),
                    window.alias("window"), F.when(~is_load, number(attr("x"))).alias("x"),
                    F.when(~is_load, number(attr("y"))).alias("y"))
            .where("window is not null or (x is not null and y is not null)"))
    earlier = Window.partitionBy(*session).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (rows.groupBy(*session, "hour").agg(F.max("window").alias("last"))
             .select(*session, "hour", F.max("last").over(earlier).alias("before")))
    # By time alone, so that a load in the click's own millisecond counts.
    so_far = F.max("window").over(Window.partitionBy(*session, "hour").orderBy("timestamp"))
    clicks = (rows.withColumn("so_far", so_far).where("x is not null")
              .join(hours, [*session, "hour"])
              .withColumn("seen", F.coalesce("so_far", "before")).where("seen is not null"))

    def cell(at: str, length: str) -> F.Column:
        return F.expr(f"{cells} * {at} div seen.{length}")

    grouped = (clicks.groupBy("appid", "page", cell("x", "w").alias("cell_x"), cell("y", "h").alias("cell_y"))
               .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("mid").alias("visitors")))
    return resolve_apps(grouped, apps).select("app_id", "page", "cell_x", "cell_y", "clicks", "visitors")


def keyboard_activity(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Key presses per application and page with modifier and target use."""
    def attr(k: str) -> F.Column:
        return F.try_element_at("attrs", F.lit(k))

    grouped = (events.where(F.col("e") == "keyup")
               .groupBy("appid", "page")
               .agg(F.count(F.lit(1)).alias("keyups"),
                    F.count(F.when(attr("ctrlkey") == "true", 1)).alias("ctrl"),
                    F.count(F.when(attr("altkey") == "true", 1)).alias("alt"),
                    F.count(F.when(attr("shiftkey") == "true", 1)).alias("shift"),
                    F.count(F.when(F.lower(attr("srcelement")) == "input", 1))
                    .alias("input_target"),
                    F.count_distinct("mid").alias("visitors")))
    return resolve_apps(grouped, apps).select("app_id", "page", "keyups", "ctrl", "alt",
                                              "shift", "input_target", "visitors")


def scroll_depth(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Deepest vertical scroll position per page view, summarised per page."""
    sc = F.from_json(F.try_element_at("attrs", F.lit("sc")), "y variant")
    y_type = F.schema_of_variant(sc["y"])
    y = F.when(y_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
               F.variant_get(sc["y"], "$", "bigint"))
    scrolls = (events.where(F.try_element_at("attrs", F.lit("sc")).isNotNull())
               .select("appid", "mid", "sid", "page", y.alias("y"))
               .where(F.col("y").isNotNull()))
    per_view = scrolls.groupBy("appid", "mid", "sid", "page").agg(F.max("y").alias("max_y"))
    grouped = (per_view.groupBy("appid", "page")
               .agg(F.count(F.lit(1)).alias("views"),
                    F.avg("max_y").alias("avg_max_y"),
                    F.max("max_y").alias("deepest")))
    return resolve_apps(grouped, apps).select("app_id", "page", "views", "avg_max_y",
                                              "deepest")


# Result SQL (DuckDB dialect) over views named after the tables.
_LOOKUP = ("(SELECT app_url AS appid, max(app_id) AS app_id FROM apps "
           "WHERE app_url IS NOT NULL GROUP BY app_url)")
_DAY = "strftime(epoch_ms(e.timestamp), '%Y%m%d')"
_LOADS = f"page_events e JOIN {_LOOKUP} l USING (appid) WHERE e.e = 'pageload'"

APP_DAILY_SUMMARY_SQL = f"""
SELECT l.app_id, {_DAY} AS day, any_value(a.app_name) AS app_name, count(*) AS events,
       count(*) FILTER (WHERE e.e = 'pageload') AS pageviews, count(DISTINCT e.mid) AS visitors,
       count(DISTINCT e.sid) AS sessions, count(e.ctpmenu) AS module_hits,
       count(*) FILTER (WHERE e.e = 'pageload') / count(DISTINCT e.mid) AS pages_per_visitor
FROM page_events e JOIN {_LOOKUP} l USING (appid) LEFT JOIN apps a ON a.app_id = l.app_id
GROUP BY 1, 2
"""

DEPARTMENT_DAILY_TRAFFIC_SQL = f"""
WITH d AS (SELECT coalesce(a.department_id, -1) AS department_id, {_DAY} AS day, e.mid,
                  l.app_id
           FROM page_events e JOIN {_LOOKUP} l USING (appid)
           LEFT JOIN apps a ON a.app_id = l.app_id WHERE e.e = 'pageload')
SELECT 'department' AS level, CAST(department_id AS INTEGER) AS department_id, day,
       count(*) AS pageviews, count(DISTINCT mid) AS visitors, count(DISTINCT app_id) AS apps
FROM d GROUP BY 2, 3
UNION ALL
SELECT 'all', CAST(NULL AS INTEGER), day, count(*), count(DISTINCT mid), count(DISTINCT app_id)
FROM d GROUP BY 3
"""

TOP_PAGES_PER_APP_DAY_SQL = f"""
SELECT app_id, day, rank, page, pageviews, visitors FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY app_id, day
              ORDER BY pageviews DESC, visitors DESC, page) AS INTEGER) AS rank
  FROM (SELECT l.app_id, {_DAY} AS day, e.page, count(*) AS pageviews,
               count(DISTINCT e.mid) AS visitors FROM {_LOADS} GROUP BY 1, 2, 3))
WHERE rank <= 10
"""

PAGE_DAILY_VIEWS_SQL = f"""
SELECT l.app_id, e.page, {_DAY} AS day, count(*) AS pageviews,
       count(DISTINCT e.mid) AS visitors, count(DISTINCT e.sid) AS sessions
FROM {_LOADS} GROUP BY 1, 2, 3
"""

VISITOR_DAILY_ACTIVITY_SQL = f"""
SELECT e.mid, l.app_id, {_DAY} AS day, count(*) AS events,
       count(*) FILTER (WHERE e.e = 'pageload') AS pageviews, count(DISTINCT e.sid) AS sessions,
       min(e.timestamp) AS first_ts, max(e.timestamp) AS last_ts,
       max(e.timestamp) - min(e.timestamp) AS active_ms
FROM page_events e JOIN {_LOOKUP} l USING (appid) GROUP BY 1, 2, 3
"""

LATE_ROWS_PER_DAY_SQL = f"""
WITH r AS (SELECT l.app_id, e.timestamp, e.e, epoch_ms(e.written_at) AS w,
                  (e.timestamp // 86400000 + 1) * 86400000 AS day_end, {_DAY} AS day
           FROM page_events e JOIN {_LOOKUP} l USING (appid))
SELECT app_id, day, count(*) AS events, count(*) FILTER (WHERE w >= day_end) AS late_events,
       count(*) FILTER (WHERE w >= day_end AND e = 'pageload') AS late_pageviews,
       max(w - timestamp) FILTER (WHERE w >= day_end) AS max_delay_ms
FROM r GROUP BY 1, 2
"""

NEW_PAGES_DISCOVERED_SQL = f"""
SELECT l.app_id, e.page, strftime(epoch_ms(min(e.timestamp)), '%Y%m%d') AS first_day,
       min(e.timestamp) AS first_ts, count(*) AS pageviews
FROM {_LOADS} AND NOT EXISTS (SELECT 1 FROM page_catalog c
                               WHERE c.page_url = e.page AND c.app_id = l.app_id)
GROUP BY 1, 2
"""

STALE_CATALOG_PAGES_SQL = f"""
SELECT c.page_url, c.app_id, a.app_name FROM page_catalog c
LEFT JOIN apps a ON a.app_id = c.app_id
WHERE NOT EXISTS (SELECT 1 FROM {_LOADS} AND e.page = c.page_url AND l.app_id = c.app_id)
"""

NEW_VS_RETURNING_VISITORS_SQL = f"""
WITH v AS (SELECT DISTINCT l.app_id, e.mid, {_DAY} AS day
           FROM page_events e JOIN {_LOOKUP} l USING (appid)),
f AS (SELECT *, min(day) OVER (PARTITION BY app_id, mid) AS first_day FROM v)
SELECT app_id, day, count(*) AS visitors, count(*) FILTER (WHERE day = first_day) AS new_visitors,
       count(*) - count(*) FILTER (WHERE day = first_day) AS returning_visitors
FROM f GROUP BY 1, 2
"""

VISITOR_RETENTION_COHORTS_SQL = f"""
WITH v AS (SELECT DISTINCT l.app_id, e.mid,
                  date_trunc('week', CAST(epoch_ms(e.timestamp) AS DATE)) AS wk
           FROM page_events e JOIN {_LOOKUP} l USING (appid)),
c AS (SELECT *, min(wk) OVER (PARTITION BY app_id, mid) AS cohort FROM v),
a AS (SELECT app_id, cohort, CAST(datediff('day', cohort, wk) / 7 AS INTEGER) AS week_offset,
             count(*) AS active FROM c GROUP BY 1, 2, 3)
SELECT a.app_id, strftime(a.cohort, '%Y%m%d') AS cohort_week, a.week_offset,
       s.active AS cohort_size, a.active, a.active / s.active AS retention
FROM a JOIN a s ON s.app_id = a.app_id AND s.cohort = a.cohort AND s.week_offset = 0
"""

ROLLING_7DAY_UNIQUE_VISITORS_SQL = f"""
WITH v AS (SELECT DISTINCT l.app_id, e.mid, e.timestamp // 86400000 AS d FROM {_LOADS}),
span AS (SELECT app_id, min(d) AS lo, max(d) AS hi FROM v GROUP BY 1),
cal AS (SELECT app_id, unnest(range(lo, hi + 1)) AS d FROM span)
SELECT c.app_id, strftime(DATE '1970-01-01' + CAST(c.d AS INTEGER), '%Y%m%d') AS day,
       (SELECT count(DISTINCT mid) FROM v WHERE v.app_id = c.app_id AND v.d = c.d) AS visitors_1d,
       (SELECT count(DISTINCT mid) FROM v WHERE v.app_id = c.app_id
                                          AND v.d BETWEEN c.d - 6 AND c.d) AS visitors_7d
FROM cal c
"""

HOURLY_TRAFFIC_PROFILE_SQL = f"""
WITH t AS (SELECT l.app_id, e.mid,
                  timezone('Asia/Shanghai', to_timestamp(e.timestamp / 1000.0)) AS lt
           FROM {_LOADS})
SELECT app_id, CAST(isodow(lt) AS INTEGER) AS weekday, CAST(hour(lt) AS INTEGER) AS hour,
       count(*) AS pageviews, count(DISTINCT mid) AS visitors
FROM t GROUP BY 1, 2, 3
"""

BROWSER_SHARE_WEEKLY_SQL = """
WITH t AS (SELECT strftime(date_trunc('week', CAST(epoch_ms(timestamp) AS DATE)), '%Y%m%d')
                  AS week,
                  CASE WHEN contains(bv, 'MSIE 6') THEN 'IE6' WHEN contains(bv, 'MSIE 7') THEN 'IE7'
                       WHEN contains(bv, 'MSIE 8') THEN 'IE8' WHEN contains(bv, 'MSIE 9') THEN 'IE9'
                       WHEN contains(bv, 'rv:11') THEN 'IE11'
                       WHEN contains(bv, 'Chrome') THEN 'Chrome'
                       ELSE 'browser_unknown' END AS family, mid
           FROM page_events WHERE e = 'pageload'),
w AS (SELECT week, count(DISTINCT mid) AS n FROM t GROUP BY 1)
SELECT t.week, t.family, count(DISTINCT t.mid) AS visitors,
       count(DISTINCT t.mid) / any_value(w.n) AS share
FROM t JOIN w USING (week) GROUP BY 1, 2
"""

VISITOR_APP_OVERLAP_SQL = f"""
WITH v AS (SELECT DISTINCT l.app_id, e.mid FROM page_events e JOIN {_LOOKUP} l USING (appid)),
n AS (SELECT app_id, count(*) AS n FROM v GROUP BY 1)
SELECT a.app_id AS app_a, b.app_id AS app_b, count(*) AS shared,
       count(*) / (any_value(na.n) + any_value(nb.n) - count(*)) AS jaccard
FROM v a JOIN v b ON a.mid = b.mid AND a.app_id < b.app_id
JOIN n na ON na.app_id = a.app_id JOIN n nb ON nb.app_id = b.app_id
GROUP BY 1, 2
"""

TOP_VISITORS_PER_APP_SQL = f"""
SELECT app_id, rank, mid, events, pageviews, active_days, share FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY app_id ORDER BY events DESC, mid) AS INTEGER)
            AS rank, events / sum(events) OVER (PARTITION BY app_id) AS share
  FROM (SELECT l.app_id, e.mid, count(*) AS events,
               count(*) FILTER (WHERE e.e = 'pageload') AS pageviews,
               count(DISTINCT e.timestamp // 86400000) AS active_days
        FROM page_events e JOIN {_LOOKUP} l USING (appid) GROUP BY 1, 2))
WHERE rank <= 20
"""

VIEWPORT_DISTRIBUTION_SQL = f"""
WITH v AS (SELECT l.app_id, e.mid,
                  regexp_extract(e.attrs['viewport'],
                    '^\\s*\\[\\s*(-?(?:0|[1-9][0-9]*))\\s*,\\s*(-?(?:0|[1-9][0-9]*))\\s*\\]\\s*$',
                    ['w', 'h']) AS x
           FROM {_LOADS})
SELECT app_id, CAST(floor(CAST(x.w AS BIGINT) / 100) * 100 AS INTEGER) AS width_bucket,
       CAST(floor(CAST(x.h AS BIGINT) / 100) * 100 AS INTEGER) AS height_bucket,
       count(*) AS page_loads, count(DISTINCT mid) AS visitors
FROM v WHERE x.w <> '' AND x.h <> '' GROUP BY 1, 2, 3
"""

CLICK_HEATMAP_SQL = f"""
WITH r AS (SELECT l.app_id, e.mid, e.sid, e.page, e.timestamp, e.row_key, e.e,
                  e.attrs['x'] AS x, e.attrs['y'] AS y,
                  regexp_extract(e.attrs['viewport'],
                    '^\\s*\\[\\s*([1-9][0-9]*)\\s*,\\s*([1-9][0-9]*)\\s*\\]\\s*$', ['w', 'h']) AS v
           FROM page_events e JOIN {_LOOKUP} l USING (appid)),
c AS (SELECT *, row_number() OVER () AS i FROM r WHERE e = 'click' AND regexp_full_match(x, '[0-9]+')
      AND regexp_full_match(y, '[0-9]+')),
w AS (SELECT c.i, any_value(c.app_id) AS app_id, any_value(c.page) AS page, any_value(c.mid) AS mid,
             any_value(c.x)::BIGINT AS x, any_value(c.y)::BIGINT AS y,
             arg_max(p.v, (p.timestamp, p.row_key)) AS v
      FROM c JOIN r p ON p.app_id = c.app_id AND p.mid = c.mid AND p.sid = c.sid
                     AND p.timestamp <= c.timestamp AND p.e = 'pageload' AND p.v.w <> ''
      GROUP BY c.i)
SELECT app_id, page, 20 * x // v.w::BIGINT AS cell_x, 20 * y // v.h::BIGINT AS cell_y,
       count(*) AS clicks, count(DISTINCT mid) AS visitors FROM w GROUP BY 1, 2, 3, 4
"""

KEYBOARD_ACTIVITY_SQL = f"""
SELECT l.app_id, e.page, count(*) AS keyups,
       count(*) FILTER (WHERE e.attrs['ctrlkey'] = 'true') AS ctrl,
       count(*) FILTER (WHERE e.attrs['altkey'] = 'true') AS alt,
       count(*) FILTER (WHERE e.attrs['shiftkey'] = 'true') AS shift,
       count(*) FILTER (WHERE lower(e.attrs['srcelement']) = 'input') AS input_target,
       count(DISTINCT e.mid) AS visitors
FROM page_events e JOIN {_LOOKUP} l USING (appid) WHERE e.e = 'keyup' GROUP BY 1, 2
"""

SCROLL_DEPTH_SQL = f"""
WITH s AS (SELECT l.app_id, e.mid, e.sid, e.page, e.attrs['sc'] AS sc
           FROM page_events e JOIN {_LOOKUP} l USING (appid) WHERE e.attrs['sc'] IS NOT NULL),
y AS (SELECT *, sc::JSON AS j FROM s WHERE json_valid(sc) AND json_type(sc::JSON) = 'OBJECT'),
v AS (SELECT app_id, mid, sid, page, max(CAST(j ->> 'y' AS BIGINT)) AS max_y FROM y
      WHERE json_type(j, '$.y') IN ('BIGINT', 'UBIGINT') GROUP BY 1, 2, 3, 4)
SELECT app_id, page, count(*) AS views, avg(max_y) AS avg_max_y, max(max_y) AS deepest
FROM v GROUP BY 1, 2
"""
