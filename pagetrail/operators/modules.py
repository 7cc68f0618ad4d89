"""Menu (module) usage: hits, visitors and the daily JSON document.

A module event is any stored event whose top-level payload key ``ctpmenu``
is present, whatever its event name; the empty menu ``''`` is a menu.
Counts go first to (app URL, day, menu, visitor) -- a map-side combinable
aggregate -- and every later step works on that much smaller table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagetrail.functions.columns import day_label, day_number, week_monday
from pagetrail.operators.apps import resolve_apps, resolve_departments


def module_events(events: DataFrame) -> DataFrame:
    """Events that carry a top-level ``ctpmenu`` (the empty menu included)."""
    return events.where(F.col("ctpmenu").isNotNull())


def visitor_hits_by_url(events: DataFrame) -> DataFrame:
    """Menu events per app URL, day number, menu and visitor, before app
    resolution: ``appid, day_num, menu, mid, hits``."""
    return _visitor_hits_by_url(events)


def _visitor_hits_by_url(events: DataFrame) -> DataFrame:
    return (module_events(events)
            .groupBy("appid", day_number("timestamp").alias("day_num"),
                     F.col("ctpmenu").alias("menu"), "mid")
            .agg(F.count(F.lit(1)).alias("hits")))


def module_visitor_hits(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Menu events per application, UTC day, menu and visitor."""
    return (resolve_apps(_visitor_hits_by_url(events), apps)
            .select("app_id", day_label("day_num").alias("day"), "menu", "mid", "hits"))


def module_usage(events: DataFrame, apps: DataFrame,
                 hits_by_url: DataFrame | None = None) -> DataFrame:
    """Per application, day and menu: hits, distinct visitors and the sorted
    comma-joined visitor list (binary string order).  A caller that already
    holds :func:`visitor_hits_by_url` can pass it."""
    hits = hits_by_url if hits_by_url is not None else _visitor_hits_by_url(events)
    per_menu = (hits
                .groupBy("appid", "day_num", "menu")
                .agg(F.sum("hits").alias("hits"),
                     F.count(F.lit(1)).alias("visitors"),
                     F.array_join(F.array_sort(F.collect_list("mid")), ",").alias("mids")))
    return (resolve_apps(per_menu, apps)
            .select("app_id", day_label("day_num").alias("day"), "menu", "hits",
                    "visitors", "mids"))


def json_string(text: Column) -> Column:
    """``text`` as a JSON string literal (quoted, escaped as JSON requires,
    non-ASCII kept as is)."""
    arr = F.to_json(F.array(text))
    return arr.substr(F.lit(2), F.length(arr) - 2)


def module_blob(events: DataFrame, apps: DataFrame,
                hits_by_url: DataFrame | None = None) -> DataFrame:
    """One JSON document per application and day:
    ``{"<menu>":[<hits>,"<mid>,<mid>"],...}`` with members in menu order."""
    usage = module_usage(events, apps, hits_by_url)
    member = F.concat(json_string(F.col("menu")), F.lit(":["), F.col("hits").cast("string"),
                      F.lit(","), json_string(F.col("mids")), F.lit("]"))
    return (usage.groupBy("app_id", "day")
            .agg(F.array_sort(F.collect_list(F.struct("menu", member.alias("member"))))
                 .alias("members"))
            .select("app_id", "day",
                    F.concat(F.lit("{"),
                             F.array_join(F.transform("members", lambda m: m["member"]), ","),
                             F.lit("}")).alias("blob")))


def module_daily_totals(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Per application and day: menu events, distinct menus, distinct menu
    users and events with the empty menu."""
    grouped = (module_events(events)
               .groupBy("appid", day_number("timestamp").alias("day_num"))
               .agg(F.count(F.lit(1)).alias("hits"),
                    F.count_distinct("ctpmenu").alias("menus"),
                    F.count_distinct("mid").alias("users"),
                    F.count(F.when(F.col("ctpmenu") == "", 1)).alias("empty_menu_hits")))
    return (resolve_apps(grouped, apps)
            .select("app_id", day_label("day_num").alias("day"), "hits", "menus", "users",
                    "empty_menu_hits"))


def top_menus_per_app(events: DataFrame, apps: DataFrame, top: int = 10) -> DataFrame:
    """The most used menus of each application over the whole period."""
    per_menu = (module_events(events).groupBy("appid", F.col("ctpmenu").alias("menu"))
                .agg(F.count(F.lit(1)).alias("hits"),
                     F.count_distinct("mid").alias("visitors")))
    resolved = resolve_apps(per_menu, apps)
    w = Window.partitionBy("app_id").orderBy(F.desc("hits"), F.desc("visitors"), "menu")
    return (resolved.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select("app_id", "rank", "menu", "hits", "visitors"))


def menu_cooccurrence(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Pairs of menus used by one visitor in one application on one day.

    Each (app, day, visitor) set of distinct menus gives every unordered pair
    once; ``visitor_days`` counts the sets holding both menus.  The set is
    built first (it is bounded by the application's menu vocabulary, not by
    traffic); its pairs stream out of two explodes and are combined map-side
    before the shuffle.
    """
    sets = (module_events(events)
            .groupBy("appid", day_number("timestamp").alias("day_num"), "mid")
            .agg(F.array_sort(F.collect_set("ctpmenu")).alias("menus")))
    counted = (sets.select("appid", "menus", F.posexplode("menus").alias("i", "menu_a"))
               .select("appid", "menu_a", F.explode(F.slice("menus", F.col("i") + 2, F.size("menus")))
                       .alias("menu_b"))
               .groupBy("appid", "menu_a", "menu_b")
               .agg(F.count(F.lit(1)).alias("visitor_days")))
    return resolve_apps(counted, apps).select("app_id", "menu_a", "menu_b", "visitor_days")


def department_module_usage(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Menu use per department, ISO week (Monday) and menu.

    Events collapse to (app URL, week, menu, visitor) before the app and
    department lookups; users are then counted distinct across the
    department's applications.
    """
    per_visitor = (module_events(events)
                   .groupBy("appid", week_monday(day_number("timestamp")).alias("week"),
                            F.col("ctpmenu").alias("menu"), "mid")
                   .agg(F.count(F.lit(1)).alias("hits")))
    with_dept = resolve_departments(resolve_apps(per_visitor, apps), apps)
    return (with_dept.groupBy("department_id", "week", "menu")
            .agg(F.sum("hits").alias("hits"),
                 F.count_distinct("mid").alias("users"),
                 F.count_distinct("app_id").alias("apps")))


# Result SQL (DuckDB dialect) over views named after the tables.
_LOOKUP = ("(SELECT app_url AS appid, max(app_id) AS app_id FROM apps "
           "WHERE app_url IS NOT NULL GROUP BY app_url)")

MODULE_VISITOR_HITS_SQL = f"""
SELECT l.app_id, strftime(epoch_ms(e.timestamp), '%Y%m%d') AS day, e.ctpmenu AS menu,
       e.mid, count(*) AS hits
FROM page_events e JOIN {_LOOKUP} l USING (appid)
WHERE e.ctpmenu IS NOT NULL GROUP BY 1, 2, 3, 4
"""

MODULE_USAGE_SQL = f"""
SELECT l.app_id, strftime(epoch_ms(e.timestamp), '%Y%m%d') AS day, e.ctpmenu AS menu,
       count(*) AS hits, count(DISTINCT e.mid) AS visitors,
       array_to_string(list_sort(list_distinct(list(e.mid))), ',') AS mids
FROM page_events e JOIN {_LOOKUP} l USING (appid)
WHERE e.ctpmenu IS NOT NULL GROUP BY 1, 2, 3
"""

MODULE_DAILY_TOTALS_SQL = f"""
SELECT l.app_id, strftime(epoch_ms(e.timestamp), '%Y%m%d') AS day, count(*) AS hits,
       count(DISTINCT e.ctpmenu) AS menus, count(DISTINCT e.mid) AS users,
       count(*) FILTER (WHERE e.ctpmenu = '') AS empty_menu_hits
FROM page_events e JOIN {_LOOKUP} l USING (appid)
WHERE e.ctpmenu IS NOT NULL GROUP BY 1, 2
"""

TOP_MENUS_PER_APP_SQL = f"""
SELECT * FROM (
  SELECT app_id, CAST(row_number() OVER (PARTITION BY app_id
           ORDER BY hits DESC, visitors DESC, menu) AS INTEGER) AS rank, menu, hits, visitors
  FROM (SELECT l.app_id, e.ctpmenu AS menu, count(*) AS hits, count(DISTINCT e.mid) AS visitors
        FROM page_events e JOIN {_LOOKUP} l USING (appid)
        WHERE e.ctpmenu IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 10
"""

MENU_COOCCURRENCE_SQL = f"""
WITH s AS (SELECT DISTINCT l.app_id, strftime(epoch_ms(e.timestamp), '%Y%m%d') AS day,
                  e.mid, e.ctpmenu AS menu
           FROM page_events e JOIN {_LOOKUP} l USING (appid) WHERE e.ctpmenu IS NOT NULL)
SELECT a.app_id, a.menu AS menu_a, b.menu AS menu_b, count(*) AS visitor_days
FROM s a JOIN s b ON a.app_id = b.app_id AND a.day = b.day AND a.mid = b.mid
                 AND a.menu < b.menu
GROUP BY 1, 2, 3
"""

DEPARTMENT_MODULE_USAGE_SQL = f"""
SELECT a.department_id, strftime(date_trunc('week', CAST(epoch_ms(e.timestamp) AS DATE)),
       '%Y%m%d') AS week, e.ctpmenu AS menu, count(*) AS hits, count(DISTINCT e.mid) AS users,
       count(DISTINCT l.app_id) AS apps
FROM page_events e JOIN {_LOOKUP} l USING (appid) LEFT JOIN apps a ON a.app_id = l.app_id
WHERE e.ctpmenu IS NOT NULL GROUP BY 1, 2, 3
"""

MODULE_BLOB_SQL = f"""
WITH u AS ({MODULE_USAGE_SQL})
SELECT app_id, day, '{{' || string_agg(to_json(menu)::VARCHAR || ':[' || hits::VARCHAR || ','
                                       || to_json(mids)::VARCHAR || ']', ',' ORDER BY menu)
                   || '}}' AS blob
FROM u GROUP BY 1, 2
"""
