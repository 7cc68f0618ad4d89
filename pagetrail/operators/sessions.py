"""Session analytics: spans, entry and exit pages, dwell times, transitions,
funnels and inactivity-gap sessions.

A client session is ``(app, visitor, sid)``; its events are few (the browser
starts a new sid per visit), so ordering inside a session uses ordinary
windows partitioned by the session.  Rebuilding sessions from an
inactivity gap instead works per (app, visitor), where one monitoring
visitor can hold a large share of all rows; that path splits each visitor's
timeline into time buckets so no single task sorts a whole hot visitor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagetrail.functions.columns import (MS_PER_DAY, MS_PER_HOUR, MS_PER_MINUTE, day_label, day_number,
                                         event_day)
from pagetrail.operators.apps import resolve_apps
from pagetrail.operators.visitors import PAGELOAD, page_loads

SESSION_KEY = ["appid", "mid", "sid"]
def _is_load() -> F.Column:
    return F.col("e") == PAGELOAD


def session_summary(events: DataFrame, apps: DataFrame) -> DataFrame:
    """One row per (app, visitor, sid): span, events, page loads, distinct
    pages, entry and exit page (first and last page load by time, then row
    key) and the UTC day of the first event."""
    load_order = F.when(_is_load(), F.struct("timestamp", "row_key"))
    grouped = events.groupBy(*SESSION_KEY).agg(
        F.min("timestamp").alias("start_ts"),
        F.max("timestamp").alias("end_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(_is_load(), 1)).alias("pageviews"),
        F.count_distinct(F.when(_is_load(), F.col("page"))).alias("distinct_pages"),
        F.min_by("page", load_order).alias("entry_page"),
        F.max_by("page", load_order).alias("exit_page"))
    return (resolve_apps(grouped, apps)
            .select("app_id", "mid", "sid", event_day("start_ts").alias("start_day"),
                    "start_ts", "end_ts", (F.col("end_ts") - F.col("start_ts"))
                    .alias("duration_ms"), "events", "pageviews", "distinct_pages",
                    "entry_page", "exit_page"))


def bounce_rate_daily(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Share of sessions with page loads that loaded exactly one page, per
    application and UTC day of the session's first event."""
    s = session_summary(events, apps).where(F.col("pageviews") >= 1)
    return (s.groupBy("app_id", F.col("start_day").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count(F.when(F.col("pageviews") == 1, 1)).alias("bounces"))
            .withColumn("bounce_rate", F.col("bounces") / F.col("sessions")))


def entry_exit_pages(events: DataFrame, apps: DataFrame) -> DataFrame:
    """How often each page starts or ends a session with page loads."""
    s = session_summary(events, apps).where(F.col("pageviews") >= 1)
    single = (F.col("pageviews") == 1).cast("int")
    marks = s.select("app_id", F.explode(F.array(
        F.struct(F.col("entry_page").alias("page"), F.lit(1).alias("entry"),
                 F.lit(0).alias("exit"), single.alias("single")),
        F.struct(F.col("exit_page").alias("page"), F.lit(0).alias("entry"),
                 F.lit(1).alias("exit"), F.lit(0).alias("single")))).alias("m"))
    return (marks.groupBy("app_id", F.col("m.page").alias("page"))
            .agg(F.sum("m.entry").cast("bigint").alias("entries"),
                 F.sum("m.exit").cast("bigint").alias("exits"),
                 F.sum("m.single").cast("bigint").alias("single_page")))


def with_next(df: DataFrame, keys: list[str], carry: list[str],
              bucket_ms: int = MS_PER_HOUR) -> DataFrame:
    """Add ``next_<c>`` for each ``c`` in ``carry``: the value of the next row
    of the same ``keys`` in (timestamp, row_key) order, null for the last.

    A key's timeline is cut into ``bucket_ms`` buckets; ``lead`` runs inside
    (key, bucket), and the last row of a bucket takes the first row of the
    key's next non-empty bucket from a one-row-per-bucket summary.  No task
    ever holds more than one bucket of a key, however long a session runs.
    """
    b = F.floor(F.col("timestamp") / bucket_ms)
    ev = df.withColumn("_tb", b)
    inside = Window.partitionBy(*keys, "_tb").orderBy("timestamp", "row_key")
    ev = ev.select("*", F.lead(F.lit(True)).over(inside).alias("_has_next"),
                   *[F.lead(c).over(inside).alias(f"_n_{c}") for c in carry])
    firsts = (ev.groupBy(*keys, "_tb")
              .agg(F.min_by(F.struct(*carry), F.struct("timestamp", "row_key")).alias("_first")))
    over_buckets = Window.partitionBy(*keys).orderBy("_tb")
    links = firsts.select(*keys, "_tb", F.lead("_first").over(over_buckets).alias("_next_first"))
    ev = ev.join(links, [*keys, "_tb"])
    last_in_bucket = F.col("_has_next").isNull()
    return ev.select(*df.columns, *[
        F.when(last_in_bucket, F.col("_next_first")[c]).otherwise(F.col(f"_n_{c}"))
        .alias(f"next_{c}") for c in carry])


def ordered_page_loads(events: DataFrame) -> DataFrame:
    """Page loads with the next page load of the same session
    (``next_page``, ``next_ts``), ordered by time then row key."""
    loads = page_loads(events).select(*SESSION_KEY, "page", "timestamp", "row_key")
    out = with_next(loads, SESSION_KEY, ["page", "timestamp"])
    return out.withColumnRenamed("next_timestamp", "next_ts")


def dwell_times(events: DataFrame) -> DataFrame:
    """``appid, mid, sid, page, dwell_ms`` for every page load but a session's last."""
    return (ordered_page_loads(events).where(F.col("next_ts").isNotNull())
            .select(*SESSION_KEY, "page",
                    (F.col("next_ts") - F.col("timestamp")).alias("dwell_ms")))


def time_on_page(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Dwell time per application and page."""
    grouped = (dwell_times(events).groupBy("appid", "page")
               .agg(F.count(F.lit(1)).alias("views"),
                    F.sum("dwell_ms").alias("total_ms"),
                    F.max("dwell_ms").alias("max_ms")))
    return (resolve_apps(grouped, apps)
            .select("app_id", "page", "views", "total_ms",
                    (F.col("total_ms") / F.col("views")).alias("avg_ms"), "max_ms"))


def transitions(events: DataFrame) -> DataFrame:
    """Consecutive page-load pairs: ``appid, mid, sid, from_page, to_page, to_ts``."""
    return (ordered_page_loads(events).where(F.col("next_ts").isNotNull())
            .select(*SESSION_KEY, F.col("page").alias("from_page"),
                    F.col("next_page").alias("to_page"), F.col("next_ts").alias("to_ts")))


def page_transitions(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Moves from one page to the next page loaded in the same session."""
    grouped = (transitions(events).groupBy("appid", "from_page", "to_page")
               .agg(F.count(F.lit(1)).alias("moves"),
                    F.count_distinct("mid", "sid").alias("sessions")))
    return resolve_apps(grouped, apps).select("app_id", "from_page", "to_page", "moves",
                                              "sessions")


def cross_midnight_sessions(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Session ids whose page loads fall on two or more UTC days."""
    grouped = (page_loads(events)
               .groupBy("appid", "sid")
               .agg(F.count_distinct(day_number("timestamp")).alias("days"),
                    F.min(day_number("timestamp")).alias("first_num"),
                    F.max(day_number("timestamp")).alias("last_num"),
                    F.count(F.lit(1)).alias("pageviews"))
               .where(F.col("days") >= 2))
    return (resolve_apps(grouped, apps)
            .select("app_id", "sid", "days", day_label("first_num").alias("first_day"),
                    day_label("last_num").alias("last_day"), "pageviews"))


def shared_session_ids(events: DataFrame) -> DataFrame:
    """Session ids used by more than one visitor."""
    per_visitor = (events.groupBy("sid", "mid")
                   .agg(F.count(F.lit(1)).alias("events"),
                        F.collect_set("appid").alias("appids")))
    return (per_visitor.groupBy("sid")
            .agg(F.count(F.lit(1)).alias("visitors"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("appids"))))
                 .cast("bigint").alias("apps"),
                 F.sum("events").alias("events"),
                 F.array_sort(F.collect_list("mid")).alias("mids"))
            .where(F.col("visitors") >= 2))


def events_per_session_histogram(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Sessions per application and length bucket (1..9 exact, then tens up
    to 200 meaning 200 or more), with their page loads."""
    per_session = events.groupBy(*SESSION_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(_is_load(), 1)).alias("pv"))
    bucket = F.when(F.col("n") < 10, F.col("n")) \
        .otherwise(F.least(F.floor(F.col("n") / 10) * 10, F.lit(200))).cast("int")
    grouped = (per_session.groupBy("appid", bucket.alias("bucket"))
               .agg(F.count(F.lit(1)).alias("sessions"), F.sum("pv").alias("pageviews")))
    return resolve_apps(grouped, apps).select("app_id", "bucket", "sessions", "pageviews")


# ------------------------------------------------------- inactivity gaps


def gap_session_starts(events: DataFrame, keys: list[str], gap_ms: int = 1_800_000,
                       bucket_ms: int = MS_PER_HOUR) -> DataFrame:
    """Tag each event with ``session_start``: the time of the first event of
    its inactivity-gap session within ``keys``.

    A session starts at a key's first event and at every event more than
    ``gap_ms`` after the previous one.  The timeline of a key is cut into
    ``bucket_ms`` buckets: gaps inside a bucket come from a window over
    (key, bucket); the gap before a bucket's first event and the session
    still open at a bucket's start come from a per-bucket summary, which has
    one row per (key, bucket) and so stays small even for a hot key.
    """
    b = F.floor(F.col("timestamp") / bucket_ms).alias("_tb")
    ev = events.withColumn("_tb", b)
    in_bucket = Window.partitionBy(*keys, "_tb").orderBy("timestamp")
    ev = ev.withColumn("prev_ts", F.lag("timestamp").over(in_bucket))

    summary = ev.groupBy(*keys, "_tb").agg(F.min("timestamp").alias("b_min"),
                                              F.max("timestamp").alias("b_max"))
    over_buckets = Window.partitionBy(*keys).orderBy("_tb")
    summary = summary.withColumn("prev_bucket_max", F.lag("b_max").over(over_buckets))
    # The first event of a bucket opens a session when the previous event of
    # the key (the previous bucket's last) is absent or more than a gap away.
    ev = ev.join(summary.select(*keys, "_tb", "prev_bucket_max"), [*keys, "_tb"])
    prev = F.coalesce(F.col("prev_ts"), F.col("prev_bucket_max"))
    ev = ev.withColumn("is_start", prev.isNull() | (F.col("timestamp") - prev > gap_ms))

    # Latest session start up to each event inside its bucket ...
    # A range frame includes events tied in time with the start.
    running = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("start_in_bucket",
                       F.max(F.when(F.col("is_start"), F.col("timestamp"))).over(running))
    # ... and, for events before the bucket's first start, the last start of
    # the earlier buckets, carried forward over the per-bucket summary.
    starts = (ev.where("is_start").groupBy(*keys, "_tb")
              .agg(F.max("timestamp").alias("last_start")))
    carry = (summary.select(*keys, "_tb").join(starts, [*keys, "_tb"], "left")
             .withColumn("carried", F.max("last_start").over(
                 over_buckets.rowsBetween(Window.unboundedPreceding, -1))))
    ev = ev.join(carry.select(*keys, "_tb", "carried"), [*keys, "_tb"])
    return ev.withColumn("session_start", F.coalesce("start_in_bucket", "carried")) \
        .drop("_tb", "prev_ts", "prev_bucket_max", "is_start", "start_in_bucket",
              "carried")


def inactivity_sessions(events: DataFrame, apps: DataFrame, gap_ms: int = 1_800_000,
                        bucket_ms: int = MS_PER_HOUR) -> DataFrame:
    """Sessions rebuilt from a ``gap_ms`` inactivity gap per (app, visitor)."""
    resolved = resolve_apps(events.select("appid", "mid", "sid", "timestamp", "e"), apps)
    tagged = gap_session_starts(resolved, ["app_id", "mid"], gap_ms, bucket_ms)
    return (tagged.groupBy("app_id", "mid", F.col("session_start").alias("start_ts"))
            .agg(F.max("timestamp").alias("end_ts"),
                 F.count(F.lit(1)).alias("events"),
                 F.count(F.when(_is_load(), 1)).alias("pageviews"),
                 F.count_distinct("sid").alias("client_sids")))


def join_session_parts(parts: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """Whole sessions from parts of them that were found separately, such as day by day.

    ``parts`` has ``app_id, mid, start_ts, end_ts, events, pageviews``.  Parts of a
    visitor don't overlap; those no more than ``gap_ms`` apart are one session.
    """
    in_time = Window.partitionBy("app_id", "mid").orderBy("start_ts")
    pause = F.col("start_ts") - F.lag("end_ts").over(in_time)
    begun = parts.withColumn("begins", F.coalesce(pause > gap_ms, F.lit(True)))
    return (begun.withColumn("session", F.max(F.when(F.col("begins"), F.col("start_ts"))).over(in_time))
            .groupBy("app_id", "mid", F.col("session").alias("start_ts"))
            .agg(F.max("end_ts").alias("end_ts"), F.sum("events").alias("events"),
                 F.sum("pageviews").alias("pageviews")))


def peak_active_visitors(events: DataFrame, apps: DataFrame,
                         gap_ms: int = 1_800_000) -> DataFrame:
    """Most visitors active at the same millisecond, per application and UTC day, and when first.

    A visitor is active from the first to the last event of an inactivity-gap
    session, both included.  Sessions over midnight count on each of their days.

    Starts and ends are summed per millisecond first.  Running totals then work on
    one minute at a time, on top of the totals of the day's earlier minutes, so no
    task grows with the number of visitors.
    """
    s = inactivity_sessions(events, apps, gap_ms).select(
        "app_id", "start_ts", "end_ts", day_number("start_ts").alias("first"),
        day_number("end_ts").alias("last"))
    day = F.col("day_num")
    midnight = day.cast("bigint") * MS_PER_DAY
    opens = F.when(day == F.col("first"), F.col("start_ts")).otherwise(midnight)
    closes = F.when(day == F.col("last"), F.col("end_ts")).otherwise(midnight + (MS_PER_DAY - 1))
    key = ["app_id", "day_num"]
    changes = (s.withColumn("day_num", F.explode(F.sequence("first", "last")))
               .select(*key, F.explode(F.array(
                   F.struct(opens.alias("ts"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                   F.struct(closes.alias("ts"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))))
                   .alias("c"))
               .groupBy(*key, F.floor(F.col("c.ts") / MS_PER_MINUTE).alias("minute"), "c.ts")
               .agg(F.sum("c.opened").alias("opened"), F.sum("c.closed").alias("closed")))
    net = F.sum(F.col("opened") - F.col("closed"))
    earlier = Window.partitionBy(*key).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (changes.groupBy(*key, "minute").agg(net.alias("net"))
               .select(*key, "minute", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("before")))
    # Those who leave at a millisecond are still active in it.
    level = (F.col("before") + F.col("closed")
             + net.over(Window.partitionBy(*key, "minute").orderBy("ts")))
    return (changes.join(minutes, [*key, "minute"]).select(*key, "ts", level.alias("level"))
            .groupBy(*key).agg(F.max("level").alias("peak"),
                               F.min_by("ts", F.struct(-F.col("level"), "ts")).alias("peak_ts"))
            .select("app_id", day_label("day_num").alias("day"), "peak", "peak_ts"))


def session_windows_by_sid(events: DataFrame, apps: DataFrame,
                           gap_ms: int = 1_800_000) -> DataFrame:
    """Client sessions (application, visitor, sid) split where the user paused
    for more than ``gap_ms``.

    One row per window with its number, the session's number of windows, first
    and last event time, the pause before it, events and page loads.
    """
    key = ["app_id", "mid", "sid"]
    resolved = resolve_apps(events.select("appid", "mid", "sid", "timestamp", "e"), apps)
    windows = (gap_session_starts(resolved, key, gap_ms)
               .groupBy(*key, F.col("session_start").alias("start_ts"))
               .agg(F.max("timestamp").alias("end_ts"), F.count(F.lit(1)).alias("events"),
                    F.count(F.when(_is_load(), 1)).alias("pageviews")))
    session = Window.partitionBy(*key)
    in_time = session.orderBy("start_ts")
    return windows.select(
        *key, F.row_number().over(in_time).cast("bigint").alias("window_no"),
        F.count(F.lit(1)).over(session).alias("windows"), "start_ts", "end_ts",
        (F.col("start_ts") - F.lag("end_ts").over(in_time)).alias("pause_ms"), "events",
        "pageviews")


# ------------------------------------------------------------- funnels


def funnel_conversion(events: DataFrame, app_id: int, steps: list[str],
                      apps: DataFrame) -> DataFrame:
    """Sessions (visitor, sid) of one application reaching each funnel step
    in order; each step uses the earliest qualifying load after the
    previous step's load (time, then row key).

    The loads are read and shuffled once; all steps are followed over the same
    sorted session, which spills to disk if it is long."""
    loads = resolve_apps(page_loads(events).where(F.col("page").isin(*steps)).select(
        "appid", "mid", "sid", "page", F.struct("timestamp", "row_key").alias("at")), apps)
    loads = loads.where(F.col("app_id") == app_id).select("mid", "sid", "page", "at")
    session = Window.partitionBy("mid", "sid")
    for k, page in enumerate(steps):
        counts = F.col("page") == page
        if k:
            counts = counts & (F.col("at") > F.col(f"step{k - 1}"))
        loads = loads.withColumn(f"step{k}", F.min(F.when(counts, F.col("at"))).over(session))
    reached = loads.groupBy("mid", "sid").agg(
        *[F.max(F.col(f"step{k}").isNotNull()).alias(f"step{k}") for k in range(len(steps))])
    reached = reached.agg(*[F.count_if(f"step{k}").alias(f"step{k}") for k in range(len(steps))])
    return reached.select("step0", F.explode(F.array(*[
        F.struct(F.lit(k + 1).alias("step"), F.lit(page).alias("page"),
                 F.col(f"step{k}").alias("sessions")) for k, page in enumerate(steps)])).alias("s")) \
        .select("s.*", F.when(F.col("step0") > 0, F.col("s.sessions") / F.col("step0")).alias("rate"))


def funnel_defaults(events: DataFrame, apps: DataFrame, n_steps: int = 3):
    """The application with most page loads and its most loaded pages."""
    per_page = resolve_apps(page_loads(events).groupBy("appid", "page")
                            .agg(F.count(F.lit(1)).alias("n")), apps)
    top_app = (per_page.groupBy("app_id").agg(F.sum("n").alias("n"))
               .orderBy(F.desc("n"), "app_id").limit(1).collect())
    if not top_app:
        return None, []
    app_id = top_app[0]["app_id"]
    pages = (per_page.where(F.col("app_id") == app_id)
             .orderBy(F.desc("n"), "page").limit(n_steps).collect())
    return app_id, [r["page"] for r in pages]


# Result SQL (DuckDB dialect) over views named after the tables; tests
# compare the operators above with it.
_LOOKUP = ("(SELECT app_url AS appid, max(app_id) AS app_id FROM apps "
           "WHERE app_url IS NOT NULL GROUP BY app_url)")

SESSION_SUMMARY_SQL = f"""
SELECT l.app_id, e.mid, e.sid, strftime(epoch_ms(min(e.timestamp)), '%Y%m%d') AS start_day,
       min(e.timestamp) AS start_ts, max(e.timestamp) AS end_ts,
       max(e.timestamp) - min(e.timestamp) AS duration_ms, count(*) AS events,
       count(*) FILTER (WHERE e.e = 'pageload') AS pageviews,
       count(DISTINCT e.page) FILTER (WHERE e.e = 'pageload') AS distinct_pages,
       arg_min(e.page, (e.timestamp, e.row_key)) FILTER (WHERE e.e = 'pageload') AS entry_page,
       arg_max(e.page, (e.timestamp, e.row_key)) FILTER (WHERE e.e = 'pageload') AS exit_page
FROM page_events e JOIN {_LOOKUP} l USING (appid)
GROUP BY 1, 2, 3
"""

BOUNCE_RATE_DAILY_SQL = f"""
SELECT app_id, start_day AS day, count(*) AS sessions,
       count(*) FILTER (WHERE pageviews = 1) AS bounces,
       count(*) FILTER (WHERE pageviews = 1) / count(*) AS bounce_rate
FROM ({SESSION_SUMMARY_SQL}) WHERE pageviews >= 1 GROUP BY 1, 2
"""

ENTRY_EXIT_PAGES_SQL = f"""
WITH s AS (SELECT * FROM ({SESSION_SUMMARY_SQL}) WHERE pageviews >= 1),
m AS (SELECT app_id, entry_page AS page, 1 AS en, 0 AS ex,
             CASE WHEN pageviews = 1 THEN 1 ELSE 0 END AS single FROM s
      UNION ALL SELECT app_id, exit_page, 0, 1, 0 FROM s)
SELECT app_id, page, sum(en)::BIGINT AS entries, sum(ex)::BIGINT AS exits,
       sum(single)::BIGINT AS single_page
FROM m GROUP BY 1, 2
"""

_ORDERED_LOADS = """
SELECT appid, mid, sid, page, timestamp,
       lead(page) OVER w AS next_page, lead(timestamp) OVER w AS next_ts
FROM page_events WHERE e = 'pageload'
WINDOW w AS (PARTITION BY appid, mid, sid ORDER BY timestamp, row_key)
"""

TIME_ON_PAGE_SQL = f"""
SELECT l.app_id, o.page, count(*) AS views, sum(o.next_ts - o.timestamp)::BIGINT AS total_ms,
       sum(o.next_ts - o.timestamp) / count(*) AS avg_ms, max(o.next_ts - o.timestamp) AS max_ms
FROM ({_ORDERED_LOADS}) o JOIN {_LOOKUP} l USING (appid)
WHERE o.next_ts IS NOT NULL GROUP BY 1, 2
"""

PAGE_TRANSITIONS_SQL = f"""
SELECT l.app_id, o.page AS from_page, o.next_page AS to_page, count(*) AS moves,
       count(DISTINCT (o.mid, o.sid)) AS sessions
FROM ({_ORDERED_LOADS}) o JOIN {_LOOKUP} l USING (appid)
WHERE o.next_ts IS NOT NULL GROUP BY 1, 2, 3
"""

CROSS_MIDNIGHT_SESSIONS_SQL = f"""
SELECT l.app_id, e.sid, count(DISTINCT strftime(epoch_ms(e.timestamp), '%Y%m%d')) AS days,
       min(strftime(epoch_ms(e.timestamp), '%Y%m%d')) AS first_day,
       max(strftime(epoch_ms(e.timestamp), '%Y%m%d')) AS last_day, count(*) AS pageviews
FROM page_events e JOIN {_LOOKUP} l USING (appid)
WHERE e.e = 'pageload' GROUP BY 1, 2
HAVING count(DISTINCT strftime(epoch_ms(e.timestamp), '%Y%m%d')) >= 2
"""

SHARED_SESSION_IDS_SQL = """
SELECT sid, count(DISTINCT mid) AS visitors, count(DISTINCT appid) AS apps, count(*) AS events,
       list_sort(list(DISTINCT mid)) AS mids
FROM page_events GROUP BY sid HAVING count(DISTINCT mid) >= 2
"""

EVENTS_PER_SESSION_HISTOGRAM_SQL = f"""
WITH s AS (SELECT l.app_id, count(*) AS n, count(*) FILTER (WHERE e.e = 'pageload') AS pv
           FROM page_events e JOIN {_LOOKUP} l USING (appid) GROUP BY l.app_id, e.mid, e.sid)
SELECT app_id, CAST(CASE WHEN n < 10 THEN n ELSE least(floor(n / 10) * 10, 200) END AS INTEGER)
       AS bucket, count(*) AS sessions, sum(pv)::BIGINT AS pageviews
FROM s GROUP BY 1, 2
"""

INACTIVITY_SESSIONS_SQL = f"""
WITH r AS (SELECT l.app_id, e.mid, e.sid, e.e, e.timestamp FROM page_events e
           JOIN {_LOOKUP} l USING (appid)),
g AS (SELECT *, CASE WHEN lag(timestamp) OVER w IS NULL
                       OR timestamp - lag(timestamp) OVER w > 1800000 THEN 1 ELSE 0 END AS st
      FROM r WINDOW w AS (PARTITION BY app_id, mid ORDER BY timestamp)),
n AS (SELECT *, sum(st) OVER (PARTITION BY app_id, mid ORDER BY timestamp, st DESC
                              ROWS UNBOUNDED PRECEDING) AS k FROM g)
SELECT app_id, mid, min(timestamp) AS start_ts, max(timestamp) AS end_ts, count(*) AS events,
       count(*) FILTER (WHERE e = 'pageload') AS pageviews, count(DISTINCT sid) AS client_sids
FROM n GROUP BY app_id, mid, k
"""

PEAK_ACTIVE_VISITORS_SQL = f"""
WITH s AS ({INACTIVITY_SESSIONS_SQL}),
d AS (SELECT app_id, start_ts, end_ts,
             unnest(range(start_ts // 86400000, end_ts // 86400000 + 1)) AS day FROM s),
p AS (SELECT app_id, day, greatest(start_ts, day * 86400000) AS a,
             least(end_ts, day * 86400000 + 86399999) AS b FROM d),
c AS (SELECT app_id, day, a AS ts, 1 AS n FROM p UNION ALL SELECT app_id, day, b + 1, -1 FROM p),
l AS (SELECT app_id, day, ts, sum(n) OVER (PARTITION BY app_id, day ORDER BY ts) AS level FROM c)
SELECT app_id, strftime(epoch_ms(day * 86400000), '%Y%m%d') AS day, max(level)::BIGINT AS peak,
       arg_min(ts, (-level, ts)) AS peak_ts
FROM l GROUP BY app_id, l.day
"""
