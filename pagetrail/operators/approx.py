"""Approximate aggregates with fixed memory per group.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``), whose
registers merge order-independently, so estimates do not depend on row
order or partitioning.  Quantiles use Spark's mergeable quantile summaries
(``percentile_approx``), which return values present in the data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetrail.functions.columns import day_label, day_number
from pagetrail.operators.apps import resolve_apps
from pagetrail.operators.sessions import dwell_times
from pagetrail.operators.visitors import page_loads

# Relative standard deviation of the distinct-count sketches: 1% needs about
# 16 KiB of registers per group and keeps errors far inside 5%.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_daily_unique_visitors(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Estimated distinct visitors with a page load per application and day."""
    grouped = (page_loads(events)
               .groupBy("appid", day_number("timestamp").alias("day_num"))
               .agg(F.approx_count_distinct("mid", DISTINCT_RSD).alias("est")))
    return (resolve_apps(grouped, apps)
            .select("app_id", day_label("day_num").alias("day"),
                    F.col("est").cast("double").alias("visitors_est")))


def approx_distinct_pages_per_app(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Estimated distinct pages and visitors with page loads per application."""
    grouped = (page_loads(events).groupBy("appid")
               .agg(F.approx_count_distinct("page", DISTINCT_RSD).alias("p"),
                    F.approx_count_distinct("mid", DISTINCT_RSD).alias("v")))
    return (resolve_apps(grouped, apps)
            .select("app_id", F.col("p").cast("double").alias("pages_est"),
                    F.col("v").cast("double").alias("visitors_est")))


def approx_dwell_quantiles(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of dwell time per app."""
    grouped = (dwell_times(events).groupBy("appid")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.percentile_approx("dwell_ms", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
                    .alias("q")))
    return (resolve_apps(grouped, apps)
            .select("app_id", "n", F.col("q")[0].alias("p50_ms"),
                    F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms")))


def heavy_hitter_pages(events: DataFrame, apps: DataFrame,
                       share: float = 0.01) -> DataFrame:
    """Pages taking at least ``share`` of all page loads.

    Counts per (app URL, page) are combined map-side, so the shuffle carries
    one partial count per page and task; the reported counts are exact,
    which is inside any error bound an approximate counter would promise.
    The total is one scalar, computed first and used as the threshold.
    """
    per_page = resolve_apps(page_loads(events).groupBy("appid", "page")
                            .agg(F.count(F.lit(1)).alias("n")), apps)
    total = per_page.agg(F.sum("n")).first()[0] or 0
    return (per_page.where(F.col("n") >= F.lit(total) * share)
            .select("app_id", "page", F.col("n").alias("pageviews_est")))


# Result SQL (DuckDB dialect): the exact pages above one percent.
HEAVY_HITTER_PAGES_SQL = """
WITH c AS (SELECT l.app_id, e.page, count(*) AS n
           FROM page_events e JOIN (SELECT app_url AS appid, max(app_id) AS app_id FROM apps
                                    WHERE app_url IS NOT NULL GROUP BY app_url) l USING (appid)
           WHERE e.e = 'pageload' GROUP BY 1, 2)
SELECT app_id, page, n AS pageviews_est FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)
"""


#: Visitors that a stored summary holds exactly; beyond them it keeps this many hashes (8 bytes
#: each), for a standard error of 0.8% of all visitors concerned.
SUMMARY_ENTRIES_LOG2 = 14


def daily_visitor_summaries(events: DataFrame, apps: DataFrame) -> DataFrame:
    """``app_id, day_num, visitors``: a mergeable summary of each day's visitors with page loads.

    Its size has an upper limit, however many visitors there are.  Such summaries
    can be stored and answer questions on any days by :func:`range_visitors`.
    """
    visitor = F.when(F.col("mid").isNotNull(), F.xxhash64("mid"))
    daily = (page_loads(events).groupBy("appid", day_number("timestamp").alias("day_num"))
             .agg(F.theta_sketch_agg(visitor, SUMMARY_ENTRIES_LOG2).alias("visitors")))
    return resolve_apps(daily, apps).select("app_id", "day_num", "visitors")


def day_ranges(first_day: str, last_day: str, lengths: tuple[int, ...]) -> list[tuple[str, str]]:
    """Every run of so many days within two days ``yyyyMMdd``."""
    first, last = (_dt.datetime.strptime(d, "%Y%m%d") for d in (first_day, last_day))
    return [((first + _dt.timedelta(i)).strftime("%Y%m%d"),
             (first + _dt.timedelta(i + n - 1)).strftime("%Y%m%d"))
            for n in lengths for i in range((last - first).days + 2 - n)]


def range_visitors(summaries: DataFrame, ranges: list[tuple[str, str]]) -> DataFrame:
    """Estimated visitors of each application in ranges of days, both ends included.

    ``summaries`` are those of :func:`daily_visitor_summaries`.  Returns
    ``app_id, first_day, last_day, visitors_est`` and ``returning_est``, the
    visitors who also came in the equally long range directly before.
    Applications without a visitor in a range have no row for it.
    """
    def number(day: str):
        return F.datediff(F.to_date(day, "yyyyMMdd"), F.lit("1970-01-01").cast("date"))

    spark = summaries.sparkSession
    days = spark.createDataFrame(ranges, "first_day string, last_day string").distinct().select(
        "first_day", "last_day", number("first_day").alias("first"), number("last_day").alias("last")) \
        .select("first_day", "last_day", "first",
                F.explode(F.sequence(F.expr("2 * first - last - 1"), "last")).alias("day_num"))
    inside = F.col("day_num") >= F.col("first")
    union = lambda which: F.theta_union_agg(F.when(which, F.col("visitors")), SUMMARY_ENTRIES_LOG2)
    found = summaries.join(days, "day_num").groupBy("app_id", "first_day", "last_day").agg(
        F.max(inside).alias("any"), union(inside).alias("now"), union(~inside).alias("before"))
    return found.where("any").select(
        "app_id", "first_day", "last_day",
        F.theta_sketch_estimate("now").cast("double").alias("visitors_est"),
        F.coalesce(F.theta_sketch_estimate(F.theta_intersection("now", "before")), F.lit(0))
        .cast("double").alias("returning_est"))
