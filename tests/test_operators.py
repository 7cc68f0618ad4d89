"""The building blocks that the jobs are composed of."""

from pyspark.sql import functions as F

from pagetrail.functions.columns import browser_family, event_row_key
from pagetrail.functions.json import compact_payload
from pagetrail.operators import beacons, merge, visitors
from pagetrail.operators.apps import resolve_apps
from pagetrail.plans import archive
from pagetrail.sources.tables import read_table


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sessions_then_events_equal_flattening(spark, odd_dir):
    lines = read_table(spark, odd_dir, "beacon_lines")
    composed = beacons.flatten_events(beacons.explode_sessions(lines)).drop("received_at")
    _same(composed, beacons.flatten_beacons(lines))


def test_to_page_events_matches_the_stored_columns(spark, mid_dir):
    events = read_table(spark, mid_dir, "page_events")
    rebuilt = merge.to_page_events(events.select("appid", "mid", "sid", "page", "timestamp",
                                                 "other"))
    cols = ["row_key", "appid", "mid", "sid", "page", "timestamp", "other", "e", "bv", "ctpmenu"]
    _same(rebuilt.select(*cols), events.select(*cols))
    assert events.where(F.col("row_key") != event_row_key()).count() == 0


def test_compact_payload(spark):
    # Made-up payload text with spaces, escaped slashes and an emoji escape.
    df = spark.createDataFrame([('{ "a" : [1, 2], "b":"x\\/y", "c":"\\ud83d\\udcca", "a":3 }',)],
                               "t string")
    (got,) = df.select(compact_payload("t")).first()
    assert got == '{"a":[1,2],"b":"x/y","c":"📊","a":3}'


def test_browser_family_rules(spark):
    agents = [("Mozilla/4.0 (compatible; MSIE 7.0; rv:11.0)", "IE7"),
              ("Mozilla/5.0 (Trident/7.0; rv:11.0)", "IE11"),
              ("Mozilla/5.0 (compatible; MSIE 10.0)", "browser_unknown"),
              ("Mozilla/5.0 (KHTML, like Gecko) Chrome/47.0", "Chrome"),
              ("mozilla/5.0 chrome/47", "browser_unknown"), (None, "browser_unknown")]
    df = spark.createDataFrame(agents, "bv string, want string")
    assert df.where(browser_family("bv") != F.col("want")).count() == 0


def test_sum_daily_metric_of_ones_is_daily_pageviews(spark, mid_dir):
    events, apps = read_table(spark, mid_dir, "page_events"), read_table(spark, mid_dir, "apps")
    ones = visitors.pageload_events(events).select("appid", "day", F.lit(1).alias("w"))
    summed = visitors.sum_daily_metric(ones, "w", "pageview", apps) \
        .select("app_id", "day", F.col("value").alias("pageviews"))
    _same(summed, visitors.daily_pageviews(events, apps))


def test_unknown_hosts_policies(spark):
    # Made-up events: one known host, one unknown.
    events = spark.createDataFrame([("u1", 1), ("zz", 2)], "appid string, n int")
    apps = spark.createDataFrame([(1, "a", "u1", 1), (5, "b", "u1", 2)],
                                 "app_id bigint, app_name string, app_url string, "
                                 "department_id int")
    assert [r["app_id"] for r in resolve_apps(events, apps).collect()] == [5]
    assert resolve_apps(events, apps, "keep").where(F.col("app_id").isNull()).count() == 1
    try:
        resolve_apps(events, apps, "error").collect()
    except Exception:
        return
    raise AssertionError("an unknown host must fail with on_unknown='error'")
