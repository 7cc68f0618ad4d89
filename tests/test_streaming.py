"""Structured Streaming ingest over an inbox folder."""

import random

from pagetrail.functions.columns import event_day
from pagetrail.operators import merge, sessions
from pagetrail.plans import ingest
from pagetrail.sources.tables import read_table
from pagetrail.streaming import beacons as streams


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sessions_kept_by_day_are_joined_over_midnight(spark):
    rng, gap = random.Random(5), 1_800_000
    rows = []
    for mid in ("a", "b"):
        at = 1_749_000_000_000
        for _ in range(400):
            at += rng.choice([0, 1, gap - 1, gap, gap, gap, gap + 1, 3 * 86_400_000])
            rows.append(("u", mid, "s", at, rng.choice(["pageload", "click", None])))
    events = spark.createDataFrame(rows, "appid string, mid string, sid string, timestamp bigint, e string")
    apps = spark.createDataFrame([(1, "u")], "app_id bigint, app_url string")
    view = streams.session_windows_view("unused", gap)
    by_day = view.compute(events.withColumn("date", event_day("timestamp")), apps)
    whole = sessions.inactivity_sessions(events, apps, gap).drop("client_sids")
    assert by_day.count() > whole.count()
    _same(view.finish(by_day.drop("date")), whole)


def test_lines_are_dealt_to_all_tasks_before_they_are_parsed(spark, scratch, small_dir):
    read_table(spark, small_dir, "beacon_lines").coalesce(1).write.parquet(f"{scratch}/inbox")
    plan = streams.beacon_stream(spark, f"{scratch}/inbox")._jdf.queryExecution().analyzed().toString()
    assert "RepartitionByExpression [log_file" in plan.splitlines()[0]
