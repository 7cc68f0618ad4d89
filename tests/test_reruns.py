"""Ingesting the same input again changes nothing, and views follow the store."""

import datetime as dt

import pytest

from pagetrail.plans import ingest
from pagetrail.session import path_exists
from pagetrail.streaming import beacons as streams

SCHEMA = "log_file string, line_no bigint, received_at timestamp, value string"
APPS = "app_id bigint, app_name string, app_url string, department_id int"
#: 2025-06-10 20:00 UTC, the next day in Shanghai.
EVENING = 1749585600000


def _line(no, event, t=EVENING):
    return ("c/20250610/beacon-20.log", no, dt.datetime(2025, 6, 10, 21, no),
            '{"appid":"u","mid":"m","sessions":[{"sid":"s","pa":[{"t":%d,"p":"/","v":{"e":"%s"}}]}]}'
            % (t, event))


def test_a_strict_run_of_event_lines_refuses_short_ones(spark, scratch):
    lines = spark.createDataFrame([("a,b", "f", 0)], "value string, _file string, _row bigint")
    with pytest.raises(ingest.RefusedInput):
        ingest.ingest_event_lines(spark, lines, f"{scratch}/store", f"{scratch}/rejects",
                                  f"{scratch}/run", strict=True)
    assert not path_exists(spark, f"{scratch}/store")


def test_a_view_loses_the_row_of_an_overwritten_page_load(spark, scratch):
    apps = spark.createDataFrame([(1, "n", "u", 1)], APPS)
    view = streams.daily_unique_visitors_view(f"{scratch}/view")
    assert view.read(spark).count() == 0
    counts = []
    for batch, event in enumerate(("pageload", "click")):
        streams.process_batch(spark, spark.createDataFrame([_line(batch + 1, event)], SCHEMA), batch,
                              f"{scratch}/store", f"{scratch}/work", apps, (view,))
        counts.append(view.read(spark).count())
    assert counts == [1, 0]
