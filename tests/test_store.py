"""Merging by row key, the ingest jobs and the event store."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from pagetrail.operators import beacons, event_lines, merge
from pagetrail.plans import ingest
from pagetrail.sources.tables import read_table, table_path
from tests import brute


def _beacon_events(base):
    lines = brute.read_rows(table_path(base, "beacon_lines"))
    events = [r for k, r in brute.outcomes(lines) if k == "event"]
    for e in events:
        e["attrs"] = brute.expand(e["other"])
        e["row_key"] = brute.row_key(e["appid"], e["mid"], e["page"], e["timestamp"])
    events.sort(key=lambda e: (e["received_at"], e["log_file"], e["line_no"],
                               e["session_pos"], e["action_pos"]))
    return events


def _by_key(events):
    groups = collections.defaultdict(list)
    for e in events:
        groups[e["row_key"]].append(e)
    return groups


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_merge_events_by_key_matches_python(spark, which):
    base = os.path.join(os.environ["TEST_DATA_DIR"], which)
    want = {k: brute.merge(v) for k, v in _by_key(_beacon_events(base)).items()}
    flat = beacons.events_of(beacons.beacon_outcomes(read_table(spark, base, "beacon_lines")))
    got = {r["row_key"]: r for r in merge.merge_events_by_key(flat).collect()}
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        for c in ["appid", "mid", "sid", "page", "timestamp", "other", "e", "bv", "ctpmenu",
                  "events"]:
            assert g[c] == w[c], (key, c)
        assert dict(g["attrs"]) == w["attrs"]


def test_page_load_then_click_keeps_browser(spark):
    # Made-up events sharing one row key: a page load, then a click.
    rows = [("a", "m", "s1", "/p", 5, '{"e":"pageload","bv":"Chrome/1"}', 1),
            ("a", "m", "s1", "/p", 5, '{"e":"click","x":3}', 2)]
    df = spark.createDataFrame(rows, "appid string, mid string, sid string, page string, "
                                     "timestamp bigint, other string, line_no bigint")
    df = (df.withColumn("log_file", F.lit("f")).withColumn("received_at", F.lit(None)
                                                           .cast("timestamp"))
          .withColumn("session_pos", F.lit(0)).withColumn("action_pos", F.lit(0)))
    out = merge.merge_events_by_key(df).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["e"], r["bv"], r["events"]) == ("click", "Chrome/1", 2)
    assert dict(r["attrs"]) == {"e": "click", "bv": "Chrome/1", "x": "3"}


def test_row_key_collisions_match_python(spark, odd_dir):
    events = _beacon_events(odd_dir)
    want = {}
    for key, evs in _by_key(events).items():
        distinct = {(e["sid"], e["timestamp"], e["page"], e["appid"], e["mid"], e["other"])
                    for e in evs}
        if len(distinct) >= 2:
            names = sorted({brute.expand(d[5]).get("e") for d in distinct} - {None})
            want[key] = (len(distinct), len({d[0] for d in distinct}), names)
    flat = beacons.flatten_beacons(read_table(spark, odd_dir, "beacon_lines"))
    got = {r["row_key"]: (r["distinct_events"], r["sessions"], list(r["event_names"]))
           for r in merge.row_key_collisions(flat).collect()}
    assert got == want


def test_event_lines_round_trip(spark, odd_dir):
    events = read_table(spark, odd_dir, "page_events")
    lines = event_lines.export_event_lines(events).withColumnRenamed("line", "value")
    parsed = event_lines.parse_event_lines(lines, keep=("row_key",))
    back = parsed.join(events.select("row_key", F.col("appid").alias("a"),
                                     F.col("mid").alias("m"), F.col("sid").alias("s"),
                                     F.col("timestamp").alias("t"), F.col("page").alias("p"),
                                     F.col("other").alias("o")), "row_key")
    bad = back.where(~F.col("ok") | (F.col("appid") != F.col("a")) | (F.col("mid") != F.col("m"))
                     | (F.col("sid") != F.col("s")) | (F.col("timestamp") != F.col("t"))
                     | (F.col("page") != F.col("p")) | (F.col("other") != F.col("o")))
    assert bad.count() == 0
    exported = lines.count()
    rejected = event_lines.render_event_lines(events).where(F.col("reason").isNotNull()).count()
    assert exported + rejected == events.count()


def test_read_event_lines_match_python(spark, odd_dir):
    want = []
    for r in brute.read_rows(table_path(odd_dir, "event_lines")):
        if r["value"] == "":
            continue
        raw, fields = brute.read_event_line(r["value"])
        want.append((raw, fields is not None, *(fields[c] if fields else None for c in
                                                ["appid", "mid", "sid", "timestamp", "page",
                                                 "event", "menu", "other"])))
    got = [tuple(r) for r in event_lines.read_event_lines(
        read_table(spark, odd_dir, "event_lines")).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def brute_day(ts):
    import datetime
    return (datetime.date(1970, 1, 1) + datetime.timedelta(days=ts // 86_400_000)) \
        .strftime("%Y%m%d")
