"""Beacon flattening, refusals and collector health against plain Python."""

import collections
import os

import pytest

from pagetrail.operators import beacons
from pagetrail.sources.tables import read_table, table_path
from tests import brute

FLAT_COLS = ["log_file", "line_no", "session_pos", "action_pos", "appid", "mid", "sid",
             "timestamp", "page", "other"]


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_flatten_and_rejects_match_python(spark, which):
    base = os.path.join(os.environ["TEST_DATA_DIR"], which)
    lines = brute.read_rows(table_path(base, "beacon_lines"))
    expected = list(brute.outcomes(lines))
    want_events = sorted(tuple(r[c] for c in FLAT_COLS) for k, r in expected if k == "event")
    want_rejects = sorted(tuple(r[c] for c in ["log_file", "line_no", "session_pos",
                                               "action_pos", "reason"])
                          for k, r in expected if k == "reject")
    df = read_table(spark, base, "beacon_lines")
    assert _rows(beacons.flatten_beacons(df), FLAT_COLS) == want_events
    got_rejects = _rows(beacons.reject_bad_beacons(df),
                        ["log_file", "line_no", "session_pos", "action_pos", "reason"])
    assert got_rejects == want_rejects


def test_ingest_quality_matches_python(spark, odd_dir):
    lines = brute.read_rows(table_path(odd_dir, "beacon_lines"))
    per_file = collections.defaultdict(collections.Counter)
    for line in lines:
        c = per_file[line["log_file"]]
        c["lines"] += 1
        c["empty_lines"] += line["value"] == ""
    for kind, r in brute.outcomes(lines):
        c = per_file[r["log_file"]]
        if kind == "reject" and r["session_pos"] is None:
            c["bad_lines"] += 1
        elif kind == "reject" and r["action_pos"] is not None:
            c["refused_actions"] += 1
        elif kind == "session":
            c["sessions"] += 1
        elif kind == "event":
            c["events"] += 1
    got = {r["log_file"]: r for r in beacons.ingest_quality_by_file(
        read_table(spark, odd_dir, "beacon_lines")).collect()}
    assert set(got) == set(per_file)
    for f, c in per_file.items():
        for k in ["lines", "empty_lines", "bad_lines", "sessions", "refused_actions", "events"]:
            assert got[f][k] == c[k], (f, k)


def test_duplicate_beacons_match_python(spark, odd_dir):
    lines = brute.read_rows(table_path(odd_dir, "beacon_lines"))
    groups = collections.defaultdict(list)
    for line in lines:
        if line["value"].strip(" \t\r\n\f\v") != "":
            groups[line["value"]].append(line["received_at"])
    import hashlib
    want = sorted((hashlib.md5(v.encode()).hexdigest(), len(ts)) for v, ts in groups.items()
                  if len(ts) >= 2)
    got = sorted((r["value_md5"], r["copies"]) for r in beacons.duplicate_beacons(
        read_table(spark, odd_dir, "beacon_lines")).collect())
    assert got == want


def test_line_event_stats_agree_with_flattening(spark, odd_dir):
    lines = read_table(spark, odd_dir, "beacon_lines")
    stats = {(r["log_file"], r["line_no"]): (r["events"], r["max_event_ts"])
             for r in beacons.line_event_stats(lines).collect()}
    counted = collections.Counter()
    newest = {}
    for r in beacons.flatten_beacons(lines).collect():
        key = (r["log_file"], r["line_no"])
        counted[key] += 1
        newest[key] = max(newest.get(key, r["timestamp"]), r["timestamp"])
    for key, (n, ts) in stats.items():
        assert n == counted.get(key, 0)
        assert ts == newest.get(key)


def test_made_up_beacons_cover_every_refusal(spark):
    # Made-up lines for the test: one per refusal rule and accepted shape.
    lines = [
        '{"appid":"a","mid":"m","sessions":[{"sid":1,"pa":[{"t":5,"p":"\\/x","v":{"e":"pageload"}}]}]}',
        "",
        "   ",
        "﻿{\"appid\":\"a\"}",
        '{"appid":"a","mid":"m","sessions":[{"sid":1',
        '{"mid":"m","sessions":[]}',
        '{"appid":7,"mid":"m"}',
        '{"appid":"a","sessions":[]}',
        '{"appid":"a","mid":"m","sessions":[{"pa":[]},{"sid":null,"pa":[]},{"sid":"s","pa":[]},'
        '{"sid":"s","pa":[1,2]},{"sid":"s","pa":[{"t":"x","v":{}},{"t":"12","v":3},'
        '{"t":"13","v":{"a":[{"e":1}]}},4,{"t":1.5,"v":{}}]}]}',
        '{"wrap":{"appid":"a","mid":"m","sessions":[]}}',
    ]
    rows = [("f", i + 1, None, v) for i, v in enumerate(lines)]
    df = spark.createDataFrame(rows, "log_file string, line_no bigint, received_at timestamp, "
                                     "value string")
    flat = _rows(beacons.flatten_beacons(df), ["line_no", "session_pos", "action_pos", "sid",
                                               "timestamp", "page", "other"])
    assert flat == [(1, 0, 0, "1", 5, "/x", '{"e":"pageload"}'),
                    (9, 4, 2, "s", 13, None, '{"a":[{"e":1}]}')]
    rejects = _rows(beacons.reject_bad_beacons(df),
                    ["line_no", "session_pos", "action_pos", "reason"])
    assert rejects == sorted([
        (3, None, None, "bad_json"), (4, None, None, "bad_json"), (5, None, None, "bad_json"),
        (6, None, None, "no_appid"), (7, None, None, "no_appid"), (8, None, None, "no_mid"),
        (9, 0, None, "no_sid"), (9, 1, None, "no_sid"), (9, 4, 0, "bad_t"),
        (9, 4, 1, "bad_v"), (9, 4, 4, "bad_t"), (10, None, None, "no_appid")])


def test_lines_that_only_look_like_beacons(spark):
    # Lines made up for the test: near misses of JSON, payloads sent as text, numbers to keep.
    head = '{"appid":"a","mid":"m","sessions":[{"sid":%s,"pa":[%s]}]}'
    good = head % (1, '{"t":1,"p":"/x","v":{"e":"pageload"}}')
    lines = [good, good + " junk", good + good, good.replace('"', "'"), good.replace(":1,", ":NaN,"),
             head % (2, r'{"t":1,"v":"{\"e\":\"pageload\"}"}'),
             head % (3, r'"{\"t\":1}",{"t":2,"v":{}}'), head % (4, '{"t":"' + "9" * 20 + '","v":{}}'),
             head % ("1e21", '{"t":1,"p":"{p","v":{"a":1.10,"b":[1e3,{"{c":-0.50}],"s":"x, 1.50"}}'),
             head % ("2.50", '{"t":1,"v":{"n":12345678901234567890.123456789,"s":"{\\"k\\":1}"}}'),
             good.replace('"a"', "1.5")]
    rows = [{"log_file": "f", "line_no": i, "received_at": None, "value": v}
            for i, v in enumerate(lines)]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], "log_file string, "
                               "line_no bigint, received_at timestamp, value string")
    expected = list(brute.outcomes(rows))
    got = {tuple(r[c] for c in FLAT_COLS) for r in beacons.flatten_beacons(df).collect()}
    assert got == {tuple(r[c] for c in FLAT_COLS) for k, r in expected if k == "event"}
    cols = ["line_no", "reason"]
    assert _rows(beacons.reject_bad_beacons(df), cols) == sorted(
        tuple(r[c] for c in cols) for k, r in expected if k == "reject")
    assert len(got) == 3


def test_event_times_are_read_from_numbers_and_digits(spark):
    # A made-up beacon whose times are numbers, digits as text, and neither.
    times = ["12", '"0013"', "1.5", '"1e3"', '"99999999999999999999"', '"9223372036854775807"', "null"]
    actions = ",".join(f'{{"t":{t},"p":"/p","v":{{}}}}' for t in times)
    line = f'{{"appid":"a","mid":"m","sessions":[{{"sid":"s","pa":[{actions}]}}]}}'
    lines = spark.createDataFrame([("f", 1, line)], "log_file string, line_no bigint, value string") \
        .selectExpr("*", "timestamp_millis(0) as received_at")
    flat = beacons.flatten_beacons(lines)
    assert [r["timestamp"] for r in flat.orderBy("action_pos").collect()] == [12, 13, 2 ** 63 - 1]
    stats = beacons.line_event_stats(lines)
    assert stats.select("events", "max_event_ts").first() == (3, 2 ** 63 - 1)
    # Each time is read as a number at once, not through its text.
    plan = stats._jdf.queryExecution().analyzed().toString()
    assert "try_variant_get" in plan
