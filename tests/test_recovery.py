"""Wrapped beacons, and log files that are loaded whole or not at all."""

import json
import os
import re

import pytest

from pagetrail.operators import wrapped
from pagetrail.plans import runs
from pagetrail.sources.tables import read_table, table_path
from tests import brute

LINES = "log_file string, line_no bigint, received_at timestamp, value string"
COLS = ["log_file", "line_no", "beacon_pos", "session_pos", "action_pos", "appid", "mid", "sid",
        "timestamp", "page", "other"]


def _expected(lines):
    events, refused = [], []
    for line in brute.wrapped(lines):
        for kind, r in brute.outcomes([line]):
            r["beacon_pos"] = line["beacon_pos"]
            if kind == "event":
                events.append(tuple(r[c] for c in COLS))
            elif kind == "reject":
                refused.append((r["line_no"], r["beacon_pos"], r["reason"]))
    return sorted(events), sorted(refused)


def _envelopes():
    """Invented envelopes around invented beacons."""
    act = lambda t, **v: {"t": t, "p": f"/p{t}", "v": {"e": "click", **v}}
    one = {"sid": "s1", "pa": [act(1, n=[1, {"sessions": [9]}], s="[x {y"), act(2), {"t": "x"}]}
    two = {"sid": 2, "pa": [act(3), 5, act(4, q="\"sessions\"", z="中\U0001f600")]}
    docs = [
        {"w": {"appid": "A", "mid": "M", "sessions": [one, two]}},
        {"appid": "top", "mid": "M0", "sessions": [two], "more": [[{"mid": "M1", "sessions": [one]}],
                                                                {"appid": 7, "sessions": [two]}]},
        {"w": json.dumps({"appid": "A", "mid": "M", "sessions": [one]})},
        {"w": json.dumps([{"appid": "A", "mid": "M", "sessions": [one]}])},
        {"appid": "A", "w": {"sessions": [one]}},
        {"mid": "M", "w": [{"sessions": [one]}, {"appid": "B", "sessions": {"sessions": [two]}}]},
        {"appid": "A", "mid": "M", "sessions": [{"sid": 1, "x": {"sessions": [one]}}]},
        {"appid": "A", "mid": "M", "sessions": {"sessions": [one]}},
        {"appid": "A", "mid": "M", "Sessions": [one], "d": {"d": {"d": {"sessions": []}}}},
    ]
    texts = [json.dumps(d) for d in docs] + [json.dumps(d, ensure_ascii=False, indent=1).replace(
        "\n", " ") for d in docs] + ["", " ", "[1]", '{"w":{"sessions":[', '{"a":{"sessions":[1.50]}}']
    texts.append(texts[0])
    return [{"log_file": "f", "line_no": i, "received_at": None, "value": t}
            for i, t in enumerate(texts)]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_wrapped_beacons_of_the_logs(spark, which):
    base = os.path.join(os.environ["TEST_DATA_DIR"], which)
    events, _ = _expected(brute.read_rows(table_path(base, "beacon_lines")))
    found = runs.recover_wrapped_beacons(spark, base)
    assert sorted(tuple(r[c] for c in COLS) for r in found.collect()) == events


def test_no_lines_hold_no_wrapped_beacons(spark):
    assert wrapped.wrapped_outcomes(spark.createDataFrame([], LINES)).count() == 0


def _objects(value):
    """All ``e``-like members of a JSON value at any depth, as pairs."""
    if isinstance(value, _Members):
        for k, v in value:
            yield k, v
            yield from _objects(v)
    elif isinstance(value, list):
        for v in value:
            yield from _objects(v)


class _Members(list):
    """An object's members, repeated names included."""


def _parse(text):
    try:
        value = json.loads(text, object_pairs_hook=_Members)
    except ValueError:
        return None
    return value if isinstance(value, _Members) else None


def _unshifted(line):
    line = line.removesuffix("\r")
    parts = line.split(",", 7)
    if len(parts) < 8 or not re.fullmatch("-?[0-9]+", parts[3]) or _parse(parts[7]) is not None:
        return None
    appid, mid, sid, ts, rest = line.split(",", 4)
    for at in [m.start() for m in re.finditer(r",\{", rest)]:
        payload = _parse(rest[at + 1:])
        if payload is None:
            continue
        menus = [v for k, v in _objects(payload) if k == "ctpmenu"]
        menu = menus[0] if len(menus) == 1 and isinstance(menus[0], str) else ""
        head = rest[:at]
        if not head.endswith("," + menu):
            return None
        head = head[:len(head) - len(menu) - 1]
        cut = head.rfind(",List(") if head.endswith(")") else -1
        cut = head.rfind(",") if cut < 0 else cut
        if cut < 0:
            return None
        return appid, mid, sid, int(ts), head[:cut], head[cut + 1:], menu, rest[at + 1:]
    return None
