"""Worked examples of the beacon format, run through the Spark jobs."""

import hashlib
import json

from pagetrail.functions.columns import event_day, local_day, row_key
from pagetrail.functions.json import expand_payload
from pagetrail.operators import event_lines, merge

APP = "http://83.24.113.34"
VISITOR = "6aefcb9e-f2a5-5d86-33ea-f7b1359c2437"


def _beacon_text() -> str:
    """A pretty-printed beacon with numeric ids and slashes written as \\/."""
    doc = {"appid": APP, "mid": VISITOR, "sessions": [
        {"sid": 1447029967035, "pa": [
            {"t": 1447029967037, "p": "/cmas/logon.jsp",
             "v": {"e": "pageload", "viewport": [1676, 929]}},
            {"t": 1447029967207, "p": "/cmas/logon.jsp", "v": {"e": "mousemove"}},
            {"t": 1447029967389, "p": "/cmas/logon.jsp", "v": {"e": "resize"}}]},
        {"sid": 1447029967059, "pa": [
            {"t": 1447029967068, "p": "/cmas/index2.jsp", "v": {"e": "pageload"}},
            {"t": 1447029967097, "p": "/cmas/index2.jsp",
             "v": {"e": "mousemove", "ctpmenu": "任意菜单"}}]}]}
    return json.dumps(doc, indent=4, ensure_ascii=False).replace("/", "\\/")


def test_scalar_and_nested_attributes(spark):
    df = spark.createDataFrame([('{"e":"keyup","keyCode":18,"ctrlKey":false}',),
                                ('{"sc":{"x":1402,"y":890,"xp":11454,"yp":10974}}',)],
                               "other string")
    got = [dict(r[0]) for r in df.select(expand_payload("other")).collect()]
    assert got == [{"e": "keyup", "keycode": "18", "ctrlkey": "false"},
                   {"sc": '{"x":1402,"y":890,"xp":11454,"yp":10974}'}]


PAGE = "/cmas/servlet/CSReqServlet"


def test_row_key_golden_value(spark):
    df = spark.createDataFrame([("http://82.200.46.140", "d418500a-1596-af34-f4a1-74dd215508fb",
                                 PAGE, 1444272812234)], "a string, m string, p string, t bigint")
    (key,) = df.select(row_key("a", "m", "p", "t")).first()
    page_part = hashlib.md5(PAGE.encode("utf-8")).hexdigest().upper()
    assert key == ("A5820AFF18FF3363A73AE6156D71D274" "BD7E837778C911BF69111B27F22B4B7F"
                   + page_part + "1444272812234")


def test_days_follow_the_requested_zone(spark):
    df = spark.createDataFrame([(1447084800000,)], "t bigint")
    utc, shanghai = df.select(event_day("t"), local_day("t", "Asia/Shanghai")).first()
    assert (utc, shanghai) == ("20151109", "20151110")
