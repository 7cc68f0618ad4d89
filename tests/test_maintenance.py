"""Erasing visitors, refreshing archives and the nightly run, against plain Python and DuckDB."""

import datetime
import hashlib
import json
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from pagetrail.operators import approx
from pagetrail.plans import archive, erasure, nightly, refresh, runs
from pagetrail.sources.tables import SCHEMAS, Tables


def _without(value, mids):
    """Cut one occurrence after another, with one comma beside it."""
    again = True
    while again:
        again = False
        for mid in mids:
            at = value.find(mid)
            while at > 0:
                end = at + len(mid)
                if value[at - 1] in ',"' and value[end:end + 1] in (",", '"'):
                    if value[end] == ",":
                        end += 1
                    elif value[at - 1] == ",":
                        at -= 1
                    value, again = value[:at] + value[end:], True
                    break
                at = value.find(mid, at + 1)
    return value


def test_ids_leave_archived_documents(spark):
    values = ['{"m":[2,"a,b,c"]}', '"b"', '"b,b,b"', '"b,a,b"', '"ab,b"', '"b,bb,b,x"', '"b.c,b"', "b,b",
              '{"b":[1,"b"]}', '"a', '"b.c,b.c,b,z,b"', None]
    got = [r[0] for r in spark.createDataFrame(list(enumerate(values)), "i int, v string").orderBy("i")
           .select(erasure.without_members("v", ["b", "b.c"])).collect()]
    assert got == [v and _without(v, ["b", "b.c"]) for v in values]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_refreshed_numbers_match_a_full_recount(spark, request, scratch, folder):
    base = request.getfixturevalue(folder)
    t = Tables(spark, base)
    target = runs._copy_of(spark, t.archive_numeric(), f"{scratch}/archive")
    changes = refresh.refresh_archived_metrics(spark, t.page_events(), t.apps(), target, f"{scratch}/1")
    got = spark.read.schema(archive.NUMERIC_SCHEMA).parquet(target).collect()

    db = duckdb.connect()
    db.execute("SET TimeZone = 'UTC'")
    for name in ("page_events", "apps", "archive_numeric"):
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{base}/{name}.parquet'")
    fresh = {(n, a, d): v for n, a, d, v in
             db.execute(archive._METRICS_SQL.format(day_filter="")).fetchall()}
    seen = dict(((a, d), w) for a, d, w in db.execute("""
        SELECT l.app_id, strftime(epoch_ms(e.timestamp), '%Y%m%d'), max(written_at)
        FROM page_events e JOIN (SELECT app_url, max(app_id) AS app_id FROM apps
                                 WHERE app_url IS NOT NULL GROUP BY 1) l ON app_url = appid
        GROUP BY 1, 2""").fetchall())
    names = {"pageview", "uniquevisitor", "session", "IE6", "IE7", "IE8", "IE9", "IE11", "Chrome",
             "browser_unknown"}
    old = db.execute("SELECT name, app_id, date1, period, ts_archived, value FROM archive_numeric").fetchall()
    want, renewed = [], 0
    for name, app, day, period, at, value in old:
        late = seen.get((app, day))
        if name in names and period == 1 and late and late.replace(tzinfo=None) > at.replace(tzinfo=None):
            value, renewed = fresh.get((name, app, day), 0), renewed + 1
        want.append((name, app, day, period, value))
    known = {r[:4] for r in old}
    added = [(n, a, d, 1, v) for (n, a, d), v in fresh.items() if (n, a, d, 1) not in known]
    assert sorted((r["name"], r["app_id"], r["date1"], r["period"], r["value"]) for r in got) == \
        sorted(want + added)
    assert changes.count() == renewed + len(added) > 0
    assert refresh.refresh_archived_metrics(
        spark, t.page_events(), t.apps(), target, f"{scratch}/2").count() == 0


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_range_estimates_stay_within_the_error(spark, request, folder):
    base = request.getfixturevalue(folder)
    t = Tables(spark, base)
    url = {r["app_url"]: r["app_id"] for r in t.apps().orderBy("app_id").collect()}
    visits = {}
    for r in t.page_events().where("e = 'pageload'").select(
            "appid", "mid", F.date_format(F.timestamp_millis("timestamp"), "yyyyMMdd").alias("d")) \
            .distinct().collect():
        if r["appid"] in url:
            visits.setdefault((url[r["appid"]], r["d"]), set()).add(r["mid"])
    label = lambda d: d.strftime("%Y%m%d")
    ranges = approx.day_ranges("20250602", "20250629", (7, 14, 28))
    assert len(ranges) == 22 + 15 + 1
    want = {}
    for first, last in ranges:
        a, b = (datetime.datetime.strptime(x, "%Y%m%d") for x in (first, last))
        n = (b - a).days + 1
        for app in set(url.values()):
            now, before = [set().union(*[visits.get((app, label(a + datetime.timedelta(i))), set())
                                         for i in days]) for days in (range(n), range(-n, 0))]
            if now:
                want[app, first, last] = now, before
    got = {(r["app_id"], r["first_day"], r["last_day"]): r
           for r in runs.visitor_range_estimates(spark, base).collect()}
    assert set(got) == set(want)
    for key, (now, before) in want.items():
        assert abs(got[key]["visitors_est"] - len(now)) <= 0.05 * len(now) + 2
        assert abs(got[key]["returning_est"] - len(now & before)) <= 0.05 * len(now | before) + 2


def _plain(url):
    url = re.sub("[A-Z]", lambda m: m[0].lower(), url.strip(" "))
    return re.sub("^https?://", "", url, count=1).rstrip("/")


def _repaired(rows, urls):
    """Plain statement of the repair over rows as dicts, by row key."""
    meant, out = {}, {}
    for url in set(urls):
        meant.setdefault(_plain(url), []).append(url)
    md5 = lambda text: hashlib.md5(text.encode()).hexdigest().upper()
    for r in sorted(rows, key=lambda r: (r["written_at"], r["row_key"].encode())):
        r = dict(r)
        fits = meant.get(_plain(r["appid"]), [])
        if r["appid"] not in urls and _plain(r["appid"]) and len(fits) == 1:
            r["appid"] = fits[0]
            r["row_key"] = md5(r["appid"]) + md5(r["mid"]) + md5(r["page"]) + str(r["timestamp"])
        before = out.setdefault(r["row_key"], r)
        attrs = {**(before["attrs"] or {}), **(r["attrs"] or {})}
        before.update({k: v for k, v in r.items() if v is not None}, attrs=attrs)
    return out
