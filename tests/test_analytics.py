"""Graphs, approximate aggregates, funnels and skew-safe sessionisation."""

import collections
import random

import duckdb
import numpy as np

from pagetrail.operators import approx, graph, sessions
from pagetrail.operators.apps import app_lookup
from pagetrail.operators.visitors import DAILY_UNIQUE_VISITORS_SQL
from pagetrail.plans import runs
from pagetrail.sources.tables import read_table, table_path
from tests import brute


def _exact_pagerank(edges):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = collections.Counter()
    for u, _, w in edges:
        out[u] += w
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[ix[v], ix[u]] += w / out[u]
    for u in nodes:
        if out[u] == 0:
            m[:, ix[u]] += 1.0 / n
    a = np.eye(n) - 0.85 * m
    r = np.linalg.solve(a, np.full(n, 0.15 / n))
    return {u: r[ix[u]] for u in nodes}


def test_page_rank_solves_the_linear_system(spark, mid_dir):
    got = runs.page_rank_per_app(spark, mid_dir).collect()
    edges = collections.defaultdict(list)
    for r in runs.page_transitions(spark, mid_dir).collect():
        edges[r["app_id"]].append((r["from_page"], r["to_page"], r["moves"]))
    by_app = collections.defaultdict(dict)
    for r in got:
        by_app[r["app_id"]][r["page"]] = r["rank"]
    assert set(by_app) == set(edges)
    for app, es in edges.items():
        exact = _exact_pagerank(es)
        assert set(exact) == set(by_app[app])
        for page, rank in exact.items():
            assert abs(by_app[app][page] - rank) < 1e-9
        assert abs(sum(by_app[app].values()) - 1.0) < 1e-9


def test_pages_without_links_share_their_rank(spark):
    edges = [(1, "a", "b", 3), (1, "a", "c", 1), (1, "b", "b", 2), (2, "x", "y", 1)]
    got = {(r["g"], r["node"]): r["rank"] for r in graph.page_rank(
        spark.createDataFrame(edges, "g int, src string, dst string, w int")).collect()}
    want = dict.fromkeys(got, 0.3)
    size = {1: 3, 2: 2}
    for _ in range(300):
        spread = {g: sum(want[g, n] for n in ns) for g, ns in ((1, "c"), (2, "y"))}
        new = {(g, n): (0.15 + 0.85 * spread[g]) / size[g] for g, n in want}
        for g, s, d, w in edges:
            new[g, d] += 0.85 * want[g, s] * w / sum(e[3] for e in edges if e[:2] == (g, s))
        want = new
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_session_windows_match_a_walk(spark):
    r = random.Random(3)
    rows = [("u", r.choice("ab"), r.choice(["s", "S"]), r.randrange(0, 3000) * 60_000,
             r.choice(["pageload", None])) for _ in range(150)]
    events = spark.createDataFrame(rows + [("u", "c", "s", k, "x") for k in (0, 1_800_000, 3_600_001)],
                                   "appid string, mid string, sid string, timestamp bigint, e string")
    apps = spark.createDataFrame([(7, "n", "u", 1)], "app_id bigint, app_name string, "
                                                     "app_url string, department_id int")
    want = {}
    for _, mid, sid, t, e in sorted(events.collect(), key=lambda x: x[3]):
        windows = want.setdefault((mid, sid), [])
        if not windows or t - windows[-1][1] > 1_800_000:
            windows.append([t, t, 0, 0])
        windows[-1][1:] = [t, windows[-1][2] + 1, windows[-1][3] + (e == "pageload")]
    got = {(x["mid"], x["sid"], x["window_no"]): x
           for x in sessions.session_windows_by_sid(events, apps).collect()}
    assert len(got) == sum(map(len, want.values()))
    for (mid, sid), windows in want.items():
        for i, w in enumerate(windows):
            x = got[mid, sid, i + 1]
            assert [x["start_ts"], x["end_ts"], x["events"], x["pageviews"]] == w
            assert x["windows"] == len(windows)
            assert x["pause_ms"] == (w[0] - windows[i - 1][1] if i else None)


def test_identity_components_match_union_find(spark, odd_dir):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_sid = collections.defaultdict(set)
    for r in brute.read_rows(table_path(odd_dir, "page_events")):
        parent.setdefault(r["mid"], r["mid"])
        by_sid[r["sid"]].add(r["mid"])
    for mids in by_sid.values():
        mids = sorted(mids)
        for m in mids[1:]:
            a, b = find(mids[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = collections.defaultdict(list)
    for m in parent:
        comps[find(m)].append(m)
    want = {m: (min(ms), len(ms)) for ms in comps.values() for m in ms}
    got = {r["mid"]: (r["component"], r["size"])
           for r in runs.visitor_identity_components(spark, odd_dir).collect()}
    assert got == want


def _duck(base):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["page_events", "apps"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con


def test_approx_distinct_within_bounds(spark, mid_dir):
    con = _duck(mid_dir)
    exact = {(a, d): v for a, d, v in con.execute(DAILY_UNIQUE_VISITORS_SQL).fetchall()}
    got = {(r["app_id"], r["day"]): r["visitors_est"]
           for r in runs.approx_daily_unique_visitors(spark, mid_dir).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v + 2
    per_app = {r["app_id"]: r for r in runs.approx_distinct_pages_per_app(spark, mid_dir)
               .collect()}
    lookup = ("(SELECT app_url AS appid, max(app_id) AS app_id FROM apps "
              "WHERE app_url IS NOT NULL GROUP BY app_url)")
    for app, pages, mids in con.execute(
            f"SELECT l.app_id, count(DISTINCT page), count(DISTINCT mid) FROM page_events e "
            f"JOIN {lookup} l USING (appid) WHERE e = 'pageload' GROUP BY 1").fetchall():
        assert abs(per_app[app]["pages_est"] - pages) <= 0.05 * pages + 2
        assert abs(per_app[app]["visitors_est"] - mids) <= 0.05 * mids + 2


def test_dwell_quantiles_within_rank_bounds(spark, mid_dir):
    dwell = collections.defaultdict(list)
    events, apps = read_table(spark, mid_dir, "page_events"), read_table(spark, mid_dir, "apps")
    for r in sessions.dwell_times(events).join(app_lookup(apps), "appid").collect():
        dwell[r["app_id"]].append(r["dwell_ms"])
    got = {r["app_id"]: r for r in approx.approx_dwell_quantiles(events, apps).collect()}
    assert got.keys() == dwell.keys()
    for app, vals in dwell.items():
        arr = np.array(vals)
        n = len(arr)
        assert got[app]["n"] == n
        for q, col in [(0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")]:
            v = got[app][col]
            assert (arr < v).sum() <= q * n + 0.01 * n
            assert (arr <= v).sum() >= q * n - 0.01 * n


def test_gap_sessions_split_by_buckets_equal_one_window(spark, odd_dir):
    events = read_table(spark, odd_dir, "page_events").select("appid", "mid", "timestamp")
    coarse = sessions.gap_session_starts(events, ["appid", "mid"], 1_800_000,
                                         bucket_ms=10 * 86_400_000)
    fine = sessions.gap_session_starts(events, ["appid", "mid"], 1_800_000, bucket_ms=600_000)
    a = coarse.groupBy("appid", "mid", "session_start").count()
    b = fine.groupBy("appid", "mid", "session_start").count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_funnel_matches_python(spark, mid_dir):
    events = read_table(spark, mid_dir, "page_events")
    apps = read_table(spark, mid_dir, "apps")
    app_id, steps = sessions.funnel_defaults(events, apps)
    got = [(r["step"], r["page"], r["sessions"])
           for r in runs.funnel_conversion(spark, mid_dir).orderBy("step").collect()]
    urls = {r["app_url"] for r in brute.read_rows(table_path(mid_dir, "apps"))
            if r["app_id"] == app_id}
    loads = collections.defaultdict(list)
    for r in brute.read_rows(table_path(mid_dir, "page_events")):
        if r["e"] == "pageload" and r["appid"] in urls:
            loads[(r["mid"], r["sid"])].append(((r["timestamp"], r["row_key"]), r["page"]))
    counts = [0] * len(steps)
    for evs in loads.values():
        evs.sort()
        at = None
        for k, page in enumerate(steps):
            nxt = [o for o, p in evs if p == page and (at is None or o > at)]
            if not nxt:
                break
            at = nxt[0]
            counts[k] += 1
    assert got == [(k + 1, p, counts[k]) for k, p in enumerate(steps)]


def test_next_row_across_buckets_equals_one_window(spark, odd_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    loads = read_table(spark, odd_dir, "page_events").where(F.col("e") == "pageload") \
        .select("appid", "mid", "sid", "page", "timestamp", "row_key")
    w = Window.partitionBy("appid", "mid", "sid").orderBy("timestamp", "row_key")
    plain = loads.select("*", F.lead("page").over(w).alias("next_page"),
                         F.lead("timestamp").over(w).alias("next_timestamp"))
    split = sessions.with_next(loads, ["appid", "mid", "sid"], ["page", "timestamp"],
                               bucket_ms=60_000)
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0
