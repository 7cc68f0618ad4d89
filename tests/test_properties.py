"""Laws that hold for any input: partition-independence, count bounds, and
payload expansion against Python on generated documents."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagetrail.functions.json import expand_payload
from pagetrail.operators import modules, visitors
from pagetrail.sources.tables import read_table
from tests import brute


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repartitioning_changes_no_result(spark, odd_dir):
    events, apps = read_table(spark, odd_dir, "page_events"), read_table(spark, odd_dir, "apps")
    one = events.repartition(1)
    many = events.repartition(13, "mid")
    _same(visitors.daily_visitor_metrics(one, apps), visitors.daily_visitor_metrics(many, apps))
    _same(modules.module_blob(one, apps), modules.module_blob(many, apps))


def test_visitors_and_sessions_never_exceed_page_views(spark, odd_dir):
    events, apps = read_table(spark, odd_dir, "page_events"), read_table(spark, odd_dir, "apps")
    pv = visitors.daily_pageviews(events, apps)
    uv = visitors.daily_unique_visitors(events, apps)
    ss = visitors.daily_sessions(events, apps)
    joined = pv.join(uv, ["app_id", "day"]).join(ss, ["app_id", "day"])
    assert joined.count() == pv.count()
    assert joined.where((F.col("visitors") > F.col("pageviews"))
                        | (F.col("sessions") > F.col("pageviews"))).count() == 0


def test_module_hits_add_up_to_menu_events(spark, odd_dir):
    events, apps = read_table(spark, odd_dir, "page_events"), read_table(spark, odd_dir, "apps")
    hits = modules.module_visitor_hits(events, apps).agg(F.sum("hits")).first()[0]
    matched = (events.where(F.col("ctpmenu").isNotNull())
               .join(apps.select(F.col("app_url").alias("appid")).distinct(), "appid").count())
    assert hits == matched


# Generated payloads: keys that fold together under lower-casing, nested
# values, non-ASCII text, nulls and booleans.
_keys = st.sampled_from(["e", "E", "bv", "BV", "ctpmenu", "keyCode", "KeyCode", "sc", "x",
                         "é", "É", "名"])
_scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**12, 10**12),
                     st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=8))
_values = st.recursive(_scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(st.sampled_from(["a", "b", "y"]), inner,
                                                 max_size=3)), max_leaves=6)
_payloads = st.lists(st.tuples(_keys, _values), max_size=6)


def _text(pairs) -> str:
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" +
                          json.dumps(v, ensure_ascii=False, separators=(",", ":"))
                          for k, v in pairs) + "}"


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.too_slow,
                                                                  HealthCheck.function_scoped_fixture])
@given(st.lists(_payloads, min_size=1, max_size=8))
def test_payload_expansion_matches_python(spark, docs):
    texts = [_text(d) for d in docs]
    got = [dict(r[0]) for r in spark.createDataFrame([(t,) for t in texts], "other string")
           .select(expand_payload("other")).collect()]
    assert got == [brute.expand(t) for t in texts]


# Generated beacons (made up for the test): ids of the wrong type or
# missing, sessions without ids, pa arrays that mix objects with numbers,
# times as numbers, digit strings or junk, payloads that are not objects.
_sid = st.one_of(st.none(), st.integers(0, 10**13), st.text("ABC", min_size=1, max_size=3))
_t = st.one_of(st.integers(0, 2 * 10**12), st.sampled_from(["17", "x", "1.5"]), st.floats(0, 9))
_v = st.one_of(st.dictionaries(st.sampled_from(["e", "E", "bv", "ctpmenu"]),
                               st.text("ab☃", max_size=2), max_size=3),
               st.integers(0, 3))
_action = st.one_of(st.fixed_dictionaries({"t": _t, "p": st.text("/ab", max_size=3), "v": _v}),
                    st.integers(0, 5))
_session = st.builds(lambda sid, pa, keep: ({"sid": sid, "pa": pa} if keep else {"pa": pa}),
                     _sid, st.lists(_action, max_size=4), st.booleans())
_beacon = st.builds(
    lambda appid, mid, sessions: {k: v for k, v in
                                  (("appid", appid), ("mid", mid), ("sessions", sessions))
                                  if v != "-"},
    st.one_of(st.just("http://a"), st.just("-"), st.integers(0, 3)),
    st.one_of(st.just("m1"), st.just("-"), st.none()),
    st.lists(_session, max_size=3))


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.too_slow,
                                                                  HealthCheck.function_scoped_fixture])
@given(st.lists(_beacon, min_size=1, max_size=6), st.booleans())
def test_generated_beacons_flatten_like_python(spark, docs, spaced):
    from pagetrail.operators import beacons
    sep = (", ", ": ") if spaced else (",", ":")
    lines = [{"log_file": "f", "line_no": i + 1, "received_at": None,
              "value": json.dumps(d, ensure_ascii=False, separators=sep)}
             for i, d in enumerate(docs)]
    df = spark.createDataFrame([tuple(r.values()) for r in lines],
                               "log_file string, line_no bigint, received_at timestamp, "
                               "value string")
    expected = list(brute.outcomes(lines))
    cols = ["line_no", "session_pos", "action_pos", "sid", "timestamp", "page", "other"]
    want = sorted(tuple(r[c] for c in cols) for k, r in expected if k == "event")
    got = sorted(tuple(r[c] for c in cols) for r in beacons.flatten_beacons(df).collect())
    assert got == want
    rcols = ["line_no", "session_pos", "action_pos", "reason"]
    want_r = sorted((tuple(r[c] for c in rcols) for k, r in expected if k == "reject"),
                    key=repr)
    got_r = sorted((tuple(r[c] for c in rcols) for r in beacons.reject_bad_beacons(df)
                    .collect()), key=repr)
    assert got_r == want_r
