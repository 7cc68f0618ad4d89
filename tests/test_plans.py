"""Plan shape: no Python in the hot path, pruned scans, pushed filters,
broadcast dimension joins and partial aggregation."""

from pagetrail.functions.json import expand_payload
from pagetrail.operators import merge, modules, sessions, traffic, visitors
from pagetrail.operators.beacons import beacon_outcomes
from pagetrail.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_metrics_push_filter_and_prune_columns(spark, mid_dir):
    events, apps = read_table(spark, mid_dir, "page_events"), read_table(spark, mid_dir, "apps")
    plan = _plan(visitors.daily_pageviews(events, apps))
    assert "PushedFilters: [IsNotNull(e), EqualTo(e,pageload)" in plan
    scan = [line for line in plan.splitlines() if "page_events" in line and "ReadSchema" in line]
    assert scan and "other" not in scan[0] and "attrs" not in scan[0]
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "partial_count" in plan


def test_no_python_evaluation_in_core_jobs(spark, mid_dir):
    events, apps = read_table(spark, mid_dir, "page_events"), read_table(spark, mid_dir, "apps")
    lines = read_table(spark, mid_dir, "beacon_lines")
    for df in [beacon_outcomes(lines), visitors.daily_visitor_metrics(events, apps),
               modules.module_blob(events, apps), sessions.session_summary(events, apps),
               sessions.inactivity_sessions(events, apps),
               traffic.top_pages_per_app_day(events, apps)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "FlatMapGroupsInPandas" not in plan


def test_top_k_limits_groups_before_the_shuffle(spark, mid_dir):
    events, apps = read_table(spark, mid_dir, "page_events"), read_table(spark, mid_dir, "apps")
    df = traffic.top_visitors_per_app(events, apps)
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in logical


def test_merge_is_one_shuffle_on_the_row_key(spark, small_dir):
    lines = read_table(spark, small_dir, "beacon_lines")
    from pagetrail.operators.beacons import events_of
    df = merge.merge_events_by_key(events_of(beacon_outcomes(lines)))
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") <= 1


def test_payloads_are_parsed_once_to_expand_them(spark):
    df = spark.createDataFrame([('{"E": "click", "sc": {"x": 1.50}}',)], "other string")
    plan = df.select(expand_payload("other"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(b,ArrayType(MapType") == 1
