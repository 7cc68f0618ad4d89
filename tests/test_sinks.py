"""Insert-only archives, the page catalogue and the report jobs."""

import datetime
import json

from pagetrail.operators import modules, visitors
from pagetrail.plans import archive, reports
from pagetrail.sources.tables import read_table, table_path
from tests import brute

RUN = datetime.datetime(2025, 7, 1, 3, 0, 0, tzinfo=datetime.timezone.utc)


def _copy(spark, base, name, path):
    read_table(spark, base, name).write.parquet(path)
    return path


def test_visitor_report_appends_only_new_keys_and_reruns_add_nothing(spark, scratch, mid_dir):
    events, apps = read_table(spark, mid_dir, "page_events"), read_table(spark, mid_dir, "apps")
    catalog = _copy(spark, mid_dir, "page_catalog", f"{scratch}/catalog")
    target = _copy(spark, mid_dir, "archive_numeric", f"{scratch}/archive")
    before = {(r["name"], r["app_id"], r["date1"]): (r["value"], r["ts_archived"])
              for r in read_table(spark, mid_dir, "archive_numeric").collect()}
    added = reports.visitor_report(spark, events, apps, catalog, target, f"{scratch}/run1", RUN)
    after = spark.read.schema(archive.NUMERIC_SCHEMA).parquet(target)
    rows = {(r["name"], r["app_id"], r["date1"]): (r["value"], r["ts_archived"])
            for r in after.collect()}
    assert after.count() == len(rows)          # one row per key
    for key, old in before.items():             # archived values never change
        assert rows[key] == old
    metrics = {(r["name"], r["app_id"], r["day"]): r["value"]
               for r in visitors.daily_visitor_metrics(events, apps).collect()}
    for key, value in metrics.items():
        if key not in before:
            assert rows[key][0] == value
    assert added.count() == len(set(metrics) - set(before))
    assert {r["ts_archived"] for r in added.collect()} == {RUN.replace(tzinfo=None)}
    again = reports.visitor_report(spark, events, apps, catalog, target, f"{scratch}/run2", RUN)
    assert again.count() == 0
    assert spark.read.parquet(catalog).count() == \
        spark.read.parquet(catalog).distinct().count()
    assert spark.read.parquet(f"{scratch}/run1/unknown_apps").count() > 0


def test_module_report_checks_the_blob_archive_itself(spark, scratch, mid_dir):
    events, apps = read_table(spark, mid_dir, "page_events"), read_table(spark, mid_dir, "apps")
    target = _copy(spark, mid_dir, "archive_blob", f"{scratch}/blobs")
    n0 = spark.read.parquet(target).count()
    added = reports.module_report(spark, events, apps, target, f"{scratch}/m1", RUN)
    n1 = spark.read.parquet(target).count()
    assert n1 == n0 + added.count()
    assert reports.module_report(spark, events, apps, target, f"{scratch}/m2", RUN).count() == 0
    for r in added.collect():
        doc = json.loads(r["value"])        # every new document is valid JSON
        assert list(doc) == sorted(doc, key=lambda m: m.encode("utf-8"))


def test_module_blob_is_valid_json_with_awkward_menus(spark):
    # Made-up module events: quotes, a backslash, a comma, an emoji, an empty menu.
    rows = [("u", "m1", 1, "pageload", 'Say "hi"'), ("u", "m2", 2, "click", "a\\b"),
            ("u", "m1", 3, "click", "x, y"), ("u", "m3", 4, "click", "📊 D"),
            ("u", "m2", 5, "click", ""), ("u", "m1", 6, "click", "")]
    events = spark.createDataFrame(rows, "appid string, mid string, timestamp bigint, "
                                         "e string, ctpmenu string")
    apps = spark.createDataFrame([(7, "n", "u", 1)], "app_id bigint, app_name string, "
                                                    "app_url string, department_id int")
    (blob,) = modules.module_blob(events, apps).collect()
    assert json.loads(blob["blob"]) == {"": [2, "m1,m2"], 'Say "hi"': [1, "m1"],
                                        "a\\b": [1, "m2"], "x, y": [1, "m1"], "📊 D": [1, "m3"]}
    assert "📊" in blob["blob"]


def test_repair_keeps_first_archived_document(spark, scratch, odd_dir):
    target = _copy(spark, odd_dir, "archive_blob", f"{scratch}/blobs")
    repaired = archive.repair_blob_archive(spark, target, f"{scratch}/stage").collect()
    want = {}
    for r in brute.read_rows(table_path(odd_dir, "archive_blob")):
        key = (r["name"], r["app_id"], r["date1"], r["period"])
        cand = (r["ts_archived"], r["value"].encode("utf-8"))
        if key not in want or cand < want[key][0]:
            want[key] = (cand, r["value"])
    got = {(r["name"], r["app_id"], r["date1"], r["period"]): r["value"] for r in repaired}
    assert got == {k: v for k, (_, v) in want.items()}


def test_sink_errors_propagate(spark, scratch):
    import os
    from pagetrail.session import local_path
    pairs = spark.createDataFrame([("/p", 1)], "page_url string, app_id bigint")
    os.makedirs(local_path(scratch), exist_ok=True)
    with open(os.path.join(local_path(scratch), "blocker"), "w") as fh:
        fh.write("not a folder")
    try:
        archive.register_pages(spark, pairs, f"{scratch}/blocker/catalog", f"{scratch}/stage")
    except Exception:
        return
    raise AssertionError("a sink that cannot be written must fail the run")


def test_day_range_only_counts_finished_days(spark, scratch, mid_dir):
    events, apps = read_table(spark, mid_dir, "page_events"), read_table(spark, mid_dir, "apps")
    catalog = _copy(spark, mid_dir, "page_catalog", f"{scratch}/catalog")
    target = _copy(spark, mid_dir, "archive_numeric", f"{scratch}/archive")
    added = reports.visitor_report(spark, events, apps, catalog, target, f"{scratch}/r", RUN,
                                   first_day="20250610", last_day="20250612")
    days = {r["date1"] for r in added.collect()}
    assert days and days <= {"20250610", "20250611", "20250612"}


def test_rejects_by_reason_add_up(spark, odd_dir):
    from pagetrail.operators import beacons
    lines = read_table(spark, odd_dir, "beacon_lines")
    per_reason = beacons.ingest_rejects_by_reason(lines).collect()
    total = sum(r["refusals"] for r in per_reason)
    assert total == beacons.reject_bad_beacons(lines).count() and total > 0
