"""Raw log files keep their file and line positions."""

import os

from pyspark.sql import functions as F

from pagetrail.operators.beacons import flatten_beacons
from pagetrail.session import local_path
from pagetrail.sources.logs import read_log_lines


def test_log_lines_keep_file_and_line_numbers(spark, scratch):
    folder = local_path(scratch)
    os.makedirs(folder, exist_ok=True)
    # Made-up log files: one beacon, an empty line and a truncated line.
    beacon = '{"appid":"a","mid":"m","sessions":[{"sid":"s","pa":[{"t":1,"p":"/x","v":{}}]}]}'
    files = {"c1-0.log": [beacon, "", '{"appid":'], "c1-1.log": ["", beacon]}
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    df = read_log_lines(spark, scratch)
    got = sorted((os.path.basename(r["log_file"]), r["line_no"], r["value"])
                 for r in df.collect())
    assert got == [("c1-0.log", 1, beacon), ("c1-0.log", 2, ""), ("c1-0.log", 3, '{"appid":'),
                   ("c1-1.log", 1, ""), ("c1-1.log", 2, beacon)]
    flat = flatten_beacons(df).select(F.col("line_no")).collect()
    assert sorted(r[0] for r in flat) == [1, 2]


def test_lines_of_files_read_in_many_splits_are_numbered_in_order(spark, tmp_path):
    sizes = {"a.log": 4000, "b.log": 1, "c.log": 700, "d.log": 0}
    for name, n in sizes.items():
        (tmp_path / name).write_text("".join(f"{name} {i} {'x' * (i % 50)}\n" for i in range(1, n + 1)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        lines = read_log_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 20
        got = [(r["log_file"].rsplit("/")[-1], r["line_no"], r["value"]) for r in lines.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == sum(sizes.values()) == len({r[:2] for r in got})
    assert all(value.split()[:2] == [name, str(line)] for name, line, value in got)
