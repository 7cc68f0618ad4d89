"""Shards that hold the mixture of the whole, over rows made up for the tests."""

from collections import Counter, defaultdict

from pagetrail.llm import sharding

SCHEMA = "doc_id bigint, text string, source string, shard int, `row` string"


def _docs(spark):
    """A source with a third of all rows, many of one row each, repeated ids and rows."""
    rows = [(i, f"t{i}", "hot", 1, "r") for i in range(1000)]
    rows += [(i, None, f"s{i % 7}", 2, "r") for i in range(1000, 2000)]
    rows += [(i, "", f"only{i}", 3, None) for i in range(2000, 2900)]
    rows += [(5, "other", "hot", 1, "r"), (5, "other", "hot", 1, "r"), (None, "x", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_shards_are_equal_runs_of_all_rows(spark):
    docs = _docs(spark)
    got = sharding.interleaved_shards(docs, 13).collect()
    assert Counter(r["row"] for r in got) == Counter(docs.collect())
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(13))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {len(got) // 13, len(got) // 13 + 1}


def test_every_shard_holds_the_mixture(spark):
    docs = _docs(spark).where("source not like 'only%' or source is null")
    got = sharding.interleaved_shards(docs, 13).collect()
    parts = Counter((r["row"]["source"], r["shard"]) for r in got)
    for source, n in Counter(r["row"]["source"] for r in got).items():
        assert all(abs(parts[source, s] - n / 13) <= 2 for s in range(13)), source


def test_a_rerun_on_other_partitions_deals_alike(spark):
    docs = _docs(spark)
    one, two = (sorted(map(repr, sharding.interleaved_shards(d, 7, seed=4).collect()))
                for d in (docs, docs.repartition(5, "text")))
    assert one == two
    assert one != sorted(map(repr, sharding.interleaved_shards(docs, 7, seed=5).collect()))


def test_more_shards_than_rows_and_none(spark):
    few = spark.createDataFrame([(1, "a", "s", 1, ""), (2, "b", "s", 1, "")], SCHEMA)
    got = sharding.interleaved_shards(few, 5).collect()
    assert len({r["shard"] for r in got}) == 2 and {r["slot"] for r in got} == {0}
    assert sharding.interleaved_shards(few.limit(0), 5).count() == 0


def test_written_shards_give_back_all_rows_in_order(spark, scratch):
    docs = _docs(spark)
    sharding.write_shards(docs, f"{scratch}/shards", 4, rows_per_file=300)
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.select(*docs.columns).exceptAll(docs).count() == 0
    assert back.groupBy("shard_").count().count() == 4 and back.count() == docs.count()
    want = [r["row"]["text"] for r in sharding.interleaved_shards(docs, 4).where("shard = 2")
            .orderBy("slot").collect()][:300]
    files = [[r["text"] for r in spark.read.parquet(f).collect()]
             for f in spark.read.parquet(f"{scratch}/shards/shard_=2").inputFiles()]
    assert any(part[:len(want)] == want for part in files)
