"""Texts whose sets of five-word shingles are similar, joined along chosen paths.

Each run samples one shingle of every text, the same one for texts that share
the least under the run's hash function, and puts texts with the same shingle in
one bucket.  Buckets that are too large are split again by a further sampled
shingle.  Texts in one bucket are compared by their whole sets.  Similar texts
miss each other in one run with a known probability, so the number of runs
follows from the recall asked for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetrail.llm.groups import local_roots, whole_groups
from pagetrail.llm.text import mix, sequence_hashes, sliced, span_hashes, word_hashes
from pagetrail.operators.components import link_components
from pagetrail.session import written

SHINGLE = 5
#: Shingles sampled one after another on a path at most.
DEPTH = 3
#: Buckets with more texts are split by another shingle while the path allows.
SMALL_BUCKET = 24
#: Buckets that stay large are compared in tiles of so many texts and shingles.
TILE_TEXTS, TILE_SHINGLES = 2048, 4_000_000
_COLUMNS = 4096


def runs_for(recall: float, threshold: float) -> int:
    """Runs after which a pair just at the threshold is found on paths of full depth with ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold ** DEPTH))


def shingle_sets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Each text's set of shingle hashes, and two hashes of its sequence of words.

    A text with one to four words has one shingle with all of them; a text
    without words has none.
    """
    hashes, bounds = word_hashes(texts)
    shingles = sequence_hashes(hashes, SHINGLE)
    starts, ends = bounds[:-1], bounds[1:]
    same = span_hashes(hashes, starts, ends), span_hashes(mix(hashes + np.uint64(1)), starts, ends)
    sets = [np.unique(shingles[a:b - SHINGLE + 1]) if b - a >= SHINGLE
            else same[0][i:i + (b > a)] for i, (a, b) in enumerate(zip(starts, ends))]
    return sets, *same


def _paths(sets: list[np.ndarray], runs: int) -> np.ndarray:
    """Bucket keys of each set, for every run one for each depth."""
    out = np.empty((len(sets), runs, DEPTH), np.uint64)
    lengths = np.array([len(s) for s in sets])
    values, at = np.concatenate(sets), np.cumsum(lengths) - lengths
    for run in range(runs):
        path = np.full(len(sets), np.uint64(run))
        for depth in range(DEPTH):
            odd = mix(np.array([run * DEPTH + depth + 1], np.uint64)) | np.uint64(1)
            path = out[:, run, depth] = mix(path + np.minimum.reduceat(values * odd, at))
    return out.reshape(len(sets), -1).view(np.int64)


def _signed(runs: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            sets, one, two = shingle_sets(batch.column("text"))
            sizes = np.array([len(s) for s in sets])
            some = sizes > 0
            paths = iter(_paths([s for s in sets if len(s)], runs) if some.any() else ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("version"),
                 pa.array(one.view(np.int64), mask=~some), pa.array(two.view(np.int64), mask=~some),
                 pa.array(sizes, pa.int32()),
                 pa.array([next(paths) if s else None for s in some], pa.list_(pa.int64()))],
                ["doc_id", "version", "h1", "h2", "n", "paths"])
    return sign


def _buckets(texts: DataFrame, runs: int) -> DataFrame:
    """``id, run, key, tiles`` for every bucket with more than one text."""
    path = F.slice("paths", F.col("run") * DEPTH + 1, DEPTH)
    rows = (texts.select("id", "n", "paths", F.explode(F.sequence(F.lit(0), F.lit(runs - 1)))
                         .alias("run")).select("id", "n", "run", path.alias("path")))
    done = None
    for depth in range(DEPTH):
        rows = rows.withColumn("key", F.get("path", F.lit(depth)))
        # Written first, so that few large buckets are broadcast and no key's rows meet in one task.
        sizes = written(rows.groupBy("key").agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("all"))
                        .where("texts > 1"), "bucket_sizes")
        rows = written(rows.join(sizes, "key"), "buckets")
        ready = rows.where(f"texts <= {SMALL_BUCKET}") if depth < DEPTH - 1 else rows
        done = ready if done is None else done.unionByName(ready)
        rows = rows.where(f"texts > {SMALL_BUCKET}").drop("texts", "all", "key")
    tiles = F.greatest(F.ceil(F.col("texts") / TILE_TEXTS), F.ceil(F.col("all") / TILE_SHINGLES))
    return done.select("id", "run", "key", tiles.cast("int").alias("tiles"))


_SET = ("key bigint, low int, high int, own int, run int, id bigint, copies bigint, n int, "
        "keys array<bigint>, shingles array<int>")


def _sets_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row with the text's set for each tile of each bucket that it is in."""
    names = [x.split()[0] for x in _SET.split(", ")]
    for batch in sliced(batches):
        sets, *_ = shingle_sets(batch.column("text"))
        ids, copies, places = [batch.column(c).to_pylist() for c in ("id", "copies", "places")]
        rows = []
        for i, shingles in enumerate(sets):
            short = np.unique(shingles.astype(np.uint32)).view(np.int32)
            keys = [None] * (max(p["run"] for p in places[i]) + 1)
            for p in places[i]:
                keys[p["run"]] = p["key"]
            for p in places[i]:
                own = ids[i] * 0x9E3779B1 % (1 << 32) % p["tiles"]
                rows += [(p["key"], min(own, o), max(own, o), own, p["run"], ids[i], copies[i],
                          len(shingles), keys, short) for o in range(p["tiles"])]
            if len(rows) > 2000:
                yield _as_batch(rows, names)
                rows = []
        if rows:
            yield _as_batch(rows, names)


def _as_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), *[pa.int32()] * 4, pa.int64(), pa.int64(), pa.int32(),
             pa.list_(pa.int64()), pa.list_(pa.int32())]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _common(shingles: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many shingles each two of ``n`` texts share."""
    values, column, times = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = times > 1
    column = (np.cumsum(shared) - 1)[column][keep := shared[column]]
    owner, out = owner[keep], np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for at in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(column, [at, at + _COLUMNS])
        has = np.zeros((n, min(_COLUMNS, int(shared.sum()) - at)), np.float32)
        has[owner[a:b], column[a:b] - at] = 1
        out += has @ has.T
    return out


def _compare(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links among the texts of each bucket, each pair in its first common bucket."""
        for group in whole_groups(batches, ["key", "low", "high"]):
            _, first = np.unique(group["id"].to_numpy(), return_index=True)
            group = group.take(pa.array(first))  # repeated rows bring a text more than once
            n = group.num_rows
            if n < 2:
                continue
            low, high, run = (group[c][0].as_py() for c in ("low", "high", "run"))
            ids, own, copies, size = (group[c].to_numpy() for c in ("id", "own", "copies", "n"))
            lists = group["shingles"].combine_chunks()
            common = _common(lists.flatten().to_numpy(),
                             np.repeat(np.arange(n), lists.value_lengths().to_numpy()), n)
            alike = common >= threshold * (size[:, None] + size - common) - 1e-6
            a, b = np.nonzero(np.triu(alike, 1))
            if low != high:
                a, b = a[cross := own[a] != own[b]], b[cross]
            keys = [k.as_py() for k in group["keys"]]
            for earlier in range(run):
                met = np.array([k[earlier] or 0 for k in keys])
                new = (met[a] != met[b]) | (met[a] == 0)
                a, b = a[new], b[new]
            links = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
            some = np.flatnonzero(links)
            if len(some):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[some]), pa.array(links[some].astype(np.int64)),
                     pa.array(ids[local_roots(n, a, b)[some]])], ["id", "links", "root"])
    return compare


def _version(docs: DataFrame) -> DataFrame:
    """``doc_id, version, text``, where ``version`` tells texts with the same ``doc_id`` apart."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.xxhash64("text").alias("version"), "text")


def _classes(docs: DataFrame, threshold: float, recall: float) -> DataFrame:
    """``doc_id, version, first, n_links`` of every row; ``first`` has the least ``doc_id`` and
    ``version`` of the row's class, and is null for rows that link with nothing."""
    runs = runs_for(recall, threshold)
    known = "doc_id is not null"
    signed = written(_version(docs).withColumn("text", F.when(F.expr(known), F.col("text"))).mapInArrow(
        _signed(runs), "doc_id bigint, version bigint, h1 bigint, h2 bigint, n int, "
                       "paths array<bigint>"), "texts")
    first = F.struct("doc_id", "version")
    texts = written(signed.where("n > 0").groupBy("h1", "h2").agg(
        F.min(first).alias("first"), F.count(F.lit(1)).alias("copies"), F.first("n").alias("n"),
        F.first("paths").alias("paths")).withColumn("id", F.monotonically_increasing_id()), "distinct")
    places = (_buckets(texts, runs).groupBy("id")
              .agg(F.collect_list(F.struct("run", "key", "tiles")).alias("places"))
              .join(texts.select("id", "copies", "first.*"), "id"))
    found = written(
        _version(docs).join(places, ["doc_id", "version"]).select("id", "text", "copies", "places")
        .mapInArrow(_sets_by_bucket, _SET).repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high")
        .mapInArrow(_compare(threshold), "id bigint, links bigint, root bigint"), "links")
    parts = written(link_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
                    .withColumnRenamed("node", "id").join(texts.select("id", "first"), "id"), "parts")
    linked = (found.groupBy("id").agg(F.sum("links").alias("links"))
              .join(parts.select("id", "component"), "id")
              .join(parts.groupBy("component").agg(F.min("first").alias("class")), "component"))
    linked = written(texts.select("h1", "h2", "id", "copies", "first").join(linked, "id", "left")
                     .where("copies > 1 or links is not null")
                     .select("h1", "h2", F.coalesce("class", "first").alias("first"),
                             (F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                             .alias("n_links")), "classes")
    return signed.select("doc_id", "version", "h1", "h2").join(linked, ["h1", "h2"], "left").select(
        "doc_id", "version", "first", "n_links")


def join_similar(docs: DataFrame, threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """``doc_id, class_id, n_links``: the group of similar texts each document is in.

    Two documents are linked when the Jaccard similarity of their five-word
    shingles is ``threshold`` or more.  ``n_links`` counts the documents linked
    directly, copies included; ``class_id`` is the smallest ``doc_id`` that links
    reach, the document's own if it has none.

    Texts with the same words are compared once.  Null texts, texts without
    words and rows without ``doc_id`` link with nothing.  Rows that share a
    ``doc_id`` are documents of their own.
    """
    return _classes(docs, threshold, recall).select(
        "doc_id", F.coalesce("first.doc_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"))


def drop_similar(docs: DataFrame, threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """The rows of ``docs``, with all their columns, without those similar to one that stays.

    Of each class of similar texts the one with the smallest ``doc_id`` stays, and
    of rows that repeat its id and text, one.  Rows without words or without
    ``doc_id`` all stay.
    """
    linked = _classes(docs, threshold, recall).where("first is not null")
    linked = written(linked.groupBy("doc_id", "version").agg(
        F.first("first").alias("first"), F.count(F.lit(1)).alias("times")).select(
        F.struct(F.col("doc_id"), F.col("version")).alias("key"), "times",
        (F.struct("doc_id", "version") == F.col("first")).alias("stays")), "similar")
    names = docs.columns
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("version")).alias("key"))
    # Only texts with repeated rows are brought together to choose one of these.
    repeated = linked.where("stays and times > 1").select("key")
    return (rows.join(linked.where("not stays or times > 1").select("key"), "key", "left_anti")
            .select("row").unionByName(
                rows.join(repeated, "key").groupBy("key").agg(F.first("row").alias("row")).select("row"))
            .select("row.*"))
