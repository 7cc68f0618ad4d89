"""Which conversations begin alike, as a trie of their turns.

A node of the trie stands for all conversations that begin with the same turns.
Conversations are dealt into shards by ranges of their turn ids, so that those
of one node lie together.  A shard sorts its turn ids as padded matrices; the
first column in which a row differs from the one before it tells which nodes
start there, and sums over the rows between two starts give every figure of a
node.  Only the nodes that the first and the last row of a shard lie in can go on
in the next one; these pieces are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetrail.llm.text import mix
from pagetrail.session import written

#: Turns that a shard holds on average.
SHARD_TURNS = 200_000
#: Turns of a conversation that are compared at a time.
WIDTH = 16
#: Ids of conversations in one piece of a list that several shards share.
LIST_PART = 1000

NODE, PIECE, ENDS = 0, 1, 2
_FIELDS = [("kind", "int"), ("key1", "bigint"), ("key2", "bigint"), ("depth", "bigint"),
           ("conv_id", "bigint"), ("parent1", "bigint"), ("parent2", "bigint"),
           ("parent_conv_id", "bigint"), ("n_convs", "bigint"), ("n_children", "bigint"),
           ("n_leaves", "bigint"), ("saved_tokens", "bigint"), ("ends", "string"),
           ("shard", "int"), ("on_first", "boolean"), ("on_last", "boolean"),
           ("last_depth", "bigint"), ("size", "bigint"), ("size_upto", "bigint")]
_ARROW = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
_SCHEMA = pa.schema([(name, _ARROW[kind]) for name, kind in _FIELDS])


class _Turns:
    """The turns of many conversations: ids in two columns, sizes, and where each one's begin."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, lengths: np.ndarray):
        self.ids, self.sizes, self.lengths = ids, sizes, lengths
        self.starts = np.cumsum(lengths) - lengths

    def matrix(self, rows: np.ndarray, column: int) -> np.ndarray:
        """Ids of ``WIDTH`` turns of some conversations from ``column`` on, padded with -1."""
        at = column + np.arange(WIDTH)
        inside = at < self.lengths[rows, None]
        at = np.where(inside, self.starts[rows, None] + at, 0)
        return np.where(inside[..., None], self.ids[at], -1).reshape(len(rows), 2 * WIDTH)

    def order(self, conv_ids: np.ndarray) -> np.ndarray:
        """Conversations by their turns, shorter ones first, and then by id."""
        order = np.argsort(conv_ids, kind="stable")
        for column in reversed(range(0, int(self.lengths.max()), WIDTH)):
            longer = self.lengths[order] > column
            rows = order[longer]
            order = np.concatenate([order[~longer],
                                    rows[np.lexsort(self.matrix(rows, column).T[::-1])]])
        return order

    def shared(self, order: np.ndarray) -> np.ndarray:
        """How many turns each conversation has in common with the one before it; -1 for the first."""
        both = np.minimum(self.lengths[order[1:]], self.lengths[order[:-1]])
        shared = np.zeros(len(both), np.int64)
        same, column = np.flatnonzero(both > 0), 0
        while len(same):
            changed = (self.matrix(order[same + 1], column) != self.matrix(order[same], column)) \
                .reshape(len(same), WIDTH, 2).any(2)
            started = np.logical_or.accumulate(changed, axis=1)
            shared[same] += (~started).sum(1)
            column += WIDTH
            same = same[~started[:, -1] & (both[same] > column)]
        return np.concatenate([[-1], np.minimum(shared, both)])


def _prefix_keys(turns: _Turns) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of the turns up to and with each one, and sizes up to there."""
    place = np.arange(len(turns.ids)) - np.repeat(turns.starts, turns.lengths)
    salted = mix(turns.ids.view(np.uint64) + mix(place.astype(np.uint64) + np.uint64(1))[:, None])
    sums = np.concatenate([np.zeros((1, 3), np.uint64), np.cumsum(
        np.column_stack([salted, turns.sizes.astype(np.uint64)]), axis=0)])
    sums = sums[1:] - np.repeat(sums[turns.starts], turns.lengths, axis=0)
    return sums[:, :2].view(np.int64), sums[:, 2].astype(np.int64)


def _shard_nodes(conv_ids: np.ndarray, turns: _Turns, shard: int) -> Iterator[dict]:
    """Columns of :data:`_FIELDS` for the nodes of one shard, depth by depth from below."""
    order = turns.order(conv_ids)
    shared = turns.shared(order)
    keys, upto = _prefix_keys(turns)
    lengths, starts, ids = turns.lengths[order], turns.starts[order], conv_ids[order]
    n = len(order)
    following = np.append(shared[1:], lengths[-1])  # whether the last row ends a leaf is told later
    leaf = (following < lengths).astype(np.int64)
    saved = np.zeros(n, np.int64)
    new_below = np.zeros(n, np.int64)
    below = None  # the nodes one turn deeper, which wait for their parents
    for depth in range(int(lengths.max()), -1, -1):
        rows = np.flatnonzero(lengths >= depth)
        new = shared[rows] < depth
        first = np.flatnonzero(new)
        at = starts[rows] + depth - 1
        size = turns.sizes[at] if depth else np.zeros(len(rows), np.int64)
        saved[rows] += np.where(new, 0, size)
        total = lambda x: np.add.reduceat(x, first)
        node = np.cumsum(new) - 1
        least = np.minimum.reduceat(ids[rows], first)
        out = {"depth": np.full(len(first), depth), "conv_id": least,
               "n_convs": np.diff(np.append(first, len(rows))),
               "n_children": total(new_below[rows]), "n_leaves": total(leaf[rows]),
               "saved_tokens": total(saved[rows]), "shard": np.full(len(first), shard)}
        top = rows[first]
        key = keys[at[first]] if depth else np.zeros((len(first), 2), np.int64)
        above = keys[at[first] - 1] if depth > 1 else np.zeros((len(first), 2), np.int64)
        out |= {"key1": key[:, 0], "key2": key[:, 1], "parent1": above[:, 0],
                "parent2": above[:, 1], "size": size[first],
                "size_upto": upto[at[first]] if depth else np.zeros(len(first), np.int64)}
        out["on_first"] = top == 0
        out["on_last"] = np.zeros(len(first), bool)
        if lengths[-1] >= depth:
            out["on_last"][-1] = True
        out["last_depth"] = np.full(len(first), lengths[-1])
        piece = out["on_first"] | out["on_last"]
        out["kind"] = np.where(piece, PIECE, NODE)
        ending = np.flatnonzero(lengths[rows] == depth)
        cuts = np.searchsorted(node[ending], np.arange(len(first) + 1))
        members = list(map(str, ids[rows[ending]].tolist()))
        out["ends"] = [None if p else _digest(",".join(members[a:b]))
                       for p, a, b in zip(piece, cuts, cuts[1:])]
        if below:
            parent = node[np.searchsorted(rows, below.pop("top"))]
            yield below | {"parent_conv_id": pa.array(least[parent], mask=piece[parent])}
        below = out | {"top": top}
        for i in np.flatnonzero(piece):
            lists = [",".join(members[a:min(a + LIST_PART, cuts[i + 1])])
                     for a in range(cuts[i], cuts[i + 1], LIST_PART)]
            if lists:
                yield {"kind": np.full(len(lists), ENDS), "ends": lists,
                       "key1": np.full(len(lists), key[i, 0]), "key2": np.full(len(lists), key[i, 1]),
                       "depth": np.arange(len(lists)), "shard": np.full(len(lists), shard)}
        new_below[:] = 0
        new_below[top] = 1
    del below["top"]
    yield below


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    lists = table.column("turns").chunk(0)
    values = lists.flatten()
    ids = np.column_stack([values.field(c).to_numpy() for c in ("id1", "id2")])
    turns = _Turns(ids, values.field("size").to_numpy(),
                   lists.value_lengths().to_numpy().astype(np.int64))
    for columns in _shard_nodes(table.column("conv_id").to_numpy(), turns,
                                TaskContext.get().partitionId()):
        size = len(columns["kind"])
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type)
             for f in _SCHEMA], schema=_SCHEMA)


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of lists that come in parts, one after another."""
    names = ["key1", "key2", "ends"]
    last, state = None, None

    def found() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {"key1": [last[0]], "key2": [last[1]], "ends": [state.hexdigest()]})

    for batch in batches:
        for *key, text in zip(*[batch.column(c).to_pylist() for c in names]):
            if key == last:
                state.update(b"," + text.encode())
                continue
            if last:
                yield found()
            last, state = key, hashlib.sha256(text.encode())
    if last:
        yield found()


def _joined(pieces: DataFrame, lists: DataFrame) -> DataFrame:
    """The nodes that several shards may share, from their pieces.

    A shard counts the first row's path as new and leaves open whether its last
    row ends a leaf.  ``upto`` is how deep the first row's path comes from an
    earlier shard, ``onto`` how deep the last row's path goes on in a later one.
    """
    key = ["key1", "key2"]
    pieces = pieces.join(pieces.groupBy(*key).agg(F.min("shard").alias("from"),
                                                  F.max("shard").alias("to")), key)
    earlier = F.col("on_first") & (F.col("from") < F.col("shard"))
    later = F.col("on_last") & (F.col("to") > F.col("shard"))
    edges = pieces.groupBy("shard").agg(
        F.max(F.when(earlier, F.col("depth"))).alias("upto"),
        F.max(F.when(earlier, F.col("size_upto"))).alias("upto_size"),
        F.coalesce(F.max(F.when(later, F.col("depth"))), F.lit(-1)).alias("onto"))
    one = lambda condition: F.coalesce(condition, F.lit(False)).cast("bigint")
    nodes = pieces.join(edges, "shard").groupBy(*key).agg(
        F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.first("parent1").alias("parent1"), F.first("parent2").alias("parent2"),
        F.sum("n_convs").alias("n_convs"),
        F.sum(F.col("n_children") - one(earlier & (F.col("upto") > F.col("depth"))))
        .alias("n_children"),
        F.sum(F.col("n_leaves") + one(F.col("on_last") & (F.col("onto") < F.col("last_depth"))))
        .alias("n_leaves"),
        F.sum(F.col("saved_tokens") + F.when(
            earlier, F.col("upto_size") - F.col("size_upto") + F.col("size")).otherwise(0))
        .alias("saved_tokens"))
    lists = (lists.select(*key, "shard", "depth", "ends").repartition(*key)
             .sortWithinPartitions(*key, "shard", "depth").select(*key, "ends")
             .mapInArrow(_list_digests, "key1 bigint, key2 bigint, ends string"))
    return nodes.join(lists, key, "left").fillna({"ends": _digest("")})


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id, turn, role, text``: turns stand in order of
    ``turn``, null first, and those of equal number in the order of their
    hashes; a null role or text counts as empty.  ``conv_ids`` may name
    conversations, also ones without turns.  Rows without ``conv_id`` take no
    part.

    Returns, for each node: ``conv_id``, the smallest of its conversations;
    ``depth``, its number of turns; ``parent_conv_id``, null for the root;
    ``n_convs``; ``n_children``; ``n_leaves``, childless nodes below it or itself;
    ``saved_tokens``, characters that need not be read again below it when each
    shared turn is read once; and ``ends_sha256``, a digest of the ids that have
    no further turn, ascending and joined by commas.

    The turn ids of a conversation, 24 bytes a turn, are handled whole.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.struct(
            F.col("turn").cast("bigint").alias("turn"),
            F.shiftrightunsigned(F.xxhash64(F.lit(1), role, text), 1).alias("id1"),
            F.shiftrightunsigned(F.xxhash64(F.lit(2), text, role), 1).alias("id2"),
            F.length(text).cast("bigint").alias("size")).alias("turn"))
    if conv_ids is not None:
        hashed = hashed.unionByName(
            conv_ids.where("conv_id is not null")
            .select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
            .withColumn("turn", F.lit(None).cast(hashed.schema["turn"].dataType)))
    rows = written(hashed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
                   .withColumn("turns", F.transform("turns", lambda t: t.dropFields("turn"))),
                   "turns")
    total = rows.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    shards = max(rows.sparkSession.sparkContext.defaultParallelism, -(-total // SHARD_TURNS))
    path = F.transform("turns", lambda t: F.struct(t["id1"], t["id2"]))
    found = written(rows.repartitionByRange(shards, path, "conv_id").mapInArrow(
        _nodes, ", ".join(f"{name} {kind}" for name, kind in _FIELDS)), "nodes")
    joined = written(_joined(found.where(F.col("kind") == PIECE),
                             found.where(F.col("kind") == ENDS)), "joined")
    nodes = found.where(F.col("kind") == NODE).select(*joined.columns, "parent_conv_id")
    waiting = nodes.where("parent_conv_id is null").drop("parent_conv_id").unionByName(joined)
    parents = joined.select(F.col("key1").alias("parent1"), F.col("key2").alias("parent2"),
                            (F.col("depth") + 1).alias("depth"),
                            F.col("conv_id").alias("parent_conv_id"))
    return (nodes.where("parent_conv_id is not null")
            .unionByName(waiting.join(parents, ["parent1", "parent2", "depth"], "left"))
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.col("ends").alias("ends_sha256")))
