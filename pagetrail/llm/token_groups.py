"""Aligning the tokens of two tokenizers, and counting which of them belong together.

Both cut the same bytes, so each token is an interval.  All intervals of a batch
are sorted by their start, and the furthest end so far is carried along: where
an interval starts at that end, both tokenizers have a border and a new group
begins.  Inside a group every token of the one is linked with every token of the
other.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetrail.llm.text import sliced
from pagetrail.session import written

RANKS_FILE, MODEL_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: How the byte-level tokenizer splits a text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text that are aligned at a time, and links between tokens expanded at a time.
SLICE, MOST_LINKS = 1 << 20, 1 << 20
#: At most so many pairs of tokens, the most usual ones, have their counts sent to all executors
#: (about 30 bytes each); the others are joined by a shuffle.
KNOWN_PAIRS = 1 << 20
#: Ids of tokens are below this.
_MOST_IDS = 1 << 20


class Tokenizers:
    """The byte-level tokenizer A and the piece tokenizer B, with the bytes of their tokens."""

    def __init__(self, ranks: bytes, model: bytes):
        import sentencepiece
        import tiktoken

        merges = {base64.b64decode(token): int(rank)
                  for token, rank in map(bytes.split, ranks.splitlines())}
        self._a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=merges,
                                    special_tokens={})
        self._b = b = sentencepiece.SentencePieceProcessor(model_proto=model)
        tokens = [b""] * (max(merges.values()) + 1)
        for token, rank in merges.items():
            tokens[rank] = token
        pieces = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                  else b.id_to_piece(i).replace("▁", " ").encode()
                  for i in range(b.get_piece_size())]
        self.tokens = [pa.array(t, pa.large_binary()) for t in (tokens, pieces)]
        self.n_ids = max(len(tokens), len(pieces))
        #: Every id with each mark that may follow it.
        self.marked = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(self.n_ids)],
                               pa.large_binary())

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For A and B, the ids of all texts and the number of ids of each text.

        Texts whose tokens don't give back a space and the text have none.
        """
        both = [self._a.encode_ordinary(f" {t}") if t else [] for t in texts], \
            self._b.encode(texts, num_threads=1)
        counts = [np.array(list(map(len, ids)), np.int64) for ids in both]
        flat = [np.fromiter(chain.from_iterable(ids), np.int32, n.sum())
                for ids, n in zip(both, counts)]
        good = np.array([bool(t) for t in texts])
        for ids, n, tokens in zip(flat, counts, self.tokens):
            joined, ends = _buffer(tokens.take(pa.array(ids)))
            borders = ends[np.append(0, np.cumsum(n))]
            for i in np.flatnonzero(good):
                good[i] = joined[borders[i]:borders[i + 1]] == b" " + texts[i].encode()
        return [(ids[np.repeat(good, n)], np.where(good, n, 0)) for ids, n in zip(flat, counts)]


def _buffer(values: pa.Array) -> tuple[memoryview, np.ndarray]:
    """The joined bytes of a binary array, and where each value begins (and the last ends)."""
    _, offsets, data = values.buffers()
    return (memoryview(data or b"").cast("B"),
            np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8))


def interval_groups(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each interval, where intervals that overlap, also through others, share one."""
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    groups = np.zeros(len(order), np.int64)
    groups[order[1:]] = np.cumsum(starts[order[1:]] >= reached[:-1])
    return groups


def _links(groups: list[np.ndarray], ids: list[np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """Group, pair of ids and number of links, for at most about ``MOST_LINKS`` pairs at a time."""
    (group_a, id_a, uses_a), (group_b, id_b, uses_b) = [
        (key // _MOST_IDS, key % _MOST_IDS, uses) for key, uses in (
            np.unique(g * _MOST_IDS + i, return_counts=True) for g, i in zip(groups, ids))]
    first = np.searchsorted(group_b, group_a)
    partners = np.searchsorted(group_b, group_a, side="right") - first
    cuts = np.flatnonzero(np.diff(np.cumsum(partners) // MOST_LINKS)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(group_a)]):
        n = partners[a:b]
        left = np.repeat(np.arange(a, b), n)
        right = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[left]
        yield group_a[left], id_a[left] * _MOST_IDS + id_b[right], uses_a[left] * uses_b[right]


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values[:0]


_tokenizers: dict[bytes, Tokenizers] = {}


def _worker_tokenizers(ranks: bytes, model: bytes) -> Tokenizers:
    """The tokenizers, made once in each Python worker."""
    key = hashlib.sha256(ranks + model).digest()
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = Tokenizers(ranks, model)
    return _tokenizers[key]


def aligned(texts: list[str], tokenizers: Tokenizers) -> list[pa.Array]:
    """``n_a, n_b, n_groups, n_links, groups_sha256, pairs, uses`` of each text."""
    n = len(texts)
    (ids_a, n_a), (ids_b, n_b) = tokenizers.encode(texts)
    sizes = [_buffer(t.take(pa.array(i)))[1] for t, i in zip(tokenizers.tokens, (ids_a, ids_b))]
    borders = np.concatenate([s - s[0] for s in sizes])  # both tokenizers cover the same bytes
    middle = len(ids_a)
    starts, ends = np.delete(borders, [middle, -1]), np.delete(borders, [0, middle + 1])
    groups = interval_groups(starts, ends)
    text = np.concatenate([np.repeat(np.arange(n), n_a), np.repeat(np.arange(n), n_b)])
    text_of = np.zeros(int(groups.max(initial=-1)) + 1, np.int64)
    text_of[groups] = text

    # A's tokens of a group, then B's, each with the mark that follows it.
    side = np.arange(len(groups)) >= middle
    order = np.argsort(2 * groups + side, kind="stable")
    group, side = groups[order], side[order]
    mark = np.where(np.append(group[1:] != group[:-1], True), 2,
                    np.append(side[1:] != side[:-1], True))[:len(order)]
    data, at = _buffer(tokenizers.marked.take(
        pa.array(np.concatenate([ids_a, ids_b])[order] + mark * tokenizers.n_ids)))
    edges = at[np.append(0, np.cumsum(n_a + n_b))]
    digests = [hashlib.sha256(data[a:b - 1]).hexdigest() if b > a else ""
               for a, b in zip(edges, edges[1:])]

    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for group, pair, uses in _links([groups[:middle], groups[middle:]], [ids_a, ids_b]):
        found.append(_summed(text_of[group] * _MOST_IDS ** 2 + pair, uses))
    keys, uses = _summed(*map(np.concatenate, zip(*found)))
    offsets = np.searchsorted(keys, np.arange(n + 1) * _MOST_IDS ** 2)
    links = np.diff(np.append(0, np.cumsum(uses))[offsets])
    lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(x, pa.int64()))
             for x in (keys % _MOST_IDS ** 2, uses)]
    return [*[pa.array(x, pa.int64()) for x in
              (n_a, n_b, np.bincount(text_of, minlength=n), links)], pa.array(digests, pa.string()),
            *lists]


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row for each document with figures on how two tokenizers cut it.

    A encodes a space and the text, B the text, to which it adds the space
    itself; both without special tokens.  Where tokens of A and of B end at the
    same byte, the text is cut into groups.  All tokens of A in a group are linked
    with all of B.  Null and empty texts, and those that a tokenizer changes,
    have no tokens.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``; ``n_best``,
    the links whose pair of ids is found in as many documents as any pair with
    the same id of A; ``count_sum``, those numbers of documents summed over all
    links; ``groups_sha256``, a digest of the ids in order (``a1,a2|b1;a3|b2``);
    and ``pairs`` with ``uses``, the linked ids (A's times 2 ** 20 plus B's) and
    how often they are linked.  Rows with equal ``doc_id`` count as documents of
    their own.  ``tokenizer_dir`` defaults to the folder that ``TOKENIZER_DIR``
    names; only the driver reads it.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (RANKS_FILE, MODEL_FILE):
        with open(os.path.join(folder, name), "rb") as f:
            files.append(f.read())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _worker_tokenizers(*files)
        for batch in sliced(batches, size=SLICE):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), *aligned(texts, tokenizers)],
                ["doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs",
                 "uses"])

    rows = written(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                               F.monotonically_increasing_id().alias("row"), "text").mapInArrow(
        align, "doc_id bigint, row bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
               "groups_sha256 string, pairs array<bigint>, uses array<bigint>"), "aligned")
    counts = _pair_counts(rows)
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "uses")).alias("x")).select(
        "row", F.col("x.pairs").alias("pair"), F.col("x.uses").alias("uses"))
    known = F.broadcast(_most_usual(counts))
    rare = links.join(known, "pair", "left_anti").join(counts, "pair")
    sums = links.join(known, "pair").unionByName(rare).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("uses")).otherwise(0)).alias("n_best"),
        F.sum(F.col("uses") * F.col("docs")).alias("count_sum"))
    return rows.join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256",
        "pairs", "uses")


def _pair_counts(rows: DataFrame) -> DataFrame:
    """``pair, docs, best``: in how many documents a pair is linked, and whether no pair with
    the same id of A is in more."""
    docs = written(rows.select(F.explode("pairs").alias("pair")).groupBy("pair")
                   .agg(F.count(F.lit(1)).alias("docs")), "pair_docs")
    a = F.floor(F.col("pair") / _MOST_IDS)
    most = docs.groupBy(a.alias("a")).agg(F.max("docs").alias("most"))  # a row for each id of A
    return docs.join(F.broadcast(most), a == F.col("a")).select(
        "pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def _most_usual(counts: DataFrame) -> DataFrame:
    """The pairs in most documents, at most ``KNOWN_PAIRS`` of them."""
    level = F.floor(8 * F.log2("docs")).cast("int")
    least, total = 1 << 30, 0
    for r in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        total += r["count"]
        if total > KNOWN_PAIRS:
            break
        least = r["level"]
    return counts.where(level >= least)
