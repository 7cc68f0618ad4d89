"""Removing passages that an earlier document, or the same one, already has.

A passage is any run of ``WINDOW`` words.  To find repeated ones without
shuffling every position, lengths double level by level and only what repeats at
one level goes on:

1. Ten words.  Of the ten-word runs inside each window, the one with the least
   hash is its anchor.  Equal windows have equal anchors, and neighbouring
   windows mostly share theirs, so about one position in six is counted.
2. Twenty words.  An anchor that repeats is extended to the windows that it
   stands for.  Those of one place are first compared at once, as a span of 20
   to 30 words; where spans with one anchor differ, each window by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetrail.llm.text import mix, sequence_hashes, sliced, span_hashes, word_hashes
from pagetrail.session import written

WINDOW = 20
ANCHOR = WINDOW // 2
#: A place is the number of a word in its text.  The upper half of the 64 bits holds a hash of the
#: text, which tells texts with the same ``doc_id`` apart.
_PLACE = 0xFFFFFFFF


def _anchors(runs: np.ndarray, width: int) -> np.ndarray:
    """For each position, where the least of ``width`` values from there on stands, the first of equals."""
    least, place, have = runs, np.arange(len(runs)), 1
    while have < width:
        step = min(have, width - have)
        right = least[step:] < least[:-step]
        least = np.where(right, least[step:], least[:-step])
        place = np.where(right, place[step:], place[:-step])
        have += step
    return place


def window_spans(texts: pa.Array, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Neighbouring windows with one anchor, as one span each.

    Returns the hashes of anchor and span, the index of the text, the first
    window's place in it, and the number of windows.
    """
    hashes, bounds = word_hashes(texts)
    counts = np.maximum(np.diff(bounds) - window + 1, 0)
    if not counts.sum():
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, int, int, int))
    text = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = bounds[text] + place
    runs = sequence_hashes(hashes, ANCHOR)
    anchor = _anchors(runs, window - ANCHOR + 1)[at]
    new = np.ones(len(at), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    n = np.diff([*first, len(at)])
    start = at[first]
    return (runs[anchor[first]], span_hashes(hashes, start, start + n + window - 1), text[first],
            place[first], n)


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        anchor, span, text, place, n = window_spans(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor.view(np.int64)), pa.array(span.view(np.int64)),
             batch.column("doc_id").take(pa.array(text)),
             pa.array(batch.column("mark").to_numpy()[text] | place),
             pa.array(n.astype(np.int32))], ["anchor", "span", "doc_id", "start", "n"])


def _marked(docs: DataFrame) -> DataFrame:
    """``doc_id, mark, text``, where ``mark`` is the upper half of the text's places."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), _text_of(
        F.xxhash64("text")).alias("mark"), "text")


def _text_of(place: Column) -> Column:
    return place.bitwiseAND(F.lit(~_PLACE))


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id, mark, size, packed``: texts in compressed form, for the shuffle."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 3)
        for batch in batches:
            texts = [t.as_buffer() or b"" for t in batch.column("text").cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("mark"),
                 pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary())],
                ["doc_id", "mark", "size", "packed"])
    return docs.mapInArrow(pack, "doc_id bigint, mark bigint, size bigint, packed binary")


def _unpack(batch: pa.RecordBatch) -> list[bytes]:
    codec = pa.Codec("zstd")
    return [codec.decompress(p.as_buffer(), n.as_py(), asbytes=True) if n.as_py() else b""
            for p, n in zip(batch.column("packed"), batch.column("size"))]


def _ranges(places: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    values = places.values
    if values is None:
        return np.zeros(0, int), np.zeros(0, int)
    return values.field("start").to_numpy() & _PLACE, values.field("n").to_numpy().astype(int)


def _open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes and the place of each window in the given spans."""
    for batch in batches:
        for i in range(0, batch.num_rows, 100):
            part = batch.slice(i, 100)
            hashes, bounds = word_hashes(pa.array(_unpack(part), pa.large_binary()))
            one = sequence_hashes(hashes, WINDOW)
            two = sequence_hashes(mix(hashes + np.uint64(1)), WINDOW)
            at, text = [], []
            for k, places in enumerate(part.column("places")):
                start, n = _ranges(places)
                inside = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
                inside = inside[inside + WINDOW <= bounds[k + 1] - bounds[k]]
                at.append(bounds[k] + inside)
                text.append(np.full(len(inside), k))
            at, text = np.concatenate(at).astype(int), np.concatenate(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(one[at].view(np.int64)), pa.array(two[at].view(np.int64)),
                 part.column("doc_id").take(pa.array(text)),
                 pa.array(part.column("mark").to_numpy()[text] | (at - bounds[text]))],
                ["h1", "h2", "doc_id", "start"])


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc_id, start, n``: runs of windows whose words also start earlier.

    ``docs`` are as :func:`_marked` returns them.  Earlier means in a document
    with a smaller ``doc_id``, or before in the same one.
    """
    docs = docs.where("doc_id is not null")
    spans = written(docs.mapInArrow(
        _spans, "anchor bigint, span bigint, doc_id bigint, start bigint, n int"), "all_spans")
    # Written sums have an exchange of their own, so that Spark can split the join's large keys.
    anchors = written(spans.groupBy("anchor").agg(F.count(F.lit(1)).alias("c")).where("c > 1")
                      .select("anchor"), "anchors")
    candidates = written(spans.join(anchors, "anchor"), "spans")
    firsts = written(candidates.groupBy("anchor", "span").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.first("n").alias("n"),
        F.count(F.lit(1)).alias("uses")), "firsts")
    settled = (candidates.join(firsts.where("uses > 1").select("anchor", "span", "first"),
                               ["anchor", "span"])
               .where(F.struct("doc_id", "start") != F.col("first")).select("doc_id", "start", "n"))
    varied = written(firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("c")).where("c > 1")
                     .select("anchor"), "varied")
    unsettled = (firsts.join(varied, "anchor").select("first.*", "n")
                 .groupBy("doc_id", _text_of(F.col("start")).alias("mark"))
                 .agg(F.collect_list(F.struct("start", "n")).alias("places")))
    windows = written(_packed(docs).join(unsettled, ["doc_id", "mark"]).mapInArrow(
        _open_windows, "h1 bigint, h2 bigint, doc_id bigint, start bigint"), "windows")
    again = written(windows.groupBy("h1", "h2").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("uses"))
        .where("uses > 1"), "again")
    return settled.unionByName(
        windows.join(again, ["h1", "h2"]).where(F.struct("doc_id", "start") != F.col("first"))
        .select("doc_id", "start", F.lit(1).alias("n")))


def remove_repeats(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Every document without the words of windows that also start earlier.

    Returns ``doc_id, n_words, n_removed, kept_sha256`` and, if asked for,
    ``text``: the words that are left, joined by single spaces.  Windows are
    judged on the texts as given.  Null and empty texts have no words.  Rows
    without ``doc_id`` stay whole and take no part.  Different texts that share
    one stand in the order of a hash, so what they have in common stays in one of
    them; repeated rows are treated alike.
    """
    docs = _marked(docs)
    places = repeated_windows(docs).groupBy("doc_id", _text_of(F.col("start")).alias("mark")).agg(
        F.collect_list(F.struct("start", "n")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(_unpack(batch), batch.column("places")):
                words = text.split()  # of bytes: at the six ASCII spaces
                total, (start, n) = len(words), _ranges(places)
                if len(start):
                    edges = np.zeros(total + 1, int)
                    np.add.at(edges, np.minimum(start, total), 1)
                    np.add.at(edges, np.minimum(start + n + WINDOW - 1, total), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                kept = b" ".join(words)
                rows.append((total, total - len(words), hashlib.sha256(kept).hexdigest(), kept))
            columns = [pa.array(c, k) for c, k in zip(
                list(zip(*rows)) or [()] * 4, (pa.int64(), pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns][:4 + with_text],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "text"][:4 + with_text])

    return _packed(docs).join(places, ["doc_id", "mark"], "left").mapInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"
             + ", text string" * with_text)
