"""Hashes of the words of many texts at once, with numpy.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The same words as :func:`word_hashes`, as a regular expression.
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of text hashed at a time.
BLOCK = 1 << 20
#: Bytes of text whose words are handled at a time.
SLICE = 8 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


_known_powers: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. n - 1 modulo 2 ** 64, kept between calls."""
    if base not in _known_powers or len(_known_powers[base]) < n:
        factors = np.full(max(n, BLOCK), np.uint64(base))
        factors[0] = 1
        _known_powers[base] = np.multiply.accumulate(factors)
    return _known_powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run ``values[start:end]``; equal runs hash alike anywhere."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    raw = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(values) + 1)[starts]
    return mix(raw + mix((ends - starts).astype(np.uint64)))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and where each text's words begin (and the last end).

    Null and empty texts have no words.  Memory grows with the number of words
    and the longest word, not with the length of a text.
    """
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    cuts = np.unique(offsets)
    hashes, firsts = [], []
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        to = min(at + BLOCK, end)
        while to < end:  # up to the next space or end of a text
            gap = np.flatnonzero(_is_space(data[to:to + BLOCK]))
            border = int(cuts[np.searchsorted(cuts, to)])
            found = to + int(gap[0]) if len(gap) else end + 1
            if min(found, border) <= min(to + BLOCK, end):
                to = min(found, border)
                break
            to = min(to + BLOCK, end)
        block = data[at:to]
        inside = ~_is_space(block)
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        borders = cuts[(cuts > at) & (cuts < to)] - at  # two texts may touch without a space
        starts[borders] |= inside[borders]
        ends[borders - 1] |= inside[borders - 1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        hashes.append(span_hashes(block.astype(np.uint64) + np.uint64(1), starts, ends))
        firsts.append(starts + at)
        at = to
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), offsets)


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def sliced(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``size`` bytes of text, one row at least."""
    for batch in batches:
        texts = batch.column(column)
        lengths = pc.binary_length(texts.cast(pa.large_binary())).fill_null(0)
        part = np.cumsum(lengths.to_numpy(zero_copy_only=False)) // size
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            if b > a:
                yield batch.slice(a, b - a)


def sequence_hashes(hashes: np.ndarray, words: int) -> np.ndarray:
    """For each word, the hash of it and the ``words - 1`` after it, by doubling.

    The last entries, which lack followers, hold no meaningful value.
    """
    out, have = hashes, 1
    while have < words:
        more = min(have, words - have)
        step = np.zeros_like(out)
        step[:len(out) - more] = out[more:]
        out = mix(out * np.uint64(_BASE) + step + np.uint64(have))
        have += more
    return out
