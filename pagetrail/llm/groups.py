"""Groups of rows inside one task, and what links connect there."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows, the first row that links ``a[i] - b[i]`` connect it with."""
    roots = np.arange(n)
    while len(a):
        lower = roots.copy()
        np.minimum.at(lower, a, roots[b])
        np.minimum.at(lower, b, roots[a])
        lower = lower[lower]
        if (lower == roots).all():
            break
        roots = lower
    return roots


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables with all rows of one group each, from rows sorted by integer ``keys``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [batch.column(k).to_numpy() for k in keys]
        new = np.zeros(batch.num_rows, bool)
        for v in values:
            new[1:] |= v[1:] != v[:-1]
        if held and any(held[-1].column(k)[-1].as_py() != v[0] for k, v in zip(keys, values)):
            yield pa.Table.from_batches(held)
            held = []
        cuts = [0, *np.flatnonzero(new), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if a:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
