"""Near-duplicate vectors, compared exactly but mostly in eight bits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetrail.llm.groups import local_roots
from pagetrail.operators.components import link_components
from pagetrail.session import written

#: Distinct vectors of one label that are compared at a time.
TILE = 4096
_ROWS = 512
BROADCAST_LABELS = 50_000


def _quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers from -127 to 127, their scale, and the length of what rounding lost.

    ``x`` holds unit vectors; ``x - scale * q`` has at most the length returned.
    """
    scale = np.abs(x).max(1) / 127
    q = np.rint(x / scale[:, None]).astype(np.int8)
    return q, scale, np.linalg.norm(x - q * scale[:, None], axis=1) + 1e-12


def linked_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices of rows of unit vectors ``x`` and ``y`` with a product of ``threshold`` or more.

    The product of two quantised vectors is off by at most
    ``lost_x + lost_y + lost_x * lost_y``.  Only rows and columns with a pair
    that may reach the threshold are multiplied again in double precision.
    """
    # Products of whole numbers this small are exact in single precision up to 1040 dimensions.
    exact = np.float32 if x.shape[1] * 127 * 127 < 1 << 24 else np.float64
    (qx, sx, ex), (qy, sy, ey) = _quantised(x), _quantised(y)
    qy = qy.astype(exact).T
    found = []
    for at in range(0, len(x), _ROWS):
        rows = slice(at, at + _ROWS)
        near = (qx[rows].astype(exact) @ qy) * sx[rows, None] * sy
        near = near + ex[rows, None] + ey + ex[rows, None] * ey >= threshold - 1e-9
        r, c = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        if len(r):
            i, j = np.nonzero((x[rows][r] @ y[c].T >= threshold) & near[np.ix_(r, c)])
            found.append((r[i] + at, c[j]))
    if not found:
        return np.zeros(0, int), np.zeros(0, int)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def link_near_vectors(vectors: DataFrame, threshold: float = 0.98,
                      tile: int = TILE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for ``vec_id, embedding, label`` rows.

    Two vectors are linked when their labels are equal and their cosine is at
    least ``threshold``.  ``component_id`` is the smallest id that links reach,
    and the vector with that id is kept.  Null labels, null or zero vectors and
    vectors with a null, infinite or undefined component link with nothing;
    vectors of different lengths are not compared.

    Equal vectors are compared once.  The distinct vectors of a label are dealt
    into tiles, and each pair of tiles is one group, so no task holds more than
    two tiles however large a label is.
    """
    sound = (F.col("label").isNotNull() & F.col("embedding").isNotNull()
             & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v)
                        & (F.abs(v) < float("inf")))
             & F.exists("embedding", lambda v: v != 0))
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(sound, F.lit(False))
                          .alias("sound"), F.size("embedding").alias("dims"),
                          F.xxhash64("embedding").alias("h1"),
                          F.xxhash64(F.lit(1), "embedding").alias("h2"))
    key = ["label", "dims", "h1", "h2"]
    distinct = written(rows.where("sound and vec_id is not null").groupBy(*key)
                       .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"),
                            F.first("embedding").alias("embedding")), "vectors")
    sizes = distinct.groupBy("label", "dims").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int")
                                                  .alias("tiles"))
    sizes = written(sizes, "labels")
    if sizes.count() <= BROADCAST_LABELS:
        sizes = F.broadcast(sizes)
    own = F.pmod("h1", F.col("tiles")).cast("int")
    tiled = (distinct.join(sizes, ["label", "dims"])
             .select("label", "dims", "id", "copies", "embedding", own.alias("own"),
                     F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
             .select("*", F.least("own", "other").alias("low"), F.greatest("own", "other")
                     .alias("high")).drop("other"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        copies, own = table["copies"].to_numpy(), table["own"].to_numpy()
        values = table["embedding"].combine_chunks()
        x = values.flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
        x /= np.abs(x).max(1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        one, two = np.flatnonzero(own == low), np.flatnonzero(own == high)
        if not len(one) or not len(two):
            return empty
        a, b = linked_pairs(x[one], x[two], threshold)
        a, b = one[a], two[b]
        if low == high:
            a, b = a[a < b], b[a < b]
        links = (np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids)))
        some = np.flatnonzero(links)
        return pa.table({"id": ids[some], "links": links[some].astype(np.int64),
                         "root": ids[local_roots(len(ids), a, b)[some]]})

    empty = pa.table({"id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()),
                      "root": pa.array([], pa.int64())})
    found = written(tiled.groupBy("label", "dims", "low", "high")
                    .applyInArrow(compare, "id bigint, links bigint, root bigint"), "links")
    parts = link_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = (found.groupBy("id").agg(F.sum("links").alias("links"))
              .join(parts.withColumnRenamed("node", "id"), "id"))
    linked = distinct.select(*key, "id", "copies").join(linked, "id", "left").where(
        "copies > 1 or links is not null")
    component = F.coalesce("component", "id", "vec_id")
    return (rows.select("vec_id", "sound", *key).join(
                linked.withColumn("sound", F.lit(True)), [*key, "sound"], "left")
            .select(F.col("vec_id").cast("bigint"),
                    (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0)))
                    .cast("bigint").alias("n_links"), component.cast("bigint").alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
