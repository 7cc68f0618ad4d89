"""Dealing documents into shards that all hold the same mixture of sources.

The rows of each source are shuffled with a seed and ranked.  A row's rank as a
fraction of its source's size says where in the whole order it belongs, so
sorting by that fraction interleaves the sources in proportion.  Cutting the
order into equal runs gives the shards.

Ranks are exact at any size without sorting a source, or the table, in one
task: rows are counted in ``PARTS`` slices of the hash (and then of the
fraction), and only inside a slice are they put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetrail.session import written

#: Slices of a source's hashes, and of the whole order.
PARTS = 4096
_BITS = PARTS.bit_length() - 1


def _ranked(rows: DataFrame, group: Column, part: Column, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``name``, the place from 0 among those of equal ``group``, and ``<name>_of``,
    their number, where ``part`` grows with ``order``."""
    rows = rows.select("*", group.alias("_group"), part.alias("_part"))
    sizes = rows.groupBy("_group", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_group").orderBy("_part")
    sizes = sizes.select(
        F.col("_group").alias("_g"), F.col("_part").alias("_p"),
        (F.sum("_n").over(before) - F.col("_n")).alias("_before"),
        F.sum("_n").over(Window.partitionBy("_group")).alias(f"{name}_of"))
    inside = Window.partitionBy("_group", "_part").orderBy(*order)
    return (rows.withColumn("_at", F.row_number().over(inside) - 1)
            .join(sizes, F.col("_group").eqNullSafe(F.col("_g")) & (F.col("_part") == F.col("_p")))
            .withColumn(name, F.col("_before") + F.col("_at"))
            .drop("_group", "_part", "_g", "_p", "_at", "_before"))


def interleaved_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``docs`` as one column ``row`` with its ``shard`` and its ``slot`` there, both from 0.

    Shards differ by one row at most, and each holds its even share of every
    source but for a few rows; sources with fewer rows than shards fall where
    chance puts them.  A null ``source`` is a source of its own.  Rows are
    shuffled by ``doc_id`` and then by all their other columns, so repeated ids
    get places of their own and a rerun deals every row to the same place.  Maps
    take no part in that order.
    """
    kinds = dict(docs.dtypes)
    content = [F.col(f"`{c}`") for c in docs.columns if "map<" not in kinds[c]]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col("source").alias("source"),
                       F.xxhash64(F.lit(seed), F.col("doc_id")).alias("key"),
                       F.xxhash64(F.lit(seed), *content).alias("tie"))
    # The top bits of the signed hash, from 0.
    part = F.shiftright("key", 64 - _BITS) + PARTS // 2
    rows = _ranked(rows, F.col("source"), part, ["key", "tie"], "rank")
    # Each source starts at its own point between two ranks, so that small ones don't meet in the middle.
    start = (F.pmod(F.xxhash64(F.lit(seed + 1), "source"), F.lit(1 << 20)) + 0.5) / (1 << 20)
    rows = written(rows.select("row", "key", "tie",
                               ((F.col("rank") + start) / F.col("rank_of")).alias("fraction")),
                   "ranked")
    part = F.least(F.floor(F.col("fraction") * PARTS), F.lit(PARTS - 1)).cast("int")
    rows = _ranked(rows, F.lit(0), part, ["fraction", "key", "tie"], "place")
    shard = F.expr(f"place * {shards} div place_of")
    first = F.expr(f"(shard * place_of + {shards - 1}) div {shards}")
    return (rows.withColumn("shard", shard.cast("int"))
            .select("row", "shard", (F.col("place") - first).alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0,
                 rows_per_file: int = 1_000_000) -> None:
    """Write ``docs`` below ``path``, a folder ``shard=<n>`` for each shard, rows in the order of slots.

    Where ``docs`` has a column ``shard`` already, the folders are named ``shard_``.
    """
    name = "shard"
    while name in map(str.lower, docs.columns):
        name += "_"
    part = F.floor(F.col("slot") / rows_per_file).alias("part")
    (interleaved_shards(docs, shards, seed).select("*", part)
     .repartition("shard", "part").sortWithinPartitions("shard", "slot")
     .select("row.*", F.col("shard").alias(name)).write.partitionBy(name).parquet(path))
