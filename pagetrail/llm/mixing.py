"""Mixing sources of documents to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetrail.llm.text import WORD
from pagetrail.session import written

#: Parts that a source's documents are dealt into; the mix ends at the border
#: of one, so it misses its target by half a part or half a document at most.
PARTS = 2048
#: A plan with at most this many sources is sent to all executors (a few MB).
BROADCAST_SOURCES = 50_000


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give ``source`` rows a ``weight`` in order of name, null last, repeating ``cycle``."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.withColumn("weight", F.get(weights, (place % len(cycle)).cast("int")))


def fill_to_weights(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Share all words among ``source, source_size, weight`` rows; adds ``target``.

    Sources whose share exceeds ``max_epochs`` times their size are clamped
    there; what they leave is shared anew among the rest in proportion to their
    weights, until no source exceeds its limit.  Only two sums reach the
    driver in each round.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= limit
        n, kept, weight = sources.agg(
            F.count_if(full), F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        if n == clamped or not weight:
            break
        clamped, level = n, (total - kept) / weight
    return sources.withColumn("target", F.when(full, limit)
                              .otherwise(F.col("weight") * F.lit(level)))


def mix_plan(docs: DataFrame, size: Column, max_epochs: float = 3.0, seed: int = 0,
             cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """How often to take the documents of each source, for :func:`take`.

    Every document of a source is taken ``target / source_size`` times: the
    whole part of that for all of them, and once more for a seeded sample that
    holds the fraction's share of the source's words.  The sample is a run of
    hashed parts, so a rerun takes the same documents.
    """
    parts = written(docs.groupBy("source", _part(seed).alias("part"))
                    .agg(F.sum(size).alias("words")), "parts")
    sources = written(cycled_weights(parts.groupBy("source")
                                     .agg(F.sum("words").alias("source_size")), cycle), "sources")
    times = F.when(F.col("source_size") > 0,
                   F.least(F.col("target") / F.col("source_size"), F.lit(float(max_epochs)))) \
        .otherwise(0.0)
    plan = fill_to_weights(sources, max_epochs) \
        .withColumn("whole", F.floor(times).cast("int")) \
        .withColumn("wanted", (times - F.floor(times)) * F.col("source_size"))
    # The border nearest to the wanted words: a part is in when its middle lies below them.
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("part"))
    borders = (parts.withColumn("middle", upto - F.col("words") / 2)
               .join(plan.select(F.col("source").alias("s"), "wanted"),
                     F.col("source").eqNullSafe(F.col("s")))
               .where("middle < wanted").groupBy("source").agg(F.max("part").alias("last")))
    return written(plan.join(borders.withColumnRenamed("source", "s"),
                             F.col("source").eqNullSafe(F.col("s")), "left")
                   .select(F.struct("source", "source_size", "target", "whole",
                                    F.coalesce("last", F.lit(-1)).alias("last"),
                                    F.lit(seed).alias("seed")).alias("plan")), "mix")


def take(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` with its ``plan`` and the number of ``copies`` that the mix takes.

    A null source is a source of its own.  Documents without words are taken
    with their part like any other, and rows with equal ``doc_id`` go together.
    """
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    return docs.join(plan, F.col("source").eqNullSafe(F.col("plan.source"))).withColumn(
        "copies", F.col("plan.whole")
        + (_part(F.col("plan.seed")) <= F.col("plan.last")).cast("int"))


def _part(seed: int | Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed).cast("int")), F.lit(PARTS))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, each as many times as it takes them.

    Null texts have no words.  Rows with equal ``doc_id``, or without one, are
    taken together.  Other columns may have any name.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return (take(rows, mix_plan(rows, F.col("size"))).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))


def word_count(text: Column) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")
