"""Rules that keep texts of usual quality, with limits learned from the corpus.

Everything is a Spark expression: the rules' figures are array functions of one
row, and the limits come from mergeable quantile sketches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetrail.llm.text import WORD
from pagetrail.session import written

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Words of a window that counts as repeated when its text has it twice.
WINDOW = 5
#: The quantiles of what a group belongs to count like so many texts of its own.
WIDER_WEIGHT = 50
#: A figure is unusual beyond its group's median plus this many times the
#: distance from there to the 75th percentile, and beyond the slack below.
SPREAD = 6.0
#: Figures that the learned limits apply to, with the least distance from the
#: median at which a text may be refused where a group hardly varies.
SLACK = {"symbol_share": 0.04, "dup_line_share": 0.4, "word_length": 2.0}
BROADCAST_GROUPS = 50_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five that occur twice or more in the same text."""
    def windows(hashes: Column) -> Column:
        last = F.size(hashes) - WINDOW
        return F.when(last < 1, F.lit(0)).otherwise(_let(
            F.sort_array(F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.struct(
                F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]).alias("h"),
                i.alias("i")))), covered))

    def covered(sorted_windows: Column) -> Column:
        def twice(w: Column, i: Column) -> Column:
            same = [F.get(sorted_windows, i + k)["h"] == w["h"] for k in (-1, 1)]
            return F.coalesce(same[0], F.lit(False)) | F.coalesce(same[1], F.lit(False))
        starts = F.sort_array(F.transform(F.filter(sorted_windows, twice), lambda w: w["i"]))
        return _let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, i: F.least(F.coalesce(F.get(s, i + 1) - x, F.lit(WINDOW)),
                                                F.lit(WINDOW))),
            F.lit(0), lambda a, b: a + b))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), windows)


def text_figures(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts that the rules use; a null text counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word, equal to an earlier one) and
    ``n_repeat_words`` (words in five-word windows found twice or more).
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    return docs.select(
        "doc_id", "lang", "source",
        _let(words, lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"),
                                       _repeated_words(w).cast("bigint").alias("n_repeat_words")))
        .alias("w"),
        F.length(F.translate(text, SPACES, "")).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint")
        .alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint")
        .alias("n_dup_lines"), F.size(lines).alias("n_lines")).select("*", "w.*").drop("w")


def keep_usual(docs: DataFrame) -> DataFrame:
    """The counts of :func:`text_figures` with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 10 words, or over a fifth of them repeated.
    Other texts are kept unless a figure lies far outside what is usual for
    their language and source.  What is usual comes from quantile sketches of
    the texts that pass the base rule, one for each language and source.  A
    group's quantiles are blended with those of its language, and these with the
    whole corpus, so that the fewer texts a group has, the less its own count.
    Null languages and sources are groups like any other.
    """
    share = lambda part, whole: F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)),
                                           F.lit(0.0))
    figures = {"symbol_share": share("n_symbols", "word_chars"),
               "dup_line_share": share("n_dup_lines", "n_lines"),
               "word_length": share("word_chars", "n_words")}
    rated = written(
        text_figures(docs)
        .withColumn("base_failed", (F.col("n_words") < 10)
                    | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
        .withColumns(figures), "figures")
    sketches = written(
        rated.where("not base_failed").groupBy("lang", "source")
        .agg(F.count(F.lit(1)).alias("n"),
             *[F.kll_sketch_agg_double(x).alias(x) for x in figures]), "sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(x).alias(x) for x in figures]]
    corpus = sketches.agg(*merged).select(*[_quantiles(x).alias(f"all_{x}") for x in figures])
    langs = sketches.groupBy("lang").agg(*merged).crossJoin(F.broadcast(corpus)).select(
        F.col("lang").alias("of_lang"),
        *[_blend(_quantiles(x), F.col(f"all_{x}")).alias(f"lang_{x}") for x in figures])
    limits = sketches.join(langs, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), F.struct(*[
            _upper_limit(_blend(_quantiles(x), F.col(f"lang_{x}")), SLACK[x]).alias(x)
            for x in figures]).alias("limit"))
    if sketches.count() <= BROADCAST_GROUPS:
        limits = F.broadcast(limits)
    # Groups without limits have no text that passes the base rule.
    rated = rated.join(limits, F.col("lang").eqNullSafe(F.col("of_lang"))
                       & F.col("source").eqNullSafe(F.col("of_source")), "left")
    limit = F.col("limit")
    usual = F.lit(True)
    for x in figures:
        usual = usual & F.coalesce(F.col(x) <= limit[x], F.lit(True))
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", "base_failed", (~F.col("base_failed") & usual)
                        .alias("kept"))


def _quantiles(figure: str) -> Column:
    """Median and 75th percentile of a sketch."""
    return F.array(*[F.kll_sketch_get_quantile_double(figure, F.lit(q)) for q in (0.5, 0.75)])


def _blend(own: Column, wider: Column) -> Column:
    """Quantiles of ``n`` texts, drawn towards those of a wider group."""
    return F.zip_with(own, wider, lambda a, b: (F.col("n") * a + WIDER_WEIGHT * b)
                      / (F.col("n") + WIDER_WEIGHT))


def _upper_limit(quantiles: Column, slack: float) -> Column:
    return _let(quantiles, lambda q: F.get(q, F.lit(0)) + F.greatest(
        SPREAD * (F.get(q, F.lit(1)) - F.get(q, F.lit(0))), F.lit(slack)))
