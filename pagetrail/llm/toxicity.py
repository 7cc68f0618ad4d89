"""Scoring texts for abuse with a lexicon learned from labelled documents."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetrail.llm.kept import Kept
from pagetrail.llm.lexicon import LOOKALIKES, Lexicon
from pagetrail.session import written

#: The model is fitted on at most this many labelled documents of each class,
#: chosen by a hash of their id.  Everything else covers all rows.
TOXIC_SAMPLE, CLEAN_SAMPLE = 2000, 4000
#: The least evidence for a term: twice the log likelihood ratio of its use in
#: toxic and in clean documents.
LEAST_EVIDENCE = 25.0
STEM_LENGTHS = range(4, 9)
#: Words on either side of a term that tell quotation from abuse.
CONTEXT = 6
QUOTES = "\"“”„«»"
#: Bytes of looked-up words that a Python worker keeps.
KEPT_WORDS = 30 << 20
THRESHOLD = 0.3
_WORD = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class ToxicityModel:
    words: dict[str, float]
    stems: dict[str, float]
    quoting: frozenset[str] = frozenset()  #: words that stand around terms where nobody is abused
    coefficients: tuple[float, ...] = ()


def known_words(model: ToxicityModel) -> Kept:
    """What the model's lexicon says about each word: weight and edits, or None."""
    find = Lexicon(model.words, model.stems).find
    return Kept(lambda word: find(word if word.isalpha() or word.isdigit()
                                  else word.translate(LOOKALIKES)), KEPT_WORDS)


def text_evidence(text: str, known: Kept,
                  quoting: frozenset[str]) -> tuple[float, float, float, float]:
    """Weights of a text's terms as abuse, in quotation and misspelled, and their density.

    A term is in quotation when a quotation mark stands on both sides within the
    context window, or one of the ``quoting`` words stands there.
    """
    text = text.lower()
    words = _WORD.findall(text)
    found = [(i, hit) for i, hit in enumerate(map(known.__getitem__, words)) if hit]
    if not found:
        return 0.0, 0.0, 0.0, 0.0
    abuse = quoted = misspelled = 0.0
    places = [m.span() for m in _WORD.finditer(text)]
    for i, (weight, edits) in found:
        first, last = max(0, i - CONTEXT), min(len(words) - 1, i + CONTEXT)
        before, after = text[places[first][0]:places[i][0]], text[places[i][1]:places[last][1] + 1]
        if (any(q in before for q in QUOTES) and any(q in after for q in QUOTES)
                or not quoting.isdisjoint(words[first:last + 1])):
            quoted += weight
        elif edits:
            misspelled += weight
        else:
            abuse += weight
    density = 100 * (abuse + misspelled) / len(words)
    return tuple(float(np.log1p(x)) for x in (abuse, quoted, misspelled, density))


def words_around(text: str, known: Kept) -> tuple[list[str], list[str]]:
    """Distinct words within the context window of a term, and those elsewhere, if there is a term."""
    words = _WORD.findall(text.lower())
    terms = [i for i, hit in enumerate(map(known.__getitem__, words)) if hit]
    near = {k for i in terms for k in range(max(0, i - CONTEXT), i + CONTEXT + 1)} - set(terms)
    inside = {w for i, w in enumerate(words) if i in near}
    return sorted(inside), sorted(set(words) - inside) if terms else []


def _sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, toxic`` of the documents that the model is fitted on."""
    order = F.xxhash64("doc_id")
    chosen = [labels.where((F.col("toxic") == value) & F.col("doc_id").isNotNull())
              .select("doc_id", "toxic").distinct().orderBy(order, "doc_id").limit(most)
              for value, most in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE))]
    ids = written(chosen[0].unionByName(chosen[1]), "labelled")
    return written(docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
                   .select("text", "toxic"), "sample").repartition(16)


def _terms(sample: DataFrame) -> DataFrame:
    """``term, stem, weight`` of words and stems that mark toxic documents.

    A word counts once for each word that it follows, so that a text with many
    copies does not make all its words look telling.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{M}]+"), lambda w: F.length(w) > 2)
    pairs = (sample.select("toxic", words.alias("w"))
             .select("toxic", F.explode(F.arrays_zip(
                 F.concat(F.array(F.lit("")), "w").alias("before"), F.col("w").alias("word"))))
             .select("toxic", "col.*").where("word is not null").distinct())
    uses = written(pairs.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("t"),
                                             F.count_if(F.col("toxic") == 0).alias("c")), "uses")
    all_t, all_c = uses.agg(F.sum("t"), F.sum("c")).first()
    if not all_t or not all_c:
        return uses.select("word", F.lit(False).alias("stem"), F.lit(0.0).alias("weight")).limit(0)
    stems = F.explode(F.array(*[F.when(F.length("word") > n, F.substring("word", 1, n))
                                for n in STEM_LENGTHS]))
    terms = uses.select("word", F.lit(False).alias("stem"), "t", "c").unionByName(
        uses.select(stems.alias("word"), "t", "c").where("word is not null").groupBy("word")
        .agg(F.sum("t").alias("t"), F.sum("c").alias("c"), F.count(F.lit(1)).alias("n"))
        .where("n > 2").select("word", F.lit(True).alias("stem"), "t", "c"))
    return (terms.withColumn("weight", F.log((F.col("t") + 0.5) / all_t)
                             - F.log((F.col("c") + 0.5) / all_c))
            .where((F.col("weight") > 2) & (_surprise(all_t / (all_t + all_c)) > LEAST_EVIDENCE))
            .select("word", "stem", "weight"))


def _surprise(share: float) -> Column:
    """Evidence that columns ``t`` and ``c`` are not split as ``share`` says."""
    part = lambda n, expected: F.when(F.col(n) > 0, F.col(n) * F.log(
        F.col(n) / ((F.col("t") + F.col("c")) * F.lit(expected)))).otherwise(0.0)
    return 2 * (part("t", share) + part("c", 1 - share))


def _quoting(sample: DataFrame, model: ToxicityModel) -> frozenset[str]:
    """Words that stand near terms in clean documents more than in toxic ones.

    Words that clean documents also have more often elsewhere, such as the common
    ones of a language, don't count.
    """
    key = _key(model)

    @F.pandas_udf("near array<string>, far array<string>")
    def around(texts: pd.Series) -> pd.DataFrame:
        known = _worker_words(key, model)
        return pd.DataFrame([words_around(t or "", known) for t in texts], columns=["near", "far"])

    words = written(sample.select("toxic", around("text").alias("w")).where("size(w.near) > 0"),
                    "contexts")
    toxic, clean = words.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not toxic or not clean:
        return frozenset()
    uses = [words.select("toxic", F.explode(f"w.{place}").alias("word"),
                         F.lit(place == "near").alias("near")) for place in ("near", "far")]
    count = lambda near, toxic: F.count_if((F.col("near") == near) & (F.col("toxic") == toxic))
    uses = uses[0].unionByName(uses[1]).groupBy("word").agg(
        count(True, 1).alias("t"), count(True, 0).alias("c"),
        count(False, 1).alias("far_t"), count(False, 0).alias("far_c"))
    found = uses.where("(t + 0.5) / (c + 0.5) < (far_t + 0.5) / (far_c + 0.5) / 4").where(
        (F.col("t") * clean < F.col("c") * toxic)
        & (_surprise(toxic / (toxic + clean)) > LEAST_EVIDENCE))
    return frozenset(r["word"] for r in found.select("word").collect())


_words: dict[str, Kept] = {}


def _key(model: ToxicityModel) -> str:
    terms = sorted(model.words.items()), sorted(model.stems.items())
    return hashlib.sha256(repr(terms).encode()).hexdigest()


def _worker_words(key: str, model: ToxicityModel) -> Kept:
    """The model's known words, kept in the Python worker from task to task."""
    if key not in _words:
        _words.clear()
        _words[key] = known_words(model)
    return _words[key]


def _evidence(model: ToxicityModel, text: str) -> Column:
    """A column with :func:`text_evidence` of another."""
    key = _key(model)

    @F.pandas_udf("array<double>")
    def rate(texts: pd.Series) -> pd.Series:
        known = _worker_words(key, model)
        return pd.Series([text_evidence(t or "", known, model.quoting) for t in texts], dtype=object)

    return rate(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn terms and their weights from documents whose ``toxic`` label is 0 or 1.

    Without labels of both classes the model finds nothing and scores 0.
    """
    sample = _sample(docs, labels)
    terms = _terms(sample).collect()
    model = ToxicityModel({r["word"]: r["weight"] for r in terms if not r["stem"]},
                          {r["word"]: r["weight"] for r in terms if r["stem"]})
    model = replace(model, quoting=_quoting(sample, model))
    n = dict(labels.where("toxic in (0, 1)").groupBy("toxic").count().collect())
    if len(n) < 2:
        return ToxicityModel({}, {}, coefficients=(-30.0, 0.0, 0.0, 0.0, 0.0))
    rows = sample.select("toxic", _evidence(model, "text").alias("evidence")).collect()
    x = np.array([[1.0, *r["evidence"]] for r in rows])
    y = np.array([r["toxic"] for r in rows], float)
    # The sample holds more toxic documents than the corpus; weights undo that.
    weight = np.where(y == 1, n[1] / max(1, y.sum()), n[0] / max(1, (1 - y).sum()))
    weight *= len(y) / weight.sum()
    beta = np.zeros(x.shape[1])
    for _ in range(50):  # Newton's steps on the penalised likelihood
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 0.1 * beta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta))
        step = np.linalg.solve(curve, slope)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return replace(model, coefficients=tuple(map(float, beta)))


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """Probability that a whole text is toxic; a null text counts as empty."""
    first, *rest = [F.lit(b) for b in model.coefficients]
    line = F.aggregate(F.zip_with(_evidence(model, text), F.array(*rest), lambda x, b: x * b),
                       first, lambda a, x: a + x)
    return 1 / (1 + F.exp(-F.greatest(F.least(line, F.lit(30.0)), F.lit(-30.0))))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows whose text scores below the threshold, with all their columns."""
    return docs.where(toxicity_score(model) < threshold)
