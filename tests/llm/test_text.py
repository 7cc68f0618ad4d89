"""Word hashes, groups of sorted rows and components against plain Python."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from pagetrail.llm import text
from pagetrail.llm.groups import local_roots, whole_groups
from pagetrail.llm.lexicon import Lexicon
from pagetrail.operators.components import link_components

TEXTS = ["a b  a", None, "", " \t\n", "é\x0bé\x0c文字 b", "x" * 5000 + " a", "a", "b"]


@pytest.mark.parametrize("block", [3, 64, 1 << 20])
def test_equal_words_hash_alike_and_others_do_not(monkeypatch, block):
    monkeypatch.setattr(text, "BLOCK", block)
    hashes, bounds = text.word_hashes(pa.array(TEXTS))
    words = [re.findall(text.WORD, t or "") for t in TEXTS]
    assert np.diff(bounds).tolist() == [len(w) for w in words]
    flat = [w for ws in words for w in ws]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))


def test_sliced_arrays_start_at_their_own_first_text():
    hashes, bounds = text.word_hashes(pa.array(TEXTS).slice(4, 2))
    assert bounds.tolist() == [0, 4, 6]
    assert hashes[-1] == text.word_hashes(pa.array(["a"]))[0][0]


def test_groups_stay_whole_across_batches():
    keys = [1, 1, 2, 3, 3, 3, 4, 4, 9]
    rows = [pa.RecordBatch.from_pydict({"k": keys[a:b]}) for a, b in ((0, 1), (1, 5), (5, 5), (5, 9))]
    got = [t["k"].to_pylist() for t in whole_groups(iter(rows), ["k"])]
    assert got == [[1, 1], [2], [3, 3, 3], [4, 4], [9]]


def test_local_roots_follow_chains():
    assert local_roots(6, np.array([4, 3, 2]), np.array([3, 2, 1])).tolist() == [0, 1, 1, 1, 1, 5]


def test_a_chain_of_300_is_one_component(spark):
    links = [(i, i + 1) for i in range(1, 300)] + [(900, 901), (5000, 5000), (None, 3)]
    got = dict(link_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert got == {i: 1 for i in range(1, 301)} | {900: 900, 901: 900, 5000: 5000}


def test_lexicon_finds_words_with_one_edit_as_a_full_comparison_does():
    r = random.Random(4)
    word = lambda: "".join(r.choices("abc", k=r.randint(3, 10)))
    terms = {word(): float(i + 1) for i in range(60)}
    lexicon = Lexicon(terms, {})

    def edits(term):
        cuts = [(term[:i], term[i:]) for i in range(len(term) + 1)]
        return {a + b[1:] for a, b in cuts if b} | {a + c + b[k:] for a, b in cuts for c in "abc"
                                                    for k in (0, 1)}

    near = {t: edits(t) for t in terms if len(t) >= 5}
    for _ in range(3000):
        w = word()
        want = (terms[w], 0) if w in terms else None
        if not want and (found := [terms[t] for t, e in near.items() if w in e]):
            want = max(found), 1
        assert lexicon.find(w) == want, w
