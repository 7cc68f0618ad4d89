"""Alignment of two tokenizers against a walk over their tokens."""

import base64
import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from pagetrail.llm import token_groups

SCHEMA = "doc_id bigint, text string, row string, pairs int"


def _texts():
    """Random texts in several scripts, copies, and odd ones."""
    r = random.Random(11)
    parts = ["the ", "ing", " Überraschung", "中文", "😀", "\n", "  ", "'s", "0123", "<|endoftext|>",
             "</s>", "é", "ﬁ", "=" * 40, " of", "tion ", "\t", "xqzw"]
    texts = ["".join(r.choices(parts, k=r.randint(1, 60))) for _ in range(80)]
    return [*texts, texts[0], texts[0], None, "", " ", "▁", "a▁b", "\0", "ab" * 3000, "-" * 5000]


def _walk(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(folder, token_groups.MODEL_FILE))
    ranks = {int(rank): token for token, rank in (
        line.split() for line in open(os.path.join(folder, token_groups.RANKS_FILE), "rb"))}
    piece = lambda i: (bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                       else b.id_to_piece(i).replace("▁", " ").encode())
    found, documents = [], Counter()
    for text in texts:
        ids = [a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        tokens = [[base64.b64decode(ranks[i]) for i in ids[0]], [piece(i) for i in ids[1]]]
        if any(b"".join(t) != f" {text}".encode() for t in tokens):
            ids = tokens = [[], []]
        ends = [np.cumsum([len(t) for t in part], dtype=int).tolist() for part in tokens]
        groups, at = [], [0, 0]
        for cut in sorted(set(ends[0]) & set(ends[1])):
            to = [e.index(cut) + 1 for e in ends]
            groups.append([x[i:j] for x, i, j in zip(ids, at, to)])
            at = to
        links = Counter((x, y) for one, two in groups for x in one for y in two)
        documents.update(links.keys())
        found.append((ids, groups, links))
    best = defaultdict(int)
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    for ids, groups, links in found:
        joined = ";".join("|".join(",".join(map(str, part)) for part in g) for g in groups)
        yield (len(ids[0]), len(ids[1]), len(groups), sum(links.values()),
               sum(n for p, n in links.items() if documents[p] == best[p[0]]),
               sum(n * documents[p] for p, n in links.items()),
               hashlib.sha256(joined.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("known, most_links", [(1 << 20, 1 << 20), (300, 50), (0, 1)])
def test_groups_and_links_match_a_walk(spark, monkeypatch, known, most_links):
    monkeypatch.setattr(token_groups, "KNOWN_PAIRS", known)
    texts = _texts()
    docs = spark.createDataFrame([(i // 2, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    got = token_groups.align_tokens(docs).drop("pairs", "uses").collect()
    assert sorted(map(tuple, got)) == sorted((i // 2, *r) for i, r in enumerate(_walk(texts)))
    monkeypatch.setattr(token_groups, "MOST_LINKS", most_links)
    groups = [np.array([0, 0, 1, 2]), np.array([0, 0, 0, 2])]
    ids = [np.array([5, 5, 6, 7]), np.array([1, 2, 1, 3])]
    links = Counter()
    for group, pair, uses in token_groups._links(groups, ids):
        links.update(dict(zip(zip(group.tolist(), pair.tolist()), uses.tolist())))
    pair = lambda a, b: a * (1 << 20) + b
    assert links == {(0, pair(5, 1)): 4, (0, pair(5, 2)): 2, (2, pair(7, 3)): 1}


def test_overlaps_join_through_others():
    starts, ends = np.array([0, 4, 9, 0, 2, 6, 9]), np.array([4, 9, 12, 2, 6, 9, 12])
    assert token_groups.interval_groups(starts, ends).tolist() == [0, 0, 1, 0, 0, 0, 1]


def test_no_documents(spark):
    assert token_groups.align_tokens(spark.createDataFrame([], SCHEMA)).count() == 0
