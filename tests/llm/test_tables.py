"""Whole-table runs against plain Python, over tables made up for the tests."""

import hashlib
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import pytest

from pagetrail.llm import licences, mixing, ngram_join, runs, secrets, substrings, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(r):
    """Random words with made-up credentials, copies and repeated passages among them."""
    words = [f"w{i}" for i in range(300)] + ["é", "文字", "token=", "Password: 'abc123'", "api_key"]
    def text(n):
        parts = [r.choice(words) for _ in range(n)]
        for _ in range(n // 20):
            parts[r.randrange(n)] = r.choice([
                "secret = x.y/z+1", "AKIA" + "Q7" * r.randint(6, 10), "0a" * r.randint(10, 20) + "Z"])
        return r.choice([" ", "\n"]).join(parts)
    passage = text(40)
    texts = [text(r.randint(1, 150)) for _ in range(150)]
    texts += [f"{text(10)} {passage} {text(10)}" for _ in range(10)] + [passage, passage]
    return texts + [None, "", " \n"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with ``documents``, and its rows.  Columns have names that the operators use too."""
    folder = str(tmp_path_factory.mktemp("tables"))
    r = random.Random(11)
    rows = [(i, t, r.choice(["s1", "s2", "s3", "s4", None]), 5, "x", 1)
            for i, t in enumerate(_texts(r))]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string, copies int, plan string, "
                                "version int").write.parquet(f"{folder}/documents.parquet")
    return folder, rows


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_mix_matches_shares_dealt_source_by_source(spark, tables):
    folder, rows = tables
    size = {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    source = {i: s for i, _, s, *_ in rows}
    sizes = Counter()
    for i, s in source.items():
        sizes[s] += size[i]
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    target, left, free = {}, sum(sizes.values()), set(names)
    while True:  # clamp the sources over their limit and share what is left
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            break
        target |= {s: 3 * sizes[s] for s in over}
        left, free = left - sum(3 * sizes[s] for s in over), free - over
    target |= share
    taken = Counter()
    for x in runs.mixed_sources(spark, folder).collect():
        assert x["size"] == size[x["doc_id"]] and x["source_size"] == sizes[source[x["doc_id"]]]
        assert x["target"] == pytest.approx(target[source[x["doc_id"]]])
        assert x["taken"] <= 3 * x["size"]
        taken[source[x["doc_id"]]] += x["taken"]
    assert all(abs(taken[s] - target[s]) <= 200 for s in names)  # half of the longest text, or so


def test_mixed_documents_keep_columns_of_any_name(spark, tables):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet")
    mixed = mixing.mixed_documents(docs)
    assert mixed.dtypes == docs.dtypes
    want = {x["doc_id"]: x["copies"] for x in runs.mixed_sources(spark, tables[0]).collect()}
    got = Counter(x["doc_id"] for x in mixed.collect())
    assert {i: got[i] for i in want} == want


def test_secrets_match_plain_patterns(spark, tables):
    folder, rows = tables
    patterns = {
        "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}
    least = {"access": 20, "hex": 24}
    got = {x["doc_id"]: x for x in runs.found_secrets(spark, folder).collect()}
    total = Counter()
    for i, text, *_ in rows:
        spans = [(m.start(), k, kind, m.end()) for k, (kind, p) in enumerate(patterns.items())
                 for m in re.finditer(p, text or "")
                 if (len(m[2]) >= 6 if kind == "assign" else len(m[0]) >= least[kind])]
        joined = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans))
        counts = Counter(kind for _, _, kind, _ in spans)
        total += counts
        assert got[i]["base_sha256"] == _sha(joined)
        assert [got[i][f"n_{k}"] for k in patterns] == [counts[k] for k in patterns]
    assert all(total[k] > 20 for k in patterns)


def test_long_texts_are_scanned_in_linear_time():
    """The markers and tokens are made up for the test."""
    begin = "-----BEGIN PRIVATE KEY-----"
    for text in [begin + "\n" * 3_000_000, (begin + "\\n") * 50_000, begin + "\\" * 2_000_000,
                 "eyJ" * 1_000_000, "eyJ." * 500_000, "A" * 3_000_000, "AB\n" * 800_000]:
        start = time.monotonic()
        assert secrets.secret_spans(text) == []
        assert time.monotonic() - start < 20, text[:60]


def test_words_without_repeats_and_pieces_have_the_digests_of_their_texts(spark, tables):
    folder, rows = tables
    whole = {x["doc_id"]: x["text"] for x in substrings.remove_repeats(
        spark.read.parquet(f"{folder}/documents.parquet")).collect()}
    for x in runs.unrepeated_documents(spark, folder).collect():
        assert x["kept_sha256"] == _sha(whole[x["doc_id"]])
    assert any(n != " ".join(WORD.findall(t or "")) for (_, t, *_), n in zip(rows, whole.values()))


def test_licences_match_a_comparison_line_by_line(spark):
    known = [("One", "You may use this work freely, and share it."), ("Two", "No rights are kept here.")]
    r = random.Random(2)
    def spelled(text):  # other punctuation, case and spaces
        return "".join(r.choice([c.upper(), c]) if c.isalpha() else r.choice([c, "  ", f" {c}* "])
                       for c in text)
    rows = []
    for i in range(80):
        lines = [spelled(r.choice(known)[1]) if r.random() < 0.3 else f"line {r.randrange(9)} of prose"
                 for _ in range(r.randint(2, 12))]
        rows.append((i, "\n".join(lines)))
    plain = lambda text: " ".join(re.findall(r"\w+", text.lower()))
    want = Counter((i, name) for i, text in rows for line in text.split("\n") for name, t in known
                   if plain(line) == plain(t))
    got = licences.find_licences(spark.createDataFrame(rows, "doc_id bigint, text string"), known)
    assert {(x["doc_id"], x["licence"]): x["times"]
            for x in got.where("scope = 'line'").collect()} == want
    assert len(want) > 60


def test_any_number_of_copyright_holders_may_stand_before_a_licence(spark):
    """The holders are made up for the test."""
    mit = next(t for n, t in licences.KNOWN if n == "MIT" and t.startswith("Permission"))
    names = [f"Holder Number {i}" for i in range(600)]
    texts = ["Copyright (c) 2020 " + ",\n  ".join(names) + "\n" + mit,
             "\n".join(f"Copyright (c) {1990 + i % 30} {n}" for i, n in enumerate(names)) + "\n" + mit,
             "\n".join(f"(c) 2001 {n}\n  of Nowhere" for n in names) + "\n" + mit,
             "Copyright (c) 2020 " + ",\n  ".join(names) + "\nand nothing else",
             "copyright 2020 " * 100_000, "Copyright (c) 2020" + " " * 300_000 + "x"]
    start = time.monotonic()
    got = licences.find_licences(spark.createDataFrame(list(enumerate(texts)),
                                                       "doc_id bigint, text string"))
    assert sorted((x["doc_id"], x["licence"]) for x in got.where("scope = 'text'").collect()) == [
        (0, "MIT"), (1, "MIT"), (2, "MIT")]
    assert time.monotonic() - start < 60


def test_texts_that_share_an_id_are_told_apart(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    copy, unique, twice = words("a", 40), words("b", 40), words("c", 40)
    rows = [(1, copy, 1), (5, copy, 2), (5, unique, 3), (7, twice, 4), (7, twice, 4),
            (None, copy, 5), (8, None, 6), (8, "", 7), (9, unique + " " + unique, 8)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, first int")
    got = defaultdict(list)
    for x in substrings.remove_repeats(docs).collect():
        got[x["doc_id"]].append(x["text"])
    assert sorted(got[5]) == ["", unique] and got[1] == [copy] and got[7] == [twice, twice]
    assert got[None] == [copy] and got[9] == [""]

    # The last text is similar to the unique one.
    kept = Counter(tuple(x) for x in ngram_join.drop_similar(docs).collect())
    assert kept == Counter([(1, copy, 1), (5, unique, 3), (7, twice, 4), (None, copy, 5),
                            (8, None, 6), (8, "", 7)])


def test_toxicity_run_leaves_a_fixed_quarter_out(spark, tmp_path):
    """Invented words stand for abuse.  Near one word, in any language, they hurt nobody."""
    r = random.Random(8)
    rows, labels = [], []
    for i in range(1600):
        words = [f"t{chr(97 + r.randrange(26))}{chr(97 + r.randrange(26))}" for _ in range(50)]
        toxic, quoted = i % 8 == 0, i % 16 == 1
        for at in (10, 30) if toxic or quoted else ():
            words[at] = "gromblix"
            words[at + 2] = "zitiert" if quoted else words[at + 2]
        rows.append((i, " ".join(words)))
        labels.append((i, 1, int(toxic)))
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    model = toxicity.fit_toxicity(*[spark.read.parquet(f"{tmp_path}/{t}.parquet")
                                    for t in ("documents", "labels")])
    assert model.quoting == {"zitiert"}
    got = runs.toxic_documents(spark, str(tmp_path)).collect()
    assert all(x["held_out"] == (zlib.crc32(str(x["doc_id"]).encode()) % 4 == 2) for x in got)
    assert all(0 <= x["score"] <= 1 and x["predicted"] == (x["score"] >= 0.3) for x in got)
    assert [x["doc_id"] for x in got if x["predicted"] != (x["doc_id"] % 8 == 0)] == []
