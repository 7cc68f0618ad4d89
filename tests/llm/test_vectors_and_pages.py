"""Vectors against all pairs, and web archives against the pages they were made of."""

import base64
import gzip
import hashlib
import io
import random

import numpy as np
import pytest

from pagetrail.llm import embeddings, warc

CHARS = "abc <>é文\r\n"


def _vectors():
    r = np.random.default_rng(2)
    base = r.normal(size=(40, 16))
    x = np.concatenate([base, base[:20] + r.normal(size=(20, 16)) * 0.05, base[:5] * 3])
    rows = [(i, [float(np.float32(v)) for v in row], i % 2) for i, row in enumerate(x)]
    rows += [(100, None, 0), (101, [0.0] * 16, 0), (102, [float("nan")] * 16, 0),
             (103, [None] * 16, 1), (104, rows[0][1], None), (105, rows[0][1], 0),
             (106, rows[0][1][:8], 0), (107, [], 0), (108, [float("inf")] * 16, 1)]
    return rows


@pytest.mark.parametrize("tile", [7, 4096])
def test_vectors_match_all_pairs(spark, tile):
    rows = _vectors()
    def unit(v):
        if not v or None in v or not np.isfinite(v).all() or not np.any(v):
            return None
        return np.array(v) / np.linalg.norm(v)
    units = {i: (unit(v), label) for i, v, label in rows}
    links = {i: [j for j, (y, m) in units.items() if i != j and label is not None and label == m
                 and x is not None and y is not None and len(x) == len(y) and x @ y >= 0.98]
             for i, (x, label) in units.items()}
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    got = {r["vec_id"]: r for r in embeddings.link_near_vectors(df, tile=tile).collect()}
    assert {i: got[i]["n_links"] for i in links} == {i: len(x) for i, x in links.items()}
    assert sum(map(len, links.values())) > 10
    for i, x in links.items():
        assert all(got[i]["component_id"] == got[j]["component_id"] <= j for j in [i, *x])
        assert got[i]["kept"] == (got[i]["component_id"] == i)


def test_archived_pages_come_back_whole(spark, scratch):
    r = random.Random(4)
    pages = [(i, "http://a.example/ b", "".join(r.choices(CHARS, k=r.choice([0, 10, 900, 70_000]))))
             for i in range(30)]
    pages += [(50, None, None), (51, "u", "\r\n\r\nWARC/1.1\r\n"), (52, "u", pages[3][2]),
              (53, "u", pages[3][2]), (54, "u", "é" * 50_000), (55, "u", "é" * 50_000)]
    warc.write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string"),
                       scratch)
    got = {r[0]: tuple(r)[1:] for r in warc.read_archive(spark, scratch).select(
        warc.page_of("record_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_of("refers_to")).collect()}
    first = {}
    for i, _, html in pages:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        again = first.setdefault(digest, i) != i
        assert got[i] == (len(data), digest, "revisit" if again else "response",
                          first[digest] if again else None)


def test_a_missing_segment_is_an_error(spark):
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nab"
    with pytest.raises(ValueError):
        warc.http_payload(block)
    with pytest.raises(ValueError):
        list(warc._records(io.BytesIO(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc")))


@pytest.mark.parametrize("header, packed", [
    ("Transfer-Encoding: chunked", False), ("Transfer-Encoding:chunked", False),
    ("TRANSFER-ENCODING:  Chunked ", False), ("Transfer-Encoding: gzip, chunked", True),
    ("Transfer-Encoding: gzip\r\nTransfer-Encoding: chunked", True),
    ("Transfer-Encoding: gzip,\r\n chunked", True)])
def test_transfer_codings_are_undone_however_they_are_written(header, packed):
    payload = b"0\r\n\r\nno chunk" * 40
    data = gzip.compress(payload) if packed else payload
    chunks = b"".join(b"%x;a=b\r\n%b\r\n" % (len(c), c) for c in (data[:7], data[7:]))
    block = f"HTTP/1.1 200 OK\r\n{header}\r\n\r\n".encode() + chunks + b"0\r\n\r\n"
    assert warc.http_payload(block) == payload


def test_archives_with_a_packed_member_for_each_record_are_read(spark, tmp_path):
    records = [warc._record("response", f"urn:{i}", b"HTTP/1.1 200 OK\r\nContent-Length: 3\r\n\r\nab%d" % i)
               for i in range(5)]
    info = warc._record("warcinfo", "urn:info", b"software: none")
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, [info, *records])))
    (tmp_path / "b.warc").write_bytes(warc._record("response", "urn:9", b"HTTP/1.1 200 OK\r\n\r\nplain"))
    got = {r["record_id"].strip("<>"): (r["payload_bytes"], r["payload_digest"])
           for r in warc.read_archive(spark, str(tmp_path)).collect()}
    want = {f"urn:{i}": b"ab%d" % i for i in range(5)} | {"urn:9": b"plain"}
    assert got == {i: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode())
                   for i, p in want.items()}
