"""Finding secrets in texts, with a look inside encoded ones."""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: In order of rank for spans that start together.
KINDS = ("assign", "access", "hex", "token", "key")
_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Three parts with dots between them, looked up once for each part, so that long ones take linear time.
_DOTTED = re.compile(r"(?<![A-Za-z0-9_-])(?=([A-Za-z0-9_-]++)\.[A-Za-z0-9_-]++\.([A-Za-z0-9_-]*+))")
#: Line breaks, also as JSON and other quoted text write them.
_BREAK = r"(?:\r?\n|(?:\\+r)?\\+n)"
_GAP = r"(?:\s|\\+[rn])"
#: Encoded keys are at least this long; base64 may be wrapped in lines, the last of any length.
_ENCODED = re.compile(rf"([A-Za-z0-9+/]{{40,}}(?:{_BREAK}[A-Za-z0-9+/]{{40,}})*)"
                      rf"(?:{_BREAK}[A-Za-z0-9+/]+)?={{0,2}}")
_BEGIN = re.compile(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----")
_END = re.compile(r"-----END [A-Z ]{0,40}PRIVATE KEY-----")
#: What lies between them: gaps and pieces of base64.
_PEM_PART = re.compile(rf"{_GAP}++|([A-Za-z0-9+/=]++)")
REPLACEMENT = "[secret]"


def _signed_token(head: str) -> bool:
    """Whether the first part of a dotted token is a header that names its algorithm."""
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of DER elements that fill ``data`` exactly, else None."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            n = length & 0x7F
            if not 1 <= n <= 4 or at + n > len(data):
                return None
            length, at = int.from_bytes(data[at:at + n], "big"), at + n
        if at + length > len(data):
            return None
        out.append((tag, data[at:at + length]))
        at += length
    return out


def _private_key(data: bytes) -> bool:
    """Whether bytes are a private key: an OpenSSH one, or a DER sequence that
    starts with a version and holds the parts of one of the usual layouts."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    parts = _elements(outer[0][1])
    if not parts or parts[0][0] != 2 or len(parts[0][1]) != 1 or parts[0][1][0] > 3:
        return False
    tags = [tag for tag, _ in parts]
    return (tags[1:3] == [0x30, 4]                      # PKCS 8: algorithm, key
            or len(tags) >= 6 and set(tags[:9]) == {2}  # RSA or DSA: numbers
            or len(tags) > 1 and tags[1] == 4)          # elliptic curve: key


def _between_markers(text: str) -> Iterator[tuple[int, int]]:
    """Where the base64 between the BEGIN and END lines of private keys starts and ends."""
    for begin in _BEGIN.finditer(text):
        end = text.find("-----", begin.end())
        if end < 0 or not _END.match(text, end):
            continue
        at, pieces = begin.end(), []
        while part := _PEM_PART.match(text, at, end):
            at = part.end()
            if part[1]:
                pieces.append(part.span())
        if at == end and pieces:
            yield pieces[0][0], pieces[-1][1]


def _signed_tokens(text: str) -> Iterator[tuple[int, int]]:
    """Places of dotted tokens whose header decodes."""
    done = 0
    for m in _DOTTED.finditer(text):
        start = m.start() + m[1].find("eyJ")
        if start >= max(done, m.start()) and _signed_token(text[start:m.end(1)]):
            done = m.end(2)
            yield start, done


def _decoded_key(text: str) -> bool:
    plain = re.sub(_GAP, "", text)
    tries = [lambda: base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)]
    if re.fullmatch("(?:[0-9A-Fa-f]{2})+", plain):
        tries.append(lambda: bytes.fromhex(plain))
    for decode in tries:
        try:
            if _private_key(decode()):
                return True
        except (ValueError, binascii.Error):
            pass
    return False


def secret_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret, by start and then by kind.

    ``assign``: a value of six or more characters given to a name like password
    or token; ``access``: cloud access key ids; ``hex``: long lower-case hex
    runs; ``token``: signed tokens whose header decodes; ``key``: base64 or hex
    that decodes to a private key with consistent nested lengths.
    """
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text)
             if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    found += [(start, end, "token") for start, end in _signed_tokens(text)]
    keys = [(start, end, "key") for start, end in _between_markers(text)
            if _decoded_key(text[start:end])]
    for m in _ENCODED.finditer(text):
        # A short last line may be the next word of the text instead.
        ends = [end for end in dict.fromkeys((m.end(), m.end(1)))
                if _decoded_key(text[m.start():end])]
        keys += [(m.start(), end, "key") for end in ends[:1]]
    found += set(keys)
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _digest(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_documents(docs: DataFrame) -> DataFrame:
    """Counts and places of secrets in every whole text; a null text is empty.

    ``n_assign, n_access, n_hex``: secrets found by pattern alone, whose spans
    ``base_sha256`` digests.  ``spans`` lists all spans as ``kind:start:end`` in
    code points, joined by commas.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                spans = secret_spans(text.as_py() or "")
                base = [s for s in spans if s[2] in KINDS[:3]]
                kinds = [s[2] for s in base]
                rows.append((*[kinds.count(k) for k in KINDS[:3]],
                             hashlib.sha256(_digest(base).encode()).hexdigest(), _digest(spans)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns[:3]],
                 *[pa.array(c, pa.string()) for c in columns[3:]]],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.selectExpr("cast(doc_id as bigint) as doc_id", "text").mapInArrow(
        scan, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, "
              "base_sha256 string, spans string")


def redact_documents(docs: DataFrame) -> DataFrame:
    """The same rows and columns with each secret in ``text`` replaced; null stays null."""
    @F.pandas_udf("string")
    def redact(texts):
        return texts.map(redact_text, na_action="ignore")

    return docs.withColumn("text", redact("text"))


def redact_text(text: str) -> str:
    """A text with its secrets, overlapping ones as one, replaced."""
    out, at = [], 0
    for start, end, _ in secret_spans(text):
        if start >= at:
            out += [text[at:start], REPLACEMENT]
        at = max(at, end)
    return "".join([*out, text[at:]])
