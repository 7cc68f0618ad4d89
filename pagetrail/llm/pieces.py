"""Encoding texts with a SentencePiece BPE model, and decoding them.

Instead of merging pairs of pieces over and over, the encoder reads a text once
and keeps a table with the last piece of the encoding of every prefix.  That
piece is unique: of the pieces that end at a position (found by an automaton),
it is the one that may follow the last piece of the prefix before it.  Two
pieces may follow each other if merging their joint text gives back these two.
The ids are then read off the table from the end.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pagetrail.llm.kept import Kept
from pagetrail.llm.text import sliced

SPACE = "▁"
_CHUNK = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
#: Bytes of word encodings, and of answers on pairs of pieces, that a Python worker keeps for reuse.
#: The second has room for all pairs of usual texts, which take about 30 MB.
KEPT_WORDS, KEPT_PAIRS = 20 << 20, 64 << 20
#: Bytes of text encoded at a time.
SLICE = 1 << 20
MODEL_FILE = "piece_bpe_32k.model"


class PieceEncoder:
    """Encodes and decodes texts exactly as the library does with the same model."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        self.library = m = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._size = m.get_piece_size()
        self._bytes = {}
        self._score, self._id = {}, {}
        for i in range(self._size):
            piece = m.id_to_piece(i)
            if m.is_byte(i):
                self._bytes[int(piece[3:5], 16)] = i
            elif not (m.is_control(i) or m.is_unknown(i) or m.is_unused(i)):
                self._score[piece], self._id[piece] = m.get_score(i), i
        self._piece = {i: p for p, i in self._id.items()}
        self._automaton = ahocorasick.Automaton()
        for piece, i in self._id.items():
            if self._merged(piece) == [piece]:
                self._automaton.add_word(piece, (i, len(piece)))
        self._automaton.make_automaton()
        # Where no piece has a space after another character, none spans the start of a word.
        self._by_words = not any(SPACE in p.lstrip(SPACE) for p in self._id)
        self._pairs = Kept(self._may_follow, KEPT_PAIRS)
        self._words = Kept(lambda word: self._encode_chunk(SPACE + word), KEPT_WORDS)

    def _merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best pair, the leftmost of equals, until none is left."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, 0
            for i in range(len(parts) - 1):
                score = self._score.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, ids: int) -> bool:
        """Whether a piece may follow another, whose id is multiplied by the number of pieces.

        With usual models such a number has less than 30 bits, which Python handles fastest.
        """
        pair = [self._piece[i] for i in divmod(ids, self._size)]
        return self._merged("".join(pair)) == pair

    def _encode_chunk(self, chunk: str) -> tuple[int, ...]:
        last, starts = [-1] * (len(chunk) + 1), [0] * (len(chunk) + 1)  # -1: no piece ends here
        pairs, size, done = self._pairs, self._size, -1
        for end, (piece, length) in self._automaton.iter(chunk):
            if end != done:
                start = end + 1 - length
                before = last[start]
                if before >= 0 and not pairs[before * size + piece]:
                    continue
                last[end + 1], starts[end + 1], done = piece, start, end
        ids, at = [], len(chunk)
        while at:
            if last[at] < 0:  # a character that no piece has
                at -= 1
                ids += [self._bytes.get(b, self.library.unk_id())
                        for b in reversed(chunk[at].encode())]
            else:
                ids.append(last[at])
                at = starts[at]
        return tuple(ids[::-1])

    def encode(self, text: str) -> list[int]:
        """The ids of a text, with the end id."""
        text = self.library.normalize(text)
        if not self._by_words:
            chunks = [self._encode_chunk(text)]
        elif text[:1] == SPACE and SPACE * 2 not in text:
            chunks = map(self._words.__getitem__, text[1:].split(SPACE))
        else:
            chunks = (self._words[c[1:]] if c[0] == SPACE != c[1:2] else self._encode_chunk(c)
                      for c in _CHUNK.findall(text))
        ids = list(chain.from_iterable(chunks))
        ids.append(self.library.eos_id())
        return ids

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


_encoders: dict[bytes, PieceEncoder] = {}


def _encoder(model: bytes) -> PieceEncoder:
    """The model's encoder, made once in each Python worker."""
    key = hashlib.sha256(model).digest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]


def encode_documents(docs: DataFrame, model_path: str | None = None,
                     with_ids: bool = True) -> DataFrame:
    """``doc_id, ids, n_tokens, ids_sha256, decoded_sha256`` of every whole text.

    ``ids`` (left out unless ``with_ids``) ends with the model's end id; a null
    text counts as empty and has only that id.  The digests are of the decimal
    ids joined by spaces and of the text decoded from them.  ``model_path``
    defaults to the model in the folder that ``TOKENIZER_DIR`` names; only the
    driver reads it.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        model = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        decimal = [str(i) for i in range(encoder.library.get_piece_size())]
        for part in sliced(batches, size=SLICE):
            rows = []
            for text in part.column("text"):
                ids = encoder.encode(text.as_py() or "")
                joined = " ".join(map(decimal.__getitem__, ids))
                rows.append((len(ids), hashlib.sha256(joined.encode()).hexdigest(),
                             hashlib.sha256(encoder.decode(ids).encode()).hexdigest(),
                             pa.array(ids, pa.int32()) if with_ids else None))
            counts, digests, decoded, ids = zip(*rows)
            columns = [part.column("doc_id"), pa.array(counts, pa.int64()),
                       pa.array(digests, pa.string()), pa.array(decoded, pa.string())]
            if with_ids:
                ends = np.cumsum([0, *counts])
                columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                        pa.concat_arrays(ids)))
            yield pa.RecordBatch.from_arrays(columns, names[:len(columns)])

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.selectExpr("cast(doc_id as bigint) as doc_id", "text").mapInArrow(
        encode, schema + ", ids array<int>" * with_ids)
