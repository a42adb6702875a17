"""Cost-balanced packing of documents into token sequences of a fixed length.

A document's cost is estimated as linear work per token plus attention that grows
with the square of its piece, and training steps wait for their costliest
sequence. So the longest documents go first, each to the cheapest sequence that
still has room.

Documents are tokenised and packed in the task that reads them, in blocks of about
``BLOCK_TOKENS``, so no token moves between machines. A block's padding is less than
one sequence.
"""

from __future__ import annotations

import heapq
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

SEQUENCE_TOKENS = 2048
BLOCK_TOKENS = 2_000_000
#: Estimated cost of a piece of n tokens: n + ATTENTION * n * n.
ATTENTION = 1 / 2048
DOCUMENT_END = 1

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, cost double"
)


class WordCache:
    """Token ids of whole texts, encoding each distinct word once per process.

    The tokeniser drops white space and never merges across it, so a text's ids
    are those of its words in order. Plain words go straight to the merge model;
    anything else takes the whole encoder.
    """

    LIMIT = 500_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_file(path)
        self.merges = self.encoder.model
        self.ids: dict[bytes, bytes] = {}
        # The byte-level alphabet: printable bytes stand for themselves, the rest
        # for the code points from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        self.alphabet = {**{b: chr(b) for b in plain}, **{b: chr(256 + i) for i, b in enumerate(rest)}}

    def whole(self, text: str) -> bytes:
        return np.array(self.encoder.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, key: bytes) -> bytes:
        stem = key.rstrip(b".,!?;:*&%$#|")
        if stem and stem != key and stem[-1:].isalpha():
            return self[stem] + self[key[len(stem) :]]
        word = key.decode()
        # Latin letters up to U+017F are single code points in normal form; these
        # two don't stay so in lower case.
        if word.isalpha() and max(word) < "\u0180" and "\u0130" not in word and "\u0149" not in word:
            spelled = "".join(map(self.alphabet.__getitem__, word.lower().encode()))
            return array("I", [token.id for token in self.merges.tokenize(spelled)]).tobytes()
        return self.whole(word)

    def __getitem__(self, word: bytes) -> bytes:
        found = self.ids.get(word)
        if found is None:
            found = self._word(word)
            if len(self.ids) >= self.LIMIT:
                self.ids.clear()
            self.ids[word] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        if "<|" in text:  # special tokens are matched before words are lower-cased
            return np.frombuffer(self.whole(text), "<u4")
        words = text.encode().lower().split()
        try:
            ids = b"".join(map(self.ids.__getitem__, words))
        except KeyError:
            ids = b"".join([self[word] for word in words])
        return np.frombuffer(ids, "<u4")


def packed(lengths: list[int], room: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pack documents of these token counts into sequences of ``room`` tokens.

    Returns pieces (document, start, length, sequence, offset). Whole multiples of
    ``room`` fill sequences of their own. Of the rest, the longest go first, each to
    the cheapest sequence with room left; what it can't hold goes on in the next.
    All sequences together have less than ``room`` tokens of padding.
    """
    pieces, sequence, rest = [], 0, []
    for document, length in enumerate(lengths):
        for start in range(0, length - room + 1, room):
            pieces.append((document, start, room, sequence, 0))
            sequence += 1
        if length % room:
            rest.append((length % room, document, length - length % room))
    rest.sort(key=lambda r: (-r[0], r[1]))
    count = -(-sum(r[0] for r in rest) // room)
    used = [0] * count
    cheapest = [(0.0, s) for s in range(count)]
    for length, document, start in rest:
        while length:
            cost, target = heapq.heappop(cheapest)
            part = min(length, room - used[target])
            pieces.append((document, start, part, sequence + target, used[target]))
            used[target] += part
            start, length = start + part, length - part
            if used[target] < room:
                heapq.heappush(cheapest, (cost + part + ATTENTION * part * part, target))
    return pieces


_caches: dict[str, WordCache] = {}


def _pack_partition(tokenizer: str, room: int):
    def block(ids: list, tokens: list[np.ndarray], first: int) -> tuple[pa.RecordBatch, int]:
        pieces = packed([len(t) for t in tokens], room)
        rows = [
            (
                ids[d], start, length, zlib.crc32(tokens[d][start : start + length].tobytes()), len(tokens[d]),
                first + sequence, offset, length + ATTENTION * length * length,
            )
            for d, start, length, sequence, offset in pieces
        ]
        names = [column.split()[0] for column in PIECES_SCHEMA.split(", ")]
        types = [pa.int64()] * 7 + [pa.float64()]
        arrays = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays(arrays, names=names), first + 1 + max(p[3] for p in pieces)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _caches.get(tokenizer) or _caches.setdefault(tokenizer, WordCache(tokenizer))
        end = np.array([DOCUMENT_END], "<u4")
        sequence = TaskContext.get().partitionId() << 36
        ids, tokens, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                tokens.append(np.concatenate([cache.encode(text.as_py() or ""), end]))
                ids.append(doc_id)
                held += len(tokens[-1])
                if held >= BLOCK_TOKENS:
                    rows, sequence = block(ids, tokens, sequence)
                    yield rows
                    ids, tokens, held = [], [], 0
        if ids:
            yield block(ids, tokens, sequence)[0]

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every document into sequences of ``room`` tokens.

    ``tokenizer`` is the path of a word-level BPE vocabulary, readable on every
    executor. Null and empty texts are one end token. Returns a row per piece: the
    document, where the piece starts and ends in its tokens, a checksum of its ids,
    the sequence and the offset there, and the estimated cost. Sequence ids are
    unique, not consecutive. Repeated rows are packed once each.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return docs.mapInArrow(_pack_partition(tokenizer, room), PIECES_SCHEMA)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
