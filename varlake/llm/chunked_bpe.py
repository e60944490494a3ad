"""BPE encoding that reuses chunks shared between documents.

Texts are cut where a rolling hash of the last bytes hits a pattern, so a
passage copied into another document falls into the same chunks wherever it
stands.  Each worker encodes a chunk once and remembers its ids.  A cut can
split a word, so a chunk keeps its first and last word as text: at every
join the two parts are put together and encoded again, and a chunk without
an inner word boundary lengthens the join until both sides agree with what
the tokenizer gives for the whole text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from varlake.llm.common import runs, texts, worker_memory
from varlake.llm.tokens import WordEncoder

# A cut on average every 2**CUT_BITS bytes, decided by the last 16 bytes.
CUT_BITS = 8

# Chunks a worker remembers before it starts afresh (about 100 MB).
REMEMBERED_CHUNKS = 150_000

# Characters handled at a time.
RUN_CHARS = 4_000_000

BYTE_VALUES = np.random.default_rng(20).integers(0, 1 << 32, 256, dtype=np.uint32)


def cuts(raw: bytes) -> list[int]:
    """Starts and end of the content-defined chunks of UTF-8 text."""
    if not raw:
        return [0]
    data = np.frombuffer(raw, dtype=np.uint8)
    mixed = BYTE_VALUES[data]
    for k in (1, 2, 4, 8):
        wider = mixed.copy()
        wider[k:] += mixed[:-k] << np.uint32(k)
        mixed = wider
    hit = (mixed >> np.uint32(32 - CUT_BITS)) == 0
    hit &= (data & 0xC0) != 0x80  # never inside a character
    found = np.flatnonzero(hit)
    return [0, *found[found > 0].tolist(), len(raw)]


def inner_words(text: str) -> tuple[int, int] | None:
    """First and last place where a blank follows a non-blank, if there are any."""
    first = text.find(" ", 1)
    while first > 0 and text[first - 1].isspace():
        first = text.find(" ", first + 1)
    if first < 0:
        return None
    last = text.rfind(" ")
    while text[last - 1].isspace():
        last = text.rfind(" ", 0, last)
    return first, last


class ChunkEncoder:
    """Encodes texts through a memory of chunks."""

    def __init__(self, words: WordEncoder):
        self.words = words
        self.chunks: dict[bytes, tuple[str, bytes | None, str]] = {}

    @classmethod
    def of(cls, definition: str) -> ChunkEncoder:
        kept = worker_memory()
        words = WordEncoder.of(definition)
        if kept.get("chunks_for") is not words:
            kept["chunks"], kept["chunks_for"] = cls(words), words
        return kept["chunks"]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Little-endian ids of each text, equal to the tokenizer's own."""
        if len(self.chunks) > REMEMBERED_CHUNKS:
            self.chunks.clear()
        split = []
        for t in texts:
            raw = t.encode()
            at = cuts(raw)
            split.append([raw[a:b] for a, b in zip(at, at[1:])])
        new = {c for chunks in split for c in chunks}.difference(self.chunks)
        self._remember(new)
        return [self._joined(t, chunks) for t, chunks in zip(texts, split)]

    def _remember(self, new: set[bytes]) -> None:
        for raw in new:
            text = raw.decode()
            at = inner_words(text)
            if at is None:
                self.chunks[raw] = (text, None, "")
            else:
                self.chunks[raw] = (text[: at[0]], self.words.encode(text[at[0] : at[1]]), text[at[1] :])

    def _joined(self, text: str, chunks: list[bytes]) -> bytes:
        if any(s in text for s in self.words.special):  # a special token may span a cut
            return self.words.encode(text)
        out, join = [], ""
        for head, ids, tail in map(self.chunks.__getitem__, chunks):
            join += head
            if ids is not None:
                out += (self.words.encode(join), ids)
                join = tail
        out.append(self.words.encode(join))
        return b"".join(out)


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``n_tokens`` of every text.

    A null text is read as empty and has no ids.  Rows are handled one by
    one, so repeated ids, ties and null ids come out as they went in.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder.of(definition)
        for batch in batches:
            rows = texts(batch)
            for a, b in runs([len(t) for t in rows], RUN_CHARS):
                found = [np.frombuffer(x, dtype=encoder.words.dtype) for x in encoder.encode_all(rows[a:b])]
                sizes = np.array([len(x) for x in found], dtype=np.int64)
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), ids, pa.array(sizes)], names=["doc_id", "ids", "n_tokens"]
                )

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind(docs)}, ids array<int>, n_tokens bigint")


def token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them.

    One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by commas) and ``decoded_sha256`` (of the decoded
    text in UTF-8).  A null text is read as empty.  Nothing but the digests
    leaves the worker, so whole corpora can be compared between tokenizers.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder.of(definition)
        words = encoder.words
        for batch in batches:
            rows = texts(batch)
            sizes, ids_sha, text_sha = [], [], []
            for a, b in runs([len(t) for t in rows], RUN_CHARS):
                for found in encoder.encode_all(rows[a:b]):
                    ids = np.frombuffer(found, dtype=words.dtype).tolist()
                    sizes.append(len(ids))
                    ids_sha.append(hashlib.sha256(",".join(map(words.numbers.__getitem__, ids)).encode()).hexdigest())
                    text_sha.append(hashlib.sha256(words.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {kind(docs)}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )


def kind(docs: DataFrame) -> str:
    """SQL type of the documents' id."""
    return docs.schema["doc_id"].dataType.simpleString()
