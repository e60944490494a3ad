"""A binary token archive whose documents can be read one by one.

Every document's ids are one little-endian array, compressed by itself as a
zstandard frame.  Short arrays compress badly alone, so all frames share a
dictionary trained on a sample of such arrays.  Frames lie one behind the
other in blocks; a block carries the ids, token counts and byte offsets of
its documents and the hash of the dictionary it needs, so reading one
document takes one block's index and one frame.

An archive is a folder with two Parquet tables, written and committed by
Spark on any file system: ``dictionary`` (one row) and ``blocks``.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varlake.llm.common import runs, text_of, texts
from varlake.llm.tokens import WordEncoder
from varlake.sources.fs import join

# The dictionary is trained on at most this many documents, and at most this
# many characters of each, whatever the size of the corpus.
SAMPLE_DOCS = 2_000
SAMPLE_CHARS = 4_000
DICTIONARY_BYTES = 64 << 10
LEVEL = 3

# Characters of text that go into one block.
BLOCK_CHARS = 4_000_000

BLOCKS = (
    "part int, seq int, first_doc bigint, last_doc bigint, n_tokens bigint, dictionary string, width int, "
    "doc_ids array<bigint>, counts array<bigint>, offsets array<bigint>, frames binary"
)


def train_dictionary(docs: DataFrame, definition: str, end_id: int) -> bytes:
    """A shared dictionary from a bounded sample; empty when there is no text to learn from."""
    total = docs.count()
    share = min(1.0, 2.0 * SAMPLE_DOCS / max(total, 1))
    sample = docs.where(F.length("text") > 0).sample(share, seed=7).limit(SAMPLE_DOCS)
    rows = [r[0] for r in sample.select(F.substring("text", 1, SAMPLE_CHARS)).collect()]
    encoder = WordEncoder(definition)
    arrays = [serialized(encoder, t, end_id) for t in rows]
    if not arrays:
        return b""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:  # too little to train on: the arrays themselves still help
        return b"".join(arrays)[:DICTIONARY_BYTES]


def serialized(encoder: WordEncoder, text: str, end_id: int) -> bytes:
    return encoder.encode(text) + np.array([end_id], dtype=encoder.dtype).tobytes()


def write_archive(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Encode every document, append ``end_id`` and write the archive at ``path``.

    Documents lie in ascending ``doc_id`` order (null first, equal ids in
    text order).  A null text is read as empty, leaving only the end id.  An
    existing archive is not replaced: writing to its path fails.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), text_of().alias("text"))
    dictionary = train_dictionary(docs, definition, end_id)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "dictionary string, content binary").coalesce(1).write.parquet(
        join(path, "dictionary")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(definition)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        press = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_checksum=False)
        seq = 0
        for batch in batches:
            rows, ids, part = texts(batch), batch.column(0).to_pylist(), batch.column(2)
            for a, b in runs([len(t) for t in rows], BLOCK_CHARS):
                frames, counts = [], []
                for t in rows[a:b]:
                    array = serialized(encoder, t, end_id)
                    counts.append(len(array) // encoder.dtype.itemsize)
                    frames.append(press.compress(array))
                known = [i for i in ids[a:b] if i is not None]
                block = {
                    "part": part[a].as_py(), "seq": seq, "first_doc": min(known, default=None), "last_doc": max(known, default=None),
                    "n_tokens": sum(counts), "dictionary": digest, "width": encoder.dtype.itemsize, "doc_ids": ids[a:b], "counts": counts,
                    "offsets": np.cumsum([0, *map(len, frames)]).tolist(), "frames": b"".join(frames),
                }
                seq += 1
                yield pa.RecordBatch.from_pylist([block], schema=ARROW_BLOCKS)

    # Ranges of ids in order: the number of a partition is the order of its documents.
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id())
    ordered.mapInArrow(pack, BLOCKS).write.option("compression", "none").parquet(join(path, "blocks"))


ARROW_BLOCKS = pa.schema(
    [("part", pa.int32()), ("seq", pa.int32()), ("first_doc", pa.int64()), ("last_doc", pa.int64()), ("n_tokens", pa.int64())]
    + [("dictionary", pa.string()), ("width", pa.int32())]
    + [(c, pa.list_(pa.int64())) for c in ("doc_ids", "counts", "offsets")]
    + [("frames", pa.binary())]
)


def open_dictionary(spark: SparkSession, path: str) -> tuple[str, bytes]:
    row = spark.read.parquet(join(path, "dictionary")).first()
    return row["dictionary"], bytes(row["content"])


def unpacker(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """Ids of one document: only its block is read and only its frame decompressed."""
    digest, dictionary = open_dictionary(spark, path)
    at = F.array_position("doc_ids", F.lit(doc_id).cast("bigint")).cast("int")
    found = (
        spark.read.parquet(join(path, "blocks"))
        .where((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id))
        .withColumn("at", at)
        .where("at > 0")
        .select(
            "width",
            "dictionary",
            F.expr("substring(frames, int(offsets[at - 1]) + 1, int(offsets[at] - offsets[at - 1]))").alias("frame"),
        )
        .first()
    )
    if found is None:
        return None
    if found["dictionary"] != digest:
        raise ValueError("The archive's dictionary is not the one its blocks were written with")
    return np.frombuffer(unpacker(dictionary).decompress(bytes(found["frame"])), dtype=f"<u{found['width']}").tolist()


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids lie in the archive, with a checksum of them.

    One row per document, from the written files: ``doc_id``, ``start`` (ids
    of all documents before it), ``n_tokens`` and ``ids_crc32`` (of the ids
    as little-endian 32-bit integers).
    """
    digest, dictionary = open_dictionary(spark, path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = unpacker(dictionary)
        for batch in batches:
            for block in batch.to_pylist():
                if block["dictionary"] != digest:
                    raise ValueError("The archive's dictionary is not the one its blocks were written with")
                at, frames, sums = block["offsets"], memoryview(block["frames"]), []
                for a, b in zip(at, at[1:]):
                    ids = np.frombuffer(press.decompress(frames[a:b]), dtype=f"<u{block['width']}")
                    sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
                counts = np.array(block["counts"], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block["part"]] * len(counts), pa.int32()),
                        pa.array([block["seq"]] * len(counts), pa.int32()),
                        pa.array(block["doc_ids"], pa.int64()),
                        pa.array(np.cumsum(counts) - counts),
                        pa.array(counts),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["part", "seq", "doc_id", "place", "n_tokens", "ids_crc32"],
                )

    blocks = spark.read.parquet(join(path, "blocks"))
    # Running totals in two steps, over files and then inside each, so that no
    # task sees more than one row per file or the blocks of one file.
    per_part = blocks.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    parts = per_part.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("parts_before"))
    starts = (
        blocks.select("part", "seq", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("blocks_before"))
        .join(parts, "part")
        .select("part", "seq", (F.col("parts_before") + F.col("blocks_before")).alias("before"))
    )
    documents = blocks.mapInArrow(
        unpack, "part int, seq int, doc_id bigint, place bigint, n_tokens bigint, ids_crc32 bigint"
    )
    return documents.join(starts, ["part", "seq"]).select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )
