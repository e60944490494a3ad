"""Block-compressed VCF files, one large file shared among many tasks.

Such a file (``bgzip`` writes them) is a row of small gzip blocks, each of
which says how long it is and can be unpacked alone.  A file is cut into
pieces of equal size; a task takes the blocks that begin in its piece.  As a
line may run over a piece's end, a task reads on to the end of the line it is
in, and the next one begins after the first line break of its piece.

Every block's checksum is compared and a file must end with the empty block
that closes it, so damaged and cut-off files stop the job with their name.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE = 32 << 20
LARGEST_BLOCK = 1 << 16
WINDOW = 4 << 20
BATCH_BYTES = 8 << 20
MAGIC = b"\x1f\x8b\x08\x04"


def pack(text: bytes) -> bytes:
    """One block holding ``text``, at most 65,280 bytes; without text, the block that closes a file."""
    squeeze = zlib.compressobj(wbits=-15)
    body = squeeze.compress(text) + squeeze.flush()
    head = MAGIC + b"\0\0\0\0\0\xff\x06\0BC\x02\0" + (len(body) + 25).to_bytes(2, "little")
    return head + body + zlib.crc32(text).to_bytes(4, "little") + len(text).to_bytes(4, "little")


def unpack(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The text and length of the block at ``at``; None if no sound block begins there."""
    if data[at : at + 4] != MAGIC or data[at + 12 : at + 16] != b"BC\x02\0":
        return None
    size = int.from_bytes(data[at + 16 : at + 18], "little") + 1
    if at + size > len(data):
        return None
    try:
        text = zlib.decompress(data[at + 18 : at + size - 8], -15)
    except zlib.error:
        return None
    return (text, size) if zlib.crc32(text).to_bytes(4, "little") == data[at + size - 8 : at + size - 4] else None


def _texts(file: pa.NativeFile, name: str, at: int) -> Iterator[tuple[int, bytes]]:
    """Place and text of every block from ``at`` on."""
    size, held, base = file.size(), b"", at
    while at < size:
        if at + LARGEST_BLOCK > base + len(held) and base + len(held) < size:
            held, base = file.read_at(WINDOW, at), at
        block = unpack(held, at - base)
        if block is None:
            raise ValueError(f"{name} is damaged or cut off at byte {at}")
        yield at, block[0]
        at += block[1]


def _first_block(file: pa.NativeFile, start: int) -> int | None:
    data = file.read_at(2 * LARGEST_BLOCK, start)
    at = data.find(MAGIC)
    while at >= 0 and unpack(data, at) is None:
        at = data.find(MAGIC, at + 1)
    return start + at if at >= 0 else None


def _lines(file: pa.NativeFile, name: str, start: int, end: int) -> Iterator[bytes]:
    """The lines of one piece."""
    first = _first_block(file, start) if start else 0
    if first is None or first >= end:
        return
    ours, rest = start == 0, []
    for at, text in _texts(file, name, first):
        *whole, last = text.split(b"\n")
        for part in whole:
            if ours:
                yield b"".join([*rest, part])
            if at >= end:
                return
            ours, rest = True, []
        if at >= end and not ours:
            return
        rest.append(last)
    if ours and any(rest):
        yield b"".join(rest)


def _column_line(file: pa.NativeFile, name: str) -> str:
    for line in _lines(file, name, 0, file.size()):
        if line.startswith(b"#CHROM"):
            return line.decode(errors="replace").rstrip("\r")
        if not line.startswith(b"#"):
            break
    raise ValueError(f"{name} has no #CHROM line before its data")


def read_block_gzip(spark: SparkSession, paths: list[str], piece: int = PIECE) -> DataFrame:
    """Data lines of block-compressed VCF files as ``(file_path, columns, line)``.

    ``columns`` is the file's #CHROM line, which names the samples.  ``paths``
    are files, folders or globs; ``piece`` is the number of compressed bytes
    that one task reads.
    """
    files = spark.read.format("binaryFile").load(paths).select("path", "length")
    pieces = files.select("path", F.explode(F.sequence(F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(piece))).alias("start"))
    closing = pack(b"")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns)):
                store, path = arrow_fs.FileSystem.from_uri(name)
                with store.open_input_file(path) as file:
                    if file.size() < len(closing) or file.read_at(len(closing), file.size() - len(closing)) != closing:
                        raise ValueError(f"{name} is damaged or cut off: its closing block is missing")
                    columns, lines, held = _column_line(file, name), [], 0
                    for line in _lines(file, name, start, start + piece):
                        if line and not line.startswith(b"#"):
                            lines.append(line.decode(errors="replace"))
                            held += len(line) + len(columns)
                        if held > BATCH_BYTES:
                            yield pa.record_batch([[name] * len(lines), [columns] * len(lines), lines], ["file_path", "columns", "line"])
                            lines, held = [], 0
                    if lines:
                        yield pa.record_batch([[name] * len(lines), [columns] * len(lines), lines], ["file_path", "columns", "line"])

    # One task for each piece; the number is given so that small rows aren't put into one task.
    tasks = max(1, pieces.count())
    return pieces.repartition(tasks).mapInArrow(read, "file_path string, columns string, line string")
