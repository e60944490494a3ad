"""Near-duplicate documents by the Hamming distance of SimHash fingerprints.

A fingerprint has eight bytes.  Two that differ in at most four bits differ in
at most four bytes, so they share at least four bytes at the same positions.
An inverted index finds such pairs: its entries are positional bytes, taken
three at a time, since one byte alone would list a 256th of all documents.
Twenty triples of positions are enough for any two fingerprints with four
shared bytes to meet under one entry.  Those that meet are tallied by shared
positional bytes, and pairs with four or more are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varlake.llm.common import join_counted, runs, saved
from varlake.llm.components import components

SHINGLE_WORDS = 4
SEED = 42

BYTES = 8
MAX_BITS = 4
MIN_SHARED = BYTES - MAX_BITS

# Characters of text fingerprinted at a time.
RUN_CHARS = 1_000_000

# Fingerprints of one index entry compared by one call; longer lists are cut
# into blocks, and every two blocks meet.
BLOCK = 2_048


def position_triples() -> list[tuple[int, int, int]]:
    """Triples of byte positions of which any four positions contain at least one.

    Positions are dealt into three groups in a circle.  A triple counts if it
    lies in one group, or has two positions in one group and one in the next.
    """

    def counts(triple: tuple[int, ...]) -> bool:
        a, b, c = sorted(p % 3 for p in triple)
        return a == c or (a, b, c) in {(0, 0, 1), (1, 1, 2), (0, 2, 2)}

    return [t for t in combinations(range(BYTES), 3) if counts(t)]


def fingerprints_of(rows: list[bytes]) -> np.ndarray:
    """One 64-bit fingerprint per UTF-8 text; 0 for a text without words.

    A bit is 1 if it is set in more than half of the hashes of the text's word
    shingles, repeats included.
    """
    hashes: list[int] = []
    counts = np.zeros(len(rows), dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for i, text in enumerate(rows):
        # Both only know ASCII: letters A to Z, and blank and tab to carriage return.
        words = text.lower().split()
        before = len(hashes)
        if len(words) >= SHINGLE_WORDS:
            shingles = zip(*(words[k:] for k in range(SHINGLE_WORDS)))
            hashes.extend([digest(b" ".join(s), SEED) for s in shingles])
        elif words:
            hashes.append(digest(b" ".join(words), SEED))
        counts[i] = len(hashes) - before
    result = np.zeros(len(rows), dtype=np.uint64)
    some = np.flatnonzero(counts)
    if not len(some):
        return result
    flat = np.array(hashes, dtype=np.uint64)
    starts = np.cumsum(counts[some]) - counts[some]
    half = counts[some] // 2
    for bit in range(64):
        ones = np.add.reduceat((flat >> np.uint64(bit)) & np.uint64(1), starts).astype(np.int64)
        result[some] |= (ones > half).astype(np.uint64) << np.uint64(bit)
    return result


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed 64-bit integer) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            for a, b in runs([len(t) for t in rows], RUN_CHARS):
                found = pa.array(fingerprints_of(rows[a:b]).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), found], names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def spanning_links(members: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all fingerprints which chains of near ones connect.

    Every fingerprint reached is compared with those not yet reached, so each
    is linked once and a dense group costs little more than its size.
    """
    octets = members.view(np.uint8).reshape(-1, BYTES)
    rest = np.arange(len(members))
    links = []
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            one = waiting.pop()
            shared = (octets[rest] == octets[one]).sum(axis=1)
            near = np.zeros(len(rest), dtype=bool)
            likely = np.flatnonzero(shared >= MIN_SHARED)
            near[likely] = np.bitwise_count(members[rest[likely]] ^ members[one]) <= MAX_BITS
            found = rest[near]
            links.extend((int(members[one].view(np.int64)), int(members[x].view(np.int64))) for x in found)
            waiting.extend(found)
            rest = rest[~near]
    return links


def near_links(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints at ``MAX_BITS`` or fewer differing bits.

    Not all such pairs, but enough to connect whatever they connect.
    """
    fingerprint = F.col("fingerprint")

    def entry(number: int, triple: tuple[int, ...]):
        mask = sum(0xFF << 8 * p for p in triple)
        signed = mask - (1 << 64) if mask >> 63 else mask
        return F.struct(F.lit(number).alias("triple"), fingerprint.bitwiseAND(F.lit(signed).cast("bigint")).alias("shared"))

    index = distinct.select("fingerprint", F.inline(F.array(*[entry(i, t) for i, t in enumerate(position_triples())])))
    lists = index.groupBy("triple", "shared").agg(F.count("*").alias("n")).where("n > 1")
    met = index.join(lists, ["triple", "shared"]).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: (x != F.col("block")) | (F.col("blocks") == 1))
    cells = (
        met.withColumn("block", block)
        .select("triple", "shared", "fingerprint", "block", F.explode(others).alias("other"))
        .groupBy("triple", "shared", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("members")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for members in batch.column(0):
                links.extend(spanning_links(members.values.to_numpy().view(np.uint64)))
            pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return cells.mapInArrow(link, "a bigint, b bigint").distinct()


def similar_documents(docs: DataFrame) -> DataFrame:
    """The group of documents that each document is linked with by near fingerprints.

    One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest ``doc_id`` that links lead to,
    its own included.  Fingerprints are linked at four or fewer differing
    bits.  Texts without words (null, empty, blank) have the fingerprint 0 and
    are linked like any other.  Rows without ``doc_id`` take part, but give no
    component its name; it is null where all of a component's rows are such.

    Equal fingerprints are one node, so exact copies make no links.
    """
    signed = saved(fingerprints(docs))
    nodes = saved(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n")))
    roots = components(saved(near_links(nodes))).toDF("fingerprint", "root")
    named = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = named.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    groups = saved(named.join(names, "root").select("fingerprint", "n", "component_id"))
    found = join_counted(signed, groups, "fingerprint", "n", signed.count())
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
