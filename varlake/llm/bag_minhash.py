"""Near-duplicate documents by weighted MinHash.

A text is a bag of word shingles: a shingle that occurs three times weighs
three.  The similarity of two texts is the weighted Jaccard index of their
bags, the shared occurrences over all occurrences.

Signatures follow BagMinHash.  Every shingle owns Poisson processes over the
plane of weight and time, one for each of the weight intervals [0,1), [1,2),
[2,4), [4,8) and so on; a bag sees the points below its weight.  Every point
belongs to one signature component, and a component's value is the earliest
point it sees.  Two bags then agree in a component with a probability equal
to their similarity.  Points come in order of time, so a shingle is done as
soon as its next point is later than every component's value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varlake.llm.common import runs, saved, texts, worker_memory
from varlake.llm.components import components

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# Two texts at the similarity bound share at least one band with a chance of
# 1 - (1 - 0.8**ROWS)**BANDS = 0.99993.
BANDS = 24
ROWS = 5

# Characters of text signed or compared at a time.
RUN_CHARS = 1_000_000

# Texts in a block of a large bucket; a task compares two blocks at a time.
BLOCK_TEXTS = 256

# Word hashes a worker keeps between runs of texts, about 40 MB.
REMEMBERED_WORDS = 250_000


class WordHashes(dict):
    """64-bit hashes of words, computed once per worker."""

    def __missing__(self, word: str) -> int:
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h

    @classmethod
    def of_worker(cls) -> WordHashes:
        kept = worker_memory().setdefault("word_hashes", cls())
        if len(kept) > REMEMBERED_WORDS:
            kept.clear()
        return kept


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def bags(rows: list[str], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: row number, shingle hash and occurrences.

    A text of fewer words than a shingle has one shingle, all of its words; a
    text without words has none.
    """
    words = [t.split() for t in rows]
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    flat = np.fromiter((hashes[x] for w in words for x in w), dtype=np.uint64, count=int(sizes.sum()))
    starts = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(rows)), sizes)
    left = np.repeat(starts + sizes, sizes) - np.arange(len(flat))  # words from here to the text's end
    shingle = np.zeros(len(flat), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = left > k
        shingle[inside] = mix(shingle[inside] + flat[np.flatnonzero(inside) + k] + np.uint64(k + 1))
    whole = (left >= SHINGLE_WORDS) | (np.arange(len(flat)) == np.repeat(starts, sizes))
    row, shingle = row[whole], shingle[whole]
    # One integer holds the row and 44 bits of the hash, which a plain sort orders.
    packed = np.sort((row.astype(np.uint64) << np.uint64(44)) | (shingle >> np.uint64(20)))
    first = np.ones(len(packed), dtype=bool)
    first[1:] = packed[1:] != packed[:-1]
    at = np.flatnonzero(first)
    packed = packed[at]
    return (packed >> np.uint64(44)).astype(np.int64), packed & np.uint64((1 << 44) - 1), np.diff(np.append(at, len(first)))


def signatures(row: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """BagMinHash signatures of ``n_rows`` bags: for each component the hash of its earliest point."""
    level, low, width = [], [], []
    owner = []
    k, start, length = 0, 0, 1
    inside = np.arange(len(row))
    while len(inside):
        owner.append(inside)
        level.append(np.full(len(inside), k, dtype=np.uint64))
        low.append(np.full(len(inside), start))
        width.append(np.full(len(inside), length))
        k, start, length = k + 1, start + length, max(1, start + length)
        inside = inside[count[inside] > start]
    if not owner or not len(row):
        return np.zeros((n_rows, size), dtype=np.uint64)
    owner = np.concatenate(owner)
    bag, weight = row[owner], count[owner]
    seed = mix(shingle[owner] + np.concatenate(level) * np.uint64(0x9E3779B97F4A7C15))
    low, width = np.concatenate(low), np.concatenate(width)
    time = np.zeros(len(owner))
    earliest = np.full(n_rows * size, np.inf)
    winner = np.zeros(n_rows * size, dtype=np.uint64)
    step = np.zeros(1, dtype=np.uint64)
    while len(seed):
        step += np.uint64(1)
        point = mix(seed + step * np.uint64(0xD1342543DE82EF95))
        time = time - np.log(((point >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / (size * width)
        place = mix(point)
        component = ((place >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
        height = low + (place & np.uint64(0xFFFFFFFF)) * 2.0**-32 * width
        cell = bag * size + component.astype(np.int64)
        better = np.flatnonzero((height < weight) & (time < earliest[cell]))
        if len(better):
            # Write late points first, so that the earliest of a cell stays.
            better = better[np.argsort(-time[better], kind="stable")]
            earliest[cell[better]] = time[better]
            winner[cell[better]] = point[better]
        latest = earliest.reshape(n_rows, size).max(axis=1)
        going = np.flatnonzero(time < latest[bag])
        if len(going) < len(seed):
            seed, time, bag, weight, low, width = (x[going] for x in (seed, time, bag, weight, low, width))
    return winner.reshape(n_rows, size)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of each signature."""
    parts = signature.reshape(len(signature), BANDS, ROWS)
    key = np.zeros(parts.shape[:2], dtype=np.uint64)
    for r in range(ROWS):
        key = mix(key + parts[:, :, r] + np.uint64(r + 1))
    return key


def sign(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``copy`` (a digest of the words), ``size`` of the bag and ``bands`` of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = texts(batch)
            for a, b in runs([len(t) for t in rows], RUN_CHARS):
                row, shingle, count = bags(rows[a:b], WordHashes.of_worker())
                keys = band_keys(signatures(row, shingle, count, b - a, BANDS * ROWS)).view(np.int64)
                size = np.bincount(row, weights=count, minlength=b - a).astype(np.int64)
                bands = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)), pa.array(keys.ravel()))
                copy = pa.array([xxhash.xxh3_128_digest(" ".join(t.split())) for t in rows[a:b]], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), copy, pa.array(size), bands], names=["doc_id", "copy", "size", "bands"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, copy binary, size bigint, bands array<bigint>")


def overlap(a: str, b: str, hashes: WordHashes) -> float:
    """Weighted Jaccard index of two texts' bags of shingles."""
    row, shingle, count = bags([a, b], hashes)
    split = int(np.searchsorted(row, 1))
    _, left, right = np.intersect1d(shingle[:split], shingle[split:], assume_unique=True, return_indices=True)
    shared = int(np.minimum(count[:split][left], count[split:][right]).sum())
    return shared / max(1, int(count.sum()) - shared)


def similar(pairs: DataFrame, known: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts reach the similarity, checked exactly.

    ``known`` has one ``text`` for each ``doc`` of the pairs.
    """
    left = known.select(F.col("doc").alias("a"), F.col("text").alias("text_a"))
    right = known.select(F.col("doc").alias("b"), F.col("text").alias("text_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = WordHashes.of_worker()
            both = zip(texts(batch, "text_a"), texts(batch, "text_b"))
            keep = pa.array([overlap(a, b, hashes) >= similarity for a, b in both], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], names=["a", "b"])

    kind = known.schema["doc"].dataType.simpleString()
    return (
        pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, f"a {kind}, b {kind}")
    )


def overlaps(rows: list[str], a: np.ndarray, b: np.ndarray, hashes: WordHashes) -> np.ndarray:
    """Weighted Jaccard index of the texts ``a[i]`` and ``b[i]`` of ``rows``, for every i."""
    row, shingle, count = bags(rows, hashes)
    distinct, code = np.unique(shingle, return_inverse=True)
    sizes = np.bincount(row, weights=count, minlength=len(rows))
    entries = np.bincount(row, minlength=len(rows))
    starts = np.cumsum(entries) - entries
    weight = np.zeros(len(distinct), dtype=np.int64)
    order = np.argsort(a, kind="stable")
    result = np.zeros(len(a))
    for same in np.split(order, np.flatnonzero(np.diff(a[order])) + 1) if len(a) else []:
        one, others = a[same[0]], b[same]
        own = slice(starts[one], starts[one] + entries[one])
        weight[code[own]] = count[own]
        n = entries[others]
        first = np.cumsum(n) - n
        at = np.repeat(starts[others] - first, n) + np.arange(int(n.sum()))
        shared = np.add.reduceat(np.minimum(weight[code[at]], count[at]), first)
        result[same] = shared / (sizes[one] + sizes[others] - shared)
        weight[code[own]] = 0
    return result


def links_apart(cells: DataFrame, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` between the texts of each cell that are in different classes.

    Every pair is compared once, in the first band it shares, and only links
    leave a task: pairs are never rows of a table.
    """

    def compare(cell: pa.Table) -> pa.Table:
        bands = np.stack([x.values.to_numpy() for x in cell["bands"]])
        root = cell["root"].combine_chunks().dictionary_encode().indices.to_numpy()
        size, block = (cell[c].to_numpy() for c in ("size", "block"))
        a, b = np.triu_indices(len(root), 1)
        fits = np.minimum(size[a], size[b]) >= similarity * np.maximum(size[a], size[b])
        here = (block[a] != block[b]) | (cell["low"][0].as_py() == cell["high"][0].as_py())
        chosen = np.flatnonzero((root[a] != root[b]) & fits & here)
        for band in range(cell["band"][0].as_py()):
            chosen = chosen[bands[a[chosen], band] != bands[b[chosen], band]]
        a, b = a[chosen], b[chosen]
        near = overlaps(cell["text"].to_pylist(), a, b, WordHashes.of_worker()) >= similarity if len(a) else np.zeros(0, dtype=bool)
        return pa.table({"a": cell["doc"].take(pa.array(a[near])), "b": cell["doc"].take(pa.array(b[near]))})

    kind = cells.schema["doc"].dataType.simpleString()
    return cells.groupBy("band", "key", "low", "high").applyInArrow(compare, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of near-duplicates each document belongs to.

    One row per row of ``docs``: ``doc_id``, ``class_id`` (the smallest
    ``doc_id`` of the class) and ``copies`` (rows in the class).  A class is
    a connected component of links between texts whose bags of five-word
    shingles have a weighted Jaccard index of at least ``similarity``.  Texts
    without words (null, empty, blank) and rows without ``doc_id`` are never
    linked and form classes of their own; rows that share a ``doc_id`` are
    one document.

    Texts with the same words are joined first, by digest.  Of the others,
    those that share a band's key are candidates, but the pairs of a bucket
    aren't emitted, which would grow with the square of its size.  Every
    member is compared with one leader: the one that collides most over all
    bands, as the original of many edited copies does.  Members that this
    leaves outside the leader's class are put into finer buckets, by keys of
    two bands and without the first leaders, and compared with the leader of
    each: so copies of an edited copy find it.  Buckets that both leave with
    several classes are compared whole, block by block inside the tasks, so
    every pair that shares a band is either compared or already in one class.
    """
    signed = saved(sign(docs))
    worded = signed.where("size > 0 and doc_id is not null")
    first = saved(worded.groupBy("copy").agg(F.min_by(F.struct("size", "bands"), "doc_id").alias("bag"), F.min("doc_id").alias("doc")))
    bands = first.select("doc", "bag.size", F.posexplode("bag.bands").alias("band", "key"))
    counts = bands.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    bucket = saved(_with_degree(bands.join(counts, ["band", "key"])))
    # The texts of all candidates, taken from ``docs`` once.  A merge join leaves them in the order that removes repeats.
    involved = bucket.select("doc").distinct().hint("merge")
    known = saved(docs.select(F.col("doc_id").alias("doc"), "text").join(involved, "doc", "left_semi").dropDuplicates(["doc"]))
    chief = F.min_by(F.struct(F.col("doc").alias("leader"), F.col("size").alias("leader_size")), F.struct(-F.col("degree"), "doc"))
    led = bucket.join(bucket.groupBy("band", "key").agg(chief.alias("chief")), ["band", "key"]).select(
        "band", "key", "doc", "size", "chief.leader", "chief.leader_size"
    )
    stars = _pairs(led.where("doc != leader"), "doc", "leader", "size", "leader_size", similarity)
    links = saved(similar(stars, known, similarity))

    # Members left outside their leader's class meet leaders of their own.
    root = saved(components(links))
    apart = (
        led.join(root.toDF("doc", "doc_root"), "doc", "left")
        .join(root.toDF("leader", "leader_root"), "leader", "left")
        .where(F.coalesce("doc_root", "doc") != F.coalesce("leader_root", "leader"))
    )
    again = apart.select("doc").distinct()
    longer = F.array(
        *[F.xxhash64(F.lit(step), F.lit(i), F.get("bag.bands", F.lit(i)), F.get("bag.bands", F.lit((i + step) % BANDS))) for step in (1, 2, 3) for i in range(BANDS)]
    )
    fine = (
        first.join(again, "doc", "left_semi")
        .join(root.toDF("doc", "root"), "doc", "left")
        .select("doc", "bag.size", F.coalesce("root", "doc").alias("root"), F.explode(longer).alias("key"))
    )
    fine = saved(_with_degree(fine.join(fine.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key")))
    chief = F.min_by(F.struct(F.col("doc").alias("leader"), F.col("size").alias("leader_size"), F.col("root").alias("leader_root")), F.struct(-F.col("degree"), "doc"))
    rest = fine.join(fine.groupBy("key").agg(chief.alias("chief")), "key").select("doc", "size", "root", "chief.*").where("root != leader_root")
    more = saved(similar(_pairs(rest, "doc", "leader", "size", "leader_size", similarity), known, similarity))
    if not more.isEmpty():
        root = saved(components(root.union(more)))
    cells = saved(_cells_apart(led, root))
    signed_texts = known.join(first.select("doc", "bag.bands"), "doc")
    # The classes so far stand for the links that made them.
    links = root.union(links_apart(cells.join(signed_texts, "doc"), similarity))

    doc_class = components(links).select(F.col("node").alias("doc"), F.col("root").alias("class"))
    by_copy = first.select("copy", "doc").join(doc_class, "doc", "left").select("copy", F.coalesce("class", "doc").alias("class"))
    classes = (
        worded.select("doc_id", "copy")
        .join(by_copy, "copy")
        .select("doc_id", F.col("class").alias("class_id"))
        .union(signed.where("size = 0 or doc_id is null").select("doc_id", F.col("doc_id").alias("class_id")))
    )
    sizes = classes.groupBy("class_id").agg(F.count("*").alias("copies"))
    return classes.join(sizes, "class_id", "left").select(
        "doc_id", "class_id", F.coalesce("copies", F.lit(1)).alias("copies")
    )


def _with_degree(bucket: DataFrame) -> DataFrame:
    """How many others each document collides with, over all its buckets of ``n``."""
    # A document is in at most one bucket for each of its keys.
    return bucket.withColumn("degree", F.sum("n").over(Window.partitionBy("doc")))


def _cells_apart(led: DataFrame, root: DataFrame) -> DataFrame:
    """Members of the buckets that hold several classes, in cells that one task can compare.

    A bucket of more than ``BLOCK_TEXTS`` members is cut into blocks, and two
    blocks make a cell.  Members of the leader's class have blocks of their own,
    numbered after the others: they only meet members outside the class, so a
    large class with few texts around it costs no more than its size.  Leaders
    were compared with all members before.
    """
    member = (
        led.where("doc != leader")
        .join(root.toDF("doc", "root"), "doc", "left")
        .join(root.toDF("leader", "leader_root"), "leader", "left")
        .select("band", "key", "doc", "size", F.coalesce("root", "doc").alias("root"), F.coalesce("leader_root", "leader").alias("leader_root"))
    )
    member = saved(member)
    outside = F.col("root") != F.col("leader_root")
    apart = member.groupBy("band", "key").agg(F.count("*").alias("n"), F.count_if(outside).alias("out")).where("out > 0 and n > 1")
    blocks = apart.select(
        "band",
        "key",
        F.ceil(F.col("out") / BLOCK_TEXTS).cast("int").alias("out_blocks"),
        # A bucket that fits into one cell isn't cut.
        F.when(F.col("n") > BLOCK_TEXTS, F.ceil((F.col("n") - F.col("out")) / BLOCK_TEXTS)).otherwise(0).cast("int").alias("in_blocks"),
    )
    among = F.when(outside | (F.col("in_blocks") == 0), F.col("out_blocks")).otherwise(F.col("in_blocks"))
    skipped = F.when(outside | (F.col("in_blocks") == 0), 0).otherwise(F.col("out_blocks"))
    placed = member.join(blocks, ["band", "key"]).withColumn("block", (skipped + F.pmod(F.xxhash64("doc"), among)).cast("int"))
    last = F.col("out_blocks") - 1 + F.when(outside, F.col("in_blocks")).otherwise(0)
    return placed.withColumn("other", F.explode(F.sequence(F.lit(0), last))).select(
        "band", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "doc", "size", "root"
    )


def _pairs(rows: DataFrame, a: str, b: str, size_a: str, size_b: str, similarity: float) -> DataFrame:
    """Distinct unordered pairs; bags whose sizes differ too much can't reach the similarity."""
    fits = F.least(size_a, size_b) >= F.greatest(size_a, size_b) * F.lit(similarity)
    return rows.where(fits).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest ``doc_id``.

    Documents without words and rows without ``doc_id`` stay.
    """
    classes = near_duplicates(docs, similarity)
    gone = classes.where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")
