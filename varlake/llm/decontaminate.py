"""Documents that contain passages of a benchmark, edits allowed.

A passage with ``k`` edits still shares all but ``k * GRAM`` of its character
q-grams with the benchmark item, and they lie within ``k`` diagonals of each
other, a diagonal being the place in the document less the place in the item.
So shared q-grams are counted in overlapping bands of diagonals.  Only bands
that reach the bound are kept, and an alignment inside the band then counts
the edits exactly.

Both sides are compared in lower case with every run of other characters
than letters and digits read as one blank.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varlake.llm.common import runs, texts

GRAM = 10

# Edits allowed for each character of an item.
EDIT_SHARE = 0.06

# A q-gram of more items than this is left out of the counts and the bounds,
# but not for items that would then share fewer q-grams than the least with a
# passage of as many edits as they are allowed.
COMMON_ITEMS = 8
LEAST_SHARED = 12

# Items shorter than this, after normalisation, are found only as they stand and as whole words.
SHORT_ITEM = 40

# Characters of benchmark text matched in one pass over the documents, and of
# documents handled at a time.
BLOCK_CHARS = 4_000_000
RUN_CHARS = 2_000_000

# Shared q-grams counted at a time.
RUN_SHARED = 4_000_000

TABLE_BITS = 22
FACTOR = 0x9E3779B97F4A7C15
OTHER = re.compile(r"[\W_]+")

# Letters of scripts that put no blanks between words.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def normal(text: str) -> str:
    return OTHER.sub(" ", text.lower()).strip()


def grams(text: str, size: int = GRAM) -> np.ndarray:
    """A 64-bit hash of the ``size`` characters starting at each character."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64)
    if len(codes) < size:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(len(codes) - size + 1, dtype=np.uint64)
    power, at, done, width = codes, 0, 0, 1
    # Windows of doubled width are put together from the bits of size.
    while done < size:
        if size & width:
            total = total * np.uint64(pow(FACTOR, width, 1 << 64)) + power[at : at + len(total)]
            at += width
            done += width
        if done < size:
            power = power[:-width] * np.uint64(pow(FACTOR, width, 1 << 64)) + power[width:]
            width *= 2
    return (total ^ (total >> np.uint64(29))) * np.uint64(FACTOR)


@dataclass
class Index:
    """The q-grams of a block of items, sorted by hash."""

    items: list[str]
    edits: np.ndarray  # allowed for each item
    needed: np.ndarray  # shared q-grams for each item
    keys: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, items: list[str]) -> Index:
        found = [grams(t) for t in items]
        keys = np.concatenate([np.zeros(0, np.uint64), *found])
        item = np.repeat(np.arange(len(items)), [len(g) for g in found])
        place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in found)])
        order = np.argsort(keys, kind="stable")
        keys, item, place = keys[order], item[order], place[order]
        _, group, n = np.unique(keys, return_inverse=True, return_counts=True)
        rare = n[group] <= COMMON_ITEMS
        edits = np.array([int(len(t) * EDIT_SHARE) if len(t) >= SHORT_ITEM else 0 for t in items], dtype=np.int64)
        few = np.bincount(item[rare], minlength=len(items)) - edits * GRAM < LEAST_SHARED
        used = rare | few[item]
        keys, item, place = keys[used], item[used], place[used]
        kept = np.bincount(item, minlength=len(items))
        return cls(items, edits, np.maximum(kept - edits * GRAM, 1), keys, item, place)

    def regions(self, text: str, prefilter: np.ndarray) -> Iterator[tuple[int, int]]:
        """Items and diagonals whose bands share enough q-grams with ``text``."""
        hashes = grams(text)
        at = np.flatnonzero(prefilter[hashes >> np.uint64(64 - TABLE_BITS)])
        low, high = (np.searchsorted(self.keys, hashes[at], side=s) for s in ("left", "right"))
        n = high - low
        # Stretches of the text overlap by more than a match is long, so each match lies whole in one.
        reach = 2 * max(map(len, self.items), default=0)
        total, start = np.cumsum(n), 0
        while start < len(at):
            stop = max(
                int(np.searchsorted(total, total[start] + RUN_SHARED)),
                int(np.searchsorted(at, at[start] + 2 * reach)),
            )
            yield from self.bands(at[start:stop], low[start:stop], n[start:stop])
            if stop >= len(at):
                break
            start = int(np.searchsorted(at, at[stop] - reach))

    def bands(self, at: np.ndarray, low: np.ndarray, n: np.ndarray) -> Iterator[tuple[int, int]]:
        """Bands with enough of the q-grams at ``at``, each shared with ``n`` entries from ``low`` on."""
        entry = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
        item, diagonal = self.item[entry], np.repeat(at, n) - self.place[entry] + (1 << 20)
        # Bands twice as wide as the edits allowed, each overlapping half of the next.
        half = np.maximum(self.edits[item], 1)
        band = diagonal // half
        both = np.concatenate([(item << 40) | band, (item << 40) | (band - 1)])
        both, count = np.unique(both, return_counts=True)
        item, band = both >> 40, both & ((1 << 40) - 1)
        enough = count >= self.needed[item]
        for i, b in zip(item[enough].tolist(), band[enough].tolist()):
            yield i, b * max(int(self.edits[i]), 1) - (1 << 20)


def edits_within(item: str, text: str, limit: int) -> int:
    """Fewest edits between ``item`` and any part of ``text``, or ``limit + 1`` if there are more.

    ``text`` starts at the first diagonal of the band and is longer than the
    item by the band's width, so each row of the alignment is that wide.
    """
    if item in text:
        return 0
    width = len(text) - len(item) + 1
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")
    steps = np.arange(width)
    row = np.zeros(width, dtype=np.int64)  # the match may start anywhere in the band
    for i, c in enumerate(np.frombuffer(item.encode("utf-32-le", "replace"), dtype="<u4")):
        changed = row + (codes[i : i + width] != c)
        changed[:-1] = np.minimum(changed[:-1], row[1:] + 1)
        row = np.minimum.accumulate(changed - steps) + steps
        if row.min() > limit:
            return limit + 1
    return int(row.min())


def whole_words(item: str, text: str, start: int) -> bool:
    """Whether ``item``, found in ``text`` at ``start``, begins and ends with a word."""
    ends = [(text[start - 1 : start], item[0]), (item[-1], text[start + len(item) : start + len(item) + 1])]
    return all(not a.isalnum() or not b.isalnum() or UNSPACED.match(a) or UNSPACED.match(b) for a, b in ends)


def tiny_items(items: list[str]) -> dict[int, tuple[np.ndarray, dict[str, int]]]:
    """Items shorter than a q-gram by their length: sorted hashes, and the number of each."""
    by_length: dict[int, dict[str, int]] = {}
    for i, t in enumerate(items):
        if len(t) < GRAM:
            by_length.setdefault(len(t), {})[t] = i
    return {n: (np.sort(np.concatenate([grams(t, n) for t in known])), known) for n, known in by_length.items()}


def cut(text: str, start: int, end: int) -> str:
    """``text[start:end]``, with characters that match nothing for places outside the text."""
    inside = text[max(0, start) : max(0, end)]
    before = min(max(0, -start), end - start)
    return "\0" * before + inside + "\0" * (end - start - before - len(inside))


def search(docs: DataFrame, index: Index) -> DataFrame:
    """One pass over all documents for the items of one block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefilter = np.zeros(1 << TABLE_BITS, dtype=bool)
        prefilter[index.keys >> np.uint64(64 - TABLE_BITS)] = True
        tiny = tiny_items(index.items)
        for batch in batches:
            rows = texts(batch)
            best: dict[tuple[int, int], int] = {}
            for a, b in runs([len(t) for t in rows], RUN_CHARS):
                plain = [normal(t) for t in rows[a:b]]
                ends = np.cumsum([len(t) + 1 for t in plain])
                joined = "\0".join(plain) + "\0"
                for i, start in index.regions(joined, prefilter):
                    item, edits = index.items[i], int(index.edits[i])
                    middle = start + edits + len(item) // 2
                    doc = int(np.searchsorted(ends, min(max(middle, 0), len(joined) - 1), side="right"))
                    first = int(ends[doc]) - len(plain[doc]) - 1
                    region = cut(plain[doc], start - edits - first, start + len(item) + 3 * edits + 2 - first)
                    if len(item) < SHORT_ITEM:
                        region = cut(plain[doc], start - 1 - first, start + len(item) + 2 - first)
                        found = 0 if any(region.startswith(item, k) and whole_words(item, region, k) for k in (1, 2)) else 1
                    else:
                        found = edits_within(item, region, edits)
                    if found <= edits:
                        best[a + doc, i] = min(found, best.get((a + doc, i), found))
                for n, (hashes, known) in tiny.items():
                    for k in np.flatnonzero(np.isin(grams(joined, n), hashes)).tolist():
                        i = known.get(joined[k : k + n])
                        if i is not None and whole_words(joined[k : k + n], joined, k):
                            best[a + int(np.searchsorted(ends, k, side="right")), i] = 0
            at = pa.array([d for d, _ in best], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), pa.array([i for _, i in best], pa.int32()), pa.array(list(best.values()), pa.int32())],
                names=["doc_id", "item", "edits"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, item int, edits int")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id`` and ``edits``.

    One row per document row and item that it contains with at most
    ``EDIT_SHARE`` edits a character.  Null or empty texts contain nothing;
    null and empty items are never found, short ones only without edits and as
    whole words; repeated items are reported each.  The benchmark is read in blocks, each matched against all
    documents, so neither its size nor theirs meets a limit.
    """
    found = None
    for ids, items in _blocks(benchmark):
        kind = benchmark.schema["item_id"].dataType.simpleString()
        numbers: dict[str, int] = {}
        known = [(numbers.setdefault(t, len(numbers)), i) for t, i in zip(items, ids)]
        names = docs.sparkSession.createDataFrame(known, f"item int, item_id {kind}")
        part = search(docs, Index.of(list(numbers))).join(names, "item").select("doc_id", "item_id", "edits")
        found = part if found is None else found.union(part)
    if found is None:
        return docs.limit(0).join(benchmark.limit(0), F.lit(True)).select("doc_id", "item_id", F.lit(0).alias("edits"))
    return found


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list, list[str]]]:
    ids, items, size = [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        text = normal(row["text"] or "")
        if not text:
            continue
        ids.append(row["item_id"])
        items.append(text)
        size += len(text)
        if size >= BLOCK_CHARS:
            yield ids, items
            ids, items, size = [], [], 0
    if ids:
        yield ids, items


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` less those that contain a benchmark item."""
    return docs.join(contaminated(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
