"""Runs: stretches of text that repeat a block of words over and over.

A run is a stretch of consecutive words with a smallest period, at which its
words repeat, that neither neighbouring word continues.  Menus pasted many
times, stuck generators and padded pages leave such runs.

Runs are found among the repeats of a text.  Its suffixes in order, with the
lengths of their common prefixes, form a tree of LCP intervals; an interval
holds the places of one repeated string.  Going bottom-up, the places of an
interval's parts are merged, and two places from different parts are followed
by different words.  If different words precede them too, they are a maximal
pair: the string can't be repeated further on either side.  A maximal pair
whose distance is at most a third of its string's length is a run as it
stands, from the first place to the end of the second.

Places are kept in order and belong to the class of the word to their left.
Near one another, places of a string lie at equal steps, and all but the first
of such a series belong to one class.  So of the places near a new one only
two can form a maximal pair with it: the first before it and the first after.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from varlake.llm.common import runs

# A run has at least this many words, and holds its block at least this often.
MIN_WORDS = 6
MIN_REPEATS = 4

# The shortest repeated string that can make a run: six words of period one.
MIN_STRING = MIN_WORDS - 1

# Characters of text whose suffixes are sorted at a time.
RUN_CHARS = 2_000_000

Run = tuple[int, int, int]
NAMES = ["n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"]


def suffix_order(codes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``places`` in the order of the suffixes of ``codes`` that start there.

    Doubles the sorted length until all suffixes differ.  Suffixes that differ
    already leave the work.  The last code must occur nowhere else.
    """
    rank = np.unique(codes, return_inverse=True)[1].astype(np.int64)
    # A suffix's rank is the number of suffixes that are smaller.
    rank = np.searchsorted(np.sort(rank), rank)
    active, width = np.arange(len(codes)), 1
    while True:
        counts = np.bincount(rank[active], minlength=len(codes))
        active = active[counts[rank[active]] > 1]
        if not len(active):
            break
        order = active[np.lexsort((rank[active + width], rank[active]))]
        first, second = rank[order], rank[order + width]
        new_group = np.append(True, first[1:] != first[:-1])
        new_rank = new_group | np.append(True, second[1:] != second[:-1])
        at = np.arange(len(order))
        group_start = np.maximum.accumulate(np.where(new_group, at, 0))
        rank_start = np.maximum.accumulate(np.where(new_rank, at, 0))
        rank[order] = first + rank_start - group_start
        active, width = order, 2 * width
    return places[np.argsort(rank[places])]


def common_prefixes(codes: list[int], order: list[int]) -> list[int]:
    """For each suffix in order, the length of the prefix it shares with the one before it."""
    before = dict(zip(order[1:], order))
    shared, length, last = {}, 0, 0
    for place in sorted(order):
        # A later suffix shares at least what is left of an earlier one's prefix,
        # if the place it was shared with is one of ``order``, as places of repeated strings are.
        length -= place - last
        if length < MIN_STRING:
            length = 0
        last = place
        other = before.get(place)
        if other is None:
            length = 0
            continue
        while codes[place + length] == codes[other + length]:
            length += 1
        shared[place] = length
    return [shared.get(place, 0) for place in order]


def merged(a: list[int], b: list[int], length: int, codes: list[int], found: list[Run]) -> list[int]:
    """The places of two parts of an interval together; runs between the parts are added to ``found``."""
    if len(a) < len(b):
        a, b = b, a
    reach = length // (MIN_REPEATS - 1)
    for place in b:
        first = bisect_left(a, place - reach)
        after = bisect_left(a, place, first)
        near = [(a[first], place)] if first < after else []
        if after < len(a) and a[after] <= place + reach:
            near.append((place, a[after]))
        for one, two in near:
            if codes[one - 1] != codes[two - 1] and two - one + length >= MIN_WORDS:
                found.append((one, two - one + length, two - one))
    for place in b:
        insort(a, place)
    return a


def runs_of_suffixes(codes: list[int], order: list[int], prefixes: list[int]) -> list[Run]:
    """The maximal pairs that are runs, as start, length and period.

    A run whose period has multiples that satisfy the constraint too is also
    listed with these.
    """
    found: list[Run] = []
    # Intervals not yet complete, each inside the one before: string length and places so far.
    open_intervals: list[list] = []
    part: list[int] = []
    for place, length in zip([*order, -1], [*prefixes, 0]):
        while open_intervals and open_intervals[-1][0] > length:
            string, places = open_intervals.pop()
            part = merged(places, part, string, codes, found)
        if length >= MIN_STRING:
            if open_intervals and open_intervals[-1][0] == length:
                open_intervals[-1][1] = merged(open_intervals[-1][1], part, length, codes, found)
            else:
                open_intervals.append([length, part])
        part = [place]
    return found


def find_runs(texts: list[list[bytes]]) -> list[list[Run]]:
    """Start, length and period of the runs of each text, given as words; sorted by start and period."""
    sizes = np.array([len(words) for words in texts], dtype=np.int64)
    found: list[list[Run]] = [[] for _ in texts]
    if sizes.sum() == 0:
        return found
    numbers: dict[bytes, int] = {}
    flat = np.array([numbers.setdefault(w, len(numbers)) for words in texts for w in words], dtype=np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    inside = repeated_strings(flat, text)
    chosen = np.unique(text[inside])
    if not len(chosen):
        return found
    # The chosen texts in a row, each with words of its own and an end of its own.
    keep = np.isin(text, chosen)
    own = np.unique(text[keep] * len(numbers) + flat[keep], return_inverse=True)[1]
    ends = np.cumsum(sizes[chosen])
    top = int(own.max()) + 1
    codes = np.insert(own, ends, top + np.arange(len(ends)))
    codes = np.append(codes, top + len(ends))
    starts = np.append(0, ends[:-1]) + np.arange(len(ends))
    places = np.flatnonzero(inside[keep])
    places += np.searchsorted(ends, places, side="right")
    order = suffix_order(codes, places).tolist()
    plain = codes.tolist()
    best: dict[tuple[int, int], int] = {}
    for start, length, period in runs_of_suffixes(plain, order, common_prefixes(plain, order)):
        # A multiple of the period gives the same stretch.
        key = (start, length)
        best[key] = min(best.get(key, period), period)
    for (start, length), period in best.items():
        at = int(np.searchsorted(starts, start, side="right")) - 1
        found[chosen[at]].append((start - int(starts[at]), length, period))
    for rows in found:
        rows.sort(key=lambda r: (r[0], r[2]))
    return found


def repeated_strings(flat: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether the ``MIN_STRING`` words from each place on occur again in the same text.

    Found by hash; a chance match only adds a place to be sorted.
    """
    n = len(flat)
    result = np.zeros(n, dtype=bool)
    if n < MIN_STRING:
        return result
    last = n - MIN_STRING + 1
    mixed = text[:last].astype(np.uint64)
    for k in range(MIN_STRING):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + flat[k : k + last].astype(np.uint64)
    mixed[text[:last] != text[MIN_STRING - 1 :]] = np.arange(np.count_nonzero(text[:last] != text[MIN_STRING - 1 :]), dtype=np.uint64)
    order = np.argsort(mixed)
    same = mixed[order[1:]] == mixed[order[:-1]]
    result[order[1:][same]] = True
    result[order[:-1][same]] = True
    return result


def collapsed(words: list[bytes], found: list[Run]) -> list[bytes]:
    """The words without the repeats of each run's first block."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in found):
        if end > at:
            kept.extend(words[at:start])
            at = end if start >= at else max(at, end)
    return kept + words[at:]


COLUMNS = ", ".join(f"{name} {'string' if name.endswith('sha256') else 'bigint'}" for name in NAMES)


def described(words: list[bytes], found: list[Run]) -> tuple:
    """The values of ``COLUMNS`` for one text."""
    start, length, period = min(found, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
    listed = "".join(f"{s},{n},{p}\n" for s, n, p in found)
    return (
        len(found), start, length, period, 1000 * length // period if found else None,
        hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(b" ".join(collapsed(words, found))).hexdigest(),
    )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every document's words.

    One row per row of ``docs``: ``doc_id``, ``n_runs``; ``start`` (word
    number from 0), ``length``, ``period`` and ``exponent_milli`` (a thousand
    times length by period, cut) of the run that repeats its block most often,
    the first of equals; ``runs_sha256`` of all runs, one
    ``start,length,period`` a line; and ``collapsed_sha256`` of the words
    without what runs repeat.  A null text is read as empty; a text without
    runs has nulls for the four columns of a run.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            for a, b in runs([len(t) for t in rows], RUN_CHARS):
                # Bytes are split at blanks and tab to carriage return only.
                words = [t.split() for t in rows[a:b]]
                columns = zip(*map(described, words, find_runs(words)))
                types = [pa.int64()] * 5 + [pa.string()] * 2
                arrays = [pa.array(c, t) for c, t in zip(columns, types)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), *arrays], names=["doc_id", *NAMES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {COLUMNS}")


def without_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with each run in ``text`` cut to its first block.

    Texts that have runs become their remaining words, joined by one blank;
    all others stay as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            rows = batch.column(at).to_pylist()
            for a, b in runs([len(t or "") for t in rows], RUN_CHARS):
                words = [(t or "").encode().split() for t in rows[a:b]]
                found = find_runs(words)
                short = [b" ".join(collapsed(w, r)).decode() if r else t for t, w, r in zip(rows[a:b], words, found)]
                yield batch.slice(a, b - a).set_column(at, batch.schema.field(at), pa.array(short, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
