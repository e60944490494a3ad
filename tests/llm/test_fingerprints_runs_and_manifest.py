"""SimHash groups, periodic runs and Merkle manifests against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.test_text_operators import ODD, docs, prose
from varlake.llm import merkle, periodic_runs, simhash

EMPTY = "doc_id bigint, text string, row string"


# --- SimHash -----------------------------------------------------------------


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(marks: dict[int, int]) -> dict[int, int]:
    """The smallest id each id is linked with, comparing all pairs."""
    root = {i: i for i in marks}
    for a, b in combinations(sorted(marks), 2):
        if (marks[a] ^ marks[b]).bit_count() <= 4 and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_any_four_positions_hold_a_triple():
    triples = simhash.position_triples()
    assert len(triples) == 20
    assert all(any(set(t) <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_similar_documents_equal_those_of_all_pairs(spark):
    r = random.Random(2)
    rows = []
    for group in range(25):
        words = prose(group, 120).split()
        for copy in range(4):
            changed = list(words)
            for _ in range(copy * 2):
                changed[r.randrange(len(words))] = f"New{r.randrange(9)}"
            rows.append((len(rows), " ".join(changed)))
    rows += [(200, None), (201, ""), (202, "\t \n"), (203, "One"), (204, "one"), (205, "a b c"), (206, "É é"), (207, rows[0][1])]
    marks = {i: plain_fingerprint(t) for i, t in rows}
    found = simhash.similar_documents(docs(spark, rows)).collect()
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{m:016x}" for i, m in marks.items()}
    assert {r.doc_id: r.component_id for r in found} == groups(marks)
    assert len({groups(marks)[i] for i in (200, 201, 202)}) == 1


def test_long_index_entries_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 3)
    r = random.Random(4)
    base = r.getrandbits(64)
    # Chains of near fingerprints that mostly share their upper bytes.
    marks = {i: base ^ sum({1 << r.randrange(30) for _ in range(r.randrange(6))}) for i in range(150)}
    signed = {i: int(np.uint64(m).view(np.int64)) for i, m in marks.items()}
    links = simhash.near_links(spark.createDataFrame([(s,) for s in set(signed.values())], "fingerprint bigint")).collect()
    root = {s: s for s in signed.values()}
    for a, b in links:
        assert ((a ^ b) & (2**64 - 1)).bit_count() <= 4
        low, high = sorted((root[a], root[b]))
        root = {s: low if x == high else x for s, x in root.items()}
    expected = groups(marks)
    assert all((expected[a] == expected[b]) == (root[signed[a]] == root[signed[b]]) for a, b in combinations(marks, 2))


def test_similar_documents_of_odd_rows(spark):
    found = simhash.similar_documents(docs(spark, ODD)).collect()
    assert len(found) == len(ODD)
    assert {r.component_id for r in found if r.doc_id in (1, 2, 3)} == {1}
    assert simhash.similar_documents(spark.createDataFrame([], EMPTY)).count() == 0


# --- Runs ---------------------------------------------------------------------


def plain_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_all_periods():
    r = random.Random(1)
    for _ in range(300):
        texts = []
        for _ in range(r.randrange(1, 5)):
            words: list[bytes] = []
            for _ in range(r.randrange(6)):
                block = [r.choice("abc"[: r.randint(1, 3)]).encode() for _ in range(r.choice([1, 2, 2, 3, 5]))]
                words += (block * r.randrange(1, 12))[: r.randrange(1, 60)]
            texts.append(words)
        found = periodic_runs.find_runs(texts)
        assert found == [plain_runs(words) for words in texts]
        for words, runs in zip(texts, found):
            gone = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert periodic_runs.collapsed(words, runs) == [w for i, w in enumerate(words) if i not in gone]


def test_runs_of_a_very_long_text():
    words = [b"x", b"y", b"z"] * 60_000 + [b"end"]
    assert periodic_runs.find_runs([words, []]) == [[(0, 180_000, 3)], []]


def test_periodic_runs_of_documents(spark):
    loop = "go on " * 5
    rows = ODD + [(10, f"a b {loop}and so x x x x x x y"), (11, "x " * 6)]
    found = {r.doc_id: r for r in periodic_runs.periodic_runs(docs(spark, rows)).collect()}
    assert (found[10].n_runs, found[10].start, found[10].length, found[10].period, found[10].exponent_milli) == (2, 13, 6, 1, 6000)
    assert found[10].runs_sha256 == hashlib.sha256(b"2,10,2\n13,6,1\n").hexdigest()
    assert found[10].collapsed_sha256 == hashlib.sha256("a b go on and so x y".encode()).hexdigest()
    assert (found[4].n_runs, found[4].start, found[4].runs_sha256) == (0, None, hashlib.sha256(b"").hexdigest())
    short = {r.doc_id: r.text for r in periodic_runs.without_runs(docs(spark, rows)).collect()}
    assert (short[10], short[11], short[3], short[1]) == ("a b go on and so x y", "x", " \n\t ", None)
    assert periodic_runs.periodic_runs(spark.createDataFrame([], EMPTY)).count() == 0


# --- Manifest -----------------------------------------------------------------

DOCUMENT = "doc_id bigint, source string, lang string, n_chars bigint, text string, root string"


def hashed(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [hashed("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("levels", [12, 2])
def test_manifest_equals_whole_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    sizes = {None: 1, "": 2, "de": 37, "en": 64, "é": 5}
    rows = [(len(lang or "") * 1000 + i, None if i % 3 else "s", lang, i, f"text {i} é") for lang, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], DOCUMENT).repartition(5)
    found = merkle.manifest(table, keep=("n_chars",)).collect()

    def leaf(row):
        return hashed("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    # Languages and, inside each, ids are made in ascending order.
    subroots = [plain_root([leaf(r) for r in rows if r[2] == lang]) for lang in sizes]
    assert {r.leaf for r in found} == {leaf(r) for r in rows} and len(found) == len(rows)
    assert {r.subroot for r in found} == set(subroots)
    assert {r.root for r in found} == {plain_root(subroots)}


def test_changed_rows_do_not_verify(spark):
    rows = [(i, "s", "en" if i % 2 else None, i, f"t{i}", "x") for i in range(20)]
    made = merkle.manifest(spark.createDataFrame(rows, DOCUMENT))
    changed = [(i, s, g, n, "other" if i == 7 else t, x) for i, s, g, n, t, x in rows]
    now = spark.createDataFrame(changed, DOCUMENT).select("doc_id", merkle.row_digest(*map(F.col, merkle.FIELDS)).alias("now"))
    found = merkle.verified(made.join(now, "doc_id"), "now").collect()
    assert {r.doc_id for r in found if not r.verified} == {7}


def test_manifest_of_odd_rows(spark):
    same = [(None, None, None, None, None, None)] * 3 + [(1, "", "", 0, "", "")] * 5
    found = merkle.verified(merkle.manifest(spark.createDataFrame(same, DOCUMENT))).collect()
    assert len(found) == 8 and all(r.verified for r in found)
    assert merkle.manifest(spark.createDataFrame([], DOCUMENT)).count() == 0
