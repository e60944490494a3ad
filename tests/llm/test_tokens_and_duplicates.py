"""Tokenization against the tokenizer itself, and near-duplicates against all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tests.llm.test_text_operators import ODD, docs, prose
from varlake.llm import bag_minhash, chunked_bpe, token_archive
from varlake.llm import components as components_module
from varlake.llm.components import components
from varlake.llm.tokens import tokenizer_text


@pytest.fixture(scope="module")
def definition():
    return tokenizer_text()


@pytest.fixture(scope="module")
def corpus():
    r = random.Random(3)
    parts = ["word", "it's", " ", "  ", "\n", "\n ", "\t", "é", "日本", "🙂", "12", "!", "...", "<|endoftext|>", "aB"]
    shared = prose(5, 200)
    mixed = ["".join(r.choice(parts) for _ in range(r.randrange(60))) for _ in range(80)]
    return [(i, t) for i, t in enumerate([*mixed, shared, f"x {shared} y", prose(6, 500), ""])] + ODD[1:]


def expected(definition, text):
    return Tokenizer.from_str(definition).encode(text or "", add_special_tokens=False).ids


def test_chunked_encoding_equals_the_tokenizer(spark, definition, corpus):
    found = chunked_bpe.encode_texts(docs(spark, corpus), definition).collect()
    assert Counter((r.doc_id, tuple(r.ids)) for r in found) == Counter((i, tuple(expected(definition, t))) for i, t in corpus)


def test_archive_round_trip(spark, definition, corpus, scratch):
    path = f"{scratch}/archive"
    token_archive.write_archive(docs(spark, corpus).repartition(3), path, definition, 2)
    rows = sorted(token_archive.token_index(spark, path).collect(), key=lambda r: r.start)
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids) and len(ids) == len(corpus)
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    assert token_archive.read_document(spark, path, 80) == [*expected(definition, corpus[80][1]), 2]
    assert token_archive.read_document(spark, path, 12345) is None


def similarity(a: str, b: str) -> float:
    x, y = (Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) for w in (a.split(), b.split()))
    return (x & y).total() / (x | y).total()


def test_classes_equal_those_of_all_pairs(spark):
    r = random.Random(1)
    rows = []
    for group in range(12):
        base = prose(group, 150).split()
        for _ in range(5):
            words = list(base)
            for _ in range(r.randrange(8)):
                words[r.randrange(len(words))] = f"new{r.random()}"
            rows.append((len(rows), " ".join(words)))
    rows += [(len(rows), rows[0][1]), (len(rows) + 1, "a a a a a a a a"), (len(rows) + 2, "a a a a a a a a a")]
    root = {i: i for i, _ in rows}
    for _ in rows:
        for i, a in rows:
            for j, b in rows[:i]:
                if root[i] != root[j] and similarity(a, b) >= 0.8:
                    low = min(root[i], root[j])
                    root = {k: low if v in (root[i], root[j]) else v for k, v in root.items()}
        break
    found = bag_minhash.near_duplicates(docs(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in found} == root
    assert all(r.copies == Counter(root.values())[r.class_id] for r in found)


def test_pairs_on_a_shared_template_are_found(spark):
    template = prose(90, 300)
    rows = []
    for pair in range(60):
        shared = " ".join(f"p{pair}w{k}" for k in range(12))
        rows += [(2 * pair + i, f"{template} {shared} " + " ".join(f"d{pair}s{i}w{k}" for k in range(29))) for i in range(2)]
    assert similarity(rows[0][1], rows[1][1]) >= 0.8 > similarity(rows[0][1], rows[2][1])
    found = {r.doc_id: r.class_id for r in bag_minhash.near_duplicates(docs(spark, rows)).collect()}
    assert found == {i: i - i % 2 for i, _ in rows}


def test_odd_rows_are_no_duplicates(spark):
    found = bag_minhash.near_duplicates(docs(spark, ODD)).collect()
    assert Counter((r.doc_id, r.class_id) for r in found) == Counter((i, i) for i, _ in ODD)
    assert bag_minhash.without_near_duplicates(docs(spark, ODD)).count() == len(ODD)
    assert bag_minhash.near_duplicates(docs(spark, ODD).limit(0)).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (70, 70)], "a int, b int")
    found = {r.node: r.root for r in components(links).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {50: 50, 60: 50}


def test_finished_components_take_no_further_steps(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(components_module, "_to_smallest", lambda edges, larger_only: steps.append(larger_only) or edges)
    links = spark.createDataFrame([(i, 1) for i in range(2, 40)] + [(60, 50), (70, 70)], "a int, b int")
    found = {r.node: r.root for r in components(links).collect()}
    assert found == {i: 1 for i in range(1, 40)} | {50: 50, 60: 50}
    assert not steps


def test_a_large_class_is_compared_only_with_texts_outside_it(spark):
    # One bucket: a leader, 2,000 members of its class and two texts outside it.
    led = spark.range(1, 2003).selectExpr("0 AS band", "7L AS key", "id AS doc", "100L AS size", "0L AS leader", "100L AS leader_size")
    root = spark.range(0, 2001).selectExpr("id AS node", "0L AS root")
    cells = bag_minhash._cells_apart(led, root).collect()
    assert len(cells) < 2 * 2002
    members = {}
    for r in cells:
        members.setdefault((r.low, r.high), set()).add(r.doc)
    for outside in (2001, 2002):
        assert set().union(*(m for m in members.values() if outside in m)) == set(range(1, 2003))
