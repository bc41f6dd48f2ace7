"""Hard negatives, whitening and the n-gram join against brute-force versions on small built tables."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from netpulse.llm import hard_negatives, ngram_join, whitening
from netpulse.llm.hard_negatives import mine_hard_negatives
from netpulse.llm.ngram_join import similar_documents
from netpulse.llm.whitening import spectral_components, whiten

VECTORS = "vec_id long, label int, x array<long>, rank string, i string"


def negatives_by_hand(ids, labels, x, asked):
    found = set()
    for a in asked:
        score = {i: sum(p * q for p, q in zip(x[a], x[i], strict=True)) for i in range(len(ids))}
        order = sorted(score, key=lambda i: (-score[i], ids[i]))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found |= {(ids[a], ids[p], k + 1, ids[i], score[p], score[i]) for k, i in enumerate(fits[:3])}
    return found


@pytest.mark.parametrize("scale", [40, 10**8])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 70)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 13)
    rng = np.random.default_rng(3)
    x = rng.integers(-scale, scale, (300, 20)) + scale // 2
    x[100:160] = x[100]  # many equal vectors under several labels
    x, labels = x.tolist(), rng.integers(0, 4, 300).tolist()
    rows = [(i, label, v, "r", "s") for i, (label, v) in enumerate(zip(labels, x, strict=True))]
    odd = [(900, None, x[0], "", ""), (901, 1, None, "", ""), (902, 1, [], "", ""), (903, 1, [5], "", ""), (None, 1, x[3], "", ""), rows[7]]
    vectors = spark.createDataFrame(rows + odd, VECTORS).repartition(5)
    found = mine_hard_negatives(vectors, vectors.where("vec_id % 10 = 0")).collect()
    expected = negatives_by_hand(range(300), labels, x, range(0, 300, 10))
    assert len(found) == len(expected) > 100
    assert set(map(tuple, found)) == expected


def test_a_block_measures_its_longest_row_once():
    x = np.array([[3, 4], [0, 0], [-6, 8]])
    block = hard_negatives.Block(np.arange(3), np.zeros(3), x)
    assert vars(block)["reach"] == 10.0  # kept, not worked out for every anchor
    assert block.scores(np.array([0, 2]), block, 2).tolist() == [14, 100]


def test_hard_negatives_of_empty_tables(spark):
    none = spark.createDataFrame([], VECTORS)
    assert mine_hard_negatives(none, none).count() == 0
    alone = spark.createDataFrame([(0, 1, [1, 2], "", ""), (1, 2, [1, 2], "", "")], VECTORS)
    assert mine_hard_negatives(alone, alone).count() == 0


@pytest.mark.parametrize("kind", ["plain", "steep", "low rank", "equal", "two values"])
def test_spectral_components_solve_the_eigenproblem(kind):
    rng = np.random.default_rng(1)
    b = rng.standard_normal((200, 30)) * (10.0 ** -np.arange(0, 6, 0.2) if kind == "steep" else 1)
    a = {"low rank": b[:4].T @ b[:4], "equal": 3 * np.eye(30), "two values": np.diag([1.0, 2.0] * 15)}.get(kind, b.T @ b)
    values, vectors = spectral_components(a)
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1], atol=1e-13 * values[0])
    assert np.allclose(vectors.T @ vectors, np.eye(30), atol=1e-12)
    assert np.allclose(a @ vectors, vectors * values, atol=1e-12 * values[0])


def test_whitening_equals_a_direct_eigendecomposition(spark):
    rng = np.random.default_rng(2)
    x = (rng.standard_normal((400, 12)) @ rng.standard_normal((12, 12)) * 300).astype(int) + 100_000
    rows = [(i, v, "c") for i, v in enumerate(x.tolist())] + [(900, None, "c"), (901, [], "c"), (902, [1, 2], "c")]
    found = whiten(spark.createDataFrame(rows, "vec_id long, x array<long>, component string").repartition(4), 5).toPandas()
    assert len(found) == 400 * 5
    assert found["n"].eq(400).all() and found["identity_error"].max() < 1e-9
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 400)
    values, vectors = values[::-1][:5], vectors[:, ::-1][:, :5]
    table = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = centred @ vectors / np.sqrt(values)
    assert np.allclose(np.abs(table), np.abs(expected), atol=1e-8)
    one = found[found["component"] == 1].sort_values("vec_id")
    assert one["deviation"].tolist() == ((400 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(one["explained"], values[0] / np.trace(centred.T @ centred / 400))


def test_whitening_without_variance(spark):
    kind = "vec_id long, x array<long>"
    assert whiten(spark.createDataFrame([], kind)).count() == 0
    same = whiten(spark.createDataFrame([(1, [5, 5]), (1, [5, 5]), (None, [5, 5])], kind)).collect()
    assert len(same) == 6 and {(r["n"], r["deviation"], r["whitened"], r["explained"]) for r in same} == {(3, 0, None, None)}
    line = whiten(spark.createDataFrame([(i, [i, 7]) for i in range(4)], kind)).collect()
    assert [r["whitened"] is None for r in sorted(line, key=lambda r: r["component"])] == [False] * 4 + [True] * 4


def groups_by_hand(texts, size, per_cent):
    def ngrams(text):
        words = (text or "").lower().split(" ") if (text or "").strip() else []
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = {i: ngrams(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= per_cent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize("blocks", [False, True])
def test_ngram_join_equals_brute_force(spark, monkeypatch, blocks):
    if blocks:  # what a much larger table would need: every n-gram frequent, many blocks of rows
        monkeypatch.setattr(ngram_join, "FREQUENT", 2)
        monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 9)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=60)
    texts = {}
    for i in range(60):
        base = rng.choices(words, k=rng.choice([3, 20, 80, 150])) + passage * (i % 3 == 0)
        for copy in range(rng.choice([1, 1, 2, 8])):
            edited = [rng.choice(words) if rng.random() < 0.012 * copy else w for w in base]
            texts[len(texts)] = " ".join(edited)
    texts |= {1000: None, 1001: "", 1002: "one two", 1003: "ONE two", 1004: " ".join(words * 40)}
    rows = [(i, t, "e", "f") for i, t in texts.items()] + [(1002, "one two", "e", "f"), (None, "one two", "e", "f"), (None, "all alone here", "e", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, column string, doc string").repartition(6)
    found = similar_documents(docs, size=4, per_cent=85, block_ngrams=700 if blocks else 500_000).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found if r["doc_id"] is not None} == groups_by_hand(texts, 4, 85)
    assert sorted((r["component_id"] is None, r["component_id"] or 0) for r in found if r["doc_id"] is None) == [(False, 1002), (True, 0)]


def test_ngram_join_of_an_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
