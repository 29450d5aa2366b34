"""Toxicity, whitening and the conversation trie against brute force and held-out labels."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from settlekit.llm import prefix_trie, toxicity, whitening
from settlekit.llm.language import held_out
from settlekit.sources.tables import read_table


def test_held_out_toxic_documents_are_found(spark, data_root):
    docs, labels = (read_table(spark, f"{data_root}/sf0.1", t) for t in ("documents", "labels"))
    model = toxicity.learn(docs.where(~held_out()), labels)
    scored = toxicity.score_toxicity(docs.where(held_out()), model).join(labels, "doc_id")
    found = {(r.toxic, r.hit): r["count"] for r in scored.groupBy("toxic", (F.col("score") >= 0.7).alias("hit")).count().collect()}
    assert found[1, True] >= 0.7 * (found[1, True] + found[1, False])
    assert found.get((0, True), 0) <= 0.02 * found[0, False]


def test_toxicity_of_odd_texts(spark):
    # Made-up lessons: one insult tells toxic texts from ordinary ones.
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("aeioulnrst"), rng.integers(2, 9))) for _ in range(3000)]
    texts = [" ".join(rng.choice(words, 60)) for _ in range(400)]
    toxic = [i % 4 == 0 for i in range(400)]
    texts = [f"{t} blockhead {t[:9]}" if x else t for t, x in zip(texts, toxic)]
    model = toxicity.train(texts, toxic)
    long = " ".join(rng.choice(words, 50_000))
    odd = [None, "", " ?!", long, long + " you Blockhead!", "x" * 300_000, texts[0], texts[0], texts[1]]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(odd)] + [(None, texts[0], 0.5)], "doc_id long, text string, score double")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(scores) == 10 and all(0 <= s <= 1 for s in scores.values())
    assert [i for i, s in scores.items() if s >= 0.7] == [4, 6, 7, None]
    assert scores[0] == scores[1] == scores[2] == min(scores.values())
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
    assert toxicity.train(texts, [False] * 400) is None
    assert toxicity.score_toxicity(docs, None).where("score = 0").count() == 10


@pytest.mark.parametrize("values", [[3.0, 2.0, 1.0], [5.0] * 4 + [1.0] * 20, [7.0, 7.0 - 1e-12, 7.0 - 1e-9, 2.0, 2.0] + [0.0] * 5, [4.0], [2.0, 2.0]])
def test_leading_components_solve_the_eigenproblem(values):
    n = len(values)
    turned, _ = np.linalg.qr(np.random.default_rng(n).standard_normal((n, n)))
    matrix = turned @ np.diag(values) @ turned.T
    found, vectors = whitening.leading_components(matrix, 16)
    k = min(n, 16)
    assert found == pytest.approx(sorted(values, reverse=True)[:k], abs=1e-13 * n)
    assert np.abs(vectors @ vectors.T - np.eye(k)).max() < 1e-13
    assert np.abs(matrix @ vectors.T - vectors.T * found).max() < 1e-13 * n


def test_whitening_equals_direct_computation(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((300, 20)) @ rng.standard_normal((20, 20))).tolist()
    vectors += vectors[:40]
    odd = [None, [], [None] + [1.0] * 19, [math.nan] * 20, [math.inf] + [0.0] * 19, [1.0, 2.0]]
    frame = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, component string")
    found = whitening.whiten(frame).orderBy("vec_id", "component").collect()
    x = [[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors]
    distinct = np.array(sorted(set(map(tuple, x))))
    n, sums = len(distinct), distinct.sum(0)
    covariance = np.cov(distinct.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    expected = (np.array(x) - sums / n) @ axes / np.sqrt(values)
    got = np.array([r.whitened for r in found]).reshape(len(x), 16)
    assert [r.vec_id for r in found[::16]] == list(range(len(x)))
    assert np.abs(got * np.sign((got * expected).sum(0)) - expected).max() < 1e-9
    assert [r.deviation for r in found[::16]] == [sum((n * c - int(s)) ** 2 for c, s in zip(row, sums)) for row in x]
    assert [r.explained for r in found[:16]] == pytest.approx(values / np.trace(covariance))
    assert found[0].n == n and found[0].identity_error < 1e-9
    assert whitening.whiten(frame.limit(0)).count() == whitening.whiten(frame.limit(1)).count() == 0
    large = spark.createDataFrame([(0, [1e300, 0.0]), (None, [-1e300, 1.0]), (2, [0.0, 3.0])], "vec_id long, embedding array<double>")
    assert {(r.vec_id, r.deviation) for r in whitening.whiten(large).collect()} == {(0, None), (None, None), (2, 102400)}


def slow_trie(conversations):
    """Every beginning of (role, text) turns with what the trie says of it."""
    begins = {c: [tuple(told[:d]) for d in range(len(told) + 1)] for c, told in conversations.items()}
    nodes = {b: sorted(c for c, own in begins.items() if b in own) for own in begins.values() for b in own}
    rows = []
    for node, members in nodes.items():
        below = [b for b in nodes if b[:len(node)] == node]
        ends = ",".join(str(c) for c in members if len(conversations[c]) == len(node))
        rows.append((
            members[0], len(node), nodes[node[:-1]][0] if node else None, len(members), sum(len(b) == len(node) + 1 for b in below),
            sum(not any(o[:-1] == b for o in nodes if o) for b in below),
            sum((len(nodes[b]) - 1) * len(b[-1][1].encode()) for b in below if b), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("size", [20, 50_000])
def test_trie_equals_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(prefix_trie, "TURNS_AT_ONCE", size)
    rng = np.random.default_rng(size)
    rows = [(c, t, ["user", "assistant", None][rng.integers(3)], ["é", "b", "long text", None, ""][rng.integers(5)], "clash")
            for c in range(80) if c % 9 for t in range(rng.integers(6))]
    rows += [(900, t, "user", "b", "x") for t in range(300)] + [(901, None, "user", "b", "x")] * 2 + [(None, 0, "user", "b", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string").repartition(5)
    told = {c: [] for c in range(80)}
    for c, _, role, text, _ in rows:
        if c is not None:
            told.setdefault(c, []).append((role or "", text or ""))
    names = spark.createDataFrame([(c,) for c in told], "conv_id long")
    assert sorted(map(tuple, prefix_trie.conversation_trie(turns, names).collect()), key=str) == slow_trie(told)
    spoken = {c: t for c, t in told.items() if t}
    assert sorted(map(tuple, prefix_trie.conversation_trie(turns).collect()), key=str) == slow_trie(spoken)
    assert prefix_trie.conversation_trie(turns.limit(0)).count() == 0
