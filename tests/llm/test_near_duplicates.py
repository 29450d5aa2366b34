"""Near-duplicate documents and vectors against brute force over small made-up rows."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from settlekit.llm import embeddings, simhash
from settlekit.llm.groups import connected_components


def components(n, linked):
    low = list(range(n))
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            m = min(low[i], low[j])
            changed |= low[i] != m or low[j] != m
            low[i] = low[j] = m
    return low


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_document_groups_match_brute_force(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(300)]
    base = [list(rng.choice(words, 120)) for _ in range(6)]
    texts = [None, "", " \t", "One", "one", "ÉTÉ two", "a b a b a b a b" * 400]
    for doc in base:
        for _ in range(12):
            copy = list(doc)
            copy[rng.integers(120)] = "changed"
            texts.append(" ".join(copy))
    rows = [(i, t, "en", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, fingerprint string")
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = [slow_fingerprint(t) for t in texts]
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    linked = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    expected = components(len(texts), linked)
    assert [found[i].component_id for i in range(len(texts))] == expected
    assert sorted(r.doc_id for r in simhash.one_per_group(docs).collect()) == sorted(set(expected))


def test_one_of_repeated_rows_stays(spark):
    docs = spark.createDataFrame([(1, "same text here"), (1, "same text here"), (None, "same text here"), (None, None)], "doc_id long, text string")
    assert sorted(map(tuple, simhash.one_per_group(docs).collect()), key=str) == [(1, "same text here"), (None, None)]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_any_three_bytes_are_missed_by_a_position_set():
    from itertools import combinations

    assert all(any(not set(s) & set(three) for s in simhash.POSITION_SETS) for three in combinations(range(8), 3))


def test_crowded_lists_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_SIZE", 16)
    centre = 0x0123456789ABCDEF
    prints = sorted({centre ^ (1 << a) ^ (1 << b) for a in range(40) for b in range(a, 40, 3)})
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = connected_components(simhash.close_links(frame), "fingerprint", "near").collect()
    expected = components(len(prints), [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3])
    low = {r.node: r.component for r in found}
    assert [low.get(p, p) for p in prints] == [prints[k] for k in expected]


def test_chain_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 101: 100}


@pytest.mark.parametrize("size", [8, 1024])
def test_vector_groups_match_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(embeddings, "CELL_SIZE", size)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    vectors = [list(map(float, c + 0.15 * rng.standard_normal(16))) for c in centres for _ in range(10)]
    vectors += [vectors[0]] * 5
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [], [1.0, 2.0]]
    frame = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(frame, recall=0.99999).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    n = len(vectors)
    low = components(n, [(i, j) for i in range(n) for j in range(i) if near[i, j]])
    assert [found[i].n_links for i in range(n)] == list(near.sum(1) - 1)
    assert [found[i].component_id for i in range(n)] == low
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(n, n + len(odd)))
    assert embeddings.near_duplicate_vectors(frame.where(F.lit(False))).count() == 0


def test_many_near_copies_take_little_memory():
    import tracemalloc

    rng = np.random.default_rng(8)
    n = 6000
    prints = np.array([1 << int(a) | 1 << int(b) for a, b in rng.integers(0, 62, (n, 2))])
    cells = np.sort(rng.integers(0, 3, n))
    tracemalloc.start()
    lowest = simhash.linked_in_cells(cells, np.zeros(n, np.int64), np.zeros(n, bool), prints)
    assert tracemalloc.get_traced_memory()[1] < 40e6
    tracemalloc.stop()
    assert list(lowest) == [int(np.searchsorted(cells, c)) for c in cells]
