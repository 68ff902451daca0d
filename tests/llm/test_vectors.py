"""Vector codes and nearest neighbours against plain numpy and Python."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from pagetables.llm import neighbours, vector_codes

ODD = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 8, [float("inf")] * 8]


def embeddings(spark, vectors, labels=None, more=()):
    labels = labels or [i % 3 or None for i in range(len(vectors))]
    rows = [(i, v, label, "x") for i, (v, label) in enumerate(zip(vectors, labels))] + [
        (10_000 + i, v, 1, "x") for i, v in enumerate(more)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string")


def codes_by_hand(vectors, labels, parts=4, entries=256, rounds=4):
    """Every part held against every entry, with Python's own integers."""
    size = len(vectors[0]) // parts
    cut = [[[math.floor(1024 * x) for x in v[k * size:(k + 1) * size]] for v in vectors]
           for k in range(parts)]
    codes, errors, books = [""] * len(vectors), [0] * len(vectors), []
    for points in cut:
        book = points[:entries]
        for turn in range(rounds + 1):
            near = [min((sum((a - b) ** 2 for a, b in zip(p, e)), i) for i, e in enumerate(book))
                    for p in points]
            if turn == rounds:
                break
            for i in range(len(book)):
                if own := [p for p, (_, at) in zip(points, near) if at == i]:
                    book[i] = [sum(x) // len(own) for x in zip(*own)]
        books += [x for e in book for x in e]
        codes = [c + f"{i:02x}" for c, (_, i) in zip(codes, near)]
        errors = [e + d for e, (d, _) in zip(errors, near)]
    by_label = {x: sum(e for e, y in zip(errors, labels) if y == x) for x in labels}
    digest = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    return [(i, c, e, by_label[x], digest) for i, (c, e, x) in enumerate(zip(codes, errors, labels))]


@pytest.mark.parametrize("n", [5, 400])
def test_codes_equal_a_full_search(spark, n):
    random = np.random.default_rng(n)
    vectors = np.float32(random.normal(size=(n, 8)).round(1)).tolist()
    vectors[n // 2:n // 2 + n // 5] = [vectors[0]] * (n // 5)
    labels = [i % 3 or None for i in range(n)]
    found = vector_codes.compress_vectors(embeddings(spark, vectors, labels, ODD).repartition(3))
    assert sorted(map(tuple, found.collect())) == codes_by_hand(vectors, labels)


def test_no_vectors_no_codes(spark):
    found = vector_codes.compress_vectors(embeddings(spark, [], more=ODD))
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert found.count() == 0


def test_neighbours_against_all_products(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(6, 24))
    vectors = np.float32(centres[random.integers(0, 6, 3000)] + random.normal(size=(3000, 24)) / 2)
    vectors[1::7] *= 40  # lengths of several bands
    vectors[5] *= 1e6
    vectors[100:1000] = vectors[100]  # a large group of equal vectors
    vectors[2000] = 0
    rows = embeddings(spark, vectors.tolist(), more=ODD).repartition(5)
    found = neighbours.nearest_vectors(rows, rows.where("vec_id % 20 = 0"), block_rows=256, sample=500)
    got = {}
    for query, rank, vec, score in sorted(map(tuple, found.collect())):
        got.setdefault(query, []).append((vec, score))
        assert rank == len(got[query])
    table, hits = vectors.astype(float), 0
    asked = [i for i in range(0, 3000, 20) if i != 2000]
    assert sorted(got) == asked
    for i in asked:
        scores = (table * table[i]).sum(1)
        scores[[i, 2000]] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20]
        hits += len({v for v, _ in got[i]} & set(best.tolist()))
        assert got[i] == sorted(got[i], key=lambda x: (-x[1], x[0])) and len(got[i]) == 20
        assert np.allclose([s for _, s in got[i]], scores[[v for v, _ in got[i]]], rtol=1e-12)
    assert hits >= 0.9 * 20 * len(asked)


def test_few_or_no_neighbours(spark):
    rows = embeddings(spark, [[1.0, 2.0], [2.0, 1.0], [-1.0, 0.0], [0.0, 0.0]])
    found = neighbours.nearest_vectors(rows, rows.where("vec_id < 4"))
    assert sorted(map(tuple, found.collect())) == [
        (0, 1, 1, 4.0), (0, 2, 2, -1.0), (1, 1, 0, 4.0), (1, 2, 2, -2.0), (2, 1, 0, -1.0), (2, 2, 1, -2.0)]
    assert neighbours.nearest_vectors(rows.where("vec_id > 5"), rows).count() == 0
    assert neighbours.nearest_vectors(rows, rows.where("vec_id = 3")).count() == 0


def test_chi_square_limit():
    assert neighbours.chi_square_limit(16, 0.9) == pytest.approx(23.5418, abs=1e-3)
