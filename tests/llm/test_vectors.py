"""Vector compression and whitening against plain versions, on small made-up vectors."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from veilstream.llm.vector_codes import compress_vectors, nearest_by_balls, nearest_of_all
from veilstream.llm.whitening import singular_vectors, whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, codes string"


def table(spark, n, width=8, seed=1, odd=True):
    rng = random.Random(seed)
    rows = [(i, [rng.gauss(0.1 * (i % 3), 0.2 + 0.1 * j) for j in range(width)], rng.choice([None, 1, 2]), "x", None) for i in range(n)]
    if odd:
        rows += [rows[3], rows[3], (None, rows[4][1], 1, None, None), (900, None, 1, None, None), (901, [], 1, None, None),
                 (902, [None] * width, 1, None, None), (903, [math.nan] * width, 1, None, None),
                 (904, [math.inf] + [0.0] * (width - 1), 1, None, None), (905, [0.5], 1, None, None)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def kept(df, width=8):
    rows = [r for r in df.collect() if r.embedding and len(r.embedding) == width and all(x is not None and math.isfinite(x) for x in r.embedding)]
    return sorted(rows, key=lambda r: (r.vec_id is None, r.vec_id or 0, r.embedding))


@pytest.mark.parametrize("n", [5, 300])
def test_codes_match_a_full_search(spark, n):
    df = table(spark, n)
    rows = kept(df)
    whole = [[math.floor(256 * x) for x in r.embedding] for r in rows]
    parts = [[v[p * 2:p * 2 + 2] for v in whole] for p in range(4)]
    books = [part[:16] for part in parts]

    def assign():
        near = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))
        return [[near(part, books[p]) for part in parts[p]] for p in range(4)]

    for _ in range(2):
        for p, found in enumerate(assign()):
            held = defaultdict(list)
            for part, (_, i) in zip(parts[p], found):
                held[i].append(part)
            books[p] = [[sum(c) // len(c) for c in zip(*held[i])] if i in held else e for i, e in enumerate(books[p])]
    found = assign()
    errors = [sum(found[p][i][0] for p in range(4)) for i in range(len(rows))]
    by_label = defaultdict(int)
    for r, e in zip(rows, errors):
        by_label[r.label] += e
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    expected = sorted((repr(r.vec_id), "".join(f"{found[p][i][1]:02x}" for p in range(4)), errors[i], by_label[r.label], digest)
                      for i, r in enumerate(rows))
    assert sorted((repr(r[0]), *r[1:]) for r in compress_vectors(df, parts=4, entries=16).collect()) == expected


def test_balls_leave_out_no_nearest_entry():
    rng = np.random.default_rng(3)
    for spread in (3, 40, 400):  # few distinct points make many ties
        points, entries = rng.integers(-spread, spread, (2000, 3)), rng.integers(-spread, spread, (30, 3))
        before, _ = nearest_of_all(points, entries)
        moved = entries + rng.integers(-spread // 3, spread // 3 + 1, entries.shape)
        for got, want in zip(nearest_by_balls(points, moved, before), nearest_of_all(points, moved)):
            assert (got == want).all()


def test_whitened_vectors_match_eigenvectors(spark):
    df = table(spark, 200)
    rows = kept(df)
    x = np.floor(1024 * np.array([r.embedding for r in rows])) + 100000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    scores = np.abs((x - x.mean(axis=0)) @ axes[:, ::-1] / np.sqrt(values[::-1]))
    got = whiten_vectors(df, components=3).collect()
    assert len(got) == 3 * len(rows)
    whole = [[int(v) for v in r] for r in x]
    sums, n = [sum(c) for c in zip(*whole)], len(rows)
    expected = sorted((repr(r.vec_id), k + 1, sum((n * v - s) ** 2 for v, s in zip(whole[i], sums)), round(scores[i, k], 6))
                      for i, r in enumerate(rows) for k in range(3))
    assert sorted((repr(r.vec_id), r.component, int(r.deviation), round(abs(r.whitened), 6)) for r in got) == expected
    assert all(r.n == n and r.identity_error < 1e-9 for r in got)
    assert {r.component: r.explained for r in got} == pytest.approx({k + 1: values[-1 - k] / values.sum() for k in range(3)})


def test_vectors_without_variance_or_rows(spark):
    df = table(spark, 30, odd=False)
    assert compress_vectors(df.limit(0)).count() == 0 and whiten_vectors(df.limit(0)).count() == 0
    same = spark.createDataFrame([(i, [0.5] * 4 + [0.1 * (i % 2)] * 4, None, None, None) for i in range(6)], SCHEMA)
    assert {r.component for r in whiten_vectors(same).collect()} == {1}
    assert whiten_vectors(same.filter("vec_id = 1")).count() == 0
    large = spark.createDataFrame([(i, [1e6 * i] * 8, None, None, None) for i in range(9)], SCHEMA)
    x = [math.floor(1024e6 * i) for i in range(9)]
    assert {r.vec_id: int(r.deviation) for r in whiten_vectors(large).collect()} == {i: 8 * (9 * x[i] - sum(x)) ** 2 for i in range(9)}


@pytest.mark.parametrize("spectrum", [[9, 5, 5, 5, 2, 1, 1, 1], [1] * 8, [7, 6.999, 3, 2, 1.01, 1, 1, 1]])
def test_bidiagonalisation_finds_equal_values(spectrum):
    rng = np.random.default_rng(5)
    left, right = (np.linalg.qr(rng.standard_normal((n, 8)))[0] for n in (50, 8))
    x = left * spectrum @ right.T

    def product(w):
        return (x @ w) @ (x @ w), x.T @ (x @ w)

    values, axes = singular_vectors(product, 8, 5)
    assert values == pytest.approx(spectrum[:5], abs=1e-9)
    assert np.linalg.norm(x @ axes, axis=0) == pytest.approx(spectrum[:5], abs=1e-9)
