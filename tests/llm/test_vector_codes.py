"""Vector codes against a plain loop over every vector, part and codebook entry."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidemill.llm import quantize


def plain_codes(rows, parts, entries, rounds, scale=256):
    """The same codebooks and codes by brute force, in Python integers."""
    kept = {i: v for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [[math.floor(scale * x) for x in v[p * width : (p + 1) * width]] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in cut.values():
                groups.setdefault(nearest(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(x) // len(groups[e]) for x in zip(*groups[e])] if e in groups else entry for e, entry in enumerate(book)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: (bytes(e for _, e in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("group", [4096, 50])
def test_codes_equal_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(quantize, "VECTORS_PER_GROUP", group)
    rnd = np.random.default_rng(group)
    centres = rnd.normal(0, 0.4, (6, 8))
    rows = [(int(i), (centres[i % 6] + rnd.normal(0, 0.02, 8)).tolist()) for i in rnd.permutation(300)]
    rows += [(300 + i, rows[0][1]) for i in range(40)]  # copies
    rows += [(-5, None), (-4, [None] * 8), (-3, [0.1] * 7 + [math.nan]), (-2, [math.inf] * 8), (900, [0.0] * 8)]
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<double>, code string, n int").repartition(3)
    codes, books = quantize.compress(df, parts=4, entries=20)
    expected, plain_books = plain_codes(rows, 4, 20, 2)
    assert books.tolist() == plain_books
    assert {r.vec_id: (bytes(r.code), r.error) for r in codes.collect()} == expected


def test_few_odd_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(1, [1e30, -1e30]), (1, [0.5, 0.25]), (None, [0.5, 0.25]), (2, [0.5]), (3, [])], schema)
    codes, books = quantize.compress(few, parts=2, entries=8)
    assert sorted((r.vec_id or 0, r.error) for r in codes.collect()) == [(0, 0), (1, 0), (1, 0)] and books.shape == (2, 3, 1)
    assert quantize.compress(few.limit(0))[0].isEmpty()
    with pytest.raises(ValueError):
        quantize.compress(few, parts=3)


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    steps = np.abs(np.diff(grid[quantize.hilbert_order(grid)], axis=0)).sum(1)
    assert (steps == 1).all()
