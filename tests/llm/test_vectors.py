"""Inner product search and vector codes against plain NumPy versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from textsignal.llm import inner_products, vector_codes

COLUMNS = "vec_id long, embedding array<float>, label string, x string, slab int"


def rows_with_odd_ones(n, width, seed):
    """Vectors of very different lengths, copies, ties, and rows that can't be used."""
    rng = np.random.default_rng(seed)
    x = (rng.normal(size=(n, width)) * rng.choice([0.01, 0.3, 3.0], (n, 1))).astype(np.float32)
    x[n // 3:n // 2] = x[0]
    x[n // 2] = 0
    rows = [(int(i), [float(v) for v in row], "ab"[i % 2] if i % 5 else None, "clash", 1) for i, row in enumerate(x)]
    odd = [None, [], [float("nan")] * width, [float("inf")] + [0.0] * (width - 1), [None] * width]
    bad = [(n + i, v, "a", "clash", 1) for i, v in enumerate(odd)] + [(None, rows[0][1], "a", "clash", 1)]
    return rows, bad


def whole(rows):
    return np.floor(256 * np.array([r[1] for r in rows], np.float64)).astype(np.int64)


@pytest.mark.parametrize("slab", [16, 8192])
def test_best_partners_equal_a_full_search(spark, monkeypatch, slab):
    monkeypatch.setattr(inner_products, "SLAB", slab)
    monkeypatch.setattr(inner_products, "QUERY_SLAB", slab // 2)
    monkeypatch.setattr(inner_products, "STEP", 8)
    rows, bad = rows_with_odd_ones(150, 12, slab)
    x = whole(rows)
    scores = x @ x.T
    expected = set()
    for q in range(0, 150, 4):
        order = sorted((-scores[q, j], j) for j in range(150) if j != q)[:5]
        expected |= {(q, rank + 1, j, -s) for rank, (s, j) in enumerate(order)}
    got = inner_products.top_inner_products(spark.createDataFrame(rows + bad, COLUMNS), F.col("vec_id") % 4 == 0)
    assert {tuple(r) for r in got.collect()} == expected
    assert got.count() == len(expected)


def test_few_partners_and_empty_tables(spark):
    rows, bad = rows_with_odd_ones(6, 4, 1)
    few = spark.createDataFrame(rows[:3] + bad, COLUMNS)
    found = inner_products.top_inner_products(few, F.col("vec_id") == 1).collect()
    assert {r["vec_id"] for r in found} == {0, 2}
    assert inner_products.top_inner_products(few, F.col("vec_id") == 77).count() == 0
    assert inner_products.top_inner_products(few.limit(0), F.lit(True)).count() == 0


def plain_codes(x, parts, entries, rounds):
    cut = x.reshape(len(x), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        distances = ((cut[:, :, None] - books[None]) ** 2).sum(-1)
        own = distances.argmin(-1)
        if left:
            for p, e in np.ndindex(books.shape[:2]):
                if (own[:, p] == e).any():
                    books[p, e] = cut[own[:, p] == e, p].sum(0) // (own[:, p] == e).sum()
    return own, distances.min(-1).sum(1), books


@pytest.mark.parametrize("entries,rounds,parts", [(16, 6, 4), (64, 2, 6), (1, 2, 4), (3, 4, 2)])
def test_codes_equal_a_full_search_in_every_round(spark, entries, rounds, parts):
    rows, bad = rows_with_odd_ones(300, 12, entries)
    own, errors, books = plain_codes(whole(rows), parts, entries, rounds)
    table, codebooks = vector_codes.encode(spark.createDataFrame(rows[::-1] + bad, COLUMNS), parts, entries, rounds)
    assert np.array_equal(codebooks, books)
    assert {(r["vec_id"], r["code"], r["error"]) for r in table.collect()} == {
        (i, bytes(own[i].astype(np.uint8)).hex(), int(errors[i])) for i in range(300)}


def test_codes_of_no_vectors_and_of_few(spark):
    rows, bad = rows_with_odd_ones(5, 7, 2)
    table, codebooks = vector_codes.encode(spark.createDataFrame(bad, COLUMNS))
    assert table.count() == 0 and codebooks.size == 0
    table, codebooks = vector_codes.encode(spark.createDataFrame(rows, COLUMNS), parts=4)
    assert table.count() == 5 and codebooks.shape == (4, 5, 2)
