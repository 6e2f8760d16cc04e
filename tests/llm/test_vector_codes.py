"""Vector codes against a plain k-means, on small vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from encore.llm import codes


def plain_codes(kept: np.ndarray, entries: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codebooks, codes and errors by comparing every part with every entry."""
    numbers = np.floor(1024 * kept).astype(np.int64)
    parts = numbers.reshape(len(kept), 4, -1).transpose(1, 0, 2)
    books = parts[:, :entries].copy()
    for number in range(5):
        apart = ((parts[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        found = apart.argmin(axis=2)
        if number < 4:
            for position in range(4):
                for entry in np.unique(found[position]):
                    members = parts[position][found[position] == entry]
                    books[position, entry] = members.sum(axis=0) // len(members)
    return books, found.T, apart.min(axis=2).sum(axis=0)


@pytest.mark.parametrize("count,entries,spread", [(3000, 256, 0.02), (700, 16, 3.0), (5, 256, 1.0)])
def test_codes_equal_a_plain_search(spark, monkeypatch, count, entries, spread):
    monkeypatch.setattr(codes, "CHUNK", 500)
    chosen = np.random.default_rng(count)
    vectors = (chosen.normal(size=(20, 8))[chosen.integers(0, 20, count)] + spread * chosen.normal(size=(count, 8))).astype(np.float32)
    vectors[count // 2] = vectors[0]
    odd = [(-1, None), (-2, [None] + [0.0] * 7), (-3, [float("nan")] * 8), (-4, [float("inf")] * 8), (-5, [])]
    rows = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>").repartition(3)
    books, chunks = codes.fit(rows, entries=entries)
    found = sorted(codes.encode(chunks, books).collect())
    want_books, want_codes, want_errors = plain_codes(vectors.astype(np.float64), entries)
    assert (books == want_books).all()
    assert [row.vec_id for row in found] == list(range(count))
    assert [row.entries for row in found] == want_codes.tolist() and [row.error for row in found] == want_errors.tolist()
    near = {row.vec_id: row.embedding for row in codes.decode(codes.encode(chunks, books), books).collect()}
    gap = np.array([near[number] for number in range(count)]) - vectors
    assert np.allclose((gap**2).sum(axis=1), want_errors / 1024**2, atol=0.05 * (1 + spread))


def test_tight_clusters_need_few_comparisons():
    chosen = np.random.default_rng(5)
    centres = chosen.integers(-9000, 9000, (8, 4))
    points = centres[np.repeat(np.arange(8), 640)] + chosen.integers(-3, 4, (5120, 4))
    blocks = codes.in_blocks(chosen.permutation(points))
    _, _, only = codes.nearest_entries(blocks, centres)
    assert (only >= 0).mean() > 0.8


def test_no_vectors_give_no_codes(spark):
    books, chunks = codes.fit(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert codes.encode(chunks, books).count() == 0
