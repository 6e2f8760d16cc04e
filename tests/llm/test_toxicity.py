"""Toxicity scores: neighbours against brute force, and texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from encore.llm import toxicity

DOCUMENTS, LABELS = "doc_id long, text string, toxicity string", "doc_id long, toxic int"


def sentence(seed: int, words: int, letters: str = "abcdefghij") -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices(letters, k=chosen.randint(2, 4))) for _ in range(words))


def test_neighbours_equal_brute_force():
    made = np.random.default_rng(4)
    vectors = np.where(made.random((300, 90)) < np.linspace(0.7, 0.01, 90), made.random((300, 90)), 0)
    vectors[200] = vectors[100]
    vectors[:, 0] += 0.01
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, words = np.nonzero(vectors)
    index = toxicity.BlockMaxIndex(rows, words, vectors[rows, words], 300, 90)
    assert 0 < len(index.dense) < 90
    bounds = np.searchsorted(rows, np.arange(301))
    found = index.nearest(bounds, words, vectors[rows, words], 7, np.arange(300))
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -1)
    for row, (near, values) in enumerate(found):
        assert np.allclose(values, np.sort(cosines[row])[::-1][:7], atol=1e-5)
        assert np.allclose(values, cosines[row, near], atol=1e-5)
    assert found[100][0][0] == 200


def test_copy_of_a_toxic_example_with_rare_wording_is_found(spark):
    texts = [sentence(number, 60) + (" vile slur" if number % 10 == 0 else "") for number in range(200)]
    rare = sentence(999, 60, "uvwxyz")
    rows = [(number, text, "own") for number, text in enumerate([*texts, rare, rare, None, ""])]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    labels = spark.createDataFrame([(number, int(number % 10 == 0)) for number in range(201)], LABELS)
    model = toxicity.fit(documents, labels, F.lit(True))
    scores = {row.doc_id: row for row in toxicity.score(documents, model).collect()}
    assert len(scores) == len(rows)
    assert scores[201].toxicity > 0.5 and scores[201].evidence[0] == 200
    assert scores[202].toxicity == scores[203].toxicity < 0.5


def test_odd_labels(spark):
    documents = spark.createDataFrame([(1, "one two", "x"), (1, "one two three", "x"), (2, "one two", "x"), (None, "four", "x")], DOCUMENTS)
    nothing = spark.createDataFrame([], LABELS)
    assert {row.toxicity for row in toxicity.score(documents, toxicity.fit(documents, nothing, F.lit(True))).collect()} == {0.0}
    twice = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (3, None), (None, 1)], LABELS)
    model = toxicity.fit(documents, twice, F.lit(True))
    assert model.labels.tolist() == [0.5]
    assert toxicity.score(documents.limit(0), model).count() == 0
    assert toxicity.fit(documents.limit(0), twice, F.lit(True)).index is None
