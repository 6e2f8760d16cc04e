"""Text quality from overlapping heuristic labellers, without any labelled text.

Eight rules each call a text good, bad or neither. How often each pattern of
calls occurs is counted over all documents, and expectation-maximisation
estimates from those counts how accurate every rule is and how likely a text
with a given pattern is good. A linear scorer over hashed character shapes then
learns those posterior labels, so that texts on which the rules are silent are
scored by what they look like.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.sample import bounded_sample
from encore.llm.textarrays import Slice, find_words, list_bounds, mix, slices, word_bytes, word_hashes

BAD, GOOD, SILENT = 0, 1, 2
SAMPLE = 6000
LONGEST_EXAMPLE = 20_000
RULES = ("letters", "capitals", "symbols", "variety", "word_length", "exclamations", "line_breaks", "pairs")
# Per rule: the measure is called bad up to or from the first value, good beyond the second.
LIMITS = ((0.75, 0.9), (0.5, 0.2), (0.08, 0.02), (0.2, 0.35), (2.0, 3.0), (0.04, 0.01), (0.25, 0.12), (0.4, 0.6))
_WORDS = word_bytes("spaced")
_SHAPES = 48


def _shape_table() -> np.ndarray:
    """Small letters, capitals, digits and non-ASCII bytes by kind; other ASCII characters one by one."""
    table = np.zeros(256, np.int64)
    marks = [byte for byte in range(0x21, 0x7F) if not chr(byte).isalnum()]
    table[marks] = np.arange(5, 5 + len(marks))
    table[0x61:0x7B], table[0x41:0x5B], table[0x30:0x3A], table[0x80:], table[0x0A] = 1, 2, 3, 1, 4
    return table


_SHAPE = _shape_table()


def measures(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """For each text of a slice the measures behind the rules, and its number of words."""
    words = find_words(part, _WORDS)
    hashes = word_hashes(part, words)
    count = len(part.offsets) - 1
    n_words = np.diff(words.bounds)
    owners = np.repeat(np.arange(count), n_words)
    of_text = mix(owners.astype(np.uint64))
    distinct = np.unique(mix(hashes) ^ of_text, return_index=True)[1]
    together = np.flatnonzero(owners[:-1] == owners[1:])
    pairs = mix(mix(hashes[together]) + hashes[together + 1]) ^ of_text[together]
    distinct_pairs = together[np.unique(pairs, return_index=True)[1]]
    shapes = _SHAPE[part.data]

    def share(marked: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.diff(list_bounds(marked)[part.offsets]) / np.maximum(of, 1)

    solid = np.diff(list_bounds(_WORDS[part.data])[part.offsets])
    letters = np.diff(list_bounds((shapes == 1) | (shapes == 2))[part.offsets])
    usual = np.isin(part.data, np.frombuffer(b".,;:!?'\"()-", np.uint8))
    found = np.column_stack([
        letters / np.maximum(solid, 1),
        share(shapes == 2, letters),
        share((shapes >= 5) & ~usual, solid),
        np.bincount(owners[distinct], minlength=count) / np.maximum(n_words, 1),
        solid / np.maximum(n_words, 1),
        share(part.data == ord("!"), solid),
        share(part.data == 0x0A, n_words),
        np.bincount(owners[distinct_pairs], minlength=count) / np.maximum(n_words - 1, 1),
    ])
    return found, n_words


def votes(found: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """The rules' calls; all are silent on texts of fewer than five words."""
    calls = np.full(found.shape, SILENT, np.int8)
    for rule, (bad, good) in enumerate(LIMITS):
        value = found[:, rule] * (1 if bad < good else -1)
        calls[value <= bad * (1 if bad < good else -1), rule] = BAD
        calls[value >= good * (1 if bad < good else -1), rule] = GOOD
    calls[n_words < 5] = SILENT
    return calls


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    Returns the posterior chance of 'good' per pattern and each rule's table of
    chances (truth, call). It starts from taking one bad call as a sign of a bad
    text, which settles which class is which. All chances are estimated, so good
    texts that a single rule misjudges, such as verse by its line breaks, stay
    good; what is bad should show in the calls of two rules or more.
    """
    good = np.where((patterns == BAD).any(axis=1), 0.1, np.where((patterns == GOOD).any(axis=1), 0.95, 0.5))
    chances = np.zeros((patterns.shape[1], 2, 3))
    for _ in range(rounds):
        weight = np.stack([counts * (1 - good), counts * good])
        for call in (BAD, GOOD, SILENT):
            chances[:, :, call] = ((patterns == call).T @ weight.T) + 1.0
        chances /= chances.sum(axis=2, keepdims=True)
        logs = np.log(np.maximum(weight.sum(axis=1), 1e-9) / max(counts.sum(), 1))[:, None]
        likely = logs + sum(np.log(chances[rule][:, patterns[:, rule]]) for rule in range(patterns.shape[1]))
        good = 1 / (1 + np.exp(np.clip(likely[0] - likely[1], -50, 50)))
    return good, chances


class QualityModel(NamedTuple):
    """Posterior by vote pattern, the rules' chances, and the linear scorer."""

    posterior: dict[bytes, float]
    chances: np.ndarray
    weights: np.ndarray
    bias: float


def _features(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of three character shapes, and for each text where its runs begin."""
    shapes = _SHAPE[part.data]
    runs = np.zeros(len(shapes), np.int64)
    if len(shapes) > 2:
        runs[:-2] = (shapes[:-2] * _SHAPES + shapes[1:-1]) * _SHAPES + shapes[2:]
    return runs, part.offsets


def _extra(found: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """The rules' calls as features, one for each rule and call."""
    return (votes(found, n_words)[:, :, None] == np.arange(3)).reshape(len(found), -1).astype(float)


def fit(documents: DataFrame, key: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> QualityModel:
    """Estimate the rules' accuracies over all documents and train the scorer on at most `sample` of them.

    The sample is chosen by a hash of the key among texts of up to
    ``LONGEST_EXAMPLE`` characters. An empty table gives a model that scores 0.5.
    """

    def called(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                patterns, counts = np.unique(votes(*measures(part)), axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in patterns], pa.binary()), pa.array(counts)], ["votes", "n"])

    texts = documents.select(F.col(text).alias("text"))
    rows = texts.mapInArrow(called, "votes binary, n bigint").groupBy("votes").agg(F.sum("n").alias("n")).orderBy("votes").collect()
    patterns = np.array([np.frombuffer(row["votes"], np.int8) for row in rows], np.int8).reshape(-1, len(RULES))
    good, chances = estimate(patterns, np.array([row["n"] for row in rows], float))
    posterior = {bytes(row["votes"]): float(value) for row, value in zip(rows, good, strict=True)}
    examples = bounded_sample(documents.where(F.length(text) <= LONGEST_EXAMPLE), sample, key, 23).select(text).collect()
    weights, bias = _train(pa.array(sorted(row[0] for row in examples), pa.string()), posterior)
    return QualityModel(posterior, chances, weights, bias)


def _train(texts: pa.Array, posterior: dict[bytes, float], epochs: int = 12, seed: int = 5) -> tuple[np.ndarray, float]:
    inputs, wanted = [], []
    for part in slices(texts):
        found, n_words = measures(part)
        wanted += [posterior.get(row.tobytes(), 0.5) for row in votes(found, n_words)]
        runs, offsets = _features(part)
        for row, extra in enumerate(_extra(found, n_words)):
            numbers, counts = np.unique(runs[offsets[row] : offsets[row + 1]], return_counts=True)
            inputs.append((np.concatenate([numbers, _SHAPES**3 + np.arange(len(extra))]), np.concatenate([counts / max(counts.sum(), 1), extra])))
    weights, bias, random = np.zeros(_SHAPES**3 + 3 * len(RULES)), 0.0, np.random.default_rng(seed)
    for epoch in range(epochs):
        for row in random.permutation(len(inputs)):
            numbers, values = inputs[row]
            error = 1 / (1 + np.exp(-np.clip(weights[numbers] @ values + bias, -30, 30))) - wanted[row]
            weights[numbers] -= (1 - epoch / epochs) * error * values
            bias -= 0.1 * (1 - epoch / epochs) * error
    return weights, float(bias)


def score(documents: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Adds ``quality`` (0 to 1, the scorer's), ``rules_quality`` (the posterior of the rules' calls) and ``good``.

    `good` is whether `quality` is at least 0.5. NULL and empty texts have
    quality 0. Columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    added = ("quality", "rules_quality", "good")
    rows = documents.drop(*added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            quality, by_rules = [np.zeros(0)], [np.zeros(0)]
            for part in slices(batch.column(text)):
                found, n_words = measures(part)
                runs, offsets = _features(part)
                sums = np.concatenate([[0.0], np.cumsum(model.weights[runs])])[offsets]
                total = np.diff(sums) / np.maximum(np.diff(offsets), 1) + _extra(found, n_words) @ model.weights[_SHAPES**3 :] + model.bias
                quality.append(np.where(n_words > 0, 1 / (1 + np.exp(-np.clip(total, -30, 30))), 0.0))
                by_rules.append(np.array([model.posterior.get(row.tobytes(), 0.5) for row in votes(found, n_words)]))
            quality = np.concatenate(quality)
            columns = [pa.array(quality), pa.array(np.concatenate(by_rules)), pa.array(quality >= 0.5)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
    return rows.mapInArrow(run, f"{fields}, quality double, rules_quality double, good boolean")
