"""Language identification by averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its letters' byte runs of length 2
to 4 (inside words, with the space before a word as its first byte), hashed
into a fixed number of buckets. Embeddings and the softmax layer are trained by
stochastic gradient descent on a bounded sample of labelled texts; a
temperature and a least confidence are then set on texts that the training
left out. As the softmax is linear, a bucket's embedding times the softmax
weights is a fixed row of scores, so whole texts are scored by adding up rows.

A softmax only tells the learned languages apart; a text in any other language
still gets a best one, often with confidence. So a text must also be familiar:
its subwords must be about as frequent in the best language as those of that
language's own texts are, each compared with the others.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.sample import bounded_sample
from encore.llm.textarrays import Slice, byte_sums, range_hashes, slices, word_bytes

BUCKETS = 1 << 16
DIMENSIONS = 16
RUNS = (2, 3, 4)
UNKNOWN = "und"
# Share of rightly recognised texts that each of the two limits accepts.
KEPT = 0.998


class LanguageModel(NamedTuple):
    """Languages, a row of scores and of familiarities per bucket, biases, and the calibrated limits."""

    languages: list[str]
    scores: np.ndarray
    familiar: np.ndarray
    bias: np.ndarray
    temperature: float
    least_confidence: float
    least_familiar: np.ndarray


def _letters_table() -> np.ndarray:
    table = word_bytes("alphanumeric")
    table[0x30:0x3A] = False
    return table


_LETTER = _letters_table()


def subword_buckets(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all subwords of a slice, and the text each belongs to, sorted by text.

    Digits, punctuation and white space all count as the gap between words.
    """
    letters = _LETTER[part.data]
    data = np.where(letters, part.data, np.uint8(0x20))
    sums = byte_sums(data)
    row_ends = np.repeat(part.offsets[1:], np.diff(part.offsets))
    starts_by_run = []
    for run in RUNS:
        starts = np.flatnonzero(letters[run - 1 :]) if len(data) >= run else np.zeros(0, np.int64)
        for step in range(1, run - 1):
            starts = starts[letters[starts + step]]
        starts_by_run.append(starts[starts + run <= row_ends[starts]])
    rows = np.concatenate([np.searchsorted(part.offsets, starts, "right") - 1 for starts in starts_by_run])
    hashes = np.concatenate(
        [range_hashes(sums, starts, starts + run) for starts, run in zip(starts_by_run, RUNS, strict=True)]
    )
    order = np.argsort(rows, kind="stable")
    return (hashes[order] & np.uint64(BUCKETS - 1)).astype(np.int64), rows[order]


def _row_sums(values: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    total = np.zeros((count, values.shape[1]))
    if len(rows):
        first = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
        total[rows[first]] = np.add.reduceat(values, first, axis=0)
    return total


def familiarity(bags: list[tuple[np.ndarray, np.ndarray]], wanted: np.ndarray, languages: int) -> tuple[np.ndarray, np.ndarray]:
    """How much more frequent than by chance each bucket is in each language (as logarithm), and the least mean per language.

    The limits lie equally far below each language's median, so that the share
    ``KEPT`` of all texts reaches them, each measured without its own subwords.
    """
    counted = np.zeros((BUCKETS, languages))
    for (buckets, counts), language in zip(bags, wanted, strict=True):
        counted[buckets, language] += counts
    total = counted.sum(axis=0)

    def excess(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.log((counts + 0.5) * BUCKETS / (total + 0.5 * BUCKETS))

    own = np.array([
        counts @ excess(counted[buckets, language] - counts, total[language] - counts.sum()) / max(counts.sum(), 1)
        for (buckets, counts), language in zip(bags, wanted, strict=True)
    ])
    used = np.array([len(counts) > 0 for _, counts in bags], bool)
    medians = np.array([np.median(own[used & (wanted == language)]) if (used & (wanted == language)).any() else 0.0 for language in range(languages)])
    below = np.quantile((own - medians[wanted])[used], 1 - KEPT) if used.any() else 0.0
    return excess(counted, total).astype(np.float32), medians + below


def train(texts: list[str], labels: list[str], epochs: int = 6, rate: float = 0.5, batch: int = 32,
          seed: int = 7) -> LanguageModel:
    """Fit the model; every fifth text is kept out of training and used for calibration."""
    languages = sorted(set(labels))
    wanted = np.searchsorted(languages, labels)
    bags = []
    for part in slices(pa.array(texts, pa.string())):
        buckets, rows = subword_buckets(part)
        bounds = np.searchsorted(rows, np.arange(len(part.offsets)))
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            bags.append(np.unique(buckets[low:high], return_counts=True))
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
    weights, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    usable = np.array([len(counts) > 0 for _, counts in bags], dtype=bool)
    kept_out = np.arange(len(bags)) % 5 == 0 if usable.sum() >= 50 else np.zeros(len(bags), bool)
    training = np.flatnonzero(usable & ~kept_out)

    def average(row: int) -> np.ndarray:
        buckets, counts = bags[row]
        return counts @ embeddings[buckets] / counts.sum()

    def longest_step(chosen: np.ndarray, inputs: np.ndarray) -> float:
        """The longest step that cannot overshoot: long texts that share most subwords all move the same embeddings."""
        pull = np.zeros(BUCKETS)
        for buckets, counts in (bags[row] for row in chosen):
            pull[buckets] += counts / counts.sum() * len(buckets) ** 0.5
        moved = max((counts @ pull[buckets] / counts.sum() for buckets, counts in (bags[row] for row in chosen)), default=0.0)
        return 4 / (moved * np.linalg.norm(weights, 2) ** 2 + np.linalg.norm(inputs, 2) ** 2 + 1)

    for epoch in range(epochs):
        for chosen in np.array_split(random.permutation(training), max(1, len(training) // batch)):
            inputs = np.array([average(row) for row in chosen]).reshape(len(chosen), DIMENSIONS)
            step = min(rate * (1 - epoch / epochs), longest_step(chosen, inputs))
            error = _softmax(inputs @ weights + bias)
            error[np.arange(len(chosen)), wanted[chosen]] -= 1
            back = error @ weights.T
            weights -= step * inputs.T @ error
            bias -= step * error.mean(axis=0)
            for row, gradient in zip(chosen, back, strict=True):
                buckets, counts = bags[row]
                embeddings[buckets] -= step * np.outer(counts / counts.sum(), gradient) * len(buckets) ** 0.5
    scores = embeddings @ weights
    checked = np.flatnonzero(usable & kept_out) if kept_out.any() else training
    logits = np.array([counts @ scores[buckets] / counts.sum() + bias for buckets, counts in (bags[row] for row in checked)])
    logits = logits.reshape(len(checked), len(languages))

    def loss(temperature: float) -> float:
        chances = _softmax(logits / temperature)
        return -np.log(np.maximum(chances[np.arange(len(checked)), wanted[checked]], 1e-12)).mean() if len(checked) else 0.0

    temperature = min(np.geomspace(0.05, 20, 60), key=loss)
    chances = _softmax(logits / temperature)
    right = chances.max(axis=1)[chances.argmax(axis=1) == wanted[checked]]
    # Texts that were trained on would give too high a limit.
    least = float(np.quantile(right, 1 - KEPT)) if kept_out.any() and len(right) else 0.0
    familiar, least_familiar = familiarity(bags, wanted, len(languages))
    return LanguageModel(languages, scores.astype(np.float32), familiar, bias, float(temperature), least, least_familiar)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exponents = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exponents / exponents.sum(axis=1, keepdims=True)


def fit(documents: DataFrame, usable: Column, sample: int = 4000, key: str = "doc_id", text: str = "text",
        label: str = "lang") -> LanguageModel:
    """Train on a bounded sample of labelled rows.

    `sample` rows (a documented bound: one task holds them all) are chosen by a
    hash of their key among the rows that `usable` allows and whose label is given
    and whose text has at most 20,000 characters, which bounds the sample's bytes
    too. Without any such row the model knows no language.
    """
    labelled = documents.where(usable & F.col(label).isNotNull() & (F.length(text) <= 20_000))
    rows = bounded_sample(labelled, sample, key, 11).select(F.col(text).alias("text"), F.col(label).alias("label"))

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((row["text"], row["label"]) for batch in batches for row in batch.to_pylist())
        if rows:
            model = train([text for text, _ in rows], [label for _, label in rows])
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(tuple(model))], pa.binary())], ["model"])

    found = rows.repartition(1).mapInArrow(trained, "model binary").first()
    if found is None:
        nothing = np.zeros((BUCKETS, 0), np.float32)
        return LanguageModel([], nothing, nothing, np.zeros(0), 1.0, 0.0, np.zeros(0))
    return LanguageModel(*pickle.loads(found.model))


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` (string), ``lang_score`` (0 to 1) and ``lang_accepted`` (boolean).

    Texts that are NULL or without any letter get 'und', score 0, and are not
    accepted. A text is accepted if the calibrated chance of its best language
    reaches the model's least confidence and its subwords are familiar in that
    language. Columns of these names are replaced.
    """
    names = ("lang_pred", "lang_score", "lang_accepted")
    rows = documents.drop(*names)
    if not model.languages:
        return rows.withColumns({"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0), "lang_accepted": F.lit(False)})
    shared = documents.sparkSession.sparkContext.broadcast(model)
    letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        languages, by_bucket = len(model.languages), np.hstack([model.scores, model.familiar])
        for batch in batches:
            best, chance, accepted = [], [], []
            for part in slices(batch.column(text), 1 << 18):
                buckets, owners = subword_buckets(part)
                count = len(part.offsets) - 1
                means = _row_sums(by_bucket[buckets], owners, count) / np.maximum(np.bincount(owners, minlength=count), 1)[:, None]
                chances = _softmax((means[:, :languages] + model.bias) / model.temperature)
                best.append(chances.argmax(axis=1))
                chance.append(chances.max(axis=1))
                familiar = means[np.arange(count), languages + best[-1]] >= model.least_familiar[best[-1]]
                accepted.append(familiar & (chance[-1] >= model.least_confidence))
            best = np.concatenate(best) if best else np.zeros(0, np.int64)
            chance = np.concatenate(chance) if chance else np.zeros(0)
            accepted = np.concatenate(accepted) if accepted else np.zeros(0, bool)
            names_of = pa.array(model.languages, pa.string()).take(pa.array(best))
            yield pa.RecordBatch.from_arrays([*batch.columns, names_of, pa.array(chance), pa.array(accepted)], [*batch.schema.names, *names])

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
    found = rows.mapInArrow(run, f"{fields}, lang_pred string, lang_score double, lang_accepted boolean")
    return found.withColumns({
        "lang_pred": F.when(letter, F.col("lang_pred")).otherwise(UNKNOWN),
        "lang_score": F.when(letter, F.col("lang_score")).otherwise(0.0),
        "lang_accepted": letter & F.col("lang_accepted"),
    })
