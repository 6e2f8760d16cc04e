"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

Every word of the examples is indexed, with document frequencies counted over
all documents. Words that stand in examples labelled toxic more often than in
others weigh more, in examples and scored texts alike, so that neighbours agree
in what makes a text toxic rather than in its subject.

A text's neighbours are found exactly. Rare words are looked up in inverted
lists first. The examples are cut into blocks with the largest weight of each
frequent word; a block is skipped for a text when this bound cannot lift any of
its examples above the neighbours that rare words already give. Votes weighted
by closeness are calibrated on the examples themselves, each scored without its
own vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.textarrays import Slice, find_words, list_bounds, mix, slices, word_bytes, word_hashes

EXAMPLES_PER_CLASS = 3000
LONGEST_EXAMPLE = 20_000
LEAST_ASSOCIATION = 25.0
ASSOCIATED_WEIGHT = 10.0
NEIGHBOURS = 15
BLOCK = 64
FREQUENT = 1 / 16
MOST_FREQUENT = 512
TEXTS_AT_ONCE = 256
_WORDS = word_bytes("alphanumeric")


class Entries(NamedTuple):
    """Distinct words of texts, ordered by text: text number, word number and occurrences of each."""

    texts: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def distinct_words(part: Slice, known: np.ndarray) -> Entries:
    """The words of a slice's texts that are in the sorted hashes `known`."""
    words = find_words(part, _WORDS)
    hashes = word_hashes(part, words)
    texts = np.repeat(np.arange(len(part.offsets) - 1), np.diff(words.bounds))
    if not len(known):
        return Entries(*(np.zeros(0, np.int64) for _ in range(3)))
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    right = known[at] == hashes
    cells, counts = np.unique(texts[right] * len(known) + at[right], return_counts=True)
    return Entries(cells // len(known), cells % len(known), counts)


class BlockMaxIndex:
    """Unit vectors of examples: inverted lists of rare words, and blocks of rows for frequent ones."""

    def __init__(self, rows: np.ndarray, words: np.ndarray, weights: np.ndarray, size: int, vocabulary: int) -> None:
        self.size, self.blocks = size, -(-size // BLOCK)
        spread = np.bincount(words, minlength=vocabulary)
        frequent = np.argsort(-spread, kind="stable")[:MOST_FREQUENT]
        frequent = frequent[spread[frequent] > size * FREQUENT]
        self.column = np.full(vocabulary, -1, np.int32)
        self.column[frequent] = np.arange(len(frequent))
        columns = self.column[words]
        self.dense = np.zeros((len(frequent), self.blocks * BLOCK), np.float32)
        self.dense[columns[columns >= 0], rows[columns >= 0]] = weights[columns >= 0]
        self.most = self.dense.reshape(len(frequent), self.blocks, BLOCK).max(axis=2, initial=0)
        rare = np.flatnonzero(columns < 0)
        rare = rare[np.argsort(words[rare], kind="stable")]
        self.rows, self.weights = rows[rare].astype(np.int32), weights[rare].astype(np.float32)
        self.starts = list_bounds(np.bincount(words[rare], minlength=vocabulary))

    def _rare_sums(self, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
        starts, lengths = self.starts[words], self.starts[words + 1] - self.starts[words]
        ends = np.cumsum(lengths)
        at = np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(self.rows[at], np.repeat(weights, lengths) * self.weights[at], minlength=self.blocks * BLOCK)

    def nearest(self, bounds: np.ndarray, words: np.ndarray, weights: np.ndarray, k: int,
                without: np.ndarray | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per text the `k` rows of largest positive cosine and their cosines, ties to the smaller row.

        Text i has the entries ``bounds[i]:bounds[i + 1]``; row ``without[i]`` is left out for it.
        """
        texts = len(bounds) - 1
        sums = np.zeros((texts, self.blocks * BLOCK), np.float32)
        asked = np.zeros((texts, len(self.dense)), np.float32)
        columns = self.column[words]
        for text in range(texts):
            own = slice(bounds[text], bounds[text + 1])
            rare = columns[own] < 0
            sums[text] = self._rare_sums(words[own][rare], weights[own][rare])
            asked[text, columns[own][~rare]] = weights[own][~rare]
        if without is not None:
            sums[np.arange(texts), without] = 0
        cut = max(sums.shape[1] - k, 0)
        reached = np.partition(sums, cut, axis=1)[:, cut]
        by_block = sums.reshape(texts, self.blocks, BLOCK).max(axis=2)
        open_blocks = by_block + asked @ self.most >= reached[:, None] - 1e-5
        for block in np.flatnonzero(open_blocks.any(axis=0)):
            some, rows = np.flatnonzero(open_blocks[:, block]), slice(block * BLOCK, (block + 1) * BLOCK)
            sums[some, rows] += asked[some] @ self.dense[:, rows]
        if without is not None:
            sums[np.arange(texts), without] = 0
        last = np.partition(sums, cut, axis=1)[:, cut]
        found = []
        for text in range(texts):
            rows = np.flatnonzero((sums[text] >= last[text] - 1e-5) & (sums[text] > 0))
            rows = rows[np.lexsort((rows, -sums[text, rows].round(5)))][:k]
            found.append((rows, np.minimum(sums[text, rows].astype(float), 1)))
        return found


class ToxicityModel(NamedTuple):
    """`known` holds the words' hashes, `value` the weight of each; `labels` and `keys` belong to the index's rows."""

    known: np.ndarray
    value: np.ndarray
    index: BlockMaxIndex | None
    labels: np.ndarray
    keys: np.ndarray
    slope: float
    offset: float
    alone: float

    def weights(self, entries: Entries, texts: int) -> np.ndarray:
        """Weights of the entries, of length 1 per text."""
        weights = (1 + np.log(entries.counts)) * self.value[entries.words]
        return weights / np.sqrt(np.bincount(entries.texts, weights**2, minlength=texts))[entries.texts]

    def neighbours(self, part: Slice) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Of each text of a slice that has known words: its number there, nearest rows and cosines."""
        entries, texts = distinct_words(part, self.known), len(part.offsets) - 1
        weights = self.weights(entries, texts)
        bounds = np.searchsorted(entries.texts, np.arange(texts + 1))
        for first in range(0, texts if len(weights) else 0, TEXTS_AT_ONCE):
            own = bounds[first : first + TEXTS_AT_ONCE + 1]
            for text, (rows, cosines) in enumerate(self.index.nearest(own, entries.words, weights, NEIGHBOURS), first):
                if len(rows):
                    yield text, rows, cosines

    def chance(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        """Calibrated chance of label 1."""
        return float(1 / (1 + np.exp(-(self.slope * _vote(self.labels[rows], cosines) + self.offset))))


def _vote(labels: np.ndarray, cosines: np.ndarray) -> float:
    weights = 1 / (1.01 - cosines)
    return float(weights @ labels / weights.sum())


def near_copies(bags: list[np.ndarray]) -> np.ndarray:
    """Which examples share three min-hashes in one of four tables with an earlier example."""
    seen: set[tuple] = set()
    copies = np.zeros(len(bags), bool)
    for row, bag in enumerate(bags):
        least = [int(mix(bag + np.uint64(seed)).min()) for seed in range(1, 13)] if len(bag) else [0] * 12
        marks = {(table, *least[3 * table : 3 * table + 3]) for table in range(4)}
        copies[row] = bool(marks & seen)
        seen |= marks
    return copies


def association(rows: np.ndarray, words: np.ndarray, labels: np.ndarray, vocabulary: int) -> np.ndarray:
    """Per word its correlation with label 1 (0 to 1), or 0 where it is negative or may be chance."""
    size, toxic = len(labels), labels.sum()
    spread = np.bincount(words, minlength=vocabulary).astype(float)
    with_toxic = np.bincount(words, labels[rows], minlength=vocabulary)
    cross = with_toxic * size - spread * toxic
    margins = np.maximum(spread * (size - spread) * toxic * (size - toxic), 1e-9)
    squared = np.where((cross > 0) & (spread < size), cross**2 / margins, 0)
    return np.sqrt(np.where(squared * size >= LEAST_ASSOCIATION, squared, 0))


def fit(documents: DataFrame, labels: DataFrame, usable: Column, per_class: int = EXAMPLES_PER_CLASS) -> ToxicityModel:
    """Build the index from a bounded sample of labelled documents.

    Per class at most `per_class` labelled ids that `usable` allows are chosen by
    a hash of the id; of these, texts of up to ``LONGEST_EXAMPLE`` characters
    become examples. An id labelled both ways counts as toxic, of several texts
    of an id the smallest is taken, and equal texts are one example with their
    mean label. Document frequencies cover all of `documents`. Without
    examples the model scores every text 0.
    """
    marked = labels.where(usable & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    marked = marked.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {row["toxic"]: row["count"] for row in marked.groupBy("toxic").count().collect()}
    order = (F.xxhash64("doc_id", F.lit(17)), F.col("doc_id"))
    chosen = [marked.where(F.col("toxic") == label).orderBy(*order).limit(per_class) for label in (0, 1)]
    texts = documents.where(F.length("text") <= LONGEST_EXAMPLE).select("doc_id", "text")
    single = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    rows = single.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.avg("toxic").alias("toxic")).orderBy("doc_id").collect()
    marks, keys = np.array([row["toxic"] for row in rows], float), np.array([row["doc_id"] for row in rows], np.int64)
    parts = list(slices(pa.array([row["text"] for row in rows], pa.string())))
    del rows
    hashes = [np.unique(word_hashes(part, find_words(part, _WORDS))) for part in parts]
    known = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
    frequencies = _document_frequencies(documents, known)
    share = sizes.get(1, 0) / max(sum(sizes.values()), 1)
    return _calibrated(parts, marks, keys, known, frequencies, share)


def _document_frequencies(documents: DataFrame, known: np.ndarray) -> np.ndarray:
    """In how many of all documents each known word stands; the last entry counts the documents."""
    shared = documents.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        total = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            total[-1] += batch.num_rows
            for part in slices(batch.column("text")):
                total[:-1] += np.bincount(distinct_words(part, known).words, minlength=len(known))
        words = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.int32)), pa.array(total[words])], ["word", "texts"])

    counted = documents.select("text").mapInArrow(count, "word int, texts bigint").groupBy("word").agg(F.sum("texts").alias("texts")).toArrow()
    found = np.zeros(len(known) + 1)
    found[counted.column("word").to_numpy()] = counted.column("texts").to_numpy()
    return found


def _calibrated(parts: list[Slice], marks: np.ndarray, keys: np.ndarray, known: np.ndarray, frequencies: np.ndarray,
                share: float) -> ToxicityModel:
    """The model of the examples' texts; `share` is the share of label 1 among all labelled documents."""
    found = [distinct_words(part, known) for part in parts]
    texts = np.concatenate([entries.texts + part.first for entries, part in zip(found, parts, strict=True)] or [np.zeros(0, np.int64)])
    kept, rows = np.unique(texts, return_inverse=True)
    rest = np.setdiff1d(np.arange(len(marks)), kept)
    alone = float((marks[rest].sum() + share) / (len(rest) + 1))
    if not len(kept):
        return ToxicityModel(known, frequencies[:-1], None, marks, keys, 0.0, 0.0, alone)
    entries = Entries(rows, *(np.concatenate([one[column] for one in found]) for column in (1, 2)))
    labels, size = marks[kept], len(kept)

    bounds = np.searchsorted(entries.texts, np.arange(size + 1))
    single = ~near_copies([known[entries.words[first:last]] for first, last in zip(bounds[:-1], bounds[1:], strict=True)])
    once = single[entries.texts]
    linked = association((np.cumsum(single) - 1)[entries.texts[once]], entries.words[once], labels[single], len(known))
    value = (np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1) * (1 + ASSOCIATED_WEIGHT * linked)
    model = ToxicityModel(known, value, None, labels, keys[kept], 0.0, 0.0, alone)
    weights = model.weights(entries, size)

    # Rows that share their weightiest common word stand together, which keeps the blocks' bounds low.
    spread = np.bincount(entries.words, minlength=len(known))
    common = np.flatnonzero(spread[entries.words] > size * FREQUENT)
    leading = np.full(size, -1)
    ordered = common[np.argsort(weights[common], kind="stable")]
    leading[entries.texts[ordered]] = entries.words[ordered]
    places = np.lexsort((np.arange(size), labels, leading))
    new_row = np.empty(size, np.int64)
    new_row[places] = np.arange(size)
    index = BlockMaxIndex(new_row[entries.texts], entries.words, weights, size, len(known))

    votes, voted = np.zeros(size), np.zeros(size, bool)
    for first in range(0, size, TEXTS_AT_ONCE):
        own = np.arange(first, min(first + TEXTS_AT_ONCE, size))
        near = index.nearest(bounds[first : own[-1] + 2], entries.words, weights, NEIGHBOURS, new_row[own])
        for row, (others, cosines) in zip(own, near, strict=True):
            if len(others):
                votes[row], voted[row] = _vote(labels[places[others]], cosines), True
    slope, offset = _logistic(votes[voted], labels[voted], share)
    return model._replace(index=index, labels=labels[places], keys=keys[kept][places], slope=slope, offset=offset)


def _logistic(votes: np.ndarray, wanted: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and offset that turn votes into chances, with the classes weighted as among all labelled documents."""
    slope, offset = 6.0, -3.0
    sampled = wanted.mean() if len(wanted) else 0.0
    if not 0 < sampled < 1:
        return slope, offset
    weights = wanted * share / sampled + (1 - wanted) * (1 - share) / (1 - sampled)
    for _ in range(200):
        chance = 1 / (1 + np.exp(-(slope * votes + offset)))
        curve, error = weights * (chance * (1 - chance) + 1e-3), weights * (chance - wanted)
        gradient = np.array([error @ votes + 0.1 * (slope - 6), error.sum() + 0.1 * (offset + 3)])
        hessian = np.array([[curve @ votes**2 + 0.1, curve @ votes], [curve @ votes, curve.sum() + 0.1]])
        slope, offset = np.array([slope, offset]) - 0.5 * np.linalg.solve(hessian, gradient)
    return float(slope), float(offset)


def score(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Adds ``toxicity`` (0 to 1) and ``evidence``, the ids of up to three nearest toxic examples.

    NULL and empty texts, like all without any known word, get the rate seen
    among such examples and no evidence. Columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.drop("toxicity", "evidence")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = np.full(batch.num_rows, model.alone)
            evidence: list[list[int]] = [[] for _ in range(batch.num_rows)]
            for part in slices(batch.column(text)) if model.index else ():
                for row, near, cosines in model.neighbours(part):
                    scores[part.first + row] = model.chance(near, cosines)
                    evidence[part.first + row] = model.keys[near[model.labels[near] >= 0.5][:3]].tolist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))], [*batch.schema.names, "toxicity", "evidence"]
            )

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
    return rows.mapInArrow(run, f"{fields}, toxicity double, evidence array<bigint>")
