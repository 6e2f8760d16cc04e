"""Word shingles of whole documents, ordered from rare to frequent.

Filters that look at a few elements of a set work best when these are rare.
Shingles that occur in many documents are counted over the whole corpus and
put last; all others are ordered by their hash. The order only decides which
elements are looked at first, never which documents are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.textarrays import find_words, mix, shingle_hashes, slices, word_bytes, word_hashes

NOTICED_SHARE = 0.0005
MOST_FREQUENT = 1 << 17
MOST_SENT = 2_000_000
_LOW_BITS = np.uint64((1 << 56) - 1)


class FrequentShingles(NamedTuple):
    """Frequent shingles in ascending order, and the octave of how many documents hold them."""

    hashes: np.ndarray
    octaves: np.ndarray

    def ordered(self, hashes: np.ndarray) -> np.ndarray:
        """Shingles as numbers below 2**63 that sort rare ones first; equal shingles stay equal."""
        hashes = hashes & _LOW_BITS
        if not len(self.hashes):
            return hashes
        quick = np.zeros(1 << 20, bool)
        quick[(self.hashes & np.uint64(0xFFFFF)).astype(np.int64)] = True
        maybe = np.flatnonzero(quick[(hashes & np.uint64(0xFFFFF)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        same = self.hashes[at] == hashes[maybe]
        hashes[maybe[same]] |= self.octaves[at[same]] << np.uint64(56)
        return hashes


def document_shingles(texts: pa.Array, size: int, rule: str = "spaced") -> Iterator[tuple[int, np.ndarray]]:
    """Row number and shingle hashes, in text order, of each text.

    A text with fewer than `size` words, but not none, has its whole sequence as one shingle.
    """
    table = word_bytes(rule)
    for part in slices(texts):
        words = find_words(part, table)
        hashes = word_hashes(part, words)
        shingles = shingle_hashes(hashes, size)
        for row, (low, high) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)):
            if high - low >= size:
                yield part.first + row, shingles[low : high - size + 1]
            else:
                yield part.first + row, mix(shingle_hashes(hashes[low:high], high - low)[:1] + np.uint64(high - low))[: high - low]


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def frequent_shingles(documents: DataFrame, size: int, text: str = "text") -> FrequentShingles:
    """The shingles that occur in many documents, counted over all of them.

    Each task reports shingles found in over ``NOTICED_SHARE`` of its documents
    (and at least four), which includes every shingle with that share of the
    corpus; the ``MOST_FREQUENT`` ones with the largest sums are kept.
    """

    def noticed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, documents, waiting = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0, []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            found, times = np.unique(np.concatenate(waiting), return_counts=True)
            several = times > 1
            values, places = np.unique(np.concatenate([known, found[several]]), return_inverse=True)
            return values, np.bincount(places, np.concatenate([counts, times[several]]), len(values)).astype(np.int64)

        for batch in batches:
            for _, shingles in document_shingles(batch.column("text"), size):
                waiting.append(distinct(shingles & _LOW_BITS))
                documents += 1
                if len(waiting) == 4096:
                    known, counts = merged()
                    waiting = []
        if waiting:
            known, counts = merged()
        often = counts >= max(4, NOTICED_SHARE * documents)
        yield pa.RecordBatch.from_arrays([pa.array(known[often].astype(np.int64)), pa.array(counts[often])], ["shingle", "n"])

    rows = (
        documents.select(F.col(text).alias("text")).mapInArrow(noticed, "shingle bigint, n bigint")
        .groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT).toArrow()
    )
    hashes, counts = (rows.column(name).to_numpy() for name in ("shingle", "n"))
    order = np.argsort(hashes)
    return FrequentShingles(hashes[order].astype(np.uint64), (1 + np.log2(counts[order])).astype(np.uint64))


def chosen_documents(documents: DataFrame, ids: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, text`` of the documents named in `ids`, a stored table.

    Up to ``MOST_SENT`` ids go to every task, which leaves the texts where they
    are; with more, both sides are shuffled by id.
    """
    if ids.count() <= MOST_SENT:
        ids = F.broadcast(ids)
    return documents.select(F.col(key).alias("id"), F.col(text).alias("text")).join(ids, "id", "left_semi")


def shingle_lists(rows: DataFrame, size: int, frequent: Any, as_sets: bool) -> DataFrame:
    """``id, shingles`` of rows ``id, text``: as sorted sets, or in text order; plain hashes without `frequent`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                lists = [found for _, found in document_shingles(part.column("text"), size)]
                lists = [frequent.value.ordered(found) for found in lists] if frequent else lists
                lists = [(distinct(found) if as_sets else found).astype(np.int64) for found in lists]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(lists, pa.list_(pa.int64()))], ["id", "shingles"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, shingles array<bigint>")
