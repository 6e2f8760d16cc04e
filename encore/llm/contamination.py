"""Finds and removes passages of benchmark items inside training documents.

A generalised suffix automaton holds every run of words of every test item. A
document's words stream through it, which yields at each word the longest run
ending there that some item contains. Only stretches whose neighbouring words
also stand next to each other in some item can hold a run of two or more words,
so the rest is skipped by array operations without losing a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.textarrays import Words, find_words, list_bounds, mix, slices, word_bytes, word_hashes

WINDOW = 10
MOST_WORDS = 5_000_000
_WORDS = word_bytes("alphanumeric")


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(mix(first) + second)


def _contains(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Positions of values in the sorted array `known`, -1 where absent."""
    if not len(known):
        return np.full(len(values), -1, np.int64)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at, -1)


class ItemAutomaton:
    """A suffix automaton over the words of all items, with the items behind each state.

    A window is `window` consecutive words of an item, or the whole of a shorter item.
    """

    def __init__(self, items: list[tuple[object, np.ndarray]], window: int = WINDOW) -> None:
        items = [(name, words) for name, words in items if len(words)]
        everything = [words for _, words in items] or [np.zeros(0, np.uint64)]
        self.window = window
        self.vocabulary = np.unique(np.concatenate(everything))
        self.pairs = np.unique(np.concatenate([_pairs(words[:-1], words[1:]) for words in everything]))
        self.shortest = min((min(window, len(words)) for _, words in items), default=window)
        self.names = [name for name, _ in items]
        self.steps: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        numbered = [np.searchsorted(self.vocabulary, words).tolist() for _, words in items]
        for words in numbered:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.items: list[set[int]] = [set() for _ in self.link]
        self.short: dict[int, list[tuple[int, int]]] = {}
        for number, words in enumerate(numbered):
            state = 0
            for word in words:
                state = self.steps[state][word]
                above = state
                while above > 0 and number not in self.items[above]:
                    self.items[above].add(number)
                    above = self.link[above]
            if len(words) < window:
                self.short.setdefault(state, []).append((len(words), number))

    def _add(self, length: int, steps: dict[int, int], link: int) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, above: int, word: int) -> int:
        """The state of the words of `above` followed by `word`, split off if it also stands for longer runs."""
        target = self.steps[above][word]
        if self.length[target] == self.length[above] + 1:
            return target
        copy = self._add(self.length[above] + 1, dict(self.steps[target]), self.link[target])
        self.link[target] = copy
        while above >= 0 and self.steps[above].get(word) == target:
            self.steps[above][word] = copy
            above = self.link[above]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, {}, 0)
        above = last
        while above >= 0 and word not in self.steps[above]:
            self.steps[above][word] = new
            above = self.link[above]
        if above >= 0:
            self.link[new] = self._split(above, word)
        return new

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set[int]]]:
        """Windows found in a run of word numbers: (first word, end, items)."""
        state = matched = 0
        for at, word in enumerate(words):
            while state and word not in self.steps[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.steps[state]:
                state = self.steps[state][word]
                matched += 1
            if matched >= self.window:
                while self.length[self.link[state]] >= self.window:
                    state = self.link[state]
                    matched = min(matched, self.length[state])
                yield at + 1 - self.window, at + 1, self.items[state]
            if self.short:
                above = state
                while above > 0:
                    for size, number in self.short.get(above, ()):
                        if size <= matched:
                            yield at + 1 - size, at + 1, {number}
                    above = self.link[above]


class Found(NamedTuple):
    """Hit words of a slice as a mask, and for each text the numbers of the items found."""

    hit: np.ndarray
    items: dict[int, set[int]]


def scan(automaton: ItemAutomaton, words: Words, hashes: np.ndarray) -> Found:
    """Look for windows in the words of a slice of texts."""
    hit, items = np.zeros(len(hashes), bool), {}
    numbers = _contains(automaton.vocabulary, hashes)
    known = numbers >= 0
    joined = np.zeros(len(hashes) + 1, bool)
    inner = np.flatnonzero(known[:-1] & known[1:]) + 1 if len(hashes) else np.zeros(0, np.int64)
    inner = inner[_contains(automaton.pairs, _pairs(hashes[inner - 1], hashes[inner])) >= 0]
    joined[inner] = True
    joined[words.bounds] = False
    starts = np.flatnonzero(known & ~joined[:-1])
    ends = np.flatnonzero(known & ~joined[1:]) + 1
    long = ends - starts >= automaton.shortest
    owners = np.searchsorted(words.bounds, starts[long], "right") - 1
    for start, end, owner in zip(starts[long].tolist(), ends[long].tolist(), owners.tolist(), strict=True):
        for low, high, found in automaton.matches(numbers[start:end].tolist()):
            hit[start + low : start + high] = True
            items.setdefault(owner, set()).update(found)
    return Found(hit, items)


def build(benchmark: DataFrame, window: int = WINDOW, item: str = "item_id", text: str = "text",
          most_words: int = MOST_WORDS) -> ItemAutomaton:
    """The automaton of a benchmark table.

    It is built on Spark's driver and sent to every task, so a benchmark of over
    `most_words` words is refused with a ValueError; split it into several then.
    Repeated items count once; items without words or without an id are left out.
    """
    sizes = F.length(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"\S+", "x"))
    if (benchmark.agg(F.sum(sizes)).first()[0] or 0) > 2 * most_words:
        raise ValueError(f"the benchmark has over {most_words} words; scan it in parts")
    rows = benchmark.select(F.col(item), F.col(text)).where(F.col(item).isNotNull()).distinct().orderBy(item, text).collect()
    items: list[tuple[object, np.ndarray]] = []
    for part in slices(pa.array([row[1] for row in rows], pa.string())):
        words = find_words(part, _WORDS)
        hashes = word_hashes(part, words)
        for row, (low, high) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
            items.append((rows[part.first + row][0], hashes[low:high]))
    return ItemAutomaton(items, window)


def find(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text") -> DataFrame:
    """Adds what each document shares with the benchmark.

    - ``n_words``: its words (ASCII letters and digits and all non-ASCII
      characters; ASCII case is ignored),
    - ``n_hit``: words inside any window of an item,
    - ``item_ids``: the items with such windows, distinct, in ascending order,
    - ``hit_spans``: byte ranges ``[start, end)`` of the UTF-8 text that hold them.

    NULL and empty texts have no words. Existing columns of these names are replaced.
    """
    added = ("n_words", "n_hit", "item_ids", "hit_spans")
    rows = documents.drop(*added)
    automaton = build(benchmark, window)
    shared = documents.sparkSession.sparkContext.broadcast(automaton)
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            n_words, n_hit, item_ids, spans = [], [], [], []
            for part in slices(batch.column(text)):
                words = find_words(part, _WORDS)
                found = scan(automaton, words, word_hashes(part, words))
                sums = list_bounds(found.hit)
                n_words.append(np.diff(words.bounds))
                n_hit.append(np.diff(sums[words.bounds]))
                for row in range(len(part.offsets) - 1):
                    item_ids.append(sorted({automaton.names[number] for number in found.items.get(row, ())}))
                    spans.append(_spans(found.hit, words, row, int(part.offsets[row])) if row in found.items else [])
            n_words, n_hit = (np.concatenate(counts) if counts else np.zeros(0, np.int64) for counts in (n_words, n_hit))
            columns = [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(item_ids, pa.list_(_arrow(item_type))),
                       pa.array(spans, pa.list_(span_type))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
    return rows.mapInArrow(
        run, f"{fields}, n_words bigint, n_hit bigint, item_ids array<{item_type}>, hit_spans array<struct<start:bigint,end:bigint>>"
    )


def _arrow(kind: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]


def _spans(hit: np.ndarray, words: Words, row: int, offset: int) -> list[dict[str, int]]:
    """Byte ranges of the stretches of hit words of one text."""
    low, high = words.bounds[row], words.bounds[row + 1]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], hit[low:high], [False])).astype(np.int8)))
    starts, ends = words.starts[low + edges[::2]], words.ends[low + edges[1::2] - 1]
    return [{"start": int(start) - offset, "end": int(end) - offset} for start, end in zip(starts, ends, strict=True)]


def clean(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, most_covered: float = 0.5,
          text: str = "text") -> DataFrame:
    """Documents without benchmark passages, with their own columns only.

    Stretches of words found in items are cut out of the text. Documents with
    over `most_covered` of their words in such stretches are dropped.
    """
    cut = F.aggregate(
        F.reverse("hit_spans"), F.col(text).cast("binary"),
        lambda data, span: F.concat(F.substring(data, F.lit(1), span["start"].cast("int")),
                                    F.substring(data, (span["end"] + 1).cast("int"), F.lit(2**31 - 1))),
    )
    return (
        find(documents, benchmark, window, text)
        .where(F.col("n_hit") <= F.col("n_words") * most_covered)
        .withColumn(text, F.when(F.col("n_hit") > 0, cut.cast("string")).otherwise(F.col(text)))
        .select(*documents.columns)
    )
