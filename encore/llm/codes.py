"""Compression of vectors to short codes: one codebook entry for each of a vector's parts.

Codebooks are fitted by exact k-means over all vectors, in whole numbers, so that
the result never depends on how Spark deals the rows.

1. Every task sorts its vectors' parts along a Hilbert curve and cuts them into
   flat blocks of neighbours. A block keeps its smallest and largest component
   per dimension (its box), and its component sums.
2. In each round, distances between a block's box and the codebook's entries
   leave a short list of entries that can be nearest to any part in it. If a
   single one is left, the whole block goes to it by its sums.
3. Otherwise the block's parts are compared with the short list alone.

Only sums per entry leave the tasks of a round; codes are made where the vectors
are. No row is moved between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import stored

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
CHUNK = 16384
BLOCK = 64
# With components up to this size all distances of parts below 4,096 dimensions are exact in doubles.
MOST_SCALED = 1 << 19


class Blocks(NamedTuple):
    """A chunk's parts at one position, in Hilbert order: row numbers, components, and boxes and sums per block."""

    order: np.ndarray
    points: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    sums: np.ndarray


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Places of points along a Hilbert curve through their box, at up to 62 bits.

    Follows Skilling's conversion of axes to a transposed index, for all points at once.
    """
    count, width = points.shape
    bits = max(1, min(16, 62 // max(1, width)))
    low = points.min(axis=0)
    span = np.maximum(points.max(axis=0) - low, 1)
    cells = ((points - low) * ((1 << bits) - 1) // span).T.copy()
    for bit in (1 << place for place in range(bits - 1, 0, -1)):
        for axis in range(width):
            inside = (cells[axis] & bit) > 0
            swapped = np.where(inside, 0, (cells[0] ^ cells[axis]) & (bit - 1))
            cells[0] ^= np.where(inside, bit - 1, swapped)
            cells[axis] ^= swapped
    for axis in range(1, width):
        cells[axis] ^= cells[axis - 1]
    turned = np.zeros(count, np.int64)
    for bit in (1 << place for place in range(bits - 1, 0, -1)):
        turned ^= np.where(cells[-1] & bit, bit - 1, 0)
    cells ^= turned
    keys = np.zeros(count, np.int64)
    for place in range(bits - 1, -1, -1):
        for axis in range(min(width, 62)):
            keys = keys << 1 | (cells[axis] >> place & 1)
    return keys


def in_blocks(points: np.ndarray) -> Blocks:
    """Sort parts along the curve and describe every ``BLOCK`` of them."""
    order = np.argsort(hilbert_keys(points), kind="stable")
    points = points[order]
    starts = np.arange(0, len(points), BLOCK)
    low, high, total = (rule.reduceat(points, starts, axis=0) for rule in (np.minimum, np.maximum, np.add))
    return Blocks(order, points, low, high, total)


def nearest_entries(blocks: Blocks, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each part's nearest entry (of equals the first) and squared distance, and each block's only entry or -1."""
    below = np.maximum(blocks.lows[:, None] - entries, 0) + np.maximum(entries - blocks.highs[:, None], 0)
    beyond = np.maximum(np.abs(entries - blocks.lows[:, None]), np.abs(blocks.highs[:, None] - entries))
    listed = (below**2).sum(axis=2) <= (beyond**2).sum(axis=2).min(axis=1)[:, None]
    only = np.where(listed.sum(axis=1) == 1, listed.argmax(axis=1), -1)
    found, distances = np.empty(len(blocks.points), np.int64), np.empty(len(blocks.points), np.int64)
    for block in range(len(listed)):
        part = slice(block * BLOCK, (block + 1) * BLOCK)
        points = blocks.points[part]
        if only[block] >= 0:
            found[part] = only[block]
            distances[part] = ((points - entries[only[block]]) ** 2).sum(axis=1)
            continue
        shortlist = np.flatnonzero(listed[block])
        chosen = entries[shortlist].astype(np.float64)
        # The points' own squares are the same for all entries; whole numbers below 2**53 stay exact.
        apart = (chosen**2).sum(axis=1) - 2 * (points.astype(np.float64) @ chosen.T)
        nearest = apart.argmin(axis=1)
        found[part] = shortlist[nearest]
        distances[part] = apart[np.arange(len(points)), nearest].astype(np.int64) + (points**2).sum(axis=1)
    return found, distances, only


def entry_sums(blocks: Blocks, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many parts belong to each entry, and their component sums."""
    found, _, only = nearest_entries(blocks, entries)
    counts = np.bincount(found, minlength=len(entries))
    sums = np.zeros(entries.shape, np.int64)
    whole = only >= 0
    np.add.at(sums, only[whole], blocks.sums[whole])
    rest = np.repeat(~whole, BLOCK)[: len(found)]
    for axis in range(entries.shape[1]):
        # Doubles hold these sums exactly: a chunk has 2**14 parts of components up to 2**19.
        sums[:, axis] += np.bincount(found[rest], blocks.points[rest, axis], len(entries)).astype(np.int64)
    return counts, sums


def _packed(blocks: Blocks) -> bytes:
    return b"".join(np.ascontiguousarray(array, np.int32).tobytes() for array in (blocks.order, blocks.points))


def _unpacked(data: bytes, width: int) -> Blocks:
    numbers = np.frombuffer(data, np.int32).astype(np.int64)
    count = len(numbers) // (width + 1)
    points = numbers[count:].reshape(count, width)
    starts = np.arange(0, count, BLOCK)
    return Blocks(numbers[:count], points, *(rule.reduceat(points, starts, axis=0) for rule in (np.minimum, np.maximum, np.add)))


def scaled(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id, components`` of the vectors without NULL or non-finite components: whole numbers ``floor(1024 * x)``."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite).select(
        F.col(key).alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)).alias("components")
    )


def _checked(components: pa.Array, width: int) -> np.ndarray:
    sizes = components.value_lengths().to_numpy()
    if (sizes != width).any():
        raise ValueError(f"vectors of {width} and of {sizes[sizes != width][0]} components cannot share codebooks")
    numbers = components.flatten().to_numpy().reshape(-1, width)
    if len(numbers) and np.abs(numbers).max() > MOST_SCALED:
        raise ValueError(f"components beyond +-{MOST_SCALED // SCALE} are not supported")
    return numbers


def _chunks(rows: DataFrame, width: int) -> DataFrame:
    """``ids, part0, part1, ...``: up to ``CHUNK`` vectors a row, each part position in its own order and blocks."""
    names = [f"part{position}" for position in range(PARTS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunk() -> pa.RecordBatch:
            numbers = np.concatenate([part for _, part in waiting])
            ids = pa.concat_arrays([part for part, _ in waiting])
            parts = [pa.array([_packed(in_blocks(part))], pa.binary()) for part in np.split(numbers, PARTS, axis=1)]
            ids = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
            return pa.RecordBatch.from_arrays([ids, *parts], ["ids", *names])

        waiting: list[tuple[pa.Array, np.ndarray]] = []
        for batch in batches:
            for first in range(0, batch.num_rows, CHUNK):
                piece = batch.slice(first, CHUNK)
                waiting.append((piece.column("id"), _checked(piece.column("components"), width)))
                if sum(len(part) for part, _ in waiting) >= CHUNK:
                    yield chunk()
                    waiting = []
        if waiting:
            yield chunk()

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"ids array<{kind}>, " + ", ".join(f"{name} binary" for name in names))


def _moved(chunks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks after one round: every entry at the whole-number mean of its parts; unused entries stay."""
    width = books.shape[2]
    columns = ["position", "entry", "parts", *(f"sum{axis}" for axis in range(width))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for position in range(PARTS):
                for data in batch.column(f"part{position}"):
                    more, further = entry_sums(_unpacked(data.as_py(), width), books[position])
                    counts[position] += more
                    sums[position] += further
        position, entry = np.nonzero(counts)
        found = np.column_stack([position, entry, counts[position, entry], sums[position, entry]])
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in found.T.copy()], columns)

    found = chunks.drop("ids").mapInArrow(run, ", ".join(f"{name} bigint" for name in columns))
    totals = found.groupBy("position", "entry").agg(*(F.sum(F.col(name).cast("decimal(38,0)")).alias(name) for name in columns[2:]))
    moved = books.copy()
    for row in totals.collect():
        moved[row.position, row.entry] = [int(row[name]) // int(row.parts) for name in columns[3:]]
    return moved


def fit(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", entries: int = ENTRIES,
        rounds: int = ROUNDS) -> tuple[np.ndarray, DataFrame]:
    """Codebooks (part position, entry, component) of all vectors, and the vectors' blocks for :func:`encode`.

    Codebooks start as the parts of the `entries` vectors with the smallest
    keys; with fewer vectors they are shorter. Spark's driver holds the
    codebooks only.
    """
    rows = scaled(vectors, key, vector)
    first = rows.orderBy(F.asc_nulls_last("id"), "components").limit(entries).toArrow()
    width = len(first.column("components")[0]) if first.num_rows else PARTS
    if width % PARTS:
        raise ValueError(f"vectors of {width} components cannot be cut into {PARTS} equal parts")
    start = _checked(first.column("components").combine_chunks(), width)
    books = np.stack(np.split(start, PARTS, axis=1))
    chunks, _ = stored(_chunks(rows, width), "vector-blocks")
    if len(start):
        for _ in range(rounds):
            books = _moved(chunks, books)
    return books, chunks


def encode(chunks: DataFrame, books: np.ndarray, key: str = "vec_id") -> DataFrame:
    """``key, entries, error``: each vector's nearest codebook entries by part, and its squared distance from them."""
    width = books.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch.column("ids")[row].values
                codes, errors = np.empty((len(ids), PARTS), np.int32), np.zeros(len(ids), np.int64)
                for position in range(PARTS):
                    blocks = _unpacked(batch.column(f"part{position}")[row].as_py(), width)
                    found, distances, _ = nearest_entries(blocks, books[position])
                    codes[blocks.order, position] = found
                    errors[blocks.order] += distances
                bounds = pa.array(np.arange(0, codes.size + 1, PARTS, dtype=np.int32))
                codes = pa.ListArray.from_arrays(bounds, pa.array(codes.ravel()))
                yield pa.RecordBatch.from_arrays([ids, codes, pa.array(errors)], [key, "entries", "error"])

    kind = chunks.schema["ids"].dataType.elementType.simpleString()
    return chunks.mapInArrow(run, f"`{key}` {kind}, entries array<int>, error bigint")


def decode(codes: DataFrame, books: np.ndarray, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key, vector``: the approximate vector that each row's ``entries`` stand for.

    Components lie in the middle of the step that was rounded down to a whole number.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch.column("entries").flatten().to_numpy().reshape(-1, PARTS)
            found = (books[np.arange(PARTS), entries].reshape(len(entries), -1) + 0.5) / SCALE
            bounds = pa.array(np.arange(0, found.size + 1, max(1, found.shape[1]), dtype=np.int32)[: len(found) + 1])
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.ListArray.from_arrays(bounds, pa.array(found.ravel()))], [key, vector])

    kind = codes.schema[key].dataType.simpleString()
    return codes.select(key, "entries").mapInArrow(run, f"`{key}` {kind}, `{vector}` array<double>")
