"""Approximate nearest neighbours by learned partitions.

A bounded sample of vectors is linked into a nearest-neighbour graph, and the
graph is cut into balanced parts with few links between them. A small softmax
classifier learns in which parts a vector's neighbours lie. Every vector is
stored in its most probable part; a query goes to several of its most probable
parts, whose vectors are ranked by their exact inner product with it. How many
parts that takes is measured on vectors of the sample that the training left out.

Large parts are stored in several cells. Every stored vector is shuffled once,
to its cell, and every query once to each cell of the parts it goes to.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.textarrays import mix

SAMPLE = 8192
LINKS = 16
VECTORS_PER_PART = 4096
LEAST_PROBED = 4
# Share of the nearest vectors that the searched parts must hold, on the left-out vectors.
WANTED_RECALL = 0.97
LEFT_OUT = 512
BLOCK = 256


class Router(NamedTuple):
    """Softmax weights from a unit vector to the chances of the parts."""

    weights: np.ndarray
    bias: np.ndarray

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ self.weights + self.bias


def neighbour_graph(vectors: np.ndarray, links: int = LINKS) -> np.ndarray:
    """For each vector the row numbers of those with the largest inner products, itself left out."""
    links = min(links, len(vectors) - 1)
    found = np.zeros((len(vectors), links), np.int64)
    for first in range(0, len(vectors), 1024):
        scores = vectors[first : first + 1024] @ vectors.T
        scores[np.arange(len(scores)), np.arange(first, first + len(scores))] = -np.inf
        found[first : first + len(scores)] = np.argpartition(-scores, links - 1, axis=1)[:, :links] if links else 0
    return found


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, seed: int = 3) -> np.ndarray:
    """Cut the graph into parts of at most 1.1 times the mean size, moving vectors to where their links are."""
    random = np.random.default_rng(seed)
    count, most = len(vectors), int(np.ceil(1.1 * len(vectors) / parts))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    centres = units[random.choice(count, parts, replace=False)]
    for _ in range(10):
        near = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, units)
        centres = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 0, sums, centres)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    preference = units @ centres.T
    member, sizes = np.zeros(count, np.int64), np.zeros(parts, np.int64)
    for row in np.argsort(-preference.max(axis=1)):
        choice = next(part for part in np.argsort(-preference[row]) if sizes[part] < most)
        member[row] = choice
        sizes[choice] += 1
    for _ in range(5):
        for row in random.permutation(count):
            votes = np.bincount(member[graph[row]], minlength=parts)
            best = int(np.where(sizes < most, votes, -1).argmax())
            if votes[best] > votes[member[row]]:
                sizes[member[row]] -= 1
                sizes[best] += 1
                member[row] = best
    return member


def train_router(vectors: np.ndarray, parts: int, seed: int = 3, epochs: int = 30) -> Router:
    """Partition a sample and learn where the neighbours of a vector lie."""
    size = vectors.shape[1]
    if parts < 2:
        return Router(np.zeros((size, 1)), np.zeros(1))
    graph = neighbour_graph(vectors)
    member = balanced_parts(vectors, graph, parts, seed)
    wanted = np.zeros((len(vectors), parts))
    np.add.at(wanted, (np.arange(len(vectors))[:, None], member[np.column_stack([graph, np.arange(len(vectors))])]), 1)
    wanted /= wanted.sum(axis=1, keepdims=True)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    random = np.random.default_rng(seed)
    weights, bias = np.zeros((size, parts)), np.zeros(parts)
    for epoch in range(epochs):
        step = 8.0 * (1 - epoch / epochs)
        for rows in np.array_split(random.permutation(len(units)), max(1, len(units) // 128)):
            logits = units[rows] @ weights + bias
            chances = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = chances / chances.sum(axis=1, keepdims=True) - wanted[rows]
            weights -= step * units[rows].T @ error / len(rows)
            bias -= step * error.mean(axis=0) / 8
    return Router(weights, bias)


def parts_to_search(router: Router, points: np.ndarray, asked: np.ndarray, near: int) -> int:
    """How many of their most probable parts hold ``WANTED_RECALL`` of the `near` nearest `points` of all `asked`."""
    parts = len(router.bias)
    if parts <= LEAST_PROBED or not len(asked):
        return parts
    home = router.logits(points).argmax(axis=1)
    place = np.argsort(np.argsort(-router.logits(asked), axis=1, kind="stable"), axis=1)
    nearest = np.argpartition(-(asked @ points.T), near - 1, axis=1)[:, :near]
    needed = np.sort(place[np.arange(len(asked))[:, None], home[nearest]].ravel()) + 1
    return int(max(LEAST_PROBED, needed[int(np.ceil(WANTED_RECALL * len(needed))) - 1]))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id, vector`` of the rows that can take part: no NULL, non-finite or all-zero vectors, no NULL ids."""
    values = F.col(vector)
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(key).isNotNull() & finite & F.exists(values, lambda x: x != 0)).select(
        F.col(key).cast("long").alias("id"), values.cast("array<double>").alias("vector")
    )


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding",
           sample: int = SAMPLE) -> DataFrame:
    """The `k` stored vectors with the largest inner products found for every query.

    Returns ``query_id, rank`` (from 1) ``, vec_id, score``, ties to the smaller
    id; a vector is never its own neighbour. The index is fitted on at most
    `sample` rows chosen by a hash of their id; all rows are stored and
    searched. Rows without a usable vector take no part, as do vectors of
    another length than the sample's first. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    stored, asked = (usable_vectors(table, key, vector) for table in (vectors, queries))
    chosen = stored.orderBy(F.xxhash64("id", F.lit(5)), "id").limit(sample).collect()
    size = len(chosen[0]["vector"]) if chosen else 0
    stored, asked = (table.where(F.size("vector") == size) for table in (stored, asked))
    fitting = [row["vector"] for row in chosen if len(row["vector"]) == size]
    points = np.array(fitting).reshape(len(fitting), size)
    total = stored.count()
    parts = max(1, min(-(-total // VECTORS_PER_PART), len(points) // 32))
    asking = points[: min(LEFT_OUT, len(points) // 8)] if parts > 1 else points[:0]
    fitted = train_router(points[len(asking) :], parts) if size else Router(np.zeros((0, 1)), np.zeros(1))
    # Of all vectors the sample holds a share, and of the k nearest about the same share.
    near = min(k, max(1, round(k * len(points) / max(total, 1))))
    probed = parts_to_search(fitted, points[len(asking) :], asking, near)
    shares = np.bincount(fitted.logits(points).argmax(axis=1), minlength=parts) / len(points) if len(points) else np.zeros(1)
    cells = np.maximum(1, np.ceil(shares * total / (2 * VECTORS_PER_PART))).astype(np.int64)
    shared = spark.sparkContext.broadcast((fitted, cells, np.cumsum(cells) - cells))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each stored vector with its cell."""
        router, cells, first = shared.value
        for batch in batches:
            ids = batch.column("id").to_numpy()
            part = router.logits(_matrix(batch.column("vector"))).argmax(axis=1) if batch.num_rows else np.zeros(0, np.int64)
            cell = first[part] + (mix(ids.astype(np.uint64)) % cells[part].astype(np.uint64)).astype(np.int64)
            alone = pa.ListArray.from_arrays(np.arange(len(cell) + 1, dtype=np.int32), cell)
            yield pa.RecordBatch.from_arrays([alone, *batch.columns], ["cells", "id", "vector"])

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with all cells of its most probable parts."""
        router, cells, first = shared.value
        for batch in batches:
            ranked = np.argsort(-router.logits(_matrix(batch.column("vector"))), axis=1, kind="stable")[:, :probed]
            all_cells = [np.concatenate([np.arange(first[part], first[part] + cells[part]) for part in row]) for row in ranked]
            yield pa.RecordBatch.from_arrays([pa.array(all_cells, pa.list_(pa.int64())), *batch.columns], ["cells", "id", "vector"])

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries against the vectors of their cell, which come before them and are kept while it lasts."""
        current, ids, rows = None, [], []
        for batch in batches:
            cell, asks = batch.column("cell").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            numbers, vectors = batch.column("id").to_numpy(), _matrix(batch.column("vector"))
            bounds = np.flatnonzero((np.diff(cell) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for low, high in zip([0, *bounds], [*bounds, len(cell)], strict=True):
                if low == high:
                    continue
                if cell[low] != current:
                    current, ids, rows = cell[low], [], []
                if not asks[low]:
                    ids.append(numbers[low:high])
                    rows.append(vectors[low:high])
                elif ids:
                    ids, rows = [np.concatenate(ids)], [np.concatenate(rows)]
                    for first in range(low, high, BLOCK):
                        last = min(first + BLOCK, high)
                        yield best_of_block(numbers[first:last], vectors[first:last], ids[0], rows[0], k)

    kind = "cells array<bigint>, id bigint, vector array<double>"
    index = stored.mapInArrow(placed, kind).withColumn("asks", F.lit(False))
    questions = asked.mapInArrow(sent, kind).withColumn("asks", F.lit(True))
    together = index.unionByName(questions).select(F.explode("cells").alias("cell"), "asks", "id", "vector")
    found = together.repartition("cell").sortWithinPartitions("cell", "asks").mapInArrow(ranked, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def best_of_block(wanted: np.ndarray, asked: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> pa.RecordBatch:
    """Each query's best `k` of a block of stored vectors.

    The matrix product only selects; scores are summed again row by row, so
    that equal vectors get equal scores wherever they stand.
    """
    rough = asked @ rows.T
    rough[wanted[:, None] == ids[None, :]] = -np.inf
    least = np.full(len(wanted), -np.inf)
    if len(ids) > k:
        least = np.partition(rough, len(ids) - k, axis=1)[:, len(ids) - k]
    slack = 1e-12 * np.linalg.norm(asked, axis=1) * np.linalg.norm(rows, axis=1).max(initial=0)
    query, near = np.nonzero((rough >= (least - slack)[:, None]) & np.isfinite(rough))
    scores = (asked[query] * rows[near]).sum(axis=1)
    order = np.lexsort((ids[near], -scores, query))
    query, near, scores = query[order], near[order], scores[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    kept = place < k
    return pa.RecordBatch.from_arrays(
        [pa.array(wanted[query[kept]]), pa.array(ids[near[kept]]), pa.array(scores[kept])], ["query_id", "vec_id", "score"]
    )
