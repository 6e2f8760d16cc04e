"""Compressed files of token ids in document order, and their parallel reader.

A token file is a folder with two Parquet tables:

- ``frequencies``: ``token, count`` over all documents, the coder's shared table;
- ``blocks``: independent blocks of whole documents, each with the number of ids
  before it (``start``), its documents' keys and lengths, and the coded ids with
  checkpoints and a checksum (see `encore.llm.rans`).

Sorting the blocks by ``start`` gives the documents in ascending order of their keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.pieces import piece_encoder
from encore.llm.rans import FrequencyTable, decode_block, encode_block
from encore.llm.storage import discard, stored
from encore.llm.textarrays import list_bounds, slices
from encore.llm.vocabulary import share

END_ID = 2
BLOCK_IDS = 1 << 19


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Consecutive ranges of an array as binary values."""
    offsets = bounds * data.itemsize
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data.tobytes())]
    ).cast(pa.binary())


def write(documents: DataFrame, path: str, vocabulary_file: str, end_id: int = END_ID, key: str = "doc_id",
          text: str = "text") -> None:
    """Encode all documents with a word-end vocabulary and write a token file to a new folder.

    Every document's ids are followed by `end_id`; NULL and empty texts have
    only that. Keys are integers; a NULL key comes first, and documents with
    equal keys follow one another in no particular order.
    """
    spark = documents.sparkSession
    vocabulary = share(spark, vocabulary_file)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = piece_encoder(vocabulary.value), 0
        part_number = TaskContext.get().partitionId()
        for batch in batches:
            for part in slices(batch.column("text")):
                ids, bounds = encoder.encode(part)
                count = len(bounds) - 1
                ids = np.insert(ids, bounds[1:], end_id).astype("<u2" if ids.max(initial=end_id) < 1 << 16 else "<u4")
                bounds = bounds + np.arange(count + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("key").slice(part.first, count),
                        pa.array(np.full(count, part_number, np.int32)),
                        pa.array(before + bounds[:-1]),
                        pa.array(np.diff(bounds)),
                        _binary(ids, bounds),
                    ],
                    ["key", "part", "before", "n_ids", "ids"],
                )
                before += int(bounds[-1])

    ordered = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key")
    encoded, scratch = stored(
        ordered.sortWithinPartitions("key").mapInArrow(tokens, "key bigint, part int, before bigint, n_ids bigint, ids binary"),
        "token-ids",
    )

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in _id_arrays(batch):
                found = np.bincount(ids)
                if len(found) > len(total):
                    total = np.concatenate([total, np.zeros(len(found) - len(total), np.int64)])
                total[: len(found)] += found
        token = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(total[token])], ["token", "count"])

    encoded.mapInArrow(counts, "token bigint, count bigint").groupBy("token").agg(F.sum("count").alias("count")).write.parquet(
        f"{path}/frequencies"
    )
    table = spark.sparkContext.broadcast(read_frequencies(spark, path))
    sizes = encoded.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    starts = dict(zip([row["part"] for row in sizes], list_bounds(np.array([row["n"] for row in sizes], np.int64)).tolist(), strict=False))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[int | None] = []
        lengths: list[int] = []
        ids: list[np.ndarray] = []
        start = following = 0

        def block() -> pa.RecordBatch:
            coded = encode_block(np.concatenate(ids), table.value)
            return pa.RecordBatch.from_arrays(
                [pa.array([start]), pa.array([keys], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
                 pa.array([coded], pa.binary())],
                ["start", "keys", "lengths", "coded"],
            )

        for batch in batches:
            places = [starts[part] + before for part, before in
                      zip(batch.column("part").to_pylist(), batch.column("before").to_pylist(), strict=True)]
            for name, place, values in zip(batch.column("key").to_pylist(), places, _id_arrays(batch), strict=True):
                if keys and (place != following or following - start >= BLOCK_IDS):
                    yield block()
                    keys, lengths, ids = [], [], []
                if not keys:
                    start = place
                keys.append(name)
                lengths.append(len(values))
                ids.append(values)
                following = place + len(values)
        if keys:
            yield block()

    encoded.mapInArrow(blocks, "start bigint, keys array<bigint>, lengths array<bigint>, coded binary").write.option(
        "compression", "none").parquet(f"{path}/blocks")
    discard(spark, scratch)


def _id_arrays(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The ids of each row; their width follows from the row's size."""
    for count, data in zip(batch.column("n_ids").to_pylist(), batch.column("ids"), strict=True):
        yield np.frombuffer(data.as_buffer(), "<u2" if data.as_buffer().size == 2 * count else "<u4")


def read_frequencies(spark: SparkSession, path: str) -> FrequencyTable:
    """The shared frequency table; it has at most one row per vocabulary entry."""
    rows = spark.read.parquet(f"{path}/frequencies").collect()
    counts = np.zeros(max((row["token"] for row in rows), default=0) + 1, np.int64)
    for row in rows:
        counts[row["token"]] = row["count"]
    return FrequencyTable(counts)


def read(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Documents of a token file: key, ``start`` (ids before it), ``n_tokens`` and ``ids`` (little-endian 32-bit)."""
    table = spark.sparkContext.broadcast(read_frequencies(spark, path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                bounds = list_bounds(np.array(batch.column("lengths")[row].as_py(), np.int64))
                ids = decode_block(batch.column("coded")[row].as_py(), table.value).astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [batch.column("keys")[row].values, pa.array(batch.column("start")[row].as_py() + bounds[:-1]),
                     pa.array(np.diff(bounds)), _binary(ids, bounds)],
                    ["key", "start", "n_tokens", "ids"],
                )

    found = spark.read.parquet(f"{path}/blocks").mapInArrow(run, "key bigint, start bigint, n_tokens bigint, ids binary")
    return found.withColumnRenamed("key", key)
