"""Byte-pair encoding and decoding of whole documents.

Most documents are encoded in one call. A document of over ``LONG_TEXT``
characters would hold up its task, so its text is cut into pieces that
different tasks encode:

- Cuts fall where the tokenizer splits text in any case (a letter, then one
  space, then a letter, and the like), so that such pieces simply follow one
  another.
- A stretch without any split, such as a megabyte of letters, is halved until
  its parts are short. Parts are encoded on their own and joined as a tree: at
  each join, a window of tokens around it is encoded anew, and the window grows
  until its outer tokens agree with what stands on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.textarrays import list_bounds
from encore.llm.vocabulary import ByteLevelCodec, byte_level_codec, share

LONG_TEXT = 1 << 16
PIECE = 1 << 14

# Places where a split always falls, whatever surrounds them.
_SURE_SPLIT = regex.compile(r"(?<=\S) (?=\S)|(?<=\p{L})(?=\p{N})|(?<=\p{N})(?=\p{L})")
_ONE_RUN = regex.compile(r" ?\p{L}+| ?\p{N}+")


def cut(text: str, piece: int = PIECE) -> list[tuple[str, bool]]:
    """Pieces of a text in order, with whether a piece continues the unsplit run before it.

    Pieces hold about `piece` characters, but a stretch that is neither one run
    of letters or digits nor has a sure split stays whole.
    """
    pieces, start = [], 0
    while start < len(text):
        found = _SURE_SPLIT.search(text, start + piece)
        end = found.start() if found else len(text)
        stretch = text[start:end]
        if len(stretch) > 2 * piece:
            tail = _SURE_SPLIT.search(text, start + 1)
            end = tail.start() if tail else len(text)
            stretch = text[start:end]
        if len(stretch) > 2 * piece and _ONE_RUN.fullmatch(stretch):
            pieces += [(stretch[at : at + piece], at > 0) for at in range(0, len(stretch), piece)]
        else:
            pieces.append((stretch, False))
        start = end
    return pieces


def _fits(codec: ByteLevelCodec, left: list[int], right: list[int]) -> bool:
    """Whether two neighbouring tokens stay as they are when encoded together."""
    pair = [*left[-1:], *right[:1]]
    return len(pair) < 2 or codec.encode_run(codec.bytes_of(pair)) == pair


def join_run(codec: ByteLevelCodec, left: list[int], right: list[int]) -> list[int]:
    """Token ids of two adjacent parts of one unsplit run, from those of each part."""
    width = 4
    while True:
        before, after = left[:-width], right[width:]
        window = codec.encode_run(codec.bytes_of(left[-width:] + right[:width]))
        if _fits(codec, before, window) and _fits(codec, window, after):
            return before + window + after
        width *= 2


def join_tree(codec: ByteLevelCodec, parts: list[list[int]]) -> list[int]:
    """Join the parts of one unsplit run pairwise until one list is left."""
    while len(parts) > 1:
        joined = [join_run(codec, *parts[at : at + 2]) for at in range(0, len(parts) - 1, 2)]
        parts = joined + parts[2 * len(joined) :]
    return parts[0]


def _id_lists(lists: list[list[int]]) -> pa.Array:
    bounds = list_bounds(np.fromiter(map(len, lists), np.int64, len(lists)))
    flat = np.fromiter((number for ids in lists for number in ids), np.int32, int(bounds[-1]))
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(flat))


def _encode_batches(vocabulary: Any, text: str, out: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_level_codec(vocabulary.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                ids = _id_lists([codec.encode(value or "") for value in part.column(text).to_pylist()])
                kept = [name for name in part.schema.names if name != text]
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in kept), ids], [*kept, out])

    return run


def encode(documents: DataFrame, vocabulary_file: str, key: str = "doc_id", text: str = "text",
           long_text: int = LONG_TEXT, piece: int = PIECE) -> DataFrame:
    """Token ids of every document: ``key, token_ids`` (array of int).

    The ids are those of the tokenizers library with the same byte-level
    vocabulary file and no added special tokens. NULL and empty texts give an
    empty array; a row whose key repeats or is NULL is encoded like any other.
    Other columns are not read.
    """
    vocabulary = share(documents.sparkSession, vocabulary_file)
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    size = F.coalesce(F.length("text"), F.lit(0))
    short = rows.where(size <= long_text).mapInArrow(
        _encode_batches(vocabulary, "text", "token_ids"), f"key {kind}, token_ids array<int>"
    )

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                parts = cut(batch.column("text")[row].as_py(), piece)
                count = len(parts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([batch.column("key")[row].as_py()] * count, batch.schema.field("key").type),
                        pa.array([batch.column("row")[row].as_py()] * count, pa.int64()),
                        pa.array(range(count), pa.int32()),
                        pa.array([glued for _, glued in parts], pa.bool_()),
                        pa.array([part for part, _ in parts], pa.string()),
                    ],
                    ["key", "row", "piece", "glued", "text"],
                )

    def whole(parts: pd.DataFrame) -> pd.DataFrame:
        codec = byte_level_codec(vocabulary.value)
        parts = parts.sort_values("piece")
        runs: list[list[list[int]]] = []
        for glued, ids in zip(parts["glued"], parts["token_ids"], strict=True):
            if glued:
                runs[-1].append(list(map(int, ids)))
            else:
                runs.append([list(map(int, ids))])
        joined = [number for run in runs for number in join_tree(codec, run)]
        return pd.DataFrame({"key": parts["key"].iloc[:1], "token_ids": [joined]})

    long = (
        rows.where(size > long_text)
        .withColumn("row", F.monotonically_increasing_id())
        .mapInArrow(pieces, f"key {kind}, row bigint, piece int, glued boolean, text string")
        .repartition("row", "piece")
        .mapInArrow(_encode_batches(vocabulary, "text", "token_ids"),
                    f"key {kind}, row bigint, piece int, glued boolean, token_ids array<int>")
        .groupBy("row").applyInPandas(whole, f"key {kind}, token_ids array<int>")
    )
    return short.unionByName(long).withColumnRenamed("key", key)


def decode(encoded: DataFrame, vocabulary_file: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """Adds the decoded text of every row's token ids, special tokens included.

    NULL ids give a NULL text. An existing column of the output's name is replaced.
    """
    vocabulary = share(encoded.sparkSession, vocabulary_file)
    rows = encoded.drop(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_level_codec(vocabulary.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = [None if row is None else codec.decode(row) for row in part.column(ids).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, text])

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
    return rows.mapInArrow(run, f"{fields}, `{text}` string")
