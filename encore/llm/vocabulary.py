"""Byte-pair vocabularies of tokenizer JSON files, usable inside tasks.

Spark's driver reads the file once and broadcasts its bytes (a vocabulary is a
few megabytes, whatever the corpus); each Python worker parses them once.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from typing import Any

import regex
import tiktoken
from pyspark.sql import SparkSession

# How the byte-level tokenizer splits text before merging.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share(spark: SparkSession, path: str) -> Any:
    """Broadcast a vocabulary file's bytes."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, mapped back to the byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(byte): byte for byte in printable}
    others = (byte for byte in range(256) if byte not in printable)
    return letters | {chr(256 + step): byte for step, byte in enumerate(others)}


class ByteLevelCodec:
    """Encodes and decodes as the tokenizers library does with the same vocabulary file."""

    def __init__(self, content: bytes) -> None:
        settings = json.loads(content)
        self.special = {entry["content"]: entry["id"] for entry in settings["added_tokens"]}
        letters = _byte_letters()
        ranks = {
            bytes(letters[letter] for letter in token): number
            for token, number in settings["model"]["vocab"].items()
            if token not in self.special
        }
        self.encoding = tiktoken.Encoding(
            "byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=self.special
        )
        self.plain = not self.special
        self.any_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

    def encode(self, text: str) -> list[int]:
        """Token ids; the vocabulary's special strings inside the text become their own ids."""
        if self.any_special.search(text):
            return self.encoding.encode(text, allowed_special="all")
        return self.encoding.encode_ordinary(text)

    def encode_run(self, data: bytes) -> list[int]:
        """Token ids of bytes that no split rule separates."""
        return self.encoding._core_bpe.encode_single_piece(data)

    def bytes_of(self, ids: list[int]) -> bytes:
        return self.encoding.decode_bytes(ids)

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that form no character become U+FFFD."""
        return self.encoding.decode_bytes(ids).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def byte_level_codec(content: bytes) -> ByteLevelCodec:
    """The codec of a vocabulary file's bytes, built once per Python worker."""
    return ByteLevelCodec(content)
