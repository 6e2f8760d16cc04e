"""Bounded samples of documents for fitting models on Spark's driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(documents: DataFrame, size: int, key: str, seed: int) -> DataFrame:
    """The rows with the `size` keys of smallest hash.

    Only keys are compared to choose them, so that texts of the sample alone
    leave their tasks. Rows without a key are never chosen.
    """
    keys = documents.where(F.col(key).isNotNull()).select(key)
    chosen = keys.orderBy(F.xxhash64(F.col(key).cast("string"), F.lit(seed)), key).limit(size)
    return documents.join(F.broadcast(chosen), key, "left_semi")
