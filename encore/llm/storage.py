"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from encore.config import discard, scratch_path

__all__ = ["discard", "stored"]


def stored(frame: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Write a frame to a new shared folder and read it back, which cuts its lineage; also returns the path."""
    path = scratch_path(frame.sparkSession, purpose)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path), path
