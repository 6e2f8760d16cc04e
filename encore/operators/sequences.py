"""Ordered per-key operators that stay parallel when one key holds most rows.

A window ``partitionBy(user).orderBy(ts)`` sends every row of a user to one
task, so an account with a third of all events would run in a single task.
These operators partition by (key, time chunk) instead: windows run inside
each chunk, and only one summary row per (key, chunk) crosses chunk
boundaries, where a second, small window stitches the chunks together. The
result is exactly that of the whole-key window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order: Sequence[str],
    carry: Sequence[str],
    chunk_ms: int = HOUR_MS,
) -> DataFrame:
    """Add ``_prev_<c>`` for each ``c`` in ``carry``: its value on the previous row of the key.

    Rows of a key are ordered by ``order`` (ascending; the first entry must be
    ``time_col``, an epoch-millisecond column). The first row of a key gets
    NULLs. Rows tied on every order column must be interchangeable. The
    output keeps the ``_chunk`` column, so a following :func:`segments` with
    the same chunk width reuses the (key, chunk) partitioning without a shuffle.
    """
    chunk = F.floor(F.col(time_col) / F.lit(chunk_ms)).alias("_chunk")
    d = df.select("*", chunk)
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    d = d.select(
        "*",
        F.row_number().over(in_chunk).alias("_pos"),
        *[F.lag(c).over(in_chunk).alias(f"_lag_{c}") for c in carry],
    )
    last = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in carry])
    lasts = d.groupBy(*keys, "_chunk").agg(F.max(last).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_chunk")
    lasts = lasts.select(*keys, "_chunk", F.lag("_last").over(across).alias("_before"))
    joined = d.join(lasts, [*keys, "_chunk"])
    prev = [
        F.when(F.col("_pos") == 1, F.col(f"_before.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"_prev_{c}")
        for c in carry
    ]
    return joined.select(*[F.col(c) for c in df.columns], "_chunk", *prev)


def segments(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    starts: Column,
    measures: Sequence[Column],
    chunk_ms: int = HOUR_MS,
) -> DataFrame:
    """Aggregate consecutive rows of a key into segments that begin where ``starts`` holds.

    ``df`` must carry the columns ``starts`` reads (typically from
    :func:`with_previous`). Rows are ordered by ``time_col``; rows tied on it
    must agree on ``starts``. Returns ``keys``, ``segment_start``,
    ``segment_end`` (first and last ``time_col``) and the ``measures``
    (aggregates that add up across parts: counts and sums).
    """
    chunk = F.col("_chunk") if "_chunk" in df.columns else F.floor(F.col(time_col) / F.lit(chunk_ms)).alias("_chunk")
    d = df.select(*keys, F.col(time_col).alias("_t"), starts.alias("_start"), chunk, *[
        c for c in df.columns if c not in keys and c not in (time_col, "_chunk")
    ])
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_local", F.sum(F.col("_start").cast("int")).over(in_chunk))
    names = [f"_m{i}" for i in range(len(measures))]
    parts = d.groupBy(*keys, "_chunk", "_local").agg(
        F.min("_t").alias("_from"), F.max("_t").alias("_to"),
        *[m.alias(n) for m, n in zip(measures, names)],
    )
    # A part opens a segment unless it continues the previous chunk's last segment.
    opens = F.col("_local") > 0
    across = Window.partitionBy(*keys).orderBy("_chunk", "_local").rowsBetween(Window.unboundedPreceding, 0)
    parts = parts.withColumn("_segment", F.sum(opens.cast("int")).over(across))
    return parts.groupBy(*keys, "_segment").agg(
        F.min("_from").alias("segment_start"), F.max("_to").alias("segment_end"),
        *[F.sum(n).alias(n) for n in names],
    ).select(*keys, "segment_start", "segment_end", *[F.col(n) for n in names])
