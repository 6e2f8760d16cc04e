"""Dense surrogate keys: ``start, start+1, ...`` in a total order, without gaps.

A global ``row_number()`` window runs in a single task, and
``monotonically_increasing_id`` leaves gaps that depend on partitioning. This
operator splits the rows into sorted ranges of the whole order, one per task,
and writes them once to the session's shared checkpoint folder, each with its
task number and its position in the task. The rows of every task are then
counted from that one narrow column, the counts become offsets (one row per
task, so they are broadcast), and a row's number is its offset plus its
position. The input is evaluated once, no literals grow with the number of
tasks, and a crowded leading value is split by the later order columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.config import default_parallelism, scratch_path

# monotonically_increasing_id holds the task number above 33 bits of position.
_POSITION_BITS = 33


def ntz_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp, without any time zone.

    ``timestamp_diff`` would convert through the session zone, which is not
    monotone across a daylight-saving gap.
    """
    day = F.unix_date(F.to_date(c)).cast("bigint") * F.lit(86_400_000_000)
    clock = (F.hour(c) * 3600 + F.minute(c) * 60).cast("bigint") * F.lit(1_000_000)
    second = (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("bigint")
    return day + clock + second


def with_sequence(
    df: DataFrame,
    name: str,
    order: Sequence[str],
    start: int | Column = 0,
    num_partitions: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Prepend column ``name`` numbering the rows from ``start`` in ``order``.

    ``order`` names columns sorted ascending with NULLs last. Rows equal on
    every order column are interchangeable, so the numbering is repeatable.
    The numbered rows are read from files in ``folder`` (default: a new one
    under the session's checkpoint folder), which must stay as long as the
    result is used.
    """
    spark = df.sparkSession
    by = [F.col(c).asc_nulls_last() for c in order]
    ranges = df.repartitionByRange(num_partitions or default_parallelism(spark), *by).sortWithinPartitions(*by)
    placed = ranges.select(F.monotonically_increasing_id().alias("_place"), *df.columns)
    path = folder or scratch_path(spark, "sequence")
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path)

    task = F.shiftright("_place", _POSITION_BITS)
    counts = placed.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_place").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    first = start if isinstance(start, Column) else F.lit(start)
    return placed.join(F.broadcast(offsets), task == F.col("_task")).select(
        (first.cast("bigint") + F.col("_offset") + position).alias(name), *df.columns
    )
