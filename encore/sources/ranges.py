"""Reading a stored table in parallel by ranges of a key."""

from __future__ import annotations

from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class FileKeys(NamedTuple):
    """A stored file with its number of rows, and its smallest and largest key (None if it has none)."""

    path: str
    rows: int
    low: object
    high: object


def key_index(table: DataFrame, key: str) -> list[FileKeys]:
    """The keys of every file that a table is read from, by one pass over the key column.

    One entry a file, as Spark's driver holds them for every scan.
    """
    found = table.groupBy(F.input_file_name().alias("path")).agg(F.count(F.lit(1)).alias("rows"), F.min(key).alias("low"), F.max(key).alias("high"))
    return [FileKeys(unquote(row.path), row.rows, row.low, row.high) for row in found.collect()]


def file_ranges(files: list[FileKeys], n: int) -> list[list[FileKeys]]:
    """Files dealt into at most ``n`` groups of about as many rows, whose ranges of keys do not overlap.

    Files with overlapping ranges stay together; those without any key come first.
    """
    ordered = sorted(files, key=lambda file: (file.low is not None, file.low if file.low is not None else 0, file.path))
    share = sum(file.rows for file in files) / max(1, n)
    groups: list[list[FileKeys]] = [[]]
    taken, highest = 0, None
    for file in ordered:
        apart = highest is None or file.low > highest
        if groups[-1] and apart and taken >= share * len(groups):
            groups.append([])
        groups[-1].append(file)
        taken += file.rows
        highest = file.high if highest is None or (file.high is not None and file.high > highest) else highest
    return groups


def read_by_key_ranges(table: DataFrame, key: str, num_ranges: int = 8) -> DataFrame:
    """Every row of a stored ``table`` exactly once, read as up to ``num_ranges`` scans of separate key ranges.

    Whole files are dealt to the ranges, so each one is read by a single scan.
    In a table stored in key order the ranges hold about as many rows; files
    whose keys overlap share a range. ``table`` must be a whole stored table: a filter on it would be lost.
    """
    groups = file_ranges(key_index(table, key), num_ranges)
    if not groups[0]:
        return table
    reader = table.sparkSession.read.schema(table.schema)
    parts = [reader.parquet(*(file.path for file in group)) for group in groups]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
