"""CSV records into typed staging rows.

Fields are comma-separated and may be double-quoted, with a doubled quote
inside quotes standing for one quote character (``escape='"'``; Spark's
default backslash escape would mis-read such fields). An empty field is
NULL; numeric fields convert with :mod:`encore.sources.coerce` (rounding half
up) and a value that does not convert becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.schemas import TableSpec
from encore.sources.coerce import convert

CSV_OPTIONS = {"escape": '"', "quote": '"', "sep": ","}


def text_schema(spec: TableSpec) -> str:
    return ", ".join(f"`{c}` string" for c in spec.column_names)


def typed(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Text columns of ``spec`` converted to its types (unconvertible values become NULL)."""
    return df.select(*[convert(F.col(c), t)[0].cast(t).alias(c) for c, t in spec.columns])


def parse_csv_lines(lines: DataFrame, spec: TableSpec, line_col: str = "line", header_col: str = "line_no") -> DataFrame:
    """Rows of ``spec`` from CSV lines, one record per line; line 1 of each file is its header."""
    body = lines.where(F.col(header_col) > 1)
    fields = F.from_csv(F.col(line_col), text_schema(spec), CSV_OPTIONS).alias("_r")
    return typed(body.select(fields).select("_r.*"), spec)


def read_csv_files(spark: SparkSession, prefix: str, spec: TableSpec) -> DataFrame:
    """Rows of ``spec`` from every CSV file under ``prefix`` (nested folders included), with headers."""
    raw = (
        spark.read.options(**CSV_OPTIONS)
        .option("header", True)
        .option("recursiveFileLookup", True)
        .schema(text_schema(spec))
        .csv(prefix)
    )
    return typed(raw, spec)
