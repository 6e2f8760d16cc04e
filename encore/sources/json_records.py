"""JSON records into typed staging rows, with a reason for every refused record.

Two binding styles are supported:

- **path mapping**: column *i* takes the value at the *i*-th JSON path of a
  path-mapping list (``$['key']``, nested paths such as ``$['a']['b'][0]``
  work too);
- **by key name**: each column takes the key of its own name.

Keys are case-sensitive, absent keys give NULL and extra keys are ignored.
Each record is parsed once into a ``variant``; every column is then extracted
as text and converted by :mod:`encore.sources.coerce`.

A record is malformed unless its text holds exactly one JSON object. Spark's
JSON parsers stop after the first complete value, so text such as
``{"a":1}{"a":2}`` would silently pass; lines where a closing brace is
followed by more text are therefore checked again inside an array and inside
another object.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.schemas import TableSpec
from encore.sources.coerce import convert

ERROR_TYPE = "struct<column_name: string, raw_value: string, reason: string>"
_TRAILING_TEXT = r"\}\s*\S"


def _single_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object.

    As the only element of an array it must leave the array with one element,
    and as the value of an object's key it must leave that object whole.
    """
    one_element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    whole_value = F.json_object_keys(F.concat(F.lit('{"x":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(one_element & whole_value, F.lit(False))


def is_blank(text: Column) -> Column:
    """Whether a text is NULL, empty or white space only, and so no record."""
    return text.isNull() | ~text.rlike(r"\S")


def key_paths(columns: Sequence[str]) -> list[str]:
    """Path mapping that binds each column to the key of its own name."""
    return [f"$['{c}']" for c in columns]


def parse_records(
    df: DataFrame,
    text_col: str,
    spec: TableSpec,
    json_paths: Sequence[str],
    keep: Sequence[str] = (),
    numeric_text: Sequence[str] = (),
) -> DataFrame:
    """Typed rows of ``spec`` plus ``_error`` (NULL for accepted records).

    Blank texts are not records and are dropped. ``keep`` columns of ``df``
    (such as file path and line number) are carried along. ``numeric_text``
    names text columns whose numeric values are written without exponent or
    trailing zero fraction.
    """
    if len(json_paths) != len(spec.columns):
        raise ValueError(
            f"{spec.name} has {len(spec.columns)} columns but the path mapping has {len(json_paths)} paths"
        )
    text = F.col(text_col)
    records = df.where(~is_blank(text))
    v = F.try_parse_json(text)
    # Filters on the result are not pushed below an explode, which would copy the parse into each of their terms.
    parsed = records.select(*[F.col(k) for k in keep], text.alias("_text"), F.explode(F.array(v)).alias("_v"))
    is_object = F.col("_v").isNotNull() & F.col("_text").rlike(r"^\s*\{")
    malformed = ~is_object | (F.col("_text").rlike(_TRAILING_TEXT) & ~_single_json_object(F.col("_text")))

    texts = [F.try_variant_get(F.col("_v"), path, "string").alias(f"_raw{at}") for at, path in enumerate(json_paths)]
    parsed = parsed.select(*[F.col(k) for k in keep], malformed.alias("_malformed"), *texts)
    raws, values, reasons = [F.col(f"_raw{at}") for at in range(len(json_paths))], [], []
    for (name, dtype), raw in zip(spec.columns, raws):
        value, reason = convert(raw, dtype, spec.widths.get(name), name in numeric_text)
        values.append(value.cast(dtype).alias(name))
        reasons.append(reason)
    first_failure = F.coalesce(*[
        F.when(reason.isNotNull(), F.struct(F.lit(name).alias("column_name"), raw.alias("raw_value"), reason.alias("reason")))
        for (name, _), raw, reason in zip(spec.columns, raws, reasons)
    ])
    error = F.when(
        F.col("_malformed"),
        F.struct(F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("raw_value"),
                 F.lit("malformed").alias("reason")),
    ).otherwise(first_failure)
    return parsed.select(*[F.col(k) for k in keep], *values, error.cast(ERROR_TYPE).alias("_error"))


def accepted(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Records without error, in the table's columns."""
    return parsed.where(F.col("_error").isNull()).select(*spec.column_names)

def rejected(parsed: DataFrame, source: str, file_col: str = "file_path", line_col: str | None = "line_no") -> DataFrame:
    """Refused records: source, file_path, line_no, column_name, raw_value, reason."""
    line = F.col(line_col).cast("int") if line_col else F.lit(None).cast("int")
    return parsed.where(F.col("_error").isNotNull()).select(
        F.lit(source).alias("source"), F.col(file_col).alias("file_path"), line.alias("line_no"),
        "_error.column_name", "_error.raw_value", "_error.reason",
    )
