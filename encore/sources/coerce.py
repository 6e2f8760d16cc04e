"""Typed conversion of loaded text values, reporting why a value is refused.

Loaders read every JSON or CSV value as text, then convert it here to the
staging column's declared type. Each conversion yields the typed value and a
reason when the text does not fit: ``bad_number`` (not a number, or a
fraction where an integer is declared), ``overflow`` (a number too large for
the type) or ``too_long`` (text wider than the declared width). A blank value
is NULL and never an error.

Numbers go through ``decimal(38,18)``: integers then keep every digit (no
detour through floating point), and decimals round half up to their scale.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_DECIMAL = re.compile(r"decimal\((\d+),\s*(\d+)\)")


def _blank(raw: Column) -> Column:
    return raw.isNull() | (F.trim(raw) == "")


def _number(raw: Column) -> Column:
    return raw.try_cast("decimal(38,18)")


def _numeric_failure(raw: Column, wide: Column) -> Column:
    """Reason a non-blank text failed to parse as a number at all."""
    return F.when(raw.rlike(_NUMERIC_TEXT), F.lit("overflow")).otherwise(F.lit("bad_number"))


def convert_integer(raw: Column, dtype: str) -> tuple[Column, Column]:
    """Text to an integer type; a zero fraction is allowed, any other fraction is refused."""
    wide = _number(raw)
    value = wide.try_cast(dtype)
    whole = wide == F.floor(wide)
    reason = (
        F.when(_blank(raw), F.lit(None))
        .when(wide.isNull(), _numeric_failure(raw, wide))
        .when(~whole, F.lit("bad_number"))
        .when(value.isNull(), F.lit("overflow"))
    )
    return F.when(reason.isNull() & ~_blank(raw), value), reason


def convert_decimal(raw: Column, dtype: str) -> tuple[Column, Column]:
    """Text to ``decimal(p,s)``, rounding half up; a value beyond the precision overflows."""
    wide = _number(raw)
    value = wide.try_cast(dtype)
    reason = (
        F.when(_blank(raw), F.lit(None))
        .when(wide.isNull(), _numeric_failure(raw, wide))
        .when(value.isNull(), F.lit("overflow"))
    )
    return F.when(reason.isNull() & ~_blank(raw), value), reason


def plain_number_text(raw: Column) -> Column:
    """A numeric text without exponent or trailing fractional zeros (``1.5E3`` gives ``1500``)."""
    wide = _number(raw)
    text = F.regexp_replace(wide.cast("string"), r"\.?0+$", "")
    return F.when(wide.isNotNull(), F.when(text.isin("", "-"), F.lit("0")).otherwise(text)).otherwise(raw)


def convert_text(raw: Column, width: int | None = None, numeric: bool = False) -> tuple[Column, Column]:
    """Text stays text (numeric text normalised when ``numeric``); wider than ``width`` is refused."""
    value = plain_number_text(raw) if numeric else raw
    reason = F.lit(None).cast("string")
    if width is not None:
        reason = F.when(F.char_length(value) > width, F.lit("too_long"))
    return value, reason


def convert(raw: Column, dtype: str, width: int | None = None, numeric_text: bool = False) -> tuple[Column, Column]:
    """Convert text to ``dtype`` (int, bigint, decimal(p,s) or string); returns (value, reason)."""
    if dtype in ("int", "bigint", "smallint", "tinyint"):
        return convert_integer(raw, dtype)
    if _DECIMAL.fullmatch(dtype):
        return convert_decimal(raw, dtype)
    if dtype == "string":
        return convert_text(raw, width, numeric_text)
    raise ValueError(f"no text conversion for type {dtype}")
