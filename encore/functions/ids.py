"""Lenient integer parsing for identifiers written in several ways.

Log producers write user ids as ``69``, ``69.0`` or ``"69.0"``. Reading them
through ``double`` would lose digits of large ids, and a direct cast of
``'69.0'`` fails, so the integer part is taken from the text itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and digits, then an optional fraction that is dropped.
_INTEGER_PART = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lenient_int(text: Column | str) -> Column:
    """Text to bigint: sign and digits, an optional fraction truncated toward zero.

    ``'69'``, ``'69.0'``, ``' 69.9 '`` give 69; ``''`` or any other text gives NULL;
    values beyond the bigint range give NULL. The plain cast handles the common
    case; the pattern runs only when it fails.
    """
    s = _c(text).cast("string")
    return F.coalesce(
        s.try_cast("bigint"),
        F.regexp_extract(s, _INTEGER_PART, 1).try_cast("bigint"),
    )


def user_id(text: Column | str = "userId") -> Column:
    """The user id of a log row read as an integer (NULL for logged-out rows)."""
    return lenient_int(text)


def truncate_to_long(value: Column | str) -> Column:
    """A numeric value truncated toward zero to bigint (NULL stays NULL)."""
    return _c(value).cast("decimal(38,6)").try_cast("bigint")


def fill_null_int(value: Column) -> Column:
    """Missing values become 0."""
    return F.coalesce(value, F.lit(0).cast("bigint"))


def sentinel_to_null(value: Column) -> Column:
    """0 becomes missing again (a genuine 0 becomes missing too)."""
    return F.nullif(value, F.lit(0).cast("bigint"))
