"""Column expressions, all built from Spark's native functions (no Python UDFs)."""

from encore.functions.ids import fill_null_int, lenient_int, sentinel_to_null, truncate_to_long, user_id
from encore.functions.timeparts import (
    calendar_parts,
    epoch_ms_to_timestamp,
    iso_week,
    utc_date,
    week_start,
    weekday_monday0,
    weekday_sunday0,
)

__all__ = [
    "calendar_parts", "epoch_ms_to_timestamp", "fill_null_int", "iso_week", "lenient_int",
     "sentinel_to_null", "truncate_to_long",
    "user_id", "utc_date", "week_start", "weekday_monday0", "weekday_sunday0",
]
