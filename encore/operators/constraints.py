"""NOT NULL, text-width and primary-key checks.

``guard`` fuses the NOT NULL and width checks into the write itself: each
checked column raises inside the executing task when a value breaks its rule,
so the write job aborts before its commit and no file becomes visible, and no
extra pass over the data is needed. ``violation_counts`` reports the same rules
as counts in one aggregate pass, for reports and error messages.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(RuntimeError):
    """A table write was refused because rows broke a declared rule."""


GUARD_MARKER = "constraint violated"


def guard(
    df: DataFrame,
    table: str,
    not_null: Sequence[str] = (),
    widths: Mapping[str, int] | None = None,
) -> DataFrame:
    """``df`` with checked columns that fail the running job on a violation."""
    widths = dict(widths or {})
    out = []
    for name in df.columns:
        c = F.col(name)
        if name in not_null:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"{GUARD_MARKER}: {table}.{name} is NULL"))).otherwise(c)
        if name in widths:
            c = F.when(
                F.char_length(c) > widths[name],
                F.raise_error(F.lit(f"{GUARD_MARKER}: {table}.{name} longer than {widths[name]}")),
            ).otherwise(c)
        out.append(c.alias(name))
    return df.select(*out)


def is_guard_failure(exc: BaseException) -> bool:
    return GUARD_MARKER in str(exc)


def guard_message(exc: BaseException) -> str:
    text = str(exc)
    start = text.find(GUARD_MARKER)
    end = text.find("\n", start)
    return text[start:end if end > 0 else None].strip().rstrip('".')


def violation_counts(df: DataFrame, table: str, rules: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Count rows breaking each rule, in one pass.

    ``rules`` holds ``(column_name, rule_name, violated_predicate)``. Returns
    ``table_name, column_name, rule, violations`` with one row per rule.
    """
    aggs = [F.count_if(pred).alias(f"_r{i}") for i, (_, _, pred) in enumerate(rules)]
    wide = df.agg(*aggs)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                 F.lit(rule).alias("rule"), F.coalesce(F.col(f"_r{i}"), F.lit(0)).cast("bigint").alias("violations"))
        for i, (col, rule, _) in enumerate(rules)
    ]))
    return wide.select(stacked)


def not_null_rules(columns: Sequence[str]) -> list[tuple[str, str, Column]]:
    return [(c, "not_null", F.col(c).isNull()) for c in columns]


def width_rules(widths: Mapping[str, int]) -> list[tuple[str, str, Column]]:
    return [(c, "max_length", F.char_length(F.col(c)) > n) for c, n in widths.items()]


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row counts."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("records")).where(F.col("records") > 1)

