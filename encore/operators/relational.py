"""Selection, filtering, one-row-per-key reductions, previews and first matches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampNTZType, TimestampType, DateType


def project_rename(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Select columns in the given order under new names: ``{source: target}``."""
    pairs = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select(*[F.col(src).alias(dst) for src, dst in pairs])


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals a constant."""
    return df.where(F.col(column) == F.lit(value))


def filter_not_null(df: DataFrame, column: Column | str) -> DataFrame:
    """Rows whose value is not NULL."""
    c = F.col(column) if isinstance(column, str) else column
    return df.where(c.isNotNull())


def filter_null_compare(df: DataFrame, column: Column | str) -> DataFrame:
    """Rows kept by ``column <> NULL``: under three-valued logic, none.

    Kept to show the mistake next to :func:`filter_not_null`; Catalyst folds
    the predicate to an empty relation without scanning.
    """
    c = F.col(column) if isinstance(column, str) else column
    return df.where(c != F.lit(None))


def _sort_fields(df: DataFrame, order: Sequence[tuple[str, str]]) -> list[Column]:
    """Struct fields whose ascending comparison follows ``order`` with NULLs last.

    Each key contributes a NULL flag (False sorts first) and its value; a
    descending key must be numeric or temporal and is negated.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    fields: list[Column] = []
    for i, (name, direction) in enumerate(order):
        c = F.col(name)
        fields.append(c.isNull().alias(f"_n{i}"))
        if direction == "desc":
            dtype = types[name]
            if isinstance(dtype, TimestampType):
                c = F.unix_micros(c)
            elif isinstance(dtype, TimestampNTZType):
                from encore.operators.keys import ntz_micros

                c = ntz_micros(c)
            elif isinstance(dtype, DateType):
                c = F.unix_date(c)
            elif not isinstance(dtype, NumericType):
                raise TypeError(f"descending order needs a numeric or time column, not {name}: {dtype}")
            c = -c
        elif direction != "asc":
            raise ValueError(f"direction must be 'asc' or 'desc', not {direction!r}")
        fields.append(c.alias(f"_v{i}"))
    return fields


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str]]) -> DataFrame:
    """The first whole row per key under ``order`` (NULLs last), all columns kept.

    Expressed as ``min`` over a struct of sort fields and the row itself, so the
    reduction runs as a partial aggregate on every map task before the shuffle:
    each task sends at most one row per key, however many rows a hot key has.
    Rows tied on every sort field are compared on their remaining columns, so
    the choice is repeatable.
    """
    payload = [c for c in df.columns if c not in keys]
    best = F.min(F.struct(*_sort_fields(df, order), F.struct(*[F.col(c) for c in payload]).alias("_row")))
    return (
        df.groupBy(*keys)
        .agg(best.alias("_best"))
        .select(*[F.col(k) for k in keys], *[F.col(f"_best._row.{c}").alias(c) for c in payload])
        .select(*df.columns)
    )


def distinct_values(df: DataFrame, column: str, where: Column | None = None) -> DataFrame:
    """Distinct values of one column, optionally after a filter."""
    src = df if where is None else df.where(where)
    return src.select(column).distinct()


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` rows of a table, any rows (the scan stops early)."""
    return df.limit(n)


def first_match(df: DataFrame, predicate: Column, order: Sequence[Column] | None = None) -> DataFrame:
    """One row satisfying ``predicate``; with ``order``, the first in that order.

    Without an order the scan stops at the first hit; with one, Spark keeps a
    one-row top-k per task instead of sorting the table.
    """
    hits = df.where(predicate)
    return (hits.orderBy(*order) if order else hits).limit(1)
