"""Loading raw log lines and song documents into the staging tables.

A load parses its input once and writes accepted and refused records side by
side, each to a folder of its own. If more than ``max_rejects`` were refused, it
fails and no table changes. Otherwise the folder of accepted rows becomes part of
the staging table, and the refused records go to the load-error table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.config import discard, file_system
from encore.plans.warehouse import Warehouse
from encore.schemas import DEFAULT_EVENT_JSON_PATHS, LOAD_ERRORS, STAGING_EVENTS, STAGING_SONGS, TableSpec
from encore.sources.json_records import key_paths, parse_records, rejected


# Name of each staging table's source in the load-error table.
SOURCES = {STAGING_EVENTS.name: "events", STAGING_SONGS.name: "songs"}


class LoadRejected(RuntimeError):
    """A load refused more records than it was allowed to."""


def json_paths_of(mapping: DataFrame | Sequence[str] | None) -> list[str]:
    """The ordered path list of a path-mapping table (``ordinal, json_path``) or list.

    The mapping has one entry per staging column, so collecting it is bounded
    by the column count; a mapping of any other length is refused.
    """
    if mapping is None:
        return list(DEFAULT_EVENT_JSON_PATHS)
    if isinstance(mapping, DataFrame):
        entries = mapping.count()
        if entries != len(STAGING_EVENTS.columns):
            raise ValueError(f"path mapping has {entries} entries; staging_events has {len(STAGING_EVENTS.columns)} columns")
        rows = mapping.orderBy("ordinal").select("ordinal", "json_path").collect()
        if [r.ordinal for r in rows] != list(range(1, len(rows) + 1)):
            raise ValueError("path mapping ordinals must run 1, 2, ... without gaps")
        paths = [r.json_path for r in rows]
    else:
        paths = list(mapping)
    if len(paths) != len(STAGING_EVENTS.columns):
        raise ValueError(f"path mapping has {len(paths)} entries; staging_events has {len(STAGING_EVENTS.columns)} columns")
    return paths


def parse_event_lines(lines: DataFrame, json_paths: Sequence[str]) -> DataFrame:
    """Typed event rows (plus ``file_path``, ``line_no``, ``_error``) from raw log lines."""
    return parse_records(
        lines, "line", STAGING_EVENTS, json_paths, keep=("file_path", "line_no"), numeric_text=("registration",)
    )


def parse_song_documents(documents: DataFrame) -> DataFrame:
    """Typed song rows (plus ``file_path``, ``_error``) from whole song files, bound by key name."""
    return parse_records(documents, "body", STAGING_SONGS, key_paths(STAGING_SONGS.column_names), keep=("file_path",))


def event_rejects(parsed: DataFrame) -> DataFrame:
    return rejected(parsed, SOURCES[STAGING_EVENTS.name], "file_path", "line_no")


def song_rejects(parsed: DataFrame) -> DataFrame:
    return rejected(parsed, SOURCES[STAGING_SONGS.name], "file_path", None)


def stage(warehouse: Warehouse, spec: TableSpec, parsed: DataFrame, max_rejects: int | None = 0, mode: str = "overwrite",
          sources: DataFrame | None = None) -> int:
    """Write accepted rows to ``spec`` and refused ones to the load-error table (per source).

    Raises :class:`LoadRejected`, changing no table, when more than
    ``max_rejects`` records were refused (``None`` allows any number). With
    ``mode='append'`` both tables keep what they hold; ``sources`` then records
    the files (``file_path``) that the records come from, as in :meth:`Warehouse.write`.
    Returns the number of refused records.
    """
    spark, part = warehouse.spark, warehouse.new_part(spec, with_sources=sources is not None)
    folder = f"{warehouse.path(spec.name)}/{part.folder}"
    refused = F.col("_error").isNotNull()
    places = [name for name in ("file_path", "line_no") if name in parsed.columns]
    # Accepted rows need no place; NULLs take no room in the files.
    rows = parsed.select(*spec.column_names, *(F.when(refused, F.col(name)).alias(name) for name in places), "_error", refused.alias("refused"))
    rows.write.partitionBy("refused").parquet(folder)
    both = spark.read.schema(rows.schema).parquet(folder)
    found = rejected(both.where("refused"), SOURCES[spec.name], "file_path", "line_no" if "line_no" in places else None)
    count = found.count()
    if max_rejects is not None and count > max_rejects:
        discard(spark, folder)
        raise LoadRejected(f"{spec.name}: {count} records refused, at most {max_rejects} allowed")
    if sources is not None:
        sources.select("file_path").distinct().write.parquet(f"{warehouse.path(spec.name)}/{part.sources}")
    errors = warehouse.system()
    errors.create(LOAD_ERRORS)
    if mode == "append":
        # Refused records go first, with their files: a load that is stopped here is repeated and finds them stored.
        errors.catch_up(LOAD_ERRORS.name)
        if sources is not None:
            found = found.join(errors.source_files(LOAD_ERRORS.name), "file_path", "left_anti")
        if not found.isEmpty():
            errors.write(LOAD_ERRORS, found, mode="append", check=False, sources=None if sources is None else found)
    files, as_path = file_system(spark, folder)
    taken = replace(part, folder=f"{part.folder}/refused=false")
    warehouse.publish(spec, taken if files.exists(as_path(f"{folder}/refused=false")) else None, mode, sources)
    if mode != "append":
        # A reload replaces this source's records only, so that it neither repeats nor keeps them.
        errors.update(LOAD_ERRORS, lambda kept: kept.where(F.col("source") != SOURCES[spec.name]).unionByName(found), check=False)
    return count
