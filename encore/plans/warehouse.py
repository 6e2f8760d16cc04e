"""The warehouse: stored tables for staging, the star schema and its bookkeeping.

Tables live in folders below ``<spark.sql.warehouse.dir>/<database>.db``. Every
write makes a new folder of files and then a new version of the table that names
it (:mod:`encore.plans.versions`). So a refused, failed or killed write changes
nothing, appended rows appear all at once, and processes may write side by side.

A :class:`Warehouse` sees the versions that it wrote itself, even if another run
has replaced the table since; what it has not written, it sees as it is stored.

- Entity dimensions (users, songs, artists) are stored in the order of their key,
  so that a range of keys lies in few files.
- songplays and time are stored by day (a derived ``start_date`` folder column
  that readers never see) and sorted by start time within each file, so a
  time-window query reads only the days it covers.

Replaced versions stay on disk for runs that still read them. Only folders that
the same object wrote are ever deleted; :meth:`Warehouse.leftovers` lists the rest.
"""

from __future__ import annotations

import datetime as dt
import math
import time
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import default_parallelism, discard, file_system, scratch_path, warehouse_root
from encore.operators.constraints import ConstraintViolation, guard, guard_message, is_guard_failure
from encore.operators.keys import with_sequence
from encore.operators.relational import distinct_values
from encore.plans.versions import Part, Reservation, Version, VersionList
from encore.schemas import ALL_TABLES, SPECS, TableSpec

DATE_FOLDER = "start_date"
SOURCE_FILES = "file_path string"
_PART = "part"
_DATED_TABLES = {"songplays", "time"}
_ORDERED_TABLES = {"users", "songs", "artists"}
_TARGET_FILE_BYTES = 128 * 1024 * 1024
_TASK_BYTES = 8 * 1024 * 1024
_UNKNOWN_BYTES = 2**62
# How long a writer that was killed keeps generated keys from being used by others.
RESERVED_SECONDS = 6 * 3600


class SourcesApplied(RuntimeError):
    """Another writer has added rows of the same input files in the meantime."""


def stored_input_bytes(df: DataFrame) -> int:
    """Bytes of the files that a plan reads, in Catalyst's statistics (no job runs).

    Estimates of whole plans multiply the sizes of joined sides, which says
    little about their result. Rows that come from the session itself have no
    size there; Catalyst takes the greatest possible one, which is left out.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def bucket_count(df: DataFrame) -> int:
    """Buckets or files for a table: one per 128 MiB of the input it is made from, at least 1."""
    return max(1, math.ceil(stored_input_bytes(df) / _TARGET_FILE_BYTES))


def dealt_out(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt to tasks by ``keys``, in more tasks the larger the stored input is.

    Grouping by these keys and others then moves nothing more and needs the memory for one
    task's share only. A partial aggregate before the shuffle would hold
    all rows of a file split if hardly any of them are alike.
    """
    needed = math.ceil(stored_input_bytes(df) / _TASK_BYTES)
    return df.repartition(needed, *keys) if needed > default_parallelism(df.sparkSession) else df.repartition(*keys)


def clustered_writer(rows: DataFrame, spec: TableSpec, buckets: int):
    """A writer bucketing ``rows`` by the distribution key and sorting files by the sort key.

    When the distribution key is the table's unique key, rows are first
    hash-partitioned into exactly the buckets, so each task writes one file.
    A non-unique key (such as a month) is left as it is: all rows of a value
    still share a bucket id, spread over files of that bucket, rather than
    crowding one task.
    """
    if (spec.dist_key,) == tuple(spec.key):
        rows = rows.repartition(buckets, spec.dist_key)
    return rows.write.bucketBy(buckets, spec.dist_key).sortBy(spec.sort_key)


def _as_days(days: Iterable[str]) -> list[dt.date]:
    return [dt.date.fromisoformat(day) for day in days]


class Warehouse:
    """Named tables of one Spark database."""

    def __init__(self, spark: SparkSession, database: str = "music_dwh", root: str | None = None):
        self.spark = spark
        self.database = database
        self.root = (root or f"{warehouse_root(spark)}/{database}.db").rstrip("/")
        self._seen: dict[str, Version] = {}
        self._written: dict[str, list[str]] = {}
        self._system: Warehouse | None = None

    def system(self) -> "Warehouse":
        """Companion database for bookkeeping tables (load errors, runs, user state).

        Kept apart so that the warehouse schema lists only its own tables.
        """
        self._system = self._system or Warehouse(self.spark, f"{self.database}_system", f"{self.root.removesuffix('.db')}_system.db")
        return self._system

    # names and locations
    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def path(self, table: str) -> str:
        """Folder of a table with all its parts and versions."""
        return f"{self.root}/{table}"

    def _versions(self, table: str) -> VersionList:
        return VersionList(self.spark, self.path(table))

    def version(self, table: str) -> Version:
        """The table's version as this object sees it."""
        return self._seen.get(table) or self._versions(table).latest()

    def see(self, table: str, version: Version | None = None) -> None:
        """Read the given version of a table from now on, or whatever is stored."""
        self._seen.pop(table, None)
        if version:
            self._seen[table] = version

    def catch_up(self, table: str) -> bool:
        """See what other runs have added to the table or changed in it since; tells whether they did."""
        seen, latest = self.version(table), self._versions(table).latest()
        if latest.line != seen.line or latest.commit == seen.commit:
            return False
        self.see(table, latest)
        return True

    def exists(self, table: str) -> bool:
        return self.version(table).parts is not None

    # DDL
    def _commit(self, table: str, change: Callable[[Version], Version]) -> Version:
        self._seen[table] = self._versions(table).commit(change)
        return self._seen[table]

    def create(self, spec: TableSpec) -> None:
        """Create a table empty with its declared columns, unless it exists."""
        if not self.exists(spec.name):
            self._commit(spec.name, lambda latest: latest if latest.parts is not None else Version(line=uuid.uuid4().hex, parts=()))

    def reset(self, specs: Iterable[TableSpec] = ALL_TABLES) -> None:
        """Replace every table of ``specs`` by an empty one."""
        for spec in specs:
            self._commit(spec.name, lambda latest: Version(line=uuid.uuid4().hex, parts=()))

    def drop(self, spec: TableSpec | str) -> None:
        """Drop a table if it exists, whoever wrote it, and delete the folders that this object wrote.

        Folders of other runs stay, out of sight; see :meth:`leftovers`.
        """
        name = spec if isinstance(spec, str) else spec.name
        if self.exists(name) or self._versions(name).latest().parts is not None:
            self._commit(name, lambda latest: Version())
        self._seen.pop(name, None)
        self.delete_replaced_versions(name)

    @staticmethod
    def _named(version: Version) -> set[str]:
        folders = (folder for part in version.parts or () for folder in (part.folder, part.sources) if folder)
        return {folder.split("/")[0] for folder in folders}

    def delete_replaced_versions(self, table: str) -> None:
        """Delete the folders of a table that this object wrote and that its version no longer names."""
        named = self._named(self.version(table))
        written = self._written.pop(table, [])
        for folder in written:
            if folder not in named:
                discard(self.spark, f"{self.path(table)}/{folder}")
        self._written[table] = [folder for folder in written if folder in named]

    def leftovers(self, table: str) -> list[str]:
        """Folders with rows that the stored version does not name: replaced or dropped ones, and those of killed writes.

        Runs at work may still read or write some of them. They are left to
        be deleted by whoever knows that none does.
        """
        files, as_path = file_system(self.spark, self.path(table))
        if not files.exists(as_path(self.path(table))):
            return []
        named = self._named(self._versions(table).latest())
        found = [status.getPath() for status in files.listStatus(as_path(self.path(table)))]
        return sorted(path.toString() for path in found if "=" in path.getName() and path.getName() not in named)

    # reads
    def _scan(self, spec: TableSpec, parts: Sequence[Part], *extra: str) -> DataFrame:
        columns = [*spec.column_names, *(name.split()[0] for name in extra)]
        schema = ", ".join([spec.ddl, *extra])
        if not parts:
            return self.spark.createDataFrame([], schema)
        folder = self.path(spec.name)
        dated = f", {DATE_FOLDER} date" if spec.name in _DATED_TABLES and DATE_FOLDER not in columns else ""
        reader = self.spark.read.schema(f"{schema}{dated}, {_PART} string").option("basePath", folder)
        rows = reader.parquet(*(f"{folder}/{part.folder}" for part in parts))
        for part in parts:
            if part.replaced:
                # A condition on folder names only, so that the replaced days are not read.
                gone = (F.col(_PART) == part.folder.split("/")[0].split("=")[1]) & F.col(DATE_FOLDER).isin(*_as_days(part.replaced))
                rows = rows.where(~F.coalesce(gone, F.lit(False)))
        return rows.select(*columns)

    def _existing(self, table: str) -> tuple[Part, ...]:
        parts = self.version(table).parts
        if parts is None:
            raise ValueError(f"table {self.database}.{table} does not exist")
        return parts

    def read(self, table: TableSpec | str) -> DataFrame:
        """A table with its declared columns (storage helper columns left out)."""
        spec = SPECS[table] if isinstance(table, str) else table
        return self._scan(spec, self._existing(spec.name))

    def read_dated(self, spec: TableSpec) -> DataFrame:
        """A table stored by day, with its folder column, which a filter uses to skip days."""
        return self._scan(spec, self._existing(spec.name), f"{DATE_FOLDER} date")

    def row_count(self, table: TableSpec | str) -> int:
        return self.read(table).count() if self.exists(table if isinstance(table, str) else table.name) else 0

    def source_files(self, table: str) -> DataFrame:
        """``file_path`` of the input files that a table's rows were appended from."""
        return self._listed(table, self.version(table).parts or ())

    def parts_by_news(self, table: str, known: DataFrame) -> tuple[list[Part], list[Part], list[Part]]:
        """A table's parts by whether ``known`` lists their input files: all of them, none or only some.

        A part without a record of its files cannot be told apart and is refused.
        """
        parts = self._existing(table)
        if any(part.sources is None for part in parts):
            raise ValueError(f"{table} holds rows without a record of the files they came from")
        if not parts:
            return [], [], []
        folder = self.path(table)
        reader = self.spark.read.schema(f"{SOURCE_FILES}, sources string").option("basePath", folder)
        listed = reader.parquet(*(f"{folder}/{part.sources}" for part in parts))
        seen = listed.join(known.select("file_path", F.lit(1).alias("_seen")).distinct(), "file_path", "left")
        counts = {f"sources={row.sources}": row for row in seen.groupBy("sources").agg(F.count("_seen").alias("old"), F.count(F.lit(1)).alias("files")).collect()}
        old = [part for part in parts if part.sources not in counts or counts[part.sources].old == counts[part.sources].files]
        new = [part for part in parts if part not in old and not counts[part.sources].old]
        return old, new, [part for part in parts if part not in old and part not in new]

    def read_parts(self, spec: TableSpec, parts: Sequence[Part]) -> DataFrame:
        """The rows of some parts of a table."""
        return self._scan(spec, parts)

    def _listed(self, table: str, parts: Iterable[Part]) -> DataFrame:
        folders = [f"{self.path(table)}/{part.sources}" for part in parts if part.sources]
        if not folders:
            return self.spark.createDataFrame([], SOURCE_FILES)
        return self.spark.read.schema(SOURCE_FILES).parquet(*folders)

    def tables(self) -> DataFrame:
        """Tables stored in this database, which can also be named in SQL from now on."""
        files, as_path = file_system(self.spark, self.root)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")
        folders = files.listStatus(as_path(self.root)) if files.exists(as_path(self.root)) else []
        for name in (folder.getPath().getName() for folder in folders):
            if name in SPECS:
                self._name_in_sql(SPECS[name])
        listed = self.spark.sql(f"SHOW TABLES IN `{self.database}`")
        names = distinct_values(listed, "tableName", where=~F.col("isTemporary"))
        return names.select(F.lower("tableName").alias("tablename"))

    def _name_in_sql(self, spec: TableSpec) -> None:
        """Let the table's name in SQL stand for its present version: a view, replaced in one step."""
        parts = self.version(spec.name).parts
        if parts is None:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(spec.name)}")
            return
        columns = ", ".join(f"`{name}`" for name in spec.column_names)
        filled = [part for part in parts if not self._scan(spec, [part]).isEmpty()]
        nothing = ", ".join(f"CAST(NULL AS {kind}) AS `{name}`" for name, kind in spec.columns)

        def kept(part: Part) -> str:
            days = ", ".join(f"DATE'{day}'" for day in part.replaced)
            return f" WHERE {DATE_FOLDER} NOT IN ({days})" if days else ""

        rows = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{self.path(spec.name)}/{part.folder}`{kept(part)}" for part in filled)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(spec.name)} AS {rows or f'SELECT {nothing} WHERE false'}")

    # writes
    def save_clustered(self, spec: TableSpec, rows: DataFrame) -> None:
        """Save rows as a bucketed and sorted table of Spark's catalog, under the table's name."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(spec.name)}")
        folder = f"{self.path(spec.name)}/version-{uuid.uuid4().hex}"
        writer = clustered_writer(rows, spec, bucket_count(rows)).format("parquet").option("path", folder)
        writer.saveAsTable(self.qualified(spec.name))

    def new_part(self, spec: TableSpec, with_sources: bool = False) -> Part:
        """A part with a name of its own, to be written below the table's folder and then published."""
        name = uuid.uuid4().hex
        part = Part(f"{_PART}=p{name}", f"sources=s{name}" if with_sources else None)
        self._written.setdefault(spec.name, []).extend(folder for folder in (part.folder, part.sources) if folder)
        return part

    def _write_part(self, spec: TableSpec, rows: DataFrame, check: bool, time_clustered: bool, sources: DataFrame | None) -> Part:
        rows = rows.select(*spec.column_names)
        if check:
            rows = guard(rows, spec.name, spec.required, spec.widths)
        part = self.new_part(spec, with_sources=sources is not None)
        if spec.name in _ORDERED_TABLES:
            rows = rows.repartitionByRange(bucket_count(rows), *spec.key).sortWithinPartitions(*spec.key)
        if spec.name in _DATED_TABLES:
            rows = rows.withColumn(DATE_FOLDER, F.to_date("start_time"))
            if not time_clustered:
                rows = rows.hint("rebalance", DATE_FOLDER)
            rows = rows.sortWithinPartitions(DATE_FOLDER, "start_time")
        writer = rows.write.partitionBy(DATE_FOLDER) if spec.name in _DATED_TABLES else rows.write
        try:
            writer.parquet(f"{self.path(spec.name)}/{part.folder}")
            if sources is not None:
                sources.select("file_path").distinct().write.parquet(f"{self.path(spec.name)}/{part.sources}")
        except Exception as exc:
            if is_guard_failure(exc):
                raise ConstraintViolation(guard_message(exc)) from None
            raise
        return part

    def write(self, spec: TableSpec, df: DataFrame, mode: str = "overwrite", check: bool = True, time_clustered: bool = False,
              sources: DataFrame | None = None, keys: Reservation | None = None, since: Version | None = None) -> None:
        """Write ``df`` (columns of ``spec``) as the table's new content, or with ``mode='append'`` beside the old.

        With ``check`` the table's rules run inside the write job; a violation
        raises :class:`ConstraintViolation` and leaves the table as it was.
        ``time_clustered`` says the rows are already split into tasks by time
        ranges (as the fact build leaves them); otherwise rows of a dated table
        are rebalanced by day first, so that each task writes few day folders
        (adaptive execution splits a crowded day across tasks).

        ``sources`` lists the input files (``file_path``) that appended rows come
        from. They are recorded in the same step as the rows; if another writer
        has added one of them after the version ``since`` (default: the one this
        object sees), :class:`SourcesApplied` is raised and nothing is added.
        ``keys`` are the reserved keys that the rows use.
        """
        self.publish(spec, self._write_part(spec, df, check, time_clustered, sources), mode, sources, keys, since)

    def publish(self, spec: TableSpec, part: Part | None, mode: str = "overwrite", sources: DataFrame | None = None,
                keys: Reservation | None = None, since: Version | None = None) -> None:
        """Make a written part (None: no rows) the table's content, or add it to the content, in one step."""
        new = (part,) if part else ()
        if mode != "append":
            self._commit(spec.name, lambda latest: Version(line=uuid.uuid4().hex, parts=new))
            return
        base = self.version(spec.name)
        if keys:
            new = tuple(replace(part, end_key=keys.end) for part in new)

        known = {part.folder for part in (since or base).parts or ()}

        def added(latest: Version) -> Version:
            current = latest if latest.line == base.line else base
            if keys and keys.writer not in {held.writer for held in current.reserved}:
                raise RuntimeError(f"{spec.name}: the keys reserved for this append have expired")
            newer = [other for other in current.parts or () if other.folder not in known]
            if sources is not None and not self._listed(spec.name, newer).join(sources, "file_path", "left_semi").isEmpty():
                raise SourcesApplied(f"{spec.name}: another run has appended rows of the same files")
            left = tuple(held for held in current.reserved if not keys or held.writer != keys.writer)
            return replace(current, line=current.line or uuid.uuid4().hex, parts=(*(current.parts or ()), *new), reserved=left)

        self._commit(spec.name, added)

    def update(self, spec: TableSpec, change: Callable[[DataFrame], DataFrame], check: bool = True,
               sources: DataFrame | None = None, days: Sequence[dt.date] | None = None, time_clustered: bool = False) -> None:
        """Replace a table's rows by what ``change`` makes of them.

        If another run changes the table meanwhile, the change is made again on top of that.
        The list of source files stays; those of ``sources`` are added to it.
        With ``days``, ``change`` gets the rows of these days only, and files of other days are neither
        read nor written again. This needs a table stored by day. ``time_clustered`` says that ``change`` leaves
        rows in the tasks that read them, so they need not be moved to be stored by day again.
        """
        while True:
            base = self.version(spec.name)
            self.see(spec.name, base)
            whole = days is None
            listed = self.source_files(spec.name) if whole and any(part.sources for part in base.parts or ()) else None
            if sources is not None:
                listed = listed.unionByName(sources) if listed else sources
            rows = self.read(spec) if whole else self.read_dated(spec).where(F.col(DATE_FOLDER).isin(*days)).drop(DATE_FOLDER)
            part = self._write_part(spec, change(rows), check, time_clustered, listed)
            known = [part.folder for part in base.parts or ()]
            left = [] if whole else [replace(old, replaced=sorted({*old.replaced, *map(str, days)})) for old in base.parts or ()]
            overtaken = []

            def changed(latest: Version) -> Version:
                same_line = latest.line == base.line
                overtaken[:] = [same_line and [other.folder for other in latest.parts or ()] != known]
                return latest if overtaken[0] else replace(latest if same_line else base, parts=(*left, part))

            self._commit(spec.name, changed)
            if not overtaken[0]:
                return

    # generated keys
    def reserve_keys(self, spec: TableSpec, rows: int) -> Reservation:
        """Reserve as many consecutive keys after the largest used one; no other writer gets them."""
        key, ends = spec.key[0], {}

        def end_of(part: Part) -> int:
            if part.end_key is None and part.folder not in ends:
                last = self._scan(spec, [part]).agg(F.max(key)).first()[0]
                ends[part.folder] = 0 if last is None else last + 1
            return ends[part.folder] if part.end_key is None else part.end_key

        base = self.version(spec.name)
        own = []

        def reserved(latest: Version) -> Version:
            current = latest if latest.line == base.line else base
            held = [one for one in current.reserved if one.until > time.time()]
            parts = tuple(replace(part, end_key=end_of(part)) for part in current.parts or ())
            first = max([0, *(part.end_key for part in parts), *(one.end for one in held)])
            own[:] = [Reservation(uuid.uuid4().hex, first, first + rows, time.time() + RESERVED_SECONDS)]
            return replace(current, parts=parts, reserved=(*held, *own))

        self._commit(spec.name, reserved)
        return own[0]

    def release_keys(self, spec: TableSpec, keys: Reservation) -> None:
        """Give reserved keys back that were not used."""
        base = self.version(spec.name)

        def released(latest: Version) -> Version:
            current = latest if latest.line == base.line else base
            return replace(current, reserved=tuple(one for one in current.reserved if one.writer != keys.writer))

        self._commit(spec.name, released)

    def append_numbered(self, spec: TableSpec, rows: DataFrame, order: Sequence[str], sources: DataFrame | None = None) -> int:
        """Append rows without their key, which continues after the largest one in the given order; returns their number."""
        self.create(spec)
        since = self.version(spec.name)
        folder = scratch_path(self.spark, "numbered")
        key = spec.key[0]
        try:
            numbered = with_sequence(rows, key, order, folder=folder)
            count = self.spark.read.parquet(folder).count()
            if not count and (sources is None or sources.isEmpty()):
                return 0
            keys = self.reserve_keys(spec, count)
            try:
                numbered = numbered.withColumn(key, F.col(key) + F.lit(keys.first).cast("bigint"))
                self.write(spec, numbered, "append", time_clustered=order[0] == "start_time", sources=sources, keys=keys, since=since)
            except Exception:
                self.release_keys(spec, keys)
                raise
            return count
        finally:
            discard(self.spark, folder)

    def insert_select(self, spec: TableSpec, df: DataFrame, columns: Sequence[str]) -> None:
        """Append a query result to a column list, by position; omitted columns get NULL.

        An omitted generated key continues after the largest stored one.
        """
        named = df.toDF(*columns)
        full = [F.col(name) if name in columns else F.lit(None).cast(kind).alias(name) for name, kind in spec.columns]
        if spec.generated_key and spec.key[0] not in columns:
            order = [name for name in spec.column_names if name != spec.key[0]]
            self.append_numbered(spec, named.select(*full).drop(spec.key[0]), order)
        else:
            self.write(spec, named.select(*full), mode="append")

    def insert_values(self, spec: TableSpec, rows: Sequence[tuple], columns: Sequence[str] | None = None) -> None:
        """Append literal rows as one batch; a batch breaking a rule is rejected whole."""
        columns = list(columns or spec.column_names)
        types = dict(spec.columns)
        schema = ", ".join(f"`{c}` {types[c]}" for c in columns)
        self.insert_select(spec, self.spark.createDataFrame(list(rows), schema), columns)
