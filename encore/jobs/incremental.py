"""Incremental jobs: new log files appended to the facts, song deliveries and user updates merged."""

from __future__ import annotations

import os
import subprocess
import sys
import time
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import encore
from encore.config import application_address, checkpoint_root, discard, file_system, scratch_path
from encore.functions import user_id
from encore.jobs import warehouse
from encore.plans import incremental, loading, star
from encore.schemas import ARTISTS, SONGPLAYS, SONGS, STAGING_EVENTS, STAGING_SONGS, STAR_TABLES, USERS
from encore.sources.tables import read_table


def new_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows of the new log lines (refused lines skipped), with their file path."""
    paths = loading.json_paths_of(read_table(spark, data_dir, "log_json_paths"))
    parsed = loading.parse_event_lines(read_table(spark, data_dir, "log_lines"), paths)
    return parsed.where(F.col("_error").isNull()).select(*STAGING_EVENTS.column_names, "file_path")


def delivered_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records of the song delivery (refused files skipped)."""
    parsed = loading.parse_song_documents(read_table(spark, data_dir, "song_files"))
    return parsed.where(F.col("_error").isNull()).select(*STAGING_SONGS.column_names)


def append_new_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table of the log, then the plays of the new log files appended once each."""
    wh = warehouse(spark)
    catalog = read_table(spark, data_dir, "song_catalog")
    star.store_songplays(wh, read_table(spark, data_dir, "listen_events"), catalog)
    incremental.append_plays(wh, new_log_rows(spark, data_dir), catalog)
    return wh.read(SONGPLAYS.name)


def replace_redelivered_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table of the log, corrected by log files that arrived again: their old plays leave, their new ones come in."""
    wh = warehouse(spark)
    log, catalog = read_table(spark, data_dir, "listen_events"), read_table(spark, data_dir, "song_catalog")
    star.store_songplays(wh, log, catalog)
    incremental.replace_log_files(wh, log, new_log_rows(spark, data_dir), read_table(spark, data_dir, "log_lines"), catalog)
    return wh.read(SONGPLAYS)


def load_log_folder(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Append the log files below one folder to staging_events and songplays; returns the plays stored by then."""
    wh = warehouse(spark)
    lines = read_table(spark, data_dir, "log_lines").where(F.col("file_path").startswith(folder))
    paths = loading.json_paths_of(read_table(spark, data_dir, "log_json_paths"))
    incremental.load_log_files(wh, lines, paths, read_table(spark, data_dir, "song_catalog"))
    return wh.read(SONGPLAYS)


def _own_process(spark: SparkSession, data_dir: str, job: str) -> tuple[list[str], dict[str, str]]:
    """Command and environment that run a job in a process of its own, in this session's Spark application."""
    settings = {"spark.checkpoint.dir": checkpoint_root(spark), "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions"),
                "encore.database": warehouse(spark).database}
    command = [sys.executable, "-m", "encore", job, "--data-dir", data_dir, "--show", "0", "--join"]
    for name, value in settings.items():
        command += ["--conf", f"{name}={value}"]
    package = os.path.dirname(os.path.dirname(encore.__file__))
    path = os.pathsep.join([package, os.environ.get("PYTHONPATH", "")])
    return command, {**os.environ, "PYTHONPATH": path, **application_address(spark)}


def parallel_log_loads(spark: SparkSession, data_dir: str, at_once: int = 3) -> DataFrame:
    """Every month's log folder loaded by a process of its own, up to ``at_once`` at a time, into the same tables.

    The processes are command-line runs of :func:`load_log_folder` that share
    this session's executors.
    """
    wh = warehouse(spark)
    wh.reset([STAGING_EVENTS, SONGPLAYS])
    month = F.regexp_extract("file_path", r"^(.*/\d{4}/\d{2}/)", 1)
    folders = [row.folder for row in read_table(spark, data_dir, "log_lines").select(month.alias("folder")).distinct().collect()]
    command, environment = _own_process(spark, data_dir, "load_log_folder")

    def load(folder: str) -> None:
        subprocess.run([*command, "--param", f"folder={folder}"], env=environment, check=True)

    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(load, folders))
    return warehouse(spark).read(SONGPLAYS)


def merge_song_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song dimension of the catalogue, then the delivered songs (and their artists) merged in."""
    wh = warehouse(spark)
    catalog = read_table(spark, data_dir, "song_catalog")
    wh.write(SONGS, star.songs(catalog))
    wh.write(ARTISTS, star.artists(catalog))
    incremental.merge_songs(wh, delivered_songs(spark, data_dir))
    return wh.read(SONGS.name)


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """User dimension of the log, then updated with the users of the new log files."""
    wh = warehouse(spark)
    incremental.build_user_state(wh, read_table(spark, data_dir, "listen_events"))
    incremental.upsert_users(wh, new_log_rows(spark, data_dir))
    return wh.read(USERS.name)


def backfill_songplays_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table filled month by month, newest first, with generated keys."""
    wh = warehouse(spark)
    incremental.backfill_by_month(wh, read_table(spark, data_dir, "listen_events"), read_table(spark, data_dir, "song_catalog"))
    return wh.read(SONGPLAYS.name)


def rematch_unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table of the new log files, its unmatched plays filled in from the song delivery."""
    wh = warehouse(spark)
    events, catalog = new_log_rows(spark, data_dir), read_table(spark, data_dir, "song_catalog")
    star.store_songplays(wh, events, catalog)
    incremental.rematch_plays(wh, events, catalog, delivered_songs(spark, data_dir))
    return wh.read(SONGPLAYS.name)


def erase_cancelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging, fact and user tables of the log, then without the users who cancelled."""
    wh = warehouse(spark)
    events = read_table(spark, data_dir, "listen_events")
    typed = events.withColumn("userId", user_id("userId")).select(*[F.col(c).cast(t).alias(c) for c, t in STAGING_EVENTS.columns])
    wh.write(STAGING_EVENTS, typed, check=False)
    star.store_songplays(wh, events, read_table(spark, data_dir, "song_catalog"))
    wh.write(USERS, star.users(events))
    return incremental.erase_users(wh)


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily listening summary of the log, kept current with the new log files."""
    wh = warehouse(spark)
    log = read_table(spark, data_dir, "listen_events")
    incremental.build_daily_summary(wh, log)
    incremental.refresh_daily_summary(wh, log, new_log_rows(spark, data_dir))
    return incremental.read_daily_summary(wh)


def watch_star_tables(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Read all star tables again and again, as analysts do, until ``folder`` holds ``stop``; returns what each read saw.

    ``content`` is NULL for a read that failed. Reading also ends when the process that started this one is gone.
    """
    starter = os.getppid()
    files, as_path = file_system(spark, folder)
    stopping = False
    while not stopping:
        stopping = files.exists(as_path(f"{folder}/stop")) or os.getppid() != starter
        seen = []
        for table in STAR_TABLES:
            try:
                rows, content = incremental.content_of(warehouse(spark), table)
                seen.append((table.name, rows, str(content)))
            except (PySparkException, Py4JJavaError, ValueError):
                seen.append((table.name, None, None))
        spark.createDataFrame(seen, "table_name string, row_count bigint, content string").write.mode("append").parquet(f"{folder}/reads")
    return spark.read.parquet(f"{folder}/reads")


def _together(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored and new rows, in the stored ones' types."""
    typed = [F.col(field.name).cast(field.dataType) for field in stored.schema if field.name in new.columns]
    return stored.unionByName(new.select(*typed), allowMissingColumns=True)


def refresh_star_while_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star tables rebuilt with newly delivered records while another process reads them, which must never see half a table."""
    wh = warehouse(spark)
    log, catalog = read_table(spark, data_dir, "listen_events"), read_table(spark, data_dir, "song_catalog")
    incremental.refresh_star(wh, log, catalog)
    complete = [F.col(name).isNotNull() for name in ("song_id", "artist_id", "artist_name", "title", "duration")]
    songs = delivered_songs(spark, data_dir).where(reduce(and_, complete))
    before = {table.name: incremental.content_of(wh, table) for table in STAR_TABLES}

    folder = scratch_path(spark, "readers")
    files, as_path = file_system(spark, folder)
    command, environment = _own_process(spark, data_dir, "watch_star_tables")
    reader = subprocess.Popen([*command, "--param", f"folder={folder}"], env=environment)
    try:
        while reader.poll() is None and not files.exists(as_path(f"{folder}/reads/_SUCCESS")):
            time.sleep(0.2)
        new_rows = new_log_rows(spark, data_dir)
        incremental.refresh_star(wh, _together(log, new_rows), _together(catalog, songs))
    finally:
        files.mkdirs(as_path(f"{folder}/stop"))
        failed = reader.wait()
    if failed:
        raise RuntimeError("the process that reads the tables failed")
    after = {table.name: incremental.content_of(wh, table) for table in STAR_TABLES}
    whole = [(name, str(content)) for state in (before, after) for name, (_, content) in state.items()]
    known = spark.createDataFrame(whole, "table_name string, content string")
    bad = spark.read.parquet(f"{folder}/reads").join(known, ["table_name", "content"], "left_anti").groupBy("table_name").count()
    bad_reads = {row["table_name"]: row["count"] for row in bad.collect()}
    discard(spark, folder)
    rows = [(name, before[name][0], after[name][0], bad_reads.get(name, 0)) for name in before]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, bad_reads bigint")
