"""Tables written by several runs and processes at once, killed writes, reserved keys and resumed runs."""

from __future__ import annotations

import datetime as dt
import glob
import signal
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from encore.plans.warehouse import SourcesApplied, Warehouse
from encore.schemas import SONGPLAYS, USERS

FACTS = [name for name in SONGPLAYS.column_names if name != "songplay_id"]


def _facts(spark, user: int, count: int = 3):
    """Made-up fact rows of one user, without their key."""
    day = dt.datetime(2023, 1, 5, 12)
    values = {"user_id": user, "level": "free", "session_id": 3}
    rows = [tuple({**values, "start_time": day + dt.timedelta(hours=n)}.get(name) for name in FACTS) for n in range(count)]
    return spark.createDataFrame(rows, ", ".join(f"{name} {SONGPLAYS.type_of(name)}" for name in FACTS))


def _keys(wh: Warehouse) -> list[int]:
    return sorted(row.songplay_id for row in wh.read(SONGPLAYS).collect())


# A process of its own that appends three times to the fact table.
APPENDER = """
import sys
from encore.config import build_session
from encore.plans.warehouse import Warehouse
from tests.test_versions import FACTS, SONGPLAYS, _facts
spark = build_session("local[2]", conf={"spark.sql.warehouse.dir": sys.argv[1], "spark.checkpoint.dir": sys.argv[2], "spark.sql.shuffle.partitions": "2"})
wh = Warehouse(spark, "shared_facts")
for _ in range(3):
    wh.append_numbered(SONGPLAYS, _facts(spark, int(sys.argv[3])), FACTS)
"""


def test_processes_append_side_by_side_without_sharing_keys(spark, tmp_path):
    wh = Warehouse(spark, "shared_facts")
    wh.reset([SONGPLAYS])
    places = [spark.conf.get("spark.sql.warehouse.dir"), str(tmp_path)]
    running = [subprocess.Popen([sys.executable, "-c", APPENDER, *places, str(user)]) for user in (1, 2)]
    assert [process.wait(timeout=300) for process in running] == [0, 0]
    fresh = Warehouse(spark, "shared_facts")
    assert _keys(fresh) == list(range(18))
    assert {row.user_id: row["count"] for row in fresh.read(SONGPLAYS).groupBy("user_id").count().collect()} == {1: 9, 2: 9}


def test_a_killed_write_changes_nothing_and_can_be_repeated(spark, tmp_path):
    wh = Warehouse(spark, "killed")
    wh.append_numbered(SONGPLAYS, _facts(spark, 7), FACTS)
    # The process is killed after its files are complete, just before they become visible.
    script = APPENDER.replace('"shared_facts"', '"killed"').replace(
        "for _ in", "import os, signal\nwh.publish = lambda *given: os.kill(os.getpid(), signal.SIGKILL)\nfor _ in"
    )
    places = [spark.conf.get("spark.sql.warehouse.dir"), str(tmp_path)]
    ended = subprocess.run([sys.executable, "-c", script, *places, "8"], timeout=300, check=False)
    assert ended.returncode == -signal.SIGKILL
    again = Warehouse(spark, "killed")
    assert _keys(again) == [0, 1, 2] and len(again.leftovers("songplays")) == 1
    again.append_numbered(SONGPLAYS, _facts(spark, 8), FACTS)
    keys = _keys(again)
    assert len(set(keys)) == 6 and keys[:3] == [0, 1, 2]


def test_files_added_by_another_run_are_not_added_again(spark):
    Warehouse(spark, "same_files").reset([SONGPLAYS])
    one, two = Warehouse(spark, "same_files"), Warehouse(spark, "same_files")
    for wh in (one, two):
        wh.see("songplays", wh.version("songplays"))
    files = spark.createDataFrame([("a.json",)], "file_path string")
    one.append_numbered(SONGPLAYS, _facts(spark, 1), FACTS, sources=files)
    with pytest.raises(SourcesApplied):
        two.append_numbered(SONGPLAYS, _facts(spark, 1), FACTS, sources=files)
    two.catch_up("songplays")
    assert two.source_files("songplays").count() == 1 and _keys(two) == [0, 1, 2]


def test_changes_made_at_the_same_time_build_on_each_other(spark):
    Warehouse(spark, "both_changes").write(USERS, spark.createDataFrame([(1, "Kim", "Lee", "F", "free")], USERS.schema))

    def rename(column: str) -> None:
        Warehouse(spark, "both_changes").update(USERS, lambda rows: rows.withColumn(column, F.lit("new")))

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(rename, ["first_name", "last_name"]))
    assert [tuple(row) for row in Warehouse(spark, "both_changes").read("users").collect()] == [(1, "new", "new", "F", "free")]


def test_erased_rows_are_in_no_file_that_the_run_wrote(spark):
    wh = Warehouse(spark, "erased")
    for user in (1, 2):
        wh.append_numbered(SONGPLAYS, _facts(spark, user), FACTS)
    wh.update(SONGPLAYS, lambda rows: rows.where("user_id <> 1"))
    assert len(wh.leftovers("songplays")) == 2
    wh.delete_replaced_versions("songplays")
    files = glob.glob(f"{wh.path('songplays').removeprefix('file:')}/**/*.parquet", recursive=True)
    assert files and spark.read.parquet(*files).where("user_id = 1").count() == 0 and not wh.leftovers("songplays")


def test_tables_can_be_named_in_sql(spark):
    wh = Warehouse(spark, "named")
    wh.reset([USERS, SONGPLAYS])
    wh.append_numbered(SONGPLAYS, _facts(spark, 1), FACTS)
    wh.append_numbered(SONGPLAYS, _facts(spark, 2), FACTS)
    assert {row.tablename for row in wh.tables().collect()} == {"users", "songplays"}
    assert spark.sql("SELECT count(*), (SELECT count(*) FROM named.users) FROM named.songplays").first()[:] == (6, 0)
