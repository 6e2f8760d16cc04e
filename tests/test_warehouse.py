"""ETL run and restart, warehouse operations, quality checks and incremental merges."""

from __future__ import annotations

import datetime as dt
import glob
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F
from encore.jobs import incremental as inc_jobs
from encore.jobs import inspection as insp_jobs
from encore.jobs import quality as quality_jobs
from encore.jobs import warehouse
from encore.operators.constraints import ConstraintViolation
from encore.plans import inspection, quality, star
from encore.plans.warehouse import Warehouse
from encore.schemas import LOAD_ERRORS, SONGPLAYS, USERS
from encore.sources.ranges import FileKeys, file_ranges, key_index, read_by_key_ranges
from tests.conftest import assert_matches_sql, rows_of

SEVEN = ["staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time"]


def test_key_ranges_read_every_file_once(spark):
    people = spark.range(9000).selectExpr("id AS user_id", "'Kim' AS first_name", "'Lee' AS last_name", "'F' AS gender", "'free' AS level")
    folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/key ranges"
    people.repartitionByRange(12, "user_id").write.mode("overwrite").parquet(folder)
    stored = spark.read.parquet(folder)
    parts = file_ranges(key_index(stored, "user_id"), 8)
    assert len(parts) in (6, 7, 8) and sorted(file.path for part in parts for file in part) == sorted(map(unquote, stored.inputFiles()))
    assert all(max(f.high for f in one) < min(f.low for f in two) for one, two in zip(parts, parts[1:]))
    assert rows_of(read_by_key_ranges(stored, "user_id")) == rows_of(people)
    assert read_by_key_ranges(stored.where("user_id < 0"), "user_id").count() == 0
    mixed = [FileKeys("a", 5, 1, 9), FileKeys("b", 5, 2, 3), FileKeys("c", 5, 4, 12), FileKeys("d", 5, 13, 14), FileKeys("e", 1, None, None)]
    assert [[file.path for file in part] for part in file_ranges(mixed, 4)] == [["e", "a", "b", "c"], ["d"]]


@pytest.mark.parametrize("name,sql", [
    ("constraint_violation_report", quality.CONSTRAINT_VIOLATIONS_SQL),
    ("duplicate_key_report", quality.DUPLICATE_KEYS_SQL),
])
def test_quality_reports_match_reference_sql(spark, odd_dir, name, sql):
    assert_matches_sql(getattr(quality_jobs, name)(spark, odd_dir), odd_dir, sql)


def test_star_integrity_is_clean(spark, odd_dir):
    checks = {r.check_name: r.violations for r in quality_jobs.star_integrity_check(spark, odd_dir).collect()}
    assert len(checks) == 10 and all(v == 0 for v in checks.values()), checks


@pytest.mark.parametrize("name,sql", [
    ("parse_lenient_ids", inspection.PARSE_LENIENT_IDS_SQL),
    ("zero_fill_ids", inspection.ZERO_FILL_IDS_SQL),
    ("null_compare_filter", inspection.NULL_COMPARE_SQL),
    ("user_events_lookup", inspection.USER_EVENTS_SQL),
    ("dedupe_staging_events", inspection.DEDUPE_EVENTS_SQL),
])
def test_inspection_matches_reference_sql(spark, odd_dir, name, sql):
    assert_matches_sql(getattr(insp_jobs, name)(spark, odd_dir), odd_dir, sql)


def test_adhoc_sql_matches_reference(spark, small_dir):
    assert_matches_sql(insp_jobs.adhoc_cte_query(spark, small_dir), small_dir, inspection.ADHOC_SQL_ORACLE)


def test_first_user_match_returns_a_row_of_that_name(spark, odd_dir):
    rows = insp_jobs.first_user_match(spark, odd_dir, first_name="Satorsa").collect()
    assert len(rows) <= 1 and all(r.firstName == "Satorsa" for r in rows)
    assert insp_jobs.first_user_match(spark, odd_dir, first_name="no such name").count() == 0
    assert insp_jobs.first_user_match(spark, odd_dir).count() == 1


def test_user_upsert_equals_rebuild_over_both_sources(spark, small_dir):
    from encore.sources.tables import read_table

    got = rows_of(inc_jobs.upsert_users(spark, small_dir))
    raw = read_table(spark, small_dir, "listen_events")
    new = inc_jobs.new_log_rows(spark, small_dir)
    both = star.user_candidates(raw).unionByName(star.user_candidates(new))
    want = rows_of(star.latest_user_rows(both).drop("ts"))
    assert got == want


def test_song_delivery_replaces_and_adds(spark, small_dir):
    from encore.sources.tables import read_table

    got = {r.song_id: r for r in inc_jobs.merge_song_delivery(spark, small_dir).collect()}
    delivered = {r.song_id: r for r in star.songs(inc_jobs.delivered_songs(spark, small_dir).where("song_id is not null")).collect()}
    existing = {r.song_id: r for r in star.songs(read_table(spark, small_dir, "song_catalog")).collect()}
    assert set(got) == set(delivered) | set(existing)
    for k, r in got.items():
        assert r == (delivered[k] if k in delivered else existing[k])


def test_star_integrity_matches_reference_sql(spark, small_dir):
    assert_matches_sql(quality_jobs.star_integrity_check(spark, small_dir), small_dir, quality.STAR_INTEGRITY_SQL)


def test_rerunning_a_load_does_not_repeat_its_refused_records(spark, odd_dir):
    from encore.plans import loading
    from encore.schemas import STAGING_SONGS

    wh = warehouse(spark, "rerun_dwh")
    docs = spark.read.parquet(f"{odd_dir}/song_files.parquet")
    events = loading.parse_event_lines(spark.read.parquet(f"{odd_dir}/log_lines.parquet"), loading.json_paths_of(None))
    from encore.schemas import STAGING_EVENTS

    loading.stage(wh, STAGING_EVENTS, events, max_rejects=None)
    for _ in range(2):
        parsed = loading.parse_song_documents(docs)
        refused = loading.stage(wh, STAGING_SONGS, parsed, max_rejects=None)
    stored = wh.system().read(LOAD_ERRORS)
    assert stored.where("source = 'songs'").count() == refused > 0
    assert stored.where("source = 'events'").count() > 0


def test_broken_keys_are_counted(spark):
    facts = spark.sql("SELECT * FROM VALUES (1L, 5L), (1L, 6L), (2L, 6L), (3L, NULL), (NULL, 5L) AS t(songplay_id, user_id)")
    users = spark.sql("SELECT * FROM VALUES (5L), (5L), (5L), (7L), (NULL), (NULL) AS t(user_id)")
    found = {row.check_name: row.violations for row in quality.key_violations(facts, {"user_id": users}).collect()}
    assert found == {"songplay_id_unique": 2, "user_id_unique": 4, "fact_user_in_users": 2}


def _user(number: int, last_name: str | None = "Lee") -> tuple:
    return number, "Kim", last_name, "F", "free"


def test_refused_rebuild_leaves_the_table_as_it_was(spark):
    wh = Warehouse(spark, "refused_rebuild")
    wh.write(USERS, spark.createDataFrame([_user(1), _user(2)], USERS.schema))
    with pytest.raises(ConstraintViolation):
        wh.write(USERS, spark.createDataFrame([_user(3, None)], USERS.schema))
    assert {row.user_id for row in wh.read("users").collect()} == {1, 2}
    assert {row.user_id for row in Warehouse(spark, "refused_rebuild").read("users").collect()} == {1, 2}


def test_runs_side_by_side_read_their_own_versions(spark):
    def run(number: int) -> set[int]:
        wh = Warehouse(spark, "side_by_side")
        for _ in range(3):
            wh.reset([USERS])
            wh.write(USERS, spark.createDataFrame([_user(number)], USERS.schema))
            wh.write(USERS, spark.createDataFrame([_user(number + 100)], USERS.schema), mode="append")
        return {row.user_id for row in wh.read("users").collect()}

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(run, range(1, 5))) == [{number, number + 100} for number in range(1, 5)]


def test_drop_deletes_the_files_of_the_table(spark):
    wh = Warehouse(spark, "dropped")
    wh.write(USERS, spark.createDataFrame([_user(1)], USERS.schema))
    stored = f"{wh.path('users').removeprefix('file:')}/**/*.parquet"
    assert glob.glob(stored, recursive=True)
    wh.drop(USERS)
    assert not glob.glob(stored, recursive=True) and not wh.exists("users")


def test_insert_select_without_the_fact_key_continues_it(spark):
    wh = Warehouse(spark, "generated_key")
    columns = [name for name in SONGPLAYS.column_names if name != "songplay_id"]
    day = dt.datetime(2023, 1, 5, 12)
    values = {"start_time": day, "user_id": 7, "level": "free", "session_id": 3}
    rows = [tuple(values.get(name) for name in columns)] * 2
    wh.insert_values(SONGPLAYS, rows, columns)
    wh.insert_values(SONGPLAYS, rows, columns)
    assert sorted(row.songplay_id for row in wh.read("songplays").collect()) == [0, 1, 2, 3]
