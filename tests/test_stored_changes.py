"""Jobs that fill, correct, clean and summarise stored tables, and reports that join them."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from encore.jobs import incremental as jobs
from encore.jobs import reports, star as star_jobs
from encore.plans import  star
from encore.plans.reports import REPEAT_LISTENS_BY_TIER_SQL
from encore.schemas import RAW_EVENT_DDL, STAGING_SONGS
from encore.sources.tables import read_table
from tests.conftest import assert_matches_sql, oracle_rows, rows_of


def _plays(spark, rows):
    """Log rows of made-up plays: userId, ts, level, song, artist."""
    known = spark.createDataFrame(rows, "userId string, ts bigint, level string, song string, artist string")
    filled = known.withColumns({"page": F.lit("NextSong"), "file_path": F.lit("new.json")})
    names = [part.split() for part in RAW_EVENT_DDL.split(", ")]
    return filled.select(*[F.col(n) if n in filled.columns else F.lit(None).cast(t).alias(n) for n, t in names])


def _songs(spark, rows):
    """Catalogue records of made-up songs: song_id, artist_id, title, artist_name."""
    known = spark.createDataFrame(rows, "song_id string, artist_id string, title string, artist_name string")
    return known.select(*[F.col(n) if n in known.columns else F.lit(None).cast(t).alias(n) for n, t in STAGING_SONGS.columns])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_repeat_listens_by_tier(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(reports.repeat_listens_by_tier(spark, data_dir), data_dir, REPEAT_LISTENS_BY_TIER_SQL)


def test_facts_carry_their_time_id(spark, small_dir):
    assert_matches_sql(star_jobs.songplays_with_time_id(spark, small_dir), small_dir, star.SONGPLAYS_WITH_TIME_ID_SQL)


def test_play_history_shows_the_stored_song_of_every_fact_row(spark, small_dir):
    output = os.path.join(tempfile.mkdtemp(prefix="encore-history-"), "history")
    history = rows_of(reports.export_play_history(spark, small_dir, output).select("songplay_id", "title", "month"))
    want = oracle_rows(small_dir, f"""
        SELECT songplay_id, title, CAST(month(start_time) AS INTEGER)
        FROM ({star.SONGPLAYS_SQL}) f LEFT JOIN ({star.SONGS_SQL}) s USING (song_id)""")
    assert history == want
    assert "year=2022" in os.listdir(output)


def test_monthly_backfill_gives_the_same_facts_with_later_months_numbered_first(spark, small_dir):
    got = jobs.backfill_songplays_by_month(spark, small_dir).orderBy("songplay_id").collect()
    assert [r.songplay_id for r in got] == list(range(len(got)))
    months = [(r.start_time.year, r.start_time.month) for r in got]
    assert months == sorted(months, reverse=True)
    want = oracle_rows(small_dir, f"SELECT * EXCLUDE (songplay_id) FROM ({star.SONGPLAYS_SQL})")
    assert sorted((tuple(r)[1:] for r in got), key=repr) == want


def test_cancelled_users_leave_every_table_and_file(spark, small_dir):
    counts = {r.table_name: (r.rows_before, r.rows_after) for r in jobs.erase_cancelled_users(spark, small_dir).collect()}
    gone = f"SELECT DISTINCT {star.USER_ID_SQL} FROM listen_events WHERE page = 'Cancellation Confirmation'"
    want = oracle_rows(small_dir, f"""
        SELECT count(*), count(*) FILTER ({star.USER_ID_SQL} IS NULL OR {star.USER_ID_SQL} NOT IN ({gone})) FROM listen_events""")
    assert counts["staging_events"] == want[0]
    assert all(after < before for before, after in counts.values())


def test_redelivered_files_give_the_facts_of_all_present_files(spark, small_dir):
    facts = jobs.replace_redelivered_log_files(spark, small_dir)
    log, files = read_table(spark, small_dir, "listen_events"), read_table(spark, small_dir, "log_lines")
    kept = star.matched_plays(log.join(files, "file_path", "left_anti"), read_table(spark, small_dir, "song_catalog"))
    new = star.matched_plays(jobs.new_log_rows(spark, small_dir), read_table(spark, small_dir, "song_catalog"))
    assert rows_of(facts.drop("songplay_id")) == rows_of(kept.unionByName(new))
