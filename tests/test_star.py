"""Star-schema builds against their reference SQL, plus the fact-table laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore.jobs import star as jobs
from encore.operators.constraints import ConstraintViolation
from encore.plans import star
from encore.sources.tables import read_table
from tests.conftest import assert_matches_sql, duck, rows_of, shuffles_of


def _inputs(spark, data_dir):
    return read_table(spark, data_dir, "listen_events"), read_table(spark, data_dir, "song_catalog")


PLANS = [
    ("songplays", lambda e, c: star.songplays(e, c), star.SONGPLAYS_SQL),
    ("users", lambda e, c: star.users(e), star.USERS_SQL),
    ("songs", lambda e, c: star.songs(c), star.SONGS_SQL),
    ("artists", lambda e, c: star.artists(c), star.ARTISTS_SQL),
    ("time", lambda e, c: star.time_dimension(e), star.TIME_SQL),
    ("matched_only", lambda e, c: star.matched_plays(e, c, "inner"), star.SONGPLAYS_MATCHED_SQL),
    ("lookup_ids", lambda e, c: star.lookup_ids(e, c), star.LOOKUP_IDS_SQL),
    ("time_with_key", lambda e, c: star.time_with_key(e), star.TIME_WITH_KEY_SQL),
    ("monday_weekdays", lambda e, c: star.monday_weekdays(e), star.MONDAY_WEEKDAYS_SQL),
]


@pytest.mark.parametrize("name,plan,sql", PLANS, ids=[p[0] for p in PLANS])
def test_plan_matches_reference_sql_on_odd_rows(spark, odd_dir, name, plan, sql):
    assert_matches_sql(plan(*_inputs(spark, odd_dir)), odd_dir, sql)


JOBS = [
    ("build_songplays", star.SONGPLAYS_SQL),
    ("build_users", star.USERS_SQL),
    ("build_songs", star.SONGS_SQL),
    ("build_artists", star.ARTISTS_SQL),
    ("build_time", star.TIME_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_stored_table_matches_reference_sql(spark, small_dir, name, sql):
    assert_matches_sql(getattr(jobs, name)(spark, small_dir), small_dir, sql)


def test_users_job_fails_without_writing_when_a_chosen_name_is_null(spark, small_dir, odd_dir):
    before = jobs.build_users(spark, small_dir, database="neg_dwh")
    assert before.count() > 0
    with pytest.raises(ConstraintViolation, match="users"):
        jobs.build_users(spark, odd_dir, database="neg_dwh")


def test_fact_row_law_and_gapless_ids(spark, small_dir):
    facts = jobs.build_songplays(spark, small_dir)
    n = facts.count()
    ids = facts.agg(F.min("songplay_id"), F.max("songplay_id"), F.countDistinct("songplay_id")).first()
    assert tuple(ids) == (0, n - 1, n)
    con = duck(small_dir)
    law = con.execute("""
        SELECT sum(greatest(1, m)) FROM (
          SELECT (SELECT count(*) FROM song_catalog s WHERE s.title = e.song AND s.artist_name = e.artist) AS m
          FROM listen_events e WHERE page = 'NextSong')""").fetchone()[0]
    assert n == law


def test_sequence_independent_of_partition_count(spark, small_dir):
    from encore.operators.keys import with_sequence

    e, c = _inputs(spark, small_dir)
    rows = star.matched_plays(e, c)
    a = with_sequence(rows, "id", star.FACT_COLUMNS, num_partitions=3).collect()
    b = with_sequence(rows, "id", star.FACT_COLUMNS, num_partitions=11).collect()
    assert sorted(a, key=lambda r: r.id) == sorted(b, key=lambda r: r.id)


def test_songs_fail_on_any_bad_record_not_only_the_chosen_one(spark):
    from encore.jobs import warehouse as wh_of
    from encore.schemas import ARTISTS, SONGS

    # Made-up catalogue rows: SO1 has a second record without a title, AR2 one without a name.
    rows = [(1, "AR1", None, None, "", "Ana", "SO1", "Don't Wait", 200.5, 0),
            (1, "AR1", None, None, "", "Ana", "SO1", None, 200.5, 0),
            (1, "AR2", None, None, None, None, "SO2", "Twin", 12345.5, 2001)]
    catalog = spark.createDataFrame(rows, "num_songs bigint, artist_id string, artist_latitude double, "
                                    "artist_longitude double, artist_location string, artist_name string, "
                                    "song_id string, title string, duration double, year bigint")
    wh = wh_of(spark, "bad_catalog_dwh")
    with pytest.raises(ConstraintViolation, match="title"):
        wh.write(SONGS, star.songs(catalog.where("song_id = 'SO1'")))
    with pytest.raises(Exception, match="duration"):
        wh.write(SONGS, star.songs(catalog.where("song_id = 'SO2'")))
    with pytest.raises(ConstraintViolation, match="artist_name"):
        wh.write(ARTISTS, star.artists(catalog))
    assert wh.row_count("songs") == 0 and wh.row_count("artists") == 0


def test_results_do_not_depend_on_partitions_zone_or_input_order(spark, odd_dir):
    from encore.plans import reports

    def build(events, catalog):
        return (rows_of(star.songplays(events, catalog)), rows_of(star.users(events)),
                rows_of(star.time_with_key(events)), rows_of(reports.sessionize_by_gap(events)))

    e, c = _inputs(spark, odd_dir)
    base = build(e, c)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        shuffled = build(e.orderBy(F.desc("ts"), F.rand(3)), c.orderBy(F.rand(4)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    assert shuffled == base


def test_id_lookups_move_the_plays_once(spark, small_dir, no_broadcast):
    assert shuffles_of(jobs.lookup_song_ids(spark, small_dir), "userAgent") == 1
