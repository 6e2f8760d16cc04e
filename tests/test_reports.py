"""Reports against their reference SQL on the small table copy with odd rows."""

from __future__ import annotations

import pytest

from encore.jobs import reports as jobs
from encore.plans import reports
from tests.conftest import assert_matches_sql, oracle_rows, rows_of, shuffles_of

CASES = [
    ("top_songs_by_plays", reports.TOP_SONGS_SQL),
    ("top_artists_by_plays", reports.TOP_ARTISTS_SQL),
    ("plays_by_hour", reports.PLAYS_BY_HOUR_SQL),
    ("plays_by_weekday", reports.PLAYS_BY_WEEKDAY_SQL),
    ("plays_by_location", reports.PLAYS_BY_LOCATION_SQL),
    ("plays_by_platform", reports.PLAYS_BY_PLATFORM_SQL),
    ("plays_by_level", reports.PLAYS_BY_LEVEL_SQL),
    ("top_songs_per_day", reports.TOP_SONGS_PER_DAY_SQL),
    ("daily_active_users", reports.DAILY_ACTIVE_USERS_SQL),
    ("weekly_active_users", reports.WEEKLY_ACTIVE_USERS_SQL),
    ("new_users_per_day", reports.NEW_USERS_PER_DAY_SQL),
    ("weekly_cohort_retention", reports.WEEKLY_COHORT_RETENTION_SQL),
    ("listening_time_per_user_day", reports.LISTENING_TIME_SQL),
    ("free_to_paid_conversion", reports.FREE_TO_PAID_SQL),
    ("churned_users", reports.CHURNED_USERS_SQL),
    ("page_funnel", reports.PAGE_FUNNEL_SQL),
    ("user_level_history", reports.USER_LEVEL_HISTORY_SQL),
    ("sessionize_by_gap", reports.SESSIONIZE_BY_GAP_SQL),
    ("session_summary", reports.SESSION_SUMMARY_SQL),
    ("favorite_artist_per_user", reports.FAVORITE_ARTIST_SQL),
    ("late_arrival_report", reports.LATE_ARRIVAL_SQL),
    ("catalog_year_distribution", reports.CATALOG_YEAR_SQL),
    ("songs_never_played", reports.SONGS_NEVER_PLAYED_SQL),
    ("unmatched_plays_report", reports.UNMATCHED_PLAYS_SQL),
    ("match_rate_by_day", reports.MATCH_RATE_SQL),
    ("normalized_song_match", reports.NORMALIZED_MATCH_SQL),
    ("play_length_mismatch", reports.PLAY_LENGTH_MISMATCH_SQL),
    ("artist_conflicts", reports.ARTIST_CONFLICTS_SQL),
    ("play_completion_by_song", reports.PLAY_COMPLETION_SQL),
    ("level_change_events", reports.LEVEL_CHANGE_EVENTS_SQL),
    ("session_length_distribution", reports.SESSION_LENGTH_SQL),
    ("artist_weekly_trend", reports.ARTIST_WEEKLY_TREND_SQL),
    ("listening_concurrency_by_hour", reports.CONCURRENCY_BY_HOUR_SQL),
    ("skip_rate_by_song", reports.SKIP_RATE_SQL),
    ("repeat_listens_by_user", reports.REPEAT_LISTENS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, odd_dir, name, sql):
    assert_matches_sql(getattr(jobs, name)(spark, odd_dir), odd_dir, sql)


def test_gap_sessions_do_not_depend_on_chunk_width(spark, odd_dir):
    from encore.sources.tables import read_table

    events = read_table(spark, odd_dir, "listen_events")
    a = rows_of(reports.sessionize_by_gap(events, chunk_ms=60_000))
    b = rows_of(reports.sessionize_by_gap(events, chunk_ms=86_400_000 * 30))
    assert a == b


def test_level_history_does_not_depend_on_chunk_width(spark, odd_dir):
    from encore.sources.tables import read_table

    events = read_table(spark, odd_dir, "listen_events")
    assert rows_of(reports.user_level_history(events, chunk_ms=60_000)) == rows_of(
        reports.user_level_history(events, chunk_ms=86_400_000 * 30))


def test_approx_listeners_within_five_percent(spark, odd_dir):
    got = {r.song_id: r.listeners for r in jobs.approx_listeners_per_song(spark, odd_dir).collect()}
    exact = dict(oracle_rows(odd_dir, """
        SELECT s.song_id, count(DISTINCT TRY_CAST(regexp_extract(e.userId, '^\\s*([+-]?[0-9]+)(\\.[0-9]*)?\\s*$', 1) AS BIGINT))
        FROM listen_events e JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name
        WHERE e.page = 'NextSong' GROUP BY 1"""))
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_approx_quantiles_within_five_percent(spark, odd_dir):
    got = {r.level: (r.p50, r.p90, r.p99) for r in jobs.approx_play_length_quantiles(spark, odd_dir).collect()}
    exact = {r[0]: r[1:] for r in oracle_rows(odd_dir, """
        SELECT level, quantile_disc(length, 0.5), quantile_disc(length, 0.9), quantile_disc(length, 0.99)
        FROM listen_events WHERE page = 'NextSong' AND length IS NOT NULL GROUP BY level""")}
    assert set(got) == set(exact)
    for level, qs in exact.items():
        assert all(abs(g - e) <= 0.05 * e for g, e in zip(got[level], qs))


def test_heavy_hitters_thresholds(spark, odd_dir):
    got = {(r.song, r.artist): r.plays for r in jobs.approx_top_songs(spark, odd_dir).collect()}
    counts = oracle_rows(odd_dir, """
        SELECT song, artist, count(*) AS n, sum(count(*)) OVER () AS total FROM listen_events
        WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY song, artist""")
    for song, artist, n, total in counts:
        if n >= 0.01 * total:
            assert abs(got[(song, artist)] - n) <= 0.05 * n
        if n < 0.005 * total:
            assert (song, artist) not in got


def test_sample_is_repeatable_and_within_bounds(spark, odd_dir):
    a = rows_of(jobs.sample_plays_by_day(spark, odd_dir, seed=7))
    b = rows_of(jobs.sample_plays_by_day(spark, odd_dir, seed=7))
    assert a == b and len(a) > 0
    per_day = dict(oracle_rows(odd_dir, """
        SELECT CAST(TIMESTAMP '1970-01-01' + to_milliseconds(ts) AS DATE), count(*) FROM listen_events
        WHERE page = 'NextSong' GROUP BY 1"""))
    kept = {}
    for r in jobs.sample_plays_by_day(spark, odd_dir, seed=7).groupBy("day").count().collect():
        kept[r["day"]] = r["count"]
    for day, n in per_day.items():
        assert abs(kept.get(day, 0) - 0.01 * n) <= 4 * (0.01 * 0.99 * n) ** 0.5 + 3


def test_time_range_reads_only_the_window_days(spark, small_dir):
    df = jobs.plays_in_time_range(spark, small_dir, "2022-11-21 00:00:00", "2022-11-22 12:00:00")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "start_date" in plan
    want = oracle_rows(small_dir, f"""
        WITH f AS ({__import__('encore.plans.star', fromlist=['x']).SONGPLAYS_SQL})
        SELECT * FROM f WHERE start_time >= TIMESTAMP '2022-11-21 00:00:00' AND start_time < TIMESTAMP '2022-11-22 12:00:00'""")
    assert rows_of(df) == want


def test_concurrency_on_hand_built_sessions(spark):
    import datetime as dt

    from encore.schemas import RAW_EVENT_DDL

    base = 1_668_416_400_000  # 2022-11-14 09:00 UTC
    minute = 60_000

    def row(user, at):
        # Made-up log rows for the test.
        return ("A", "Logged In", "F", "F", 0, "L", None, "free", None, "PUT", "Home", None, 1, None, 200,
                base + at * minute, None, user, "f")

    rows = [row("1", 60), row("1", 80), row("1", 100),   # 10:00-10:40
            row("2", 100),                               # 10:40, touches user 1's end
            row("3", 110), row("3", 130),                # 10:50-11:10
            row("", 100)]                                # logged out, ignored
    events = spark.createDataFrame(rows, RAW_EVENT_DDL)
    got = {r.hour_start: r.peak_sessions for r in reports.listening_concurrency_by_hour(events).collect()}
    ten = dt.datetime(2022, 11, 14, 10)
    assert got == {ten: 2, ten + dt.timedelta(hours=1): 1}


def test_history_moves_the_facts_once_for_song_and_artist(spark, no_broadcast):
    def table(columns):
        return spark.createDataFrame([], columns)

    history = reports.play_history(
        table("songplay_id bigint, start_time timestamp_ntz, user_id bigint, level string, song_id string, artist_id string, location string"),
        table("user_id bigint, first_name string, last_name string, gender string, level string"),
        table("song_id string, title string, duration decimal(9,5)"), table("artist_id string, name string"),
        table("start_time timestamp_ntz, year int, month int, weekday int"),
    )
    assert shuffles_of(history, "location") == 3
