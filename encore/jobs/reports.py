"""Report jobs over the event log (``listen_events``) and song catalogue (``song_catalog``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import scratch_path
from encore.jobs import warehouse
from encore.plans import reports, star
from encore.schemas import SONGPLAYS
from encore.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listen_events")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_catalog")


def top_songs_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most played catalogue songs on the fact rows."""
    return reports.top_songs(_events(spark, data_dir), _catalog(spark, data_dir))


def top_artists_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most played catalogue artists on the fact rows."""
    return reports.top_artists(_events(spark, data_dir), _catalog(spark, data_dir))


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per hour of the day."""
    return reports.plays_by_hour(_events(spark, data_dir), _catalog(spark, data_dir))


def plays_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per day of the week, Sunday 0."""
    return reports.plays_by_weekday(_events(spark, data_dir), _catalog(spark, data_dir))


def plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners and matched plays per subscription tier."""
    return reports.plays_by_level(_events(spark, data_dir), _catalog(spark, data_dir))


def plays_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per logged location string."""
    return reports.plays_by_location(_events(spark, data_dir), _catalog(spark, data_dir))


def plays_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per client platform."""
    return reports.plays_by_platform(_events(spark, data_dir), _catalog(spark, data_dir))


def top_songs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most played catalogue songs of each day."""
    return reports.top_songs_per_day(_events(spark, data_dir), _catalog(spark, data_dir))


def approx_listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct listeners per catalogue song."""
    return reports.approx_listeners_per_song(_events(spark, data_dir), _catalog(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users and events per UTC day."""
    return reports.daily_active_users(_events(spark, data_dir))


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active and paying users per ISO week."""
    return reports.weekly_active_users(_events(spark, data_dir))


def new_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users seen for the first time, per day."""
    return reports.new_users_per_day(_events(spark, data_dir))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users per first-seen weekly cohort and week offset."""
    return reports.weekly_cohort_retention(_events(spark, data_dir))


def listening_time_per_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and seconds listened per user and day."""
    return reports.listening_time_per_user_day(_events(spark, data_dir))


def free_to_paid_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users first seen on the free tier who submitted an upgrade."""
    return reports.free_to_paid_conversion(_events(spark, data_dir))


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who confirmed a cancellation, when, at which tier, and how much they played."""
    return reports.churned_users(_events(spark, data_dir))


def page_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users reaching Home, then a play, then the upgrade page, then a submitted upgrade."""
    return reports.page_funnel(_events(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's subscription tier as validity intervals."""
    return reports.user_level_history(_events(spark, data_dir))


def sessionize_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions rebuilt by a 30-minute inactivity gap."""
    return reports.sessionize_by_gap(_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per logged session id."""
    return reports.session_summary(_events(spark, data_dir))


def favorite_artist_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most played artist."""
    return reports.favorite_artist_per_user(_events(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events delivered in a file of a later day than their own."""
    return reports.late_arrival_report(_events(spark, data_dir))


def approx_play_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of played length per tier."""
    return reports.approx_play_length_quantiles(_events(spark, data_dir))


def approx_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs with at least one percent of all plays."""
    return reports.approx_top_songs(_events(spark, data_dir))


def sample_plays_by_day(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A repeatable one-percent sample of plays, with their day."""
    return reports.sample_plays_by_day(_events(spark, data_dir), seed=seed)


def catalog_year_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue songs and records per release decade."""
    return reports.catalog_year_distribution(_catalog(spark, data_dir))


def songs_never_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue songs no play matched."""
    return reports.songs_never_played(_events(spark, data_dir), _catalog(spark, data_dir))


def unmatched_plays_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played (song, artist) pairs missing from the catalogue, with plays and listeners."""
    return reports.unmatched_plays_report(_events(spark, data_dir), _catalog(spark, data_dir))


def match_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of plays that find their song in the catalogue."""
    return reports.match_rate_by_day(_events(spark, data_dir), _catalog(spark, data_dir))


def normalized_song_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays matched exactly and after loose normalisation of titles and names."""
    return reports.normalized_song_match(_events(spark, data_dir), _catalog(spark, data_dir))


def play_length_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched plays whose length differs from the catalogue duration by over a second."""
    return reports.play_length_mismatch(_events(spark, data_dir), _catalog(spark, data_dir))


def artist_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists described differently by different catalogue records."""
    return reports.artist_conflicts(_catalog(spark, data_dir))


def plays_in_time_range(
    spark: SparkSession,
    data_dir: str,
    from_time: dt.datetime | str | None = None,
    to_time: dt.datetime | str | None = None,
) -> DataFrame:
    """Stored fact rows of a time window; only the days of the window are read.

    Without bounds, the window is the second week of the log (seven days from
    the day after the first week of its first event).
    """
    wh = warehouse(spark)
    wh.write(SONGPLAYS, star.songplays(_events(spark, data_dir), read_table(spark, data_dir, "song_catalog")), time_clustered=True)
    stored = wh.read_dated(SONGPLAYS)
    if from_time is None or to_time is None:
        first = _events(spark, data_dir).select(F.min("ts")).first()[0]
        start = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=first)
        from_time = dt.datetime.combine(start.date(), dt.time()) + dt.timedelta(days=7)
        to_time = from_time + dt.timedelta(days=7)
    return reports.plays_in_time_range(stored, from_time, to_time)


def play_completion_by_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue song, the share of matched plays that reach 95% of its duration."""
    return reports.play_completion_by_song(_events(spark, data_dir), _catalog(spark, data_dir))


def level_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upgrade and downgrade: user, from level, to level, when."""
    return reports.level_change_events(_events(spark, data_dir))


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap sessions, their events and plays per session-length bucket."""
    return reports.session_length_distribution(_events(spark, data_dir))


def artist_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per catalogue artist and week, with the change from the previous week."""
    return reports.artist_weekly_trend(_events(spark, data_dir), _catalog(spark, data_dir))


def listening_concurrency_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clock hour, the greatest number of listening sessions open at once."""
    return reports.listening_concurrency_by_hour(_events(spark, data_dir))


def skip_rate_by_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per played song, the share of plays the listener left within 30 seconds for another."""
    return reports.skip_rate_by_song(_events(spark, data_dir))


def repeat_listens_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, plays and same-day replays of a song already played."""
    return reports.repeat_listens_by_user(_events(spark, data_dir))


def repeat_listens_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscription tier at the time of play, plays and same-day replays."""
    return reports.repeat_listens_by_tier(_events(spark, data_dir))


def export_play_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """A readable play history in monthly files under ``output`` (default: a new folder in the checkpoint folder)."""
    events, catalog = _events(spark, data_dir), read_table(spark, data_dir, "song_catalog")
    history = reports.play_history(
        star.songplays(events, catalog), star.users(events), star.songs(catalog), star.artists(catalog),
        star.time_dimension(events),
    )
    return reports.write_monthly(history, output or scratch_path(spark, "play-history"))
