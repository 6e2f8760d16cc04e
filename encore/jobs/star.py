"""Jobs that build and store the star schema from the event log and song catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.jobs import warehouse
from encore.plans import star
from encore.schemas import ARTISTS, SONGPLAYS, SONGS, TIME, USERS
from encore.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listen_events")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_catalog")


def build_songplays(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Write the song-play fact table; fails without writing on a NULL user, level or time."""
    wh = warehouse(spark, database)
    star.store_songplays(wh, _events(spark, data_dir), _catalog(spark, data_dir))
    return wh.read(SONGPLAYS.name)


def build_users(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Write the user dimension from each user's latest event."""
    wh = warehouse(spark, database)
    wh.write(USERS, star.users(_events(spark, data_dir)))
    return wh.read(USERS.name)


def build_songs(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Write the song dimension, one row per song id."""
    wh = warehouse(spark, database)
    wh.write(SONGS, star.songs(_catalog(spark, data_dir)))
    return wh.read(SONGS.name)


def build_artists(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Write the artist dimension, one row per artist id."""
    wh = warehouse(spark, database)
    wh.write(ARTISTS, star.artists(_catalog(spark, data_dir)))
    return wh.read(ARTISTS.name)


def build_time(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Write the time dimension, one row per distinct event millisecond."""
    wh = warehouse(spark, database)
    wh.write(TIME, star.time_dimension(_events(spark, data_dir)))
    return wh.read(TIME.name)


def songplays_matched_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays that match the catalogue, with song and artist ids (inner join)."""
    return star.matched_plays(_events(spark, data_dir), _catalog(spark, data_dir), "inner")


def lookup_song_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One artist id and one song id per play by name lookups; plays never multiply."""
    return star.lookup_ids(_events(spark, data_dir), _catalog(spark, data_dir))


def time_with_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time dimension with an integer key numbering its rows from 1."""
    return star.time_with_key(_events(spark, data_dir))


def songplays_with_time_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact rows with the integer key of their row in the time dimension."""
    events = _events(spark, data_dir)
    return star.with_time_id(star.songplays(events, _catalog(spark, data_dir)), star.time_with_key(events))


def time_parts_monday_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday-0 weekday of every distinct event time."""
    return star.monday_weekdays(_events(spark, data_dir))
