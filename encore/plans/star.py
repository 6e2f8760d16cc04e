"""Star-schema builds: the song-play fact table and the four dimensions.

Inputs are the event log and the song catalogue with the types a JSON reader
gives them (user ids as text, lengths and durations as doubles) or as the
typed staging tables hold them; every build converts what it needs itself.

Scale notes. Plays are matched to the catalogue with an equi-join on
(title, artist name); Spark sizes both sides and picks broadcast or a
sort-merge join, and adaptive execution splits a skewed partition (a
much-played song) across tasks. The dimensions reduce to one row per key with
partial aggregates, so no task ever holds every row of a hot user or artist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.config import discard, scratch_path
from encore.functions import calendar_parts, epoch_ms_to_timestamp, user_id, weekday_monday0
from encore.operators.constraints import GUARD_MARKER, guard
from encore.operators.keys import with_sequence
from encore.operators.relational import filter_equals, first_per_key
from encore.plans.warehouse import Warehouse
from encore.schemas import SONGPLAYS

FACT_COLUMNS = [c for c, _ in SONGPLAYS.columns if c != "songplay_id"]


def plays(events: DataFrame) -> DataFrame:
    """Song plays: log rows on the 'NextSong' page."""
    return filter_equals(events, "page", "NextSong")


def match_condition(play: DataFrame, song: DataFrame) -> Column:
    """A catalogue record matches a play on exact title and artist name."""
    return (play["song"] == song["title"]) & (play["artist"] == song["artist_name"])


def play_columns(played: DataFrame, *extra: str | Column) -> DataFrame:
    """Log rows in the fact table's columns, ``extra`` columns standing where its song and artist ids are."""
    return played.select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        user_id("userId").alias("user_id"),
        F.col("level"),
        *extra,
        F.col("sessionId").cast("int").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
    )


def _fact_projection(joined: DataFrame) -> DataFrame:
    return play_columns(joined, "song_id", "artist_id")


def _play_columns(events: DataFrame) -> DataFrame:
    return plays(events).select("ts", "userId", "level", "song", "artist", "sessionId", "location", "userAgent")


def _catalogue_keys(catalog: DataFrame) -> DataFrame:
    return catalog.select("title", "artist_name", "song_id", "artist_id")


def matched_plays(events: DataFrame, catalog: DataFrame, how: str = "left") -> DataFrame:
    """Fact rows without key: one per (play, matching record), or per unmatched play.

    ``how='left'`` keeps unmatched plays with NULL ids; ``how='inner'`` keeps
    matched plays only. Repeated plays and records multiply rows.
    """
    p = _play_columns(events)
    s = _catalogue_keys(catalog)
    return _fact_projection(p.join(s, match_condition(p, s), how))


def newly_matched(events: DataFrame, catalog: DataFrame, arrived: DataFrame) -> DataFrame:
    """Fact rows without a match that plays had by ``catalog`` and lose by the records that ``arrived``."""
    p, known, new = _play_columns(events), _catalogue_keys(catalog), _catalogue_keys(arrived)
    changed = p.join(new, match_condition(p, new), "left_semi").join(known, match_condition(p, known), "left_anti")
    return play_columns(changed, F.lit(None).cast("string").alias("song_id"), F.lit(None).cast("string").alias("artist_id"))


def songplays(events: DataFrame, catalog: DataFrame, start: int | Column = 0, folder: str | None = None) -> DataFrame:
    """The fact table, ``songplay_id`` numbering rows from ``start`` in column order (see :func:`with_sequence`)."""
    return with_sequence(matched_plays(events, catalog, "left"), "songplay_id", FACT_COLUMNS, start=start, folder=folder)


def store_songplays(wh: Warehouse, events: DataFrame, catalog: DataFrame, mode: str = "overwrite") -> None:
    """Write the fact table; with ``mode='append'`` its keys continue after the largest stored one."""
    if mode == "append":
        wh.append_numbered(SONGPLAYS, matched_plays(events, catalog), FACT_COLUMNS)
        return
    folder = scratch_path(wh.spark, "songplays")
    try:
        wh.write(SONGPLAYS, songplays(events, catalog, folder=folder), time_clustered=True)
    finally:
        discard(wh.spark, folder)


def with_time_id(facts: DataFrame, keyed_times: DataFrame) -> DataFrame:
    """Fact rows with the ``time_id`` of their start time in a time dimension made by :func:`time_with_key`."""
    return facts.join(keyed_times.select("start_time", "time_id"), "start_time", "left").select(*facts.columns, "time_id")


def lookup_ids(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays with one artist id (by name) and one song id (by title and that artist id).

    Each lookup table holds one row per lookup key (the smallest id), so a play
    is never multiplied. The ids are looked up once per song and artist played,
    so that the plays themselves are moved for one join only.
    """
    p = _play_columns(events)
    artist_by_name = catalog.groupBy(F.col("artist_name").alias("_name")).agg(F.min("artist_id").alias("artist_id"))
    song_by_title = catalog.groupBy(
        F.col("title").alias("_title"), F.col("artist_id").alias("_aid")
    ).agg(F.min("song_id").alias("song_id"))
    played = p.select(F.col("song").alias("_song"), F.col("artist").alias("_artist")).distinct()
    with_artist = played.join(artist_by_name, F.col("_artist") == F.col("_name"), "left")
    ids = with_artist.join(
        song_by_title, (F.col("_song") == F.col("_title")) & (F.col("artist_id") == F.col("_aid")), "left"
    ).select("_song", "_artist", "song_id", "artist_id")
    return _fact_projection(p.join(ids, F.col("song").eqNullSafe(F.col("_song")) & F.col("artist").eqNullSafe(F.col("_artist")), "left"))


USER_ORDER = [("ts", "desc"), ("first_name", "asc"), ("last_name", "asc"), ("gender", "asc"), ("level", "asc")]


def user_candidates(events: DataFrame) -> DataFrame:
    """Rows that may describe a user: ``user_id, ts, first_name, last_name, gender, level``."""
    return events.select(
        user_id("userId").alias("user_id"),
        F.col("ts"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        F.col("gender"),
        F.col("level"),
    ).where(F.col("user_id").isNotNull())


def latest_user_rows(candidates: DataFrame) -> DataFrame:
    """Each user's latest candidate row (greatest ts; ties by names, gender, level, NULLs last), ts kept."""
    return first_per_key(candidates, ["user_id"], USER_ORDER)


def users(events: DataFrame) -> DataFrame:
    """One row per user from the user's latest event on any page.

    Ties on ``ts`` go to the first row by first name, last name, gender and
    level, ascending with NULLs last.
    """
    return latest_user_rows(user_candidates(events)).select("user_id", "first_name", "last_name", "gender", "level")


MAX_DURATION = 10_000


def songs(catalog: DataFrame) -> DataFrame:
    """One row per song id, every value from one record (the first by the other columns).

    Every record is checked, not only the chosen one: a NULL song id, title,
    artist id or duration, or a duration of 10000 seconds or more, fails the
    job that evaluates the result.
    """
    checked = guard(catalog.select("song_id", "title", "artist_id", "year", "duration"), "song_catalog",
                    ["song_id", "title", "artist_id", "duration"])
    too_long = F.raise_error(F.lit(f"{GUARD_MARKER}: song_catalog.duration of {MAX_DURATION} or more"))
    rows = checked.select(
        "song_id", "title", "artist_id", F.col("year").cast("int").alias("year"),
        F.when(F.col("duration") >= MAX_DURATION, too_long).otherwise(F.col("duration"))
        .cast("decimal(9,5)").alias("duration"),
    )
    return first_per_key(rows, ["song_id"], [("title", "asc"), ("artist_id", "asc"), ("year", "asc"), ("duration", "asc")])


def artists(catalog: DataFrame) -> DataFrame:
    """One row per artist id, every value from one record (the first by the other columns).

    A NULL artist id or name in any record fails the job that evaluates the result.
    """
    checked = guard(
        catalog.select("artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"),
        "song_catalog", ["artist_id", "artist_name"],
    )
    rows = checked.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").cast("decimal(5,2)").alias("latitude"),
        F.col("artist_longitude").cast("decimal(5,2)").alias("longitude"),
    )
    return first_per_key(rows, ["artist_id"], [("name", "asc"), ("location", "asc"), ("latitude", "asc"), ("longitude", "asc")])


def time_dimension(events: DataFrame) -> DataFrame:
    """Calendar parts of every distinct event millisecond, all pages included."""
    moments = events.select("ts").distinct()
    start_time = epoch_ms_to_timestamp("ts").alias("start_time")
    return moments.select(start_time).select("start_time", *calendar_parts("start_time"))


def time_with_key(events: DataFrame) -> DataFrame:
    """The time dimension with ``time_id`` numbering its rows from 1 by start time."""
    keyed = with_sequence(time_dimension(events), "time_id", ["start_time"], start=1)
    return keyed.select(F.col("time_id").cast("int").alias("time_id"), *[c for c in keyed.columns if c != "time_id"])


def monday_weekdays(events: DataFrame) -> DataFrame:
    """Monday-0 day of the week for every distinct event time."""
    moments = events.select("ts").distinct().select(epoch_ms_to_timestamp("ts").alias("start_time"))
    return moments.select("start_time", weekday_monday0("start_time").alias("weekday"))


# Reference SQL (DuckDB dialect) over the raw tables listen_events and
# song_catalog, stating what each build returns. Tests run it next to the
# Spark plans.

USER_ID_SQL = r"TRY_CAST(regexp_extract(userId, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS BIGINT)"
START_TIME_SQL = "(TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(ts))"

MATCHED_PLAYS_SQL = f"""
SELECT {START_TIME_SQL} AS start_time, {USER_ID_SQL} AS user_id, e.level, s.song_id, s.artist_id,
       CAST(e.sessionId AS INTEGER) AS session_id, e.location, e.userAgent AS user_agent
FROM listen_events e {{join}} song_catalog s ON e.song = s.title AND e.artist = s.artist_name
WHERE e.page = 'NextSong'
"""

SONGPLAYS_SQL = f"""
WITH f AS ({MATCHED_PLAYS_SQL.format(join='LEFT JOIN')})
SELECT CAST(row_number() OVER (ORDER BY start_time NULLS LAST, user_id NULLS LAST, level NULLS LAST,
         song_id NULLS LAST, artist_id NULLS LAST, session_id NULLS LAST, location NULLS LAST,
         user_agent NULLS LAST) - 1 AS BIGINT) AS songplay_id, *
FROM f
"""

SONGPLAYS_MATCHED_SQL = MATCHED_PLAYS_SQL.format(join="JOIN")

LOOKUP_IDS_SQL = f"""
WITH a AS (SELECT artist_name, min(artist_id) AS artist_id FROM song_catalog GROUP BY artist_name),
     t AS (SELECT title, artist_id, min(song_id) AS song_id FROM song_catalog GROUP BY title, artist_id)
SELECT {START_TIME_SQL} AS start_time, {USER_ID_SQL} AS user_id, e.level, t.song_id, a.artist_id,
       CAST(e.sessionId AS INTEGER) AS session_id, e.location, e.userAgent AS user_agent
FROM listen_events e
LEFT JOIN a ON e.artist = a.artist_name
LEFT JOIN t ON e.song = t.title AND a.artist_id = t.artist_id
WHERE e.page = 'NextSong'
"""

USERS_SQL = f"""
WITH r AS (
  SELECT {USER_ID_SQL} AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         row_number() OVER (PARTITION BY {USER_ID_SQL} ORDER BY ts DESC NULLS LAST, firstName NULLS LAST,
                            lastName NULLS LAST, gender NULLS LAST, level NULLS LAST) AS rn
  FROM listen_events WHERE {USER_ID_SQL} IS NOT NULL)
SELECT user_id, first_name, last_name, gender, level FROM r WHERE rn = 1
"""

SONGS_SQL = """
WITH r AS (
  SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
         CAST(CAST(duration AS VARCHAR) AS DECIMAL(9,5)) AS duration FROM song_catalog),
n AS (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY title NULLS LAST, artist_id NULLS LAST,
                                   year NULLS LAST, duration NULLS LAST) AS rn FROM r)
SELECT song_id, title, artist_id, year, duration FROM n WHERE rn = 1
"""

ARTISTS_SQL = """
WITH r AS (
  SELECT artist_id, artist_name AS name, artist_location AS location,
         CAST(CAST(artist_latitude AS VARCHAR) AS DECIMAL(5,2)) AS latitude,
         CAST(CAST(artist_longitude AS VARCHAR) AS DECIMAL(5,2)) AS longitude FROM song_catalog),
n AS (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY name NULLS LAST, location NULLS LAST,
                                   latitude NULLS LAST, longitude NULLS LAST) AS rn FROM r)
SELECT artist_id, name, location, latitude, longitude FROM n WHERE rn = 1
"""

TIME_PARTS_SQL = """
  CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
  CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
  CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
"""

TIME_SQL = f"""
WITH t AS (SELECT DISTINCT {START_TIME_SQL} AS start_time FROM listen_events)
SELECT start_time, {TIME_PARTS_SQL} FROM t
"""

TIME_WITH_KEY_SQL = f"""
WITH t AS (SELECT DISTINCT {START_TIME_SQL} AS start_time FROM listen_events)
SELECT CAST(row_number() OVER (ORDER BY start_time) AS INTEGER) AS time_id, start_time, {TIME_PARTS_SQL} FROM t
"""

SONGPLAYS_WITH_TIME_ID_SQL = f"""
SELECT f.*, t.time_id FROM ({SONGPLAYS_SQL}) f JOIN ({TIME_WITH_KEY_SQL}) t USING (start_time)
"""

MONDAY_WEEKDAYS_SQL = f"""
WITH t AS (SELECT DISTINCT {START_TIME_SQL} AS start_time FROM listen_events)
SELECT start_time, CAST(isodow(start_time) - 1 AS INTEGER) AS weekday FROM t
"""
