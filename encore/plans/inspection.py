"""Inspection queries: id parsing, lookups of one user's events, ad-hoc SQL, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import fill_null_int, lenient_int, sentinel_to_null, truncate_to_long, user_id
from encore.operators.relational import first_match
from encore.plans import star
from encore.plans.star import USER_ID_SQL
from encore.plans.warehouse import dealt_out
from encore.schemas import EVENT_COLUMNS


def parse_lenient_ids(events: DataFrame) -> DataFrame:
    """Each distinct user-id text with its exact integer value."""
    texts = events.select(F.col("userId").alias("user_id_text")).distinct()
    return texts.select("user_id_text", lenient_int("user_id_text").alias("user_id"))


def zero_fill_ids(events: DataFrame) -> DataFrame:
    """Missing user ids and registrations as 0, and 0 mapped back to missing."""
    filled = events.select(
        fill_null_int(lenient_int("userId")).alias("user_id_filled"),
        fill_null_int(truncate_to_long("registration")).alias("registration_filled"),
    )
    return filled.select(
        "user_id_filled", "registration_filled",
        sentinel_to_null(F.col("user_id_filled")).alias("user_id_restored"),
        sentinel_to_null(F.col("registration_filled")).alias("registration_restored"),
    )


def null_compare_filter(events: DataFrame) -> DataFrame:
    """Rows kept by ``user id <> NULL`` (none, under three-valued logic) next to ``IS NOT NULL``."""
    uid = user_id("userId")
    return events.agg(
        F.count_if(uid != F.lit(None)).alias("null_compare_rows"),
        F.count_if(uid.isNotNull()).alias("not_null_rows"),
    )


def user_events(events: DataFrame, uid: int) -> DataFrame:
    """Every event of one user, whichever way the id was written ('17', '17.0', ...).

    The digits of the id must appear in the text, a test Parquet readers
    evaluate during the scan; the exact integer test runs on what passes.
    """
    digits = str(abs(int(uid)))
    return events.where(F.col("userId").contains(digits)).where(user_id("userId") == F.lit(uid))


def first_user_match(events: DataFrame, first_name: str) -> DataFrame:
    """One event of a user with this exact first name (the scan stops at the first hit)."""
    return first_match(events, F.col("firstName") == F.lit(first_name))


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per distinct event (all 18 columns, NULLs equal), with its earliest file path.

    Copies meet in one task by their columns that compare as they are stored, which floating-point ones do not.
    """
    exact = [name for name, kind in events.select(*EVENT_COLUMNS).dtypes if kind not in ("double", "float")]
    return dealt_out(events, *exact).groupBy(*EVENT_COLUMNS).agg(F.min("file_path").alias("file_path"))


DEFAULT_ADHOC_SQL = """
WITH plays_per_user AS (
    SELECT user_id, count(*) AS plays, count(song_id) AS matched_plays
    FROM songplays
    GROUP BY user_id
)
SELECT u.user_id, u.first_name, u.last_name, u.level, p.plays, p.matched_plays
FROM plays_per_user p JOIN users u ON u.user_id = p.user_id
"""


def register_views(spark: SparkSession, events: DataFrame, catalog: DataFrame) -> None:
    """Temporary views of the staging and star tables, for analysts' SQL."""
    events.drop("file_path").createOrReplaceTempView("staging_events")
    catalog.createOrReplaceTempView("staging_songs")
    star.songplays(events, catalog).createOrReplaceTempView("songplays")
    star.users(events).createOrReplaceTempView("users")
    star.songs(catalog).createOrReplaceTempView("songs")
    star.artists(catalog).createOrReplaceTempView("artists")
    star.time_dimension(events).createOrReplaceTempView("time")


def adhoc_sql(spark: SparkSession, events: DataFrame, catalog: DataFrame, sql: str = DEFAULT_ADHOC_SQL) -> DataFrame:
    """Run analyst SQL (CTEs welcome) over views of the staging and star tables."""
    register_views(spark, events, catalog)
    return spark.sql(sql)


PARSE_LENIENT_IDS_SQL = f"""
SELECT userId AS user_id_text, {USER_ID_SQL} AS user_id FROM (SELECT DISTINCT userId FROM listen_events)
"""

ZERO_FILL_IDS_SQL = f"""
WITH f AS (SELECT coalesce({USER_ID_SQL}, 0) AS user_id_filled,
                  coalesce(CAST(trunc(registration) AS BIGINT), 0) AS registration_filled FROM listen_events)
SELECT user_id_filled, registration_filled, nullif(user_id_filled, 0) AS user_id_restored,
       nullif(registration_filled, 0) AS registration_restored FROM f
"""

NULL_COMPARE_SQL = f"""
SELECT count(*) FILTER (WHERE {USER_ID_SQL} <> NULL) AS null_compare_rows,
       count(*) FILTER (WHERE {USER_ID_SQL} IS NOT NULL) AS not_null_rows FROM listen_events
"""

USER_EVENTS_SQL = f"SELECT * FROM listen_events WHERE {USER_ID_SQL} = 17"

DEDUPE_EVENTS_SQL = f"""
SELECT {", ".join(EVENT_COLUMNS)}, min(file_path) AS file_path FROM listen_events GROUP BY ALL
"""

ADHOC_SQL_ORACLE = f"""
WITH songplays AS ({star.MATCHED_PLAYS_SQL.format(join='LEFT JOIN')}),
users AS ({star.USERS_SQL}),
plays_per_user AS (SELECT user_id, count(*) AS plays, count(song_id) AS matched_plays FROM songplays GROUP BY user_id)
SELECT u.user_id, u.first_name, u.last_name, u.level, p.plays, p.matched_plays
FROM plays_per_user p JOIN users u ON u.user_id = p.user_id
"""
