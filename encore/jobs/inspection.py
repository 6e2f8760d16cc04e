"""Inspection jobs over the event log: id parsing, one user's events, ad-hoc SQL, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans import inspection
from encore.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listen_events")


def parse_lenient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct user-id text with its exact 64-bit value."""
    return inspection.parse_lenient_ids(_events(spark, data_dir))


def zero_fill_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids and registrations with missing values as 0, and 0 mapped back to missing."""
    return inspection.zero_fill_ids(_events(spark, data_dir))


def null_compare_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``<> NULL`` mistake (keeps nothing) next to the ``IS NOT NULL`` filter."""
    return inspection.null_compare_filter(_events(spark, data_dir))


def user_events_lookup(spark: SparkSession, data_dir: str, user_id: int = 17) -> DataFrame:
    """Every logged event of one user id, whichever way the id was written."""
    return inspection.user_events(_events(spark, data_dir), user_id)


def first_user_match(spark: SparkSession, data_dir: str, first_name: str | None = None) -> DataFrame:
    """One logged event of a user by first name (default: the alphabetically first logged name)."""
    events = _events(spark, data_dir)
    if first_name is None:
        first_name = events.select(F.min("firstName")).first()[0]
    return inspection.first_user_match(events, first_name)


def adhoc_cte_query(spark: SparkSession, data_dir: str, sql: str = inspection.DEFAULT_ADHOC_SQL) -> DataFrame:
    """Analyst SQL with a named subquery over the staging and star tables (default: plays per user)."""
    return inspection.adhoc_sql(spark, _events(spark, data_dir), read_table(spark, data_dir, "song_catalog"), sql)


def dedupe_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct logged event, with the earliest file it arrived in."""
    return inspection.dedupe_events(_events(spark, data_dir))
