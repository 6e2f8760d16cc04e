"""Data-quality jobs over the event log and song catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.plans import quality
from encore.sources.tables import read_table


def constraint_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of rows that would break each NOT NULL and width rule, before any write."""
    return quality.constraint_violations(
        read_table(spark, data_dir, "listen_events"), read_table(spark, data_dir, "song_catalog")
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue keys held by several records."""
    return quality.duplicate_keys(read_table(spark, data_dir, "song_catalog"))


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key uniqueness, fact keys present in dimensions, fact row-count law; all 0 on a correct build."""
    results = quality.integrity_checks(
        read_table(spark, data_dir, "listen_events"), read_table(spark, data_dir, "song_catalog")
    )
    return spark.createDataFrame(results, "check_name string, violations bigint")
