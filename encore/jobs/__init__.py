"""Named jobs. Each takes ``(spark, data_dir, **parameters)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Jobs that write
tables use the warehouse database named by the session setting
``encore.database`` (default ``music_dwh``).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from encore.plans.warehouse import Warehouse


def warehouse(spark: SparkSession, database: str | None = None) -> Warehouse:
    return Warehouse(spark, database or spark.conf.get("encore.database", "music_dwh"))
