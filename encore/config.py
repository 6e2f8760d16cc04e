"""Session settings and shared locations.

The library never invents machine-local scratch space: scratch and checkpoint
data live under ``spark.checkpoint.dir`` (the shared folder a cluster names),
and tables live under ``spark.sql.warehouse.dir``. Both are read from the
session. ``build_session`` is a convenience for command-line runs and tests; on
a cluster the session comes from the platform and only missing settings are
filled in.
"""

from __future__ import annotations

import uuid

from pyspark import SparkConf, SparkContext
from pyspark.java_gateway import launch_gateway
from pyspark.sql import SparkSession

# Settings that keep the plans scalable: adaptive execution re-plans joins and
# partition counts from real shuffle sizes, splits skewed join partitions and
# converts joins to broadcast only when the measured side is small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "true",
    # Streaming state (eight days of events for de-duplication, open sessions,
    # user state) lives in RocksDB off the JVM heap rather than in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "encore", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def application_address(spark: SparkSession) -> dict[str, str]:
    """Environment variables by which Python processes started from here find this session's Spark application."""
    gateway = spark.sparkContext._gateway.gateway_parameters
    return {"PYSPARK_GATEWAY_PORT": str(gateway.port), "PYSPARK_GATEWAY_SECRET": gateway.auth_token}


def join_application(conf: dict | None = None) -> SparkSession:
    """A new session in the Spark application that the environment names (:func:`application_address`).

    Several processes then share its executors. An application of their own would
    take its memory again and could wait for ever for cores that the first one holds.
    """
    gateway = launch_gateway()
    running = gateway.jvm.JavaSparkContext(gateway.jvm.org.apache.spark.SparkContext.getOrCreate())
    context = SparkContext(gateway=gateway, jsc=running, conf=SparkConf(_jconf=running.getConf()))
    sessions = gateway.jvm.org.apache.spark.sql.classic.SparkSession
    first = sessions.getDefaultSession().get()
    session = SparkSession(context, first.newSession(), {**RECOMMENDED_CONF, **(conf or {})})
    sessions.setDefaultSession(first)
    return session


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``, else the SparkContext's checkpoint
    directory. When neither is set, uses ``_checkpoints`` under the session's
    table warehouse, which a cluster keeps on shared storage, never a folder
    that only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        root = f"{warehouse_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and its class of paths."""
    as_path = spark._jvm.org.apache.hadoop.fs.Path
    return as_path(path).getFileSystem(spark._jsc.hadoopConfiguration()), as_path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made and that nothing reads any more."""
    files, as_path = file_system(spark, path)
    files.delete(as_path(path), True)


def warehouse_root(spark: SparkSession) -> str:
    """The session's table warehouse folder."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def default_parallelism(spark: SparkSession) -> int:
    """Partition count for explicitly repartitioned steps: the shuffle partition setting."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
