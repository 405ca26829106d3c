"""Spark session creation and configuration for fareloom jobs."""

import uuid
from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Concurrent writers avoid a sort when a task writes to only a few monthly partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down wide profiling queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "fareloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving master, memory and shuffle partitions to the deployment.

    Every job also accepts an externally created session.
    """
    builder = SparkSession.builder.appName(name)
    return builder.config(map=SETTINGS | dict(settings or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def with_settings(df: DataFrame, settings: Mapping[str, str | int]) -> DataFrame:
    """Bind a batch or streaming DataFrame to a clone of its session with ``settings`` applied."""
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # A micro-batch session also lists static configs, which cannot be set at runtime.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    for key, value in settings.items():
        new_session.conf.set(key, value)
    # Dropping a view uncaches its plan, so add a no-op filter to keep the caller's plan cached.
    df.filter("true").createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
