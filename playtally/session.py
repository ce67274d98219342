"""Spark session configuration. These settings are recommended but not required."""

import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_MIN_ROWS_PER_TASK = 25_000

# Keep streaming state off-heap and checkpoint only each micro-batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Split skewed join partitions, even if that requires an extra shuffle.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

RECOMMENDED_SETTINGS = {
    # Only affects how timestamps are displayed: every calculation uses an explicit time zone.
    "spark.sql.session.timeZone": "UTC",
    **SKEW_SETTINGS,
    **STATE_SETTINGS,
}


def open_session(app_name: str) -> SparkSession:
    """Get or create a session, applying any recommended settings that are not already set."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    for key, value in get_unset_settings(spark, RECOMMENDED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def compute_task_count(spark: SparkSession, num_rows: int, rows_per_task: int) -> int:
    """Return a task count that caps tasks at ``rows_per_task`` and uses spare cores if worthwhile."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, num_rows // _MIN_ROWS_PER_TASK + 1
    )
    return max(parallelism, math.ceil(num_rows / rows_per_task))


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set in the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def with_isolated_session(stream: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind ``stream`` to a cloned session that keeps ``settings`` for the query's lifetime."""
    spark = stream.sparkSession
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    view_name = f"stream_{uuid.uuid4().hex}"
    stream.createGlobalTempView(view_name)
    try:
        return cloned_session.readStream.table(
            f"{cloned_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
