"""SparkSession setup for the CLI. Jobs also accept any user-provided session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Extract files are tiny and call rows compress well, so even small partitions are expensive.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Reuse generated code across iterations and micro-batches, which rerun the same stages.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, applying ``settings`` on top of the ``spark-submit`` config."""
    merged_conf = {**_SPARK_CONF, **(settings or {})}
    return (
        SparkSession.builder.appName("ringback").config(map=merged_conf).getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which jobs use as their parallelism."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, int | str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
