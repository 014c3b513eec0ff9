"""Run streaming queries that write each micro-batch to batch tables exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from ringback.operators.sizing import rows_per_task, scoped_partition_sizing
from ringback.session import get_shuffle_partitions
from ringback.sources.filesystem import create_marker, glob_names
from ringback.sources.workspace import materialize, scratch_scope

Sink = Callable[[DataFrame, str], object]

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_stream(
    stream_df: DataFrame,
    sink: Sink,
    base_dir: str,
    stream_name: str,
    poll_seconds: int | None,
) -> None:
    """Pass the new or updated rows of each micro-batch to ``sink`` until the stream terminates.

    The sink also receives a batch label that is stable across replays after a failure. Batch tables
    skip labels they have already committed, so a sink that writes with the label is exactly-once.
    A new checkpoint would reuse labels, so a directory only accepts a stream's original checkpoint.
    Partition counts scale with batch size, so a backlog produces more tasks rather than larger ones.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = stream_df.sparkSession
        _bind_to_checkpoint(spark, base_dir, stream_name)
        # Materialize first: a sink may read the batch zero or many times, but state must update once.
        with scratch_scope(batch_df.sparkSession):
            observation = Observation()
            observed_df = batch_df.observe(observation, count("*").alias("rows"))
            materialized_df = materialize(
                observed_df, reader=spark, rows_per_file=rows_per_task(spark)
            )
            with scoped_partition_sizing(spark, observation.get["rows"]):
                sink(materialized_df, f"{stream_name}-{batch_id}")

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{base_dir}/checkpoints/{stream_name}")
        .foreachBatch(process_batch)
    )
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    with _use_default_conf(stream_df.sparkSession):
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _bind_to_checkpoint(spark: SparkSession, base_dir: str, stream_name: str) -> None:
    marker_name = (
        f"{stream_name}.{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
    )
    existing_markers = glob_names(spark, f"{base_dir}/_streams/{stream_name}.*")
    if not existing_markers:
        create_marker(spark, f"{base_dir}/_streams/{marker_name}")
    elif existing_markers != [marker_name]:
        raise RuntimeError(
            f"the checkpoint {base_dir}/checkpoints/{stream_name} was lost or replaced; "
            "restore it, or start the stream in a new folder"
        )


@contextmanager
def _use_default_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for config keys that the session has not set."""
    defaults = {
        # Per-pair state grows too large for the JVM heap.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Spark would otherwise start one task for each new file, just to look up its size.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_shuffle_partitions(
            spark
        ),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
