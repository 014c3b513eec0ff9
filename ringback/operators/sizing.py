"""Size partitions to bound the number of rows per task, regardless of input size.

A sort or hash table holds all rows of its task. The session's partition count does not scale with
the data, and Spark sizes input splits and coalesced partitions by compressed bytes, which are very
few per call record. Large stages therefore derive their partition count from their row count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from ringback.session import overridden, get_shuffle_partitions

# Session setting: approximate maximum number of rows per task in large stages.
TASK_ROWS_SETTING = "spark.ringback.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000

# A low estimate of the size of a call record in a compressed shuffle.
_SHUFFLED_BYTES_PER_ROW = 20


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows that a task should sort or group."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_partition_count(spark: SparkSession, row_count: float) -> int:
    """Return the number of partitions needed for ``row_count`` rows.

    Counts above one are rounded up to full task waves so that no core is left idle.
    """
    num_tasks = math.ceil(row_count / rows_per_task(spark))
    if num_tasks <= 1:
        return 1
    parallelism = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return math.ceil(num_tasks / parallelism) * parallelism


def repartition_by_key(
    df: DataFrame, key: Sequence[str], row_count: float
) -> DataFrame:
    """Repartition about ``row_count`` rows by key.

    Spark chooses the partition count if the rows fit in one task.
    """
    num_partitions = get_partition_count(df.sparkSession, row_count)
    return (
        df.repartition(num_partitions, *key)
        if num_partitions > 1
        else df.repartition(*key)
    )


def repartition_evenly(df: DataFrame, row_count: float) -> DataFrame:
    """Repartition about ``row_count`` rows evenly, even if they all come from one input split."""
    num_partitions = get_partition_count(df.sparkSession, row_count)
    if num_partitions == 1:
        return df
    # Hash the input partition ID too, so that identical rows do not all end up in one partition.
    tagged_df = df.withColumn("_origin", spark_partition_id())
    return tagged_df.repartition(num_partitions, *tagged_df.columns).drop("_origin")


def scoped_partition_sizing(
    spark: SparkSession, row_count: float
) -> AbstractContextManager[None]:
    """Size the scans, aggregations and joins inside a ``with`` block for ``row_count`` rows.

    Unlike ``repartition_by_key``, this preserves partial aggregation and broadcast joins, but it
    has no effect on DataFrames evaluated after the block exits.
    """
    num_partitions = get_partition_count(spark, row_count)
    if num_partitions == 1:
        return overridden(spark, {})
    partition_bytes = rows_per_task(spark) * _SHUFFLED_BYTES_PER_ROW
    return overridden(
        spark,
        {
            "spark.sql.files.minPartitionNum": max(
                num_partitions, spark.sparkContext.defaultParallelism
            ),
            "spark.sql.shuffle.partitions": max(
                num_partitions, get_shuffle_partitions(spark)
            ),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        },
    )
