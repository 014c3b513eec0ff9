"""Change detection for incremental loads: distinguish new rows from existing ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, lit


def union_with_new_flag(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Union a batch with the existing rows, setting ``is_new`` to true for the batch rows."""
    return batch_df.withColumn("is_new", lit(True)).unionByName(
        existing_df.withColumn("is_new", lit(False))
    )


def merge_marked_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate ``union_with_new_flag`` output. A row is new only if it did not already exist."""
    return rows.groupBy(rows.drop("is_new").columns).agg(
        bool_and("is_new").alias("is_new")
    )
