"""Small DataFrames built from literal rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Like ``createDataFrame``, but built in the JVM so that no Python worker is needed."""
    row_type = StructType.fromDDL(schema)
    structs = [struct(*map(lit, row)).cast(row_type) for row in rows]
    row_array = array(*structs).cast(ArrayType(row_type))
    df = spark.range(1, numPartitions=1).select(inline(row_array))
    # The limit lets the optimizer drop joins and unions with an empty table.
    return df if rows else df.limit(0)
