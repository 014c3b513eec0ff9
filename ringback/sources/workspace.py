"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. That cuts their lineage, outlives any executor,
and tells the optimizer their true size.
"""

from __future__ import annotations

import io
import tempfile
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

import ringback
from ringback.session import overridden
from ringback.sources.filesystem import (
    create_file,
    folder_until_exit,
    qualify_path,
    remove_managed_folder,
    temporary_folder,
)

# Maximum output partitions a task writes concurrently; beyond this it falls back to sorting.
_MAX_OPEN_PARTITIONS = 8

_scoped_scratch: ContextVar[str | None] = ContextVar("scoped_scratch", default=None)
_application_scratch = cache(folder_until_exit)
_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_apps_with_package: set[str] = set()


@cache
def _create_local_root() -> str:
    return tempfile.mkdtemp(prefix="ringback-")


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] == "local":
        return _create_local_root()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def resolve_output_dir(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared root."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_root(spark)}/{prefix}-{uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context when it exits, rather than at application exit."""
    with temporary_folder(spark, get_shared_root(spark), "scratch") as folder:
        token = _scoped_scratch.set(folder)
        try:
            yield
        finally:
            _scoped_scratch.reset(token)


def materialize(
    df: DataFrame, reader: SparkSession | None = None, rows_per_file: int | None = None
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, using the ``reader`` session if given.

    Setting ``rows_per_file`` lets the table be read with more parallelism than it was written with.
    """
    spark = reader or df.sparkSession
    scratch_dir = _scoped_scratch.get() or _application_scratch(
        spark, get_shared_root(spark)
    )
    path = f"{scratch_dir}/{uuid4().hex}"
    writer = (
        df.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else df.write
    )
    writer.parquet(path, compression="zstd")
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _scratch_paths[materialized_df] = path
    return materialized_df


def materialize_partitioned(df: DataFrame, partition_by: str) -> DataFrame:
    """Like ``materialize``, but partitioned by the low-cardinality column ``partition_by``.

    Filters on that column then benefit from partition pruning.
    """
    spark = df.sparkSession
    scratch_dir = _scoped_scratch.get() or _application_scratch(
        spark, get_shared_root(spark)
    )
    path = f"{scratch_dir}/{uuid4().hex}"
    with overridden(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": _MAX_OPEN_PARTITIONS}
    ):
        df.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def release(df: DataFrame) -> None:
    """Delete the scratch table backing a ``materialize`` result. No-op for any other DataFrame."""
    if path := _scratch_paths.pop(df, None):
        remove_managed_folder(df.sparkSession, path)


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple:
    """Return the materialized ``df``, then the metrics observed in the same pass (0 if null)."""
    observation = Observation()
    names = [f"total_{index}" for index in range(len(metrics))]
    aliased_metrics = [metric.alias(name) for metric, name in zip(metrics, names)]
    materialized_df = materialize(df.observe(observation, *aliased_metrics))
    return materialized_df, *(observation.get[name] or 0 for name in names)


def distribute_package(spark: SparkSession) -> None:
    """Ship ringback to the Python workers once per application, so executors need not install it."""
    sc = spark.sparkContext
    package_dir = Path(ringback.__file__).parent
    # If the package is not a directory, it came from an archive that Spark has already distributed.
    if sc.applicationId in _apps_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    path = f"{_application_scratch(spark, get_shared_root(spark))}/ringback-{uuid4().hex}.zip"
    create_file(spark, path, zip_buffer.getvalue())
    sc.addPyFile(qualify_path(spark, path))
    _apps_with_package.add(sc.applicationId)
