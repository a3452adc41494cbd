"""Helpers for storing intermediate results in shared storage and running Spark jobs concurrently."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial, reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_DIR_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks share the driver's JVM and disk."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the partition count for state whose partitioning is fixed at creation.

    Spark cannot coalesce these partitions later, so local mode caps them at the number of cores.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if is_local_mode(spark):
        return min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return shuffle_partitions


def get_cache_capacity_bytes(spark: SparkSession) -> int:
    """Return the executors' total on-heap storage memory for caching, in bytes."""
    executors = spark._jsc.sc().statusTracker().getExecutorInfos()
    total_bytes = sum(executor.totalOnHeapStorageMemory() for executor in executors)
    driver_bytes = spark._jsc.sc().env().memoryManager().maxOnHeapStorageMemory()
    return total_bytes if is_local_mode(spark) else max(total_bytes - driver_bytes, 0)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that is accessible to all executors and survives executor loss.

    On a cluster, it must be set in ``spark.checkpoint.dir``. Only local mode falls back to a
    temporary directory, which is deleted when the application exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="cartlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/cartlens/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it can be reused even after executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` inside the block and unpersist it on exit."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], Any], at_once: int | None = None
) -> list:
    """Run independent Spark jobs concurrently and return their results in order.

    ``at_once`` optionally limits concurrency. Each job inherits the caller's job group, tags and
    scheduler pool. All jobs finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(at_once or max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently[K, V](
    spark: SparkSession,
    job: Callable[[K], V],
    keys: Iterable[K],
    at_once: int | None = None,
) -> dict[K, V]:
    """Run ``job`` concurrently for each key and return the results by key."""
    keys = list(keys)
    return dict(
        zip(
            keys,
            run_concurrently(
                spark, *(partial(job, key) for key in keys), at_once=at_once
            ),
        )
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame through Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, adding a leading ``label_column`` with each row's source name."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def combine_single_rows(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row, using scalar subqueries instead of joins."""
    subqueries = {
        f"_{index}": df.select(F.struct("*")).scalar()
        for index, df in enumerate(others)
    }
    return first.withColumns(subqueries).select(
        *first.columns, *(f"{name}.*" for name in subqueries)
    )
