"""Helpers for data skew and low parallelism that Spark does not handle automatically."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prepare_for_skew_join(aggregated_df: DataFrame, join_key: str) -> DataFrame:
    """Prepare a DataFrame just aggregated on ``join_key`` for a join where that key may be skewed.

    Spark splits a skewed join only if both sides come directly from a shuffle, but it would normally
    reuse the aggregation's partitioning. Rewriting the key as an equivalent expression forces
    another shuffle of the smaller, aggregated side.
    """
    return aggregated_df.withColumn(
        join_key, F.when(F.isnotnull(join_key), F.col(join_key))
    )


def ensure_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition by ``partition_key`` before expensive per-row work if there are too few input files."""
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_key)
        if 0 < len(df.inputFiles()) < parallelism
        else df
    )
