"""Parquet readers for the exports and writers for job results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartlens.runtime import checkpoint, new_scratch_path
from cartlens.schemas import SCHEMAS
from cartlens.sources.files import Location


class ParquetExports(dict[str, DataFrame]):
    """The exports in a directory, keyed by table name. Each ``<name>.parquet`` is loaded on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__()
        self._spark = spark
        self._folder = data_dir

    def __missing__(self, name: str) -> DataFrame:
        df = self._spark.read.schema(SCHEMAS[name]).parquet(
            f"{self._folder}/{name}.parquet"
        )
        return self.setdefault(name, df)


def read_with_matching_schema(df: DataFrame, path: str) -> DataFrame:
    """Read the table at ``path`` using the schema and column order of ``df``."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def compact_checkpoint(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but stored as compressed, columnar Parquet. Partitioning is not preserved."""
    return replace_table(df, new_scratch_path(df.sparkSession, "rows"))


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    (
        df.hint("rebalance", *partition_by)
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(path, mode="overwrite", partitionBy=list(partition_by))
    )


def append_new_rows(
    df: DataFrame, path: str, key: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append rows whose key is not already in the table, and return the full table.

    The append is idempotent: rerunning it adds no duplicates and completes an interrupted write.
    """
    new_rows = df
    if Location(df.sparkSession, path).exists():
        existing_keys = read_with_matching_schema(df, path).select(*key)
        new_rows = checkpoint(
            df.join(existing_keys, list(key), "left_anti").select(*df.columns)
        )
        if new_rows.isEmpty():
            return read_with_matching_schema(df, path)
    new_rows.write.parquet(path, mode="append", partitionBy=list(partition_by))
    return read_with_matching_schema(df, path)
