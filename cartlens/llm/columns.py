"""Column expressions and small DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.batches import ID_TYPE
from cartlens.sources.files import scratch_folder
from cartlens.sources.parquet import replace_table


def text_or_empty(text_col: str) -> Column:
    """Cast a column to string, replacing null with an empty string and malformed UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(text_col).cast("string")), F.lit(""))


def in_fold(key: str, fold: int, num_folds: int = 5) -> Column:
    """Check whether the CRC-32 of the key as a string, modulo ``num_folds``, is ``fold``. False for null keys."""
    return (F.crc32(F.col(key).cast("string")) % num_folds).eqNullSafe(fold)


def token_count(ids: str) -> Column:
    """Count the token IDs packed into each value of a binary column."""
    return (F.octet_length(ids) / ID_TYPE.itemsize).cast("long")


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often it is referenced."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def constant_array(values: Iterable[int]) -> Column:
    """Build an integer array as a single constant, since ``lit`` would create one expression per element."""
    return F.from_json(
        F.lit(json.dumps([int(value) for value in values])), "array<bigint>"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Generate a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    return next(
        candidate
        for suffix in count()
        if (candidate := f"_{name}{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The struct is passed through ``explode`` so that Spark does not inline an expensive expression
    into every downstream filter that references one of its fields.
    """
    temp_col = unique_column_name(df, "fields")
    exploded_df = df.select("*", F.explode(F.array(struct_col)).alias(temp_col))
    return (
        exploded_df.drop(*exploded_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def materialize_union(dfs: Iterable[DataFrame], path: str) -> DataFrame:
    """Write DataFrames with the same schema sequentially to a new directory and read back their union."""
    written_dfs = [replace_table(df, f"{path}/{index}") for index, df in enumerate(dfs)]
    return (
        written_dfs[0]
        .sparkSession.read.schema(written_dfs[0].schema)
        .parquet(path, recursiveFileLookup=True)
    )


@contextmanager
def scratch_tables(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to shared storage and reads it back. Files are deleted on exit."""
    table_ids = count()
    with scratch_folder(spark, label) as scratch_dir:
        yield lambda df: replace_table(df, f"{scratch_dir}/{next(table_ids)}")
