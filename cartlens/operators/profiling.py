"""Data profiling: table shape, null counts, duplicates and value distributions."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from cartlens.functions.measures import (
    count_sum,
    top_label_by,
    mean,
    ratio,
    has_variation,
)
from cartlens.operators.ordering import SortKey, top_n
from cartlens.operators.quantiles import double_literal, exact_quantiles
from cartlens.runtime import checkpoint, create_small_df


def aggregate_rows(df: DataFrame, rows: Sequence[dict[str, Column]]) -> DataFrame:
    """Compute several rows of aggregates in one pass. All rows are returned even for empty input."""
    structs = [
        F.struct(*(expr.alias(name) for name, expr in row.items())) for row in rows
    ]
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))


def _columns_of_type(df: DataFrame, data_type: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with the table's row and column counts."""
    return df.agg(
        F.count("*").alias("table_rows"), F.lit(len(df.columns)).alias("table_columns")
    )


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, non-null and null counts, plus the table shape."""
    counts = df.agg(
        F.count("*").alias("table_rows"),
        F.array(*map(F.count, df.columns)).alias("filled"),
    )
    column_name, data_type = (
        F.get(F.lit(list(values)), "index") for values in zip(*df.dtypes)
    )
    return counts.select(
        "*", F.posexplode("filled").alias("index", "non_null_count")
    ).select(
        column_name.alias("column_name"),
        (F.col("index") + 1).alias("position"),
        data_type.alias("data_type"),
        "table_rows",
        F.lit(len(df.columns)).alias("table_columns"),
        "non_null_count",
        (F.col("table_rows") - F.col("non_null_count")).alias("null_count"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Count the nulls in each column."""
    return column_info(df).select("column_name", "null_count")


def describe_numeric(df: DataFrame) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles per numeric column."""
    columns = _columns_of_type(df, NumericType)
    probabilities = {
        "min_value": 0,
        "q1": 0.25,
        "median": 0.5,
        "q3": 0.75,
        "max_value": 1,
    }
    quantiles = exact_quantiles(df, columns, list(probabilities.values()))
    return aggregate_rows(
        df,
        [
            {
                "column_name": F.lit(column),
                "value_count": F.count(column),
                "mean": mean(F.col(column).cast("double")),
                "std": F.stddev_samp(column),
                **dict(zip(probabilities, map(double_literal, quantiles[column]))),
            }
            for column in columns
        ],
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each distinct value of the given string columns, including null."""
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
    )


def describe_strings(df: DataFrame) -> DataFrame:
    """Return the count, exact distinct count, mode and mode frequency per string column."""
    columns = _columns_of_type(df, StringType)
    # Placeholder rows ensure that columns with no values still appear in the output.
    placeholders = create_small_df(
        df.sparkSession,
        [(column, None, 0) for column in columns],
        "column_name string, value string, row_count bigint",
    )
    frequency = F.when(F.isnotnull("value"), F.col("row_count")).otherwise(0)
    return (
        distinct_values(df, columns)
        .unionByName(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("value_count"),
            F.count("value").alias("distinct_count"),
            top_label_by("value", "row_count").alias("top_value"),
            F.max(frequency).alias("top_count"),
        )
    )


def _count_row_occurrences(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """Return one row of duplicate counts, comparing all columns and treating nulls as equal."""
    return _count_row_occurrences(df).agg(
        count_sum("_copies").alias("total_rows"),
        F.count("*").alias("distinct_rows"),
        (count_sum("_copies") - F.count("*")).alias("duplicate_rows"),
        F.zeroifnull(F.max("_copies")).alias("most_copies"),
    )


def null_and_duplicate_counts(df: DataFrame) -> DataFrame:
    """Return one row with the total and duplicate row counts and a map of null counts by column."""
    null_count_exprs = [
        count_sum(F.when(F.isnull(column), F.col("_copies"))) for column in df.columns
    ]
    return _count_row_occurrences(df).agg(
        count_sum("_copies").alias("total_rows"),
        (count_sum("_copies") - F.count("*")).alias("duplicate_rows"),
        F.map_from_arrays(F.lit(df.columns), F.array(*null_count_exprs)).alias(
            "null_counts"
        ),
    )


def preview(df: DataFrame, order_by: SortKey, rows: int = 5) -> DataFrame:
    """Return the first rows by ``order_by``, which is required because DataFrames are unordered."""
    return top_n(df, order_by, rows).select("position", *df.columns)


def histogram(df: DataFrame, column: str, num_bins: int = 10) -> DataFrame:
    """Count values in equal-width bins between the minimum and maximum, including empty bins.

    Bins include their lower edge, and the last bin also includes its upper edge. If all values
    are equal, the range is padded by 0.5 on each side.
    """
    value_counts = checkpoint(df.dropna(subset=column).groupBy(column).count())
    min_value, max_value = value_counts.agg(F.min(column), F.max(column)).first()
    bin_schema = "bin int, lower_edge double, upper_edge double"
    if min_value is None:
        return create_small_df(df.sparkSession, [], f"{bin_schema}, count bigint")

    padding = 0.5 if min_value == max_value else 0.0
    low = float(min_value) - padding
    span = float(max_value - min_value) + 2 * padding
    edges = [low + span * i / num_bins for i in range(num_bins + 1)]
    # Multiply before dividing so that rounding error cannot move integer values off a bin edge.
    bin_number = F.least(
        F.floor((F.col(column) - low) * num_bins / span) + 1, F.lit(num_bins)
    ).cast("int")
    bin_counts = value_counts.groupBy(bin_number.alias("bin")).agg(
        F.sum("count").alias("count")
    )
    all_bins = create_small_df(
        df.sparkSession, zip(range(1, num_bins + 1), edges, edges[1:]), bin_schema
    )
    return all_bins.join(bin_counts, "bin", "left").fillna({"count": 0})


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are non-null."""

    def build_pair_aggregates(name_a: str, name_b: str) -> dict[str, Column]:
        # Sort the pair so that symmetric matrix entries reuse the same aggregates.
        a, b = (F.col(name).cast("double") for name in sorted((name_a, name_b)))
        both_non_null = a.isNotNull() & b.isNotNull()
        # Spark's corr fails on a constant column when ANSI mode is on.
        pearson = ratio(F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b)))
        is_defined = has_variation(F.when(both_non_null, a)) & has_variation(
            F.when(both_non_null, b)
        )
        return {
            "column_a": F.lit(name_a),
            "column_b": F.lit(name_b),
            "pair_rows": F.count_if(both_non_null),
            "correlation": F.when(is_defined, 1.0 if name_a == name_b else pearson),
        }

    return aggregate_rows(
        df, [build_pair_aggregates(*pair) for pair in product(columns, repeat=2)]
    )
