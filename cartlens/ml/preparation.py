"""Prepare model inputs from the study's master table: select, impute, encode, split and scale."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.measures import percent, ratio, has_variation
from cartlens.operators.cleaning import fill_numbers
from cartlens.operators.ordering import with_running_aggregates
from cartlens.operators.profiling import aggregate_rows, distinct_values
from cartlens.operators.quantiles import double_literal, exact_medians
from cartlens.runtime import checkpoint
from cartlens.schemas import LINE_KEY, CUSTOMER_UNIQUE_ID
from cartlens.sources.parquet import compact_checkpoint

# The sixteen predictors shared by all models, and the target columns.
NUMERIC_PREDICTORS = (
    "order_year",
    "delivery_time",
    "payment_value",
    "payment_installments",
    "price",
    "freight_value",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
    "review_score",
)
CATEGORICAL_PREDICTORS = (
    "order_status",
    "payment_type",
    "customer_state",
    "seller_state",
    "product_category_name",
)
PREDICTORS = (*NUMERIC_PREDICTORS, *CATEGORICAL_PREDICTORS)
TARGETS = ("churn", "total_order_value", "order_month")

MEDIAN_IMPUTED_COLUMNS = ("delivery_time", "review_score")
SEED = 42
TEST_SHARE = 0.2


@dataclass(frozen=True)
class ModelFrame:
    """Line key, customer ID, predictors and targets per master row, plus the imputation medians."""

    rows: DataFrame
    medians: Mapping[str, float | None]


def build_model_frame(
    master: DataFrame, targets: Sequence[str] = TARGETS
) -> ModelFrame:
    """Select the model columns and impute missing delivery times and review scores with medians."""
    selected = compact_checkpoint(
        master.select(*LINE_KEY, CUSTOMER_UNIQUE_ID, *PREDICTORS, *targets)
    )
    medians = exact_medians(selected, MEDIAN_IMPUTED_COLUMNS)
    return ModelFrame(fill_numbers(selected, medians), medians)


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Remove exact duplicates, recording each row's occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def uniform_draw(key: Sequence[str], seed: int = SEED) -> Column:
    """Hash the key and seed to a deterministic pseudo-random number in [0, 1).

    ``randomSplit`` and ``rand`` depend on partitioning and row order, so a task retry or a different
    cluster size could move rows between the training and test sets.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / 2.0**53


def split_train_test(
    df: DataFrame,
    key: Sequence[str] = LINE_KEY,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add an ``is_test`` flag. Rows with the same key are always assigned to the same split."""
    return df.withColumn("is_test", uniform_draw(key, seed) < test_share)


def label_codes(
    df: DataFrame, columns: Sequence[str] = CATEGORICAL_PREDICTORS
) -> DataFrame:
    """Assign zero-based codes to each column's distinct values in code-point order, nulls last."""
    values = checkpoint(distinct_values(df, columns))
    codes = with_running_aggregates(
        values,
        [F.asc_nulls_last("value")],
        ["column_name"],
        sum_before={"code": F.lit(1)},
    )
    return codes.select("column_name", F.col("code").cast("int"), "value", "row_count")


def label_encode(
    df: DataFrame, codes: DataFrame, columns: Sequence[str] = CATEGORICAL_PREDICTORS
) -> DataFrame:
    """Encode each column using its :func:`label_codes`. Unseen values become null."""
    for column in columns:
        lookup = codes.filter(F.col("column_name") == column).select("value", "code")
        df = (
            df.join(
                lookup.toDF("_value", "_code"),
                F.col(column).eqNullSafe(F.col("_value")),
                "left",
            )
            .withColumn(column, F.col("_code"))
            .drop("_value", "_code")
        )
    return df


def scaling_statistics(
    train_df: DataFrame, columns: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Compute each column's mean and population standard deviation over non-null training values."""
    return aggregate_rows(
        train_df,
        [
            {
                "column_name": F.lit(column),
                "mean": F.avg(F.col(column).cast("double")),
                "deviation": F.when(
                    has_variation(column), F.stddev_pop(column)
                ).otherwise(0.0),
            }
            for column in columns
        ],
    )


def standard_scale(df: DataFrame, statistics: DataFrame) -> DataFrame:
    """Add a ``z_<column>`` z-score per row of ``statistics``. Constant columns are only centred."""
    return df.withColumns(
        {
            f"z_{column}": (F.col(column) - double_literal(mean)) / (stddev or 1.0)
            for column, mean, stddev in statistics.collect()
        }
    )


def balanced_class_weights(df: DataFrame, label: str) -> DataFrame:
    """Compute each class's row count, share, and the sample weight that balances the classes."""
    class_counts = (
        df.filter(F.isnotnull(label))
        .groupBy(label)
        .agg(F.count("*").alias("row_count"))
    )
    global_window = Window.partitionBy()
    total = F.sum("row_count").over(global_window)
    return class_counts.withColumns(
        {
            "share_pct": percent("row_count", total),
            "weight": ratio(
                total, F.count("*").over(global_window) * F.col("row_count")
            ),
        }
    )
