"""Feature drift metrics that indicate when the models need retraining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.measures import count_sum, ratio
from cartlens.ml.preparation import (
    CATEGORICAL_PREDICTORS,
    NUMERIC_PREDICTORS,
    PREDICTORS,
)
from cartlens.operators.ordering import with_running_aggregates
from cartlens.operators.profiling import aggregate_rows
from cartlens.runtime import checkpoint
from cartlens.schemas import PURCHASED_AT

_PERIODS = ("earlier", "recent")


def predictor_drift(master: DataFrame, lookback_days: int = 90) -> DataFrame:
    """Compare each predictor in the data's last ``lookback_days`` with all earlier order lines.

    ``distance`` is exact: the Kolmogorov-Smirnov statistic for numeric predictors and the total
    variation distance for categorical ones. It is null if either period has no values.
    ``unseen_rows`` counts recent order lines whose category is absent from the earlier period.
    """
    order_lines = checkpoint(
        master.dropna(subset=PURCHASED_AT).select(PURCHASED_AT, *PREDICTORS)
    )
    cutoff = order_lines.select(
        F.max(PURCHASED_AT) - F.make_dt_interval(F.lit(lookback_days))
    ).scalar()
    order_lines = order_lines.withColumn(
        "recent", F.col(PURCHASED_AT) > cutoff
    ).withColumn("earlier", ~F.col("recent"))
    totals = checkpoint(_totals(order_lines))

    def value_counts(predictors: tuple[str, ...], value_type: str) -> DataFrame:
        values = [F.col(name).cast(value_type) for name in predictors]
        counts = (
            order_lines.unpivot(list(_PERIODS), values, "feature", "value")
            .dropna(subset="value")
            .groupBy("feature", "value")
            .agg(*(F.count_if(period).alias(period) for period in _PERIODS))
        )
        return counts.join(F.broadcast(totals), "feature")

    prefix_sum_cols = {f"{period}_below": period for period in _PERIODS}
    cumulative_counts = with_running_aggregates(
        value_counts(NUMERIC_PREDICTORS, "double"),
        ["value"],
        ["feature"],
        sum_before=prefix_sum_cols,
    )
    cumulative_counts = cumulative_counts.withColumns(
        {
            period: F.col(period) + F.col(name)
            for name, period in prefix_sum_cols.items()
        }
    )
    abs_diff = F.abs(
        ratio("earlier", "earlier_values") - ratio("recent", "recent_values")
    )
    unseen_count = count_sum(F.when(F.col("earlier") == 0, F.col("recent")))
    distances = (
        value_counts(CATEGORICAL_PREDICTORS, "string")
        .groupBy("feature")
        .agg((F.sum(abs_diff) / 2).alias("distance"), unseen_count.alias("unseen_rows"))
        .unionByName(
            cumulative_counts.groupBy("feature").agg(F.max(abs_diff).alias("distance")),
            allowMissingColumns=True,
        )
    )
    is_categorical = F.col("feature").isin(*CATEGORICAL_PREDICTORS)
    report = totals.join(distances, "feature", "left")
    return report.withColumn(
        "unseen_rows", F.when(is_categorical, F.zeroifnull("unseen_rows"))
    )


def _totals(order_lines: DataFrame) -> DataFrame:
    """Return one row per predictor with its non-null and null counts in each period."""
    predicates = {"values": F.isnotnull, "nulls": F.isnull}
    row_exprs = [
        {"feature": F.lit(name)}
        | {
            f"{period}_{kind}": F.count_if(F.col(period) & predicates[kind](name))
            for kind in predicates
            for period in _PERIODS
        }
        for name in PREDICTORS
    ]
    return aggregate_rows(order_lines, row_exprs)
