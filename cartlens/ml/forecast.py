"""Demand forecasts per category.

A single category's monthly series is too short and noisy to model on its own. The forecast is
top-down instead: a linear trend is fitted to the market's monthly totals, then allocated by each
category's market share in the same season of earlier years.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.measures import ratio
from cartlens.functions.times import month_label
from cartlens.runtime import checkpoint

_MEASURES = ("units", "revenue")

# Weights of past months in a category's share: the same calendar month, adjacent months, and all
# others. The last weight keeps shares defined for histories shorter than a year.
_SEASON_WEIGHTS = (1.0, 0.5, 0.02)


def forecast_demand(history: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast units and revenue per category for the ``horizon`` months after the history.

    ``history`` is a :func:`~cartlens.operators.demand.monthly_demand` table.
    """
    totals = [
        F.sum(measure).cast("double").alias(f"market_{measure}")
        for measure in _MEASURES
    ]
    market = history.groupBy("month").agg(*totals)
    market_trends = market.select(
        F.struct(
            F.max("month").alias("last_month"),
            *(
                _linear_trend(F.col(f"market_{measure}")).alias(measure)
                for measure in _MEASURES
            ),
        )
    )
    last_month = F.col("outlook.last_month")
    target = F.col("target")
    month_distance = F.least(
        F.pmod(target - F.col("month"), 12), F.pmod(F.col("month") - target, 12)
    )
    weight = F.get(
        F.lit(list(_SEASON_WEIGHTS)),
        F.least(month_distance, F.lit(len(_SEASON_WEIGHTS) - 1)),
    )

    def forecast_measure(measure: str) -> Column:
        trend = F.col(f"outlook.{measure}")
        market_size = F.max(trend["intercept"] + trend["slope"] * target)
        share = ratio(
            F.sum(weight * F.col(measure)), F.sum(weight * F.col(f"market_{measure}"))
        )
        return F.greatest(market_size * share, F.lit(0.0)).alias(f"forecast_{measure}")

    return (
        history.join(market, "month")
        .withColumn("outlook", market_trends.scalar())
        .withColumn(
            "target", F.explode(F.sequence(last_month + 1, last_month + horizon))
        )
        .groupBy("category", month_label(target).alias("year_month"))
        .agg(*map(forecast_measure, _MEASURES))
    )


def _linear_trend(total: Column) -> Column:
    """Fit a least-squares trend, treating months without sales as missing data in the export."""
    observed = F.when(F.col("market_units") > 0, total)
    month = F.col("month")
    return F.struct(
        F.zeroifnull(F.regr_slope(observed, month)).alias("slope"),
        F.coalesce(F.regr_intercept(observed, month), F.avg(observed)).alias(
            "intercept"
        ),
    )


def backtest_forecast(demand: DataFrame, horizon: int = 3) -> DataFrame:
    """Hold out the last ``horizon`` months and join their actuals to forecasts from earlier months."""
    demand = checkpoint(demand)
    cutoff = demand.agg(F.max("month") - horizon).first()[0]
    forecasts = forecast_demand(demand.filter(F.col("month") <= F.lit(cutoff)), horizon)
    actuals = demand.select(
        "category", month_label(F.col("month")).alias("year_month"), *_MEASURES
    )
    return actuals.join(forecasts, ["category", "year_month"])
