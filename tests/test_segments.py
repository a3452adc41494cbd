from datetime import datetime
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens import schemas
from cartlens.ml.clusters import NotConvergedError, rfm_clusters
from cartlens.operators import joins, rfm
from cartlens.plans.tables import RefreshTables, StudyTables
from cartlens.queries import customers
from cartlens.schemas import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from tests.support import assert_rows_equal, column, connect, make_export_df, table

LINES_SCHEMA = (
    f"{CUSTOMER_UNIQUE_ID} string, {PURCHASED_AT} timestamp_ntz, price decimal(18,2)"
)


def test_payment_join_fanout_inflates_refresh_metrics_but_not_study_metrics(spark):
    timestamp = "2024-01-01 00:00:00"
    order = {"order_id": "o", "customer_id": "c"}
    item = order | {"product_id": "p", "seller_id": "s"}
    rows = {
        schemas.ORDERS: [
            order | {PURCHASED_AT: timestamp, "order_approved_at": timestamp}
        ],
        schemas.ITEMS: [item | {"order_item_id": n, "price": 10 * n} for n in (1, 2)],
        schemas.PAYMENTS: [
            order | {"payment_sequential": n, "payment_value": 15} for n in (1, 2)
        ],
        schemas.CUSTOMERS: [order | {CUSTOMER_UNIQUE_ID: "ann"}],
        schemas.PRODUCTS: [item],
        schemas.SELLERS: [item],
    }
    exports = {
        name: make_export_df(spark, name, *rows.get(name, []))
        for name in schemas.REFRESH_INPUTS
    }
    assert_rows_equal(
        RefreshTables(spark, exports).segments.select("frequency", "monetary"),
        [(4, 60)],
    )
    assert_rows_equal(
        StudyTables(spark, exports).recommendations.select("frequency", "monetary"),
        [(2, 30)],
    )


def test_segments_change_at_score_thresholds(spark):
    scores_df = table(spark, "score int", *zip([3, 5, 6, 8, 9, 11, 12, 15]))
    segments = column(
        scores_df.withColumn("segment", rfm.segment_for_score(F.col("score"))),
        "segment",
        "score",
    )
    assert (
        segments[::2]
        == segments[1::2]
        == ["Churned", "Needs Attention", "Regular", "Premium"]
    )


@pytest.mark.parametrize(
    ("days", "expected"), [([11, 6, 1], [0, 0.5, 1]), ([4, 4], [None, None])]
)
def test_churn_probability_is_min_max_scaled_recency(spark, days, expected):
    lines_df = table(
        spark,
        LINES_SCHEMA,
        *((f"p{n}", datetime(2024, 1, day), 1) for n, day in enumerate(days)),
    )
    assert (
        column(rfm.rfm_segments(lines_df), "churn_probability", CUSTOMER_UNIQUE_ID)
        == expected
    )


def test_unmapped_segment_gets_null_recommendation(spark):
    segments_df = table(spark, "segment string", ("Premium",), ("Churned",))
    recommendations_df = rfm.recommend_actions(segments_df, {"Churned": "call them"})
    assert_rows_equal(recommendations_df, [("Premium", None), ("Churned", "call them")])


def test_full_outer_join_keeps_unmatched_keys(spark):
    spend_df = table(spark, "k string, a int", ("x", 1))
    visits_df = table(spark, "k string, b int", ("y", 2))
    assert_rows_equal(
        joins.full_outer_join_on_key([spend_df, visits_df], "k"),
        [("x", 1, None), ("y", None, 2)],
    )


def assert_scores_near_their_ranks(rfm_pdf):
    count = len(rfm_pdf)
    rank_tolerance = 0.005 * len(rfm_pdf) + 1

    def to_quintiles(ranks):
        return ranks.clip(1, count).map(
            lambda rank: max(1, ceil(5 * (int(rank) - 1) / (count - 1)))
        )

    rfm_pdf = rfm_pdf.sort_values(CUSTOMER_UNIQUE_ID).astype({"monetary": float})
    rfm_pdf["recency_score"] = 6 - rfm_pdf["recency_score"]
    for metric, tie_method in (
        ("recency", "min"),
        ("frequency", "first"),
        ("monetary", "min"),
    ):
        ranks, scores = (
            rfm_pdf[metric].rank(method=tie_method),
            rfm_pdf[f"{metric}_score"],
        )
        assert scores.between(
            to_quintiles(ranks - int(rank_tolerance)),
            to_quintiles(ranks + int(rank_tolerance)),
        ).all()
        assert scores[ranks.sort_values().index].is_monotonic_increasing
        assert scores.groupby(ranks).nunique().max() == 1


def test_approx_scores_are_within_tolerance_for_many_customers_with_shared_id_prefix(
    spark,
):
    lines_df = spark.range(240_000).select(
        F.concat(F.lit("a-long-shared-prefix-"), F.col("id") % 200_000).alias(
            CUSTOMER_UNIQUE_ID
        ),
        F.date_from_unix_date((F.col("id") * 31 % 700).cast("int"))
        .cast("timestamp_ntz")
        .alias(PURCHASED_AT),
        (F.col("id") * 7919 % 9973).alias("price"),
    )
    assert_scores_near_their_ranks(rfm.approx_rfm_segments(lines_df).toPandas())


def test_frequency_sums_lines_column_only_when_requested(spark):
    totals_df = spark.sql(
        f"SELECT 'p' AS {CUSTOMER_UNIQUE_ID}, order_id, TIMESTAMP_NTZ '2024-01-01' AS {PURCHASED_AT}, 1 AS price, lines "
        "FROM VALUES ('a', 3), ('a', 4), ('b', 5) AS totals(order_id, lines)"
    )
    frequencies = [
        rfm.rfm_metrics(totals_df, mode).first().frequency
        for mode in ("orders", "rows", "lines")
    ]
    assert frequencies == [2, 3, 12]


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 4])
def test_low_cardinality_input_gets_one_cluster_per_distinct_point(
    spark, distinct_points
):
    recencies = [0, 1, 2, 900][:distinct_points] * 9
    rows = [(f"p{i}", "Regular", recency, 1, 5) for i, recency in enumerate(recencies)]
    schema = f"{CUSTOMER_UNIQUE_ID} string, segment string, recency bigint, frequency bigint, monetary bigint"
    clustered_df = rfm_clusters(table(spark, schema, *rows))
    assert clustered_df.select("cluster").distinct().count() == distinct_points
    assert column(clustered_df, "distance") == pytest.approx([0] * len(rows), abs=1e-9)


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("cartlens.ml.clusters._MAX_ITERATIONS", 1)
    monkeypatch.setattr("cartlens.ml.clusters._MAX_STARTS", 2)
    rows = [(f"p{i}", "Regular", i, i % 7, i % 11) for i in range(50)]
    schema = f"{CUSTOMER_UNIQUE_ID} string, segment string, recency bigint, frequency bigint, monetary bigint"
    with pytest.raises(NotConvergedError):
        rfm_clusters(table(spark, schema, *rows))
