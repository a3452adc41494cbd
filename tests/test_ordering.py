import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from cartlens.operators import ordering
from tests.support import assert_rows_equal, column, table

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "label string, id int, amount bigint"


@pytest.fixture(scope="module")
def rows():
    """Generate skewed rows: about half with one hot key, a quarter with a null key, the rest in small groups."""
    rng = random.Random(3)
    labels = [
        rng.choice(["hot", "hot", None, f"g{rng.randrange(60)}"]) for _ in range(800)
    ]
    return [
        (label, row_id, rng.randrange(-5, 20)) for row_id, label in enumerate(labels)
    ]


def test_global_row_numbers_follow_sort_order(spark, rows):
    numbered_df = ordering.with_global_row_number(
        table(spark, SCHEMA, *rows), [F.desc("amount"), "id"]
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[1]))
    assert_rows_equal(
        numbered_df,
        [(*row, position) for position, row in enumerate(sorted_rows, start=1)],
    )


def test_unique_rank_breaks_ties_by_key(spark):
    df = table(spark, "person string, frequency int", ("b", 1), ("a", 1), ("c", 1))
    assert column(
        ordering.with_unique_rank(df, "frequency", "person"), "person", "rank"
    ) == list("abc")


def test_ties_share_a_rank(spark, rows):
    ranked_df = ordering.with_descending_rank(table(spark, SCHEMA, *rows), "amount")
    assert_rows_equal(
        ranked_df,
        [(*row, 1 + sum(other[2] > row[2] for other in rows)) for row in rows],
    )


def test_running_aggregates_span_range_partitions_of_skewed_group(spark, rows):
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: str(row[0])), lambda row: row[0]
    ):
        group_rows = list(group)
        amounts = [amount for *_, amount in group_rows]
        expected += [
            (
                *row,
                sum(amounts[:index]),
                max(amounts[:index], default=None),
                sum(amounts),
            )
            for index, row in enumerate(group_rows)
        ]
    result_df = ordering.with_running_aggregates(
        table(spark, SCHEMA, *rows),
        ["id"],
        ["label"],
        sum_before={"before": "amount"},
        max_before={"peak": "amount"},
        sum_overall={"total": "amount"},
    )
    assert_rows_equal(result_df, expected)


def test_skewed_group_is_split_across_partitions(spark):
    skewed_df = spark.range(4_000).withColumn("label", F.lit("hot"))
    result_df = ordering.with_running_aggregates(
        skewed_df, ["id"], ["label"], sum_before={"before": "id"}
    )
    partition_stats_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max("before")
    )
    assert max(partition.rows for partition in partition_stats_df.collect()) < 2_000


def test_top_n_per_group(spark):
    df = table(spark, SCHEMA, ("a", 1, 5), ("a", 2, 9), ("a", 3, 9), ("b", 4, 0))
    top_n_df = ordering.top_n_per_group(df, ["label"], [F.desc("amount"), "id"], 2)
    assert_rows_equal(top_n_df.select("id", "position"), [(2, 1), (3, 2), (4, 1)])
