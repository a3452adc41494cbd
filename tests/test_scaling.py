"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from cartlens import runtime, schemas
from cartlens.operators.landing import ORDER_FILES, parse_records, filter_valid_records
from cartlens.plans.tables import RefreshTables
from cartlens.session import temporary_settings
from cartlens.sources.jdbc import Database
from cartlens.sources.parquet import ParquetExports
from tests.support import data_dir

# AQE skew join thresholds scaled down for test data, in a session without the library's recommended settings.
EAGER_SKEW_HANDLING = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def exports(spark):
    return ParquetExports(spark, data_dir("sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scans_use_price_predicate_pushdown_and_column_pruning(spark, exports, plan_of):
    tables = RefreshTables(spark, exports)
    plan = plan_of(tables.master_with("customer_state", "price"))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(price.*LessThanOrEqual\(price", plan
    )
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    for unused_column in (
        "review_comment_message",
        "freight_value",
        "order_status",
        "product_weight_g",
    ):
        assert unused_column not in read_schemas
    select_read_schemas = " ".join(
        re.findall(
            "ReadSchema: .*", plan_of(tables.master.select("customer_state", "price"))
        )
    )
    assert select_read_schemas.replace("order_status:string,", "") == read_schemas


def test_master_table_deduplicates_without_sorting(spark, exports, plan_of):
    plan = plan_of(RefreshTables(spark, exports).master)
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_filter_valid_records_does_not_repeat_parsing(exports, plan_of):
    records_df = parse_records(exports[schemas.LANDING_FILES], ORDER_FILES)
    regex_call_counts = [
        plan_of(df).count("regexp_extract_all")
        for df in (records_df, filter_valid_records(records_df))
    ]
    assert regex_call_counts == [3, 3]


@pytest.mark.parametrize(
    ("table", "flooded", "number"),
    [
        ("master", "items", "order_item_id"),
        ("master", "payments", "payment_sequential"),
        ("order_lines", "items", "order_item_id"),
        ("customer_lines", "items", "order_item_id"),
    ],
)
def test_skewed_order_join_is_split_across_tasks(
    spark, exports, as_if_large, table, flooded, number
):
    hot_key_rows = 80_000
    sample_row = RefreshTables(spark, exports).master.first()
    tables = RefreshTables(spark, exports)
    source_df = getattr(tables, flooded)
    copied_columns = {"order_id", "product_id", "seller_id", "price"} & {
        *source_df.columns
    }
    skewed_df = spark.range(100, hot_key_rows).select(
        F.col("id").cast("int").alias(number)
    )
    skewed_df = runtime.checkpoint(
        skewed_df.withColumns(
            {name: F.lit(sample_row[name]) for name in copied_columns}
        )
    )
    setattr(tables, flooded, source_df.unionByName(skewed_df, allowMissingColumns=True))
    with temporary_settings(spark, EAGER_SKEW_HANDLING):
        joined_df = runtime.checkpoint(
            getattr(tables, table).withColumn("task", F.spark_partition_id())
        )
    rows_per_task = [
        row_count for _, row_count in joined_df.groupBy("task").count().collect()
    ]
    assert max(rows_per_task) < sum(rows_per_task) / 2


def test_cluster_does_not_fall_back_to_local_resources(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(spark)
    with pytest.raises(RuntimeError, match="embedded database"):
        Database.embedded(spark, str(tmp_path))
