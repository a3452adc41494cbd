"""Revenue, demand and dashboard metrics."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.ml.forecast import backtest_forecast, forecast_demand
from cartlens.operators import baskets, dashboard, demand, revenue
from cartlens.operators.joins import order_lines, with_category
from cartlens.plans import charts
from cartlens.plans.tables import RefreshTables, StudyTables
from cartlens.schemas import ENGLISH_CATEGORY, ITEMS
from cartlens.sources.parquet import ParquetExports


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar month with month-over-month growth."""
    return charts.monthly_growth(StudyTables.from_parquet(spark, data_dir))


def yearly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue, order counts and year-over-year growth from the study master table."""
    master = StudyTables.from_parquet(spark, data_dir).unlabelled_master
    return revenue.revenue_growth(revenue.revenue_by_year(master), "order_year")


def revenue_by_month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate master table revenue by month of year, across all years, to show seasonality."""
    return revenue.revenue_by_month_of_year(
        RefreshTables.from_parquet(spark, data_dir).master
    )


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories (English names) by revenue, with each one's share of the total."""
    categories = revenue.revenue_by_category(
        StudyTables.from_parquet(spark, data_dir).product_lines
    )
    return revenue.rank_by_measure(
        revenue.with_share(categories, "revenue"), "revenue", "category"
    )


def revenue_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top state, city, category, product and seller by revenue in the master table."""
    dimensions = [
        "customer_state",
        "customer_city",
        ENGLISH_CATEGORY,
        "product_id",
        "seller_id",
    ]
    return revenue.revenue_leaders(
        RefreshTables.from_parquet(spark, data_dir).master, dimensions
    )


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, mean line price and distinct order count, without payment or review fan-out."""
    return dashboard.sales_kpis(
        StudyTables.from_parquet(spark, data_dir).customer_lines
    )


def best_and_worst_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten categories by revenue."""
    return charts.categories(StudyTables.from_parquet(spark, data_dir))


def state_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer states by revenue, with each one's share of the total."""
    return charts.states(StudyTables.from_parquet(spark, data_dir))


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approved orders per status, sorted by count descending."""
    return charts.statuses(StudyTables.from_parquet(spark, data_dir))


def payment_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of the study's cleaned payments by payment type."""
    return charts.payment_types(StudyTables.from_parquet(spark, data_dir))


def product_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sold products by revenue, with the cumulative share to show concentration."""
    refresh = RefreshTables.from_parquet(spark, data_dir)
    return revenue.product_ranking(refresh.order_lines, refresh.categories)


def cross_sell_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequently co-purchased products for each product."""
    return baskets.cross_sell(ParquetExports(spark, data_dir)[ITEMS])


def dashboard_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPI cards: revenue, orders, customers, mean values and delivery time."""
    return dashboard.dashboard_cards(RefreshTables.from_parquet(spark, data_dir).master)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard measures for every combination of the year, state and category filters."""
    return dashboard.dashboard_cube(RefreshTables.from_parquet(spark, data_dir).master)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct customer counts by month and state, including rollups."""
    return dashboard.estimated_buyers(
        RefreshTables.from_parquet(spark, data_dir).customer_orders
    )


def _monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    refresh = RefreshTables.from_parquet(spark, data_dir)
    items = with_category(refresh.items, refresh.categories)
    return demand.monthly_demand(order_lines(refresh.orders, items))


def category_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly units and revenue per category, with a moving average."""
    return demand.demand_trend(_monthly_demand(spark, data_dir))


def forecast_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each category's demand forecast, holding out the last three months."""
    return backtest_forecast(_monthly_demand(spark, data_dir))


def demand_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast units and revenue per category for the three months after the data ends."""
    return forecast_demand(_monthly_demand(spark, data_dir))
