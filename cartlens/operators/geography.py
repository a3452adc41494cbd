"""Zip code prefix coordinates and location-based revenue and freight metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.geo import great_circle_km
from cartlens.functions.measures import top_label_by, mean, money_sum
from cartlens.operators.features import delivery_time
from cartlens.operators.quantiles import group_quantiles
from cartlens.runtime import checkpoint
from cartlens.schemas import CUSTOMER_UNIQUE_ID

ZIP_PREFIX_COLUMN = "zip_code_prefix"
BAND_WIDTH_KM = 250
UNKNOWN_BAND = -1


def valid_points(geolocation: DataFrame) -> DataFrame:
    """Return distinct rows with valid coordinates, stripping the ``geolocation_`` column prefix."""
    points = geolocation.toDF(
        *(name.removeprefix("geolocation_") for name in geolocation.columns)
    )
    return points.filter(
        F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180)
    ).distinct()


def zip_positions(points: DataFrame) -> DataFrame:
    """Compute the point count and median latitude and longitude per zip prefix.

    Unlike means, medians are robust to outliers such as a point on another continent.
    """
    coordinates = points.unpivot(ZIP_PREFIX_COLUMN, ["lat", "lng"], "axis", "degrees")
    medians = group_quantiles(
        coordinates.groupBy(ZIP_PREFIX_COLUMN, "axis", "degrees").count(),
        [ZIP_PREFIX_COLUMN, "axis"],
        "degrees",
        {"median": 0.5},
        F.sum("count").alias("points"),
    )
    return medians.groupBy(ZIP_PREFIX_COLUMN).agg(
        F.max("points").alias("points"),
        *(
            F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(axis)
            for axis in ("lat", "lng")
        ),
    )


def zip_centres(geolocation: DataFrame) -> DataFrame:
    """Return each zip prefix's median coordinates and most frequent city and state spellings."""
    points = checkpoint(valid_points(geolocation))
    fields = ["city", "state"]
    place_names = (
        points.unpivot(ZIP_PREFIX_COLUMN, fields, "field", "name")
        .groupBy(ZIP_PREFIX_COLUMN, "field", "name")
        .count()
        .groupBy(ZIP_PREFIX_COLUMN)
        .agg(
            *(
                top_label_by(
                    F.when(F.col("field") == field, F.col("name")), "count"
                ).alias(field)
                for field in fields
            )
        )
    )
    return zip_positions(points).join(place_names, ZIP_PREFIX_COLUMN)


def zip_revenue_map(order_totals: DataFrame, positions: DataFrame) -> DataFrame:
    """Aggregate revenue, orders and customers by delivery zip prefix, adding coordinates if known."""
    orders = order_totals.withColumnRenamed(
        f"customer_{ZIP_PREFIX_COLUMN}", ZIP_PREFIX_COLUMN
    ).dropna(subset=ZIP_PREFIX_COLUMN)
    sales = orders.groupBy(ZIP_PREFIX_COLUMN).agg(
        money_sum("price").alias("revenue"),
        F.count("*").alias("order_count"),
        F.count_distinct(CUSTOMER_UNIQUE_ID).alias("people"),
    )
    return sales.join(positions, ZIP_PREFIX_COLUMN, "left").select(
        ZIP_PREFIX_COLUMN, "lat", "lng", "revenue", "order_count", "people"
    )


def freight_by_distance(
    customer_orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    positions: DataFrame,
) -> DataFrame:
    """Compute mean item freight and delivery time per seller-to-customer distance band."""
    positions = checkpoint(positions.select(ZIP_PREFIX_COLUMN, "lat", "lng"))

    def with_coordinates(df: DataFrame, role: str) -> DataFrame:
        lookup = positions.toDF(*(f"{role}_{name}" for name in positions.columns))
        return df.join(lookup, f"{role}_{ZIP_PREFIX_COLUMN}", "left")

    distance = great_circle_km(
        F.col("seller_lat"),
        F.col("seller_lng"),
        F.col("customer_lat"),
        F.col("customer_lng"),
    )
    shipments = (
        items.join(with_coordinates(sellers, "seller"), "seller_id")
        .join(
            with_coordinates(
                customer_orders.withColumn("days", delivery_time()), "customer"
            ),
            "order_id",
        )
        .withColumn("km", distance)
    )
    band = F.coalesce(
        F.floor(F.col("km") / BAND_WIDTH_KM) * BAND_WIDTH_KM, F.lit(UNKNOWN_BAND)
    )
    return shipments.groupBy(band.cast("int").alias("band_km")).agg(
        F.count("*").alias("item_count"),
        F.avg("km").alias("avg_km"),
        mean("freight_value").alias("avg_freight"),
        F.avg("days").alias("avg_delivery_days"),
    )
