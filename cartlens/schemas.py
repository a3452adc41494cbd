"""Table names, schemas and keys of the marketplace exports.

Timestamps are exported as strings and parsed during cleaning. The ``lenght`` typo is in the source data.
"""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)

ORDERS = "shop_orders"
ITEMS = "order_items"
PAYMENTS = "order_payments"
CUSTOMERS = "order_customers"
PRODUCTS = "products"
SELLERS = "sellers"
REVIEWS = "order_reviews"
TRANSLATIONS = "category_translation"
GEOLOCATION = "geolocation"
LANDING_FILES = "landing_files"

REFRESH_INPUTS = (
    ORDERS,
    ITEMS,
    PAYMENTS,
    CUSTOMERS,
    PRODUCTS,
    SELLERS,
    REVIEWS,
    TRANSLATIONS,
)
STUDY_INPUTS = (*REFRESH_INPUTS, GEOLOCATION)


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS = {
    ORDERS: _build_schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TEXT,
        order_approved_at=TEXT,
        order_delivered_carrier_date=TEXT,
        order_delivered_customer_date=TEXT,
        order_estimated_delivery_date=TEXT,
    ),
    ITEMS: _build_schema(
        order_id=TEXT,
        order_item_id=INT,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TEXT,
        price=MONEY,
        freight_value=MONEY,
    ),
    PAYMENTS: _build_schema(
        order_id=TEXT,
        payment_sequential=INT,
        payment_type=TEXT,
        payment_installments=INT,
        payment_value=MONEY,
    ),
    CUSTOMERS: _build_schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=LONG,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    PRODUCTS: _build_schema(
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_lenght=DOUBLE,
        product_description_lenght=DOUBLE,
        product_photos_qty=DOUBLE,
        product_weight_g=DOUBLE,
        product_length_cm=DOUBLE,
        product_height_cm=DOUBLE,
        product_width_cm=DOUBLE,
    ),
    SELLERS: _build_schema(
        seller_id=TEXT,
        seller_zip_code_prefix=LONG,
        seller_city=TEXT,
        seller_state=TEXT,
    ),
    REVIEWS: _build_schema(
        review_id=TEXT,
        order_id=TEXT,
        review_score=INT,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TEXT,
        review_answer_timestamp=TEXT,
    ),
    TRANSLATIONS: _build_schema(
        product_category_name=TEXT,
        product_category_name_english=TEXT,
    ),
    GEOLOCATION: _build_schema(
        geolocation_zip_code_prefix=LONG,
        geolocation_lat=DOUBLE,
        geolocation_lng=DOUBLE,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
    LANDING_FILES: _build_schema(
        file_name=TEXT,
        written_at=TimestampNTZType(),
        file_text=TEXT,
    ),
}

TIME_COLUMNS = {
    ORDERS: (
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    ITEMS: ("shipping_limit_date",),
    REVIEWS: ("review_creation_date", "review_answer_timestamp"),
}

# Exports may contain duplicates, but rows that share one of these keys are identical.
ORDER_KEY = ["order_id"]
ITEM_KEY = ["order_id", "order_item_id"]
PAYMENT_KEY = ["order_id", "payment_sequential"]

# Master table grain: one row per combination of item, payment and review within an order.
LINE_KEY = ["order_id", "order_item_id", "payment_sequential", "review_id"]

# customer_id is generated per order; this column identifies the customer across orders.
CUSTOMER_UNIQUE_ID = "customer_unique_id"
PURCHASED_AT = "order_purchase_timestamp"
CATEGORY = "product_category_name"
ENGLISH_CATEGORY = "product_category_name_english"
