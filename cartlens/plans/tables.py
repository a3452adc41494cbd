"""The two pipelines of derived tables that all jobs and reports build on.

The recurring *refresh* and the analytical *study* clean the same exports differently, so their
metrics differ. The refresh deduplicates rows and segments customers on its master table, including
join fan-out. The study keeps duplicates, imputes missing product attributes for its models, and
segments customers on order lines without fan-out.

Each table is defined on first access. Outlier bounds, medians and segments are computed eagerly at
that point, once per instance; everything else is evaluated lazily.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import cleaning, joins, rfm
from cartlens.operators.columns import project_columns
from cartlens.operators.joins import MasterInputs
from cartlens.operators.outliers import Bounds, filter_iqr, compute_iqr_bounds
from cartlens.runtime import run_concurrently
from cartlens.schemas import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TRANSLATIONS,
)
from cartlens.sources.parquet import ParquetExports


class DerivedTables(ABC):
    """Shared joins over cleaned exports. Subclasses define how each export is cleaned."""

    def __init__(self, spark: SparkSession, exports: Mapping[str, DataFrame]):
        self.spark = spark
        self.exports = exports

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Self:
        return cls(spark, ParquetExports(spark, data_dir))

    @property
    @abstractmethod
    def orders(self) -> DataFrame: ...

    @property
    @abstractmethod
    def items(self) -> DataFrame: ...

    @property
    @abstractmethod
    def payments(self) -> DataFrame: ...

    @property
    @abstractmethod
    def products(self) -> DataFrame: ...

    @property
    @abstractmethod
    def reviews(self) -> DataFrame: ...

    @property
    def customers(self) -> DataFrame:
        return self.exports[CUSTOMERS]

    @property
    def sellers(self) -> DataFrame:
        return self.exports[SELLERS]

    @cached_property
    def price_bounds(self) -> Bounds:
        return compute_iqr_bounds(self.exports[ITEMS], "price")

    @cached_property
    def customer_orders(self) -> DataFrame:
        return joins.customer_orders(self.orders, self.customers)

    @cached_property
    def order_lines(self) -> DataFrame:
        return joins.order_lines(self.orders, self.items)

    @cached_property
    def customer_lines(self) -> DataFrame:
        return joins.customer_lines(self.orders, self.items, self.customers)

    @cached_property
    def order_totals(self) -> DataFrame:
        """``order_lines`` aggregated by order."""
        return joins.order_totals(self.orders, self.items)

    @cached_property
    def customer_order_totals(self) -> DataFrame:
        """``customer_lines`` aggregated by order."""
        return joins.order_totals(self.customer_orders, self.items)

    @cached_property
    def master_inputs(self) -> MasterInputs:
        """The seven cleaned tables, with their outlier bounds and medians computed concurrently."""
        items, payments, products = run_concurrently(
            self.spark, lambda: self.items, lambda: self.payments, lambda: self.products
        )
        return MasterInputs(
            self.orders,
            items,
            payments,
            self.customers,
            products,
            self.sellers,
            self.reviews,
        )

    def cleaned_exports(self) -> dict[str, DataFrame]:
        """Return all cleaned inputs, keyed by table name."""
        names = (ORDERS, ITEMS, PAYMENTS, CUSTOMERS, PRODUCTS, SELLERS, REVIEWS)
        return {
            **dict(zip(names, self.master_inputs, strict=True)),
            TRANSLATIONS: self.exports[TRANSLATIONS],
        }


class RefreshTables(DerivedTables):
    """Derived tables for the recurring refresh."""

    _stored_master: DataFrame | None = None

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.exports[ORDERS])

    @cached_property
    def items(self) -> DataFrame:
        return cleaning.clean_order_items(self.exports[ITEMS], self.price_bounds)

    @cached_property
    def payments(self) -> DataFrame:
        return cleaning.clean_payments(self.exports[PAYMENTS])

    @cached_property
    def products(self) -> DataFrame:
        return joins.translate_products(
            self.exports[PRODUCTS], self.exports[TRANSLATIONS]
        )

    @cached_property
    def reviews(self) -> DataFrame:
        return cleaning.fill_review_text(self.exports[REVIEWS], cleaning.NO_COMMENT)

    @cached_property
    def categories(self) -> DataFrame:
        return joins.product_categories(
            self.exports[PRODUCTS], self.exports[TRANSLATIONS]
        )

    @property
    def master(self) -> DataFrame:
        if self._stored_master is None:
            return joins.build_master(self.master_inputs)
        return self._stored_master

    def master_with(self, *columns: str) -> DataFrame:
        """Select ``columns`` from ``master``, pruning ``order_status`` before deduplication if unused."""
        unused_cols = {"order_status"} - {*columns}
        orders = cleaning.clean_orders(
            project_columns(self.exports[ORDERS], drop=sorted(unused_cols))
        )
        return joins.build_master(self.master_inputs._replace(orders=orders)).select(
            *columns
        )

    def store_master(
        self, materialize: Callable[[DataFrame], DataFrame], *columns: str
    ) -> DataFrame:
        """Materialize the master table, or a subset of its columns, and reuse it for later reads."""
        self._stored_master = materialize(
            self.master_with(*columns) if columns else self.master
        )
        return self._stored_master

    @cached_property
    def master_totals(self) -> DataFrame:
        """``master`` aggregated by order."""
        return joins.master_totals(self.master_inputs)

    @cached_property
    def segments(self) -> DataFrame:
        if self._stored_master is None:
            return rfm.rfm_segments(self.master_totals, "lines")
        return rfm.rfm_segments(self._stored_master)

    def cleaned_exports(self) -> dict[str, DataFrame]:
        translated_products = joins.translate_categories(
            self.exports[PRODUCTS], self.exports[TRANSLATIONS]
        )
        return {**super().cleaned_exports(), PRODUCTS: translated_products}


class StudyTables(DerivedTables):
    """Derived tables for the analytical study."""

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.approved_orders(self.exports[ORDERS])

    @cached_property
    def items(self) -> DataFrame:
        return cleaning.filter_items_by_price(self.exports[ITEMS], self.price_bounds)

    @cached_property
    def payments(self) -> DataFrame:
        """Unlike in the refresh, invalid payments are dropped before the IQR bounds are computed."""
        return filter_iqr(
            cleaning.drop_undefined_payments(self.exports[PAYMENTS]), "payment_value"
        )

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.impute_products(self.exports[PRODUCTS])

    @cached_property
    def reviews(self) -> DataFrame:
        return cleaning.clean_reviews(self.exports[REVIEWS])

    @cached_property
    def product_lines(self) -> DataFrame:
        """Order items for products with complete measurements, with their English ``category``."""
        valid_products = cleaning.filter_products_with_measurements(
            self.exports[PRODUCTS]
        )
        return joins.product_lines(
            self.items,
            joins.product_categories(valid_products, self.exports[TRANSLATIONS]),
        )

    @cached_property
    def recommendations(self) -> DataFrame:
        return rfm.recommend_actions(
            rfm.rfm_segments(self.customer_order_totals, "lines")
        )

    @cached_property
    def unlabelled_master(self) -> DataFrame:
        """The master table without the churn label, which avoids running segmentation."""
        return joins.build_master(self.master_inputs)

    @cached_property
    def master(self) -> DataFrame:
        """The master table with churn labels, joined to customers first to avoid shuffling wide rows."""
        inputs = self.master_inputs
        labelled_customers = joins.attach_churn_label(
            inputs.customers, self.recommendations
        )
        master = joins.build_master(inputs._replace(customers=labelled_customers))
        return master.select(*master.drop("churn").columns, "churn")

    def cleaned_exports(self) -> dict[str, DataFrame]:
        geolocation = cleaning.drop_duplicate_rows(self.exports[GEOLOCATION])
        return {**super().cleaned_exports(), GEOLOCATION: geolocation}
