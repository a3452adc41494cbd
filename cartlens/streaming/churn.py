"""Streaming churn scoring for incoming order items, so offers do not have to wait for a batch refresh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.ml.forests import CHURN, load_models, predict_batch
from cartlens.ml.preparation import PREDICTORS
from cartlens.operators import joins
from cartlens.operators.cleaning import clean_order_items
from cartlens.operators.features import delivery_time
from cartlens.plans.publishing import Outputs
from cartlens.plans.tables import StudyTables
from cartlens.runtime import checkpoint, run_concurrently
from cartlens.schemas import LINE_KEY, CUSTOMER_UNIQUE_ID, PURCHASED_AT
from cartlens.streaming.by_order import RowsByOrder
from cartlens.streaming.running import read_batches, start_stream, write_batch


class ChurnScores:
    """Scores each item, payment and review combination with the churn model saved in ``model_dir``.

    The model and all ``study`` tables except items are static while the stream runs.
    """

    _NAME = "churn_scores"

    def __init__(self, study: StudyTables, model_dir: str, outputs: Outputs):
        self._study = study
        self._outputs = outputs
        self._model, self._orders = run_concurrently(
            study.spark,
            lambda: load_models(study.spark, model_dir, [CHURN])[CHURN],
            lambda: RowsByOrder.holding(self._order_predictors(study)),
        )

    def start(self, items: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume scoring a stream of raw item rows."""
        cleaned_items = clean_order_items(items, self._study.price_bounds)
        writer = cleaned_items.writeStream.foreachBatch(self._score)
        return start_stream(
            self._study.spark, writer, self._outputs.stream_state(self._NAME), interval
        )

    def read(self) -> DataFrame:
        """Return all order lines scored so far."""
        return read_batches(self._study.spark, self._outputs.table(self._NAME))

    @staticmethod
    def _order_predictors(study: StudyTables) -> DataFrame:
        """Precompute order-level features to avoid repeating the joins in every micro-batch."""
        paid_orders = joins.customer_orders(study.orders, study.customers).join(
            study.payments, "order_id"
        )
        orders = joins.attach_reviews(paid_orders, study.reviews).withColumns(
            {"order_year": F.year(PURCHASED_AT), "delivery_time": delivery_time()}
        )
        required_columns = (*LINE_KEY, CUSTOMER_UNIQUE_ID, *PREDICTORS)
        return orders.select(
            [column for column in orders.columns if column in required_columns]
        ).distinct()

    def _score(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch: streaming state is only committed if the batch is fully consumed,
        # and a join with an empty side would short-circuit the read.
        batch_df = checkpoint(batch_df)
        items = joins.product_lines(batch_df, self._study.products).join(
            self._study.sellers, "seller_id"
        )
        lines = self._orders.near(batch_df).join(items, "order_id")
        scores = predict_batch(self._model, lines).select(
            *LINE_KEY, CUSTOMER_UNIQUE_ID, "probability", "prediction"
        )
        write_batch(scores, self._outputs.table(self._NAME), batch_id)
