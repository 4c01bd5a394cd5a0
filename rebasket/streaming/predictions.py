"""Streaming inference: predict a basket for each incoming test order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rebasket.evaluation.baskets import predict_baskets
from rebasket.features.history import target_orders
from rebasket.features.matrix import FeatureTables, assemble_matrix
from rebasket.functions.orders import TEST
from rebasket.models.boosting import ReorderModel
from rebasket.operators.joins import broadcast_if_small
from rebasket.sources.scratch import cached
from rebasket.sources.workspace import Table
from rebasket.streaming.runtime import start_foreach_batch

_PREDICTION_SCHEMA = (
    "order_id bigint, n_candidates bigint, products string, top_pred double"
)


def predict_arrivals(
    orders: DataFrame,
    features: FeatureTables,
    model: ReorderModel,
    table: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Append each incoming test order's predicted basket to ``table``, using stored features and a fitted model."""
    table.schema = StructType.fromDDL(_PREDICTION_SCHEMA)

    def score_batch(batch_df: DataFrame, batch_name: str) -> None:
        # If the batch's user IDs are few enough to broadcast, the large feature tables are filtered during the scan
        # and only matching rows are shuffled.
        with cached(batch_df.select("user_id").distinct()) as user_ids:
            if user_ids.count():
                join_keys = broadcast_if_small(user_ids)
                batch_features = features._replace(
                    users=features.users.join(join_keys, "user_id", "semi"),
                    pairs=features.pairs.join(join_keys, "user_id", "semi"),
                )
                baskets_df = predict_baskets(
                    batch_df,
                    model.score(assemble_matrix(batch_df, batch_features)),
                    model.threshold,
                )
                table.append(baskets_df.select(*table.schema.names), batch_name)

    return start_foreach_batch(target_orders(orders, TEST), table, score_batch, every)
