"""Streaming jobs that load the model layer and the marts."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tiffin.operators.constraints import apply_rules
from tiffin.operators.grouping import union_all
from tiffin.operators.joins import lookup_join
from tiffin.plans.intake import LandedSource, ingest_micro_batch
from tiffin.plans.model_layer import load_table
from tiffin.plans.model_tables import RecomputedTable
from tiffin.plans.refresh import refresh_tables, take_in_feed
from tiffin.plans.warehouse import Warehouse
from tiffin.session import run_concurrently
from tiffin.sources.documents import VERSION_ORDER, current
from tiffin.sources.feeds import ENVELOPE_COLUMNS
from tiffin.streaming.runner import start


class DeliveryMatches(RecomputedTable):
    """Current deliveries joined to their current order documents. A delivery is pending until its order arrives."""

    name = "delivery_matches"
    inputs = ("deliveries_versions", "orders_versions")
    key = ("delivery_key",)
    columns = ("order_key", "order_status", "restaurant_key", "order_ts")
    source = ("delivery_key AS object_id",)

    def build(self, policy, delivery_versions, order_versions):
        deliveries = current(
            delivery_versions.selectExpr("object_id", *VERSION_ORDER, "order_key")
        )
        orders = current(
            order_versions.selectExpr("object_id", *VERSION_ORDER, *self.columns[1:])
        )
        joined_df = lookup_join(
            deliveries.where("order_key IS NOT NULL").selectExpr(
                "object_id AS delivery_key", "order_key"
            ),
            orders.selectExpr(
                "object_id AS order_key", *self.columns[1:], "true AS order_known"
            ),
            ["order_key"],
        )
        return apply_rules(joined_df, {"unknown_order": "order_known IS NULL"})

    def rebuild(self, inputs, snapshot, workspace):
        affected_matches = snapshot.within(
            workspace.scope([inputs.added("orders_versions")], "object_id"), "order_key"
        )
        changed_deliveries = inputs.added("deliveries_versions").selectExpr(
            "object_id AS delivery_key"
        )
        scope = workspace.scope(
            [changed_deliveries, affected_matches.all_rows()], "delivery_key"
        )
        delivery_versions = (
            inputs["deliveries_versions"].within(scope, "object_id").rows()
        )
        delivery_versions = workspace.hold(
            delivery_versions.select("object_id", *VERSION_ORDER, "order_key")
        )
        order_versions = (
            inputs["orders_versions"]
            .within(workspace.scope([delivery_versions], "order_key"), "object_id")
            .rows()
        )
        return snapshot.within(scope, "delivery_key"), self.build(
            inputs.policy, delivery_versions, order_versions
        )


def start_model_refresh(
    warehouse: Warehouse,
    name: str,
    streams: Mapping[str, DataFrame],
    tables: Sequence[str],
    landed_source: LandedSource | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that refreshes model tables and marts after each micro-batch.

    ``streams`` maps feed names to envelope streams. Other feeds are read from ``landed_source``, each
    starting at its cursor. Rows written by the staging jobs in the meantime are processed with the batch,
    and keys are validated before anything is published.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def ingest_feed(draft_warehouse: Warehouse, feed: str) -> None:
            if feed in streams:
                _ingest_feed_batch(draft_warehouse, name, batch, batch_id, feed)
            take_in_feed(
                draft_warehouse, None if feed in streams else landed_source, feed
            )

        refresh_tables(warehouse, list(tables), check_keys=True, intake=ingest_feed)

    return start(warehouse, name, _union_streams(streams), process_batch, every)


def match_deliveries(
    warehouse: Warehouse,
    deliveries: DataFrame,
    orders: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Update ``DeliveryMatches`` from the delivery and order streams, regardless of which side arrives first."""
    table = DeliveryMatches()
    streams = {"deliveries": deliveries, "orders": orders}

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_feed = partial(
            _ingest_feed_batch, warehouse, table.name, batch, batch_id
        )
        run_concurrently(
            warehouse.spark, {feed: partial(ingest_feed, feed) for feed in streams}
        )
        load_table(
            warehouse,
            table,
            {name: warehouse.table(name).snapshot() for name in table.inputs},
        )

    return start(warehouse, table.name, _union_streams(streams), process_batch, every)


def _union_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union the streams, tagged by feed, so they run as one query and their target tables have a single writer."""
    return union_all(
        stream.selectExpr(f"'{feed}' AS feed", *ENVELOPE_COLUMNS)
        for feed, stream in streams.items()
    )


def _ingest_feed_batch(
    warehouse: Warehouse, stream: str, batch: DataFrame, batch_id: int, feed: str
) -> None:
    ingest_micro_batch(
        warehouse, stream, batch_id, feed, batch.where(f"feed = '{feed}'")
    )
