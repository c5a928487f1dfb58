"""End-to-end warehouse refresh, from feed ingestion to the marts."""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from tiffin.errors import JobsFailedError
from tiffin.plans.intake import LandedSource, ingest_landed, ingest_staged
from tiffin.plans.mart_layer import MARTS, refresh_marts
from tiffin.plans.model_layer import Intake, refresh_model
from tiffin.plans.model_tables import MODEL_TABLES
from tiffin.plans.staging import stage_delivery_system, stage_order_system
from tiffin.plans.warehouse import Warehouse
from tiffin.session import run_concurrently

log = logging.getLogger(__name__)

ALL_TABLES = (*MODEL_TABLES, *MARTS)


def refresh_warehouse(
    warehouse: Warehouse,
    landed_source: LandedSource | None = None,
    tables: Iterable[str] = ALL_TABLES,
    check_keys: bool = False,
) -> None:
    """Ingest new data, then refresh the named tables and their dependencies.

    ``landed_source`` returns a feed's landed rows; rows written by the staging jobs are also ingested.
    If a feed cannot be read, its table and cursor are unchanged. The run continues with the other feeds and raises
    ``JobsFailedError`` at the end; in strict mode nothing is published. Rerun to resume an interrupted refresh.
    """
    feed_errors: dict[str, Exception] = {}

    def try_ingest_feed(draft: Warehouse, feed: str) -> None:
        try:
            take_in_feed(draft, landed_source, feed)
        except Exception as error:
            if warehouse.strict:
                raise
            log.warning("going on without the feed %s: %s", feed, error)
            feed_errors[feed] = error

    refresh_tables(warehouse, list(tables), check_keys, try_ingest_feed)
    if feed_errors:
        raise JobsFailedError(feed_errors) from next(iter(feed_errors.values()))


def refresh_from_pulls(
    warehouse: Warehouse,
    export_lines: DataFrame | str,
    pages: DataFrame | str,
    landed_source: LandedSource | None = None,
) -> None:
    """Stage raw exports and API pages, then refresh the model and marts."""
    run_concurrently(
        warehouse.spark,
        {
            "order system": partial(stage_order_system, warehouse, export_lines),
            "delivery service": partial(stage_delivery_system, warehouse, pages),
        },
    )
    refresh_warehouse(warehouse, landed_source)


def ingest_feeds(
    warehouse: Warehouse, landed_source: LandedSource | None, feeds: Iterable[str]
) -> None:
    """Ingest new landed and staged rows for the given feeds concurrently."""
    run_concurrently(
        warehouse.spark,
        {feed: partial(take_in_feed, warehouse, landed_source, feed) for feed in feeds},
    )


def refresh_tables(
    warehouse: Warehouse,
    tables: list[str],
    check_keys: bool = False,
    intake: Intake | None = None,
) -> None:
    """Refresh the named model tables and marts. See ``refresh_model`` for the options.

    Mart failures are raised after the other tables are published. In strict mode, a failure publishes nothing.
    """
    mart_errors = []

    def try_refresh_marts(draft: Warehouse) -> None:
        try:
            refresh_marts(draft, [name for name in tables if name in MARTS])
        except JobsFailedError as error:
            if warehouse.strict:
                raise
            mart_errors.append(error)

    refresh_model(
        warehouse,
        get_required_model_tables(tables),
        check_keys,
        intake,
        try_refresh_marts,
    )
    if mart_errors:
        raise mart_errors[0]


def get_required_model_tables(tables: Iterable[str]) -> set[str]:
    """Return the named model tables plus the inputs of the named marts."""
    if unknown := set(tables) - set(ALL_TABLES):
        raise ValueError(f"no such tables: {sorted(unknown)}")
    return {
        name
        for table in tables
        for name in (MARTS[table].inputs if table in MARTS else [table])
    }


def take_in_feed(
    warehouse: Warehouse, landed_source: LandedSource | None, feed: str
) -> None:
    """Ingest a feed's new landed and staged rows."""
    if landed_source:
        ingest_landed(warehouse, feed, landed_source(feed))
    ingest_staged(warehouse, feed)
