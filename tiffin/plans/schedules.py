"""Scheduler-agnostic definitions of the five independently scheduled jobs.

The jobs need no locking or ordering: each table has a single writer, writes are atomic,
and the mart job reads only model versions that were released together.
"""

from collections.abc import Callable

from tiffin.plans.mart_layer import refresh_marts
from tiffin.plans.model_tables import MODEL_TABLES
from tiffin.plans.refresh import refresh_warehouse
from tiffin.plans.staging import (
    stage_bonus_system,
    stage_delivery_system,
    stage_order_system,
)
from tiffin.plans.warehouse import Warehouse
from tiffin.sources.feeds import Feeds

# In the worst case, a change propagates one layer per cycle: staging, model, marts.
CYCLES_TO_MARTS = 3


def build_scheduled_jobs(
    warehouse: Warehouse, feeds: Feeds, full_refresh: bool = False
) -> dict[str, Callable[[], None]]:
    """Return the jobs keyed by name. Each is safe to rerun and to run concurrently with the others."""
    return {
        "stage-bonuses": lambda: stage_bonus_system(
            warehouse, feeds.bonus_table, full_refresh
        ),
        "stage-orders": lambda: stage_order_system(
            warehouse, feeds.table("order_exports"), full_refresh
        ),
        "stage-deliveries": lambda: stage_delivery_system(
            warehouse, feeds.table("delivery_pages")
        ),
        "model": lambda: refresh_warehouse(
            warehouse, feeds.envelopes, MODEL_TABLES, check_keys=True
        ),
        "marts": lambda: refresh_marts(warehouse),
    }
