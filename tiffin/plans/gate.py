"""Data quality gate for deliveries: each batch loads atomically, and an invalid batch blocks all later ones."""

from pyspark.sql import DataFrame

from tiffin.functions.times import timestamp_literal
from tiffin.operators.constraints import all_matches_sql
from tiffin.operators.grouping import summarize
from tiffin.plans.warehouse import Warehouse
from tiffin.session import run_concurrently
from tiffin.sources.documents import parse_feed
from tiffin.storage.scratch import materialize

GATED_TABLE = "gated_deliveries"
FAILURES_TABLE = "gated_deliveries_failures"
GATE_RULES = {
    "bad_time": "delivery_ts IS NULL",
    "bad_address": "address IS NULL",
    "bad_rate": "rate IS NULL",
    "bad_sum": "order_sum IS NULL",
    "bad_tip": "tip_sum IS NULL",
}


def load_until_bad_batch(warehouse: Warehouse, envelopes_df: DataFrame) -> DataFrame:
    """Load the batches after the cursor (one per ``loaded_at``), stopping before the first with an invalid row.

    All batches are validated in a single pass, so ``FAILURES_TABLE`` lists every invalid row and the
    rules it violates. Returns one row per batch with its outcome: ``loaded``, ``failed`` or ``blocked``.
    """
    cursor = warehouse.cursors.read(GATED_TABLE).get("last_loaded_at")
    pending_filter = f"loaded_at > TIMESTAMP_NTZ '{cursor}'" if cursor else "true"
    fields = ("delivery_ts", "address", "rate", "order_sum", "tip_sum")
    parsed_df = parse_feed(
        envelopes_df.where(pending_filter).distinct(), "deliveries", *fields
    )
    checked_df = materialize(
        parsed_df.selectExpr(
            *envelopes_df.columns,
            f"if(broken, array('broken'), {all_matches_sql(GATE_RULES)}) AS rules",
        ),
        "checked",
    )
    invalid_df = checked_df.where("size(rules) > 0")
    (first_failure_ts,) = invalid_df.selectExpr("min(loaded_at)").first()
    cutoff = (
        timestamp_literal(first_failure_ts)
        if first_failure_ts
        else "cast(NULL AS timestamp_ntz)"
    )
    load_filter = f"coalesce(loaded_at < {cutoff}, true)"

    table = warehouse.table(GATED_TABLE)
    failures_table = warehouse.table(FAILURES_TABLE)
    snapshots = run_concurrently(
        warehouse.spark,
        {
            "rows": lambda: table.replace(
                table.snapshot().where(pending_filter),
                checked_df.where(load_filter).drop("rules"),
            ),
            "failures": lambda: failures_table.replace(
                failures_table.snapshot(), invalid_df
            ),
        },
    )
    loaded_df = snapshots["rows"].where(pending_filter).rows()
    warehouse.cursors.store(
        GATED_TABLE,
        {"last_loaded_at": loaded_df.selectExpr("max(loaded_at)").first()[0]},
    )

    batch_stats_df = summarize(
        checked_df,
        ["loaded_at"],
        batch_rows="count(*)",
        bad_rows="count_if(size(rules) > 0)",
        first_bad_load_id="min(load_id) FILTER (WHERE size(rules) > 0)",
    )
    return batch_stats_df.join(
        summarize(loaded_df, ["loaded_at"], found="count(*)"), "loaded_at", "left"
    ).selectExpr(
        "* EXCEPT (found)",
        f"CASE WHEN {load_filter} THEN 'loaded' WHEN loaded_at = {cutoff} THEN 'failed' ELSE 'blocked' END AS outcome",
        "coalesce(found, 0) AS stored_rows",
    )
