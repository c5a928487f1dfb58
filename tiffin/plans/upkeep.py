"""Warehouse maintenance: table audits, pending and quarantined row reports, and compaction."""

from pyspark.sql import DataFrame

from tiffin.functions.numbers import round_to_cents
from tiffin.operators.constraints import OUTCOME_SQL
from tiffin.operators.grouping import summarize, union_all
from tiffin.plans.model_tables import MODEL_TABLES
from tiffin.plans.warehouse import Warehouse

# The column summed for each fact table's control total.
CONTROL_COLUMNS = {
    "fct_order_deliveries": "order_total_sum",
    "fct_product_sales": "total_sum",
}
# Maps each parent entity to the table with rows pending on it and that table's event time column.
_PENDING_TABLES_BY_PARENT = {
    "user": ("dm_orders", "order_ts"),
    "restaurant": ("dm_orders", "order_ts"),
    "product": ("fct_product_sales", "order_ts"),
    "courier": ("dm_deliveries", "delivery_date"),
    "order": ("fct_order_deliveries", "delivery_date"),
}


def model_census(warehouse: Warehouse) -> DataFrame:
    """Return row, distinct id and dangling foreign key counts, and the control total, per released model table.

    Primary and foreign key values are unpivoted and aggregated together, so referential integrity is checked
    in a single shuffle. The shuffle carries only the id, its table's index and a few counters:
    one for the table's own rows, and one for each foreign key column that references the table.
    """
    model = warehouse.released_model()
    tables = list(model)
    # For each target table, the source table of each of its counters.
    counter_sources = {name: [name] for name in tables}
    key_dfs, total_dfs = [], []
    for name, snapshot in model.items():
        stack_rows = [f"id, {tables.index(name)}, 0"]
        for column, (parent, _) in MODEL_TABLES[name].references.items():
            stack_rows.append(
                f"{column}, {tables.index(parent)}, {len(counter_sources[parent])}"
            )
            counter_sources[parent].append(name)
        df = snapshot.rows()
        key_dfs.append(
            df.selectExpr(
                f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (id, target, counter)"
            )
        )
        # A global aggregate always returns a row, so empty tables still appear in the result.
        total_expr = (
            f"coalesce(sum({CONTROL_COLUMNS[name]}), 0)"
            if name in CONTROL_COLUMNS
            else "sum(decimal(NULL))"
        )
        total_dfs.append(
            df.selectExpr(f"'{name}' AS model_table", f"{total_expr} AS money")
        )
    counter_indices = range(max(map(len, counter_sources.values())))
    count_exprs = {
        f"times_{index}": f"count_if(counter = {index})" for index in counter_indices
    }
    by_target = summarize(
        summarize(union_all(key_dfs), ["id", "target"], **count_exprs),
        ["target"],
        held="sum(times_0)",
        ids="count_if(times_0 > 0 AND id IS NOT NULL)",
        unresolved=f"array({', '.join(f'sum(if(times_0 = 0, {count_column}, 0))' for count_column in count_exprs)})",
    )
    source_arrays_sql = ", ".join(
        f"array({', '.join(map(repr, sources))})"
        for sources in counter_sources.values()
    )
    by_counter = by_target.selectExpr(
        "*", "posexplode(unresolved) AS (counter, dangling)"
    ).selectExpr(
        "*", f"get(array({source_arrays_sql})[target], counter) AS model_table"
    )
    return summarize(
        union_all([by_counter.where("model_table IS NOT NULL"), *total_dfs]),
        ["model_table"],
        row_count="sum(if(counter = 0, held, 0))",
        distinct_ids="sum(if(counter = 0, ids, 0))",
        dangling_references="coalesce(sum(dangling), 0)",
        money_total=round_to_cents("sum(money)", 24),
    )


def set_aside_counts(warehouse: Warehouse) -> DataFrame:
    """Count pending and quarantined rows by table, ``rule`` and ``outcome``. Loaded rows are not scanned."""
    snapshots = {
        name: warehouse.table(name).snapshot() for name in warehouse.table_names()
    }
    violations = union_all(
        df.selectExpr(f"'{name}' AS table_name", "rule")
        for name, snapshot in snapshots.items()
        for df in (snapshot.pending(), snapshot.quarantined())
    )
    return summarize(
        violations,
        ["table_name", "rule", f"{OUTCOME_SQL} AS outcome"],
        row_count="count(*)",
    )


def awaited_keys(warehouse: Warehouse) -> DataFrame:
    """Return each missing parent key with the count and event time range of the model rows pending on it."""
    pending_df = union_all(
        warehouse.table(name)
        .snapshot()
        .pending()
        .where(f"rule = 'unknown_{entity}'")
        .selectExpr(
            f"'{entity}' AS entity",
            f"{entity}_key AS missing_key",
            f"{time_column} AS moment",
        )
        for entity, (name, time_column) in _PENDING_TABLES_BY_PARENT.items()
    )
    return summarize(
        pending_df,
        ["entity", "missing_key"],
        waiting_rows="count(*)",
        earliest_ts="min(moment)",
        latest_ts="max(moment)",
    )


def compact_tables(warehouse: Warehouse, min_batches: int) -> None:
    """Compact every table with at least ``min_batches`` batches. Not safe to run with concurrent writers."""
    for table in map(warehouse.table, warehouse.table_names()):
        if len(table.snapshot().batches) >= min_batches:
            table.compact()
