"""The model job: load dimensions and facts from the typed versions tables, then release them together."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame

from tiffin.operators.constraints import require_none
from tiffin.operators.grouping import summarize, union_all
from tiffin.operators.joins import key_scope, build_partition_filter
from tiffin.plans.increment import semi_join
from tiffin.plans.intake import FEEDS, ensure_versions_table, versions_table
from tiffin.plans.model_tables import MODEL_TABLES, ModelTable
from tiffin.plans.progress import InputSnapshots
from tiffin.plans.warehouse import MODEL_POLICY, MODEL_RELEASE, Warehouse
from tiffin.session import submit
from tiffin.storage.table import Snapshot

# Callback that ingests a feed's new rows into the given warehouse.
type Intake = Callable[[Warehouse, str], None]

# (child, parent) table pairs where a row and the row it references are always in the same period partition.
_COPARTITIONED_TABLES = {
    ("dm_orders", "dm_timestamps"),
    ("fct_product_sales", "dm_orders"),
    ("fct_order_deliveries", "dm_deliveries"),
}
# Prefilter existing ids for the key check only if the model is at least this many times the size of its new rows.
_PREFILTER_MIN_RATIO = 20


def resolve_dependencies(table_names: Iterable[str]) -> set[str]:
    """Return the named tables and their transitive dependencies, including the versions tables."""
    required_tables = set(table_names)
    for table in reversed(MODEL_TABLES.values()):
        if table.name in required_tables:
            required_tables |= table.needs
    return required_tables


def get_required_feeds(table_names: Iterable[str]) -> list[str]:
    """Return the feeds that the named model tables depend on."""
    required_tables = resolve_dependencies(table_names)
    return [feed for feed in FEEDS if versions_table(feed) in required_tables]


def refresh_model(
    warehouse: Warehouse,
    table_names: Iterable[str] = MODEL_TABLES,
    check_keys: bool = False,
    intake: Intake | None = None,
    post_load_hook: Callable[[Warehouse], None] | None = None,
) -> None:
    """Refresh the named model tables and their dependencies from the ingested data.

    ``intake`` is called first for each required feed, and ``post_load_hook`` runs on the new model concurrently
    with the key check. Nothing is published, including newly ingested rows, until every step succeeds. Each
    table is then published before its cursor, and the release that marts read is published after all tables.
    """
    warehouse.require_own_policy()
    with warehouse.all_or_nothing() as txn, ThreadPoolExecutor() as pool:
        txn.cursors.store(MODEL_POLICY, {"policy": txn.policy})
        snapshots = _load_tables(txn, resolve_dependencies(table_names), intake)
        last_release = txn.cursors.read(MODEL_RELEASE)
        txn.cursors.store(
            MODEL_RELEASE,
            {name: snapshot.version for name, snapshot in snapshots.items()},
        )
        hook_future = (
            submit(pool, txn.spark, post_load_hook, txn) if post_load_hook else None
        )
        if check_keys:
            _check_key_integrity(snapshots, last_release)
        if hook_future:
            hook_future.result()


def load_table(
    warehouse: Warehouse, table: ModelTable, upstream: Mapping[str, Snapshot]
) -> Snapshot:
    """Load one table if its inputs have changed since its cursor, then save the cursor."""
    inputs = InputSnapshots(
        warehouse, table.name, {name: upstream[name] for name in table.inputs}
    )
    if not inputs.changed():
        return warehouse.table(table.name).snapshot()
    snapshot = table.load(warehouse, inputs)
    warehouse.cursors.store(table.name, inputs.versions())
    return snapshot


def _load_tables(
    warehouse: Warehouse, required_tables: set[str], intake: Intake | None
) -> dict[str, Snapshot]:
    """Load the required tables concurrently, starting each as soon as its dependencies finish."""
    tables = [table for table in MODEL_TABLES.values() if table.name in required_tables]
    futures: dict[str, Future[Snapshot]] = {}

    def ingest_feed(feed: str) -> Snapshot:
        if intake:
            intake(warehouse, feed)
        return ensure_versions_table(warehouse, feed)

    def load_when_ready(table: ModelTable) -> Snapshot:
        return load_table(
            warehouse, table, {name: futures[name].result() for name in table.needs}
        )

    with ThreadPoolExecutor(max_workers=len(required_tables)) as pool:
        for feed in get_required_feeds(required_tables):
            futures[versions_table(feed)] = submit(
                pool, warehouse.spark, ingest_feed, feed
            )
        for table in tables:
            futures[table.name] = submit(pool, warehouse.spark, load_when_ready, table)
    return {table.name: futures[table.name].result() for table in tables}


def _check_key_integrity(
    model: Mapping[str, Snapshot], last_release: Mapping[str, str]
) -> None:
    """Raise unless every primary and foreign key written since the last release matches exactly one row.

    All tables are checked in one aggregation. Table and column names are encoded as integers, which keeps rows
    narrow and lets Spark use a hash aggregate instead of a sort. For previously released rows, only the ids
    are read, and only from period partitions that could contain a match.
    """
    base_versions = {name: int(last_release.get(name, 0)) for name in model}
    deltas = {
        name: delta
        for name, snapshot in model.items()
        if (delta := snapshot.written_after(base_versions[name])).batches
    }
    if not deltas:
        return
    table_names = list(model)
    column_labels = []
    key_dfs = []
    # For each changed or referenced table, filters for partitions to scan in addition to those of the new rows.
    extra_filters: dict[str, list[str]] = {name: [] for name in deltas}
    for name, delta in deltas.items():
        new_df = delta.rows()
        stack_rows = [f"id, {table_names.index(name)}, {len(column_labels)}, true"]
        column_labels.append(f"id in {name}")
        for column, (parent, key_columns) in MODEL_TABLES[name].references.items():
            stack_rows.append(
                f"{column}, {table_names.index(parent)}, {len(column_labels)}, false"
            )
            column_labels.append(f"{column} in {name}")
            extra_filters.setdefault(parent, [])
            if (
                base_versions[parent]
                and model[parent].table.period
                and (name, parent) not in _COPARTITIONED_TABLES
            ):
                with key_scope(new_df.select(*key_columns), loose=True) as scope:
                    extra_filters[parent].append(
                        model[parent].locate(scope, *MODEL_TABLES[parent].key).periods
                    )
        stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (id, target, mention, own)"
        key_dfs.append(
            new_df.selectExpr(
                stack_expr, f"date({delta.table.period or 'NULL'}) AS period"
            )
        )
    keys_df = union_all(key_dfs)

    def read_existing_ids(name: str, partition_filter: str) -> DataFrame:
        snapshot = model[name].where(
            " OR ".join([partition_filter, *extra_filters[name]])
            if model[name].table.period
            else "true"
        )
        return (
            snapshot.written_up_to(base_versions[name])
            .rows()
            .selectExpr("id", f"{table_names.index(name)} AS target")
        )

    if released_tables := [name for name in extra_filters if base_versions[name]]:
        partition_filter = build_partition_filter(keys_df)
        existing_ids_df = union_all(
            read_existing_ids(name, partition_filter) for name in released_tables
        )
        if sum(
            model[name].size for name in released_tables
        ) >= _PREFILTER_MIN_RATIO * sum(delta.size for delta in deltas.values()):
            existing_ids_df = semi_join(existing_ids_df, keys_df, "id")
        keys_df = union_all([keys_df, existing_ids_df.selectExpr("*", "true AS own")])
    counts_df = summarize(
        keys_df,
        ["id", "target"],
        mention="max(mention)",
        holders="count_if(own AND id IS NOT NULL)",
    )
    label_expr = _entry(column_labels, "mention")
    table_expr = _entry(table_names, "target")
    violations_df = counts_df.where("mention IS NOT NULL AND holders != 1").selectExpr(
        f"if(holders = 0, 'dangling ' || {label_expr}, 'repeated id in ' || {table_expr}) AS fault",
        "hex(id) AS id",
    )
    require_none(violations_df, "the model breaks its keys")


def _entry(names: list[str], number: str) -> str:
    """Build a SQL expression that selects from ``names`` by the zero-based index expression ``number``."""
    return f"array({', '.join(map(repr, names))})[{number}]"
