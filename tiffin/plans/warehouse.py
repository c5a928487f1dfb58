"""Storage layout of a warehouse's tables and cursors, and its load options."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tiffin.functions.times import month_start
from tiffin.model.marts import LEDGER_MONTH, SETTLEMENT_MONTH
from tiffin.model.policy import FIRST_YEAR, LAST_YEAR, STANDARD, Policy
from tiffin.operators.constraints import require_valid
from tiffin.session import apply_required_settings
from tiffin.storage.cursors import CursorStore
from tiffin.storage.drafts import BufferedCursorStore, BufferedJournal, Steps
from tiffin.storage.files import Folder
from tiffin.storage.table import Snapshot, Table

# Workflow whose settings record a consistent set of model table versions.
MODEL_RELEASE = "model_release"
# Workflow whose settings record the policy used to load the model.
MODEL_POLICY = "model_policy"

_MARTS = ("dm_settlement_report", "dm_courier_ledger")


def period_sql(timestamp_expr: str) -> str:
    """Return SQL for a timestamp's partition value: its month, or null outside the accepted year range."""
    return f"if(year({timestamp_expr}) BETWEEN {FIRST_YEAR} AND {LAST_YEAR}, {month_start(timestamp_expr)}, NULL)"


# A document's current version and all rows derived from it share the same partition value.
_PARTITION_EXPRS = {
    "orders_versions": period_sql("order_ts"),
    "dm_timestamps": period_sql("ts"),
    "dm_orders": period_sql("order_ts"),
    "fct_product_sales": period_sql("order_ts"),
    "deliveries_versions": period_sql("delivery_ts"),
    "dm_deliveries": period_sql("delivery_date"),
    "fct_order_deliveries": period_sql("delivery_date"),
    "restaurants_versions": period_sql("update_ts"),
    "events_versions": period_sql("update_ts"),
    "dm_settlement_report": period_sql(SETTLEMENT_MONTH),
    "dm_courier_ledger": period_sql(LEDGER_MONTH),
}


class Warehouse:
    """A directory containing the ``stg`` (staging), ``dds`` (model) and ``cdm`` (marts) layers, plus ``cursors``.

    With ``strict``, an invalid row fails the job before it writes; otherwise the row is quarantined.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        strict: bool = False,
        policy: Policy = STANDARD,
    ):
        apply_required_settings(spark)
        self.spark = spark
        self.root = root
        self.strict = strict
        self.policy = policy
        self.cursors = CursorStore(spark, f"{root}/cursors")

    def table(self, name: str) -> Table:
        """Return a table by name. Tables that grow with order volume are partitioned by month.

        Only the marts are repartitioned before writing. Staged rows arrive in time order, and model rows come
        from a join or aggregation whose shuffle partitions Spark has already sized to the data.
        """
        layer = (
            "cdm"
            if name in _MARTS
            else "dds" if name.startswith(("dm_", "fct_")) else "stg"
        )
        return Table(
            self.spark,
            f"{self.root}/{layer}/{name}",
            _PARTITION_EXPRS.get(name),
            regroup=layer == "cdm",
        )

    def table_names(self) -> list[str]:
        """List the tables that have a committed version, in layer order."""
        root = Folder(self.spark, self.root)
        names = (
            name for layer in ("stg", "dds", "cdm") for name in root.names_in(layer)
        )
        return [name for name in names if self.table(name).snapshot().version]

    def read(self, name: str) -> DataFrame:
        """Read the loaded rows from a table's latest version."""
        return self.table(name).read()

    def released_model(self) -> dict[str, Snapshot]:
        """Return the table snapshots from the last completed model run, even while another run is writing."""
        self.require_own_policy()
        release = self.cursors.read(MODEL_RELEASE)
        return {
            name: self.table(name).snapshot(int(version))
            for name, version in release.items()
        }

    def require_own_policy(self) -> None:
        """Raise if the model was loaded under a different policy, to avoid mixing results from two policies."""
        if self.cursors.read(MODEL_POLICY).get("policy", str(self.policy)) != str(
            self.policy
        ):
            raise ValueError(
                f"{self.root} was loaded under another policy; load a new warehouse to change it"
            )

    @contextmanager
    def all_or_nothing(self) -> Iterator["Warehouse"]:
        """Yield a transactional warehouse that commits table versions and cursors only if the run succeeds.

        If the run fails, its files are deleted. If the commit is interrupted, the next run completes it.
        """
        transaction = _WarehouseTransaction(self)
        try:
            yield transaction
        except Exception:
            for table in transaction.tables.values():
                table.discard_own_batches()
            raise
        for commit_step in transaction.steps:
            commit_step()

    def admit(self, validated_df: DataFrame, description: str) -> DataFrame:
        """Return the validated rows unchanged. In strict mode, raise if any row is invalid."""
        if self.strict:
            require_valid(validated_df, description)
        return validated_df


class _WarehouseTransaction(Warehouse):
    """A single run's view of the warehouse, including its uncommitted writes."""

    def __init__(self, base: Warehouse):
        super().__init__(base.spark, base.root, base.strict, base.policy)
        self.steps: Steps = []
        self.tables: dict[str, Table] = {}
        self.cursors = BufferedCursorStore(base.cursors, self.steps)

    def table(self, name: str) -> Table:
        if name not in self.tables:
            table = super().table(name)
            table.journal = BufferedJournal(table.journal, self.steps)
            self.tables.setdefault(name, table)
        return self.tables[name]
