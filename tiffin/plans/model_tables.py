"""The ten model tables and their incremental load logic.

A document does not indicate whether its key already exists, or in which monthly partition. The order
and delivery dimensions therefore look up the affected keys in the key column of their feed's history.
All other order and delivery reads are pruned to those months, or to the months of the changed rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tiffin.functions.text import surrogate_key
from tiffin.functions.times import month_start, timestamp_literal
from tiffin.model import dimensions, facts
from tiffin.model.policy import Policy
from tiffin.operators.constraints import LOADED, require_none
from tiffin.operators.grouping import struct_sql, summarize, union_all
from tiffin.operators.history import (
    HISTORY_END,
    HISTORY_START,
    in_history_range_sql,
    find_open_version_violations,
)
from tiffin.plans.increment import Increment, semi_join
from tiffin.plans.progress import InputSnapshots
from tiffin.plans.warehouse import Warehouse, period_sql
from tiffin.sources.documents import (
    ARRIVAL_ORDER,
    ORDER_HEADER,
    VERSION_ORDER,
    current,
    get_latest_bonus_events,
)
from tiffin.storage.table import Snapshot

_ENVELOPE_COLUMNS = ("object_id", *VERSION_ORDER, "source_text")
_ADDRESS_COLUMNS = ("street_name", "house_num", "flat_num")
_VALIDITY_COLUMNS = ("active_from", "active_to")


class ModelTable(ABC):
    """Base class for dimension and fact tables.

    Attributes:
        name: Name of the table and of the workflow that loads it.
        inputs: Upstream tables it is computed from.
        key: Natural key columns, from which the surrogate ``id`` is derived.
        columns: Non-key columns.
        references: Maps each foreign key to its parent table and the columns holding the parent's natural key.
        source: Lineage columns recorded for pending and quarantined rows.
    """

    name: str
    inputs: tuple[str, ...]
    key: tuple[str, ...]
    columns: tuple[str, ...] = ()
    references: Mapping[str, tuple[str, tuple[str, ...]]] = {}
    source: tuple[str, ...] = ("object_id", *ARRIVAL_ORDER, "source_text AS text")

    @property
    def needs(self) -> set[str]:
        """The tables that must be loaded before this one."""
        return {*self.inputs, *(parent for parent, _ in self.references.values())}

    @property
    def surrogates(self) -> dict[str, str]:
        """SQL expressions that derive the surrogate ``id`` and each foreign key from the stored columns."""
        keys = {"id": self.key} | {
            column: key for column, (_, key) in self.references.items()
        }
        return {column: surrogate_key(*key) for column, key in keys.items()}

    @abstractmethod
    def load(self, warehouse: Warehouse, inputs: InputSnapshots) -> Snapshot:
        """Update the stored table from its inputs. The load is idempotent."""

    def stored_form(self, validated_df: DataFrame) -> DataFrame:
        """Add surrogate keys to validated rows and drop intermediate columns."""
        return validated_df.selectExpr(
            *(
                f"{key_expr} AS {column}"
                for column, key_expr in self.surrogates.items()
            ),
            *self.key,
            *self.columns,
            f"if(rule IS NULL, NULL, {struct_sql(self.source)}) AS source",
            "rule",
        )


class InsertOnlyTable(ModelTable):
    """A table that inserts new keys from incoming documents and never updates existing rows."""

    @abstractmethod
    def build(self, versions: DataFrame) -> DataFrame:
        """Build and validate rows from the given document versions."""

    def load(self, warehouse: Warehouse, inputs: InputSnapshots) -> Snapshot:
        df = warehouse.admit(
            self.stored_form(self.build(inputs.added(*self.inputs))), self.name
        )
        return warehouse.table(self.name).insert_unseen(df, ["id", "source"])


class RecomputedTable(ModelTable):
    """A table whose rows are recomputed for each affected value of its first key column."""

    @abstractmethod
    def build(self, policy: Policy, *inputs: DataFrame) -> DataFrame:
        """Build and validate rows from one DataFrame of loaded rows per table in ``inputs``."""

    @abstractmethod
    def rebuild(
        self, inputs: InputSnapshots, target: Snapshot, increment: Increment
    ) -> tuple[Snapshot, DataFrame] | None:
        """Return the subset of the target affected by input changes and its validated replacement, or ``None``."""

    def verify(self, df: DataFrame) -> None:
        """Raise if the recomputed rows must not be published."""

    def load(self, warehouse: Warehouse, inputs: InputSnapshots) -> Snapshot:
        table = warehouse.table(self.name)
        target = table.snapshot()
        with Increment() as increment:
            if inputs.is_first_run:
                outdated, df = target, self.build(
                    inputs.policy, *(inputs[name].rows() for name in self.inputs)
                )
            elif rebuilt := self.rebuild(inputs, target, increment):
                outdated, df = rebuilt
            else:
                return target
            replacement_df = warehouse.admit(self.stored_form(df), self.name)
            return table.replace(outdated, replacement_df, self.verify, self.surrogates)


class VersionedTable(RecomputedTable):
    """An SCD Type 2 table. Late-arriving documents are ordered by event time and may split or merge versions."""

    def verify(self, df: DataFrame) -> None:
        require_none(
            find_open_version_violations(df, self.key[:1]),
            f"{self.name} has keys without one open version",
        )


class Users(InsertOnlyTable):
    name = "dm_users"
    inputs = ("users_versions",)
    key = ("user_key",)
    columns = ("user_name", "user_login")

    def build(self, versions):
        return dimensions.users(versions)


class Addresses(InsertOnlyTable):
    name = "dm_addresses"
    inputs = ("deliveries_versions",)
    key = _ADDRESS_COLUMNS

    def build(self, versions):
        return dimensions.build_address_dimension(
            versions.selectExpr(*_ENVELOPE_COLUMNS, "address")
        )


class Timestamps(InsertOnlyTable):
    name = "dm_timestamps"
    inputs = ("orders_versions",)
    key = ("ts",)
    columns = ("year", "month", "day", "time", "date")

    def build(self, versions):
        return dimensions.build_timestamp_dimension(
            versions.selectExpr(*_ENVELOPE_COLUMNS, "order_ts")
        )


class Couriers(RecomputedTable):
    name = "dm_couriers"
    inputs = ("couriers_versions",)
    key = ("courier_key",)
    columns = ("courier_name", "courier_surname")

    def build(self, policy, versions):
        return dimensions.couriers(versions)

    def rebuild(self, inputs, target, increment):
        scope = increment.scope([inputs.added("couriers_versions")], "object_id")
        versions = inputs["couriers_versions"].within(scope, "object_id").rows()
        return target.within(scope, "courier_key"), self.build(inputs.policy, versions)


class Restaurants(VersionedTable):
    name = "dm_restaurants"
    inputs = ("restaurants_versions",)
    key = ("restaurant_key", "active_from")
    columns = ("active_to", "restaurant_name")

    def build(self, policy, versions):
        return dimensions.restaurants(versions)

    def rebuild(self, inputs, target, increment):
        scope = increment.scope([inputs.added("restaurants_versions")], "object_id")
        versions = inputs["restaurants_versions"].within(scope, "object_id").rows()
        return target.within(scope, "restaurant_key"), self.build(
            inputs.policy, versions
        )


class Products(VersionedTable):
    name = "dm_products"
    inputs = ("restaurants_versions", "dm_restaurants")
    key = ("product_key", "active_from")
    columns = (
        "active_to",
        "restaurant_key",
        "restaurant_active_from",
        "product_name",
        "product_price",
        "listed_at",
    )
    references = {
        "restaurant_id": (
            "dm_restaurants",
            ("restaurant_key", "restaurant_active_from"),
        )
    }
    source = ("restaurant_key AS object_id", *ARRIVAL_ORDER, "position")

    def build(self, policy, versions, restaurants):
        return dimensions.products(
            dimensions.build_menu_items(versions, restaurants), policy
        )

    def rebuild(self, inputs, target, increment):
        """Rebuild from the earliest new document. Older history cannot change, so its stored versions are reused."""
        updates = inputs.added("restaurants_versions").where(
            in_history_range_sql("update_ts")
        )
        (min_update_ts,) = updates.selectExpr("min(update_ts)").first()
        if min_update_ts is None:
            return None
        start = timestamp_literal(min_update_ts)
        menus = (
            inputs["restaurants_versions"]
            .where(f"period >= {month_start(start)} AND update_ts >= {start}")
            .rows()
        )
        # A new document can shift its restaurant's later versions, affecting any product on its later menus.
        listings = menus.selectExpr(
            "object_id", "explode(menu.product_key) AS product_key"
        )
        scope = increment.scope(
            [semi_join(listings, updates, "object_id")], "product_key"
        )
        menus = increment.hold(
            semi_join(menus, scope.select(listings, "product_key"), "object_id")
        )
        restaurants = increment.reuse(
            _get_restaurant_versions(
                menus.selectExpr("object_id AS restaurant_key"), inputs
            )
        )
        items = dimensions.build_menu_items(menus, restaurants)
        affected = target.within(scope, "product_key")
        prior_items = (
            affected.where(f"listed_at < {start}")
            .rows()
            .withColumnRenamed("listed_at", "update_ts")
        )
        items = increment.reuse(
            union_all([scope.select(items, "product_key"), prior_items]).select(
                *items.columns
            )
        )
        return affected.where(
            f"rule IS NULL OR listed_at >= {start}"
        ), dimensions.products(items, inputs.policy)


class Orders(RecomputedTable):
    name = "dm_orders"
    inputs = ("orders_versions", "dm_users", "dm_restaurants")
    key = ("order_key",)
    columns = (
        "user_key",
        "restaurant_key",
        "restaurant_active_from",
        "order_ts",
        "order_status",
    )
    references = {
        "user_id": ("dm_users", ("user_key",)),
        "restaurant_id": (
            "dm_restaurants",
            ("restaurant_key", "restaurant_active_from"),
        ),
        "timestamp_id": ("dm_timestamps", ("order_ts",)),
    }

    def build(self, policy, versions, users, restaurants):
        headers = dimensions.select_order_headers(
            versions.select(*_ENVELOPE_COLUMNS, *ORDER_HEADER), policy
        )
        return dimensions.orders(headers, users, restaurants)

    def rebuild(self, inputs, target, increment):
        affected_dfs = [
            inputs.added("orders_versions").selectExpr("object_id AS order_key")
        ]
        if inputs.changed("dm_users"):
            affected_dfs.append(
                semi_join(target.pending(), inputs.added("dm_users"), "user_key")
            )
        if inputs.changed("dm_restaurants"):
            affected_dfs.append(
                _find_rows_with_version_changes(
                    target,
                    inputs.changes("dm_restaurants"),
                    "restaurant_key",
                    increment,
                )
            )
        scope = increment.scope(affected_dfs, "order_key")
        if not scope.size:
            return None
        history = inputs["orders_versions"]
        scope = history.locate(scope, "object_id")
        versions = increment.hold(
            history.within(scope, "object_id")
            .rows()
            .select(*_ENVELOPE_COLUMNS, *ORDER_HEADER)
        )
        users = semi_join(inputs["dm_users"].rows(), versions, "user_key")
        restaurants = increment.reuse(_get_restaurant_versions(versions, inputs))
        return target.within(scope, "order_key"), self.build(
            inputs.policy, versions, users, restaurants
        )


class Deliveries(RecomputedTable):
    name = "dm_deliveries"
    inputs = ("deliveries_versions", "dm_couriers")
    key = ("delivery_key",)
    columns = ("courier_key", *_ADDRESS_COLUMNS, "delivery_date")
    references = {
        "courier_id": ("dm_couriers", ("courier_key",)),
        "address_id": ("dm_addresses", _ADDRESS_COLUMNS),
    }
    _fields = (*_ENVELOPE_COLUMNS, "courier_key", "address", "delivery_ts")

    def build(self, policy, versions, couriers):
        return dimensions.deliveries(current(versions.select(*self._fields)), couriers)

    def rebuild(self, inputs, target, increment):
        affected_dfs = [
            inputs.added("deliveries_versions").selectExpr("object_id AS delivery_key")
        ]
        affected_dfs += _find_rows_with_parent_changes(
            target, inputs, "dm_couriers", "courier_key", increment
        )
        scope = increment.scope(affected_dfs, "delivery_key")
        if not scope.size:
            return None
        history = inputs["deliveries_versions"]
        scope = history.locate(scope, "object_id")
        versions = increment.hold(
            history.within(scope, "object_id").rows().select(*self._fields)
        )
        couriers = semi_join(inputs["dm_couriers"].rows(), versions, "courier_key")
        return target.within(scope, "delivery_key"), self.build(
            inputs.policy, versions, couriers
        )


class OrderDeliveries(RecomputedTable):
    name = "fct_order_deliveries"
    inputs = ("deliveries_versions", "dm_deliveries", "dm_orders")
    key = ("delivery_key",)
    columns = (
        "order_key",
        "courier_key",
        "delivery_date",
        "rate",
        "order_total_sum",
        "tip_sum",
    )
    references = {
        "delivery_id": ("dm_deliveries", ("delivery_key",)),
        "order_id": ("dm_orders", ("order_key",)),
    }
    _fields = (*_ENVELOPE_COLUMNS, "order_key", "rate", "order_sum", "tip_sum")

    def build(self, policy, versions, deliveries, orders):
        measures = facts.get_delivery_measures(versions.select(*self._fields), policy)
        return facts.build_order_deliveries(
            deliveries.join(
                measures.selectExpr("*", "object_id AS delivery_key"), "delivery_key"
            ),
            orders,
        )

    def rebuild(self, inputs, target, increment):
        affected_dfs = [
            inputs.added("deliveries_versions").selectExpr(
                "object_id AS delivery_key", "delivery_ts AS delivery_date"
            ),
            inputs.changes("dm_deliveries"),
            *_find_rows_with_parent_changes(
                target, inputs, "dm_orders", "order_key", increment
            ),
        ]
        scope = increment.scope(
            affected_dfs, "delivery_key", f"{period_sql('delivery_date')} AS period"
        )
        if not scope.size:
            return None
        # The version with the original order total may be in any monthly partition.
        version_scope = (
            scope.in_any_period() if inputs.policy.ignore_sum_corrections else scope
        )
        versions = (
            inputs["deliveries_versions"]
            .within(version_scope, "object_id")
            .rows()
            .select(*self._fields)
        )
        versions = increment.reuse(versions)
        deliveries = inputs["dm_deliveries"].within(scope, "delivery_key").rows()
        orders = (
            inputs["dm_orders"]
            .within(increment.scope([versions], "order_key"), "order_key")
            .rows()
        )
        return target.within(scope, "delivery_key"), self.build(
            inputs.policy, versions, deliveries, orders
        )


class ProductSales(RecomputedTable):
    name = "fct_product_sales"
    inputs = ("orders_versions", "events_versions", "dm_orders", "dm_products")
    key = ("order_key", "product_key")
    columns = (
        "product_active_from",
        "product_count",
        "product_price",
        "total_sum",
        "bonus_payment",
        "bonus_grant",
        "order_ts",
        "user_key",
        "restaurant_key",
        "restaurant_active_from",
    )
    references = {
        "product_id": ("dm_products", ("product_key", "product_active_from")),
        "order_id": ("dm_orders", ("order_key",)),
    }
    source = ("order_key AS object_id",)
    _fields = ("object_id", *VERSION_ORDER, "items")

    def build(self, policy, versions, events, orders, products):
        items = current(versions.select(*self._fields)).selectExpr(
            "object_id AS order_key", "items"
        )
        return facts.build_product_sales(
            orders.join(items, "order_key"), get_latest_bonus_events(events), products
        )

    def rebuild(self, inputs, target, increment):
        affected_dfs = [
            inputs.added("orders_versions").selectExpr(
                "object_id AS order_key", "order_ts"
            ),
            inputs.changes("dm_orders"),
        ]
        if inputs.changed("events_versions"):
            bonus_scope = increment.scope(
                [inputs.added("events_versions")], "order_key"
            )
            affected_dfs.append(
                inputs["dm_orders"].within(bonus_scope, "order_key").rows()
            )
        if inputs.changed("dm_products"):
            affected_dfs.append(
                _find_rows_with_version_changes(
                    target, inputs.changes("dm_products"), "product_key", increment
                )
            )
        scope = increment.scope(
            affected_dfs, "order_key", f"{period_sql('order_ts')} AS period"
        )
        if not scope.size:
            return None
        versions = increment.hold(
            inputs["orders_versions"]
            .within(scope, "object_id")
            .rows()
            .select(*self._fields)
        )
        product_keys = versions.selectExpr("explode(items.product_key) AS product_key")
        return target.within(scope, "order_key"), self.build(
            inputs.policy,
            versions,
            inputs["events_versions"].within(scope.in_any_period(), "order_key").rows(),
            inputs["dm_orders"].within(scope, "order_key").rows(),
            increment.reuse(
                semi_join(
                    inputs["dm_products"]
                    .rows()
                    .select("product_key", *_VALIDITY_COLUMNS),
                    product_keys,
                    "product_key",
                )
            ),
        )


def _get_restaurant_versions(df: DataFrame, inputs: InputSnapshots) -> DataFrame:
    return semi_join(
        inputs["dm_restaurants"].rows().select("restaurant_key", *_VALIDITY_COLUMNS),
        df,
        "restaurant_key",
    )


def _find_rows_with_parent_changes(
    target: Snapshot,
    inputs: InputSnapshots,
    parent: str,
    key: str,
    increment: Increment,
) -> list[DataFrame]:
    """Return pending rows whose parent was added, and loaded rows whose parent was deleted (rare)."""
    if not inputs.changed(parent):
        return []
    resolved_df = semi_join(target.pending(), inputs.added(parent), key)
    deleted_scope = increment.scope([inputs.vanished(parent, key)], key)
    return (
        [resolved_df, target.within(deleted_scope, key).rows()]
        if deleted_scope.size
        else [resolved_df]
    )


def _find_rows_with_version_changes(
    target: Snapshot, changes: DataFrame, key: str, increment: Increment
) -> DataFrame:
    """Return a superset of the rows whose order time falls within an inserted or deleted version.

    A version where only ``active_to`` changed is adjacent to one of these. Loaded rows cannot reference a key
    that had no versions, so their scan is pruned to the months from the earliest change to an existing key.
    """
    versions = summarize(
        changes, [key, "active_from"], net="sum(change)", active_to="max(active_to)"
    )
    spans = summarize(
        versions.where("net != 0"),
        [f"{key} AS changed_key"],
        span_start="min(active_from)",
        span_end="max(active_to)",
        loaded_from=f"min(active_from) FILTER (WHERE net < 0 OR active_from > {timestamp_literal(HISTORY_START)})",
    )
    (start,) = increment.reuse(spans).selectExpr("min(loaded_from)").first()
    candidates = target.where(
        f"period >= {month_start(timestamp_literal(start or HISTORY_END))} OR outcome != '{LOADED}'"
    ).all_rows()
    join_condition = (
        f"{key} = changed_key AND order_ts >= span_start AND order_ts < span_end"
    )
    return candidates.join(spans, expr(join_condition), "left_semi")


# Topologically sorted: each table comes after its dependencies.
MODEL_TABLES: Mapping[str, ModelTable] = {
    table.name: table
    for table in (
        Users(),
        Couriers(),
        Addresses(),
        Timestamps(),
        Restaurants(),
        Products(),
        Orders(),
        Deliveries(),
        OrderDeliveries(),
        ProductSales(),
    )
}
