"""Reporting views of the model, read from a warehouse or computed directly from the feeds."""

from functools import cached_property

from pyspark.sql import DataFrame

from tiffin.model import dimensions, facts, marts
from tiffin.model.policy import STANDARD
from tiffin.operators.constraints import filter_valid, fail_on_overflow
from tiffin.plans.model_tables import MODEL_TABLES
from tiffin.plans.warehouse import Warehouse
from tiffin.session import run_concurrently
from tiffin.sources.documents import FIELDS, ORDER_HEADER
from tiffin.sources.feeds import Feeds
from tiffin.storage.scratch import materialize


class StoredModel:
    """The released model layer of a warehouse."""

    def __init__(self, warehouse: Warehouse):
        snapshots = warehouse.released_model()
        self.policy = warehouse.policy
        self.users = snapshots["dm_users"].rows()
        self.couriers = snapshots["dm_couriers"].rows()
        self.restaurants = snapshots["dm_restaurants"].rows()
        self.products = snapshots["dm_products"].rows().drop("listed_at")
        self.orders = snapshots["dm_orders"].rows()
        self.sales = snapshots["fct_product_sales"].rows()
        self.delivery_facts = snapshots["fct_order_deliveries"].rows()


class DerivedModel:
    """The same tables as ``StoredModel``, computed lazily from the feeds.

    Pass ``feeds.before(timestamp)`` for a point-in-time view of the model.
    """

    policy = STANDARD

    def __init__(self, feeds: Feeds):
        self.feeds = feeds

    @cached_property
    def users(self) -> DataFrame:
        return _select_valid_rows(
            dimensions.users(self.feeds.versions("users", *FIELDS["users"])), "dm_users"
        )

    @cached_property
    def couriers(self) -> DataFrame:
        return _select_valid_rows(
            dimensions.couriers(self.feeds.versions("couriers", "full_name")),
            "dm_couriers",
        )

    @cached_property
    def restaurants(self) -> DataFrame:
        history = dimensions.restaurants(
            self.feeds.versions("restaurants", "restaurant_name")
        )
        return materialize(_select_valid_rows(history, "dm_restaurants"), "restaurants")

    @cached_property
    def products(self) -> DataFrame:
        items = dimensions.build_menu_items(
            self.feeds.versions("restaurants", *FIELDS["restaurants"]), self.restaurants
        )
        return materialize(
            _select_valid_rows(dimensions.products(items), "dm_products").drop(
                "listed_at"
            ),
            "products",
        )

    @cached_property
    def orders(self) -> DataFrame:
        return self._orders_with_items.drop("items")

    @cached_property
    def sales(self) -> DataFrame:
        line_items = facts.build_product_sales(
            self._orders_with_items, self._sales_inputs["events"], self.products
        )
        return _select_valid_rows(line_items, "fct_product_sales")

    @cached_property
    def delivery_facts(self) -> DataFrame:
        orders = dimensions.orders(
            self.feeds.current("orders", *ORDER_HEADER), self.users, self.restaurants
        )
        return self.delivery_facts_of(filter_valid(orders))

    def delivery_facts_of(self, orders: DataFrame) -> DataFrame:
        """Build ``delivery_facts`` from an existing orders DataFrame to avoid parsing the orders again."""
        deliveries = dimensions.deliveries(
            self.feeds.current("deliveries", *FIELDS["deliveries"]), self.couriers
        )
        return _select_valid_rows(
            facts.build_order_deliveries(filter_valid(deliveries), orders),
            "fct_order_deliveries",
        )

    @cached_property
    def _orders_with_items(self) -> DataFrame:
        orders = dimensions.orders(
            self._sales_inputs["orders"], self.users, self.restaurants
        )
        return _select_valid_rows(orders, "dm_orders", "items")

    @cached_property
    def _sales_inputs(self) -> dict[str, DataFrame]:
        """Parse and materialize the two large feeds once, concurrently with building the SCD Type 2 dimensions."""
        return run_concurrently(
            self.feeds.spark,
            {
                "products": lambda: self.products,
                "orders": lambda: materialize(
                    self.feeds.current("orders", *FIELDS["orders"]), "orders"
                ),
                "events": lambda: materialize(self.feeds.bonus_events(), "events"),
            },
        )


type Model = StoredModel | DerivedModel


def settlements(model: Model) -> DataFrame:
    """Return the settlement report's key columns and measures."""
    daily_sales = marts.aggregate_daily_sales(model.orders, model.sales)
    return fail_on_overflow(
        marts.compute_settlements(daily_sales, model.policy), marts.SETTLEMENT_MEASURES
    )


def courier_months(model: Model) -> DataFrame:
    """Return the courier ledger's key columns and measures, plus ``pay_percent`` and ``month`` as a date."""
    monthly_pay = fail_on_overflow(
        marts.aggregate_monthly_courier_pay(model.delivery_facts, model.policy),
        marts.LEDGER_MEASURES,
    )
    return monthly_pay.selectExpr("*", f"{marts.LEDGER_MONTH} AS month")


def _select_valid_rows(
    validated_df: DataFrame, table_name: str, *extra_columns: str
) -> DataFrame:
    table = MODEL_TABLES[table_name]
    return filter_valid(validated_df).selectExpr(
        *table.key, *table.columns, *extra_columns
    )
