"""The mart job: keep both payout marts in sync with the released model layer.

Monthly courier pay is not additive, since one rating can reprice the whole month. The job therefore never
applies deltas. It finds the periods that changed rows enter or leave and recomputes them from the facts.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tiffin.functions.times import to_date, month_start
from tiffin.model import marts
from tiffin.model.policy import FIRST_YEAR, LAST_YEAR, Policy
from tiffin.operators.constraints import first_match_sql, require_none
from tiffin.operators.grouping import struct_sql, summarize, union_all
from tiffin.operators.history import HISTORY_START
from tiffin.operators.joins import key_scope
from tiffin.plans.progress import InputSnapshots
from tiffin.plans.warehouse import Warehouse, period_sql
from tiffin.session import run_concurrently
from tiffin.storage.table import Snapshot


class Mart(ABC):
    """A materialized aggregate with one row per payee and period.

    Attributes:
        name: Name of the table and of the workflow that loads it.
        facts: Model tables to aggregate.
        payees: Dimension table that provides payee names.
        key: Unique key columns, starting with the payee.
        measures: Columns that must not overflow their type or be negative.
        name_column: Column that holds the payee's name.
        name_parts: Columns of ``payees`` that make up the name.
        fact_period: SQL expression for the period of a ``facts`` row, as a date.
        period: SQL expression for the period of a mart row.
    """

    name: str
    facts: tuple[str, ...]
    payees: str
    key: tuple[str, ...]
    measures: tuple[str, ...]
    name_column: str
    name_parts: tuple[str, ...]
    fact_period: str
    period: str

    @property
    def inputs(self) -> tuple[str, ...]:
        return (*self.facts, self.payees)

    @abstractmethod
    def add_up(self, fact_dfs: list[DataFrame], policy: Policy) -> DataFrame:
        """Aggregate rows from the ``facts`` tables into the mart's key and measures."""

    @abstractmethod
    def with_names(self, totals_df: DataFrame, payees_df: DataFrame) -> DataFrame:
        """Join payee names to the totals to produce the mart's rows."""

    def refresh(self, warehouse: Warehouse, model: Mapping[str, Snapshot]) -> None:
        """Replace the rows affected by model changes, then save the cursor with the latest period."""
        inputs = InputSnapshots(
            warehouse, self.name, {name: model[name] for name in self.inputs}
        )
        if not inputs.changed():
            return
        if inputs.is_first_run:
            self._recompute(warehouse, inputs, lambda snapshot, period_expr: snapshot)
        else:
            if inputs.changed(*self.facts):
                self._recompute_touched_periods(warehouse, inputs)
            if inputs.changed(self.payees):
                self._carry_renames(warehouse, inputs)
        warehouse.cursors.store(
            self.name, {**inputs.versions(), "last_ts": self._latest_period(warehouse)}
        )

    def refresh_open_periods(
        self, warehouse: Warehouse, model: Mapping[str, Snapshot]
    ) -> date:
        """Recompute only the periods from the cursor onward, and return the first of them.

        Earlier periods are treated as closed and left unchanged. Skipped changes are not marked as
        processed, so a later ``refresh`` restates those periods.
        """
        start_date = date.fromisoformat(
            warehouse.cursors.read(self.name).get("last_ts", f"{HISTORY_START:%F}")
        )

        def filter_open_periods(snapshot: Snapshot, period_expr: str) -> Snapshot:
            return snapshot.where(
                f"period >= DATE '{start_date.replace(day=1)}' AND {period_expr} >= DATE '{start_date}'"
            )

        self._recompute(
            warehouse, InputSnapshots(warehouse, self.name, model), filter_open_periods
        )
        warehouse.cursors.store(
            self.name,
            {"last_ts": max(self._latest_period(warehouse) or start_date, start_date)},
        )
        return start_date

    def _recompute_touched_periods(
        self, warehouse: Warehouse, inputs: InputSnapshots
    ) -> None:
        columns = (
            self.key[0],
            f"{self.fact_period} AS touched",
            f"{period_sql(self.fact_period)} AS period",
        )
        affected_df = union_all(
            inputs.changes(name).selectExpr(*columns) for name in self.facts
        ).distinct()
        with key_scope(affected_df, loose=True) as scope:
            if scope.size:
                self._recompute(
                    warehouse,
                    inputs,
                    lambda snapshot, period_expr: snapshot.within(
                        scope, self.key[0], period_expr
                    ),
                )

    def _recompute(
        self,
        warehouse: Warehouse,
        inputs: InputSnapshots,
        filter_fn: Callable[[Snapshot, str], Snapshot],
    ) -> None:
        totals_df = self.add_up(
            [filter_fn(inputs[name], self.fact_period).rows() for name in self.facts],
            inputs.policy,
        )
        table = warehouse.table(self.name)
        mart_df = self.with_names(totals_df, inputs[self.payees].rows())
        table.replace(filter_fn(table.snapshot(), self.period), mart_df, self._verify)

    def _carry_renames(self, warehouse: Warehouse, inputs: InputSnapshots) -> None:
        table = warehouse.table(self.name)
        name_expr = struct_sql(self.name_parts)
        changes_df = summarize(
            inputs.changes(self.payees),
            ["id", self.key[0]],
            renamed=f"min({name_expr}) != max({name_expr})",
        )
        with key_scope(
            changes_df.where("renamed").selectExpr(self.key[0])
        ) as renamed_scope:
            if renamed_scope.size:
                snapshot = table.snapshot().within(renamed_scope, self.key[0])
                payees_df = (
                    inputs[self.payees].within(renamed_scope, self.key[0]).rows()
                )
                table.replace(
                    snapshot,
                    self.with_names(snapshot.rows().drop(self.name_column), payees_df),
                )

    def _verify(self, df: DataFrame) -> None:
        rules = {
            "its period is out of range": f"year({self.period}) NOT BETWEEN {FIRST_YEAR} AND {LAST_YEAR}",
            **{
                f"{column} does not fit": f"{column} IS NULL"
                for column in self.measures
            },
            **{f"{column} is negative": f"{column} < 0" for column in self.measures},
        }
        checked_df = summarize(
            df,
            self.key,
            fault=f"if(count(*) > 1, 'its key is repeated', max({first_match_sql(rules)}))",
        )
        require_none(
            checked_df.where("fault IS NOT NULL"),
            f"{self.name} was not updated because rows break its rules",
        )

    def _latest_period(self, warehouse: Warehouse) -> date | None:
        """Find the latest period from the cursor's month onward, falling back to a full scan if there is none."""
        snapshot = warehouse.table(self.name).snapshot()
        last_ts = warehouse.cursors.read(self.name).get("last_ts")
        scans = (
            [snapshot.where(f"period >= {month_start(repr(last_ts))}"), snapshot]
            if last_ts
            else [snapshot]
        )
        return next(
            filter(
                None,
                (
                    scan.rows().selectExpr(f"max({self.period})").first()[0]
                    for scan in scans
                ),
            ),
            None,
        )


class SettlementReport(Mart):
    name = "dm_settlement_report"
    facts = ("dm_orders", "fct_product_sales")
    payees = "dm_restaurants"
    key = marts.SETTLEMENT_KEY
    measures = marts.SETTLEMENT_MEASURES
    name_column = "restaurant_name"
    name_parts = ("restaurant_name",)
    fact_period = to_date("order_ts")
    period = "settlement_date"

    def add_up(self, fact_dfs, policy):
        return marts.compute_settlements(marts.aggregate_daily_sales(*fact_dfs), policy)

    def with_names(self, totals_df, payees_df):
        return marts.with_restaurant_names(totals_df, payees_df)


class CourierLedger(Mart):
    name = "dm_courier_ledger"
    facts = ("fct_order_deliveries",)
    payees = "dm_couriers"
    key = marts.LEDGER_KEY
    measures = marts.LEDGER_MEASURES
    name_column = "courier_name"
    name_parts = ("courier_name", "courier_surname")
    fact_period = month_start("delivery_date")
    period = marts.LEDGER_MONTH

    def add_up(self, fact_dfs, policy):
        return marts.aggregate_monthly_courier_pay(*fact_dfs, policy).drop(
            "pay_percent"
        )

    def with_names(self, totals_df, payees_df):
        return marts.with_courier_names(totals_df, payees_df)


SETTLEMENT_REPORT = SettlementReport()
COURIER_LEDGER = CourierLedger()
MARTS: Mapping[str, Mart] = {
    mart.name: mart for mart in (SETTLEMENT_REPORT, COURIER_LEDGER)
}


def refresh_marts(warehouse: Warehouse, mart_names: Iterable[str] = MARTS) -> None:
    """Refresh the named marts using only the released model layer. A failure in one does not stop the other.

    A mart whose inputs have not been released yet is skipped until a later run.
    """
    model = warehouse.released_model()
    ready_marts = [
        MARTS[name] for name in mart_names if model.keys() >= set(MARTS[name].inputs)
    ]
    run_concurrently(
        warehouse.spark,
        {mart.name: partial(mart.refresh, warehouse, model) for mart in ready_marts},
    )


def payouts(warehouse: Warehouse) -> DataFrame:
    """Return monthly restaurant and courier payouts from the current mart tables."""
    return marts.aggregate_monthly_payouts(
        warehouse.read(SETTLEMENT_REPORT.name), warehouse.read(COURIER_LEDGER.name)
    )
