"""Command-line interface for schedulers and operators. Each command runs one job to completion."""

import argparse
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from tiffin.errors import DataQualityError, JobsFailedError
from tiffin.model.policy import LEGACY, STANDARD
from tiffin.plans import pulls
from tiffin.plans.intake import FEEDS
from tiffin.plans.mart_layer import payouts
from tiffin.plans.refresh import ALL_TABLES, refresh_warehouse
from tiffin.plans.schedules import build_scheduled_jobs
from tiffin.plans.staging import adopt_cursors
from tiffin.plans.upkeep import (
    awaited_keys,
    compact_tables,
    model_census,
    set_aside_counts,
)
from tiffin.plans.views import StoredModel, courier_months, settlements
from tiffin.plans.warehouse import Warehouse
from tiffin.reports import finance, sales
from tiffin.session import build_session
from tiffin.sources.feeds import Feeds
from tiffin.streaming.model import start_model_refresh
from tiffin.streaming.runner import envelope_stream, read_parquet_stream

log = logging.getLogger("tiffin")

LOADING_COMMANDS = {
    "refresh": "take the landed feeds through the model to both marts",
    "stream": "keep model and marts current as files appear in the input tables' folders",
    "stage-bonuses": "stage the bonus system's events, accounts and ranks",
    "stage-orders": "stage the order system's exports",
    "stage-deliveries": "stage the delivery service's pages",
    "model": "load dimensions and facts from what has landed or been staged",
}
WAREHOUSE_REPORTS = {
    "awaited-keys": awaited_keys,
    "census": model_census,
    "payouts": payouts,
    "set-aside": set_aside_counts,
}
MODEL_REPORTS = {
    "pay-statement": lambda model: finance.with_running_pay(
        finance.build_pay_statement(model.delivery_facts, model.policy)
    ),
    "price-audit": lambda model: sales.audit_prices(model.sales, model.products),
    "rolling-sales": lambda model: sales.compute_rolling_sales(settlements(model)),
    "sales-detail": lambda model: sales.build_sales_detail(
        model.sales, model.users, model.restaurants, model.products
    ),
    "settlement-rollup": lambda model: finance.roll_up_settlements(settlements(model)),
    "tier-moves": lambda model: finance.compute_tier_transitions(courier_months(model)),
    "top-products": lambda model: sales.get_top_products(model.sales),
}


def main(
    argv: Sequence[str] | None = None,
    connect: Callable[..., pulls.LiveSources] = pulls.connect,
) -> int:
    """Run a command and return its exit code: 1 if a source failed or strict mode found an invalid row.

    ``connect`` is the client factory for ``pull``; override it for sources the default clients cannot reach.
    """
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(args.master)
    warehouse = Warehouse(
        spark, args.warehouse, args.strict, LEGACY if args.legacy_rules else STANDARD
    )
    feeds = Feeds(spark, args.input)
    try:
        match args.command:
            case "refresh":
                refresh_warehouse(
                    warehouse, feeds.envelopes, args.tables, check_keys=True
                )
            case "stream":
                _run_streaming(warehouse, args.input, args.every)
            case "pull":
                now = datetime.now(UTC).replace(tzinfo=None)
                sources = connect(spark, tomllib.loads(args.sources.read_text()), now)
                pulls.pull_all(warehouse, sources, now, args.full_refresh)
            case "adopt-cursors":
                adopt_cursors(warehouse, feeds.table("workflow_state"))
            case "report":
                _write_or_show(_build_report(warehouse, args.name), args.output)
            case "compact":
                compact_tables(warehouse, args.min_batches)
            case job:
                build_scheduled_jobs(warehouse, feeds, args.full_refresh)[job]()
    except (DataQualityError, JobsFailedError) as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    return 0


def _run_streaming(
    warehouse: Warehouse, input_dir: str, trigger_interval: str | None
) -> None:
    def read_table_stream(name: str) -> DataFrame:
        return read_parquet_stream(warehouse.spark, f"{input_dir}/{name}.parquet", name)

    # Only new files trigger a micro-batch, so load any already staged rows first.
    refresh_warehouse(warehouse, check_keys=True)
    streams = {feed: envelope_stream(feed, read_table_stream) for feed in FEEDS}
    start_model_refresh(
        warehouse, "landing", streams, ALL_TABLES, every=trigger_interval
    ).awaitTermination()


def _build_report(warehouse: Warehouse, name: str) -> DataFrame:
    if name in WAREHOUSE_REPORTS:
        return WAREHOUSE_REPORTS[name](warehouse)
    return MODEL_REPORTS[name](StoredModel(warehouse))


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tiffin", description="Load and report on a food-delivery warehouse."
    )
    parser.set_defaults(input="", strict=False, full_refresh=False)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--warehouse", required=True, help="the warehouse folder"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit gives one"
        )
        subparser.add_argument(
            "--legacy-rules",
            action="store_true",
            help="work money out under the legacy rules",
        )
        return subparser

    for name, summary in LOADING_COMMANDS.items():
        load_parser = add_command(name, summary)
        load_parser.add_argument(
            "--input", required=True, help="the folder with the input tables"
        )
        load_parser.add_argument(
            "--strict",
            action="store_true",
            help="fail on a bad row and do not quarantine it",
        )
        if name == "refresh":
            load_parser.add_argument(
                "--tables",
                nargs="+",
                choices=ALL_TABLES,
                default=ALL_TABLES,
                metavar="TABLE",
            )
        if name == "stream":
            load_parser.add_argument(
                "--every",
                help="an interval such as '15 minutes'; without it, stop when drained",
            )
        if name in ("stage-bonuses", "stage-orders"):
            load_parser.add_argument(
                "--full-refresh",
                action="store_true",
                help="read again from the starting cursor",
            )
    pull_parser = add_command(
        "pull", "stage what is new in the three live source systems"
    )
    pull_parser.add_argument(
        "--sources",
        type=Path,
        required=True,
        help="a TOML file that says how to reach them",
    )
    pull_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail a source on a bad row and do not quarantine it",
    )
    pull_parser.add_argument(
        "--full-refresh",
        action="store_true",
        help="read again from the starting cursors",
    )
    adopt_parser = add_command(
        "adopt-cursors", "take over the staging cursors that an earlier loader left"
    )
    adopt_parser.add_argument(
        "--input", required=True, help="the folder with the table workflow_state"
    )
    add_command("marts", "fill both marts from the released model")
    report_parser = add_command(
        "report", "show the first rows of a report, or write all of it"
    )
    report_parser.add_argument("name", choices=[*WAREHOUSE_REPORTS, *MODEL_REPORTS])
    report_parser.add_argument(
        "--output", help="a new folder to write the report to, as Parquet"
    )
    compact_parser = add_command(
        "compact",
        "fold each fragmented table's batches together, while no other job runs",
    )
    compact_parser.add_argument(
        "--min-batches",
        type=int,
        default=32,
        help="leave tables with fewer batches alone",
    )
    return parser
