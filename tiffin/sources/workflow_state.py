"""Read cursors from the legacy loader's state table, which stores JSON settings per workflow key."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tiffin.functions.numbers import parse_integer
from tiffin.operators import fields
from tiffin.operators.fields import parse_json_fields

# Initial value for each cursor type.
START_ID = -1
START_OFFSET = 0
START_TIME = datetime(2022, 1, 1)


def _bigint_field(path: str) -> fields.Field:
    return fields.Field(path, "string", lambda expr: parse_integer(expr, "bigint"))


SETTINGS = {
    "last_id": _bigint_field("last_id"),
    "last_offset": _bigint_field("last_offset"),
    "last_update_ts": fields.time("last_update_ts"),
    "last_delivery_ts": fields.time("last_delivery_ts"),
}


def read_settings(
    state: DataFrame, workflows: Iterable[str]
) -> dict[str, dict[str, int | datetime]]:
    """Return the valid settings of each requested workflow, or an empty dict if it is not in the table."""
    settings: dict[str, dict] = {workflow: {} for workflow in workflows}
    parsed = parse_json_fields(
        state.where(col("workflow_key").isin(list(settings))),
        "workflow_settings",
        SETTINGS,
    )
    for row in parsed.select("workflow_key", *SETTINGS).take(len(settings)):
        settings[row.workflow_key] = {
            name: row[name] for name in SETTINGS if row[name] is not None
        }
    return settings


def time_cursor(state: DataFrame, workflow: str) -> datetime:
    """Return a workflow's ``last_update_ts``, defaulting to ``START_TIME``."""
    return read_settings(state, [workflow])[workflow].get("last_update_ts", START_TIME)
