"""Feed health reports: latency, duplicates, schema drift and rows a time cursor would miss."""

from pyspark.sql import DataFrame

from tiffin.functions.json import canonicalize, json_type
from tiffin.functions.times import (
    cut_to_second,
    to_date,
    month_start,
    seconds_between,
    timestamp_literal,
)
from tiffin.operators.fields import parse_json_fields
from tiffin.operators.grouping import summarize
from tiffin.operators.joins import lookup_join
from tiffin.operators.quantiles import exact_quantiles
from tiffin.operators.sequences import time_bucket_sql, with_running_aggregate
from tiffin.sources.workflow_state import START_TIME
from tiffin.storage.scratch import materialize

LATE_AFTER_SECONDS = 3600


def compute_freshness(envelopes: DataFrame) -> DataFrame:
    """Compute volume, duplicates and latency from source update to landing, per ``feed`` and load date."""
    group_keys = ["feed", "load_date"]
    arrivals = summarize(
        envelopes, ["feed", "load_id", "update_ts", "loaded_at"], copies="count(*)"
    )
    arrivals = materialize(
        arrivals.selectExpr(
            "feed",
            "loaded_at",
            "copies",
            f"{to_date('loaded_at')} AS load_date",
            f"{seconds_between('update_ts', 'loaded_at')} AS delay",
        ),
        "arrivals",
    )
    totals = summarize(
        arrivals,
        group_keys,
        arrivals="count(*)",
        extra_copies="sum(copies - 1)",
        late_rows=f"count_if(delay > {LATE_AFTER_SECONDS})",
        max_delay_s="max(delay)",
        runs="count(DISTINCT loaded_at)",
    )
    delay_counts = summarize(arrivals, [*group_keys, "delay"], arrivals="count(*)")
    medians = exact_quantiles(
        delay_counts, group_keys, "delay", "arrivals", {"median_delay_s": "0.5"}
    )
    return totals.join(medians, group_keys).select(
        *group_keys,
        "arrivals",
        "extra_copies",
        "late_rows",
        "median_delay_s",
        "max_delay_s",
        "runs",
    )


def find_missed_by_time_cursor(envelopes: DataFrame) -> DataFrame:
    """Find well-formed, late-arriving rows that a loader using a source timestamp cursor would permanently skip."""
    well_formed = parse_json_fields(envelopes, "object_value").where("NOT broken")
    arrivals = materialize(
        well_formed.select("feed", "load_id", "object_id", "update_ts", "loaded_at"),
        "arrivals",
    )
    run_cursors = with_running_aggregate(
        summarize(arrivals, ["feed", "loaded_at"], newest="max(update_ts)"),
        ["feed"],
        ["loaded_at"],
        time_bucket_sql(arrivals, "loaded_at"),
        "newest",
        "reached",
        aggregate="max",
        include_current=False,
    ).selectExpr(
        "feed",
        "loaded_at",
        f"greatest({cut_to_second('reached')}, {timestamp_literal(START_TIME)}) AS cursor_ts",
    )
    with_cursor = lookup_join(arrivals, run_cursors, ["feed", "loaded_at"])
    key_status = summarize(
        with_cursor,
        ["feed", "object_id"],
        current_load="max(struct(update_ts, load_id)).load_id",
        key_never_read="bool_and(update_ts < cursor_ts)",
    )
    return lookup_join(
        with_cursor.where("update_ts < cursor_ts").distinct(),
        key_status,
        ["feed", "object_id"],
    ).selectExpr(
        *arrivals.columns,
        "cursor_ts",
        "load_id = current_load AS is_current",
        "key_never_read",
    )


def profile_fields(envelopes: DataFrame) -> DataFrame:
    """Count documents by ``feed``, month, top-level field and JSON type."""
    documents = parse_json_fields(envelopes.distinct(), "object_value").where(
        "NOT broken"
    )
    # Append one null entry per document to get the total document count in the same pass.
    entries_sql = f"""inline(array_append(
        transform(map_entries(cast(parse_json(object_value) AS map<string, variant>)),
            entry -> struct(entry.key AS field_name, {json_type("entry.value")} AS json_type)), NULL))"""
    field_counts = summarize(
        documents.selectExpr("feed", "loaded_at", entries_sql),
        ["feed", f"{month_start('loaded_at')} AS month", "field_name", "json_type"],
        documents="count(*)",
        first_in_month="min(loaded_at)",
    )
    field_counts = materialize(field_counts, "fields")
    feed_totals = field_counts.where("field_name IS NULL").selectExpr(
        "feed", "month", "documents AS feed_documents"
    )
    field_keys = ["feed", "field_name", "json_type"]
    first_seen = summarize(
        field_counts, field_keys, first_loaded_at="min(first_in_month)"
    )
    return lookup_join(
        field_counts.join(first_seen, field_keys), feed_totals, ["feed", "month"]
    ).select(
        "feed",
        "month",
        "field_name",
        "json_type",
        "documents",
        "feed_documents",
        "first_loaded_at",
    )


def find_equivalent_documents(envelopes: DataFrame) -> DataFrame:
    """Return each row's canonical JSON and the first load with the same key and an equivalent document."""
    parsed = parse_json_fields(
        envelopes.select("load_id", "object_id", "object_value").distinct(),
        "object_value",
    )
    canonical_docs = materialize(
        parsed.selectExpr(
            "load_id",
            "object_id",
            f"if(broken, NULL, {canonicalize('object_value')}) AS canonical_json",
        ),
        "canonical",
    ).selectExpr("*", "unhex(sha2(canonical_json, 256)) AS digest")
    first_loads = summarize(
        canonical_docs, ["object_id", "digest"], first_equal_load_id="min(load_id)"
    )
    joined = lookup_join(canonical_docs, first_loads, ["object_id", "digest"])
    return joined.select(
        "load_id", "object_id", "canonical_json", "first_equal_load_id"
    )
