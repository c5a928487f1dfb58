"""Helpers for reading landing directories as streams and starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.times import epoch_seconds
from tiffin.plans.warehouse import Warehouse
from tiffin.sources.documents import to_bonus_envelopes
from tiffin.sources.feeds import DOCUMENT_TABLES, SCHEMAS, Feeds
from tiffin.storage.scratch import new_scratch_path
from tiffin.storage.table import COMPRESSION


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``path`` using the input table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "recursiveFileLookup", "true"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def envelope_stream(feed: str, read_stream: Callable[[str], DataFrame]) -> DataFrame:
    """Return a feed's envelope stream, calling ``read_stream`` with the name of its input table."""
    return (
        to_bonus_envelopes(read_stream("bonus_events"))
        if feed == "events"
        else read_stream(DOCUMENT_TABLES[feed])
    )


def replay(feeds: Feeds, table: str, batches: int = 3) -> DataFrame:
    """Replay an existing input table as a stream of approximately ``batches`` micro-batches.

    Rows are copied unchanged into files partitioned by ``loaded_at`` range, without a shuffle.
    """
    df = feeds.table(table)
    arrival_expr = epoch_seconds("loaded_at")
    min_ts, max_ts = df.selectExpr(
        f"coalesce(min({arrival_expr}), 0)", f"coalesce(max({arrival_expr}), 0)"
    ).first()
    path = new_scratch_path(feeds.spark, f"replay-{table}")
    bucketed_df = df.selectExpr(
        "*",
        f"({arrival_expr} - {min_ts}) * {batches} div {max_ts - min_ts + 1} AS span",
    )
    (bucketed_df.write.partitionBy("span") if max_ts > min_ts else df.write).parquet(
        path, compression=COMPRESSION
    )
    num_files = len(feeds.spark.read.schema(SCHEMAS[table]).parquet(path).inputFiles())
    return read_parquet_stream(
        feeds.spark, path, table, files_per_batch=-(-num_files // batches)
    )


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a checkpointed query that calls ``process_batch`` on each micro-batch.

    ``every`` is the trigger interval, e.g. ``"15 minutes"``. Without it, the query processes all
    available data and stops.
    """
    writer = stream.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/checkpoints/{name}"
    ).start()
