"""Partition a corpus into size-bounded shards with extendible hashing, using only Spark SQL functions.

A bucket holds the documents that share a hash prefix. The corpus starts as one bucket, and any bucket over the
byte limit is split on the next bit until all buckets fit. Shards are named after their prefix, so when the
corpus grows, only the shards that overflow are renamed or lose documents.

To avoid running a Spark job per split, byte counts are aggregated into the slots of a directory that is
several bits deeper than the average shard, and each slot points to its shallowest bucket within the limit. An
oversized slot points to a deeper directory page. Directories are DataFrames joined on the hash prefix and are
never collected to the driver.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    lpad,
    octet_length,
    right,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from tiffin.llm.frames import (
    broadcast_if_small,
    unique_column_name,
    with_struct_fields,
    with_running_totals,
)
from tiffin.operators.grouping import summarize
from tiffin.operators.joins import lookup_join
from tiffin.session import apply_required_settings
from tiffin.storage.scratch import materialize

SHARD_BYTES = 64 << 20

HASH_BITS = 62

# Extra bits of depth in a directory page beyond the depth of its average shard.
SPARE_BITS = 3


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard`` (``s`` followed by the hash prefix bits), ``shard_depth`` and ``n_bytes`` (UTF-8 text size).

    No shard exceeds ``max_bytes``, except that an oversized document gets its own shard. Null or empty texts
    count as 0 bytes. Rows with the same ``doc_id`` and ``text`` share a hash and are colocated; if they alone
    exceed the limit, they are split across overflow shards named ``<shard>-0``, ``<shard>-1``, ...
    """
    apply_required_settings(docs.sparkSession)
    pages = _build_bucket_directory(
        docs.select(_document_hash().alias("hash"), _text_byte_length().alias("bytes")),
        max_bytes,
    )
    entry_col = unique_column_name(docs, "entry")
    bucket_col = unique_column_name(docs, "bucket")
    bucketed_docs = docs.withColumn(bucket_col, lit(None))
    for depth, page in pages:
        entries = broadcast_if_small(
            page.select(struct("slot", "bucket").alias(entry_col))
        )
        bucketed_docs = bucketed_docs.join(
            entries,
            _hash_prefix(_document_hash(), depth) == col(entry_col)["slot"],
            "left",
        )
        bucketed_docs = bucketed_docs.withColumn(
            bucket_col, coalesce(bucket_col, col(entry_col)["bucket"])
        ).drop(entry_col)

    bucket = col(bucket_col)
    if all(page.where("bucket.overflows").isEmpty() for _, page in pages):
        return with_struct_fields(bucketed_docs, _shard_struct(bucket)).drop(bucket_col)
    non_overflow_docs = with_struct_fields(
        bucketed_docs.where(~bucket["overflows"]), _shard_struct(bucket)
    )
    return non_overflow_docs.union(
        _split_overflow_buckets(
            bucketed_docs.where(bucket["overflows"]), bucket_col, max_bytes
        )
    ).drop(bucket_col)


def build_shard_manifest(sharded_docs: DataFrame) -> DataFrame:
    """Return ``n_docs`` and ``n_bytes`` for each shard."""
    return summarize(
        sharded_docs,
        ["shard", "shard_depth"],
        n_docs="count(*)",
        n_bytes="sum(n_bytes)",
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write each shard as one Parquet file in ``<path>/shard=<name>``. The path must not exist yet."""
    sharded_docs.repartition("shard").write.partitionBy("shard").parquet(path)


def _build_bucket_directory(
    entries: DataFrame, max_bytes: int
) -> list[tuple[int, DataFrame]]:
    """Build the directory as ``(depth, page)`` pairs.

    Each page maps ``slot`` to ``bucket``, which is null where a deeper page applies.
    """
    entries = materialize(entries, "entries")
    pages, previous_depth = [], -1
    largest_slot_bytes = entries.agg(F.sum("bytes")).first()[0] or 0
    while largest_slot_bytes is not None:
        depth = min(
            previous_depth
            + 1
            + math.ceil(math.log2(max(largest_slot_bytes / max_bytes, 1)))
            + SPARE_BITS,
            HASH_BITS,
        )
        entries = entries.withColumn("slot", _hash_prefix(col("hash"), depth))
        page = materialize(
            _page(entries, previous_depth + 1, depth, max_bytes), "directory"
        )
        pages.append((depth, page))
        oversized_slots = page.where("bucket IS NULL")
        largest_slot_bytes = oversized_slots.agg(F.max("bytes")).first()[0]
        previous_depth = depth
        entries = entries.join(oversized_slots, "slot", "left_semi")
    return pages


def _page(entries: DataFrame, min_depth: int, depth: int, max_bytes: int) -> DataFrame:
    """Map each slot to the shallowest enclosing bucket that is within ``max_bytes`` or cannot be split further."""
    slots = summarize(
        entries,
        ["slot"],
        bytes="sum(bytes)",
        largest="max(bytes)",
        low="min(hash)",
        high="max(hash)",
    )
    slot_prefixes = slots.selectExpr(
        "*", f"explode(sequence({min_depth}, {depth})) AS depth"
    ).withColumn("prefix", expr(f"shiftright(slot, {depth} - depth)"))
    buckets = summarize(
        slot_prefixes,
        ["depth", "prefix"],
        total="sum(bytes)",
        largest="max(largest)",
        one_hash="min(low) = max(high)",
    )
    bucket_expr = f"struct(depth, prefix, total > greatest({max_bytes}, largest) AS overflows, largest)"
    eligible_buckets = buckets.where(f"total <= {max_bytes} OR one_hash").selectExpr(
        "depth", "prefix", f"{bucket_expr} AS bucket"
    )
    return summarize(
        lookup_join(slot_prefixes, eligible_buckets, ["depth", "prefix"]),
        ["slot", "bytes"],
        bucket="min(bucket)",
    )


def _split_overflow_buckets(
    docs: DataFrame, bucket_col: str, max_bytes: int
) -> DataFrame:
    """Number the rows of each overflowing bucket across partitions and split them into size-bounded shards."""
    nested_rows = docs.selectExpr(
        "struct(*) AS row",
        f"{bucket_col} AS bucket",
        "monotonically_increasing_id() AS id",
    )
    numbered_rows = with_running_totals(
        materialize(nested_rows, "overflow"), ["bucket", "id"], number=lit(1)
    )
    numbered_rows = lookup_join(
        numbered_rows,
        summarize(numbered_rows, ["bucket"], start="min(number)"),
        ["bucket"],
    )
    part_col = unique_column_name(docs, "part")
    docs_with_part = numbered_rows.selectExpr(
        "row.*",
        f"(number - start) DIV greatest({max_bytes} DIV bucket.largest, 1) AS {part_col}",
    )
    return with_struct_fields(
        docs_with_part, _shard_struct(col(bucket_col), col(part_col))
    ).drop(part_col)


def _shard_struct(bucket: Column, *suffixes: Column) -> Column:
    prefix_bits = right(lpad(F.bin(bucket["prefix"]), HASH_BITS, "0"), bucket["depth"])
    shard_name = concat_ws("-", concat(lit("s"), prefix_bits), *suffixes)
    return struct(
        shard_name.alias("shard"),
        bucket["depth"].alias("shard_depth"),
        _text_byte_length().alias("n_bytes"),
    )


def _document_hash() -> Column:
    return shiftrightunsigned(xxhash64("doc_id", "text"), 64 - HASH_BITS)


def _hash_prefix(hash_value: Column, depth: int) -> Column:
    return shiftright(hash_value, HASH_BITS - depth)


def _text_byte_length() -> Column:
    return zeroifnull(octet_length("text")).cast("long")
