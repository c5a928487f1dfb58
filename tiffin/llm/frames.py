"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    inline,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tiffin.llm.arrays import run_offsets
from tiffin.storage.scratch import materialize

# Texts are processed in slices of about this size to bound memory usage and improve CPU cache locality.
SLICE_BYTES = 1 << 20

# Arrow batch size sent to Python. Spark's default uses several times more JVM and Python memory with no benefit.
BATCH_BYTES = 8 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maximum row count for broadcasting a DataFrame with a few numeric columns.
MAX_BROADCAST_ROWS = 500_000

Fields = Mapping[str, np.ndarray | pa.Array]


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each about ``slice_bytes`` bytes plus at most one text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    bounds = run_offsets(end_offsets // slice_bytes).tolist()
    return map(slice, bounds[:-1], bounds[1:])


def make_text_udf(
    func: Callable[..., Fields], schema_ddl: str
) -> Callable[..., Column]:
    """Wrap ``func`` in a struct-returning Arrow UDF. ``func`` takes Arrow arrays, with the texts first.

    Only the arguments and result fields are transferred; other columns stay in the JVM. Sets the session's
    Arrow batch size to ``BATCH_BYTES`` unless it is already configured.
    """
    conf = SparkSession.active().conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, str(BATCH_BYTES)))
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def evaluate(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for row_slice in iter_text_slices(columns[0]):
            result = func(*(column[row_slice] for column in columns))
            arrays = [
                pa.array(result[field.name]).cast(field.type) for field in arrow_type
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(chunks)

    return arrow_udf(evaluate, schema)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    Using a generator stops the optimizer from inlining the expression into a later filter and evaluating it twice.
    """
    fields = inline(array(struct_col))
    names = df.select(fields).columns
    temp_names = [unique_column_name(df, name) for name in names]
    return (
        df.select("*", fields.alias(*temp_names))
        .drop(*names)
        .withColumnsRenamed(dict(zip(temp_names, names)))
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized, fixed-width DataFrame has at most ``MAX_BROADCAST_ROWS`` rows.

    Triggers a count. Larger inputs use a shuffle join, where adaptive query execution handles skewed keys.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_running_totals(
    df: DataFrame, order: list[Column | str], **totals: Column
) -> DataFrame:
    """Add a global running total of each value, including the current row. ``order`` must have no ties.

    Rows are range-partitioned and materialized so the boundaries stay stable after executor loss. Each
    partition is summed independently, and only one subtotal row per partition goes through a single task.
    """
    ranged_df = materialize(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in totals)
    )
    subtotals_df = ranged_df.groupBy("_range").agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    offsets_df = subtotals_df.select("_range", offsets.alias("_carried"))
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {
        name: F.sum(value).over(window) + zeroifnull(f"_carried.{name}")
        for name, value in totals.items()
    }
    return (
        ranged_df.join(broadcast(offsets_df), "_range")
        .withColumns(sums)
        .drop("_range", "_carried")
    )
