"""Exact integer quantiles, computed without collecting a group's values in memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tiffin.operators.grouping import summarize
from tiffin.operators.joins import lookup_join
from tiffin.operators.sequences import over

VALUES_PER_BIN = 4096


def exact_quantiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    weight_column: str,
    quantiles: Mapping[str, str],
) -> DataFrame:
    """Compute each named quantile ``q`` per key, as the value at rank ``ceil(q * n)`` of its ``n`` values.

    ``histogram_df`` has one row per key and value, with the frequency in ``weight_column``. Values
    are ranked within fixed-width bins, then offset by the cumulative count of the preceding bins.
    """
    binned_df = histogram_df.selectExpr(
        *keys,
        value_column,
        weight_column,
        f"floor({value_column} / {VALUES_PER_BIN}) AS _bin",
    )
    bin_offsets_df = summarize(
        binned_df, [*keys, "_bin"], _size=f"sum({weight_column})"
    ).selectExpr(
        *keys,
        "_bin",
        f"sum(_size) {over(keys, ['_bin'])} - _size AS _below",
        f"sum(_size) OVER (PARTITION BY {', '.join(keys)}) AS _all",
    )
    ranked_df = lookup_join(
        binned_df, bin_offsets_df, [*keys, "_bin"], "inner"
    ).selectExpr(
        "*",
        f"_below + sum({weight_column}) {over([*keys, '_bin'], [value_column])} AS _position",
    )
    agg_exprs = {
        name: f"min({value_column}) FILTER (WHERE _position >= {q} * _all)"
        for name, q in quantiles.items()
    }
    return summarize(ranked_df, keys, **agg_exprs)
