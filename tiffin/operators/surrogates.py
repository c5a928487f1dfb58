"""64-bit surrogate keys for consumers that do not support the model's 128-bit ids.

A 64-bit hash would collide at a few billion keys, so these ids are generated and persisted in a registry.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tiffin.operators.merge import find_new_records


def generate_surrogate_keys(
    registry_df: DataFrame | None, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys missing from ``registry_df``, each with a ``surrogate_id`` above the current maximum.

    Each task assigns ids from its own range, so ids have gaps. They are nondeterministic until the
    result is written, and must be read back from storage.
    """
    max_id = (
        0
        if registry_df is None
        else registry_df.selectExpr("coalesce(max(surrogate_id), 0)").first()[0]
    )
    new_keys_df = find_new_records(registry_df, df.select(*keys).distinct(), keys)
    return new_keys_df.selectExpr(
        "*", f"{max_id + 1}L + monotonically_increasing_id() AS surrogate_id"
    )
