"""Temporary resources an incremental load uses to find the rows a batch can affect."""

from contextlib import ExitStack

from pyspark.sql import DataFrame

from tiffin.operators.grouping import union_all
from tiffin.operators.joins import KeyScope, key_scope
from tiffin.storage.scratch import cached


class Increment(ExitStack):
    """Context manager that releases a load's key scopes and cached DataFrames when the load ends."""

    def scope(self, dfs: list[DataFrame], *columns: str) -> KeyScope:
        """Build a key scope covering at least the values of ``columns`` in ``dfs``.

        A column named ``period`` enables partition pruning.
        """
        return self.enter_context(
            key_scope(union_all(df.selectExpr(*columns) for df in dfs), loose=True)
        )

    def reuse(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` lazily so it is computed only once."""
        return self.enter_context(cached(df))

    def hold(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` eagerly so Spark knows its size and broadcasts it only if it is small."""
        cached_df = self.reuse(df)
        cached_df.count()
        return cached_df


def semi_join(df: DataFrame, other_df: DataFrame, join_key: str) -> DataFrame:
    """Return the rows of ``df`` whose join key appears in ``other_df``."""
    return df.join(other_df, join_key, "left_semi")
