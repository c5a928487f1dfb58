"""Parallel JDBC reads of the bonus system's tables, partitioned by ID range."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tiffin.functions.times import timestamp_literal
from tiffin.sources.feeds import SCHEMAS

# Source table for each feed, and source column names that differ from the feed schema.
SOURCE_TABLES = {
    "events": "public.outbox",
    "users": "public.users",
    "ranks": "public.ranks",
}
SOURCE_COLUMNS = {"rank_name": "name"}


@dataclass(frozen=True)
class BonusDatabase:
    """JDBC source for ``stage_bonus_system``. ``properties`` are JDBC options such as user and password."""

    spark: SparkSession
    url: str
    loaded_at: datetime
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def __call__(self, feed: str, after_id: int) -> DataFrame:
        """Read rows with ``id > after_id`` and cast them to the feed's declared schema.

        The maximum ID is captured up front, so a retried task does not read rows inserted since then.
        """
        table = SOURCE_TABLES[feed]
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        bounds_query = f"(SELECT min(id) AS lowest, max(id) AS highest FROM {table} WHERE id > {after_id:d}) bounds"
        min_id, max_id = self.spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        if max_id is None:
            min_id = max_id = after_id
        df = self.spark.read.jdbc(
            self.url,
            table,
            "id",
            min_id,
            max_id,
            self.connections,
            properties=properties,
        )
        source_exprs = SOURCE_COLUMNS | {"loaded_at": timestamp_literal(self.loaded_at)}
        return df.where(f"id > {after_id} AND id <= {max_id}").selectExpr(
            *(
                f"cast({source_exprs.get(column.name, column.name)} AS {column.dataType.simpleString()}) AS {column.name}"
                for column in StructType.fromDDL(SCHEMAS[f"bonus_{feed}"])
            )
        )
