"""Read the order system's collections through any Spark connector that exposes one column per field."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import TimestampType

from tiffin.functions.times import epoch_seconds, timestamp_literal

_PLAIN_JSON_OPTIONS = """map('timeZone', 'UTC',
    'timestampFormat', 'yyyy-MM-dd HH:mm:ss', 'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss')"""


@dataclass(frozen=True)
class DocumentStore:
    """Source of export lines for ``pull_all``. ``read_collection`` lazily reads a feed's full collection."""

    read_collection: Callable[[str], DataFrame]
    loaded_at: datetime

    def __call__(self, feed: str, since: datetime) -> DataFrame:
        """Read documents updated at or after ``since``. Timezone-aware timestamps are converted to UTC.

        ``update_ts`` is compared, without a cast, to a literal of the same type so that the connector
        can push the predicate down to the store.
        """
        documents = self.read_collection(feed)
        is_tz_aware = isinstance(documents.schema["update_ts"].dataType, TimestampType)
        since_literal = (
            f"TIMESTAMP '{since.isoformat(sep=' ')}Z'"
            if is_tz_aware
            else timestamp_literal(since)
        )
        return documents.where(f"update_ts >= {since_literal}").selectExpr(
            f"{epoch_seconds(timestamp_literal(self.loaded_at))} * 1000000 AS load_id",
            f"'{feed}' AS feed",
            f"to_json(struct(*), {_PLAIN_JSON_OPTIONS}) AS export_line",
            f"{timestamp_literal(self.loaded_at)} AS loaded_at",
        )
