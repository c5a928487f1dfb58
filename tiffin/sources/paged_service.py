"""Parallel reads from a paginated API.

Paginating sequentially through small pages is slow. Instead, a few probe requests determine the size
of the result set, and executors then fetch disjoint runs of consecutive pages. A fetch function is any
picklable callable that returns a page of ``(object_id, update_ts, object_value)`` tuples, returns an
empty page when the results are exhausted, and raises if the request fails.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from functools import partial
from itertools import batched, takewhile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Document = tuple[str | None, datetime | None, str]
FetchByOffset = Callable[[int], Sequence[Document]]
FetchByTime = Callable[[datetime, int], Sequence[Document]]

DOCUMENTS_PER_RUN = 1000
MAX_TIME_SLICES = 4096

_DOCUMENT_COLUMNS = "object_id string, update_ts timestamp_ntz, object_value string"
_NOT_SORTED_BY_TIME_MESSAGE = "the service does not list documents by their time"
_SECOND = timedelta(seconds=1)


def read_by_offset(
    spark: SparkSession,
    fetch: FetchByOffset,
    offset: int = 0,
    max_connections: int | None = None,
    run_length: int = DOCUMENTS_PER_RUN,
) -> DataFrame:
    """Read all documents starting at ``offset``, with their ``list_position`` and ``page_offset``.

    ``max_connections`` limits concurrent requests and defaults to one per core. Each run fetches
    ``run_length`` documents sequentially; use a multiple of the page size to avoid extra requests.
    """
    num_runs = _find_first_false(lambda run: bool(fetch(offset + run * run_length)))

    def fetch_run(run: int) -> Iterator[tuple]:
        start = offset + run * run_length
        for position, page_offset, document in _paginate(
            fetch, start, start + run_length if run < num_runs - 1 else None
        ):
            yield (*document, position, page_offset)

    run_ids = spark.range(
        num_runs, numPartitions=_get_num_partitions(spark, max_connections, num_runs)
    )
    return _flat_map_rows(
        run_ids,
        fetch_run,
        f"{_DOCUMENT_COLUMNS}, list_position bigint, page_offset bigint",
    )


def read_by_time(
    spark: SparkSession,
    fetch: FetchByTime,
    since: datetime,
    max_connections: int | None = None,
    run_length: int = DOCUMENTS_PER_RUN,
    slice_duration: timedelta = timedelta(days=1),
) -> DataFrame:
    """Read and deduplicate all documents timestamped at or after ``since``, which must be a whole second.

    ``fetch(start, offset)`` lists documents in timestamp order from a whole second. The time range is
    split into slices. Within a slice, ``start`` stays fixed while ``offset`` advances, so any number of
    documents may share a second. Large slices are further split into runs by offset.

    Like the cursor, slicing would lose documents if the API sorted or filtered on a timestamp other than
    the one in the documents. The read therefore fails if a page is out of order, or if the document just
    past the end of a slice is not the first document of the next slice.
    """

    def fetch_validated_page(start: datetime, offset: int) -> Sequence[Document]:
        page = fetch(start, offset)
        timestamps = [document[1] for document in page if document[1]]
        if timestamps != sorted(timestamps):
            raise ValueError(
                f"{_NOT_SORTED_BY_TIME_MESSAGE}: see {offset} on from {start}"
            )
        return page

    def validate_first_document(start: datetime, expected: Document) -> None:
        timestamped = (
            document
            for _, _, document in _paginate(partial(fetch, start), 0, None)
            if document[1]
        )
        if next(timestamped, ())[:2] != expected[:2]:
            raise ValueError(
                f"{_NOT_SORTED_BY_TIME_MESSAGE}: {expected[0]} is not first at {start}"
            )

    first_page = fetch_validated_page(since, 0)
    range_start = (
        max(since, first_page[0][1].replace(microsecond=0))
        if first_page and first_page[0][1]
        else since
    )
    if range_start > since:
        validate_first_document(range_start, first_page[0])
    max_seconds = (datetime.max - range_start) // _SECOND
    range_seconds = _find_first_false(
        lambda second: second <= max_seconds
        and bool(fetch(range_start + second * _SECOND, 0))
    )
    slice_seconds = max(slice_duration // _SECOND, -(-range_seconds // MAX_TIME_SLICES))
    num_slices = -(-range_seconds // slice_seconds)

    def make_slice_fetcher(slice_id: int) -> FetchByOffset:
        slice_start = range_start + slice_id * slice_seconds * _SECOND
        slice_end = (
            slice_start + slice_seconds * _SECOND if slice_id < num_slices - 1 else None
        )

        def is_in_slice(document: Document) -> bool:
            return slice_end is None or document[1] is None or document[1] < slice_end

        return lambda offset: list(
            takewhile(is_in_slice, fetch_validated_page(slice_start, offset))
        )

    def plan_runs(slice_id: int) -> Iterator[tuple]:
        fetch_page = make_slice_fetcher(slice_id)
        num_runs = 1 + _find_first_false(
            lambda run: bool(fetch_page((run + 1) * run_length))
        )
        for run in range(num_runs):
            yield slice_id, run * run_length, (
                (run + 1) * run_length if run < num_runs - 1 else None
            )

    def fetch_run(slice_id: int, start: int, stop: int | None) -> Iterator[Document]:
        next_offset = start
        for position, _, document in _paginate(
            make_slice_fetcher(slice_id), start, stop
        ):
            next_offset = position + 1
            yield document
        if stop is None and slice_id < num_slices - 1:
            for next_document in fetch(
                range_start + slice_id * slice_seconds * _SECOND, next_offset
            )[:1]:
                validate_first_document(
                    range_start + (slice_id + 1) * slice_seconds * _SECOND,
                    next_document,
                )

    slice_ids = spark.range(
        num_slices,
        numPartitions=_get_num_partitions(spark, max_connections, num_slices),
    )
    planned_runs = _flat_map_rows(
        slice_ids, plan_runs, "slice bigint, start bigint, stop bigint"
    )
    repartitioned = planned_runs.repartition(
        max_connections or spark.sparkContext.defaultParallelism, "slice", "start"
    )
    return _flat_map_rows(repartitioned, fetch_run, _DOCUMENT_COLUMNS).distinct()


def _find_first_false(predicate: Callable[[int], bool]) -> int:
    """Find the smallest non-negative integer for which ``predicate`` is false, using exponential search.

    The predicate must also be false for all larger integers.
    """
    low, high = -1, 0
    while predicate(high):
        low, high = high, 2 * high + 1
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (mid, high) if predicate(mid) else (low, mid)
    return high


def _paginate(
    fetch: FetchByOffset, offset: int, stop: int | None
) -> Iterator[tuple[int, int, Document]]:
    """Yield ``(position, page_offset, document)`` from ``offset`` until ``stop`` (exclusive) or an empty page."""
    while (stop is None or offset < stop) and (page := fetch(offset)):
        for position, document in enumerate(
            page if stop is None else page[: stop - offset], offset
        ):
            yield position, offset, document
        offset += len(page)


def _get_num_partitions(
    spark: SparkSession, max_connections: int | None, num_items: int
) -> int:
    return max(
        1, min(num_items, max_connections or spark.sparkContext.defaultParallelism)
    )


def _flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Flat-map ``func`` over ``df``, passing each row's values as positional arguments."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for input_row in batch.to_pylist()
            for row in func(*input_row.values())
        )
        for chunk in batched(rows, DOCUMENTS_PER_RUN):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return df.mapInArrow(map_batches, schema_ddl)
