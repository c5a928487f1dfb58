"""Shuffle billions of small records into buckets by packing many records into each Spark row.

Records are NumPy structured arrays with a ``bucket`` field. Each task packs the records for a destination into
one compressed blob. With millions of buckets each blob would hold a single record, so a task writes to at most
``FAN_OUT`` destinations. Further shuffle stages, with groups of about one bucket's size, route the records to
their final buckets.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tiffin.llm.arrays import counts_to_offsets, run_offsets

FAN_OUT = 4096

PACKED_SCHEMA = "destination long, count long, records binary"

_CODEC = "zstd"


@dataclass(frozen=True)
class Buckets:
    """Partitions records of one ``dtype`` into ``count`` buckets. A task loads one whole bucket at a time."""

    dtype: np.dtype
    count: int
    fan_out: int = FAN_OUT

    def pack(self, records: np.ndarray, sender: int) -> pa.Table:
        """Pack records into ``PACKED_SCHEMA`` rows.

        ``sender`` is a salt that must vary between callers but stay the same across retries.
        """
        return self._pack(records, self._strides()[0], sender)

    def apply(
        self, packed: DataFrame, func: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to all records of each non-empty bucket. Order is not guaranteed."""
        for stride in self._strides()[1:]:
            packed = packed.groupBy("destination").applyInArrow(
                self._relay(stride), PACKED_SCHEMA
            )
        return packed.groupBy("destination").applyInArrow(
            lambda rows: func(self._unpack(rows)), schema
        )

    def _strides(self) -> list[int]:
        """Return the number of adjacent buckets grouped together at each shuffle stage."""
        strides = [1]
        while strides[0] * self.fan_out < self.count:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _relay(self, stride: int) -> Callable[[pa.Table], pa.Table]:
        return lambda rows: self._pack(
            self._unpack(rows), stride, rows["destination"][0].as_py()
        )

    def _pack(self, records: np.ndarray, stride: int, sender: int) -> pa.Table:
        destinations = (
            records["bucket"].astype(np.int64) // stride * stride + sender % stride
        )
        order = np.argsort(destinations * len(records) + np.arange(len(records)))
        offsets = run_offsets(destinations[order])
        blobs = [
            _compress(records.take(order[start:end]))
            for start, end in pairwise(offsets)
        ]
        columns = (
            destinations[order[offsets[:-1]]],
            np.diff(offsets),
            pa.array(blobs, pa.binary()),
        )
        return pa.table(columns, ["destination", "count", "records"])

    def _unpack(self, rows: pa.Table) -> np.ndarray:
        offsets = counts_to_offsets(rows["count"].to_numpy())
        record_size = self.dtype.itemsize
        records = np.empty((offsets[-1], record_size), np.uint8)
        for (start, end), blob in zip(pairwise(offsets), rows["records"]):
            byte_planes = pa.decompress(
                blob.as_buffer(), (end - start) * record_size, _CODEC
            )
            records[start:end] = (
                np.frombuffer(byte_planes, np.uint8).reshape(record_size, -1).T
            )
        return records.view(self.dtype).ravel()


def _compress(records: np.ndarray) -> bytes:
    """Compress records after transposing them into byte planes, so that near-constant bytes compress well."""
    return pa.compress(
        records.view(np.uint8).reshape(len(records), -1).T.tobytes(),
        _CODEC,
        asbytes=True,
    )
