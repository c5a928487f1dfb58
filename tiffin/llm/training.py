"""Shared training utilities: bounded sampling of labelled data, sparse matrices and a small optimiser.

Models are fitted on the driver from at most ``max_rows`` labelled rows, whose features are computed
on the executors from the full texts. Scoring always covers every document.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, create_map, lit, xxhash64

from tiffin.llm.arrays import (
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    reduce_segments,
    run_offsets,
)

MAX_CLASSES = 1_000

COUNTS_SCHEMA = "columns array<int>, values array<float>"

PREDICTION_SCHEMA = "score double, predicted int"


class SparseRows(NamedTuple):
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_counts(
        cls, rows: np.ndarray, columns: np.ndarray, n_rows: int, column_bits: int
    ) -> "SparseRows":
        """Build a count matrix from (row, column) pairs. Column indices must be below ``2**column_bits``."""
        dtype = np.uint32 if n_rows << column_bits < 1 << 32 else np.uint64
        keys = rows.astype(dtype) << column_bits
        keys |= columns.astype(dtype, copy=False)
        keys.sort()
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        offsets = np.searchsorted(
            keys, np.arange(n_rows + 1, dtype=dtype) << column_bits
        )
        return cls(
            offsets,
            (keys & (1 << column_bits) - 1).astype(np.int32),
            np.diff(runs).astype(np.float32),
        )

    @classmethod
    def of_arrow(cls, rows: pa.StructArray) -> "SparseRows":
        columns = rows.field("columns")
        values = rows.field("values")
        offsets = counts_to_offsets(columns.value_lengths().to_numpy())
        return cls(offsets, columns.flatten().to_numpy(), values.flatten().to_numpy())

    @classmethod
    def stack(cls, *matrices: "SparseRows") -> "SparseRows":
        offsets, columns, values = zip(*matrices)
        row_sizes = np.concatenate(
            [np.diff(matrix_offsets) for matrix_offsets in offsets]
        )
        return cls(
            counts_to_offsets(row_sizes),
            np.concatenate(columns),
            np.concatenate(values),
        )

    @property
    def height(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> dict[str, pa.Array]:
        """Return Arrow arrays matching ``COUNTS_SCHEMA``."""
        return {
            name: pa.ListArray.from_arrays(self.offsets, getattr(self, name))
            for name in ("columns", "values")
        }

    def take(self, rows: np.ndarray) -> "SparseRows":
        row_sizes = self.offsets[rows + 1] - self.offsets[rows]
        indices = concat_ranges(self.offsets[rows], row_sizes)
        return SparseRows(
            counts_to_offsets(row_sizes), self.columns[indices], self.values[indices]
        )

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        return reduce_segments(np.add, values, self.offsets)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return self.row_sums(weights.take(self.columns) * self.values)

    def dense(self, n_columns: int) -> np.ndarray:
        matrix = np.zeros((self.height, n_columns), np.float32)
        matrix[offsets_to_segment_ids(self.offsets), self.columns] = self.values
        return matrix


class TrainingSample(NamedTuple):
    """Features and labels sorted by id. Sample weights average 1 and restore the original class distribution."""

    features: pa.StructArray
    labels: np.ndarray
    weights: np.ndarray


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, features: Column, max_rows: int
) -> TrainingSample:
    """Sample at most ``max_rows`` labelled documents by hash, with approximately balanced classes.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null in either are ignored, as are labels with no matching
    document. Rows are deduplicated, and a document with two different labels counts once per label.
    """
    labels = labels.select("doc_id", "label").dropna().distinct()
    label_counts = dict(labels.groupBy("label").count().take(MAX_CLASSES + 1))
    if len(label_counts) > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} classes")
    label_count_map = create_map(
        *(lit(item) for pair in label_counts.items() for item in pair)
    )
    rank = hashed_fraction("doc_id") * (
        label_count_map[col("label")] if label_counts else 0
    )
    sampled_df = (
        labels.where(rank <= max_rows).orderBy(rank, "doc_id", "label").limit(max_rows)
    )
    table = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_df), "doc_id")
        .select("doc_id", "label", features.alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("label", "ascending")])
    )
    sample_labels = np.array(table["label"].to_pylist())
    classes, class_indices, sample_counts = np.unique(
        sample_labels, return_inverse=True, return_counts=True
    )
    class_totals = np.array([label_counts[label] for label in classes.tolist()], float)
    return TrainingSample(
        table["features"].combine_chunks(),
        sample_labels,
        (class_totals / class_totals.sum() * len(sample_labels) / sample_counts)[
            class_indices
        ],
    )


def hashed_fraction(*columns: str) -> Column:
    """Hash the columns to a deterministic pseudorandom number between 0 and 1."""
    return xxhash64(lit("sample"), *columns) / 2.0**64 + 0.5


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def scores_to_predictions(scores: np.ndarray) -> dict[str, np.ndarray]:
    """Threshold scores at 0.5 and return the fields of ``PREDICTION_SCHEMA``."""
    return {"score": scores, "predicted": scores >= 0.5}


def prior_logit(labels: np.ndarray, weights: np.ndarray) -> float:
    """Return the log-odds of label 1, smoothed to stay finite for single-class or empty input."""
    return float(np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5)))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise a smooth, strictly convex function with L-BFGS. ``objective`` returns its value and gradient."""
    params, history = initial_params, []
    value, gradient = objective(params)
    while True:
        direction = -_inverse_hessian_times(gradient, history)
        slope, step = np.vdot(gradient, direction), 1.0
        while (trial := objective(params + step * direction))[
            0
        ] > value + 1e-4 * step * slope:
            step /= 2
        params = params + step * direction
        improvement = value - trial[0]
        if not improvement > tolerance * max(abs(value), 1e-12):
            return params
        history = [*history[-9:], (step * direction, trial[1] - gradient)]
        value, gradient = trial


def _inverse_hessian_times(
    vector: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    alphas = []
    for param_delta, grad_delta in reversed(history):
        alphas.append(np.vdot(param_delta, vector) / np.vdot(param_delta, grad_delta))
        vector = vector - alphas[-1] * grad_delta
    if history:
        param_delta, grad_delta = history[-1]
        vector = vector * (
            np.vdot(param_delta, grad_delta) / np.vdot(grad_delta, grad_delta)
        )
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        vector = (
            vector
            + (alpha - np.vdot(grad_delta, vector) / np.vdot(param_delta, grad_delta))
            * param_delta
        )
    return vector
