"""Logistic regression by full-batch gradient descent, tracking loss and accuracy per epoch.

Each epoch sums the gradient over all partitions and updates the weights once. The model is
therefore independent of partitioning, and failed tasks can safely be retried.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, lit, pmod, transform

from renown.functions.text import words
from renown.sources.scratch import materialize
from renown.sources.tables import create_small_df

FEATURES = 1 << 16
MOMENTUM = 0.8
# Added to each feature's curvature, so rare words do not immediately overfit their few examples.
_DAMPING = 2.0
_CURVE_SCHEMA = (
    "epoch_no int, fit_rows bigint, held_out_rows bigint, mean_loss double, "
    "fit_accuracy double, held_out_accuracy double"
)
_METRICS = ("fit_rows", "held_out_rows", "loss", "fit_correct", "held_out_correct")


def compute_training_curve(
    examples: DataFrame, epochs: int = 30, features: int = FEATURES
) -> DataFrame:
    """Train on the examples that are not held out, and return the metrics after each epoch.

    Words are hashed into ``features`` buckets. Metrics and gradient are computed in a single pass.
    """
    hashed = transform(
        words(col("text")), lambda word: pmod(F.hash(word), lit(features))
    )
    encoded = examples.select(
        "label", "held_out", array_distinct(hashed).alias("features")
    )
    features_df = materialize(encoded, "features")
    curvature = (
        _sum_batch_vectors(features_df, partial(_curvature_bound, features), features)
        + _DAMPING
    )
    weights = np.zeros(features)
    step = np.zeros(features)
    history = []
    for epoch in range(epochs + 1):
        sums = _sum_batch_vectors(
            features_df,
            partial(_compute_gradient_and_metrics, weights),
            features + len(_METRICS),
        )
        history.append(
            _build_epoch_metrics(epoch, **dict(zip(_METRICS, sums[features:])))
        )
        step = MOMENTUM * step - sums[:features] / curvature
        weights = weights + step
    return create_small_df(examples.sparkSession, history[1:], _CURVE_SCHEMA)


def _sum_batch_vectors(
    df: DataFrame, batch_to_vector: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``batch_to_vector`` over all Arrow batches, collecting only the total to the driver."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = sum(map(batch_to_vector, batches), np.zeros(size))
        positions = np.flatnonzero(vector)
        yield pa.record_batch({"position": positions, "value": vector[positions]})

    partial_sums = df.mapInArrow(sum_partition, "position bigint, value double")
    sums = partial_sums.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["position"].to_numpy(), sums["value"].to_numpy(), size)


def _build_epoch_metrics(
    epoch_no: int,
    fit_rows: float,
    held_out_rows: float,
    loss: float,
    fit_correct: float,
    held_out_correct: float,
) -> dict[str, float | None]:
    return {
        "epoch_no": epoch_no,
        "fit_rows": int(fit_rows),
        "held_out_rows": int(held_out_rows),
        "mean_loss": loss / fit_rows if fit_rows else None,
        "fit_accuracy": fit_correct / fit_rows if fit_rows else None,
        "held_out_accuracy": (
            held_out_correct / held_out_rows if held_out_rows else None
        ),
    }


def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row and column indices of the non-zero features, and a mask of training rows."""
    rows = np.repeat(
        np.arange(len(batch)), batch["features"].value_lengths().to_numpy()
    )
    is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)
    return rows, batch["features"].flatten().to_numpy(), is_train


def _curvature_bound(features: int, batch: pa.RecordBatch) -> np.ndarray:
    """Return training document frequencies / 4, a bound on the loss curvature for unit vectors."""
    rows, columns, is_train = _entries(batch)
    return np.bincount(columns, is_train[rows], features) / 4


def _compute_gradient_and_metrics(
    weights: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    rows, columns, is_train = _entries(batch)
    values = np.bincount(rows)[rows] ** -0.5
    labels = batch["label"].to_numpy()
    margins = np.bincount(rows, weights[columns] * values, len(batch))
    errors = ((1 + np.tanh(margins / 2)) / 2 - labels) * is_train
    loss = np.logaddexp(0, np.where(labels == 1, -margins, margins))
    correct = (margins > 0) == labels
    metrics = np.sum(
        [is_train, ~is_train, loss * is_train, correct & is_train, correct & ~is_train],
        axis=1,
    )
    return np.concatenate(
        [np.bincount(columns, errors[rows] * values, len(weights)), metrics]
    )
