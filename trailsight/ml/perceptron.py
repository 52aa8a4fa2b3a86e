"""Passes over spread rows that train and judge a perceptron with MLlib's layers: sigmoids, then a softmax.

Rows have ``x``, an array of numbers or its :func:`packed` form, and ``y``, the class. A whole sequence can also be an array of its
events' packed values: bytes are handed to Python at once, numbers one by one. A pass reads them once, in batches, so it needs no
more memory for more rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType

BATCH_ROWS = 128
#: Few rows are gone through again until a pass has made so many updates for each iteration asked for.
UPDATES = 16


def activations(x: np.ndarray, weights: np.ndarray, layers: list[int]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """What goes into each layer and comes out of the last, and the layers' matrices. Weights are in MLlib's order."""
    values, matrices, at = [x], [], 0
    for n_in, n_out in zip(layers, layers[1:], strict=False):
        matrices.append(weights[at:at + n_in * n_out].reshape(n_in, n_out))
        at += n_in * n_out + n_out
        z = values[-1] @ matrices[-1] + weights[at - n_out:at]
        values.append(1 / (1 + np.exp(-np.clip(z, -30, 30))))
    e = np.exp(z - z.max(axis=1, keepdims=True))
    values[-1] = e / e.sum(axis=1, keepdims=True)
    return values, matrices


def gradient(x: np.ndarray, y: np.ndarray, weights: np.ndarray, layers: list[int]) -> np.ndarray:
    """Of the mean log-loss, by the weights."""
    values, matrices = activations(x, weights, layers)
    error, parts = values.pop(), []
    error[np.arange(len(y)), y] -= 1
    error /= len(y)
    while matrices:
        inputs, matrix = values.pop(), matrices.pop()
        parts = [(inputs.T @ error).ravel(), error.sum(axis=0), *parts]
        if matrices:
            error = (error @ matrix.T) * inputs * (1 - inputs)
    return np.concatenate(parts)


def as_bytes(values: np.ndarray) -> pa.Array:
    """Each row of a matrix as the bytes of its 32-bit floats."""
    values = np.ascontiguousarray(values, np.float32)
    ends = np.arange(len(values) + 1, dtype=np.int32) * (values.nbytes // max(len(values), 1))
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(ends), pa.py_buffer(values)])


@arrow_udf(BinaryType())
def packed(x: pa.Array) -> pa.Array:
    """Arrays of 32-bit floats, all of one length, as bytes: rows that are read many times then come without a step for each number."""
    return as_bytes(numbers(x))


def numbers(x: pa.Array) -> np.ndarray:
    """A row of numbers for each value: bytes of 32-bit floats, numbers, or arrays of either. All have the same length."""
    rows = len(x)
    while pa.types.is_list(x.type):
        x = x.flatten()
    flat = np.frombuffer(b"".join(x.to_pylist()), np.float32) if pa.types.is_binary(x.type) else x.to_numpy(zero_copy_only=False)
    return flat.reshape(rows, -1) if rows else np.zeros((0, 0), np.float32)


def is_packed(rows: DataFrame, column: str) -> bool:
    """Whether a column holds arrays of packed values."""
    kind = rows.schema[column].dataType
    return isinstance(kind, ArrayType) and isinstance(kind.elementType, BinaryType)


def moments(rows: DataFrame, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sample deviation of each number of an array of packed values, in one pass."""

    def merged(parts: Iterator[tuple[int, np.ndarray, np.ndarray]]) -> tuple[int, np.ndarray, np.ndarray]:
        n, mean, squares = 0, 0.0, 0.0
        for k, m, s in parts:
            n, apart = n + k, m - mean
            mean, squares = mean + apart * (k / n), squares + s + apart * apart * (k * (n - k) / n)
        return n, mean, squares

    def of_batch(x: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
        apart = x - x[0].astype(float)  # a number that never differs gets a deviation of exactly 0
        mean = apart.mean(axis=0)
        return len(x), x[0] + mean, np.square(apart - mean).sum(axis=0)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, mean, squares = merged(of_batch(numbers(b.column(0))) for b in batches if b.num_rows)
        if n:
            yield pa.RecordBatch.from_pydict({"n": [n], "mean": [mean], "squares": [squares]})

    tasks = rows.sparkSession.sparkContext.defaultParallelism  # each sends one row
    found = rows.select(column).coalesce(tasks).mapInArrow(summed, "n long, mean array<double>, squares array<double>").collect()
    n, mean, squares = merged((r.n, np.array(r["mean"]), np.array(r.squares)) for r in found)
    return mean, np.sqrt(squares / max(n - 1, 1))


def _arrays(batches: Iterator[pa.RecordBatch], mean: np.ndarray, std: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    factor = np.divide(1, std, out=np.zeros_like(std), where=std > 0)
    for batch in batches:
        if batch.num_rows:
            yield ((numbers(batch.column("x")) - mean) * factor).astype(np.float32), batch.column("y").to_numpy(zero_copy_only=False)


def improved(rows: DataFrame, weights: np.ndarray, layers: list[int], mean: np.ndarray, std: np.ndarray, iterations: int, rate: float) -> np.ndarray:
    """Weights after one pass: each task improves them on its rows, and the mean of what the tasks found counts."""

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, m, v, steps, n, kept = weights.astype(np.float32), 0, 0, 0, 0, []

        def step(x: np.ndarray, y: np.ndarray) -> None:  # Adam
            nonlocal w, m, v, steps
            g, steps = gradient(x, y, w, layers), steps + 1
            m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
            w = w - np.float32(rate) * (m / (1 - 0.9 ** steps)) / (np.sqrt(v / (1 - 0.999 ** steps)) + np.float32(1e-8))

        for xs, ys in _arrays(batches, mean, std):
            n += len(ys)
            for i in range(0, len(ys), BATCH_ROWS):
                part = xs[i:i + BATCH_ROWS], ys[i:i + BATCH_ROWS]
                step(*part)
                if steps <= iterations * UPDATES:
                    kept.append(part)
        while kept and steps < iterations * UPDATES:
            for part in kept:
                step(*part)
        if n:
            yield pa.RecordBatch.from_pydict({"n": pa.array([n], pa.int64()), "w": pa.array([w.astype(float)], pa.list_(pa.float64()))})

    tasks = rows.sparkSession.sparkContext.defaultParallelism  # each sends its weights
    found = rows.coalesce(tasks).mapInArrow(descend, "n long, w array<double>").collect()
    return np.average([r.w for r in found], axis=0, weights=[r.n for r in found])


def log_loss(rows: DataFrame, weights: np.ndarray, layers: list[int], mean: np.ndarray, std: np.ndarray) -> tuple[float, float]:
    """Mean negative log-likelihood and accuracy; 0 without rows."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, y in _arrays(batches, mean, std):
            p = activations(x, weights, layers)[0][-1]
            loss = -np.log(np.maximum(p[np.arange(len(y)), y], 1e-15)).sum()
            yield pa.RecordBatch.from_pydict({"n": [len(y)], "loss": [float(loss)], "hits": [int((p.argmax(axis=1) == y).sum())]})

    sums = rows.mapInArrow(judge, "n long, loss double, hits long").agg(F.sum("loss") / F.sum("n"), F.sum("hits") / F.sum("n")).first()
    return float(sums[0] or 0.0), float(sums[1] or 0.0)
