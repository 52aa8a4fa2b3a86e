"""Sequence scorers: map a 20x20 input matrix column to a class-probability array column.

A scorer is anything with ``score(df, matrix_col, out_col) -> DataFrame`` adding an
``ARRAY<DOUBLE>`` of class probabilities. Two are provided:

* :class:`LinearSoftmaxScorer`, a fixed-weight multinomial model evaluated with NumPy inside an
  Arrow-batched pandas UDF (one matrix multiply per batch, never per row);
* :class:`MlpScorer`, a trained MLlib perceptron evaluated on the JVM by ``model.transform``, or in batches by NumPy where the matrix is
  an array of packed events.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf

from trailsight.functions import rules
from trailsight.ml import perceptron

CELLS = rules.SEQUENCE_LENGTH * rules.N_FEATURES


class LinearSoftmaxScorer:
    """Softmax of ``W @ flatten(matrix) + b``; weights are fixed at construction."""

    def __init__(self, weights: np.ndarray, bias: np.ndarray, layout: str = "detector"):
        self.weights = np.asarray(weights, dtype=np.float64)
        self.bias = np.asarray(bias, dtype=np.float64)
        self.layout = layout
        if self.weights.shape[1] != CELLS or self.weights.shape[0] != self.bias.shape[0]:
            raise ValueError("weights must be (classes, 400) and bias (classes,)")

    @classmethod
    def seeded(cls, n_classes: int, seed: int = 7, layout: str = "detector", scale: float = 0.5) -> "LinearSoftmaxScorer":
        """A reproducible scorer with pseudo-random weights (for wiring and tests)."""
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0.0, scale, size=(n_classes, CELLS)), rng.normal(0.0, scale, size=n_classes), layout)

    def probabilities(self, flat: np.ndarray) -> np.ndarray:
        logits = flat @ self.weights.T + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        e = np.exp(logits)
        return e / e.sum(axis=1, keepdims=True)

    def _udf(self):
        w, b = self.weights, self.bias

        @pandas_udf("array<double>")
        def score(flat: pd.Series) -> pd.Series:
            if len(flat) == 0:
                return pd.Series([], dtype=object)
            x = np.stack([np.asarray(v, dtype=np.float64) for v in flat])
            logits = x @ w.T + b
            logits -= logits.max(axis=1, keepdims=True)
            e = np.exp(logits)
            p = e / e.sum(axis=1, keepdims=True)
            return pd.Series(list(p))

        return score

    def column(self, matrix: Column) -> Column:
        return self._udf()(F.flatten(matrix).cast("array<double>"))

    def score(self, df: DataFrame, matrix_col: str = "matrix", out_col: str = "probs") -> DataFrame:
        return df.withColumn(out_col, self.column(F.col(matrix_col)))


class MlpScorer:
    """Probabilities from a fitted MLlib model or pipeline reading a vector column, ``x`` by default.

    The model's output ``probability`` vector becomes an ``ARRAY<DOUBLE>``; intermediate
    columns are dropped.
    """

    def __init__(self, model, layout: str = "training", vector_col: str = "x"):
        self.model = model
        self.layout = layout
        self.vector_col = vector_col

    def score(self, df: DataFrame, matrix_col: str = "matrix", out_col: str = "probs") -> DataFrame:
        from pyspark.ml.functions import array_to_vector, vector_to_array

        if perceptron.is_packed(df, matrix_col):
            return df.withColumn(out_col, self._of_packed(F.col(matrix_col)))
        before = set(df.columns)
        with_x = df.withColumn(self.vector_col, array_to_vector(F.flatten(F.col(matrix_col)).cast("array<double>")))
        out = self.model.transform(with_x).withColumn(out_col, vector_to_array("probability"))
        extra = [c for c in out.columns if c not in before and c != out_col]
        return out.drop(*extra)


    def _of_packed(self, matrix: Column) -> Column:
        """What the pipeline of a scaler and a perceptron, fitted by :func:`~trailsight.ml.training.train_classifier`, gives."""
        scaler, network = self.model.stages[-2:]
        cells = self.model.stages[0].getIndices() if len(self.model.stages) > 2 else slice(None)
        mean, std = scaler.mean.toArray(), scaler.std.toArray()
        factor = np.divide(1, std, out=np.zeros_like(std), where=std > 0)
        weights, layers = network.weights.toArray(), network.getLayers()

        @arrow_udf("array<double>")
        def probabilities(x: pa.Array) -> pa.Array:
            if len(x) == 0:
                return pa.array([], pa.list_(pa.float64()))
            found = perceptron.activations((perceptron.numbers(x)[:, cells] - mean) * factor, weights, layers)[0][-1]
            return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))

        return probabilities(matrix)


class BatchFunctionScorer:
    """Any batch predictor supplied as a factory, run with Spark's ``predict_batch_udf``.

    ``make_predict`` is called once per Python worker and returns a function from a NumPy array
    of shape (batch, 20, 20) to probabilities of shape (batch, classes), for example a loaded
    recurrent model. Inputs arrive in Arrow batches of ``batch_size`` rows.
    """

    def __init__(self, make_predict, layout: str, batch_size: int = 256):
        self.make_predict = make_predict
        self.layout = layout
        self.batch_size = batch_size

    def score(self, df: DataFrame, matrix_col: str = "matrix", out_col: str = "probs") -> DataFrame:
        from pyspark.ml.functions import predict_batch_udf
        from pyspark.sql.types import ArrayType, DoubleType

        cells = rules.SEQUENCE_LENGTH * rules.N_FEATURES
        predict = predict_batch_udf(self.make_predict, return_type=ArrayType(DoubleType()),
                                    batch_size=self.batch_size, input_tensor_shapes=[[rules.SEQUENCE_LENGTH,
                                                                                      rules.N_FEATURES]])
        flat = F.flatten(F.col(matrix_col)).cast("array<double>")
        missing = F.lit(cells) - F.coalesce(F.size(flat), F.lit(0))
        # A batch needs fixed-size rows: short inputs are zero-padded; a longer one is of another layout.
        sized = F.when(missing < 0, F.raise_error(F.lit(f"a matrix has more than {cells} cells"))).otherwise(
            F.concat(F.coalesce(flat, F.array().cast("array<double>")), F.array_repeat(F.lit(0.0), missing)))
        return df.withColumn(out_col, predict(sized))


def argmax_columns(probs: Column) -> tuple[Column, Column]:
    """Zero-based index of the first maximum and the maximum of a probability array."""
    mx = F.array_max(probs)
    return (F.array_position(probs, mx) - 1).cast("int"), mx
