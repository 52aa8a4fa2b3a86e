"""A classifier that reads the events of a sequence in their order.

Fixed random filters look at one, two or three successive events at a time. What a filter answers at each
place is summed with weights that fade towards the past, fast, slowly or not at all, and a linear model judges the
sums. So the same fitted weights apply at every place, and the same events in another order mean something else.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from trailsight.functions import rules
from trailsight.ml import perceptron
from trailsight.ml.scorers import MlpScorer

SPANS = (1, 2, 3)
FADES = (0.0, 0.7, 1.0)
FILTERS = 24
BATCH_ROWS = 1000
SUMS = len(SPANS) * len(FADES) * FILTERS


def fit_moments(sequences: DataFrame) -> tuple[list[float], list[float]]:
    """Mean and deviation of each of the events' values, over all events of the sequences."""
    if perceptron.is_packed(sequences, "features"):
        return _event_moments(sequences)
    events = sequences.select(F.explode("features").alias("e"))
    values = [F.get("e", F.lit(i)).cast("double") for i in range(rules.N_FEATURES)]
    row = events.agg(*[F.avg(v) for v in values], *[F.stddev_pop(v) for v in values]).first()
    return [float(x or 0.0) for x in row[:len(values)]], [float(x or 1.0) for x in row[len(values):]]


def _event_moments(sequences: DataFrame) -> tuple[list[float], list[float]]:
    mean, std = (m.reshape(-1, rules.N_FEATURES) for m in perceptron.moments(sequences, "features"))
    n = sequences.count()
    overall = mean.mean(axis=0)
    spread = np.sqrt((std ** 2 * (max(n, 1) - 1) / max(n, 1) + (mean - overall) ** 2).mean(axis=0))
    constant = (std == 0).all(axis=0) & (mean == mean[0]).all(axis=0)
    return overall.tolist(), np.where(constant | (spread == 0), 1.0, spread).tolist()


def faded_sums(x: np.ndarray, mean: list[float], std: list[float], seed: int) -> np.ndarray:
    """The filters' sums for an array of (sequences, events, values)."""
    rng = np.random.default_rng(seed)
    x = np.clip((x - np.array(mean)) / np.array(std), -5, 5)
    sums = []
    for span in SPANS:
        places = x.shape[1] - span + 1
        runs = np.concatenate([x[:, k:k + places] for k in range(span)], axis=2)
        filters = rng.normal(0, 1 / np.sqrt(runs.shape[2]), (runs.shape[2], FILTERS))
        answers = np.maximum(runs @ filters + rng.uniform(-1, 1, FILTERS), 0)
        weights = np.array(FADES)[:, None] ** np.arange(places - 1, -1, -1)
        sums.append((weights / weights.sum(axis=1, keepdims=True) @ answers).reshape(len(x), -1))
    return np.concatenate(sums, axis=1)


class SuccessionScorer:
    """Probabilities from the linear model over the filters' sums; a matrix must have 20 rows of 20 values."""

    def __init__(self, model, mean: list[float], std: list[float], seed: int = 42, layout: str = "training"):
        self.model, self.mean, self.std, self.seed, self.layout = model, mean, std, seed, layout

    def sums(self, matrix: Column) -> Column:
        """The sums as packed values. The matrix can be an array of packed events."""
        mean, std, seed = self.mean, self.std, self.seed

        @arrow_udf(BinaryType())
        def compute(events: pa.Array) -> pa.Array:
            x = perceptron.numbers(events).reshape(len(events), rules.SEQUENCE_LENGTH, rules.N_FEATURES)
            return perceptron.as_bytes(np.concatenate([faded_sums(x[i:i + BATCH_ROWS], mean, std, seed) for i in range(0, max(len(x), 1), BATCH_ROWS)]))

        return compute(matrix)

    def score(self, df: DataFrame, matrix_col: str = "matrix", out_col: str = "probs") -> DataFrame:
        summed = df.withColumn("_sums", F.array(self.sums(F.col(matrix_col))))
        return MlpScorer(self.model).score(summed, "_sums", out_col).drop("_sums")
