"""Distributed training of the sequence classifier and the model bundle.

The classifier is an MLlib multilayer perceptron over the flattened 20x20 window
(``[400, 64, 32, classes]``), or over those of its cells that a layout fills. Training runs in rounds: each round resumes from the previous
round's weights and passes over the training rows once, then the validation log-loss is measured.
Weights of every completed round are saved under the run folder, so a stopped run resumes at
its last completed round; the best-validation weights are kept. Early stopping ends the run
after ``patience`` rounds without improvement.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailsight.ml import perceptron
from trailsight.ml.scorers import MlpScorer, argmax_columns
from trailsight.session import cut_lineage

HIDDEN = [64, 32]
RATE = 0.003
CELLS = 400


def as_training_rows(sequences: DataFrame, column: str = "x") -> DataFrame:
    """(vector ``column``, label double y) rows from (features matrix, label code) sequences."""
    return sequences.select(
        array_to_vector(F.flatten("features").cast("array<double>")).alias(column),
        F.col("label").cast("double").alias("y"),
    )


def _arrays(sequences: DataFrame) -> DataFrame:
    return sequences.select(F.flatten("features").cast("array<float>").alias("x"), F.col("label").cast("int").alias("y"))


def _packed(sequences: DataFrame) -> DataFrame:
    """The same rows with ``x`` as bytes, and what tells them apart."""
    values = F.col("features") if perceptron.is_packed(sequences, "features") else F.flatten("features").cast("array<float>")
    return sequences.select(perceptron.packed(values).alias("x"), F.col("label").cast("int").alias("y"), "end_event_id", "label")


def fit_scaler(sequences: DataFrame, column: str) -> StandardScalerModel:
    """The scaler of the flattened features, as vectors in ``column``."""
    scaler = StandardScaler(inputCol=column, outputCol="xs", withMean=True, withStd=True)
    if not perceptron.is_packed(sequences, "features"):
        return scaler.fit(as_training_rows(sequences, column))
    mean, std = perceptron.moments(sequences, "features")
    # two rows with this mean and deviation give the same scaler as all rows do
    ends = [(DenseVector(mean + side * std / math.sqrt(2)),) for side in (-1, 1)]
    return scaler.fit(sequences.sparkSession.createDataFrame(ends, [column]))


def prior_weights(layers: list[int], counts: dict[int, int], seed: int) -> DenseVector:
    """Starting weights with which the perceptron gives every row the training shares of the classes."""
    rng, weights = np.random.default_rng(seed), []
    for n_in, n_out in zip(layers, layers[1:], strict=False):
        limit = math.sqrt(6 / (n_in + n_out))
        weights += [rng.uniform(-limit, limit, n_in * n_out), np.zeros(n_out)]
    shares = np.array([counts.get(i, 0) + 1 for i in range(layers[-1])], float)
    weights[-2:] = [np.zeros(layers[-2] * layers[-1]), np.log(shares / shares.sum())]
    return DenseVector(np.concatenate(weights))


def _round_path(run_dir: str, r: int) -> str:
    return f"{run_dir}/round-{r:03d}"


def _saved(spark: SparkSession, model_path: str) -> bool:
    """Whether an MLlib model was completely saved at ``model_path``."""
    try:
        return spark.read.text(f"{model_path}/metadata").limit(1).count() > 0
    except AnalysisException:
        return False


def _load_state(spark: SparkSession, run_dir: str) -> dict:
    """The state saved by the last completed round, or a fresh state."""
    try:
        rows = spark.read.text(f"{run_dir}/state-*").collect()
    except AnalysisException:
        rows = []
    states = [json.loads(r.value) for r in rows if r.value.strip()]
    if not states:
        return {"completed": 0, "history": [], "accuracy": [], "best_round": 0, "best_loss": None}
    return max(states, key=lambda s: s["completed"])


def _save_state(spark: SparkSession, run_dir: str, state: dict, r: int) -> None:
    """One small JSON document per completed round, written after the round's weights."""
    spark.createDataFrame([(json.dumps(state),)], "value string").coalesce(1).write.mode("errorifexists").text(
        f"{run_dir}/state-{r:03d}")


def train_classifier(train: DataFrame, validation: DataFrame, n_classes: int, run_dir: str, max_rounds: int = 50,
                     patience: int = 15, iters_per_round: int = 2, seed: int = 42, cells: list[int] | None = None,
                     inputs: int = CELLS, hidden: list[int] | None = None) -> tuple[PipelineModel | None, dict]:
    """Train round by round with early stopping on validation loss; returns the best model.

    Inputs are standardised with statistics of the training split (a fitted scaler stage), then
    the perceptron is trained; a round makes at least as many updates as ``iters_per_round`` asks for. It starts from the classes' shares (round 0), and a later round is kept only if it
    is no less accurate on validation than that start. ``run_dir`` must be shared storage: it holds the scaler and every
    completed round, so rerunning the same call after a stop continues from the last completed
    round. The returned pipeline maps a vector column ``x`` to ``probability``.

    With ``cells``, the features of both splits hold only these cells of the flattened matrix, in this
    order; the returned pipeline still reads whole matrices. ``inputs`` is the number of features otherwise. Without training rows there is no model.
    """
    spark = train.sparkSession
    state = _load_state(spark, run_dir)
    column = "cells" if cells else "x"
    counts = {int(r.label): r["count"] for r in train.groupBy("label").count().collect()}  # a row for each class
    if not counts:
        return None, state
    if _saved(spark, f"{run_dir}/scaler"):
        scaler = StandardScalerModel.load(f"{run_dir}/scaler")
    else:
        scaler = fit_scaler(train, column)
        scaler.write().overwrite().save(f"{run_dir}/scaler")
    # Mixed once, so that every task and every batch sees all sorts of rows; each pass then reads the stored rows.
    mixed = F.xxhash64("end_event_id", "label").alias("_at")
    tr = cut_lineage(_packed(train).select("*", mixed).repartition("_at").sortWithinPartitions("_at").select("x", "y"), "training-rows")
    va = cut_lineage(_packed(validation).select("x", "y"), "validation-rows")
    layers = [len(cells) if cells else inputs, *(HIDDEN if hidden is None else hidden), n_classes]
    scale = scaler.mean.toArray(), scaler.std.toArray()
    # without iterations, fitting gives a model of the initial weights
    holder = MultilayerPerceptronClassifier(featuresCol="xs", labelCol="y", layers=layers, maxIter=0, seed=seed, solver="l-bfgs")
    one_row = spark.createDataFrame([(DenseVector([0.0] * layers[0]), 0.0)], ["xs", "y"])

    def save_round(r: int) -> None:
        holder.setInitialWeights(DenseVector(weights)).fit(one_row).write().overwrite().save(_round_path(run_dir, r))

    if state["completed"] > 0:
        weights = MultilayerPerceptronClassificationModel.load(_round_path(run_dir, state["completed"])).weights.toArray()
    else:
        weights = prior_weights(layers, counts, seed).toArray()
        save_round(0)
        state["best_loss"], state["prior_accuracy"] = perceptron.log_loss(va, weights, layers, *scale)
    r = state["completed"]
    while r < max_rounds and (r - state["best_round"]) < patience:
        r += 1
        weights = perceptron.improved(tr, weights, layers, *scale, iters_per_round, RATE / math.sqrt(r))
        loss, acc = perceptron.log_loss(va, weights, layers, *scale)
        save_round(r)
        state["history"].append(loss)
        state["accuracy"].append(acc)
        state["completed"] = r
        if loss < state["best_loss"] and acc >= state["prior_accuracy"]:
            state["best_loss"], state["best_round"] = loss, r
        _save_state(spark, run_dir, state, r)
    best = MultilayerPerceptronClassificationModel.load(_round_path(run_dir, state["best_round"]))
    picker = [VectorSlicer(inputCol="x", outputCol="cells", indices=cells)] if cells else []
    return PipelineModel(stages=[*picker, scaler, best]), state


def cell_scorer(model: PipelineModel) -> MlpScorer:
    """Scores features that hold only the cells the model was trained on."""
    picks = isinstance(model.stages[0], VectorSlicer)
    return MlpScorer(PipelineModel(model.stages[1:]), vector_col="cells") if picks else MlpScorer(model)


def split_accuracy(scorer, sequences: DataFrame, split: str) -> DataFrame:
    """One row: sequences, accuracy of the first-maximum class and the majority-label share.

    Without a scorer, or without sequences, there is no accuracy.
    """
    scored = scorer.score(sequences, "features", "probs") if scorer else sequences.withColumn("probs", F.lit(None).cast("array<double>"))
    idx, _ = argmax_columns(F.col("probs"))
    per_label = scored.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.count_if(idx == F.col("label")).alias("hit"))
    return per_label.agg(
        F.lit(split).alias("split"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("sequences"),
        (F.sum("hit") / F.sum("n") if scorer else F.lit(None).cast("double")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("majority_accuracy"),
    )


# ---------------------------------------------------------------- bundle

BUNDLE_CLASSES = T.StructType([
    T.StructField("model_version", T.StringType()), T.StructField("class_index", T.IntegerType()),
    T.StructField("class_name", T.StringType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("feature_layout", T.StringType()),
])


class LayoutMismatch(ValueError):
    """A stored model was trained on another feature layout than the scoring job uses."""


def save_bundle(path: str, classes: DataFrame, model=None, metadata: dict | None = None) -> None:
    """Store the class table (with threshold and layout), optional model and metadata together.

    Metadata that are DataFrames become tables of the bundle. The class table comes last, so a bundle that has one is whole.
    """
    spark = classes.sparkSession
    if model is not None:
        model.write().overwrite().save(f"{path}/model")
    for name, table in (metadata or {}).items():
        if isinstance(table, DataFrame):
            table.write.mode("overwrite").parquet(f"{path}/{name}")
    if metadata is not None:
        metadata = {k: v for k, v in metadata.items() if not isinstance(v, DataFrame)}
        spark.createDataFrame([(json.dumps(metadata, sort_keys=True),)], "value string").coalesce(1) \
            .write.mode("overwrite").text(f"{path}/metadata")
    classes.select(*BUNDLE_CLASSES.fieldNames()).write.mode("overwrite").parquet(f"{path}/classes")


def has_bundle(spark: SparkSession, path: str) -> bool:
    """Whether a whole bundle is stored at ``path``."""
    try:
        return not spark.read.schema(BUNDLE_CLASSES).parquet(f"{path}/classes").isEmpty()
    except AnalysisException:
        return False


def load_bundle_classes(spark: SparkSession, path: str, default_threshold: float = 0.88,
                        expected_layout: str | None = None) -> DataFrame:
    """Reload a bundle's classes; a missing threshold becomes ``default_threshold``.

    Raises :class:`LayoutMismatch` when ``expected_layout`` is given and any model in the
    bundle was trained on another layout: such a bundle must not be scored.
    """
    classes = spark.read.schema(BUNDLE_CLASSES).parquet(f"{path}/classes")
    if expected_layout is not None:
        other = classes.where(F.col("feature_layout") != expected_layout).limit(1).count()
        if other:
            raise LayoutMismatch(f"bundle at {path} was trained on another feature layout than {expected_layout!r}")
    return classes.withColumn("threshold", F.coalesce(F.col("threshold"), F.lit(default_threshold)))


def load_bundle_model(path: str) -> PipelineModel:
    return PipelineModel.load(f"{path}/model")


def load_bundle_metadata(spark: SparkSession, path: str) -> dict:
    return json.loads("".join(r.value for r in spark.read.text(f"{path}/metadata").collect()))



def scorer_from_bundle(spark: SparkSession, path: str, model_version: str, expected_layout: str):
    """A scorer for a stored bundle's model, after checking it was trained on ``expected_layout``.

    Raises :class:`LayoutMismatch` instead of scoring inputs laid out differently.
    """
    classes = load_bundle_classes(spark, path).where(F.col("model_version") == model_version)
    layouts = {r.feature_layout for r in classes.select("feature_layout").distinct().collect()}
    if layouts != {expected_layout}:
        raise LayoutMismatch(f"model {model_version} was trained on {sorted(layouts)}, not {expected_layout!r}")
    return MlpScorer(load_bundle_model(path), layout=expected_layout)
