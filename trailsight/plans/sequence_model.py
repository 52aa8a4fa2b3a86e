"""Training of the classifier that reads events in their order, next to the one that sees loose cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsight.ml import training as tr
from trailsight.ml.scorers import MlpScorer, argmax_columns
from trailsight.ml.succession import SUMS, SuccessionScorer, fit_moments
from trailsight.plans.training import class_table, train_split
from trailsight.session import cut_lineage, job_dir

SPLITS = {2018: "train", 2019: "validation", 2020: "test"}


def split_by_year(sequences: DataFrame) -> DataFrame:
    """Whole years: none of their sequences is left out."""
    year = F.year("end_time")
    split = F.coalesce(*[F.when(year == y, name) for y, name in SPLITS.items()])
    return sequences.withColumn("split", split).where(F.col("split").isNotNull())


def load_succession(spark: SparkSession, path: str) -> SuccessionScorer:
    """The scorer of a stored bundle."""
    tr.load_bundle_classes(spark, path, expected_layout="training")
    fitted = tr.load_bundle_metadata(spark, path)
    return SuccessionScorer(tr.load_bundle_model(path), fitted["mean"], fitted["std"], fitted["seed"])


def train_sequence_model(spark: SparkSession, data_dir: str, max_rounds: int = 30) -> DataFrame:
    """Train both classifiers on the same years, store the one that reads the order, and compare their accuracy.

    One row each for validation and test, with the accuracy on the sequences as they are and reversed.
    """
    rows, classes, fitted, cellwise, _, run_dir = train_split(spark, data_dir, split_by_year, max_rounds, "sequence-model", iters_per_round=5)
    accuracy = {name: F.lit(None).cast("double") for name in ("accuracy", "reversed_accuracy", "cellwise_accuracy", "constant_accuracy")}
    held_out = rows.where("split != 'train'")
    if cellwise is not None:
        train = rows.where("split = 'train'")
        mean, std = fit_moments(train)
        scorer = SuccessionScorer(None, mean, std)
        # held-out sequences are scored from the same sums
        stored = cut_lineage(rows.select("split", "end_event_id", "label", "features", F.array(scorer.sums(F.col("features"))).alias("sums")), "sums")
        summed, held_out = stored.withColumn("features", F.col("sums")), stored.where("split != 'train'")
        scorer.model, state = tr.train_classifier(
            summed.where("split = 'train'"), summed.where("split = 'validation'"), len(classes), f"{run_dir}-succession",
            max_rounds=max_rounds, patience=5, iters_per_round=5, inputs=SUMS, hidden=[])
        path = f"{job_dir(spark, 'sequence-model', data_dir)}/bundle"
        tr.save_bundle(path, class_table(spark, classes, "succession-" + run_dir.rsplit("/", 1)[-1], None, "training"), scorer.model, {
            **fitted, "mean": mean, "std": std, "seed": scorer.seed, "history": state["history"], "accuracy": state["accuracy"]})
        commonest = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]
        held_out = MlpScorer(scorer.model).score(held_out.withColumn("turned", F.reverse("features")), "sums", "forward")
        held_out = MlpScorer(cellwise).score(scorer.score(held_out, "turned", "backward"), "features", "cells_probs")
        hits = [argmax_columns(F.col(c))[0] == F.col("label") for c in ("forward", "backward", "cells_probs")]
        accuracy = {name: F.avg(hit.cast("int")) for name, hit in zip(accuracy, [*hits, F.col("label") == commonest], strict=True)}
    figures = held_out.groupBy("split").agg(F.count("*").alias("sequences"), *[c.alias(name) for name, c in accuracy.items()])
    splits = spark.createDataFrame([("validation",), ("test",)], "split string")
    return splits.join(figures, "split", "left").withColumn("sequences", F.coalesce("sequences", F.lit(0)))
