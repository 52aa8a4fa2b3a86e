"""Training jobs: encoders, scaling, splits, sequence store, classifier training and bundles.

The feature table is computed once per job and cut from its lineage in the shared folder,
so fitting, sequencing and training all read the same materialised snapshot.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailsight.functions import rules
from trailsight.ml import preparation as prep
from trailsight.ml import training as tr
from trailsight.ml.scorers import MlpScorer
from trailsight.operators import evaluation as ev
from trailsight.operators.rolling import sequence_ends
from trailsight.plans.training_data import feature_rows, rolling_behavior_table, window_events
from trailsight.session import cut_lineage, ensure_utc, fresh_dir, job_dir
from trailsight.sources import audit_records as ar
from trailsight.sources.tables import load

FIT_YEAR = 2018

SEQUENCE_SCHEMA = T.StructType([
    T.StructField("user_name", T.StringType()), T.StructField("end_event_id", T.StringType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("features", T.ArrayType(T.ArrayType(T.FloatType()))), T.StructField("label", T.IntegerType()),
])


def feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table, materialised once for the whole job."""
    return cut_lineage(feature_rows(spark, data_dir))


def fit_rows(features: DataFrame, year: int = FIT_YEAR) -> DataFrame:
    return features.where(F.year("event_time") == year)


def with_outcome(features: DataFrame) -> DataFrame:
    return features.withColumn("outcome", F.coalesce(F.col("error_code"), F.lit("Success")))


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable integer codes of five categoricals, fitted on the training year."""
    columns = ["event_id", "event_time", "event_name", "event_source", "region", "error_code", "user_type"]
    features = with_outcome(window_events(spark, data_dir, *columns))
    vocab = prep.fit_vocabularies(fit_rows(features))
    return prep.encode(features, vocab).select("event_id", *prep.CATEGORICALS.values())


def classes_for(sequences: DataFrame, label_col: str = "label") -> list[str]:
    present = [r[0] for r in sequences.where(F.col(label_col) == "Automated_Attack").select(label_col).limit(1).collect()]
    return prep.label_classes(present)


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class code of every training sequence's label and its decoded name."""
    seqs = cut_lineage(sequence_ends(feature_rows(spark, data_dir)), "sequence-ends")
    classes = classes_for(seqs)
    code = prep.label_code(F.col("label"), classes)
    return seqs.select("end_event_id", "label", code.alias("label_code"), prep.decode_label(code, classes).alias("decoded"))


def scaled_behaviour(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    """Time and the four scaled rolling features of every event, and their fitted mean and deviation."""
    behaviour = cut_lineage(rolling_behavior_table(spark, data_dir).select("event_id", "event_time", *prep.SCALED), "behaviour")
    return behaviour, prep.fit_scaler(fit_rows(behaviour))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of four rolling features with mean and deviation fitted on the training year."""
    return prep.standardize(*scaled_behaviour(spark, data_dir)).select("event_id", *[f"{c}_z" for c in prep.SCALED])


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's scaled features lie from the training year they were fitted on."""
    behaviour, scaler = scaled_behaviour(spark, data_dir)
    fitted = not fit_rows(behaviour).isEmpty()
    scores = F.array(*[F.struct(F.lit(c).alias("feature"), F.lit(m if fitted else None).cast("double").alias("fitted_mean"),
                                F.lit(s if fitted else None).cast("double").alias("fitted_std"),
                                F.col(f"{c}_z" if fitted else c).alias("z")) for c, (m, s) in scaler.items()])
    month = F.trunc(F.to_date("event_time"), "month").alias("month")
    rows = prep.standardize(behaviour, scaler).select(month, F.explode(scores).alias("s")).select("month", "s.*")

    def figure(c) -> Column:
        return c if fitted else F.lit(None).cast("double")

    return rows.groupBy("month", "feature", "fitted_mean", "fitted_std").agg(
        F.count("*").alias("events"), figure(F.avg("z")).alias("mean_z"), figure(F.stddev_pop("z")).alias("std_z"),
    ).select("month", "feature", "events", "fitted_mean", "fitted_std", "mean_z", "std_z")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    seqs = cut_lineage(sequence_ends(feature_rows(spark, data_dir)), "sequence-ends")
    return prep.stratified_split(seqs).select("end_event_id", "label", "split")


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    seqs = cut_lineage(sequence_ends(feature_rows(spark, data_dir)), "sequence-ends")
    return prep.temporal_split(seqs).select("end_event_id", "user_name", "end_time", "label", "split")


def build_training_sequences(features: DataFrame, packed: bool = False) -> tuple[DataFrame, list[str], dict]:
    """20x20 training sequences with label codes, plus the classes and the fitted state. With ``packed``, events are bytes."""
    features = with_outcome(features)
    fit = fit_rows(features)
    vocab = prep.fit_vocabularies(fit)
    scaler = prep.fit_scaler(fit)
    labels = [r[0] for r in features.where(F.col("security_label") == "Automated_Attack").limit(1)
              .select("security_label").collect()]
    classes = prep.label_classes(labels)
    seqs = prep.training_sequences(features, vocab, scaler, classes, packed=packed)
    fitted = {
        "vocabulary": vocab,
        "scaler": scaler,
        "classes": classes,
        "layout": "training",
    }
    return seqs, classes, fitted


STORED_SCHEMA = T.StructType([*SEQUENCE_SCHEMA.fields, T.StructField("label_name", T.StringType())])


PACKED_SCHEMA = T.StructType([T.StructField(f.name, T.ArrayType(T.BinaryType())) if f.name == "features" else f for f in STORED_SCHEMA])


def write_sequences(seqs: DataFrame, path: str, schema: T.StructType = STORED_SCHEMA) -> DataFrame:
    """Write sequences as Parquet with nested arrays and reload them with the fixed schema."""
    seqs.select(*schema.fieldNames()).write.mode("errorifexists").parquet(path)
    return seqs.sparkSession.read.schema(schema).parquet(path)


def sequence_store_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences written to the sequence store and read back unchanged."""
    seqs, _, _ = build_training_sequences(feature_snapshot(spark, data_dir))
    return write_sequences(seqs, fresh_dir(spark, "sequences")).select(*SEQUENCE_SCHEMA.fieldNames())


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every training sequence, and the codes and scaling values that its events were given, for the training jobs to read."""
    ensure_utc(spark)
    seqs, classes, fitted = build_training_sequences(feature_snapshot(spark, data_dir))
    out = fresh_dir(spark, "training-sequences")
    tr.save_bundle(f"{out}/fitted", class_table(spark, classes, "sequences", None, "training"), metadata=fitted)
    return write_sequences(seqs, f"{out}/sequences").select(*SEQUENCE_SCHEMA.fieldNames())


def run_key(rows: DataFrame, *settings) -> str:
    """A name that is the same for equal training rows and settings, so that a stopped run can be found again."""
    seen = rows.agg(F.count("*"), F.bit_xor(F.xxhash64("end_event_id", "label", "features", "split"))).first()
    return hashlib.sha1(repr((*seen, *settings)).encode()).hexdigest()[:12]


def train_split(spark: SparkSession, data_dir: str, split_fn, max_rounds: int, run_name: str, iters_per_round: int = 2,
                features: DataFrame | None = None):
    ensure_utc(spark)
    seqs, classes, fitted = build_training_sequences(features or feature_snapshot(spark, data_dir), packed=True)
    stored = write_sequences(seqs, fresh_dir(spark, f"{run_name}-sequences"), PACKED_SCHEMA)
    split = split_fn(stored)  # the stored rows stay where they are
    run_dir = f"{job_dir(spark, run_name, data_dir)}/{run_key(split, classes, iters_per_round)}"
    model, state = tr.train_classifier(split.where(F.col("split") == "train"), split.where(F.col("split") == "validation"),
                                       len(classes), run_dir, max_rounds=max_rounds,
                                       iters_per_round=iters_per_round)
    return split, classes, fitted, model, state, run_dir


def train_classifier(spark: SparkSession, data_dir: str, max_rounds: int = 50) -> DataFrame:
    """Train on the training year, stop on validation loss, report validation and test accuracy."""
    split, _, _, model, state, _ = train_split(
        spark, data_dir, lambda s: prep.temporal_split(s, key="end_event_id"), max_rounds, "classifier")
    scorer = model and MlpScorer(model)
    parts = [tr.split_accuracy(scorer, split.where(F.col("split") == name), name) for name in ("validation", "test")]
    history = F.array(*[F.lit(float(x)) for x in state["history"]]).cast("array<double>")
    return parts[0].unionByName(parts[1]).withColumn("history", history)


def scored_rows(scorer, split: DataFrame, model_version: str) -> DataFrame:
    """Held-out rows scored by ``scorer`` in the shape of stored scores."""
    scored = scorer.score(split, "features", "probs")
    return scored.select(
        F.monotonically_increasing_id().alias("seq_id"), F.lit(model_version).alias("model_version"), "split",
        "user_name", "end_event_id", "end_time", F.col("label_name").alias("true_label"), "probs",
    )


def class_table(spark: SparkSession, classes: list[str], model_version: str, threshold, layout: str) -> DataFrame:
    return spark.createDataFrame(
        [(model_version, i, c, threshold, layout) for i, c in enumerate(classes)], tr.BUNDLE_CLASSES)


def tuned_threshold(decisions: DataFrame) -> float:
    """The threshold with the best threat recall on validation at the false-positive target, or the fixed one."""
    tuned = ev.tune_threshold(decisions).first()
    return float(tuned["threshold"]) if tuned is not None else rules.DECISION_THRESHOLD


def train_stratified_model(spark: SparkSession, data_dir: str, max_rounds: int = 3,
                           iters_per_round: int = 25) -> DataFrame:
    """Quick training: 70/15/15 per-label split, a few long rounds, per-class figures on test."""
    split, classes, fitted, model, state, run_dir = train_split(
        spark, data_dir, lambda s: prep.stratified_split(s, label="label_name"), max_rounds, "stratified",
        iters_per_round)
    version = "stratified-" + run_dir.rsplit("/", 1)[-1]
    table = class_table(spark, classes, version, None, "training")
    if model is None:
        return spark.createDataFrame([], "class_name string, precision double, recall double, f1 double, support long")
    tr.save_bundle(f"{run_dir}/bundle", table, model, {**fitted, "history": state["history"]})
    decisions = ev.labelled_decisions(scored_rows(MlpScorer(model), split.where(F.col("split") == "test"), version), table)
    report = ev.classification_report(decisions)
    in_test = (F.col("class_name") == "accuracy") | (F.col("class_name").isin(*classes) & (F.col("support") > 0))
    return report.where(in_test).select("class_name", "precision", "recall", "f1", "support")


def train_production_model(spark: SparkSession, data_dir: str, max_rounds: int = 50, features: DataFrame | None = None) -> DataFrame:
    """Whole training job: profile, features, sequences, yearly split, training, tuning, bundle.

    ``features`` is the :func:`feature_snapshot` of the same records, if there is one already.
    """
    ensure_utc(spark)
    out = job_dir(spark, "production", data_dir)
    ar.dataset_profile(ar.union_log_files(load(spark, data_dir, "trail_records"))) \
        .write.mode("overwrite").parquet(f"{out}/dataset_profile")
    split, classes, fitted, model, state, run_dir = train_split(
        spark, data_dir, lambda s: prep.temporal_split(s, key="end_event_id"), max_rounds, "production", features=features)
    version = "seqclf-" + run_dir.rsplit("/", 1)[-1]
    scorer = model and MlpScorer(model)
    test = tr.split_accuracy(scorer, split.where(F.col("split") == "test"), "test").first()
    train_n = split.where(F.col("split") == "train").count()
    threshold = rules.DECISION_THRESHOLD
    if model is not None:
        held_out = scored_rows(scorer, split.where(F.col("split").isin("validation", "test")), version)
        decisions = cut_lineage(ev.labelled_decisions(held_out, class_table(spark, classes, version, None, "training")))
        threshold = tuned_threshold(decisions)
        metrics = {"test_accuracy": test["accuracy"], "test_majority_accuracy": test["majority_accuracy"],
                   "history": state["history"], "threshold": threshold,
                   "test_report": ev.classification_report(decisions.where("split = 'test'"))}
        tr.save_bundle(f"{out}/bundle", class_table(spark, classes, version, threshold, "training"), model,
                       {**fitted, **metrics})
    return spark.createDataFrame(
        [(version, classes, threshold, test["accuracy"], test["majority_accuracy"], train_n)],
        "model_version string, classes array<string>, threshold double, test_accuracy double, "
        "test_majority_accuracy double, train_sequences bigint")


def model_bundle_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the stored class tables as a bundle and load them as a scoring job does."""
    ensure_utc(spark)
    path = fresh_dir(spark, "bundle")
    tr.save_bundle(path, load(spark, data_dir, "model_classes"))
    return tr.load_bundle_classes(spark, path).select(*tr.BUNDLE_CLASSES.fieldNames())


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables stating what this query returns; the tests compare it.

MODEL_BUNDLE_IO_SQL = """
SELECT model_version, class_index, class_name, coalesce(threshold, 0.88) AS threshold, feature_layout
FROM model_classes"""


def _training_sql() -> tuple[str, str, str]:
    from trailsight.plans.training_data import LABELLED_EVENTS_SQL

    fit = "FROM labelled WHERE year(event_time AT TIME ZONE 'UTC') = 2018"
    encode = LABELLED_EVENTS_SQL + f""",
coded AS (SELECT *, coalesce(error_code, 'Success') AS outcome FROM labelled),
vocab AS (
  SELECT col, value, CAST(row_number() OVER (PARTITION BY col ORDER BY value) - 1 AS INTEGER) AS code FROM (
    SELECT DISTINCT 'event_name' AS col, event_name AS value {fit} AND event_name IS NOT NULL
    UNION SELECT DISTINCT 'event_source', event_source {fit} AND event_source IS NOT NULL
    UNION SELECT DISTINCT 'region', region {fit} AND region IS NOT NULL
    UNION SELECT DISTINCT 'outcome', coalesce(error_code, 'Success') {fit}
    UNION SELECT DISTINCT 'user_type', user_type {fit} AND user_type IS NOT NULL)
),
sizes AS (SELECT col, CAST(count(*) AS INTEGER) AS k FROM vocab GROUP BY col)
SELECT c.event_id,
  coalesce(v1.code, (SELECT k FROM sizes WHERE col = 'event_name'), 0) AS event_name_code,
  coalesce(v2.code, (SELECT k FROM sizes WHERE col = 'event_source'), 0) AS event_source_code,
  coalesce(v3.code, (SELECT k FROM sizes WHERE col = 'region'), 0) AS region_code,
  coalesce(v4.code, (SELECT k FROM sizes WHERE col = 'outcome'), 0) AS outcome_code,
  coalesce(v5.code, (SELECT k FROM sizes WHERE col = 'user_type'), 0) AS user_type_code
FROM coded c
LEFT JOIN vocab v1 ON v1.col = 'event_name' AND v1.value = c.event_name
LEFT JOIN vocab v2 ON v2.col = 'event_source' AND v2.value = c.event_source
LEFT JOIN vocab v3 ON v3.col = 'region' AND v3.value = c.region
LEFT JOIN vocab v4 ON v4.col = 'outcome' AND v4.value = c.outcome
LEFT JOIN vocab v5 ON v5.col = 'user_type' AND v5.value = c.user_type"""
    standardize = LABELLED_EVENTS_SQL + f""",
fitted AS (
  SELECT avg(error_rate) AS m1, coalesce(nullif(stddev_pop(error_rate), 0), 1) AS s1,
         avg(unique_regions) AS m2, coalesce(nullif(stddev_pop(unique_regions), 0), 1) AS s2,
         avg(unique_services) AS m3, coalesce(nullif(stddev_pop(unique_services), 0), 1) AS s3,
         avg(events_per_minute) AS m4, coalesce(nullif(stddev_pop(events_per_minute), 0), 1) AS s4
  {fit}
)
SELECT event_id, (error_rate - m1) / s1 AS error_rate_z, (unique_regions - m2) / s2 AS unique_regions_z,
       (unique_services - m3) / s3 AS unique_services_z, (events_per_minute - m4) / s4 AS events_per_minute_z
FROM labelled, fitted"""
    labels = LABELLED_EVENTS_SQL + """,
classes AS (
  SELECT CASE WHEN EXISTS (SELECT 1 FROM labelled WHERE security_label = 'Automated_Attack')
              THEN ['Automated_Attack', 'Normal', 'Privilege_Escalation', 'Reconnaissance', 'Resource_Abuse', 'Suspicious']
              ELSE ['Normal', 'Privilege_Escalation', 'Reconnaissance', 'Resource_Abuse', 'Suspicious'] END AS names
)
SELECT event_id AS end_event_id, security_label AS label,
       CAST(list_position(names, security_label) - 1 AS INTEGER) AS label_code,
       names[list_position(names, security_label)] AS decoded
FROM labelled, classes WHERE event_index >= 19"""
    return encode, standardize, labels


ENCODE_CATEGORICALS_SQL, STANDARDIZE_FEATURES_SQL, ENCODE_LABELS_SQL = _training_sql()
