"""Models for serving: trained on the very inputs that the detector and the scoring stream give them.

The detector shows its model an account's last 20 events, the stream one event at a time. A model trained on
other features can't read either, so each gets one of its own, trained from the delivered records with the
columns that the detector and the stream compute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsight.functions import rules
from trailsight.ml import preparation as prep
from trailsight.ml import training as tr
from trailsight.ml.perceptron import packed
from trailsight.operators import detection as det
from trailsight.operators import features as feat
from trailsight.operators.evaluation import labelled_decisions
from trailsight.operators.rolling import rolling_behavior, security_label, sliding_sequences
from trailsight.plans.detector_run import detector_job
from trailsight.plans.training import class_table, run_key, scored_rows, tuned_threshold
from trailsight.plans.training_data import records
from trailsight.session import cut_lineage, ensure_utc, job_dir
from trailsight.sources import audit_records as ar
from trailsight.streaming.scoring import record_vector

CLASSES = sorted(rules.SECURITY_LABELS)
#: Cells of the flattened 20x20 matrix that each layout fills; the others are always zero.
CELLS = {
    "detector": [row * rules.N_FEATURES + i for row in range(rules.SEQUENCE_LENGTH) for i in range(rules.MODEL_VALUES)],
    "stream": list(range(5)),
}
SPLITS = {2018: "train", 2019: "validation", 2020: "test"}
MODEL_RUN_COLUMNS = [
    "account_id", "threat_type", "predicted_class", "raw_confidence", "confidence", "threshold", "is_threat", "risk_level",
    "risk_factors", "prediction_method", "total_events", "total_malicious", "reason",
]


def labelled_inputs(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Every timed event with its label and what the detector and the stream would say of it."""
    identity = F.col("userIdentity")["type"]
    stream = record_vector(F.col("eventTime"), F.col("userAgent"), F.col("eventName"), identity).alias("stream_values")
    events = ar.normalize_events(records(spark, data_dir), also=[stream]).where(F.col("event_time").isNotNull())
    sized = events.select("*", feat.local_time(zone), *feat.identity_columns(), *feat.size_columns())
    narrow = cut_lineage(sized.select(
        "event_id", "user_name", "event_time", "is_error", "error_code", "region", "event_source", "event_name",
        *feat.operation_columns(), F.array(*det.model_values()).alias("detector_values"), "stream_values",
    ), "serving-events")
    return cut_lineage(rolling_behavior(narrow).select(
        "user_name", "event_id", "event_time", security_label().alias("security_label"), "detector_values", "stream_values",
    ), "serving-inputs")


def training_rows(inputs: DataFrame, layout: str, as_bytes: bool = False) -> DataFrame:
    """Rows of a layout with split, label and the cells that the layout fills; with ``as_bytes``, each event's cells are packed."""
    def cells(values: str) -> Column:
        return packed(F.col(values).cast("array<float>")) if as_bytes else F.col(values)

    if layout == "detector":
        rows = sliding_sequences(inputs, extra={"features": cells("detector_values")})
    else:
        rows = inputs.select("user_name", F.col("event_id").alias("end_event_id"), F.col("event_time").alias("end_time"),
                             F.col("security_label").alias("label"), F.array(cells("stream_values")).alias("features"))
    year = F.year("end_time")
    split = F.coalesce(*[F.when(year == y, name) for y, name in SPLITS.items()])
    return rows.select(
        "user_name", "end_event_id", "end_time", "features", split.alias("split"), F.col("label").alias("label_name"),
        prep.label_code(F.col("label"), CLASSES).alias("label"),
    ).where(F.col("split").isNotNull())


def train_layout(spark: SparkSession, data_dir: str, inputs: DataFrame, layout: str, max_rounds: int = 12) -> tuple:
    """Train and store the bundle of one layout; returns its row of :func:`train_serving_models`."""
    rows = cut_lineage(training_rows(inputs, layout, as_bytes=True), f"{layout}-rows")
    out, key = job_dir(spark, "serving", data_dir), run_key(rows, CLASSES, layout)
    train, validation, test = (rows.where(F.col("split") == name) for name in SPLITS.values())
    model, state = tr.train_classifier(train, validation, len(CLASSES), f"{out}/{layout}-{key}", max_rounds=max_rounds,
                                       patience=3, iters_per_round=8, cells=CELLS[layout])
    scorer = model and tr.cell_scorer(model)
    figures = tr.split_accuracy(scorer, test, "test").first()
    threshold = None
    if model is not None:
        version = f"{layout}-{key}"
        scores = scored_rows(scorer, validation, version)
        threshold = tuned_threshold(labelled_decisions(scores, class_table(spark, CLASSES, version, None, layout)))
        tr.save_bundle(f"{out}/{layout}", class_table(spark, CLASSES, version, threshold, layout), model, {
            "layout": layout, "threshold": threshold, "history": state["history"], "test_accuracy": figures["accuracy"],
            "test_majority_accuracy": figures["majority_accuracy"],
        })
    return layout, CLASSES, threshold, train.count(), figures["sequences"], figures["accuracy"], figures["majority_accuracy"]


def train_serving_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier for the detector and one for the stream, store both, and report how they do in the test year."""
    ensure_utc(spark)
    inputs = labelled_inputs(spark, data_dir)
    return spark.createDataFrame(
        [train_layout(spark, data_dir, inputs, layout) for layout in CELLS],
        "feature_layout string, classes array<string>, threshold double, train_rows bigint, test_rows bigint, test_accuracy double, "
        "test_majority_accuracy double")


def serving_bundle(spark: SparkSession, data_dir: str, layout: str) -> str | None:
    """Where the bundle of a layout is stored, trained first if there is none; None if there is nothing to train on."""
    path = f"{job_dir(spark, 'serving', data_dir)}/{layout}"
    if not tr.has_bundle(spark, path):
        train_layout(spark, data_dir, labelled_inputs(spark, data_dir), layout)
    return path if tr.has_bundle(spark, path) else None


def load_scorer(spark: SparkSession, path: str, layout: str) -> tuple:
    """A stored bundle's scorer, class table and model version; a bundle of another layout is rejected."""
    classes = tr.load_bundle_classes(spark, path, expected_layout=layout)
    version = classes.first()["model_version"]
    return tr.scorer_from_bundle(spark, path, version, layout), classes, version


def detect_threats_model_run(spark: SparkSession, data_dir: str, timezone: str = "UTC") -> DataFrame:
    """Whole detector run with the stored detector model: one verdict per account, with reports and archive.

    Without a model, for lack of training rows, the rules decide. ``timezone`` is the clock of every rule about hours.
    """
    ensure_utc(spark)
    path, model = serving_bundle(spark, data_dir, "detector"), {}
    if path:
        scorer, classes, version = load_scorer(spark, path, "detector")
        model = {"scorer": scorer, "classes": classes, "model_version": version}
    verdicts, _, _ = detector_job(spark, data_dir, out=job_dir(spark, "detector-model", data_dir), zone=timezone, **model)
    return verdicts.select(*MODEL_RUN_COLUMNS)
