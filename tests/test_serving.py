import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from trailsight.functions import rules
from trailsight.ml import training as tr
from trailsight.ml.scorers import LinearSoftmaxScorer
from trailsight.operators import detection as det
from trailsight.operators.features import detector_features
from trailsight.plans import detection, serving, training
from trailsight.session import job_dir
from trailsight.sources.audit_records import RECORD_SCHEMA, normalize_events
from trailsight.sources.tables import load
from trailsight.streaming.scoring import stream_feature_vector


@pytest.fixture(scope="module")
def trained(spark, mid_dir):
    return {r.feature_layout: r for r in serving.train_serving_models(spark, mid_dir).collect()}


def model_rows(events):
    """The detector's model matrix of one account, by hand."""
    rows = []
    for e in sorted(events, key=lambda e: (e.event_time, e.event_id))[-20:]:
        text = (e.request_json or "").lower()
        try:
            request = json.loads(text)
        except ValueError:
            request = None
        n = len(request) if isinstance(request, dict) else 0
        rows.append([e.hour / 24, float(bool(e.error_code)), n / 10, float("role" in text), float("policy" in text), len(e.resources or []) / 5] + [0.0] * 14)
    return rows + [[0.5] * 20] * (20 - len(rows))


def test_model_matrix_and_verdict_by_value(spark, mid_dir):
    events = {}
    for e in detection.lookback(spark, mid_dir).withColumn("hour", F.hour("event_time")).collect():
        events.setdefault(e.account_id, []).append(e)
    matrices = {r.account_id: r for r in detection.recent_model_matrix(spark, mid_dir).collect()}
    assert matrices.keys() == events.keys()
    scorer = LinearSoftmaxScorer.seeded(6)
    names = {r.class_index: (r.class_name, r.threshold) for r in load(spark, mid_dir, "model_classes").where("model_version = 'seqclf-2020b'").collect()}
    context = {r.account_id: r for r in detection.context_scores(spark, mid_dir).collect()}
    findings = {r.account_id: r for r in detection.finding_summary(spark, mid_dir).collect()}
    verdicts = {r.account_id: r for r in detection.model_verdict(spark, mid_dir, scorer).collect()}
    assert verdicts.keys() == events.keys()
    for account, rows in events.items():
        want = model_rows(rows)
        assert matrices[account].real_rows == min(20, len(rows))
        assert all(abs(a - b) < 1e-12 for x, y in zip(matrices[account].matrix, want, strict=True) for a, b in zip(x, y, strict=True))
        probs = scorer.probabilities(np.array(want).reshape(1, -1))[0]
        got, trust, n = verdicts[account], context[account], sum(findings[account][c] for c in rules.FINDING_CATEGORIES)
        best = int(probs.argmax())
        weight, cap, up, up_cap = (0.3, 0.4, 0.2, 0.3) if names[best][0] == "Privilege_Escalation" else (0.15, 0.2, 0.15, 0.2)
        confidence = min(1, max(0.1, probs[best] - min(weight * trust.trust_score, cap)) + min(up * trust.risk_score, up_cap))
        assert (got.predicted_class, got.threat_type, got.threshold) == (best, names[best][0], names[best][1] or 0.88)
        assert abs(got.raw_confidence - probs[best]) < 1e-12 and abs(got.confidence - confidence) < 1e-12
        assert got.is_threat == (got.confidence > got.threshold)
        factors = {"findings": n > 0, "high_confidence": confidence > 0.8, "non_normal": names[best][0] != "Normal",
                   "trust_signals": bool(trust.trust_signals), "risk_signals": bool(trust.risk_signals)}
        assert got.risk_factors == [f for f, holds in factors.items() if holds]


def test_serving_models(spark, mid_dir, trained):
    sequences = training.sequence_ends(training.feature_rows(spark, mid_dir))
    assert trained["detector"].train_rows == sequences.where("year(end_time) = 2018").count()
    assert trained["detector"].test_rows == sequences.where("year(end_time) = 2020").count()
    for layout, row in trained.items():
        m, n = row.test_majority_accuracy, row.test_rows
        assert row.test_accuracy >= m - 2 * (m * (1 - m) / n) ** 0.5 and row.classes == sorted(rules.SECURITY_LABELS)
        path = f"{job_dir(spark, 'serving', mid_dir)}/{layout}"
        other = {"detector": "stream", "stream": "detector"}[layout]
        with pytest.raises(tr.LayoutMismatch):
            serving.load_scorer(spark, path, other)
        assert tr.load_bundle_metadata(spark, path)["threshold"] == row.threshold


def test_training_inputs_are_what_serving_computes(spark, mid_dir):
    """The same record has the same values in the training rows, in the detector and on the stream."""
    events = serving.labelled_inputs(spark, mid_dir)
    records = load(spark, mid_dir, "trail_records")
    as_lookup = detector_features(normalize_events(records).withColumn("mfa_authenticated", F.col("session_mfa")))
    as_message = records.select(F.col("eventID").alias("event_id"), stream_feature_vector(F.to_json(F.struct(*RECORD_SCHEMA.fieldNames()))).alias("message"))
    both = events.join(as_lookup.select("event_id", F.array(*det.model_values()).alias("served")), "event_id").join(as_message.distinct(), "event_id")
    assert both.count() == events.count() and both.where("detector_values != served OR stream_values != message").count() == 0
    matrix = serving.training_rows(events, "detector").first().features
    assert len(matrix) == 20 and {len(row) for row in matrix} == {rules.MODEL_VALUES}


def test_detector_run_keeps_the_models_output(spark, mid_dir, trained):
    first = serving.detect_threats_model_run(spark, mid_dir)
    assert first.columns == serving.MODEL_RUN_COLUMNS
    rows = sorted(map(str, first.collect()))
    def reports():
        return spark.read.json(f"{job_dir(spark, 'detector-model', mid_dir)}/reports")

    stored = {r.id: r.t for r in reports().select(F.col("account_info.account_id").alias("id"), F.col("threat_analysis").alias("t")).collect()}
    for r in first.collect():
        assert r.prediction_method == "model" and r.threshold == trained["detector"].threshold
        assert (stored[r.account_id].raw_confidence, stored[r.account_id].threshold_used) == (r.raw_confidence, r.threshold)
        assert stored[r.account_id].risk_factors == r.risk_factors and stored[r.account_id].context_analysis is not None
    assert rows == sorted(map(str, serving.detect_threats_model_run(spark, mid_dir).collect()))
    assert reports().count() == len(rows)


def test_time_zone_governs_the_hour_rules(spark, mid_dir):
    def hours(zone):
        events = detection.detector_events(spark, mid_dir, zone).where("event_time IS NOT NULL")
        return {r.event_id: (r.h, r.business_hours) for r in events.select("event_id", F.get(det.model_row(), F.lit(0)).alias("h"), "business_hours").collect()}

    utc, tokyo = hours("UTC"), hours("Asia/Tokyo")
    for name, (hour, _) in utc.items():
        moved = (round(hour * 24) + 9) % 24
        assert tokyo[name] == (moved / 24, 9 <= moved <= 18)


def test_no_training_rows(spark, tmp_path):
    rows = spark.createDataFrame([], "end_event_id string, features array<array<float>>, label int")
    model, state = tr.train_classifier(rows, rows, 5, str(tmp_path / "run"))
    assert model is None and state["history"] == []
    assert tuple(tr.split_accuracy(None, rows, "test").first()) == ("test", 0, None, None)
    assert os.listdir(tmp_path) == []
