import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from trailsight.functions import rules
from trailsight.operators import evaluation as ev
from trailsight.plans import evaluation as ep


@pytest.fixture(scope="module")
def tables(mid_dir):
    scores = pq.read_table(f"{mid_dir}/holdout_scores.parquet").to_pylist()
    classes = pq.read_table(f"{mid_dir}/model_classes.parquet").to_pylist()
    names = {}
    for c in classes:
        names.setdefault(c["model_version"], {})[c["class_index"]] = c["class_name"]
    return scores, names


def _decode(row, names):
    p = row["probs"]
    if not p:
        return None, None, None
    mx = max(p)
    i = p.index(mx)
    return i, names.get(row["model_version"], {}).get(i), mx


def test_score_sequences_brute_force(spark, mid_dir, tables):
    scores, names = tables
    got = {r.seq_id: (r.predicted_index, r.predicted_class, r.confidence)
           for r in ep.score_sequences(spark, mid_dir).collect()}
    assert len(got) == len(scores)
    for row in scores:
        assert got[row["seq_id"]] == _decode(row, names)


def test_weighted_risk_brute_force(spark, mid_dir, tables):
    scores, names = tables
    got = {r.seq_id: r.risk_score for r in ep.weighted_risk(spark, mid_dir).collect()}
    for row in scores:
        if row["probs"] is None:
            assert row["seq_id"] not in got
            continue
        cls = names.get(row["model_version"], {})
        want = min(1.0, sum(p * rules.CLASS_RISK_WEIGHTS.get(cls.get(i), rules.OTHER_CLASS_WEIGHT)
                            for i, p in enumerate(row["probs"])))
        assert math.isclose(got[row["seq_id"]], want, rel_tol=1e-12, abs_tol=1e-12)


def _decisions(scores, names):
    out = []
    for row in scores:
        i, cls, conf = _decode(row, names)
        if conf is None:
            continue
        out.append(dict(row, threat_type=cls or "Unknown_Threat", confidence=conf))
    return out


def test_confusion_and_report_brute_force(spark, mid_dir, tables):
    scores, names = tables
    dec = _decisions(scores, names)
    report = {(r.model_version, r.split, r.class_name): r for r in ep.classification_report(spark, mid_dir).collect()}
    cm = {(r.model_version, r.split, r.true_class, r.predicted_class): r.rows
          for r in ep.confusion_matrix(spark, mid_dir).collect()}
    for mv in {d["model_version"] for d in dec}:
        for split in {d["split"] for d in dec}:
            part = [d for d in dec if d["model_version"] == mv and d["split"] == split]
            classes = sorted({d["true_label"] for d in part} | {d["threat_type"] for d in part})
            for t in classes:
                for p in classes:
                    want = sum(1 for d in part if d["true_label"] == t and d["threat_type"] == p)
                    assert cm[(mv, split, t, p)] == want
            f1s, sups = [], []
            for c in classes:
                tp = sum(1 for d in part if d["true_label"] == c and d["threat_type"] == c)
                pred = sum(1 for d in part if d["threat_type"] == c)
                sup = sum(1 for d in part if d["true_label"] == c)
                prec = tp / pred if pred else 0.0
                rec = tp / sup if sup else 0.0
                f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
                r = report[(mv, split, c)]
                assert math.isclose(r.precision, prec) and math.isclose(r.recall, rec) and math.isclose(r.f1, f1)
                assert r.support == sup
                f1s.append(f1)
                sups.append(sup)
            acc = sum(1 for d in part if d["true_label"] == d["threat_type"]) / len(part)
            assert math.isclose(report[(mv, split, "accuracy")].f1, acc)
            assert math.isclose(report[(mv, split, "macro avg")].f1, sum(f1s) / len(f1s))
            assert math.isclose(report[(mv, split, "weighted avg")].f1,
                                sum(f * s for f, s in zip(f1s, sups)) / sum(sups))


def test_tune_threshold_brute_force(spark, mid_dir, tables):
    scores, names = tables
    dec = [d for d in _decisions(scores, names) if d["split"] == "validation"]
    got = {r.model_version: r for r in ep.tune_threshold(spark, mid_dir).collect()}
    for mv in {d["model_version"] for d in dec}:
        part = [d for d in dec if d["model_version"] == mv]
        pos = [d for d in part if d["true_label"] != "Normal"]
        neg = [d for d in part if d["true_label"] == "Normal"]
        best = None
        for t in rules.THRESHOLD_GRID:
            def pred(d, t=t):
                return d["threat_type"] != "Normal" and d["confidence"] > t

            tp = sum(1 for d in pos if pred(d))
            fp = sum(1 for d in neg if pred(d))
            rec, fpr = tp / len(pos), fp / len(neg)
            if fpr <= rules.TARGET_FPR and (best is None or rec > best[1]):
                best = (t, rec)
        want = best[0] if (best and pos and neg) else 0.8
        assert math.isclose(got[mv].threshold, want)


def test_user_profiles_order_types_by_time(spark, mid_dir, tables):
    scores, names = tables
    dec = _decisions(scores, names)
    got = {(r.model_version, r.user_name): r for r in ep.user_threat_profiles(spark, mid_dir).collect()}
    key = next(iter(got))
    part = sorted([d for d in dec if (d["model_version"], d["user_name"]) == key],
                  key=lambda d: (d["end_time"], d["seq_id"]))
    assert got[key].threat_types == [d["threat_type"] for d in part]
    assert got[key].sequences == len(part)


def test_class_table_broadcast_is_size_checked(spark):
    small = spark.range(5)
    big = spark.range(10)
    assert ev.bounded_broadcast(big, max_rows=5) is big
    assert ev.bounded_broadcast(small, max_rows=5) is not small


def test_monthly_quality_matches_brute_force(spark, mid_dir):
    decisions = ev.labelled_decisions(*ep._inputs(spark, mid_dir))
    thresholds = {r.model_version: r.threshold for r in ep.tune_threshold(spark, mid_dir).collect()}
    months = {}
    for r in decisions.where("split = 'test'").withColumn("m", F.date_format("end_time", "yyyy-MM")).collect():
        threat = r.threat_type != "Normal" and r.confidence > thresholds.get(r.model_version, 0.8)
        months.setdefault((r.model_version, r.m), []).append((r.true_label != "Normal", threat))
    rows = ep.monthly_model_quality(spark, mid_dir).collect()
    assert len(rows) == len(months) > 10
    for r in rows:
        pairs = months[r.model_version, f"{r.month:%Y-%m}"]
        hits, threats, flagged = sum(t and p for t, p in pairs), sum(t for t, _ in pairs), sum(p for _, p in pairs)
        assert (r.sequences, r.threats) == (len(pairs), threats)
        assert r.recall == (hits / threats if threats else None) and r.precision == (hits / flagged if flagged else None)
        assert r.fpr == ((flagged - hits) / (len(pairs) - threats) if len(pairs) > threats else None)
