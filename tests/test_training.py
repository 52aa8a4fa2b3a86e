import datetime as dt

import pytest
from pyspark.sql import functions as F

from trailsight.ml import preparation as prep
from trailsight.ml import training as tr
from trailsight.ml.scorers import LinearSoftmaxScorer, MlpScorer
from trailsight.plans import training as tp
from trailsight.plans import training_data as td


def _seqs(spark, n=1000):
    rows = [(f"s{i:05d}", ["Normal", "Suspicious", "Reconnaissance"][i % 7 % 3],
             dt.datetime(2018 + i % 3, 1 + i % 12, 1, tzinfo=dt.timezone.utc)) for i in range(n)]
    return spark.createDataFrame(rows, "end_event_id string, label string, end_time timestamp")


def test_stratified_split_counts_and_stability(spark):
    seqs = _seqs(spark)
    a = {r.end_event_id: r.split for r in prep.stratified_split(seqs).collect()}
    b = {r.end_event_id: r.split for r in prep.stratified_split(seqs.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b and len(a) == 1000
    labels = {r.end_event_id: r.label for r in seqs.collect()}
    for label in set(labels.values()):
        n = sum(1 for v in labels.values() if v == label)
        counts = {s: sum(1 for k, v in a.items() if v == s and labels[k] == label) for s in ("train", "validation", "test")}
        assert sum(counts.values()) == n
        assert abs(counts["train"] - 0.7 * n) <= 1 and abs(counts["validation"] - 0.15 * n) <= 1
        assert abs(counts["test"] - 0.15 * n) <= 1


def test_temporal_split_caps_exactly(spark):
    seqs = _seqs(spark)
    got = prep.temporal_split(seqs, validation_cap=100, test_cap=50).groupBy("split").count().collect()
    counts = {r.split: r["count"] for r in got}
    assert counts == {"train": 334, "validation": 100, "test": 50}
    again = prep.temporal_split(seqs.repartition(5), validation_cap=100, test_cap=50)
    assert sorted(r.end_event_id for r in again.collect()) == sorted(
        r.end_event_id for r in prep.temporal_split(seqs, validation_cap=100, test_cap=50).collect())


def test_vocabulary_reserves_unseen_code(spark):
    fit = spark.createDataFrame([("b",), ("a",), ("a",), (None,)], "event_name string")
    vocab = prep.fit_vocabularies(fit, ["event_name"])
    rows = spark.createDataFrame([("a",), ("b",), ("c",), (None,), ("A",)], "event_name string")
    got = [r.c for r in prep.encode(rows, vocab, {"event_name": "c"}).orderBy(F.col("event_name").asc_nulls_last()).collect()]
    assert got == [2, 0, 1, 2, 2]


def test_label_classes():
    assert prep.label_classes(["Normal"]) == ["Normal", "Privilege_Escalation", "Reconnaissance", "Resource_Abuse",
                                             "Suspicious"]
    assert prep.label_classes(["Automated_Attack"])[0] == "Automated_Attack"


def test_feature_table_round_trip_is_exact(spark, small_dir):
    back = td.feature_table_io(spark, small_dir)
    orig = td.feature_rows(spark, small_dir).select(*back.columns)
    assert back.count() == orig.count()
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_sequence_store_round_trip(spark, small_dir):
    stored = tp.sequence_store_io(spark, small_dir)
    seqs, _, _ = tp.build_training_sequences(tp.feature_snapshot(spark, small_dir))
    orig = seqs.select(*stored.columns)
    assert stored.exceptAll(orig).count() == 0 and orig.exceptAll(stored).count() == 0


def test_bundle_defaults_threshold_and_rejects_layout(spark, small_dir, tmp_path):
    got = {(r.model_version, r.class_index): r.threshold for r in tp.model_bundle_io(spark, small_dir).collect()}
    assert got[("seqclf-2020b", 0)] == 0.88 and got[("seqclf-2019a", 0)] == 0.88
    classes = spark.createDataFrame([("m", 0, "Normal", None, "detector")], tr.BUNDLE_CLASSES)
    path = str(tmp_path / "bundle")
    tr.save_bundle(path, classes)
    with pytest.raises(tr.LayoutMismatch):
        tr.load_bundle_classes(spark, path, expected_layout="training")
    assert tr.load_bundle_classes(spark, path, expected_layout="detector").first().threshold == 0.88


def test_linear_scorer_is_reproducible(spark):
    m = [[0.1 * ((i + j) % 5) for j in range(20)] for i in range(20)]
    df = spark.createDataFrame([(m,)], "matrix array<array<double>>")
    a = LinearSoftmaxScorer.seeded(6).score(df).first().probs
    b = LinearSoftmaxScorer.seeded(6).score(df.repartition(3)).first().probs
    assert a == b and abs(sum(a) - 1) < 1e-12


def test_stratified_training_beats_majority(spark, mid_dir):
    rows = {r.class_name: r for r in tp.train_stratified_model(spark, mid_dir).collect()}
    support = {k: v.support for k, v in rows.items() if k != "accuracy"}
    majority = max(support.values()) / sum(support.values())
    assert rows["accuracy"].precision >= majority


def _toy_sequences(spark, n=200):
    import random

    rng = random.Random(3)
    rows = []
    for i in range(n):
        label = i % 3
        m = [[rng.random() * 0.1 for _ in range(20)] for _ in range(20)]
        m[0][label] += 1.0
        rows.append((f"s{i}", m, label))
    return spark.createDataFrame(rows, "end_event_id string, features array<array<float>>, label int")


def test_bundle_model_reload_gives_identical_probabilities(spark, tmp_path):
    seqs = _toy_sequences(spark)
    model, state = tr.train_classifier(seqs, seqs, 3, str(tmp_path / "run"), max_rounds=3, iters_per_round=5)
    classes = spark.createDataFrame([("toy", i, c, 0.7, "training") for i, c in enumerate("abc")], tr.BUNDLE_CLASSES)
    path = str(tmp_path / "bundle")
    tr.save_bundle(path, classes, model, {"history": state["history"]})
    reloaded = tr.scorer_from_bundle(spark, path, "toy", "training")
    before = {r.end_event_id: r.probs for r in MlpScorer(model).score(seqs, "features").collect()}
    after = {r.end_event_id: r.probs for r in reloaded.score(seqs, "features").collect()}
    assert before == after
    assert len(state["history"]) == 3
    with pytest.raises(tr.LayoutMismatch):
        tr.scorer_from_bundle(spark, path, "toy", "detector")


def test_training_resumes_from_last_completed_round(spark, tmp_path):
    seqs = _toy_sequences(spark, 90)
    run = str(tmp_path / "resume")
    _, first = tr.train_classifier(seqs, seqs, 3, run, max_rounds=2, iters_per_round=3)
    _, resumed = tr.train_classifier(seqs, seqs, 3, run, max_rounds=4, iters_per_round=3)
    assert resumed["history"][:2] == first["history"] and resumed["completed"] == 4


def test_passes_judge_as_the_stored_model_and_lower_the_loss(spark, tmp_path):
    import numpy as np
    from pyspark.ml.classification import MultilayerPerceptronClassificationModel

    from trailsight.ml import perceptron

    seqs, run, layers = _toy_sequences(spark), str(tmp_path / "run"), [400, 64, 32, 3]
    model, state = tr.train_classifier(seqs, seqs, 3, run, max_rounds=3, iters_per_round=5)
    scaler, best = model.stages
    weights, scale = best.weights.toArray(), (scaler.mean.toArray(), scaler.std.toArray())
    rows = seqs.orderBy("end_event_id").collect()
    x = (np.array([r.features for r in rows]).reshape(len(rows), -1) - scale[0]) / scale[1]
    probs = {r.end_event_id: r.probs for r in MlpScorer(model).score(seqs, "features").collect()}
    assert np.allclose(perceptron.activations(x, weights, layers)[0][-1], [probs[r.end_event_id] for r in rows], atol=1e-6)
    start = MultilayerPerceptronClassificationModel.load(tr._round_path(run, 0)).weights.toArray()
    arrays = tr._arrays(seqs)
    assert perceptron.log_loss(arrays, weights, layers, *scale)[0] < perceptron.log_loss(arrays, start, layers, *scale)[0]


def test_packed_rows_are_judged_as_arrays_are(spark):
    import numpy as np

    from trailsight.ml import perceptron

    arrays, layers = tr._arrays(_toy_sequences(spark)), [400, 64, 32, 3]
    packed = arrays.withColumn("x", perceptron.packed("x"))
    assert packed.select(F.min(F.length("x")), F.max(F.length("x"))).first()[:] == (1600, 1600)
    judged = [perceptron.log_loss(rows, tr.prior_weights(layers, {0: 3, 1: 1}, 1).toArray(), layers, np.full(400, 0.05), np.full(400, 0.1)) for rows in (arrays, packed)]
    assert np.allclose(*judged, rtol=1e-9)


def test_batch_function_scorer(spark):
    import numpy as np

    from trailsight.ml.scorers import BatchFunctionScorer

    def make_predict():
        def predict(x):
            s = x.reshape(len(x), -1).sum(axis=1, keepdims=True)
            return np.hstack([1 / (1 + np.exp(-s)), 1 - 1 / (1 + np.exp(-s))])
        return predict

    m = [[0.01] * 20 for _ in range(20)]
    df = spark.createDataFrame([(m,), ([[0.0] * 20],)], "matrix array<array<double>>")
    got = [r.probs for r in BatchFunctionScorer(make_predict, "detector").score(df).collect()]
    assert abs(got[0][0] - 1 / (1 + np.exp(-4.0))) < 1e-9 and abs(got[1][0] - 0.5) < 1e-12


def test_splits_do_not_shuffle_the_rows_they_tell_apart(spark, capsys):
    rows = spark.range(400).select(
        F.concat(F.lit("e"), "id").alias("end_event_id"), F.when(F.col("id") % 4 == 0, "a").otherwise("b").alias("label"),
        F.make_timestamp(F.lit(2018) + F.col("id").cast("int") % 3, *[F.lit(1)] * 5).alias("end_time"), F.array("id").alias("features"))
    for split in (prep.stratified_split(rows), prep.temporal_split(rows, validation_cap=30, test_cap=20)):
        split.explain()
        assert "Exchange hashpartitioning" not in capsys.readouterr().out
    counts = {(r.label, r.split): r["count"] for r in prep.stratified_split(rows).groupBy("label", "split").count().collect()}
    assert counts == {("a", "train"): 70, ("a", "validation"): 15, ("a", "test"): 15, ("b", "train"): 210, ("b", "validation"): 45, ("b", "test"): 45}
    assert {r.split: r["count"] for r in split.groupBy("split").count().collect()} == {"train": 134, "validation": 30, "test": 20}


def test_packed_sequences_train_and_score_as_matrices_do(spark, tmp_path):
    import numpy as np

    from trailsight.ml import perceptron
    from trailsight.ml.succession import fit_moments

    rng = np.random.default_rng(3)
    events = rng.normal(5, 2, (300, 20, 20)).astype(np.float32)
    events[:, :, 7] = 0.1  # a value that never differs
    rows = spark.createDataFrame([(f"e{i}", e.tolist(), int(e[-1, 0] > 5)) for i, e in enumerate(events)],
                                 "end_event_id string, features array<array<float>>, label int")
    packed = rows.select("end_event_id", F.array(*[perceptron.packed(F.get("features", F.lit(i))) for i in range(20)]).alias("features"), "label")
    model, _ = tr.train_classifier(packed, packed, 2, str(tmp_path), max_rounds=2)
    flat, std = events.reshape(300, -1).astype(float), model.stages[0].std.toArray()
    assert np.allclose(model.stages[0].mean.toArray(), flat.mean(axis=0), atol=1e-9)
    assert np.allclose(std, flat.std(axis=0, ddof=1), atol=1e-9) and std[7] == 0
    scored = [{r.end_event_id: r.probs for r in MlpScorer(model).score(d, "features").collect()} for d in (rows, packed)]
    assert all(np.allclose(p, scored[1][i], atol=1e-9) for i, p in scored[0].items()) and len(scored[1]) == 300
    for a, b in zip(fit_moments(rows), fit_moments(packed), strict=True):
        assert np.allclose(a, b, atol=1e-5)
