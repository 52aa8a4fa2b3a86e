"""Decoding and evaluation of scored sequences: decisions, risk, reports and threshold tuning.

Scored sequences are one row each with the probabilities of a model's classes. The class tables
(one row per model and class) are tiny and checked before being broadcast; everything else is
grouped aggregation by model and split, reduced map-side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsight.functions import rules
from trailsight.ml.scorers import argmax_columns

CLASS_TABLE_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = CLASS_TABLE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def class_lists(model_classes: DataFrame) -> DataFrame:
    """Per model: class names ordered by index (``names``) and the stored threshold."""
    ordered = model_classes.groupBy("model_version").agg(
        F.array_sort(F.collect_list(F.struct("class_index", "class_name"))).alias("_c"),
        F.max("threshold").alias("threshold"),
        F.first("feature_layout").alias("feature_layout"),
    )
    return ordered.select(
        "model_version", F.transform("_c", lambda c: c["class_index"]).alias("indices"),
        F.transform("_c", lambda c: c["class_name"]).alias("names"), "threshold", "feature_layout",
    )


def _class_at(indices: Column, names: Column, idx: Column) -> Column:
    pos = F.array_position(indices, idx)
    return F.when(pos > 0, F.element_at(names, pos.cast("int")))


def score_sequences(scores: DataFrame, model_classes: DataFrame) -> DataFrame:
    """First-maximum class index, its class name and the maximum probability."""
    idx, mx = argmax_columns(F.col("probs"))
    valid = F.col("probs").isNotNull() & (F.size("probs") > 0)
    classes = bounded_broadcast(class_lists(model_classes))
    return scores.join(classes, "model_version", "left").select(
        "seq_id", "model_version",
        F.when(valid, idx).alias("predicted_index"),
        F.when(valid, _class_at(F.col("indices"), F.col("names"), idx)).alias("predicted_class"),
        F.when(valid, mx).alias("confidence"),
    )


def threat_decisions(scores: DataFrame, model_classes: DataFrame, threshold: float = rules.DECISION_THRESHOLD,
                     investigate: float = rules.INVESTIGATION_THRESHOLD, keep: tuple[str, ...] = ()) -> DataFrame:
    """Threat and investigation decisions with a class-to-probability map per scored sequence."""
    idx, mx = argmax_columns(F.col("probs"))
    classes = bounded_broadcast(class_lists(model_classes))
    decoded = (
        scores.where(F.col("probs").isNotNull() & (F.size("probs") > 0))
        .join(classes, "model_version", "left")
        .select("seq_id", "model_version", "probs", *keep, "indices", "names",
                _class_at(F.col("indices"), F.col("names"), idx).alias("predicted_class"), mx.alias("confidence"))
    )
    entries = F.filter(
        F.transform(F.arrays_zip("indices", "names"),
                    lambda e: F.struct(e["names"].alias("k"), F.get(F.col("probs"), e["indices"]).alias("v"))),
        lambda e: e["v"].isNotNull(),
    )
    threat_type = F.coalesce(F.col("predicted_class"), F.lit("Unknown_Threat"))
    non_normal = threat_type != "Normal"
    return decoded.select(
        "seq_id", "model_version", *keep,
        threat_type.alias("threat_type"), "confidence",
        (non_normal & (F.col("confidence") > threshold)).alias("is_threat"),
        (non_normal & (F.col("confidence") > investigate)).alias("requires_investigation"),
        F.map_from_entries(F.coalesce(entries, F.array())).alias("class_probabilities"),
    )


def weighted_risk(scores: DataFrame, model_classes: DataFrame) -> DataFrame:
    """min(1, sum of probability x class weight); unnamed or unknown classes weigh 0.5."""
    classes = bounded_broadcast(class_lists(model_classes))
    weights = F.create_map(*[x for k, v in rules.CLASS_RISK_WEIGHTS.items() for x in (F.lit(k), F.lit(v))])
    joined = scores.where(F.col("probs").isNotNull()).join(classes, "model_version", "left")

    def weight(i: Column) -> Column:
        name = _class_at(F.coalesce(F.col("indices"), F.array().cast("array<int>")),
                         F.coalesce(F.col("names"), F.array().cast("array<string>")), i)
        return F.coalesce(F.try_element_at(weights, name), F.lit(rules.OTHER_CLASS_WEIGHT))

    total = F.aggregate(
        F.transform(F.col("probs"), lambda p, i: p * weight(i)), F.lit(0.0), lambda acc, x: acc + x
    )
    return joined.select("seq_id", F.least(F.lit(1.0), total).alias("risk_score"))


def labelled_decisions(scores: DataFrame, model_classes: DataFrame) -> DataFrame:
    """Decisions with their truth, split and owner: the input of every evaluation table."""
    return threat_decisions(scores, model_classes, keep=("split", "true_label", "user_name", "end_time"))


def confusion_counts(decisions: DataFrame) -> DataFrame:
    """Count per (model, split, true class, predicted class), zero pairs included."""
    keys = ["model_version", "split"]
    counts = decisions.groupBy(*keys, F.col("true_label").alias("true_class"),
                               F.col("threat_type").alias("predicted_class")).agg(F.count(F.lit(1)).alias("rows"))
    classes = counts.select(*keys, F.explode(F.array("true_class", "predicted_class")).alias("c")).groupBy(*keys).agg(
        F.array_sort(F.collect_set("c")).alias("classes"))
    per_true = counts.groupBy(*keys, "true_class").agg(
        F.map_from_entries(F.collect_list(F.struct("predicted_class", "rows"))).alias("m"))
    grid = classes.select(*keys, F.explode("classes").alias("true_class"), "classes")
    return (
        grid.join(per_true, [*keys, "true_class"], "left")
        .select(*keys, "true_class", F.explode("classes").alias("predicted_class"), "m")
        .select(*keys, "true_class", "predicted_class",
                F.coalesce(F.col("m")[F.col("predicted_class")], F.lit(0)).cast("long").alias("rows"))
    )


def classification_report(decisions: DataFrame) -> DataFrame:
    """Per model and split: per-class precision, recall, F1 and support, averages and accuracy."""
    keys = ["model_version", "split"]
    cm = confusion_counts(decisions)
    tp = cm.groupBy(*keys, F.col("true_class").alias("class_name")).agg(
        F.sum(F.when(F.col("true_class") == F.col("predicted_class"), F.col("rows")).otherwise(0)).alias("tp"),
        F.sum("rows").alias("support"),
    )
    pred = cm.groupBy(*keys, F.col("predicted_class").alias("class_name")).agg(F.sum("rows").alias("predicted"))
    per = tp.join(pred, [*keys, "class_name"])

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    p = ratio(F.col("tp"), F.col("predicted"))
    r = ratio(F.col("tp"), F.col("support"))
    per = per.select(*keys, "class_name", p.alias("precision"), r.alias("recall"), "support", "tp")
    per = per.withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    totals = per.groupBy(*keys).agg(
        F.sum("support").alias("n"), F.sum("tp").alias("correct"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
    )
    acc = F.col("correct") / F.col("n")
    summary_rows = totals.select(*keys, F.explode(F.array(
        F.struct(F.lit("accuracy").alias("class_name"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"),
                 F.col("n").alias("support")),
        F.struct(F.lit("macro avg").alias("class_name"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("class_name"), F.col("wp").alias("precision"), F.col("wr").alias("recall"),
                 F.col("wf").alias("f1"), F.col("n").alias("support")),
    )).alias("s")).select(*keys, "s.*")
    return per.select(*keys, "class_name", "precision", "recall", "f1", "support").unionByName(summary_rows) \
        .withColumn("support", F.col("support").cast("long"))


def tune_threshold(decisions: DataFrame, grid: list[float] | None = None, target_fpr: float = rules.TARGET_FPR,
                   fallback: float = rules.DECISION_THRESHOLD) -> DataFrame:
    """Per model on validation: threshold with the best threat recall at a false-positive rate within target.

    One pass computes all candidate thresholds at once: each row contributes to the four counts
    of every threshold (a fixed 25-value grid held as an array), so no join is needed.
    """
    grid = grid or rules.THRESHOLD_GRID
    val = decisions.where(F.col("split") == "validation")
    truth = F.col("true_label") != "Normal"
    pred_class = F.col("threat_type") != "Normal"
    ts = F.array(*[F.lit(t) for t in grid])
    per_t = val.select(
        "model_version", truth.alias("truth"),
        F.transform(ts, lambda t: pred_class & (F.col("confidence") > t)).alias("pred"),
    )
    agg = per_t.groupBy("model_version").agg(
        F.count_if(F.col("truth")).alias("pos"), F.count_if(~F.col("truth")).alias("neg"),
        *[F.count_if(F.col("truth") & F.col("pred")[i]).alias(f"tp{i}") for i in range(len(grid))],
        *[F.count_if(~F.col("truth") & F.col("pred")[i]).alias(f"fp{i}") for i in range(len(grid))],
    )
    cands = F.array(*[
        F.struct(F.lit(t).alias("t"), F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"))
        for i, t in enumerate(grid)
    ])
    scored = agg.select("model_version", "pos", "neg", F.transform(cands, lambda c: F.struct(
        c["t"].alias("t"),
        F.try_divide(c["tp"], F.col("pos")).alias("recall"),
        F.try_divide(c["fp"], F.col("neg")).alias("fpr"),
        F.when(c["tp"] + c["fp"] > 0, c["tp"] / (c["tp"] + c["fp"])).otherwise(F.lit(0.0)).alias("precision"),
        c["fp"].alias("fp"),
    )).alias("c"))
    ok = scored.select("model_version", "pos", "neg", F.filter("c", lambda x: x["fpr"] <= target_fpr).alias("ok"))
    # Highest recall, then lowest threshold.
    best = F.element_at(F.array_sort(F.transform("ok", lambda x: F.struct(
        (-x["recall"]).alias("neg_recall"), x["t"].alias("t"), x["recall"].alias("recall"),
        x["precision"].alias("precision"), x["fpr"].alias("fpr")))), 1)
    valid = (F.col("pos") > 0) & (F.col("neg") > 0) & (F.size("ok") > 0)
    return ok.select(
        "model_version",
        F.when(valid, best["t"]).otherwise(F.lit(fallback)).alias("threshold"),
        F.when(valid, best["recall"]).alias("recall"),
        F.when(valid, best["precision"]).alias("precision"),
        F.when(valid, best["fpr"]).alias("fpr"),
    )


def monthly_quality(decisions: DataFrame, fallback: float = rules.DECISION_THRESHOLD) -> DataFrame:
    """Per model and month of the test year, what the threshold tuned on validation achieves."""
    tuned = tune_threshold(decisions).select("model_version", "threshold")
    truth, month = F.col("true_label") != "Normal", F.trunc(F.to_date("end_time"), "month").alias("month")
    test = decisions.where("split = 'test'").join(tuned, "model_version", "left").withColumn("threshold", F.coalesce("threshold", F.lit(fallback)))
    predicted = (F.col("threat_type") != "Normal") & (F.col("confidence") > F.col("threshold"))
    counts = test.groupBy("model_version", month, "threshold").agg(
        F.count("*").alias("sequences"), F.count_if(truth).alias("threats"), F.count_if(predicted).alias("flagged"), F.count_if(truth & predicted).alias("hits"))
    return counts.select(
        "model_version", "month", "threshold", "sequences", "threats", F.try_divide("hits", "threats").alias("recall"),
        F.try_divide("hits", "flagged").alias("precision"), F.try_divide(F.col("flagged") - F.col("hits"), F.col("sequences") - F.col("threats")).alias("fpr"),
    )


def risk_of(class_probabilities: Column) -> Column:
    """min(1, sum of probability x class weight) of a class-to-probability map."""
    weights = F.create_map(*[x for k, v in rules.CLASS_RISK_WEIGHTS.items() for x in (F.lit(k), F.lit(v))])
    parts = F.transform(F.map_entries(class_probabilities), lambda e: e["value"] * F.coalesce(F.try_element_at(weights, e["key"]), F.lit(rules.OTHER_CLASS_WEIGHT)))
    return F.least(F.lit(1.0), F.aggregate(parts, F.lit(0.0), lambda total, x: total + x))


def user_threat_profiles(decisions: DataFrame) -> DataFrame:
    """Per model and user: confidence figures, non-normal share, ordered types and a risk grade.

    The ordered type list is the one per-group collection; its partial lists are merged per user
    after map-side aggregation and sorted once by (end_time, seq_id).
    """
    agg = decisions.groupBy("model_version", "user_name").agg(
        F.count(F.lit(1)).alias("sequences"),
        F.avg("confidence").alias("mean_confidence"),
        F.max("confidence").alias("max_confidence"),
        (F.count_if(F.col("threat_type") != "Normal") / F.count(F.lit(1))).alias("threat_share"),
        F.array_sort(F.collect_list(F.struct("end_time", "seq_id", "threat_type"))).alias("_types"),
    )
    level = (
        F.when((F.col("mean_confidence") > 0.8) | (F.col("threat_share") > 0.5), "HIGH")
        .when((F.col("mean_confidence") > 0.6) | (F.col("threat_share") > 0.3), "MEDIUM")
        .otherwise("LOW")
    )
    return agg.select(
        "model_version", "user_name", "sequences", "mean_confidence", "max_confidence", "threat_share",
        F.transform("_types", lambda x: x["threat_type"]).alias("threat_types"), level.alias("risk_level"),
    )
