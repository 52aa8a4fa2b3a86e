"""Per-scope threat verdicts: rule path, model path and the no-events default.

:func:`detect` composes the detector for one look-back: findings, context, the recent-event
matrices, statistics and verdicts. A scope is one or more grouping columns; the default is
the account, and the back-fill uses (as-of day, account) so that every day's verdicts come
from one distributed job instead of a driver loop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsight.functions import rules
from trailsight.ml.scorers import argmax_columns
from trailsight.operators import detection as det


@dataclass
class Detection:
    """Every intermediate table of one detector run, keyed by scope."""

    scope: list[str]
    lookback: DataFrame
    summary: DataFrame
    context: DataFrame
    by_source: DataFrame
    rule_matrix: DataFrame
    stats: DataFrame
    rule: DataFrame
    model: DataFrame | None
    verdicts: DataFrame


def model_verdict(matrices: DataFrame, scorer, classes: DataFrame, model_version: str, context: DataFrame,
                  summary: DataFrame, scope: list[str]) -> DataFrame:
    """Score each scope's model matrix, adjust for context, grade risk and list reasons.

    ``classes`` is the model's class table (model_version, class_index, class_name, threshold);
    a missing threshold means 0.88.
    """
    scored = scorer.score(matrices, "matrix", "probs")
    idx, mx = argmax_columns(F.col("probs"))
    scored = scored.select(*scope, F.lit(model_version).alias("model_version"), "probs",
                           idx.alias("predicted_class"), mx.alias("raw_confidence"))
    model_classes = classes.where(F.col("model_version") == model_version)
    names = model_classes.select("model_version", F.col("class_index").alias("predicted_class"),
                                 F.col("class_name").alias("threat_type"))
    threshold = model_classes.groupBy("model_version").agg(F.max("threshold").alias("threshold"))
    joined = (
        scored.join(names, ["model_version", "predicted_class"], "left")
        .join(threshold, "model_version", "left")
        .withColumn("threshold", F.coalesce(F.col("threshold"), F.lit(rules.DEFAULT_BUNDLE_THRESHOLD)))
        .join(context.select(*scope, "trust_tenths", "risk_tenths", "trust_signals", "risk_signals"), scope, "left")
        .join(summary.select(*scope, det.finding_total().alias("findings")), scope, "left")
    )
    conf = det.adjusted_confidence(F.col("raw_confidence"), F.col("threat_type"),
                                   F.coalesce(F.col("trust_tenths"), F.lit(0)), F.coalesce(F.col("risk_tenths"), F.lit(0)))
    findings = F.coalesce(F.col("findings"), F.lit(0))
    with_conf = joined.withColumn("confidence", conf)
    factors = F.array_compact(F.array(
        F.when(findings > 0, F.lit("findings")),
        F.when(F.col("confidence") > 0.8, F.lit("high_confidence")),
        F.when(F.coalesce(F.col("threat_type") != "Normal", F.lit(True)), F.lit("non_normal")),
        F.when(F.size(F.coalesce(F.col("trust_signals"), F.array())) > 0, F.lit("trust_signals")),
        F.when(F.size(F.coalesce(F.col("risk_signals"), F.array())) > 0, F.lit("risk_signals")),
    ))
    return with_conf.select(
        *scope, "probs", "predicted_class", "threat_type", "raw_confidence", "confidence", "threshold",
        (F.col("confidence") > F.col("threshold")).alias("is_threat"),
        det.risk_level(F.col("confidence"), findings).alias("risk_level"),
        factors.alias("risk_factors"),
    )


def detect(features: DataFrame, scopes: DataFrame, scope: list[str], scorer=None, classes: DataFrame | None = None,
           model_version: str = "seqclf-2020b", sources: list[str] | None = None,
           threshold: float = rules.DETECTOR_THRESHOLD, include_padding: bool = False) -> Detection:
    """Run the detector over look-back events already carrying the detector features.

    ``features`` holds the look-back events (one row per event and scope); ``scopes`` lists every
    scope that must receive a verdict, with or without events.
    """
    summary = det.finding_summary(features, scope)
    context = det.context_scores(features, scope)
    by_source = det.events_by_source(features, sources, scope)
    matrix = det.recent_rule_matrix(features, scope=scope)
    stats = det.sequence_stats(matrix, include_padding=include_padding, scope=scope)
    rule = det.rule_verdict(stats, threshold, scope)
    model = None
    if scorer is not None:
        model = model_verdict(det.recent_model_matrix(features, scope=scope), scorer, classes, model_version,
                              context, summary, scope)

    rule_part = rule.join(summary, scope).select(
        *scope, "threat_type", "predicted_class", "confidence", "is_threat",
        det.risk_level(F.col("confidence"), det.finding_total()).alias("risk_level"),
        F.lit("rules").alias("prediction_method"), F.lit(None).cast("double").alias("raw_confidence"),
        F.lit(None).cast("double").alias("threshold"), F.lit(None).cast("array<string>").alias("risk_factors"),
    )
    chosen = rule_part if model is None else model.select(
        *scope, "threat_type", "predicted_class", "confidence", "is_threat", "risk_level",
        F.lit("model").alias("prediction_method"), "raw_confidence", "threshold", "risk_factors",
    )
    verdicts = (
        scopes.join(chosen, scope, "left")
        .join(summary.select(*scope, "total_events", "total_malicious"), scope, "left")
        .select(
            *scope,
            F.coalesce(F.col("threat_type"), F.lit("Normal")).alias("threat_type"),
            F.coalesce(F.col("predicted_class"), F.lit(0)).alias("predicted_class"),
            det.round3(F.coalesce(F.col("confidence"), F.lit(0.5))).alias("confidence"),
            F.coalesce(F.col("is_threat"), F.lit(False)).alias("is_threat"),
            F.coalesce(F.col("risk_level"), F.lit("LOW")).alias("risk_level"),
            F.coalesce(F.col("prediction_method"), F.lit("default")).alias("prediction_method"),
            F.coalesce(F.col("total_events"), F.lit(0)).cast("long").alias("total_events"),
            F.coalesce(F.col("total_malicious"), F.lit(0)).cast("long").alias("total_malicious"),
            F.when(F.col("prediction_method").isNull(), F.lit("No events found")).alias("reason"),
            det.round3(F.col("raw_confidence")).alias("raw_confidence"), "threshold", "risk_factors",
        )
    )
    return Detection(scope, features, summary, context, by_source, matrix, stats, rule, model, verdicts)
