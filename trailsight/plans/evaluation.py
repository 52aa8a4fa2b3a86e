"""Jobs over held-out scored sequences and stored model class tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailsight.operators import evaluation as ev
from trailsight.session import ensure_utc
from trailsight.sources.tables import load


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    return load(spark, data_dir, "holdout_scores"), load(spark, data_dir, "model_classes")


def score_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class index, name and confidence of every scored sequence."""
    return ev.score_sequences(*_inputs(spark, data_dir))


def threat_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threat and investigation decisions at threshold 0.8 with class probabilities."""
    return ev.threat_decisions(*_inputs(spark, data_dir)).drop("model_version")


def weighted_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.weighted_risk(*_inputs(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_report(ev.labelled_decisions(*_inputs(spark, data_dir)))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_counts(ev.labelled_decisions(*_inputs(spark, data_dir)))


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.tune_threshold(ev.labelled_decisions(*_inputs(spark, data_dir)))


def monthly_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored model's recall, precision and false alarms month by month, to see when to retrain."""
    return ev.monthly_quality(ev.labelled_decisions(*_inputs(spark, data_dir)))


def user_threat_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.user_threat_profiles(ev.labelled_decisions(*_inputs(spark, data_dir)))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables stating what these queries return; the tests compare them.

DECODED_SCORES_SQL = """
WITH decoded AS (
  SELECT h.*, CASE WHEN len(h.probs) > 0 THEN CAST(list_position(h.probs, list_max(h.probs)) - 1 AS INTEGER) END AS idx,
         CASE WHEN len(h.probs) > 0 THEN list_max(h.probs) END AS conf
  FROM holdout_scores h
), named AS (
  SELECT d.*, c.class_name FROM decoded d
  LEFT JOIN model_classes c ON c.model_version = d.model_version AND c.class_index = d.idx
)"""

SCORE_SEQUENCES_SQL = DECODED_SCORES_SQL + """
SELECT seq_id, model_version, idx AS predicted_index, class_name AS predicted_class, conf AS confidence FROM named"""

WEIGHTED_RISK_SQL = """
WITH cells AS (
  SELECT seq_id, model_version, unnest(probs) AS p, unnest(generate_series(0, len(probs) - 1)) AS i
  FROM holdout_scores WHERE probs IS NOT NULL
), weighted AS (
  SELECT c.seq_id, sum(c.p * CASE m.class_name WHEN 'Normal' THEN 0.0 WHEN 'Suspicious' THEN 0.3
                                 WHEN 'Reconnaissance' THEN 0.6 WHEN 'Resource_Abuse' THEN 0.7
                                 WHEN 'Automated_Attack' THEN 0.8 WHEN 'Privilege_Escalation' THEN 0.9 ELSE 0.5 END) AS s
  FROM cells c LEFT JOIN model_classes m ON m.model_version = c.model_version AND m.class_index = c.i
  GROUP BY c.seq_id
)
SELECT h.seq_id, least(1.0, coalesce(w.s, 0.0)) AS risk_score
FROM holdout_scores h LEFT JOIN weighted w USING (seq_id) WHERE h.probs IS NOT NULL"""

DECISIONS_SQL = DECODED_SCORES_SQL + """,
decisions AS (
  SELECT seq_id, model_version, split, user_name, end_time, true_label, conf AS confidence,
         coalesce(class_name, 'Unknown_Threat') AS threat_type
  FROM named WHERE conf IS NOT NULL
)"""

CONFUSION_MATRIX_SQL = DECISIONS_SQL + """,
classes AS (
  SELECT DISTINCT model_version, split, true_label AS c FROM decisions
  UNION SELECT DISTINCT model_version, split, threat_type FROM decisions
), counts AS (
  SELECT model_version, split, true_label, threat_type, count(*) AS n FROM decisions GROUP BY ALL
)
SELECT a.model_version, a.split, a.c AS true_class, b.c AS predicted_class, coalesce(n, 0) AS rows
FROM classes a JOIN classes b ON a.model_version = b.model_version AND a.split = b.split
LEFT JOIN counts k ON k.model_version = a.model_version AND k.split = a.split AND k.true_label = a.c
  AND k.threat_type = b.c"""

TUNE_THRESHOLD_SQL = DECISIONS_SQL + """,
grid AS (SELECT round(0.50 + 0.02 * i, 2) AS t FROM range(25) r(i)),
val AS (SELECT * FROM decisions WHERE split = 'validation'),
totals AS (
  SELECT model_version, count(*) FILTER (WHERE true_label <> 'Normal') AS pos,
         count(*) FILTER (WHERE true_label = 'Normal') AS neg
  FROM val GROUP BY model_version
), per_t AS (
  SELECT v.model_version, g.t,
    count(*) FILTER (WHERE v.true_label <> 'Normal' AND v.threat_type <> 'Normal' AND v.confidence > g.t) AS tp,
    count(*) FILTER (WHERE v.true_label = 'Normal' AND v.threat_type <> 'Normal' AND v.confidence > g.t) AS fp
  FROM val v CROSS JOIN grid g GROUP BY ALL
), scored AS (
  SELECT p.model_version, p.t, p.tp / o.pos AS recall, p.fp / o.neg AS fpr,
         CASE WHEN p.tp + p.fp > 0 THEN p.tp / (p.tp + p.fp) ELSE 0.0 END AS precision, o.pos, o.neg
  FROM per_t p JOIN totals o USING (model_version)
  WHERE o.pos > 0 AND o.neg > 0 AND p.fp / o.neg <= 0.01
), best AS (
  SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY recall DESC, t) = 1
)
SELECT o.model_version, coalesce(b.t, 0.8) AS threshold, b.recall, b.precision, b.fpr
FROM totals o LEFT JOIN best b USING (model_version)"""

USER_THREAT_PROFILES_SQL = DECISIONS_SQL + """
SELECT model_version, user_name, count(*) AS sequences, avg(confidence) AS mean_confidence,
       max(confidence) AS max_confidence, count(*) FILTER (WHERE threat_type <> 'Normal') / count(*) AS threat_share,
       list(threat_type ORDER BY end_time, seq_id) AS threat_types,
       CASE WHEN avg(confidence) > 0.8 OR count(*) FILTER (WHERE threat_type <> 'Normal') / count(*) > 0.5 THEN 'HIGH'
            WHEN avg(confidence) > 0.6 OR count(*) FILTER (WHERE threat_type <> 'Normal') / count(*) > 0.3 THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_level
FROM decisions GROUP BY model_version, user_name"""

CLASSIFICATION_REPORT_SQL = CONFUSION_MATRIX_SQL.replace(
    "\nSELECT a.model_version, a.split, a.c AS true_class, b.c AS predicted_class, coalesce(n, 0) AS rows",
    ", grid AS (\nSELECT a.model_version, a.split, a.c AS true_class, b.c AS predicted_class, coalesce(n, 0) AS rows",
) + """),
per_class AS (
  SELECT t.model_version, t.split, t.class_name, t.tp, t.support, p.predicted,
    CASE WHEN p.predicted > 0 THEN t.tp / p.predicted ELSE 0.0 END AS precision,
    CASE WHEN t.support > 0 THEN t.tp / t.support ELSE 0.0 END AS recall
  FROM (SELECT model_version, split, true_class AS class_name,
               sum(CASE WHEN true_class = predicted_class THEN rows ELSE 0 END) AS tp, sum(rows) AS support
        FROM grid GROUP BY ALL) t
  JOIN (SELECT model_version, split, predicted_class AS class_name, sum(rows) AS predicted FROM grid GROUP BY ALL) p
    USING (model_version, split, class_name)
),
with_f1 AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
  FROM per_class
),
totals AS (
  SELECT model_version, split, sum(support) AS n, sum(tp) / sum(support) AS acc,
    avg(precision) AS mp, avg(recall) AS mr, avg(f1) AS mf,
    sum(precision * support) / sum(support) AS wp, sum(recall * support) / sum(support) AS wr,
    sum(f1 * support) / sum(support) AS wf
  FROM with_f1 GROUP BY ALL
)
SELECT model_version, split, class_name, precision, recall, f1, CAST(support AS BIGINT) AS support FROM with_f1
UNION ALL SELECT model_version, split, 'accuracy', acc, acc, acc, CAST(n AS BIGINT) FROM totals
UNION ALL SELECT model_version, split, 'macro avg', mp, mr, mf, CAST(n AS BIGINT) FROM totals
UNION ALL SELECT model_version, split, 'weighted avg', wp, wr, wf, CAST(n AS BIGINT) FROM totals"""

THREAT_DECISIONS_SQL = DECISIONS_SQL + """,
class_probs AS (
  SELECT d.seq_id,
    map_from_entries(list(struct_pack(k := c.class_name, v := h.probs[c.class_index + 1]) ORDER BY c.class_index)
                     FILTER (WHERE h.probs[c.class_index + 1] IS NOT NULL)) AS class_probabilities
  FROM decisions d JOIN holdout_scores h USING (seq_id)
  JOIN model_classes c ON c.model_version = d.model_version
  GROUP BY d.seq_id
)
SELECT d.seq_id, d.threat_type, d.confidence,
  d.threat_type <> 'Normal' AND d.confidence > 0.8 AS is_threat,
  d.threat_type <> 'Normal' AND d.confidence > 0.9 AS requires_investigation,
  coalesce(p.class_probabilities, MAP {}::MAP(VARCHAR, DOUBLE)) AS class_probabilities
FROM decisions d LEFT JOIN class_probs p USING (seq_id)"""
