"""Jobs over the whole audit history: attack chains, sessions, standing grants, known addresses, and the production model's view of every user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsight.ml import preparation as prep
from trailsight.ml import training as tr
from trailsight.operators import evaluation as ev
from trailsight.operators import grants, history, sessions
from trailsight.operators.rolling import sequence_ends
from trailsight.plans import training
from trailsight.plans.detection import lookup_events
from trailsight.plans.training_data import NORMALIZE_EVENTS_SQL, records, timed_events
from trailsight.session import cut_lineage, job_dir
from trailsight.sources import audit_records as ar
from trailsight.sources import lookup


def attack_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every new user or role that was then given keys or policies, as attackers do."""
    return history.attack_scenarios(ar.normalize_events(records(spark, data_dir), also=[F.col("recipientAccountId").alias("account")]))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's sessions, marked where calls come rapidly or list users, roles and policies."""
    return sessions.user_sessions(timed_events(spark, data_dir))


def standing_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The policies that users, roles and groups still hold, and who gave them: what access remains after an attack."""
    events = ar.normalize_events(records(spark, data_dir), also=[F.col("recipientAccountId").alias("account")])
    calls = cut_lineage(grants.policy_calls(events), "policy-calls")
    # written first, so that Spark can split a holder with very many attachments when it joins them
    return grants.standing_grants(calls, cut_lineage(grants.grant_ends(calls), "grant-ends"))


HISTORY_SCORES = {
    "class_probabilities": "map<string, double>", "threat_type": "string", "confidence": "double", "risk_score": "double", "threshold": "double",
    "is_threat": "boolean", "requires_investigation": "boolean",
}


def score_audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every user's event sequences with the stored production model, and write the scores and a profile of each user.

    The model is trained and stored first if there is none. Events get the codes and scaling values that were fitted with it. Without
    anything to train on, the sequences remain and their scores are null.
    """
    path = f"{job_dir(spark, 'production', data_dir)}/bundle"
    features, ends = training.feature_snapshot(spark, data_dir), ["end_event_id", "user_name", "end_time"]
    if not tr.has_bundle(spark, path):
        training.train_production_model(spark, data_dir, features=features)
    if not tr.has_bundle(spark, path):
        return sequence_ends(features).select(*ends, *[F.lit(None).cast(t).alias(c) for c, t in HISTORY_SCORES.items()])
    classes = cut_lineage(tr.load_bundle_classes(spark, path, expected_layout="training"), "classes")
    names = [r.class_name for r in classes.orderBy("class_index").collect()]
    version, threshold = classes.select("model_version", "threshold").first()
    sequences = prep.training_sequences(features, spark.read.parquet(f"{path}/vocabulary"), tr.load_bundle_metadata(spark, path)["scaler"], names, packed=True)
    scored = tr.scorer_from_bundle(spark, path, version, "training").score(sequences, "features", "probs")
    decisions = ev.threat_decisions(
        scored.select(F.col("end_event_id").alias("seq_id"), F.lit(version).alias("model_version"), "probs", *ends), classes, threshold, keep=tuple(ends))
    out = job_dir(spark, "history-scores", data_dir)
    decisions.withColumns({"risk_score": ev.risk_of(F.col("class_probabilities")), "threshold": F.lit(threshold)}).write.mode("overwrite").parquet(f"{out}/scores")
    stored = spark.read.parquet(f"{out}/scores")
    ev.user_threat_profiles(stored).write.mode("overwrite").parquet(f"{out}/profiles")
    return stored.select(*ends, *HISTORY_SCORES)


def known_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every detector event, whether its user had already used that address."""
    columns = ["event_id", "account_id", "user_name", "source_ip", "event_time"]
    events = cut_lineage(lookup.detector_events(lookup_events(spark, data_dir)).select(*columns), "detector-events")
    # written first, so that Spark can split a user with very many events when it joins them
    first_use = cut_lineage(history.first_uses(events, ar.normalize_events(records(spark, data_dir))), "first-uses")
    return history.known_addresses(events, first_use)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables stating what these queries return; the tests compare them.

USER_SESSIONS_SQL = f"""
WITH marked AS (
  SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_name ORDER BY event_time, event_id) > INTERVAL 30 MINUTE AS begins,
         count(*) OVER (PARTITION BY user_name ORDER BY event_time RANGE BETWEEN CURRENT ROW AND INTERVAL 59999999 MICROSECOND FOLLOWING) AS calls
  FROM ({NORMALIZE_EVENTS_SQL}) WHERE event_time IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY user_name ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT first(event_id ORDER BY event_time, event_id) AS session_id, user_name, min(event_time) AS start_time, max(event_time) AS end_time,
       count(*) AS events, count(*) FILTER (WHERE is_error = 1) AS errors, count(DISTINCT region) AS regions, max(calls) AS peak_calls,
       max(calls) > 10 AS is_rapid,
       count(DISTINCT event_name) FILTER (WHERE event_name IN ('ListUsers', 'ListRoles', 'ListPolicies')) = 3 AS is_sweep
FROM numbered GROUP BY user_name, session"""
