"""Detector jobs over exported lookup pages: flags, findings, context, verdicts, reports.

Each public function takes ``(spark, data_dir)``. The analysis time is an explicit argument
(default 2021-01-01T00:00:00Z) so a rerun is reproducible; nothing reads the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsight.functions import rules
from trailsight.ml.scorers import LinearSoftmaxScorer
from trailsight.operators import detection as det
from trailsight.operators import features as feat
from trailsight.operators.verdicts import Detection, detect
from trailsight.session import cut_lineage, ensure_utc
from trailsight.sources import lookup
from trailsight.sources.tables import load

UTC = dt.timezone.utc
DEFAULT_AS_OF = dt.datetime(2021, 1, 1, tzinfo=UTC)
DEFAULT_MODEL = "seqclf-2020b"
VERDICT_COLUMNS = [
    "account_id", "threat_type", "predicted_class", "confidence", "is_threat", "risk_level", "prediction_method", "total_events",
    "total_malicious", "reason",
]


def lookup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return lookup.scan_lookup_events(load(spark, data_dir, "lookup_pages"))


def scan_lookup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported event, lifted from its embedded record or its envelope."""
    return lookup_events(spark, data_dir)


def detector_events(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """One row per event id with all detector features."""
    return feat.detector_features(lookup.detector_events(lookup_events(spark, data_dir)), zone)


def lookback(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: float | None = None,
             hours: float | None = None, sources: list[str] | None = None) -> DataFrame:
    return det.filter_lookback(detector_events(spark, data_dir), as_of, days, hours, sources)


def filter_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector's input: configured sources within the 7 days before the analysis time."""
    return lookback(spark, data_dir).select("event_id", "account_id", "event_source", "event_time")


def cap_per_source(spark: SparkSession, data_dir: str, n: int = rules.DEFAULT_FETCH_CAP) -> DataFrame:
    """Newest ``n`` look-back events per account and source."""
    return det.cap_per_source(lookback(spark, data_dir), n).select(
        "account_id", "event_source", "event_id", "event_time", "rank")


def identity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return detector_events(spark, data_dir).select(
        "event_id", "is_root", "is_iam_user", "is_assumed_role", "has_error", "is_access_denied")


def iam_action_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return detector_events(spark, data_dir).select(
        "event_id", "is_role_operation", "is_policy_operation", "is_user_operation", "is_admin_operation")


def payload_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return detector_events(spark, data_dir).select(
        "event_id", "request_param_count", "has_role_name", "has_policy", "has_user_name", "has_admin_policy",
        "has_role_activity", "has_policy_activity", "has_privilege_escalation", "resource_count",
        "has_response_elements")


def context_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return detector_events(spark, data_dir).select(
        "event_id", "mfa", "console_source", "business_hours", "very_off_hours", "access_denied", "no_mfa",
        "external_ip")


def event_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings of every detector event (any time)."""
    return det.event_findings(detector_events(spark, data_dir))


def default_scorer(spark: SparkSession, data_dir: str, model_version: str = DEFAULT_MODEL) -> LinearSoftmaxScorer:
    """A fixed-weight scorer with the class count of ``model_version`` (for runs without a trained model)."""
    classes = load(spark, data_dir, "model_classes").where(F.col("model_version") == model_version)
    n = classes.agg(F.countDistinct("class_index")).first()[0] or len(rules.SECURITY_LABELS)
    return LinearSoftmaxScorer.seeded(int(n), layout="detector")


def run_detection(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: float | None = None,
                  hours: float | None = None, sources: list[str] | None = None, scorer=None,
                  model_version: str = DEFAULT_MODEL, classes: DataFrame | None = None, zone: str = "UTC") -> Detection:
    """The detector for one analysis time: every account seen in the lookup history gets a verdict.

    ``classes`` is the scorer's class table, by default the stored one of the data folder; rules about hours follow the clock of ``zone``.
    """
    events = detector_events(spark, data_dir, zone)
    # The look-back feeds six aggregates; materialise it once instead of re-parsing every record.
    window = cut_lineage(det.filter_lookback(events, as_of, days, hours, sources))
    scopes = events.select("account_id").distinct()
    if scorer is not None and classes is None:
        classes = load(spark, data_dir, "model_classes")
    return detect(window, scopes, ["account_id"], scorer=scorer, classes=classes, model_version=model_version,
                  sources=sources)


def events_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.events_by_source(lookback(spark, data_dir))


def finding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.finding_summary(lookback(spark, data_dir))


def context_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.context_scores(lookback(spark, data_dir)).drop("trust_tenths", "risk_tenths")


def recent_rule_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.recent_rule_matrix(lookback(spark, data_dir))


def recent_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.recent_model_matrix(lookback(spark, data_dir))


def sequence_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.sequence_stats(det.recent_rule_matrix(lookback(spark, data_dir)))


def rule_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_detection(spark, data_dir).rule


def adjust_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-verdict confidence lowered for trust and raised for risk context."""
    d = run_detection(spark, data_dir)
    joined = d.rule.join(d.context, "account_id")
    return joined.select(
        "account_id", "threat_type", F.col("confidence").alias("raw_confidence"), "trust_score", "risk_score",
        det.adjusted_confidence(F.col("confidence"), F.col("threat_type"), F.col("trust_tenths"), F.col("risk_tenths"))
        .alias("adjusted_confidence"),
    )


def risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    d = run_detection(spark, data_dir)
    return d.rule.join(d.summary, "account_id").select(
        "account_id", "confidence", det.finding_total().alias("findings"),
        det.risk_level(F.col("confidence"), det.finding_total()).alias("risk_level"),
    )


def model_verdict(spark: SparkSession, data_dir: str, scorer=None, model_version: str = DEFAULT_MODEL) -> DataFrame:
    """Model verdict per account with the supplied scorer (a fixed-weight one by default)."""
    scorer = scorer or default_scorer(spark, data_dir, model_version)
    return run_detection(spark, data_dir, scorer=scorer, model_version=model_version).model


def detect_threats(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    """One verdict per account: model, rules, or the no-events default."""
    return run_detection(spark, data_dir, scorer=scorer).verdicts.select(*VERDICT_COLUMNS)


def detect_threats_backfill(spark: SparkSession, data_dir: str,
                            first_day: dt.date = dt.date(2020, 11, 8), last_day: dt.date = dt.date(2021, 1, 1),
                            days: int = 7, sources: list[str] | None = None) -> DataFrame:
    """Rule verdicts for every account at each UTC midnight in a range, in one job.

    Each event is copied to the ``days`` analysis days whose look-back contains it, and the
    detector runs once with scope (as_of, account); work grows with events x look-back days,
    never with a loop on the driver.
    """
    events = detector_events(spark, data_dir)
    first = dt.datetime.combine(first_day, dt.time(), UTC)
    last = dt.datetime.combine(last_day, dt.time(), UTC)
    day0 = F.date_trunc("day", F.col("event_time"))
    with_days = (
        events.where(F.col("event_source").isin(sources or rules.DEFAULT_SOURCES) & F.col("event_time").isNotNull())
        .withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(days))))
        .withColumn("as_of", F.timestamp_add("DAY", F.col("_k"), day0))
        .where((F.col("as_of") >= det.ts_literal(first)) & (F.col("as_of") <= det.ts_literal(last)))
        .drop("_k")
    )
    scopes = events.select("account_id").distinct().select(
        F.explode(F.sequence(det.ts_literal(first), det.ts_literal(last), F.expr("INTERVAL 1 DAY"))).alias("as_of"),
        "account_id",
    )
    d = detect(with_days, scopes, ["as_of", "account_id"], sources=sources)
    return d.verdicts.select("as_of", "account_id", "threat_type", "confidence", "is_threat", "risk_level",
                             "prediction_method", "total_events", "total_malicious")


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables (registered as views under their names) stating what the
# detector queries return at the default analysis time; the tests compare each with its job.

LOOKUP_EVENTS_SQL = """
WITH exploded AS (SELECT page_file, unnest(Events) AS e FROM lookup_pages),
parsed AS (
  SELECT page_file, e, e.CloudTrailEvent AS ct,
         CASE WHEN json_valid(e.CloudTrailEvent) THEN json_type(e.CloudTrailEvent) = 'OBJECT' ELSE false END
           AS parsed_ok
  FROM exploded
),
lookup_events AS (
  SELECT page_file,
    coalesce(CASE WHEN parsed_ok THEN json_extract_string(ct, '$.eventID') END, e.EventId) AS event_id,
    e.EventTime AS event_time,
    coalesce(CASE WHEN parsed_ok THEN json_extract_string(ct, '$.eventName') END, e.EventName) AS event_name,
    coalesce(CASE WHEN parsed_ok THEN json_extract_string(ct, '$.eventSource') END, e.EventSource) AS event_source,
    coalesce(CASE WHEN parsed_ok THEN json_extract_string(ct, '$.awsRegion') END, e.AwsRegion) AS region,
    coalesce(CASE WHEN parsed_ok THEN json_extract_string(ct, '$.sourceIPAddress') END, e.SourceIPAddress) AS source_ip,
    CASE WHEN parsed_ok THEN json_extract_string(ct, '$.userAgent') END AS user_agent,
    coalesce(CASE WHEN parsed_ok THEN json_extract_string(ct, '$.errorCode') END, e.ErrorCode) AS error_code,
    coalesce(CASE WHEN parsed_ok THEN json_extract_string(ct, '$.userIdentity.accountId') END, 'Unknown') AS account_id,
    coalesce(CASE WHEN parsed_ok THEN json_extract_string(ct, '$.userIdentity.type') END, 'Unknown') AS user_type,
    coalesce(CASE WHEN parsed_ok THEN json_extract_string(ct, '$.userIdentity.userName') END, 'Unknown') AS user_name,
    coalesce(e.Username, CASE WHEN parsed_ok THEN json_extract_string(ct, '$.userIdentity.userName') END, 'Unknown')
      AS actor_name,
    coalesce(CASE WHEN parsed_ok
      THEN json_extract_string(ct, '$.userIdentity.sessionContext.attributes.mfaAuthenticated') = 'true' END, false)
      AS session_mfa,
    coalesce(CASE WHEN parsed_ok
      THEN json_extract_string(ct, '$.userIdentity.sessionContext.attributes.mfaAuthenticated') = 'true' END, false)
      OR coalesce(e.mfaAuthenticated = 'true', false) AS mfa_authenticated,
    CASE WHEN parsed_ok THEN json_extract_string(ct, '$.userIdentity.sessionContext.sessionIssuer.type') END
      AS session_issuer_type,
    coalesce(CASE WHEN parsed_ok THEN json_extract_string(ct, '$.sessionCredentialFromConsole') = 'true' END, false)
      AS from_console,
    coalesce(CASE WHEN parsed_ok AND json_type(json_extract(ct, '$.requestParameters')) <> 'NULL'
      THEN json_extract_string(ct, '$.requestParameters') END, e.RequestParameters) AS request_json,
    coalesce(CASE WHEN parsed_ok AND json_type(json_extract(ct, '$.responseElements')) <> 'NULL'
      THEN json_extract_string(ct, '$.responseElements') END, e.ResponseElements) AS response_json,
    e.Resources AS resources,
    parsed_ok
  FROM parsed
)"""

SCAN_LOOKUP_EVENTS_SQL = LOOKUP_EVENTS_SQL + "\nSELECT * FROM lookup_events"

DETECTOR_EVENTS_SQL = LOOKUP_EVENTS_SQL + r""",
detector_events AS (
  SELECT * FROM lookup_events WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY parsed_ok DESC, page_file DESC) = 1
),
flagged AS (
  SELECT *,
    CAST(user_type = 'Root' AS INTEGER) AS is_root,
    CAST(user_type = 'IAMUser' AS INTEGER) AS is_iam_user,
    CAST(user_type = 'AssumedRole' AS INTEGER) AS is_assumed_role,
    CAST(coalesce(error_code <> '', false) AS INTEGER) AS has_error,
    CAST(coalesce(contains(error_code, 'AccessDenied'), false) AS INTEGER) AS is_access_denied,
    CAST(coalesce(event_name IN ('CreateRole', 'DeleteRole', 'AttachRolePolicy', 'DetachRolePolicy', 'PutRolePolicy',
      'AssumeRole'), false) AS INTEGER) AS is_role_operation,
    CAST(coalesce(event_name IN ('CreatePolicy', 'AttachUserPolicy', 'AttachGroupPolicy', 'AttachRolePolicy',
      'PutUserPolicy', 'PutGroupPolicy', 'PutRolePolicy'), false) AS INTEGER) AS is_policy_operation,
    CAST(coalesce(event_name IN ('CreateUser', 'DeleteUser', 'AddUserToGroup', 'CreateAccessKey', 'CreateLoginProfile'),
      false) AS INTEGER) AS is_user_operation,
    CAST(coalesce(event_name IN ('AttachUserPolicy', 'AttachRolePolicy', 'AttachGroupPolicy'), false) AS INTEGER)
      AS is_admin_operation,
    CASE WHEN json_valid(request_json) THEN CASE WHEN json_type(request_json) = 'OBJECT'
      THEN json_keys(request_json) END END AS req_keys,
    coalesce(json_valid(request_json), false) AS req_parses,
    hour(event_time AT TIME ZONE 'UTC') AS hour,
    isodow(event_time AT TIME ZONE 'UTC') - 1 AS dow
  FROM detector_events
),
featured AS (
  SELECT *,
    coalesce(len(req_keys), 0) AS request_param_count,
    CAST(coalesce(list_bool_or(list_transform(req_keys, lambda k: contains(lower(k), 'role'))), false) AS INTEGER) AS has_role_name,
    CAST(coalesce(list_bool_or(list_transform(req_keys, lambda k: contains(lower(k), 'policy'))), false) AS INTEGER) AS has_policy,
    CAST(coalesce(list_bool_or(list_transform(req_keys, lambda k: contains(lower(k), 'user'))), false) AS INTEGER)
      AS has_user_name,
    CAST(req_parses AND (contains(request_json, 'AdministratorAccess') OR contains(request_json, 'PowerUserAccess')
      OR contains(request_json, 'IAMFullAccess') OR contains(request_json, ':policy/Admin')) AS INTEGER) AS has_admin_policy,
    coalesce(len(resources), 0) AS resource_count,
    CAST(coalesce(CASE
      WHEN response_json IS NULL OR NOT json_valid(response_json) THEN false
      WHEN json_type(response_json) = 'OBJECT' THEN len(json_keys(response_json)) > 0
      WHEN json_type(response_json) = 'ARRAY' THEN json_array_length(response_json) > 0
      WHEN json_type(response_json) = 'NULL' THEN false
      ELSE trim(json_extract_string(response_json, '$')) NOT IN ('', '0', '0.0', 'false') END, false) AS INTEGER)
      AS has_response_elements,
    mfa_authenticated AS mfa,
    coalesce(contains(user_agent, 'CloudShell') OR contains(user_agent, 'aws-cli') OR from_console
      OR (user_type = 'IAMUser' AND session_issuer_type = 'Role'), false) AS console_source,
    coalesce(hour BETWEEN 9 AND 18, false) AS business_hours,
    coalesce(hour < 6 OR hour > 22, false) AS very_off_hours,
    coalesce(contains(error_code, 'AccessDenied'), false) AS access_denied,
    coalesce(user_type = 'IAMUser' AND NOT mfa_authenticated, false) AS no_mfa,
    coalesce(source_ip IS NOT NULL AND source_ip <> '' AND NOT (starts_with(source_ip, '10.')
      OR starts_with(source_ip, '172.') OR starts_with(source_ip, '192.168.') OR starts_with(source_ip, '127.')), false)
      AS external_ip
  FROM flagged
),
detector AS (
  SELECT *,
    greatest(is_role_operation, has_role_name) AS has_role_activity,
    greatest(is_policy_operation, has_policy) AS has_policy_activity,
    greatest(is_admin_operation, has_admin_policy) AS has_privilege_escalation,
    CASE
      WHEN event_name IN ('CreateRole', 'DeleteRole', 'AttachRolePolicy', 'AttachUserPolicy', 'AttachGroupPolicy',
        'PutRolePolicy', 'PutUserPolicy', 'PutGroupPolicy', 'CreateUser', 'CreateAccessKey', 'CreateLoginProfile',
        'AddUserToGroup') THEN
        CASE WHEN event_name = 'CreateUser' AND session_mfa
               AND (from_console OR coalesce(contains(user_agent, 'CloudShell') OR contains(user_agent, 'aws-cli'), false))
             THEN NULL ELSE 'privilege_escalation' END
      WHEN has_error = 1 AND event_name IN ('ListUsers', 'ListRoles', 'ListPolicies', 'ListGroups', 'GetAccountSummary',
        'GetUser', 'GetRole', 'GetPolicy', 'ListAttachedUserPolicies', 'ListAttachedRolePolicies') THEN 'reconnaissance'
      WHEN contains(error_code, 'AccessDenied') THEN 'suspicious_access'
    END AS finding_branch,
    user_type = 'Root' AS finding_root
  FROM featured
),
lookback AS (
  SELECT * FROM detector
  WHERE event_time >= TIMESTAMPTZ '2020-12-25 00:00:00+00' AND event_time < TIMESTAMPTZ '2021-01-01 00:00:00+00'
    AND event_source IN ('iam.amazonaws.com', 'sts.amazonaws.com', 'ec2.amazonaws.com')
)"""

FILTER_LOOKBACK_SQL = DETECTOR_EVENTS_SQL + "\nSELECT event_id, account_id, event_source, event_time FROM lookback"

CAP_PER_SOURCE_SQL = DETECTOR_EVENTS_SQL + """
SELECT * FROM (
  SELECT account_id, event_source, event_id, event_time,
    CAST(row_number() OVER (PARTITION BY account_id, event_source ORDER BY event_time DESC, event_id DESC) AS INTEGER)
      AS rank
  FROM lookback
) WHERE rank <= 1000"""

IDENTITY_FLAGS_SQL = DETECTOR_EVENTS_SQL + """
SELECT event_id, is_root, is_iam_user, is_assumed_role, has_error, is_access_denied FROM detector"""

IAM_ACTION_FLAGS_SQL = DETECTOR_EVENTS_SQL + """
SELECT event_id, is_role_operation, is_policy_operation, is_user_operation, is_admin_operation FROM detector"""

PAYLOAD_FEATURES_SQL = DETECTOR_EVENTS_SQL + """
SELECT event_id, request_param_count, has_role_name, has_policy, has_user_name, has_admin_policy, has_role_activity,
       has_policy_activity, has_privilege_escalation, resource_count, has_response_elements FROM detector"""

CONTEXT_SIGNALS_SQL = DETECTOR_EVENTS_SQL + """
SELECT event_id, mfa, console_source, business_hours, very_off_hours, access_denied, no_mfa, external_ip FROM detector"""

EVENT_FINDINGS_SQL = DETECTOR_EVENTS_SQL + """
SELECT event_id, account_id, event_time, event_name, error_code, finding_branch AS category, actor_name AS username,
       CAST(NULL AS VARCHAR) AS finding_type
FROM detector WHERE finding_branch IS NOT NULL
UNION ALL
SELECT event_id, account_id, event_time, event_name, error_code, 'suspicious_access', 'ROOT', 'Root Account Activity'
FROM detector WHERE finding_root"""

EVENTS_BY_SOURCE_SQL = DETECTOR_EVENTS_SQL + """
SELECT a.account_id, s.event_source, count(l.event_id) AS events
FROM (SELECT DISTINCT account_id FROM lookback) a
CROSS JOIN (VALUES ('iam.amazonaws.com'), ('sts.amazonaws.com'), ('ec2.amazonaws.com')) s(event_source)
LEFT JOIN lookback l ON l.account_id = a.account_id AND l.event_source = s.event_source
GROUP BY a.account_id, s.event_source"""

SUMMARY_CTE_SQL = DETECTOR_EVENTS_SQL + """,
summary AS (
  SELECT account_id,
    count(*) FILTER (WHERE finding_branch = 'privilege_escalation') AS privilege_escalation,
    count(*) FILTER (WHERE finding_branch = 'reconnaissance') AS reconnaissance,
    CAST(0 AS BIGINT) AS lateral_movement, CAST(0 AS BIGINT) AS data_exfiltration,
    count(*) FILTER (WHERE finding_branch = 'suspicious_access') + count(*) FILTER (WHERE finding_root)
      AS suspicious_access,
    count(*) FILTER (WHERE finding_branch IS NOT NULL OR finding_root) AS total_malicious,
    count(*) AS total_events,
    CAST(round(CAST(count(*) FILTER (WHERE finding_branch IS NOT NULL OR finding_root) AS DECIMAL(38, 10)) * 100
      / count(*), 2) AS DOUBLE) AS malicious_percentage
  FROM lookback GROUP BY account_id
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY event_time, event_id) AS n FROM lookback
),
context AS (
  SELECT account_id, count(*) AS total,
    count(*) FILTER (WHERE business_hours) AS business_hours_activity,
    count(*) FILTER (WHERE mfa) AS n_mfa, count(*) FILTER (WHERE console_source) AS n_console,
    count(*) FILTER (WHERE very_off_hours) AS n_off, count(*) FILTER (WHERE access_denied) AS n_denied,
    count(*) FILTER (WHERE no_mfa) AS n_nomfa, count(*) FILTER (WHERE external_ip) AS n_ext,
    min(n) FILTER (WHERE mfa) AS f_mfa, min(n) FILTER (WHERE console_source) AS f_console,
    min(n) FILTER (WHERE very_off_hours) AS f_off, min(n) FILTER (WHERE access_denied) AS f_denied,
    min(n) FILTER (WHERE no_mfa) AS f_nomfa, min(n) FILTER (WHERE external_ip) AS f_ext
  FROM ordered GROUP BY account_id
),
scores AS (
  SELECT *,
    3 * n_mfa + 2 * n_console + business_hours_activity
      + CASE WHEN business_hours_activity * 10 > total * 7 THEN 2 ELSE 0 END
      + CASE WHEN n_mfa * 2 > total THEN 3 ELSE 0 END AS trust_tenths,
    3 * n_off + 4 * n_denied + 2 * n_nomfa + n_ext AS risk_tenths
  FROM context
)"""

FINDING_SUMMARY_SQL = SUMMARY_CTE_SQL + "\nSELECT * FROM summary"

CONTEXT_SCORES_SQL = SUMMARY_CTE_SQL + """
SELECT account_id, trust_tenths / 10.0 AS trust_score, risk_tenths / 10.0 AS risk_score, business_hours_activity,
  total - business_hours_activity AS off_hours_activity, n_mfa AS mfa_authenticated_events, n_console AS cloudshell_events,
  list_transform(list_sort(list_filter([
      {'k': f_mfa, 'i': 0, 'name': 'MFA authenticated'}, {'k': f_console, 'i': 1, 'name': 'CloudShell/Console source'}],
      lambda x: x.k IS NOT NULL)), lambda x: x.name)
    || list_filter([CASE WHEN business_hours_activity * 10 > total * 7 THEN 'Primarily business hours activity' END,
                    CASE WHEN n_mfa * 2 > total THEN 'High MFA usage' END], lambda x: x IS NOT NULL) AS trust_signals,
  list_transform(list_sort(list_filter([
      {'k': f_off, 'i': 0, 'name': 'Very off-hours activity'}, {'k': f_denied, 'i': 1, 'name': 'Access denied attempts'},
      {'k': f_nomfa, 'i': 2, 'name': 'No MFA authentication'}, {'k': f_ext, 'i': 3, 'name': 'External IP source'}],
      lambda x: x.k IS NOT NULL)), lambda x: x.name) AS risk_signals
FROM scores"""

RULE_MATRIX_CTE_SQL = SUMMARY_CTE_SQL + """,
newest AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY event_time DESC, event_id DESC) AS rn FROM lookback
),
real_rows AS (
  SELECT account_id, CAST(count(*) OVER (PARTITION BY account_id) - rn AS INTEGER) AS position, false AS padded,
    event_id,
    [hour / 24.0, dow / 7.0, CAST(dow >= 5 AS DOUBLE), has_error, is_access_denied, request_param_count / 20.0,
     has_role_activity, has_policy_activity, has_privilege_escalation, resource_count / 10.0, is_root, is_iam_user,
     is_assumed_role, has_response_elements, is_role_operation, is_policy_operation, is_user_operation,
     is_admin_operation, has_admin_policy, 0.0]::DOUBLE[] AS features
  FROM newest WHERE rn <= 50
),
pad_rows AS (
  SELECT account_id, CAST(p AS INTEGER) AS position, true AS padded, CAST(NULL AS VARCHAR) AS event_id,
    list_transform(range(20), lambda x: 0.5)::DOUBLE[] AS features
  FROM (SELECT account_id, count(*) AS k FROM real_rows GROUP BY account_id) c, range(c.k, 50) r(p)
),
matrix AS (SELECT * FROM real_rows UNION ALL SELECT * FROM pad_rows),
cells AS (
  SELECT account_id, unnest(features) AS v, unnest(range(20)) AS slot FROM matrix WHERE NOT padded
),
stats AS (
  SELECT account_id, avg(v) AS mean, stddev_pop(v) AS std, max(v) AS max, min(v) AS min,
    avg(v) FILTER (WHERE slot = 3) AS error_rate, avg(v) FILTER (WHERE slot = 4) AS access_denied_rate,
    avg(v) FILTER (WHERE slot = 6) AS role_activity_rate, avg(v) FILTER (WHERE slot = 7) AS policy_activity_rate,
    avg(v) FILTER (WHERE slot = 8) AS privilege_escalation_rate, avg(v) FILTER (WHERE slot = 10) AS root_activity_rate,
    avg(v) FILTER (WHERE slot = 17) AS admin_operations_rate, avg(v) FILTER (WHERE slot = 18) AS admin_policy_activity_rate
  FROM cells GROUP BY account_id
),
verdict AS (
  SELECT account_id, rule, threat_type, confidence,
    CAST(list_position(['Normal', 'Privilege_Escalation', 'Lateral_Movement', 'Data_Exfiltration', 'Reconnaissance'],
      threat_type) - 1 AS INTEGER) AS predicted_class, confidence > 0.88 AS is_threat
  FROM (
    SELECT account_id,
      CASE WHEN admin_policy_activity_rate > 0 OR privilege_escalation_rate > 0 THEN 1
           WHEN root_activity_rate > 0.3 THEN 2
           WHEN role_activity_rate > 0.1 AND policy_activity_rate > 0.1 THEN 3
           WHEN access_denied_rate > 0.4 THEN 4
           WHEN error_rate > 0.3 AND (role_activity_rate > 0 OR policy_activity_rate > 0) THEN 5
           WHEN admin_operations_rate > 0 THEN 6
           WHEN std > 0.4 AND max > 0.8 THEN 7
           WHEN role_activity_rate > 0.5 OR policy_activity_rate > 0.5 THEN 8
           WHEN mean > 0.6 THEN 9 ELSE 0 END AS rule
    FROM stats
  ) r
  JOIN (VALUES (0, 'Normal', 0.5), (1, 'Privilege_Escalation', 0.95), (2, 'Privilege_Escalation', 0.90),
               (3, 'Privilege_Escalation', 0.85), (4, 'Reconnaissance', 0.85), (5, 'Privilege_Escalation', 0.80),
               (6, 'Privilege_Escalation', 0.75), (7, 'Lateral_Movement', 0.75), (8, 'Data_Exfiltration', 0.70),
               (9, 'Data_Exfiltration', 0.65)) t(rule_no, threat_type, confidence) ON t.rule_no = r.rule
),
graded AS (
  SELECT v.*, s.privilege_escalation + s.reconnaissance + s.lateral_movement + s.data_exfiltration
           + s.suspicious_access AS findings, s.total_events, s.total_malicious
  FROM verdict v JOIN summary s USING (account_id)
),
leveled AS (
  SELECT *, CASE WHEN findings > 0 THEN
      CASE WHEN confidence > 0.9 THEN 'CRITICAL' WHEN confidence > 0.8 THEN 'HIGH' WHEN confidence > 0.7 THEN 'MEDIUM'
           ELSE 'LOW' END
    ELSE CASE WHEN confidence > 0.8 THEN 'MEDIUM' WHEN confidence > 0.7 THEN 'LOW-MEDIUM' ELSE 'LOW' END END AS risk_level
  FROM graded
)"""

RECENT_RULE_MATRIX_SQL = RULE_MATRIX_CTE_SQL + "\nSELECT * FROM matrix"

SEQUENCE_STATS_SQL = RULE_MATRIX_CTE_SQL + "\nSELECT * FROM stats"

RULE_VERDICT_SQL = RULE_MATRIX_CTE_SQL + """
SELECT account_id, rule, threat_type, predicted_class, confidence, is_threat FROM verdict"""

RISK_LEVELS_SQL = RULE_MATRIX_CTE_SQL + "\nSELECT account_id, confidence, findings, risk_level FROM leveled"

ADJUST_CONFIDENCE_SQL = RULE_MATRIX_CTE_SQL + """
SELECT v.account_id, v.threat_type, v.confidence AS raw_confidence, s.trust_tenths / 10.0 AS trust_score,
  s.risk_tenths / 10.0 AS risk_score,
  CAST(CASE WHEN v.threat_type = 'Privilege_Escalation' THEN
      least(1.0, greatest(0.1, CAST(v.confidence AS DECIMAL(38, 10)) - least(0.3 * (s.trust_tenths * 0.1), 0.4))
                 + least(0.2 * (s.risk_tenths * 0.1), 0.3))
    ELSE
      least(1.0, greatest(0.1, CAST(v.confidence AS DECIMAL(38, 10)) - least(0.15 * (s.trust_tenths * 0.1), 0.2))
                 + least(0.15 * (s.risk_tenths * 0.1), 0.2))
    END AS DOUBLE) AS adjusted_confidence
FROM verdict v JOIN scores s USING (account_id)"""

DETECT_THREATS_SQL = RULE_MATRIX_CTE_SQL + """
SELECT a.account_id, coalesce(l.threat_type, 'Normal') AS threat_type, coalesce(l.predicted_class, 0) AS predicted_class,
  CAST(round(CAST(coalesce(l.confidence, 0.5) AS DECIMAL(38, 18)), 3) AS DOUBLE) AS confidence,
  coalesce(l.is_threat, false) AS is_threat, coalesce(l.risk_level, 'LOW') AS risk_level,
  CASE WHEN l.account_id IS NULL THEN 'default' ELSE 'rules' END AS prediction_method,
  coalesce(l.total_events, 0) AS total_events, coalesce(l.total_malicious, 0) AS total_malicious,
  CASE WHEN l.account_id IS NULL THEN 'No events found' END AS reason
FROM (SELECT DISTINCT account_id FROM detector) a LEFT JOIN leveled l USING (account_id)"""

# The back-fill states the same per-scope rules with the scope (analysis day, account) encoded as
# one key, so the detector statements above apply unchanged.
_LOOKBACK_CTE = """lookback AS (
  SELECT * FROM detector
  WHERE event_time >= TIMESTAMPTZ '2020-12-25 00:00:00+00' AND event_time < TIMESTAMPTZ '2021-01-01 00:00:00+00'
    AND event_source IN ('iam.amazonaws.com', 'sts.amazonaws.com', 'ec2.amazonaws.com')
)"""
_BACKFILL_LOOKBACK_CTE = """lookback AS (
  SELECT * REPLACE (strftime(as_of AT TIME ZONE 'UTC', '%Y-%m-%d') || '|' || account_id AS account_id)
  FROM (
    SELECT d.*, (date_trunc('day', d.event_time AT TIME ZONE 'UTC') + to_days(CAST(k AS INTEGER))) AT TIME ZONE 'UTC'
      AS as_of
    FROM detector d, range(1, 8) r(k)
    WHERE d.event_source IN ('iam.amazonaws.com', 'sts.amazonaws.com', 'ec2.amazonaws.com')
  )
  WHERE as_of >= TIMESTAMPTZ '2020-11-08 00:00:00+00' AND as_of <= TIMESTAMPTZ '2021-01-01 00:00:00+00'
)"""

DETECT_THREATS_BACKFILL_SQL = RULE_MATRIX_CTE_SQL.replace(_LOOKBACK_CTE, _BACKFILL_LOOKBACK_CTE) + """,
scopes AS (
  SELECT day AS as_of, a.account_id, strftime(day AT TIME ZONE 'UTC', '%Y-%m-%d') || '|' || a.account_id AS scope_key
  FROM (SELECT DISTINCT account_id FROM detector) a,
       (SELECT d AT TIME ZONE 'UTC' AS day
        FROM range(TIMESTAMP '2020-11-08 00:00:00', TIMESTAMP '2021-01-02 00:00:00', INTERVAL 1 DAY) r(d)) g
)
SELECT s.as_of, s.account_id, coalesce(l.threat_type, 'Normal') AS threat_type,
  CAST(round(CAST(coalesce(l.confidence, 0.5) AS DECIMAL(38, 18)), 3) AS DOUBLE) AS confidence,
  coalesce(l.is_threat, false) AS is_threat, coalesce(l.risk_level, 'LOW') AS risk_level,
  CASE WHEN l.account_id IS NULL THEN 'default' ELSE 'rules' END AS prediction_method,
  coalesce(l.total_events, 0) AS total_events, coalesce(l.total_malicious, 0) AS total_malicious
FROM scopes s LEFT JOIN leveled l ON l.account_id = s.scope_key"""
