"""Jobs over delivered audit records: scan, normalize, features, labels and summary tables.

Each public function takes ``(spark, data_dir)``: the folder holding the input tables. Jobs
that publish tables write them under the session's shared folder (see
:func:`trailsight.session.output_dir`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsight.operators import features as feat
from trailsight.operators import reporting
from trailsight.operators.feature_table import EVENT_PART, FEATURE_TABLE_SCHEMA, feature_table
from trailsight.operators.rolling import rolling_behavior, security_label, sequence_ends, sliding_sequences
from trailsight.session import cut_lineage, ensure_utc
from trailsight.sources import audit_records as ar
from trailsight.sources.tables import load


#: CSV copies keep microseconds, line breaks, quotes, and the difference between empty and null.
FEATURE_CSV = {"header": True, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "escape": '"', "nullValue": "\\N"}


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return load(spark, data_dir, "trail_records")


def timed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated events with a parsed time."""
    return ar.timed_events(records(spark, data_dir))


def window_events(spark: SparkSession, data_dir: str, *columns) -> DataFrame:
    """The given columns of the timed events, written once in the shared folder.

    Rolling windows read their input several times; the copy keeps the deduplication from being
    repeated for each, and holds no more than the windows need.
    """
    return cut_lineage(timed_events(spark, data_dir).select(*columns), "events")


def scan_audit_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered record with its parsed time and first validation problem."""
    return ar.scan_audit_logs(records(spark, data_dir))


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat event per distinct event id, in the shared event schema."""
    return ar.normalize_events(records(spark, data_dir))


def union_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records of all files with their file and event year, repeats kept."""
    return ar.union_log_files(records(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts and time range per file, per year and overall."""
    return ar.dataset_profile(ar.union_log_files(records(spark, data_dir)))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.time_features(timed_events(spark, data_dir))


def network_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.network_features(timed_events(spark, data_dir))


def operation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.operation_features(timed_events(spark, data_dir))


def agent_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.agent_features(timed_events(spark, data_dir))


def rolling_behavior_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user behaviour over each event and its nine predecessors."""
    events = window_events(
        spark, data_dir, "event_id", "user_name", "event_time", "is_error", "region", "event_source", "event_name",
        *feat.operation_columns(),
    )
    rolled = rolling_behavior(events)
    return rolled.select(
        "event_id", "user_name", "event_time", "event_index", "window_size", "error_rate", "unique_regions",
        "unique_services", "unique_operations", "read_write_ratio", "high_risk_count", "time_span_minutes",
        "events_per_minute",
    )


def label_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Security label of every timed event from its rolling behaviour."""
    events = window_events(
        spark, data_dir, "event_id", "user_name", "event_time", "is_error", "error_code", "region", "event_source", "event_name",
        *feat.operation_columns(),
    )
    return rolling_behavior(events).select("event_id", "user_name", security_label().alias("security_label"))


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table computed from the delivered records (not persisted)."""
    return feature_table(window_events(spark, data_dir, *EVENT_PART))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the records, build the labelled feature table from the event table and publish it."""
    from trailsight.plans.ingest import feature_table_job

    return feature_table_job(spark, data_dir)


def feature_table_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table as Parquet (plus a CSV copy) and read it back with a fixed schema."""
    from trailsight.session import fresh_dir

    base = fresh_dir(spark, "feature-table-io")
    feature_rows(spark, data_dir).write.mode("errorifexists").parquet(f"{base}/parquet")
    back = spark.read.schema(FEATURE_TABLE_SCHEMA).parquet(f"{base}/parquet")
    back.write.mode("errorifexists").options(**FEATURE_CSV).csv(f"{base}/csv")
    return back.select("event_id", "event_time", "user_name", "error_rate", "events_per_minute", "security_label")


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reload a header CSV copy of the feature table with the fixed schema."""
    return spark.read.schema(FEATURE_TABLE_SCHEMA).options(**FEATURE_CSV, multiLine=True).csv(path)


def sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every full run of 20 consecutive events per user, labelled by its last event."""
    labelled = feature_rows(spark, data_dir).select("user_name", "event_id", "event_time", "security_label")
    return sliding_sequences(cut_lineage(labelled, "labelled-events"))  # the windows read it several times


# ---------------------------------------------------------------- summary tables

def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.label_distribution(feature_rows(spark, data_dir))


def user_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.user_risk(feature_rows(spark, data_dir))


def top_risk_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.top_risk_users(feature_rows(spark, data_dir))


def hourly_threats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.hourly_threats(feature_rows(spark, data_dir))


def peak_threat_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.peak_threat_hour(feature_rows(spark, data_dir))


def weekend_threats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.weekend_threats(feature_rows(spark, data_dir))


def top_threat_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.top_threat_regions(feature_rows(spark, data_dir))


def operation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.operation_mix(feature_rows(spark, data_dir))


def label_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.label_crosstabs(feature_rows(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.executive_summary(feature_rows(spark, data_dir))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.feature_histograms(feature_rows(spark, data_dir))


def monthly_label_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.monthly_label_trend(feature_rows(spark, data_dir))


def sequence_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.sequence_distribution(sequence_ends(feature_rows(spark, data_dir)))


SUMMARY_TABLES = {
    "label_distribution": reporting.label_distribution,
    "user_risk": reporting.user_risk,
    "hourly_threats": reporting.hourly_threats,
    "weekend_threats": reporting.weekend_threats,
    "feature_histograms": reporting.feature_histograms,
    "operation_mix": reporting.operation_mix,
    "label_crosstabs": reporting.label_crosstabs,
    "top_risk_users": reporting.top_risk_users,
    "top_threat_regions": reporting.top_threat_regions,
    "peak_threat_hour": reporting.peak_threat_hour,
    "monthly_label_trend": reporting.monthly_label_trend,
}


def publish_summaries(features: DataFrame, out: str) -> DataFrame:
    """Write every summary table of one feature-table snapshot; returns the executive summary.

    ``features`` must be a materialised snapshot (a published table or a checkpoint) so that all
    tables describe the same rows.
    """
    spark = features.sparkSession
    for name, fn in SUMMARY_TABLES.items():
        fn(features).write.mode("overwrite").parquet(f"{out}/{name}")
    reporting.sequence_distribution(sliding_sequences(features)).write.mode("overwrite").parquet(
        f"{out}/sequence_distribution")
    reporting.executive_summary(features).write.mode("overwrite").parquet(f"{out}/executive_summary")
    return spark.read.parquet(f"{out}/executive_summary")


def results_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole summary job over the published feature table; returns the executive summary row."""
    from trailsight.session import job_dir

    features = build_feature_table(spark, data_dir)
    return publish_summaries(features, job_dir(spark, "summary", data_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables (registered as views under their names) that states what
# the record-based queries return. The test suite runs each one and compares it with the job.

EVENT_TIME_SQL = r"""CASE
  WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
    THEN try_cast(eventTime AS TIMESTAMPTZ)
  WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?')
    THEN try_cast(eventTime || 'Z' AS TIMESTAMPTZ)
END"""

LABELLED_EVENTS_SQL = f"""
WITH recs AS (
  SELECT *, {EVENT_TIME_SQL} AS event_time FROM trail_records WHERE eventID IS NOT NULL
), dedup AS (
  SELECT * FROM recs QUALIFY row_number() OVER (PARTITION BY eventID ORDER BY log_file DESC) = 1
), timed AS (
  SELECT eventID AS event_id, event_time, eventName AS event_name, eventSource AS event_source,
         awsRegion AS region, errorCode AS error_code, userAgent AS user_agent,
         CASE WHEN errorCode IS NULL THEN 0 ELSE 1 END AS is_error,
         coalesce(userIdentity.userName, 'Unknown') AS user_name,
         coalesce(userIdentity.type, 'Unknown') AS user_type,
         hour(event_time AT TIME ZONE 'UTC') AS hour,
         isodow(event_time AT TIME ZONE 'UTC') - 1 AS day_of_week,
         CASE WHEN regexp_matches(lower(eventName), 'describe|list|get') THEN 1 ELSE 0 END AS is_read_operation,
         CASE WHEN regexp_matches(lower(eventName), 'create|delete|put|update|modify') THEN 1 ELSE 0 END
           AS is_write_operation,
         CASE WHEN regexp_matches(lower(eventName), 'assumerole|runinstances|createuser|attachpolicy') THEN 1 ELSE 0 END
           AS is_high_risk_operation
  FROM dedup WHERE event_time IS NOT NULL
), rolled AS (
  SELECT *,
    CAST(row_number() OVER (PARTITION BY user_name ORDER BY event_time, event_id) - 1 AS INTEGER) AS event_index,
    CAST(count(*) OVER w AS INTEGER) AS window_size,
    avg(is_error) OVER w AS error_rate,
    CAST(count(DISTINCT region) OVER w AS INTEGER) AS unique_regions,
    CAST(count(DISTINCT event_source) OVER w AS INTEGER) AS unique_services,
    CAST(count(DISTINCT event_name) OVER w AS INTEGER) AS unique_operations,
    sum(is_read_operation) OVER w / greatest(1, sum(is_write_operation) OVER w) AS read_write_ratio,
    CAST(sum(is_high_risk_operation) OVER w AS INTEGER) AS high_risk_count,
    (epoch_us(event_time) - min(epoch_us(event_time)) OVER w) / 60000000.0 AS time_span_minutes
  FROM timed
  WINDOW w AS (PARTITION BY user_name ORDER BY event_time, event_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
), labelled AS (
  SELECT *, CAST(day_of_week >= 5 AS INTEGER) AS is_weekend,
    CAST(hour BETWEEN 9 AND 17 AS INTEGER) AS is_business_hours,
    window_size / greatest(1.0, time_span_minutes) AS events_per_minute,
    CASE
      WHEN window_size / greatest(1.0, time_span_minutes) > 10 THEN 'Automated_Attack'
      WHEN contains(event_name, 'RunInstances')
           AND (contains(error_code, 'InstanceLimitExceeded') OR contains(error_code, 'Unsupported'))
        THEN 'Resource_Abuse'
      WHEN high_risk_count > 0 AND is_error = 1 THEN 'Privilege_Escalation'
      WHEN unique_regions > 3 AND time_span_minutes < 30 THEN 'Reconnaissance'
      WHEN error_rate > 0.7 THEN 'Suspicious'
      ELSE 'Normal'
    END AS security_label
  FROM rolled
)"""

ROLLING_BEHAVIOR_SQL = LABELLED_EVENTS_SQL + """
SELECT event_id, user_name, event_time, event_index, window_size, error_rate, unique_regions, unique_services,
       unique_operations, read_write_ratio, high_risk_count, time_span_minutes, events_per_minute
FROM labelled"""

LABEL_EVENTS_SQL = LABELLED_EVENTS_SQL + "\nSELECT event_id, user_name, security_label FROM labelled"

TIME_FEATURES_SQL = LABELLED_EVENTS_SQL + """
SELECT event_id, hour, day_of_week, is_weekend, is_business_hours FROM labelled"""

OPERATION_FEATURES_SQL = LABELLED_EVENTS_SQL + """
SELECT event_id, is_read_operation, is_write_operation, is_high_risk_operation FROM labelled"""

AGENT_FEATURES_SQL = LABELLED_EVENTS_SQL + """
SELECT event_id,
  CASE WHEN user_agent IS NULL THEN 'Unknown' WHEN contains(lower(user_agent), 'boto') THEN 'Boto_SDK'
       WHEN contains(lower(user_agent), 'aws-cli') THEN 'AWS_CLI' WHEN contains(lower(user_agent), 'terraform') THEN 'Terraform'
       WHEN contains(lower(user_agent), 'console') THEN 'AWS_Console' ELSE 'Other' END AS user_agent_category,
  CASE WHEN contains(lower(user_agent), 'boto') OR contains(lower(user_agent), 'aws-cli')
         OR contains(lower(user_agent), 'terraform') THEN 1 ELSE 0 END AS is_automated
FROM labelled"""

LABEL_DISTRIBUTION_SQL = LABELLED_EVENTS_SQL + """
SELECT security_label, count(*) AS events, 100.0 * count(*) / sum(count(*)) OVER () AS percentage
FROM labelled GROUP BY security_label"""

USER_RISK_SQL = LABELLED_EVENTS_SQL + """
SELECT user_name, count(*) FILTER (WHERE security_label <> 'Normal') AS threat_count,
       sum(is_error) AS error_count, avg(error_rate) AS avg_error_rate
FROM labelled GROUP BY user_name"""

TOP_RISK_USERS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY threat_count DESC, user_name) AS INTEGER) AS rank, *
  FROM ({USER_RISK_SQL}) u
) WHERE rank <= 10"""

HOURLY_THREATS_SQL = LABELLED_EVENTS_SQL + """
SELECT hour, count(*) AS threats FROM labelled WHERE security_label <> 'Normal' GROUP BY hour"""

PEAK_THREAT_HOUR_SQL = f"SELECT * FROM ({HOURLY_THREATS_SQL}) h ORDER BY threats DESC, hour LIMIT 1"

WEEKEND_THREATS_SQL = LABELLED_EVENTS_SQL + """
SELECT count(*) FILTER (WHERE is_weekend = 1) AS weekend_threats, count(*) FILTER (WHERE is_weekend = 0) AS weekday_threats
FROM labelled WHERE security_label <> 'Normal'"""

TOP_THREAT_REGIONS_SQL = LABELLED_EVENTS_SQL + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, region) AS INTEGER) AS rank, region, count(*) AS threats
  FROM labelled WHERE security_label <> 'Normal' AND region IS NOT NULL GROUP BY region
) WHERE rank <= 5"""

OPERATION_MIX_SQL = LABELLED_EVENTS_SQL + """
SELECT is_read_operation, is_write_operation, is_high_risk_operation, count(*) AS events
FROM labelled GROUP BY ALL"""

LABEL_CROSSTABS_SQL = LABELLED_EVENTS_SQL + """,
long AS (
  SELECT 'is_weekend' AS dimension, is_weekend AS flag_value, security_label FROM labelled
  UNION ALL SELECT 'is_business_hours', is_business_hours, security_label FROM labelled
), vals AS (SELECT DISTINCT dimension, flag_value FROM long),
labels AS (SELECT DISTINCT security_label FROM labelled),
counts AS (SELECT dimension, flag_value, security_label, count(*) AS n FROM long GROUP BY ALL)
SELECT v.dimension, v.flag_value, l.security_label, coalesce(c.n, 0) AS events
FROM vals v JOIN labels l ON true
LEFT JOIN counts c ON c.dimension = v.dimension AND c.flag_value = v.flag_value AND c.security_label = l.security_label"""

EXECUTIVE_SUMMARY_SQL = LABELLED_EVENTS_SQL + """,
per_user AS (
  SELECT user_name, count(*) FILTER (WHERE security_label <> 'Normal') AS threats, max(error_rate) AS err_max
  FROM labelled GROUP BY user_name
)
SELECT (SELECT count(*) FROM labelled) AS total_events,
       (SELECT count(*) FROM labelled WHERE security_label <> 'Normal') AS threat_events,
       CASE WHEN (SELECT count(*) FROM labelled) > 0
            THEN 100.0 * (SELECT count(*) FROM labelled WHERE security_label <> 'Normal') / (SELECT count(*) FROM labelled)
            ELSE 0.0 END AS threat_percentage,
       (SELECT count(*) FROM per_user) AS distinct_users,
       (SELECT count(*) FROM per_user WHERE threats > 10) AS users_over_10_threats,
       (SELECT avg(error_rate) FROM labelled) AS mean_error_rate,
       (SELECT count(*) FROM per_user WHERE err_max > 0.5) AS users_high_error"""

FEATURE_HISTOGRAMS_SQL = LABELLED_EVENTS_SQL + """,
long AS (
  SELECT 'error_rate' AS feature, error_rate AS v FROM labelled WHERE error_rate IS NOT NULL
  UNION ALL SELECT 'events_per_minute', events_per_minute FROM labelled WHERE events_per_minute IS NOT NULL
), stats AS (
  SELECT feature, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM long GROUP BY feature
), binned AS (
  SELECT l.feature, s.lo, (s.hi - s.lo) / 30 AS w, l.v, floor((l.v - s.lo) / ((s.hi - s.lo) / 30)) AS b0
  FROM long l JOIN stats s USING (feature)
), counts AS (
  SELECT feature, CAST(least(greatest(
           CASE WHEN v < lo + b0 * w THEN b0 - 1 WHEN v >= lo + (b0 + 1) * w THEN b0 + 1 ELSE b0 END, 0), 29) AS INTEGER) AS bin,
         count(*) AS n
  FROM binned GROUP BY ALL
)
SELECT s.feature, CAST(g.bin AS INTEGER) AS bin, s.lo + g.bin * ((s.hi - s.lo) / 30) AS lower,
       s.lo + (g.bin + 1) * ((s.hi - s.lo) / 30) AS upper, coalesce(c.n, 0) AS count
FROM stats s CROSS JOIN range(30) g(bin) LEFT JOIN counts c ON c.feature = s.feature AND c.bin = g.bin"""

MONTHLY_LABEL_TREND_SQL = LABELLED_EVENTS_SQL + """
SELECT month, security_label, count(*) AS events, count(*) / sum(count(*)) OVER (PARTITION BY month) AS month_share
FROM (SELECT CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE) AS month, security_label FROM labelled)
GROUP BY month, security_label"""

SLIDING_SEQUENCES_SQL = LABELLED_EVENTS_SQL + """
SELECT user_name, end_event_id, end_time, event_ids, label FROM (
  SELECT user_name, event_id AS end_event_id, event_time AS end_time, security_label AS label, event_index,
         list(event_id) OVER (PARTITION BY user_name ORDER BY event_time, event_id
                              ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS event_ids
  FROM labelled
) WHERE event_index >= 19"""

SEQUENCE_DISTRIBUTION_SQL = LABELLED_EVENTS_SQL + """
SELECT security_label AS label, count(*) AS sequences, 100.0 * count(*) / sum(count(*)) OVER () AS percentage,
       sum(count(*)) OVER () AS total_sequences, 20 AS seq_len, 20 AS n_features
FROM labelled WHERE event_index >= 19 GROUP BY security_label"""

SCAN_AUDIT_LOGS_SQL = f"""
SELECT log_file, eventID AS event_id, t AS event_time,
       CASE WHEN t IS NULL THEN 'bad_time' WHEN eventName IS NULL THEN 'missing_name'
            WHEN eventSource IS NULL THEN 'missing_source' END IS NULL AS record_ok,
       CASE WHEN t IS NULL THEN 'bad_time' WHEN eventName IS NULL THEN 'missing_name'
            WHEN eventSource IS NULL THEN 'missing_source' END AS problem
FROM (SELECT *, {EVENT_TIME_SQL} AS t FROM trail_records)"""

UNION_LOG_FILES_SQL = f"""
SELECT eventID AS event_id, log_file AS source_file, t AS event_time, CAST(year(t AT TIME ZONE 'UTC') AS INTEGER) AS file_year
FROM (SELECT *, {EVENT_TIME_SQL} AS t FROM trail_records)"""

DATASET_PROFILE_SQL = f"""
WITH u AS ({UNION_LOG_FILES_SQL})
SELECT 'file' AS level, source_file AS group_value, count(*) AS events, min(event_time) AS first_time,
       max(event_time) AS last_time FROM u GROUP BY source_file
UNION ALL
SELECT 'year', CAST(file_year AS VARCHAR), count(*), min(event_time), max(event_time) FROM u GROUP BY file_year
UNION ALL
SELECT 'all', NULL, count(*), min(event_time), max(event_time) FROM u"""

NORMALIZE_EVENTS_SQL = f"""
SELECT event_id, event_time, event_name, event_source, event_type, region, source_ip, user_agent, error_code,
       error_message, outcome, is_error, account_id, user_type, user_name, session_mfa, session_issuer_type, from_console,
       request_json, response_json, resources
FROM (
  SELECT eventID AS event_id, {EVENT_TIME_SQL} AS event_time, eventName AS event_name, eventSource AS event_source,
    eventType AS event_type, awsRegion AS region, sourceIPAddress AS source_ip, userAgent AS user_agent,
    errorCode AS error_code, errorMessage AS error_message, coalesce(errorCode, 'Success') AS outcome,
    CASE WHEN errorCode IS NULL THEN 0 ELSE 1 END AS is_error,
    coalesce(userIdentity.accountId, 'Unknown') AS account_id, coalesce(userIdentity.type, 'Unknown') AS user_type,
    coalesce(userIdentity.userName, 'Unknown') AS user_name,
    coalesce(userIdentity.sessionContext.attributes.mfaAuthenticated = 'true', false) AS session_mfa,
    userIdentity.sessionContext.sessionIssuer.type AS session_issuer_type,
    coalesce(sessionCredentialFromConsole = 'true', false) AS from_console,
    requestParameters AS request_json, responseElements AS response_json, resources, log_file
  FROM trail_records WHERE eventID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY eventID ORDER BY log_file DESC) = 1
)"""

FEATURE_TABLE_IO_SQL = LABELLED_EVENTS_SQL + """
SELECT event_id, event_time, user_name, error_rate, events_per_minute, security_label FROM labelled"""

RESULTS_SUMMARY_JOB_SQL = EXECUTIVE_SUMMARY_SQL
