"""The whole detector run: verdicts plus stored reports and an event archive.

A run is named by its analysis time, so rerunning the same analysis replaces that run's report
and archive partitions instead of adding copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsight.functions import rules
from trailsight.functions.timeparse import parse_iso_instant
from trailsight.operators import detection as det
from trailsight.operators.verdicts import Detection
from trailsight.plans.detection import DEFAULT_AS_OF, VERDICT_COLUMNS, run_detection
from trailsight.session import job_dir
from trailsight.sources.reports import CATEGORIES, REPORT_SCHEMA

ARCHIVE_COLUMNS = [
    "event_id", "event_time", "event_name", "event_source", "username", "user_identity_type", "source_ip", "region",
    "error_code", "request_json", "response_json", "resources", "account_id", "run_total_events",
]


def run_name(as_of: dt.datetime) -> str:
    return "run-" + as_of.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def _iso(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ssxxx")


def _plain(ts: dt.datetime) -> str:
    return ts.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")


def build_reports(d: Detection, as_of: dt.datetime, days: float, sources: list[str], run_id: str,
                  threshold: float = rules.DETECTOR_THRESHOLD) -> DataFrame:
    """One nested report row per scope of the run (scope is the account)."""
    scope = "account_id"
    findings = det.event_findings(d.lookback).select(
        scope, "category", "event_time", "event_id",
        F.struct(
            F.col("event_name").alias("EventName"), _iso(F.col("event_time")).alias("EventTime"),
            F.col("event_id").alias("EventId"), F.col("error_code").alias("ErrorCode"),
            F.col("username").alias("Username"),
            F.coalesce(F.col("finding_type"), F.initcap(F.replace(F.col("category"), F.lit("_"), F.lit(" "))))
            .alias("Type"),
        ).alias("f"),
    )
    lists = findings.groupBy(scope).agg(*[
        F.array_sort(F.collect_list(F.when(F.col("category") == c, F.struct("event_time", "event_id", "f"))))
        .alias(c) for c in CATEGORIES
    ]).select(scope, *[F.transform(F.col(c), lambda x: x["f"]).alias(c) for c in CATEGORIES])
    by_source = d.by_source.groupBy(scope).agg(
        F.map_from_entries(F.collect_list(F.struct("event_source", "events"))).alias("events_by_source"))
    start, end, span_days = det.lookback_bounds(as_of, days)
    empty_findings = F.array().cast("array<struct<EventName:string,EventTime:string,EventId:string,"
                                    "ErrorCode:string,Username:string,Type:string>>")
    ctx = d.context
    rows_ = (
        d.verdicts.join(by_source, scope, "left").join(lists, scope, "left").join(ctx, scope, "left")
        .join(d.summary.select(scope, "malicious_percentage"), scope, "left")
    )
    has_events = F.col("total_events") > 0
    report = F.struct(
        F.lit(_plain(as_of)).alias("analysis_timestamp"),
        F.struct(F.col(scope).alias("account_id"), F.lit(None).cast("string").alias("user_arn"),
                 F.lit(None).cast("string").alias("user_id"), F.lit(None).cast("string").alias("error"))
        .alias("account_info"),
        F.struct(F.lit(float(span_days)).alias("time_range_days"), F.coalesce("threshold", F.lit(threshold)).alias("threat_threshold"),
                 F.array(*[F.lit(s) for s in sources]).alias("event_sources"),
                 F.lit(True).alias("save_all_events")).alias("configuration"),
        F.struct(
            F.col("total_events").alias("total_events"),
            F.coalesce(F.col("events_by_source"), F.create_map().cast("map<string,bigint>")).alias("events_by_source"),
            F.struct(F.lit(float(span_days)).alias("days_analyzed"), F.lit(_plain(start)).alias("start_time"),
                     F.lit(_plain(end)).alias("end_time")).alias("time_range"),
        ).alias("summary"),
        F.struct(
            F.col("threat_type"), F.col("confidence"), F.coalesce("raw_confidence", "confidence").alias("raw_confidence"),
            F.col("is_threat"), F.col("risk_level"), F.col("predicted_class"),
            F.coalesce("threshold", F.lit(threshold)).alias("threshold_used"), "risk_factors",
            F.when(has_events, F.struct(
                "trust_signals", "risk_signals", "trust_score", "risk_score", "business_hours_activity",
                "off_hours_activity", "mfa_authenticated_events", "cloudshell_events")).alias("context_analysis"),
            F.struct(
                *[F.coalesce(F.col(c), empty_findings).alias(c) for c in CATEGORIES],
                F.col("total_malicious"), F.col("total_events"),
                F.coalesce(F.col("malicious_percentage"), F.lit(0.0)).alias("malicious_percentage"),
            ).alias("malicious_events_breakdown"),
            F.col("prediction_method").alias("model_type"), F.col("prediction_method"),
            F.col("total_events").alias("events_analyzed"), F.col("reason"),
        ).alias("threat_analysis"),
    )
    return rows_.select(F.lit(run_id).alias("run_id"), report.alias("r")).select("run_id", "r.*")


def archive_rows(d: Detection, run_id: str) -> DataFrame:
    """Twelve fields of every look-back event with the account and its archived event count."""
    ev = d.lookback
    counts = ev.groupBy("account_id").agg(F.count(F.lit(1)).alias("run_total_events"))
    return ev.join(counts, "account_id").select(
        "event_id", "event_time", "event_name", "event_source", F.col("actor_name").alias("username"),
        F.col("user_type").alias("user_identity_type"), "source_ip", "region", "error_code", "request_json",
        "response_json", "resources", "account_id", "run_total_events", F.lit(run_id).alias("run_id"),
    )


def store_run(d: Detection, out: str, as_of: dt.datetime, days: float, sources: list[str]) -> str:
    """Write the run's reports (JSON) and archive (Parquet), each partitioned by run."""
    spark = d.verdicts.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    run_id = run_name(as_of)
    build_reports(d, as_of, days, sources, run_id).write.mode("overwrite").partitionBy("run_id").json(f"{out}/reports")
    archive_rows(d, run_id).write.mode("overwrite").partitionBy("run_id").parquet(f"{out}/archive")
    return run_id


def read_reports(spark: SparkSession, out: str, run_id: str) -> DataFrame:
    """The stored reports of one run, flattened to their headline fields."""
    r = spark.read.schema(REPORT_SCHEMA).json(f"{out}/reports/run_id={run_id}")
    ta = F.col("threat_analysis")
    return r.select(
        F.lit(run_id).alias("run_id"), F.col("account_info.account_id").alias("account_id"),
        parse_iso_instant(F.col("analysis_timestamp")).alias("analysis_time"),
        F.col("summary.time_range.days_analyzed").alias("days_analyzed"),
        parse_iso_instant(F.col("summary.time_range.start_time")).alias("start_time"),
        parse_iso_instant(F.col("summary.time_range.end_time")).alias("end_time"),
        F.col("configuration.threat_threshold").alias("threshold"),
        F.col("summary.total_events").alias("total_events"),
        F.col("summary.events_by_source").alias("events_by_source"),
        ta["threat_type"].alias("threat_type"), ta["confidence"].alias("confidence"),
        ta["risk_level"].alias("risk_level"), ta["is_threat"].alias("is_threat"),
        ta["malicious_events_breakdown"]["total_malicious"].alias("total_malicious"),
    )


def read_archive(spark: SparkSession, out: str, run_id: str) -> DataFrame:
    return spark.read.parquet(f"{out}/archive/run_id={run_id}").select(*ARCHIVE_COLUMNS)


def detector_job(spark: SparkSession, data_dir: str, out: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF,
                 days: float = rules.DEFAULT_LOOKBACK_DAYS, sources: list[str] | None = None, **model):
    """Run the detector, store reports and archive; returns (verdicts, out, run_id).

    ``model`` passes a scorer, its class table and version, and the time zone to :func:`run_detection`.
    """
    sources = sources or rules.DEFAULT_SOURCES
    out = out or job_dir(spark, "detector", data_dir)
    d = run_detection(spark, data_dir, as_of=as_of, days=days, sources=sources, **model)
    run_id = store_run(d, out, as_of, days, sources)
    return d.verdicts, out, run_id


def detect_threats_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole detector job; returns the verdict of every account."""
    verdicts, _, _ = detector_job(spark, data_dir)
    return verdicts.select(*VERDICT_COLUMNS)


def write_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector and read back the stored report of every account."""
    _, out, run_id = detector_job(spark, data_dir)
    return read_reports(spark, out, run_id)


def archive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector and read back the archive of its look-back events."""
    _, out, run_id = detector_job(spark, data_dir)
    return read_archive(spark, out, run_id)



# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables stating what the stored run holds at the default analysis time.

def _run_sql() -> tuple[str, str]:
    from trailsight.plans.detection import DETECT_THREATS_SQL, DETECTOR_EVENTS_SQL

    archive = DETECTOR_EVENTS_SQL + """
SELECT event_id, event_time, event_name, event_source, actor_name AS username, user_type AS user_identity_type,
       source_ip, region, error_code, request_json, response_json, resources, account_id,
       count(*) OVER (PARTITION BY account_id) AS run_total_events
FROM lookback"""
    verdicts = DETECT_THREATS_SQL.split("\nSELECT a.account_id,")[0]
    select = "SELECT a.account_id," + DETECT_THREATS_SQL.split("\nSELECT a.account_id,")[1]
    reports = verdicts + f""",
verdicts AS ({select}),
by_source AS (
  SELECT a.account_id, map_from_entries(list(struct_pack(k := s.event_source, v := (
           SELECT count(*) FROM lookback l WHERE l.account_id = a.account_id AND l.event_source = s.event_source))
         ORDER BY s.i)) AS m
  FROM (SELECT DISTINCT account_id FROM lookback) a,
       (VALUES (0, 'iam.amazonaws.com'), (1, 'sts.amazonaws.com'), (2, 'ec2.amazonaws.com')) s(i, event_source)
  GROUP BY a.account_id
)
SELECT 'run-20210101T000000Z' AS run_id, v.account_id, TIMESTAMPTZ '2021-01-01 00:00:00+00' AS analysis_time,
       7.0 AS days_analyzed, TIMESTAMPTZ '2020-12-25 00:00:00+00' AS start_time,
       TIMESTAMPTZ '2021-01-01 00:00:00+00' AS end_time, 0.88 AS threshold, v.total_events,
       coalesce(b.m, MAP {{}}::MAP(VARCHAR, BIGINT)) AS events_by_source, v.threat_type, v.confidence, v.risk_level,
       v.is_threat, v.total_malicious
FROM verdicts v LEFT JOIN by_source b USING (account_id)"""
    return archive, reports


ARCHIVE_EVENTS_SQL, WRITE_REPORTS_SQL = _run_sql()


def _verdicts_sql() -> str:
    from trailsight.plans.detection import DETECT_THREATS_SQL

    return DETECT_THREATS_SQL


# The run returns the verdicts of every account, as the detector states them.
DETECT_THREATS_RUN_SQL = _verdicts_sql()
