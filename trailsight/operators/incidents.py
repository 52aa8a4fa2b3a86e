"""Incidents: successive threat reports of an account, read as one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailsight.operators.dashboard import threat_label
from trailsight.sources import reports as rp


def incident_reports(report_files: DataFrame) -> DataFrame:
    """Every threat report with its account's last calm report before it and the first one after it.

    Threat reports between the same two calm ones are one incident. Reports are looked at month by month, and each month learns from a
    small table what lies before and after it, so that no task sees all reports of an account.
    """
    scanned = rp.scan_reports(report_files).where(F.col("parse_ok") & F.col("account_id").isNotNull() & F.col("analysis_time").isNotNull())
    at, threat = F.struct("analysis_time", "report_key"), F.coalesce("is_threat", F.lit(False))
    rows = scanned.select("account_id", F.trunc("analysis_time", "month").alias("month"), at.alias("at"), threat.alias("is_threat"),
                          F.when(~threat, at).alias("calm"), "confidence", threat_label().alias("threat_label"))
    months = Window.partitionBy("account_id").orderBy("month")
    around = rows.groupBy("account_id", "month").agg(F.max("calm").alias("latest"), F.min("calm").alias("earliest")).select(
        "account_id", "month", F.max("latest").over(months.rowsBetween(Window.unboundedPreceding, -1)).alias("month_before"),
        F.min("earliest").over(months.rowsBetween(1, Window.unboundedFollowing)).alias("month_after"),
    )
    here, back = Window.partitionBy("account_id", "month").orderBy("at"), Window.partitionBy("account_id", "month").orderBy(F.col("at").desc())
    near = rows.withColumns({"before": F.max("calm").over(here), "after": F.min("calm").over(back)}).where("is_threat")
    return near.join(around, ["account_id", "month"]).select(
        "account_id", "at", "confidence", "threat_label", F.coalesce("before", "month_before").alias("before"), F.coalesce("after", "month_after").alias("after"))


def threat_incidents(report_files: DataFrame) -> DataFrame:
    """One row per incident with its start, its end (null while it lasts), its peak, and what its reports found in all."""
    reports, key = incident_reports(report_files), ["account_id", "before"]
    incidents = reports.groupBy(*key).agg(
        F.min("at").alias("opened"), F.min("after").alias("closed"), F.count("*").alias("reports"), F.max("confidence").alias("peak_confidence"),
        F.array_sort(F.collect_set("threat_label")).alias("threat_labels"),
    )
    found = rp.report_findings(report_files).select("report_key", F.nullif("event_id", F.lit("")).alias("event_id"), F.nullif("username", F.lit("")).alias("username"))
    distinct = found.join(reports.select(F.col("at.report_key").alias("report_key"), *key), "report_key").groupBy(*key).agg(
        F.count_distinct("event_id").alias("findings"), F.count_distinct("username").alias("flagged_users"))
    same = (incidents["account_id"] == distinct["account_id"]) & incidents["before"].eqNullSafe(distinct["before"])
    return incidents.join(distinct, same, "left").select(
        incidents["account_id"], F.col("opened.report_key").alias("first_report"), F.col("opened.analysis_time").alias("opened_time"),
        F.col("closed.analysis_time").alias("closed_time"), "reports", "peak_confidence", "threat_labels",
        F.coalesce("findings", F.lit(0)).alias("findings"), F.coalesce("flagged_users", F.lit(0)).alias("flagged_users"),
    )
