"""Exported event-lookup pages: one row per exported event, lifted into the event schema.

A lookup page holds up to 50 event envelopes. Each envelope embeds the full audit record as
JSON text (``CloudTrailEvent``); its own top-level fields are sparse. Fields come from the
embedded record when it parses, and fall back to the envelope otherwise, so events with a
truncated or missing record are kept rather than dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailsight.functions.jsontext import is_json_object
from trailsight.sources.audit_records import RECORD_SCHEMA

LOOKUP_EVENT_COLUMNS = [
    "page_file", "event_id", "event_time", "event_name", "event_source", "region", "source_ip", "user_agent",
    "error_code", "account_id", "user_type", "user_name", "actor_name", "session_mfa", "mfa_authenticated",
    "session_issuer_type", "from_console", "request_json", "response_json", "resources", "parsed_ok",
]


def scan_lookup_events(pages: DataFrame) -> DataFrame:
    """One row per element of ``Events`` on every page; an event exported twice gives two rows."""
    e = pages.select("page_file", F.explode("Events").alias("e"))
    text = F.col("e.CloudTrailEvent")
    parsed = e.select(
        "page_file", "e",
        is_json_object(text).alias("parsed_ok"),
        F.from_json(text, RECORD_SCHEMA).alias("r"),
    )
    ok = F.col("parsed_ok")

    def embedded(field: str) -> Column:
        return F.when(ok, F.col("r")[field])

    def lifted(field: str, envelope: str) -> Column:
        return F.coalesce(embedded(field), F.col("e")[envelope])

    ident = embedded("userIdentity")
    user_name = F.coalesce(ident["userName"], F.lit("Unknown"))
    session_mfa = F.coalesce(ident["sessionContext"]["attributes"]["mfaAuthenticated"] == "true", F.lit(False))
    return parsed.select(
        "page_file",
        lifted("eventID", "EventId").alias("event_id"),
        F.col("e.EventTime").alias("event_time"),
        lifted("eventName", "EventName").alias("event_name"),
        lifted("eventSource", "EventSource").alias("event_source"),
        lifted("awsRegion", "AwsRegion").alias("region"),
        lifted("sourceIPAddress", "SourceIPAddress").alias("source_ip"),
        embedded("userAgent").alias("user_agent"),
        lifted("errorCode", "ErrorCode").alias("error_code"),
        F.coalesce(ident["accountId"], F.lit("Unknown")).alias("account_id"),
        F.coalesce(ident["type"], F.lit("Unknown")).alias("user_type"),
        user_name.alias("user_name"),
        F.coalesce(F.col("e.Username"), user_name).alias("actor_name"),
        session_mfa.alias("session_mfa"),
        (session_mfa | F.coalesce(F.col("e.mfaAuthenticated") == "true", F.lit(False))).alias("mfa_authenticated"),
        ident["sessionContext"]["sessionIssuer"]["type"].alias("session_issuer_type"),
        F.coalesce(embedded("sessionCredentialFromConsole") == "true", F.lit(False)).alias("from_console"),
        lifted("requestParameters", "RequestParameters").alias("request_json"),
        lifted("responseElements", "ResponseElements").alias("response_json"),
        F.col("e.Resources").alias("resources"),
        ok.alias("parsed_ok"),
    )


def detector_events(lookup_events: DataFrame) -> DataFrame:
    """One row per event id: the parsed copy if any, then the one on the greatest page file.

    Planned as a group limit, so each map task keeps one candidate per id before the shuffle.
    """
    w = Window.partitionBy("event_id").orderBy(F.col("parsed_ok").desc(), F.col("page_file").desc())
    return (
        lookup_events.where(F.col("event_id").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )
