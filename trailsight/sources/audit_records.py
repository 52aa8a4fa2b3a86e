"""Audit records: reading delivered log files and flattening them into the event schema.

A delivered log file holds one JSON document with a ``Records`` array. Each record is one API
call. :func:`read_log_files` turns such files into one row per record; the record table can
also come straight from Parquet. Everything downstream reads the flat event schema built by
:func:`normalize_events`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailsight.functions.timeparse import parse_event_time

_S = T.StringType()

USER_IDENTITY = T.StructType([
    T.StructField("type", _S), T.StructField("principalId", _S), T.StructField("arn", _S),
    T.StructField("accountId", _S), T.StructField("userName", _S), T.StructField("accessKeyId", _S),
    T.StructField("invokedBy", _S),
    T.StructField("sessionContext", T.StructType([
        T.StructField("attributes", T.StructType([
            T.StructField("mfaAuthenticated", _S), T.StructField("creationDate", _S)])),
        T.StructField("sessionIssuer", T.StructType([
            T.StructField("type", _S), T.StructField("userName", _S), T.StructField("arn", _S)])),
    ])),
])

# One audit record. Request and response objects are kept as raw JSON text.
RECORD_SCHEMA = T.StructType([
    T.StructField("eventID", _S), T.StructField("requestID", _S), T.StructField("eventTime", _S),
    T.StructField("eventName", _S), T.StructField("eventSource", _S), T.StructField("eventType", _S),
    T.StructField("awsRegion", _S), T.StructField("sourceIPAddress", _S), T.StructField("userAgent", _S),
    T.StructField("errorCode", _S), T.StructField("errorMessage", _S),
    T.StructField("userIdentity", USER_IDENTITY),
    T.StructField("sessionCredentialFromConsole", _S),
    T.StructField("requestParameters", _S), T.StructField("responseElements", _S),
    T.StructField("resources", T.ArrayType(_S)),
    T.StructField("recipientAccountId", _S),
])

LOG_FILE_SCHEMA = T.StructType([T.StructField("Records", T.ArrayType(RECORD_SCHEMA))])

# Columns of the normalized event table, in order.
EVENT_COLUMNS = [
    "event_id", "event_time", "event_name", "event_source", "event_type", "region", "source_ip",
    "user_agent", "error_code", "error_message", "outcome", "is_error", "account_id", "user_type",
    "user_name", "session_mfa", "session_issuer_type", "from_console", "request_json",
    "response_json", "resources",
]


def read_log_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read delivered JSON log files into one row per record, tagged with its file.

    Each file is one multi-line JSON document, so a file is read by one task; parallelism comes
    from the number of files. Records keep the fixed record schema; unknown keys are ignored.
    """
    raw = (
        spark.read.schema(LOG_FILE_SCHEMA)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .json(paths)
        .select(F.col("_metadata.file_path").alias("log_file"), F.explode("Records").alias("r"))
    )
    return raw.select("r.*", "log_file")


def scan_audit_logs(records: DataFrame) -> DataFrame:
    """Mark each record valid or invalid with the first problem found.

    One row per input row, repeats included. ``problem`` is ``bad_time`` when the time text
    does not parse, else ``missing_name`` / ``missing_source``; ``record_ok`` when none applies.
    """
    event_time = parse_event_time(F.col("eventTime"))
    problem = (
        F.when(event_time.isNull(), F.lit("bad_time"))
        .when(F.col("eventName").isNull(), F.lit("missing_name"))
        .when(F.col("eventSource").isNull(), F.lit("missing_source"))
    )
    return records.select(
        "log_file",
        F.col("eventID").alias("event_id"),
        event_time.alias("event_time"),
        problem.isNull().alias("record_ok"),
        problem.alias("problem"),
    )


def flatten_records(records: DataFrame, also: list[Column] | None = None) -> DataFrame:
    """Project raw records onto the event schema, without removing repeats; ``also`` adds columns of the raw record."""
    ident = F.col("userIdentity")
    error_code = F.col("errorCode")
    return records.select(
        F.col("eventID").alias("event_id"),
        parse_event_time(F.col("eventTime")).alias("event_time"),
        F.col("eventName").alias("event_name"),
        F.col("eventSource").alias("event_source"),
        F.col("eventType").alias("event_type"),
        F.col("awsRegion").alias("region"),
        F.col("sourceIPAddress").alias("source_ip"),
        F.col("userAgent").alias("user_agent"),
        error_code.alias("error_code"),
        F.col("errorMessage").alias("error_message"),
        F.coalesce(error_code, F.lit("Success")).alias("outcome"),
        error_code.isNotNull().cast("int").alias("is_error"),
        F.coalesce(ident["accountId"], F.lit("Unknown")).alias("account_id"),
        F.coalesce(ident["type"], F.lit("Unknown")).alias("user_type"),
        F.coalesce(ident["userName"], F.lit("Unknown")).alias("user_name"),
        F.coalesce(ident["sessionContext"]["attributes"]["mfaAuthenticated"] == "true", F.lit(False))
        .alias("session_mfa"),
        ident["sessionContext"]["sessionIssuer"]["type"].alias("session_issuer_type"),
        F.coalesce(F.col("sessionCredentialFromConsole") == "true", F.lit(False)).alias("from_console"),
        F.col("requestParameters").alias("request_json"),
        F.col("responseElements").alias("response_json"),
        F.col("resources"),
        F.col("log_file"),
        *(also or []),
    )


def normalize_events(records: DataFrame, also: list[Column] | None = None) -> DataFrame:
    """One event row per distinct ``eventID``, from its copy in the greatest ``log_file``.

    Exact repeats and redeliveries collapse to one row. Records are dealt by id before they are sorted,
    so that no task sorts a whole file of them, however large it is.
    ``event_time`` may be null here; consumers that need a time filter it. ``also`` adds columns of
    the chosen copy's raw record.
    """
    flat = flatten_records(records, also)
    w = Window.partitionBy("event_id").orderBy(F.col("log_file").desc())
    return (
        flat.where(F.col("event_id").isNotNull())
        .repartition("event_id")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn", "log_file")
    )


def timed_events(records: DataFrame) -> DataFrame:
    """Normalized events whose time parsed: the input of every feature job."""
    return normalize_events(records).where(F.col("event_time").isNotNull())


def union_log_files(records: DataFrame) -> DataFrame:
    """Tag every record with its file and the UTC year of its event; keeps all repeats."""
    event_time = parse_event_time(F.col("eventTime"))
    return records.select(
        F.col("eventID").alias("event_id"),
        F.col("log_file").alias("source_file"),
        event_time.alias("event_time"),
        F.year(event_time).alias("file_year"),
    )


def dataset_profile(tagged: DataFrame) -> DataFrame:
    """Event counts with first and last times per file, per year and overall.

    One aggregation with grouping sets, so the table is scanned once.
    """
    agg = (
        tagged.groupBy(F.col("source_file"), F.col("file_year"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    # Roll the file x year aggregate up: it is far smaller than the records.
    by_file = agg.groupBy("source_file").agg(
        F.sum("events").alias("events"), F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ).select(F.lit("file").alias("level"), F.col("source_file").alias("group_value"), "events", "first_time", "last_time")
    by_year = agg.groupBy("file_year").agg(
        F.sum("events").alias("events"), F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ).select(F.lit("year").alias("level"), F.col("file_year").cast("string").alias("group_value"), "events", "first_time", "last_time")
    overall = agg.agg(
        F.sum("events").alias("events"), F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ).select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("group_value"),
             F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"), "first_time", "last_time")
    return by_file.unionByName(by_year).unionByName(overall).select(
        "level", "group_value", F.col("events").cast("long").alias("events"), "first_time", "last_time"
    )
