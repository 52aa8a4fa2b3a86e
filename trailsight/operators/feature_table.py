"""The labelled feature table: one row per timed event with every training feature and label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailsight.operators.features import agent_columns, network_columns, operation_columns, time_columns
from trailsight.operators.rolling import DEFAULT_CHUNK_ROWS, ROLLING_COLUMNS, rolling_behavior, security_label

EVENT_PART = [
    "event_id", "event_time", "event_name", "event_source", "event_type", "region", "source_ip",
    "user_agent", "error_code", "error_message", "is_error", "user_type", "user_name", "account_id",
]
PER_EVENT_PART = [
    "hour", "day_of_week", "is_weekend", "is_business_hours", "is_internal_ip", "is_aws_service",
    "is_read_operation", "is_write_operation", "is_high_risk_operation", "user_agent_category",
    "is_automated",
]
FEATURE_TABLE_COLUMNS = EVENT_PART + PER_EVENT_PART + ROLLING_COLUMNS + ["security_label"]

FEATURE_TABLE_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()), T.StructField("event_time", T.TimestampType()),
    *[T.StructField(c, T.StringType()) for c in ["event_name", "event_source", "event_type", "region",
                                                  "source_ip", "user_agent", "error_code", "error_message"]],
    T.StructField("is_error", T.IntegerType()),
    *[T.StructField(c, T.StringType()) for c in ["user_type", "user_name", "account_id"]],
    *[T.StructField(c, T.IntegerType()) for c in ["hour", "day_of_week", "is_weekend", "is_business_hours"]],
    T.StructField("is_internal_ip", T.BooleanType()),
    *[T.StructField(c, T.IntegerType()) for c in ["is_aws_service", "is_read_operation", "is_write_operation",
                                                   "is_high_risk_operation"]],
    T.StructField("user_agent_category", T.StringType()), T.StructField("is_automated", T.IntegerType()),
    T.StructField("event_index", T.IntegerType()), T.StructField("window_size", T.IntegerType()),
    T.StructField("error_rate", T.DoubleType()),
    *[T.StructField(c, T.IntegerType()) for c in ["unique_regions", "unique_services", "unique_operations"]],
    T.StructField("read_write_ratio", T.DoubleType()), T.StructField("high_risk_count", T.IntegerType()),
    T.StructField("time_span_minutes", T.DoubleType()), T.StructField("events_per_minute", T.DoubleType()),
    T.StructField("security_label", T.StringType()),
])


def feature_table(events: DataFrame, key: str = "user_name", chunk_rows: int = DEFAULT_CHUNK_ROWS,
                  rate_limit: float = 10.0, also: tuple[str, ...] = ()) -> DataFrame:
    """Label every timed event from its rolling behaviour; raw rates, never z-scores. The columns ``also`` of the events stay.

    Features that need no other event are added after the windows, which then move and sort fewer columns.
    """
    rolled = rolling_behavior(events.select(*EVENT_PART, *also, *operation_columns()), key=key, chunk_rows=chunk_rows)
    rows = rolled.select("*", *time_columns(), *network_columns(), *agent_columns())
    return rows.select(*EVENT_PART, *PER_EVENT_PART, *ROLLING_COLUMNS, security_label(rate_limit).alias("security_label"), *also)
