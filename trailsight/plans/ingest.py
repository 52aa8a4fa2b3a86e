"""Table-producing jobs: the event table, the labelled feature table and lookup merges.

Every job writes under a location it is given (by default under the shared folder), reruns
replace what an earlier run of the same job wrote for the same partitions, and results are
read back from storage so callers see exactly what was published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailsight.functions.timeparse import parse_event_time
from trailsight.operators.feature_table import FEATURE_TABLE_SCHEMA, feature_table
from trailsight.session import cut_lineage, ensure_utc, job_dir
from trailsight.sources import audit_records as ar
from trailsight.sources import lookup
from trailsight.sources.tables import load

EVENT_TABLE_COLUMNS = ["event_id", "event_time", "event_date", *ar.EVENT_COLUMNS[2:]]


def _dynamic_overwrite(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def _by_date(df: DataFrame) -> DataFrame:
    """Cluster rows by date for a date-partitioned write.

    A rebalance lets adaptive execution split a busy day over several tasks and merge quiet
    days, so files are neither tiny nor one per task and date.
    """
    return df.hint("rebalance", "event_date")


def ingest_records(records: DataFrame, out: str) -> DataFrame:
    """Validate records, quarantine unparseable times and publish one row per event id.

    The event table is partitioned by ``event_date`` and replaced as a whole, so reruns and
    resumed runs converge on one clean run.
    """
    spark = records.sparkSession
    ensure_utc(spark)
    quarantine = records.where(parse_event_time(F.col("eventTime")).isNull()).select(
        F.col("eventID").alias("event_id"), "log_file", F.col("eventTime").alias("raw_event_time"),
        F.lit("bad_time").alias("reason"),
    )
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    events = ar.timed_events(records).withColumn("event_date", F.to_date("event_time"))
    # The whole input is re-read, so the whole table is replaced: a rerun also drops rows that a
    # lookup merge added since, and the table equals one clean run.
    (_by_date(events.select(*EVENT_TABLE_COLUMNS))
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("event_date").parquet(f"{out}/events"))
    return read_event_table(spark, f"{out}/events")


def read_event_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where("event_id is not null").select(*EVENT_TABLE_COLUMNS)


def ingest_trail_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole ingest job: records to the normalized, date-partitioned event table."""
    return ingest_records(load(spark, data_dir, "trail_records"), job_dir(spark, "ingest", data_dir))


def publish_feature_table(events: DataFrame, out: str) -> DataFrame:
    """Build the labelled feature table from the event table and publish it as Parquet."""
    spark = events.sparkSession
    feature_table(events).write.mode("overwrite").parquet(out)
    return spark.read.schema(FEATURE_TABLE_SCHEMA).parquet(out)


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, then build and publish the labelled feature table from the event table."""
    events = ingest_records(load(spark, data_dir, "trail_records"), job_dir(spark, "feature-events", data_dir))
    return publish_feature_table(events, job_dir(spark, "features", data_dir))


UPSERT_COLUMNS = [
    "event_id", "event_time", "event_date", "event_name", "event_source", "region", "source_ip", "error_code",
    "outcome", "is_error", "account_id", "user_name",
]
_SOURCE_FIELDS = ["event_time", "event_name", "event_source", "region", "source_ip", "user_agent", "error_code",
                  "account_id", "user_type", "user_name", "session_mfa", "session_issuer_type", "from_console",
                  "request_json", "response_json", "resources"]


def merge_lookup_events(target: DataFrame, lookup_events: DataFrame) -> DataFrame:
    """Event table rows merged with lookup events keyed by event id (source wins).

    The source keeps one row per id (parsed copy first, then the greatest page file); columns
    the lookup lacks come from the target row when it exists.
    """
    w = Window.partitionBy("event_id").orderBy(F.col("parsed_ok").desc(), F.col("page_file").desc())
    source = (
        lookup_events.where(F.col("event_id").isNotNull() & F.col("event_time").isNotNull())
        .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
        .select("event_id", *_SOURCE_FIELDS)
    )
    kept = target.join(source.select("event_id"), "event_id", "left_anti")
    code = F.col("error_code")
    updated = source.join(target.select("event_id", "event_type", "error_message"), "event_id", "left").select(
        "event_id", "event_time", F.to_date("event_time").alias("event_date"), "event_name", "event_source",
        "event_type", "region", "source_ip", "user_agent", code.alias("error_code"), "error_message",
        F.coalesce(code, F.lit("Success")).alias("outcome"), code.isNotNull().cast("int").alias("is_error"),
        "account_id", "user_type", "user_name", "session_mfa", "session_issuer_type", "from_console",
        "request_json", "response_json", "resources",
    )
    return kept.select(*EVENT_TABLE_COLUMNS).unionByName(updated.select(*EVENT_TABLE_COLUMNS))


def upsert_into_event_table(spark: SparkSession, table_path: str, lookup_events: DataFrame) -> DataFrame:
    """Merge lookup events into the written event table; a rerun with the same pages is a no-op.

    Only the dates that hold a merged id, before or after, are read in full and rewritten. A date whose
    last event moved elsewhere gets one row without an id, which readers of the table skip.
    """
    _dynamic_overwrite(spark)
    target = read_event_table(spark, table_path)
    merged_ids = lookup_events.where(F.col("event_id").isNotNull() & F.col("event_time").isNotNull())
    before = target.select("event_id", "event_date").join(merged_ids.select("event_id"), "event_id", "left_semi")
    touched = cut_lineage(
        before.select("event_date").unionByName(merged_ids.select(F.to_date("event_time").alias("event_date"))).distinct(), "touched-dates"
    )
    merged = cut_lineage(merge_lookup_events(target.join(touched, "event_date", "left_semi"), lookup_events), "merged-events")
    emptied = touched.join(merged.select("event_date").distinct(), "event_date", "left_anti")
    rows = merged.unionByName(emptied, allowMissingColumns=True)
    _by_date(rows).write.mode("overwrite").partitionBy("event_date").parquet(table_path)
    return read_event_table(spark, table_path)


def upsert_lookup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the records, then merge the exported lookup events into the event table."""
    out = job_dir(spark, "lookup-merge", data_dir)
    ingest_records(load(spark, data_dir, "trail_records"), out)
    pages = lookup.scan_lookup_events(load(spark, data_dir, "lookup_pages"))
    return upsert_into_event_table(spark, f"{out}/events", pages).select(*UPSERT_COLUMNS)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables stating what the ingest job publishes; the tests compare it.

def _ingest_sql() -> str:
    from trailsight.plans.training_data import NORMALIZE_EVENTS_SQL

    return f"""
SELECT event_id, event_time, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, event_name, event_source,
       event_type, region, source_ip, user_agent, error_code, error_message, outcome, is_error, account_id, user_type,
       user_name, session_mfa, session_issuer_type, from_console, request_json, response_json, resources
FROM ({NORMALIZE_EVENTS_SQL}) WHERE event_time IS NOT NULL"""


INGEST_TRAIL_LOGS_SQL = _ingest_sql()


def _upsert_sql() -> str:
    from trailsight.plans.detection import LOOKUP_EVENTS_SQL

    return LOOKUP_EVENTS_SQL + f""",
source AS (
  SELECT * FROM lookup_events WHERE event_id IS NOT NULL AND event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY parsed_ok DESC, page_file DESC) = 1
),
target AS ({INGEST_TRAIL_LOGS_SQL})
SELECT event_id, event_time, event_date, event_name, event_source, region, source_ip, error_code, outcome, is_error,
       account_id, user_name
FROM target WHERE event_id NOT IN (SELECT event_id FROM source)
UNION ALL
SELECT event_id, event_time, CAST(event_time AT TIME ZONE 'UTC' AS DATE), event_name, event_source, region, source_ip,
       error_code, coalesce(error_code, 'Success'), CASE WHEN error_code IS NULL THEN 0 ELSE 1 END, account_id, user_name
FROM source"""


UPSERT_LOOKUP_EVENTS_SQL = _upsert_sql()
