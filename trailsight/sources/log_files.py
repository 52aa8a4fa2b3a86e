"""Loading of a list of delivered log files, with an account of every file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsight.functions.jsontext import is_json_document
from trailsight.functions.timeparse import parse_event_time
from trailsight.session import cut_lineage
from trailsight.sources.audit_records import LOG_FILE_SCHEMA


def plain_path(path: Column) -> Column:
    """Local paths are written with and without a scheme; both mean the same file."""
    return F.regexp_replace(path, "^file:/+", "/")


def load_log_files(spark: SparkSession, folder: str, listed: DataFrame, out: str) -> DataFrame:
    """Load the ``listed`` files (column ``path``) that lie under ``folder``; one row says what became of each.

    A file must be one complete JSON document with a ``Records`` list. Absent files are skipped, malformed ones go to ``out/quarantine``
    with the reason, and the records of all others to ``out/records`` with their file. Columns: path, status (loaded, missing or
    malformed), events, first_time, last_time. Raises FileNotFoundError if no listed file exists. Each file is read by one task as one text,
    so it may have up to 2 GB; one without a single byte is as good as missing.
    """
    wanted = listed.select(plain_path(F.col("path")).alias("path")).distinct()
    stored = spark.read.option("recursiveFileLookup", True).text(folder, wholetext=True)
    texts = stored.select(plain_path(F.col("_metadata.file_path")).alias("path"), "value").join(wanted, "path", "left_semi")
    read = cut_lineage(texts.select("path", is_json_document(F.col("value")).alias("whole"), "value"), "log-files")
    if read.isEmpty() and not wanted.isEmpty():
        raise FileNotFoundError(f"none of the listed log files exists under {folder}")

    reason = F.when(F.trim(F.col("value"), F.lit(" \t\r\n")) == "", "empty").otherwise("not one complete JSON document")
    read.where("NOT whole").select("path", reason.alias("reason")).write.mode("overwrite").parquet(f"{out}/quarantine")
    parsed = read.where("whole").select("path", F.explode(F.from_json("value", LOG_FILE_SCHEMA)["Records"]).alias("r"))
    parsed.select("r.*", F.col("path").alias("log_file")).write.mode("overwrite").parquet(f"{out}/records")

    time = parse_event_time(F.col("eventTime"))
    loaded = spark.read.parquet(f"{out}/records").groupBy(F.col("log_file").alias("path")).agg(
        F.count("*").alias("events"), F.min(time).alias("first_time"), F.max(time).alias("last_time"))
    status = F.when(F.col("whole"), "loaded").when(~F.col("whole"), "malformed").otherwise("missing")
    return wanted.join(read.select("path", "whole"), "path", "left").join(loaded, "path", "left").select(
        "path", status.alias("status"), F.coalesce("events", F.lit(0)).alias("events"), "first_time", "last_time")
