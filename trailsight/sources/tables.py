"""Access to the input tables of a data folder, one Parquet file set per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ["trail_records", "lookup_pages", "stream_envelopes", "report_files", "holdout_scores", "model_classes"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
