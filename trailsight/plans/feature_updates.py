"""Keep a stored feature table up to date with newly delivered log files.

The table lies under one folder: ``rows`` by month of the event, ``files`` that it has taken in, and the latest update as ``pending``
rows and files with its ``changes``. An event's features depend on its user's events before it. So an update computes anew, for each
user with new, moved or lost events, the rows from the first of these on, and rewrites only months that hold such rows.

An update is written in full before the table changes. If it stops there, the next run finishes it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailsight.functions import rules
from trailsight.operators.feature_table import EVENT_PART, FEATURE_TABLE_COLUMNS, FEATURE_TABLE_SCHEMA, feature_table
from trailsight.plans.training_data import records
from trailsight.session import cut_lineage, job_dir
from trailsight.sources import audit_records as ar

#: with each row, the log file of the copy that it comes from; events without a time are kept with it too, but are no feature rows
STORED = T.StructType([*FEATURE_TABLE_SCHEMA, T.StructField("copy", T.StringType()), T.StructField("month", T.StringType())])
FILES = T.StructType([T.StructField("log_file", T.StringType())])


def _copies(delivered: DataFrame) -> DataFrame:
    return cut_lineage(ar.normalize_events(delivered, also=[F.col("log_file").alias("copy")]).select(*EVENT_PART, "copy"), "copies")


def _by_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("month", F.coalesce(F.date_format("event_time", "yyyy-MM"), F.lit("none")))


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(f"{path}/rows").where(F.col("event_id").isNotNull())


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """The stored feature table."""
    return _stored(spark, path).where(F.col("event_time").isNotNull()).select(*FEATURE_TABLE_COLUMNS)


def store_features(delivered: DataFrame, path: str) -> None:
    """Build the feature table of the delivered records under ``path``, in place of one that is there."""
    spark, copies, timed = delivered.sparkSession, _copies(delivered), F.col("event_time").isNotNull()
    rows = feature_table(copies.where(timed), also=("copy",)).unionByName(copies.where(~timed), allowMissingColumns=True)
    spark.createDataFrame([], FILES).write.mode("overwrite").parquet(f"{path}/pending/files")
    _by_month(rows).hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(f"{path}/rows")
    delivered.select("log_file").distinct().write.mode("overwrite").parquet(f"{path}/files")


def _finish(spark: SparkSession, path: str) -> DataFrame:
    """Bring the pending update into the table, and return its changes. Doing so twice is harmless."""
    pending = spark.read.schema(STORED).parquet(f"{path}/pending/rows")
    pending.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{path}/rows")
    spark.read.schema(FILES).parquet(f"{path}/pending/files").write.mode("append").parquet(f"{path}/files")
    return cut_lineage(spark.read.parquet(f"{path}/changes"), "changes")


def update_features(delivered: DataFrame, path: str) -> DataFrame:
    """Take the records of files that the table under ``path`` hasn't seen into it, and return a row for each event whose row differs.

    ``delivered`` may hold files that were taken in before. After an update that was stopped, this run finishes it and returns its
    changes; files delivered since then wait for the next run.
    """
    spark = delivered.sparkSession
    seen = spark.read.schema(FILES).parquet(f"{path}/files")
    if not spark.read.schema(FILES).parquet(f"{path}/pending/files").join(seen, "log_file", "left_anti").isEmpty():
        return _finish(spark, path)

    unseen = delivered.join(seen.distinct(), "log_file", "left_anti")
    stored, timed = _stored(spark, path), F.col("event_time").isNotNull()
    known = stored.select("event_id", F.struct("user_name", "event_time", "month", "copy").alias("known"))
    newer = cut_lineage(_copies(unseen).join(known, "event_id", "left").where(F.col("known").isNull() | (F.col("copy") > F.col("known.copy"))), "newer-copies")

    # from when on each user's rows may differ, and the first row that their windows reach back to
    moments = newer.select("user_name", "event_time").unionByName(newer.select("known.user_name", "known.event_time")).where(timed)
    since = cut_lineage(moments.groupBy("user_name").agg(F.min("event_time").alias("since")), "since")
    earlier = F.coalesce(F.max(F.when(F.col("event_time") < F.col("since"), F.col("event_index"))) + 1, F.lit(0))
    starts = cut_lineage(since.join(stored.where(timed).select("user_name", "event_time", "event_index"), "user_name", "left").groupBy("user_name", "since").agg(
        F.greatest(earlier - (rules.ROLLING_ROWS - 1), F.lit(0)).alias("first_row")), "starts")
    reached = cut_lineage(stored.where(timed).join(starts, "user_name").where(F.col("event_index") >= F.col("first_row")).select(*stored.columns, "since"), "reached")

    events = reached.join(newer, "event_id", "left_anti").select(*EVENT_PART, "copy").unionByName(newer.where(timed).select(*EVENT_PART, "copy"))
    again = feature_table(cut_lineage(events, "events"), also=("copy",)).join(starts, "user_name").where(F.col("event_time") >= F.col("since"))
    after = cut_lineage(_by_month(again.withColumn("event_index", F.col("event_index") + F.col("first_row"))).select(*stored.columns), "after")
    before = reached.where(F.col("event_time") >= F.col("since")).select(*stored.columns)
    _changes(before, after).write.mode("overwrite").parquet(f"{path}/changes")

    rows = after.unionByName(_by_month(newer.where(~timed).drop("known")), allowMissingColumns=True)
    touched = [before.select("month"), rows.select("month"), newer.where(F.col("known").isNotNull()).select("known.month")]
    months = cut_lineage(reduce(DataFrame.unionByName, touched).distinct(), "months")
    replaced = reduce(DataFrame.unionByName, [part.select("event_id") for part in (before, after, newer)])
    kept = stored.where(F.col("month").isin([r.month for r in months.collect()])).join(replaced, "event_id", "left_anti")
    # a row without an id for each month, so that a month that lost all its events is overwritten too
    kept.unionByName(rows).unionByName(months, allowMissingColumns=True).write.mode("overwrite").parquet(f"{path}/pending/rows")
    unseen.select("log_file").distinct().write.mode("overwrite").parquet(f"{path}/pending/files")
    return _finish(spark, path)


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Events whose feature row was added, removed or changed, with the label before and after."""
    old, new = (rows.select("event_id", F.struct(*FEATURE_TABLE_COLUMNS).alias(name)) for name, rows in (("old", before), ("new", after)))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return old.join(new, "event_id", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "event_id", change.alias("change"), *[F.when(F.col("new").isNull(), F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c) for c in ("user_name", "event_time")],
        F.col("old.security_label").alias("previous_label"), F.col("new.security_label").alias("security_label"),
    )


def refresh_feature_table(spark: SparkSession, data_dir: str, new_from: str = "2020/05/01") -> DataFrame:
    """Store the feature table of the files delivered before ``new_from``, then update it with all others; list what changed.

    A file's delivery date is the first between slashes in its name; a file without one is new.
    """
    delivered, path = records(spark, data_dir), job_dir(spark, "feature-updates", data_dir)
    date = F.regexp_extract("log_file", r"/(\d{4}/\d{2}/\d{2})/", 1)
    store_features(delivered.where((date != "") & (date < new_from)), path)
    return update_features(delivered, path)
