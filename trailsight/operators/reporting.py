"""Summary tables over the labelled feature table and the training sequences.

A threat is an event whose security label is not ``Normal``. Every table is a grouped
aggregate with map-side partial aggregation, so hot users or hours never meet in one task
before their partial counts are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailsight.functions import rules


def is_threat(label: str = "security_label") -> Column:
    return F.col(label) != "Normal"


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Top ``k`` rows by ``order`` with a 1-based rank (a top-k report, so the limit is the feature)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def label_distribution(features: DataFrame) -> DataFrame:
    counts = features.groupBy("security_label").agg(F.count(F.lit(1)).alias("events"))
    total = F.sum("events").over(Window.partitionBy())
    return counts.select("security_label", "events", (F.lit(100.0) * F.col("events") / total).alias("percentage"))


def user_risk(features: DataFrame) -> DataFrame:
    return features.groupBy("user_name").agg(
        F.count_if(is_threat()).alias("threat_count"),
        F.coalesce(F.sum("is_error"), F.lit(0)).cast("long").alias("error_count"),
        F.avg("error_rate").alias("avg_error_rate"),
    )


def top_risk_users(features: DataFrame, k: int = 10) -> DataFrame:
    ranked = _ranked(user_risk(features), [F.col("threat_count").desc(), F.col("user_name").asc()], k)
    return ranked.select("rank", "user_name", "threat_count", "error_count", "avg_error_rate")


def hourly_threats(features: DataFrame) -> DataFrame:
    return features.where(is_threat()).groupBy("hour").agg(F.count(F.lit(1)).alias("threats"))


def peak_threat_hour(features: DataFrame) -> DataFrame:
    return hourly_threats(features).orderBy(F.col("threats").desc(), F.col("hour").asc()).limit(1)


def weekend_threats(features: DataFrame) -> DataFrame:
    threats = features.where(is_threat())
    return threats.agg(
        F.count_if(F.col("is_weekend") == 1).alias("weekend_threats"),
        F.count_if(F.col("is_weekend") == 0).alias("weekday_threats"),
    )


def top_threat_regions(features: DataFrame, k: int = 5) -> DataFrame:
    counts = (
        features.where(is_threat() & F.col("region").isNotNull())
        .groupBy("region").agg(F.count(F.lit(1)).alias("threats"))
    )
    return _ranked(counts, [F.col("threats").desc(), F.col("region").asc()], k).select("rank", "region", "threats")


def operation_mix(features: DataFrame) -> DataFrame:
    return features.groupBy("is_read_operation", "is_write_operation", "is_high_risk_operation").agg(
        F.count(F.lit(1)).alias("events")
    )


def label_crosstabs(features: DataFrame, dimensions: tuple[str, ...] = ("is_weekend", "is_business_hours")) -> DataFrame:
    """Label counts per flag value, zero-filled over every label seen in the input.

    One aggregation over (dimension, flag value, label) serves every dimension. The zero fill
    joins each (dimension, flag value) row, holding its label counts as a map, with that
    dimension's label set; both are bounded by the label vocabulary.
    """
    long = features.select(
        F.explode(F.array(*[
            F.struct(F.lit(d).alias("dimension"), F.col(d).cast("int").alias("flag_value")) for d in dimensions
        ])).alias("d"),
        "security_label",
    ).select("d.*", "security_label")
    counts = long.groupBy("dimension", "flag_value", "security_label").agg(F.count(F.lit(1)).alias("events"))
    labels = counts.groupBy("dimension").agg(F.collect_set("security_label").alias("labels"))
    per_value = counts.groupBy("dimension", "flag_value").agg(
        F.map_from_entries(F.collect_list(F.struct("security_label", "events"))).alias("m")
    )
    return (
        per_value.join(labels, "dimension")
        .select("dimension", "flag_value", "m", F.explode("labels").alias("security_label"))
        .select("dimension", "flag_value", "security_label",
                F.coalesce(F.col("m")[F.col("security_label")], F.lit(0)).cast("long").alias("events"))
    )


def executive_summary(features: DataFrame, heavy_threshold: int = 10, error_threshold: float = 0.5) -> DataFrame:
    """One row: totals, threat share, users, heavy-threat users and error figures.

    Aggregates per user first (partial aggregation keeps hot users cheap), then globally.
    """
    per_user = features.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_threat()).alias("threats"),
        F.sum("error_rate").alias("err_sum"),
        F.count("error_rate").alias("err_n"),
        F.max("error_rate").alias("err_max"),
    )
    agg = per_user.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_events"),
        F.coalesce(F.sum("threats"), F.lit(0)).cast("long").alias("threat_events"),
        F.count(F.lit(1)).alias("distinct_users"),
        F.count_if(F.col("threats") > heavy_threshold).alias("users_over_10_threats"),
        (F.sum("err_sum") / F.sum("err_n")).alias("mean_error_rate"),
        F.count_if(F.col("err_max") > error_threshold).alias("users_high_error"),
    )
    return agg.select(
        "total_events", "threat_events",
        F.when(F.col("total_events") > 0, F.lit(100.0) * F.col("threat_events") / F.col("total_events"))
        .otherwise(F.lit(0.0)).alias("threat_percentage"),
        "distinct_users", "users_over_10_threats", "mean_error_rate", "users_high_error",
    )


def feature_histograms(features: DataFrame, columns: tuple[str, ...] = ("error_rate", "events_per_minute"),
                       bins: int = 30) -> DataFrame:
    """Equal-width histograms from each feature's minimum to maximum, every bin listed.

    The per-feature range is a one-row aggregate broadcast to the scan. Bin membership uses the
    exact edge test ``lo + b*w <= v < lo + (b+1)*w`` (the last bin also holds the maximum).
    """
    long = features.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in columns
    ])).alias("x")).select("x.*").where(F.col("v").isNotNull())
    stats = long.groupBy("feature").agg(F.min("v").alias("mn"), F.max("v").alias("mx"))
    stats = stats.select(
        "feature",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    lo, w, v = F.col("lo"), F.col("w"), F.col("v")
    b0 = F.floor((v - lo) / w)
    b1 = F.when(v < lo + b0 * w, b0 - 1).when(v >= lo + (b0 + 1) * w, b0 + 1).otherwise(b0)
    binned = long.join(F.broadcast(stats), "feature").select(
        "feature", F.least(F.greatest(b1, F.lit(0)), F.lit(bins - 1)).cast("int").alias("bin")
    )
    counts = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("feature", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["feature", "bin"], "left").select(
        "feature", "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def monthly_label_trend(features: DataFrame) -> DataFrame:
    counts = features.groupBy(F.trunc(F.to_date("event_time"), "month").alias("month"), "security_label").agg(
        F.count(F.lit(1)).alias("events")
    )
    month_total = F.sum("events").over(Window.partitionBy("month"))
    return counts.select("month", "security_label", "events", (F.col("events") / month_total).alias("month_share"))


def sequence_distribution(sequences: DataFrame) -> DataFrame:
    counts = sequences.groupBy("label").agg(F.count(F.lit(1)).alias("sequences"))
    total = F.sum("sequences").over(Window.partitionBy())
    return counts.select(
        "label", "sequences", (F.lit(100.0) * F.col("sequences") / total).alias("percentage"),
        total.cast("long").alias("total_sequences"),
        F.lit(rules.SEQUENCE_LENGTH).alias("seq_len"), F.lit(rules.N_FEATURES).alias("n_features"),
    )
