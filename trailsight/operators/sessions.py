"""Users' sessions, with two signs of an attack: rapid calls, and sweeps over users, roles and policies.

No task sees all events of a user: calls are counted by instant, then looked at hour by hour, and sessions are cut in a
table with a row per user, minute and region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SWEEP = ["ListUsers", "ListRoles", "ListPolicies"]
MINUTE, HOUR = 60_000_000, 3_600_000_000


def user_sessions(events: DataFrame, pause_minutes: int = 30, rapid_calls: int = 10) -> DataFrame:
    """One row per session; a new one begins after more than ``pause_minutes`` (one or more) without an event of the user.

    ``peak_calls`` is the most events within 60 seconds. Events without a time belong to no session.
    """
    if pause_minutes < 1:
        raise ValueError("a pause shorter than a minute would cut the minute in which calls are counted")
    instants = events.where(F.col("event_time").isNotNull()).groupBy("user_name", F.unix_micros("event_time").alias("at"), "region").agg(
        F.count("*").alias("events"), F.sum("is_error").alias("errors"), F.min("event_id").alias("event_id"),
        *[F.coalesce(F.bool_or(F.col("event_name") == name), F.lit(False)).alias(name) for name in SWEEP],
    )
    # calls within a minute of an hour's last ones also count there
    hours = F.array_distinct(F.array(F.floor(F.col("at") / HOUR), F.floor((F.col("at") - MINUTE + 1) / HOUR)))
    in_hour = Window.partitionBy("user_name", "hour").orderBy("at")
    until = F.sum("events").over(in_hour.rangeBetween(Window.unboundedPreceding, MINUTE - 1))
    before = F.coalesce(F.sum("events").over(in_hour.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = instants.withColumn("hour", F.explode(hours)).withColumn("calls", until - before).where(F.col("hour") == F.floor(F.col("at") / HOUR))

    minutes = counted.groupBy("user_name", "hour", F.floor(F.col("at") / MINUTE).alias("minute"), "region").agg(
        F.min(F.struct("at", "event_id")).alias("first"), F.max("at").alias("last"), F.sum("events").alias("events"), F.sum("errors").alias("errors"),
        F.max("calls").alias("calls"), *[F.bool_or(name).alias(name) for name in SWEEP],
    )
    of_user = Window.partitionBy("user_name").orderBy("minute")
    pause = F.min("first.at").over(of_user.rangeBetween(0, 0)) - F.max("last").over(of_user.rangeBetween(Window.unboundedPreceding, -1))
    begins = minutes.withColumn("begins", F.when(pause.isNull() | (pause > pause_minutes * MINUTE), F.col("minute")))
    sessions = begins.withColumn("session", F.max("begins").over(of_user)).groupBy("user_name", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"), F.sum("errors").alias("errors"),
        F.max("calls").alias("calls"), *[F.bool_or(name).alias(name) for name in SWEEP], F.size(F.collect_set("region")).cast("long").alias("regions"),
    )
    return sessions.select(
        F.col("first.event_id").alias("session_id"), "user_name", F.timestamp_micros("first.at").alias("start_time"), F.timestamp_micros("last").alias("end_time"),
        "events", "errors", "regions", F.col("calls").alias("peak_calls"), (F.col("calls") > rapid_calls).alias("is_rapid"),
        (F.col(SWEEP[0]) & F.col(SWEEP[1]) & F.col(SWEEP[2])).alias("is_sweep"),
    )
