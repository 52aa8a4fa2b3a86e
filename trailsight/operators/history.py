"""What the audit history says of an event: the attack it belongs to, and whether its address is known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailsight.functions.jsontext import is_json_object
from trailsight.operators.features import names_admin_policy

OPENS_CASE = {"CreateUser": "userName", "CreateRole": "roleName"}
STEPS = {"CreateAccessKey": "userName", "AttachUserPolicy": "userName", "AttachRolePolicy": "roleName"}


def request_text(field: str) -> Column:
    """A top-level field of the request, if it is a string."""
    value = F.try_variant_get(F.when(is_json_object(F.col("request_json")), F.try_parse_json("request_json")), f"$.{field}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def attack_scenarios(events: DataFrame) -> DataFrame:
    """New users that were given keys and a policy, and new roles that were given a policy: one row each.

    ``events`` are normalized events with ``account``, the account whose trail holds them. Failed calls don't count. A step belongs to
    the last creation of its account and name at or before its time. Users and roles live side by side: they may share a name.
    """
    fields = OPENS_CASE | STEPS
    name = F.when(F.col("event_name").isin([n for n, f in fields.items() if f == "userName"]), request_text("userName")).otherwise(request_text("roleName"))
    calls = events.where(F.col("event_name").isin(list(fields)) & F.col("event_time").isNotNull() & (F.col("is_error") == 0)).select(
        "account", "event_name", "event_time", "event_id", "user_name", name.alias("name"), names_admin_policy().alias("admin"),
        F.col("event_name").isin([n for n, f in fields.items() if f == "roleName"]).alias("is_role"),
    ).where(F.col("name").isNotNull())

    # Windows end with each month, so that a name with a long history is not one task; the last case is carried over.
    opened = F.when(F.col("event_name").isin(list(OPENS_CASE)), F.struct("event_time", "event_id", "user_name"))
    key = ["account", "is_role", "name"]
    by_month = calls.withColumn("month", F.date_trunc("month", "event_time")).withColumn("opened", opened)
    earlier = Window.partitionBy(*key).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_month.groupBy(*key, "month").agg(F.max("opened").alias("last")).select(*key, "month", F.max("last").over(earlier).alias("carried"))
    so_far = Window.partitionBy(*key, "month").orderBy("event_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    assigned = by_month.withColumn("case", F.max("opened").over(so_far)).join(carried, [*key, "month"]).withColumn("case", F.coalesce("case", "carried"))

    def first(condition) -> Column:
        return F.min(F.when(condition, F.col("event_time")))

    policy = F.col("event_name") == "AttachUserPolicy"
    steps = assigned.where(F.col("case").isNotNull()).groupBy(*key, "case").agg(
        first(F.col("event_name") == "CreateAccessKey").alias("keys"), first(policy).alias("policy"), first(policy & F.col("admin")).alias("admin_policy"),
        first(F.col("event_name") == "AttachRolePolicy").alias("role_policy"),
    )
    scenario = (F.when(F.col("is_role") & F.col("role_policy").isNotNull(), "Lateral_Movement")
                .when(F.col("keys").isNotNull() & F.col("admin_policy").isNotNull(), "Privilege_Escalation")
                .when(F.col("keys").isNotNull() & F.col("policy").isNotNull(), "Data_Exfiltration"))
    completed = F.when(F.col("is_role"), F.col("role_policy")).otherwise(F.greatest("keys", F.coalesce("admin_policy", "policy")))
    return steps.select(
        F.col("case.event_id").alias("start_event_id"), "account", "name", scenario.alias("scenario"), F.col("case.user_name").alias("creator"),
        F.col("case.event_time").alias("start_time"), completed.alias("completed_time"),
    ).where(F.col("scenario").isNotNull())


def first_uses(*histories: DataFrame) -> DataFrame:
    """When each user of an account first used each address, over all the given events."""
    used = None
    for events in histories:
        rows = events.where(F.col("event_time").isNotNull() & (F.col("source_ip") != "")).select("account_id", "user_name", "source_ip", "event_time")
        used = rows if used is None else used.unionByName(rows)
    return used.groupBy("account_id", "user_name", "source_ip").agg(F.min("event_time").alias("first_used"))


def known_addresses(events: DataFrame, first_use: DataFrame) -> DataFrame:
    """Whether each event's user had used its address before; without a time or an address it is unknown."""
    known = F.coalesce(F.col("first_used") < F.col("event_time"), F.lit(False))
    return events.join(first_use, ["account_id", "user_name", "source_ip"], "left").select(
        "event_id", "account_id", "user_name", "source_ip", "event_time", "first_used", known.alias("known_address"))
