"""Permission policies that are still attached to users, roles and groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsight.functions import rules
from trailsight.operators.history import request_text

HOLDERS = {"User": "userName", "Role": "roleName", "Group": "groupName"}
HOLDER = ["account", "holder_type", "holder"]


def policy_calls(events: DataFrame) -> DataFrame:
    """Successful calls that attach or detach a policy, or delete its holder: then ``policy_arn`` is null.

    ``events`` are normalized events with ``account``, the account whose trail holds them. Calls that don't name their holder and
    policy as text are left out.
    """
    kinds = {f"{action}{holder}{what}": (action, holder) for holder in HOLDERS for action, what in (("Attach", "Policy"), ("Detach", "Policy"), ("Delete", ""))}
    name = F.col("event_name")

    def by_name(values: dict):
        return F.coalesce(*[F.when(name.isin([n for n, v in values.items() if v == value]), F.lit(value)) for value in sorted(set(values.values()))])

    called = events.where(name.isin(list(kinds)) & F.col("event_time").isNotNull() & (F.col("is_error") == 0)).select(
        "account", by_name({n: action for n, (action, _) in kinds.items()}).alias("action"), by_name({n: holder for n, (_, holder) in kinds.items()}).alias("holder_type"),
        F.struct("event_time", "event_id").alias("at"), "user_name", *[request_text(field).alias(field) for field in HOLDERS.values()], request_text("policyArn").alias("arn"),
    )
    holder = F.coalesce(*[F.when(F.col("holder_type") == kind, F.col(field)) for kind, field in HOLDERS.items()])
    return called.select(
        "account", "action", "holder_type", holder.alias("holder"), F.when(F.col("action") != "Delete", F.col("arn")).alias("policy_arn"), "at", "user_name",
    ).where(F.col("holder").isNotNull() & (F.col("policy_arn").isNotNull() | (F.col("action") == "Delete")))


def grant_ends(calls: DataFrame) -> DataFrame:
    """When each policy was last detached from its holder, and when each holder was last deleted (``policy_arn`` null)."""
    return calls.where("action != 'Attach'").groupBy(*HOLDER, "policy_arn").agg(F.max("at").alias("ended"))


def standing_grants(calls: DataFrame, ends: DataFrame) -> DataFrame:
    """Each attached policy with the first attachment since its last end. Attaching it again changes nothing."""
    detached = ends.where("policy_arn IS NOT NULL").withColumnRenamed("ended", "detached")
    deleted = ends.where("policy_arn IS NULL").select(*HOLDER, F.col("ended").alias("deleted"))
    attached = calls.where("action = 'Attach'").join(detached, [*HOLDER, "policy_arn"], "left").join(deleted, HOLDER, "left")
    ended = F.greatest("detached", "deleted")
    first = attached.where(ended.isNull() | (F.col("at") > ended)).groupBy(*HOLDER, "policy_arn").agg(F.min(F.struct("at", "user_name")).alias("grant"))
    is_admin = F.lit(False)
    for marker in rules.ADMIN_POLICY_MARKERS:
        is_admin = is_admin | F.col("policy_arn").contains(marker)
    return first.select(
        *HOLDER, "policy_arn", F.col("grant.at.event_id").alias("grant_event_id"), F.col("grant.at.event_time").alias("granted_time"),
        F.col("grant.user_name").alias("granted_by"), is_admin.alias("is_admin"),
    )
