"""Per-event features: pure column expressions over the event schema.

Two feature families exist. The training features (time, network, operation, agent) feed
labelling and sequence models; the detector features (identity, IAM action, payload and
context signals) feed the per-account verdict. Each ``*_columns`` function returns a list of
named columns so callers can add them in one ``select`` and keep one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsight.functions.jsontext import is_json_object
from trailsight.functions import rules
from trailsight.functions.ipaddr import is_private_ip


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False)).cast("int")


def utc_hour(ts: Column) -> Column:
    """Hour of day in UTC, independent of the session time zone."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600).cast("int")


def utc_weekday(ts: Column) -> Column:
    """Weekday in UTC with Monday 0 and Sunday 6 (1970-01-01 was a Thursday)."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 86400) + 3, F.lit(7)).cast("int")


# ---------------------------------------------------------------- training features

def time_columns(ts: str = "event_time") -> list[Column]:
    hour = utc_hour(F.col(ts))
    dow = utc_weekday(F.col(ts))
    return [
        hour.alias("hour"),
        dow.alias("day_of_week"),
        (dow >= 5).cast("int").alias("is_weekend"),
        hour.between(9, 17).cast("int").alias("is_business_hours"),
    ]


def network_columns() -> list[Column]:
    ip = F.col("source_ip")
    return [
        is_private_ip(ip).alias("is_internal_ip"),
        _flag(ip.contains("amazonaws.com")).alias("is_aws_service"),
    ]


def _contains_any_ci(text: Column, patterns: list[str]) -> Column:
    low = F.lower(text)
    return _flag(_any([low.contains(p.lower()) for p in patterns]))


def operation_columns(read=None, write=None, high_risk=None) -> list[Column]:
    name = F.col("event_name")
    return [
        _contains_any_ci(name, read or rules.READ_PATTERNS).alias("is_read_operation"),
        _contains_any_ci(name, write or rules.WRITE_PATTERNS).alias("is_write_operation"),
        _contains_any_ci(name, high_risk or rules.HIGH_RISK_PATTERNS).alias("is_high_risk_operation"),
    ]


def agent_columns() -> list[Column]:
    low = F.lower(F.col("user_agent"))
    category = F.when(low.isNull(), F.lit("Unknown"))
    for needle, name in rules.AGENT_CATEGORIES:
        category = category.when(low.contains(needle), F.lit(name))
    category = category.otherwise(F.lit("Other"))
    return [
        category.alias("user_agent_category"),
        category.isin(rules.AUTOMATED_AGENTS).cast("int").alias("is_automated"),
    ]


def time_features(events: DataFrame) -> DataFrame:
    return events.select("event_id", *time_columns())


def network_features(events: DataFrame) -> DataFrame:
    return events.select("event_id", *network_columns())


def operation_features(events: DataFrame) -> DataFrame:
    return events.select("event_id", *operation_columns())


def agent_features(events: DataFrame) -> DataFrame:
    return events.select("event_id", *agent_columns())


# ---------------------------------------------------------------- detector features

def identity_columns() -> list[Column]:
    ut = F.col("user_type")
    code = F.col("error_code")
    return [
        _flag(ut == "Root").alias("is_root"),
        _flag(ut == "IAMUser").alias("is_iam_user"),
        _flag(ut == "AssumedRole").alias("is_assumed_role"),
        _flag(code.isNotNull() & (code != "")).alias("has_error"),
        _flag(code.contains("AccessDenied")).alias("is_access_denied"),
    ]


def iam_action_columns() -> list[Column]:
    name = F.col("event_name")
    return [
        _flag(name.isin(rules.ROLE_OPERATIONS)).alias("is_role_operation"),
        _flag(name.isin(rules.POLICY_OPERATIONS)).alias("is_policy_operation"),
        _flag(name.isin(rules.USER_OPERATIONS)).alias("is_user_operation"),
        _flag(name.isin(rules.ADMIN_OPERATIONS)).alias("is_admin_operation"),
    ]


def _json_truthy(text: Column) -> Column:
    """A JSON text whose value is non-empty: object or array with entries, or a truthy scalar."""
    keys = F.json_object_keys(text)
    arr_len = F.json_array_length(text)
    parsed = F.try_parse_json(text)
    scalar = F.trim(F.try_variant_get(parsed, "$", "string"))
    return (
        F.when(text.isNull(), F.lit(False))
        .when(keys.isNotNull(), F.size(keys) > 0)
        .when(arr_len.isNotNull(), arr_len > 0)
        .when(parsed.isNull(), F.lit(False))
        .otherwise(scalar.isNotNull() & ~scalar.isin("", "0", "0.0", "false"))
    )


def request_keys() -> Column:
    """Names of the request's parameters; null if it is no JSON object."""
    return F.when(is_json_object(F.col("request_json")), F.json_object_keys("request_json"))


def size_columns() -> list[Column]:
    """How many parameters and resources a call names."""
    return [
        F.coalesce(F.size(request_keys()), F.lit(0)).alias("request_param_count"),
        F.coalesce(F.size(F.col("resources")), F.lit(0)).alias("resource_count"),
    ]


def names_admin_policy() -> Column:
    """Whether the request, a JSON object, mentions an administrator policy."""
    req = F.col("request_json")
    return is_json_object(req) & F.coalesce(_any([req.contains(m) for m in rules.ADMIN_POLICY_MARKERS]), F.lit(False))


def payload_columns() -> list[Column]:
    """Request and response payload features; needs the IAM action flags as columns."""
    keys = request_keys()
    parameters, resources = size_columns()

    def key_has(word: str) -> Column:
        return _flag(F.exists(keys, lambda k: F.lower(k).contains(word)))

    admin_policy = _flag(names_admin_policy())
    has_role_name = key_has("role")
    has_policy = key_has("policy")
    return [
        parameters,
        has_role_name.alias("has_role_name"),
        has_policy.alias("has_policy"),
        key_has("user").alias("has_user_name"),
        admin_policy.alias("has_admin_policy"),
        F.greatest(F.col("is_role_operation"), has_role_name).alias("has_role_activity"),
        F.greatest(F.col("is_policy_operation"), has_policy).alias("has_policy_activity"),
        F.greatest(F.col("is_admin_operation"), admin_policy).alias("has_privilege_escalation"),
        resources,
        _flag(_json_truthy(F.col("response_json"))).alias("has_response_elements"),
    ]


def context_columns(ts: str = "event_time") -> list[Column]:
    """The seven trust and risk context signals of a detector event; nulls give false."""
    hour = utc_hour(F.col(ts))
    agent = F.col("user_agent")
    ip = F.col("source_ip")
    iam_user = F.col("user_type") == "IAMUser"
    mfa = F.coalesce(F.col("mfa_authenticated"), F.lit(False))

    def b(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    return [
        mfa.alias("mfa"),
        b(agent.contains("CloudShell") | agent.contains("aws-cli")
          | F.col("from_console")
          | (iam_user & (F.col("session_issuer_type") == "Role"))).alias("console_source"),
        b(hour.between(9, 18)).alias("business_hours"),
        b((hour < 6) | (hour > 22)).alias("very_off_hours"),
        b(F.col("error_code").contains("AccessDenied")).alias("access_denied"),
        b(iam_user & ~mfa).alias("no_mfa"),
        b(ip.isNotNull() & (ip != "") & ~_any([ip.startswith(p) for p in rules.INTERNAL_PREFIXES]))
        .alias("external_ip"),
    ]


def local_time(zone: str = "UTC") -> Column:
    """The event's time moved to a time zone's clock, which every rule about hours and weekdays reads as if it were UTC."""
    return (F.col("event_time") if zone == "UTC" else F.from_utc_timestamp("event_time", zone)).alias("local_time")


def detector_features(events: DataFrame, zone: str = "UTC") -> DataFrame:
    """Detector events with local time, identity, IAM action, payload and context columns added."""
    with_flags = events.select("*", local_time(zone), *identity_columns(), *iam_action_columns())
    return with_flags.select("*", *payload_columns(), *context_columns("local_time"))
