"""Per-account threat detection over a look-back window of detector events.

The detector works per *scope* (``account_id`` by default). Every per-scope result is a grouped
aggregate or a bounded per-scope top-k (the last 50 or 20 events), so a scope holding a large
share of events is reduced map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailsight.functions import rules
from trailsight.operators.features import utc_hour, utc_weekday

SCOPE = "account_id"


def scope_cols(scope: str | list[str]) -> list[str]:
    """A scope is one grouping column or a list of them (for example as-of day and account)."""
    return [scope] if isinstance(scope, str) else list(scope)


def _micros(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_literal(ts: dt.datetime) -> Column:
    """A UTC instant as a timestamp literal, independent of the session zone."""
    return F.timestamp_micros(F.lit(_micros(ts)))


def lookback_bounds(as_of: dt.datetime, days: float | None = None, hours: float | None = None):
    """Start and end instants of a look-back; hours mean ``hours / 24`` days."""
    span_days = hours / 24.0 if hours is not None else (days if days is not None else rules.DEFAULT_LOOKBACK_DAYS)
    start_micros = _micros(as_of) - int(round(span_days * 86400 * 1_000_000))
    start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=start_micros)
    return start, as_of, span_days


def filter_lookback(events: DataFrame, as_of: dt.datetime, days: float | None = None, hours: float | None = None,
                    sources: list[str] | None = None) -> DataFrame:
    """Events of the configured sources with ``as_of - days <= event_time < as_of``."""
    start, end, _ = lookback_bounds(as_of, days, hours)
    return events.where(
        (F.col("event_time") >= ts_literal(start)) & (F.col("event_time") < ts_literal(end))
        & F.col("event_source").isin(sources or rules.DEFAULT_SOURCES)
    )


def cap_per_source(events: DataFrame, n: int = rules.DEFAULT_FETCH_CAP, scope: str = SCOPE) -> DataFrame:
    """Newest ``n`` events per scope and source with their 1-based rank (a group limit)."""
    w = Window.partitionBy(*scope_cols(scope), "event_source").orderBy(F.col("event_time").desc(), F.col("event_id").desc())
    return events.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


# ---------------------------------------------------------------- findings

def finding_columns() -> list[Column]:
    """Branch finding category (first match) and the independent root-activity flag."""
    name = F.col("event_name")
    agent = F.col("user_agent")
    code = F.col("error_code")
    exempt = (
        (name == "CreateUser") & F.col("session_mfa")
        & (F.col("from_console") | F.coalesce(agent.contains("CloudShell") | agent.contains("aws-cli"), F.lit(False)))
    )
    has_error = code.isNotNull() & (code != "")
    branch = (
        F.when(name.isin(rules.ESCALATION_FINDING_NAMES),
               F.when(F.coalesce(exempt, F.lit(False)), F.lit(None).cast("string")).otherwise(F.lit("privilege_escalation")))
        .when(has_error & name.isin(rules.RECON_FINDING_NAMES), F.lit("reconnaissance"))
        .when(code.contains("AccessDenied"), F.lit("suspicious_access"))
    )
    return [branch.alias("finding_branch"), F.coalesce(F.col("user_type") == "Root", F.lit(False)).alias("finding_root")]


def event_findings(events: DataFrame) -> DataFrame:
    """Zero, one or two finding rows per event."""
    flagged = events.select("event_id", SCOPE, "event_time", "event_name", "error_code", "actor_name", *finding_columns())
    item = F.struct
    findings = F.array_compact(F.array(
        F.when(F.col("finding_branch").isNotNull(),
               item(F.col("finding_branch").alias("category"), F.col("actor_name").alias("username"),
                    F.lit(None).cast("string").alias("finding_type"))),
        F.when(F.col("finding_root"),
               item(F.lit("suspicious_access").alias("category"), F.lit("ROOT").alias("username"),
                    F.lit("Root Account Activity").alias("finding_type"))),
    ))
    return flagged.select("event_id", SCOPE, "event_time", "event_name", "error_code",
                          F.explode(findings).alias("f")).select(
        "event_id", SCOPE, "event_time", "event_name", "error_code", "f.category", "f.username", "f.finding_type")


def finding_summary(events: DataFrame, scope: str = SCOPE) -> DataFrame:
    """Per scope: findings per category, flagged events (each once), total and percentage."""
    flagged = events.select(*scope_cols(scope), *finding_columns())
    b = F.col("finding_branch")
    agg = flagged.groupBy(*scope_cols(scope)).agg(
        F.count_if(b == "privilege_escalation").alias("privilege_escalation"),
        F.count_if(b == "reconnaissance").alias("reconnaissance"),
        F.lit(0).cast("long").alias("lateral_movement"),
        F.lit(0).cast("long").alias("data_exfiltration"),
        (F.count_if(b == "suspicious_access") + F.count_if(F.col("finding_root"))).alias("suspicious_access"),
        F.count_if(b.isNotNull() | F.col("finding_root")).alias("total_malicious"),
        F.count(F.lit(1)).alias("total_events"),
    )
    pct = F.col("total_malicious").cast("decimal(20,0)") * F.lit(100) / F.col("total_events").cast("decimal(20,0)")
    return agg.withColumn("malicious_percentage", F.round(pct, 2).cast("double"))


def events_by_source(events: DataFrame, sources: list[str] | None = None, scope: str = SCOPE) -> DataFrame:
    """Per scope with events, one row per configured source with its count, zeros included."""
    sources = sources or rules.DEFAULT_SOURCES
    counts = events.groupBy(*scope_cols(scope)).agg(
        *[F.count_if(F.col("event_source") == s).alias(f"_s{i}") for i, s in enumerate(sources)]
    )
    per_source = F.array(*[
        F.struct(F.lit(s).alias("event_source"), F.col(f"_s{i}").alias("events")) for i, s in enumerate(sources)
    ])
    cols = scope_cols(scope)
    return counts.select(*cols, F.explode(per_source).alias("x")).select(*cols, "x.event_source", "x.events")


# ---------------------------------------------------------------- context

def context_scores(events: DataFrame, scope: str = SCOPE) -> DataFrame:
    """Trust and risk context per scope, summed exactly in tenths, with ordered signal names.

    Needs the context signal columns. A signal is listed once, ordered by the first event (time,
    id) showing it and then by its table order; the two ratio bonuses come last.
    """
    order_key = F.struct(F.col("event_time"), F.col("event_id"))

    def first(flag: str) -> Column:
        return F.min(F.when(F.col(flag), order_key)).alias(f"_first_{flag}")

    trust_flags = [("mfa", rules.TRUST_SIGNALS[0]), ("console_source", rules.TRUST_SIGNALS[1])]
    risk_flags = [("very_off_hours", rules.RISK_SIGNALS[0]), ("access_denied", rules.RISK_SIGNALS[1]),
                  ("no_mfa", rules.RISK_SIGNALS[2]), ("external_ip", rules.RISK_SIGNALS[3])]
    counts = {f: F.count_if(F.col(f)).alias(f"_n_{f}") for f, _ in trust_flags + risk_flags}
    agg = events.groupBy(*scope_cols(scope)).agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(F.col("business_hours")).alias("business_hours_activity"),
        *counts.values(),
        *[first(f) for f, _ in trust_flags + risk_flags],
    )
    n = {f: F.col(f"_n_{f}") for f, _ in trust_flags + risk_flags}
    total = F.col("_total")
    business = F.col("business_hours_activity")
    business_bonus = business * 10 > total * 7
    mfa_bonus = n["mfa"] * 2 > total
    trust_tenths = (
        n["mfa"] * 3 + n["console_source"] * 2 + business
        + F.when(business_bonus, 2).otherwise(0) + F.when(mfa_bonus, 3).otherwise(0)
    )
    risk_tenths = n["very_off_hours"] * 3 + n["access_denied"] * 4 + n["no_mfa"] * 2 + n["external_ip"]

    def ordered(flags: list[tuple[str, str]]) -> Column:
        items = F.array(*[
            F.struct(F.col(f"_first_{f}").alias("k"), F.lit(i).alias("i"), F.lit(name).alias("name"))
            for i, (f, name) in enumerate(flags)
        ])
        present = F.filter(items, lambda x: x["k"].isNotNull())
        return F.transform(F.array_sort(present), lambda x: x["name"])

    bonuses = F.array_compact(F.array(
        F.when(business_bonus, F.lit(rules.TRUST_BONUSES[0])), F.when(mfa_bonus, F.lit(rules.TRUST_BONUSES[1]))
    ))
    return agg.select(
        *scope_cols(scope),
        (trust_tenths.cast("double") / 10.0).alias("trust_score"),
        (risk_tenths.cast("double") / 10.0).alias("risk_score"),
        business.alias("business_hours_activity"),
        (total - business).alias("off_hours_activity"),
        n["mfa"].alias("mfa_authenticated_events"),
        n["console_source"].alias("cloudshell_events"),
        F.concat(ordered(trust_flags), bonuses).alias("trust_signals"),
        ordered(risk_flags).alias("risk_signals"),
        trust_tenths.alias("trust_tenths"),
        risk_tenths.alias("risk_tenths"),
    )


# ---------------------------------------------------------------- matrices

def rule_row() -> Column:
    """The 20-value rule-detector row of an event (needs the detector feature columns)."""
    hour = utc_hour(F.col("local_time"))
    dow = utc_weekday(F.col("local_time"))
    def d(c: str) -> Column:
        return F.col(c).cast("double")

    return F.array(
        hour / 24.0, dow / 7.0, (dow >= 5).cast("double"), d("has_error"), d("is_access_denied"),
        d("request_param_count") / 20.0, d("has_role_activity"), d("has_policy_activity"),
        d("has_privilege_escalation"), d("resource_count") / 10.0, d("is_root"), d("is_iam_user"),
        d("is_assumed_role"), d("has_response_elements"), d("is_role_operation"), d("is_policy_operation"),
        d("is_user_operation"), d("is_admin_operation"), d("has_admin_policy"), F.lit(0.0),
    )


def model_values() -> list[Column]:
    """What a model-detector row says of an event: hour, error, parameters, role/policy mentions, resources."""
    low = F.lower(F.col("request_json"))
    hour = utc_hour(F.col("local_time"))
    return [
        hour / 24.0,
        F.col("has_error").cast("double"),
        F.col("request_param_count") / 10.0,
        F.coalesce(low.contains("role"), F.lit(False)).cast("double"),
        F.coalesce(low.contains("policy"), F.lit(False)).cast("double"),
        F.col("resource_count") / 5.0,
    ]


def model_row() -> Column:
    """The 20-value model-detector row: the event's values, then zeros."""
    return F.array(*model_values(), *[F.lit(0.0)] * (rules.N_FEATURES - rules.MODEL_VALUES))


def last_rows(events: DataFrame, row: Column, k: int, scope: str = SCOPE) -> DataFrame:
    """The last ``k`` events per scope as (scope, position, event_id, features), oldest at 0.

    The ``row_number`` filter is planned as a group limit, so a large scope keeps only its
    newest ``k`` rows per map task before the shuffle.
    """
    cols = scope_cols(scope)
    newest = Window.partitionBy(*cols).orderBy(F.col("event_time").desc(), F.col("event_id").desc())
    top = (
        events.select(*cols, "event_time", "event_id", row.alias("features"))
        .withColumn("_rn", F.row_number().over(newest))
        .where(F.col("_rn") <= k)
    )
    n_real = F.count(F.lit(1)).over(Window.partitionBy(*cols))
    return top.select(*cols, (n_real - F.col("_rn")).cast("int").alias("position"), "event_id", "features")


def recent_rule_matrix(events: DataFrame, k: int = rules.RULE_MATRIX_ROWS, scope: str = SCOPE) -> DataFrame:
    """Last ``k`` events per scope as rule rows, padded with rows of 0.5 to ``k`` positions."""
    cols = scope_cols(scope)
    real = last_rows(events, rule_row(), k, scope).withColumn("padded", F.lit(False))
    counts = real.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    pad = counts.where(F.col("_n") < k).select(
        *cols, F.explode(F.sequence(F.col("_n").cast("int"), F.lit(k - 1))).alias("position")
    ).select(
        *cols, "position", F.lit(True).alias("padded"), F.lit(None).cast("string").alias("event_id"),
        F.array_repeat(F.lit(rules.PAD_VALUE), rules.N_FEATURES).alias("features"),
    )
    return real.select(*cols, "position", "padded", "event_id", "features").unionByName(pad)


def recent_model_matrix(events: DataFrame, k: int = rules.SEQUENCE_LENGTH, scope: str = SCOPE) -> DataFrame:
    """Per scope, the last ``k`` model rows oldest first, padded with rows of 0.5 to k x 20."""
    cols = scope_cols(scope)
    real = last_rows(events, model_row(), k, scope)
    grouped = real.groupBy(*cols).agg(
        F.array_sort(F.collect_list(F.struct("position", "features"))).alias("_rows")
    )
    pad_row = F.array_repeat(F.lit(rules.PAD_VALUE), rules.N_FEATURES)
    rows_ = F.transform(F.col("_rows"), lambda r: r["features"])
    return grouped.select(
        *cols, F.size("_rows").alias("real_rows"),
        F.concat(rows_, F.array_repeat(pad_row, F.lit(k) - F.size("_rows"))).alias("matrix"),
    )


# ---------------------------------------------------------------- verdicts

STAT_SLOTS = {
    "error_rate": 3, "access_denied_rate": 4, "role_activity_rate": 6, "policy_activity_rate": 7,
    "privilege_escalation_rate": 8, "root_activity_rate": 10, "admin_operations_rate": 17,
    "admin_policy_activity_rate": 18,
}


def sequence_stats(matrix_rows: DataFrame, include_padding: bool = False, scope: str = SCOPE) -> DataFrame:
    """Cell statistics and indicator-slot means over each scope's rule-matrix rows.

    Padding rows are left out unless ``include_padding`` restores their 0.5 cells.
    """
    rows_ = matrix_rows if include_padding else matrix_rows.where(~F.col("padded"))
    cols = scope_cols(scope)
    cells = rows_.select(*cols, F.posexplode("features").alias("slot", "v"))
    return cells.groupBy(*cols).agg(
        F.avg("v").alias("mean"), F.stddev_pop("v").alias("std"), F.max("v").alias("max"), F.min("v").alias("min"),
        *[F.avg(F.when(F.col("slot") == s, F.col("v"))).alias(name) for name, s in STAT_SLOTS.items()],
    )


_VERDICT_RULES = [
    (1, lambda: (F.col("admin_policy_activity_rate") > 0) | (F.col("privilege_escalation_rate") > 0), "Privilege_Escalation", "0.95"),
    (2, lambda: F.col("root_activity_rate") > 0.3, "Privilege_Escalation", "0.90"),
    (3, lambda: (F.col("role_activity_rate") > 0.1) & (F.col("policy_activity_rate") > 0.1), "Privilege_Escalation", "0.85"),
    (4, lambda: F.col("access_denied_rate") > 0.4, "Reconnaissance", "0.85"),
    (5, lambda: (F.col("error_rate") > 0.3) & ((F.col("role_activity_rate") > 0) | (F.col("policy_activity_rate") > 0)),
     "Privilege_Escalation", "0.80"),
    (6, lambda: F.col("admin_operations_rate") > 0, "Privilege_Escalation", "0.75"),
    (7, lambda: (F.col("std") > 0.4) & (F.col("max") > 0.8), "Lateral_Movement", "0.75"),
    (8, lambda: (F.col("role_activity_rate") > 0.5) | (F.col("policy_activity_rate") > 0.5), "Data_Exfiltration", "0.70"),
    (9, lambda: F.col("mean") > 0.6, "Data_Exfiltration", "0.65"),
]


def rule_verdict(stats: DataFrame, threshold: float = rules.DETECTOR_THRESHOLD, scope: str = SCOPE) -> DataFrame:
    """Nine ordered pattern rules over the sequence statistics; the first match wins."""
    verdict = F.struct(F.lit(0).alias("rule"), F.lit("Normal").alias("threat_type"), F.lit(0.5).alias("confidence"))
    for rule, cond, cls, conf in reversed(_VERDICT_RULES):
        verdict = F.when(F.coalesce(cond(), F.lit(False)),
                         F.struct(F.lit(rule).alias("rule"), F.lit(cls).alias("threat_type"),
                                  F.lit(float(conf)).alias("confidence"))).otherwise(verdict)
    cols = scope_cols(scope)
    v = stats.select(*cols, verdict.alias("v")).select(*cols, "v.*")
    class_index = F.array_position(F.array(*[F.lit(c) for c in rules.VERDICT_CLASSES]), F.col("threat_type")) - 1
    return v.select(*cols, "rule", "threat_type", class_index.cast("int").alias("predicted_class"), "confidence",
                    (F.col("confidence") > threshold).alias("is_threat"))


def adjusted_confidence(raw: Column, threat_type: Column, trust_tenths: Column, risk_tenths: Column) -> Column:
    """Lower confidence for trust context and raise it for risk context, exactly in decimal."""
    def dec(x: str) -> Column:
        return F.lit(Decimal(x))

    raw_d = raw.cast("decimal(20,18)")
    t = trust_tenths.cast("decimal(20,0)") / dec("10")
    r = risk_tenths.cast("decimal(20,0)") / dec("10")

    def formula(tw: str, tcap: str, rw: str, rcap: str) -> Column:
        lowered = F.greatest(dec("0.1"), raw_d - F.least(dec(tw) * t, dec(tcap)))
        return F.least(dec("1"), lowered + F.least(dec(rw) * r, dec(rcap)))

    return F.when(threat_type == "Privilege_Escalation", formula("0.3", "0.4", "0.2", "0.3")) \
        .otherwise(formula("0.15", "0.2", "0.15", "0.2")).cast("double")


def risk_level(confidence: Column, findings: Column) -> Column:
    """Grade confidence; without findings the grade is capped at MEDIUM."""
    with_findings = (
        F.when(confidence > 0.9, "CRITICAL").when(confidence > 0.8, "HIGH").when(confidence > 0.7, "MEDIUM")
        .otherwise("LOW")
    )
    without = F.when(confidence > 0.8, "MEDIUM").when(confidence > 0.7, "LOW-MEDIUM").otherwise("LOW")
    return F.when(findings > 0, with_findings).otherwise(without)


def finding_total() -> Column:
    return (F.col("privilege_escalation") + F.col("reconnaissance") + F.col("lateral_movement")
            + F.col("data_exfiltration") + F.col("suspicious_access"))


def round3(value: Column) -> Column:
    """Round half up to three decimals (after every comparison is done)."""
    return F.round(value.cast("decimal(38,18)"), 3).cast("double")
