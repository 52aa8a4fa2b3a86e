import datetime as dt

import pytest
from pyspark.sql import functions as F

from trailsight.operators import detection as det
from trailsight.operators.features import detector_features

UTC = dt.timezone.utc
COLUMNS = ("event_id string, account_id string, event_time timestamp, event_name string, event_source string, "
           "error_code string, user_type string, actor_name string, session_mfa boolean, mfa_authenticated boolean, "
           "from_console boolean, user_agent string, session_issuer_type string, source_ip string, "
           "request_json string, response_json string, resources array<string>")


def _events(spark, rows):
    # Made-up detector events for the test; unspecified fields take harmless defaults.
    full = []
    for r in rows:
        base = dict(account_id="111111111111", event_time=dt.datetime(2020, 12, 30, 12, tzinfo=UTC), event_name="ListUsers",
                    event_source="iam.amazonaws.com", error_code=None, user_type="IAMUser", actor_name="alice",
                    session_mfa=False, mfa_authenticated=False, from_console=False, user_agent="aws-sdk-java",
                    session_issuer_type=None, source_ip="10.0.0.1", request_json=None, response_json=None,
                    resources=None)
        base.update(r)
        full.append(tuple(base[c.split()[0]] for c in COLUMNS.split(", ")))
    return detector_features(spark.createDataFrame(full, COLUMNS))


def test_findings_branches_and_exemption(spark):
    rows = [
        dict(event_id="e1", event_name="CreateRole"),
        dict(event_id="e2", event_name="CreateUser", session_mfa=True, from_console=True, error_code="AccessDenied"),
        dict(event_id="e3", event_name="ListRoles", error_code="NoSuchEntity"),
        dict(event_id="e4", event_name="DescribeInstances", error_code="Client.AccessDeniedException"),
        dict(event_id="e5", event_name="ListRoles", error_code=""),
        dict(event_id="e6", event_name="GetUser", user_type="Root", actor_name="root"),
        dict(event_id="e7", event_name="CreateUser", session_mfa=True, user_agent="aws-cli/2.0"),
        dict(event_id="e8", event_name="CreateUser", session_mfa=False, user_agent="aws-cli/2.0"),
    ]
    got = sorted((r.event_id, r.category, r.username, r.finding_type)
                 for r in det.event_findings(_events(spark, rows)).collect())
    assert got == [
        ("e1", "privilege_escalation", "alice", None),
        ("e3", "reconnaissance", "alice", None),
        ("e4", "suspicious_access", "alice", None),
        ("e6", "suspicious_access", "ROOT", "Root Account Activity"),
        ("e8", "privilege_escalation", "alice", None),
    ]
    summary = det.finding_summary(_events(spark, rows)).first()
    assert (summary.privilege_escalation, summary.reconnaissance, summary.suspicious_access) == (2, 1, 2)
    assert summary.total_malicious == 5 and summary.total_events == 8
    assert summary.malicious_percentage == 62.5


def test_context_scores_order_and_exact_tenths(spark):
    def t(h, m=0):
        return dt.datetime(2020, 12, 30, h, m, tzinfo=UTC)

    rows = [
        dict(event_id="a", event_time=t(3), source_ip="8.8.8.8"),
        dict(event_id="b", event_time=t(10), error_code="AccessDenied", mfa_authenticated=True),
        dict(event_id="c", event_time=t(11), user_agent="CloudShell", mfa_authenticated=True),
    ]
    ctx = det.context_scores(_events(spark, rows)).first()
    assert ctx.risk_signals == ["Very off-hours activity", "No MFA authentication", "External IP source",
                                "Access denied attempts"]
    assert ctx.trust_signals == ["MFA authenticated", "CloudShell/Console source", "High MFA usage"]
    # trust: 2 mfa * 0.3 + 1 console * 0.2 + 2 business * 0.1 + mfa bonus 0.3 = 1.3
    assert ctx.trust_score == 1.3
    # risk: off-hours 0.3 + denied 0.4 + no-mfa 0.2 + external 0.1 = 1.0
    assert ctx.risk_score == 1.0
    assert (ctx.business_hours_activity, ctx.off_hours_activity, ctx.mfa_authenticated_events,
            ctx.cloudshell_events) == (2, 1, 2, 1)


def _stats(spark, **over):
    base = dict(account_id="a", mean=0.1, std=0.1, max=0.5, min=0.0, error_rate=0.0, access_denied_rate=0.0,
                role_activity_rate=0.0, policy_activity_rate=0.0, privilege_escalation_rate=0.0, root_activity_rate=0.0,
                admin_operations_rate=0.0, admin_policy_activity_rate=0.0)
    base.update(over)
    return spark.createDataFrame([base])


@pytest.mark.parametrize("stats,rule,cls,conf", [
    (dict(admin_policy_activity_rate=0.1), 1, "Privilege_Escalation", 0.95),
    (dict(root_activity_rate=0.31), 2, "Privilege_Escalation", 0.90),
    (dict(root_activity_rate=0.3), 0, "Normal", 0.5),
    (dict(role_activity_rate=0.2, policy_activity_rate=0.2), 3, "Privilege_Escalation", 0.85),
    (dict(access_denied_rate=0.5), 4, "Reconnaissance", 0.85),
    (dict(error_rate=0.4, role_activity_rate=0.05), 5, "Privilege_Escalation", 0.80),
    (dict(admin_operations_rate=0.1), 6, "Privilege_Escalation", 0.75),
    (dict(std=0.5, max=0.9), 7, "Lateral_Movement", 0.75),
    (dict(role_activity_rate=0.6), 8, "Data_Exfiltration", 0.70),
    (dict(mean=0.7), 9, "Data_Exfiltration", 0.65),
])
def test_rule_verdict_table(spark, stats, rule, cls, conf):
    v = det.rule_verdict(_stats(spark, **stats)).first()
    assert (v.rule, v.threat_type, v.confidence) == (rule, cls, conf)
    assert v.is_threat == (conf > 0.88)


@pytest.mark.parametrize("raw,cls,trust,risk,want", [
    (0.95, "Privilege_Escalation", 219, 858, 0.85),
    (1.0, "Privilege_Escalation", 715, 1583, 0.9),
    (0.85, "Reconnaissance", 10, 10, 0.85),
    (0.5, "Normal", 0, 0, 0.5),
    (0.15, "Normal", 30, 0, 0.1),
])
def test_adjusted_confidence_is_exact(spark, raw, cls, trust, risk, want):
    df = spark.createDataFrame([(raw, cls, trust, risk)], "raw double, cls string, t long, r long")
    got = df.select(det.adjusted_confidence(F.col("raw"), F.col("cls"), F.col("t"), F.col("r")).alias("c")).first().c
    assert got == want


def test_risk_level_table(spark):
    df = spark.createDataFrame([(0.95, 1), (0.85, 1), (0.75, 1), (0.7, 1), (0.95, 0), (0.75, 0), (0.7, 0)],
                               "c double, f long")
    got = [r.l for r in df.select(det.risk_level(F.col("c"), F.col("f")).alias("l")).collect()]
    assert got == ["CRITICAL", "HIGH", "MEDIUM", "LOW", "MEDIUM", "LOW-MEDIUM", "LOW"]


def test_rule_matrix_pads_and_orders(spark):
    rows = [dict(event_id=f"e{i:02d}", event_time=dt.datetime(2020, 12, 30, 12, i, tzinfo=UTC)) for i in range(3)]
    m = det.recent_rule_matrix(_events(spark, rows)).orderBy("position").collect()
    assert len(m) == 50
    assert [r.event_id for r in m[:3]] == ["e00", "e01", "e02"]
    assert all(r.padded and r.features == [0.5] * 20 for r in m[3:])
    stats = det.sequence_stats(det.recent_rule_matrix(_events(spark, rows))).first()
    assert stats.error_rate == 0.0 and stats.max == 1.0


def test_last_rows_keeps_newest_fifty(spark):
    rows = [dict(event_id=f"e{i:03d}", event_time=dt.datetime(2020, 12, 29, tzinfo=UTC) + dt.timedelta(minutes=i))
            for i in range(120)]
    m = det.recent_rule_matrix(_events(spark, rows)).orderBy("position").collect()
    assert [r.event_id for r in m] == [f"e{i:03d}" for i in range(70, 120)]
