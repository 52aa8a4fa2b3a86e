"""Sessions, standing grants and incidents against plain Python; all events, requests and reports are made up for the tests."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from trailsight.operators.grants import grant_ends, policy_calls, standing_grants
from trailsight.operators.incidents import threat_incidents
from trailsight.operators.sessions import user_sessions

START = dt.datetime(2020, 1, 1, 23, tzinfo=dt.timezone.utc)


def made_up_events(seed, n=1500):
    rng, at = random.Random(seed), {}
    for i in range(n):
        user = rng.choice(["ann", "Ann", "ann", "ann"])
        step = rng.choice([0] * 9 + [1, 5, 29.999999, 30, 60, 1799, 1800, 1800.000001, 5000])
        at[user] = at.get(user, START) + dt.timedelta(seconds=step)
        yield f"e{rng.randrange(10**6)}-{i}", user, at[user], rng.choice(["ListUsers", "ListRoles", "ListPolicies", "listusers", None]), rng.choice(["r1", "r2", None]), i % 2


@pytest.mark.parametrize("seed", [1, 2])
def test_sessions_match_brute_force(spark, seed):
    events = list(made_up_events(seed))
    want = []
    for user in ("ann", "Ann"):
        mine, sessions = sorted((e[2], e[0], e) for e in events if e[1] == user), []
        for at, _, event in mine:
            if not sessions or at - sessions[-1][-1][2] > dt.timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(event)
        for s in sessions:
            peak = max(sum(a[2] <= b[2] < a[2] + dt.timedelta(seconds=60) for b in s) for a in s)
            sweep = {"ListUsers", "ListRoles", "ListPolicies"} <= {e[3] for e in s}
            want.append((s[0][0], user, len(s), sum(e[5] for e in s), len({e[4] for e in s} - {None}), peak, peak > 10, sweep, (s[-1][2] - s[0][2]) // dt.timedelta(microseconds=1)))
    df = spark.createDataFrame(events, "event_id string, user_name string, event_time timestamp, event_name string, region string, is_error int")
    got = user_sessions(df.repartition(5)).select(
        "session_id", "user_name", "events", "errors", "regions", "peak_calls", "is_rapid", "is_sweep", F.unix_micros("end_time") - F.unix_micros("start_time"))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert {w[6] for w in want} == {w[7] for w in want} == {True, False}


@pytest.mark.parametrize("seed", [1, 2])
def test_standing_grants_match_a_replay(spark, seed):
    rng, events = random.Random(seed), []
    for i in range(1500):
        name = rng.choice(["Attach{}Policy"] * 3 + ["Detach{}Policy", "Delete{}"]).format(rng.choice(["User", "Role", "Group"]))
        who = {f: rng.choice(["ann", "Ann", "", 7, None]) for f in ("userName", "roleName", "groupName")}
        request = json.dumps(who | {"policyArn": rng.choice(["a", "x:policy/AdministratorAccess", "b", None])})
        time = rng.choice([None] + [START + dt.timedelta(hours=rng.randrange(400)) for _ in range(20)])
        events.append((f"e{rng.randrange(10**6)}-{i}", rng.choice(["1", "2"]), name, f"u{i % 5}", time, int(rng.random() < 0.1), rng.choice([request] * 9 + [request[:-1], None])))
    held = {}
    for event_id, account, name, user, _, _, request in sorted((e for e in events if e[4] and not e[5]), key=lambda e: (e[4], e[0])):
        request = json.loads(request) if request and request.endswith("}") else {}
        kind = next(k for k in ("User", "Role", "Group") if k in name)
        who, arn = request.get(f"{kind.lower()}Name"), request.get("policyArn")
        if not isinstance(who, str) or (arn is None and not name.startswith("Delete")):
            continue
        if name.startswith("Attach"):
            held.setdefault((account, kind, who, arn), (event_id, user))
        for key in [k for k in held if k[:3] == (account, kind, who) and (name.startswith("Delete") or name.startswith("Detach") and k[3] == arn)]:
            del held[key]
    df = spark.createDataFrame(events, "event_id string, account string, event_name string, user_name string, event_time timestamp, is_error int, request_json string")
    calls = policy_calls(df.repartition(5))
    got = standing_grants(calls, grant_ends(calls))
    assert got.columns == ["account", "holder_type", "holder", "policy_arn", "grant_event_id", "granted_time", "granted_by", "is_admin"]
    assert sorted((*r[:5], r.granted_by, r.is_admin) for r in got.collect()) == sorted((*k, *v, "Admin" in k[3]) for k, v in held.items())
    assert held


def test_incidents_end_with_the_next_calm_report(spark):
    rng, files, by_account = random.Random(5), [], {}
    for i in range(300):
        account, day, threat = rng.choice(["1", "2", "2", "2"]), rng.randrange(400), rng.choice([True, True, True, False, None])
        found = [{"EventId": rng.choice(["", "x", f"f{rng.randrange(40)}"]), "Username": rng.choice(["ann", "Ann", "", None])} for _ in range(rng.randrange(3))]
        time, key = START + dt.timedelta(days=day), f"r{rng.randrange(10**6)}-{i}.json"
        files.append((key, START, json.dumps({"analysis_timestamp": time.isoformat(), "account_info": {"account_id": account}, "threat_analysis": {
            "threat_type": rng.choice(["data_theft", "Data_Theft", "scan"]), "confidence": i / 300, "is_threat": threat, "malicious_events_breakdown": {"reconnaissance": found}}})))
        by_account.setdefault(account, []).append((time, key, threat, i / 300, found))
    want = []
    for account, reports in by_account.items():
        run = []
        for report in [*sorted(reports, key=lambda r: r[:2]), None]:
            if report and report[2]:
                run.append(report)
            elif run:
                found = [f for r in run for f in r[4]]
                want.append((account, run[0][1], int(run[0][0].timestamp()), report and int(report[0].timestamp()), len(run), max(r[3] for r in run),
                             len({f["EventId"] for f in found} - {""}), len({f["Username"] for f in found} - {"", None})))
                run = []
    got = threat_incidents(spark.createDataFrame(files, "report_key string, modified_at timestamp, body string").repartition(5))
    rows = got.select("account_id", "first_report", F.unix_seconds("opened_time"), F.unix_seconds("closed_time"), "reports", "peak_confidence", "findings", "flagged_users", "threat_labels").collect()
    assert sorted(tuple(r)[:8] for r in rows) == sorted(want)
    assert all(r.threat_labels == sorted(set(r.threat_labels)) and set(r.threat_labels) <= {"Data Theft", "Scan"} for r in rows)
