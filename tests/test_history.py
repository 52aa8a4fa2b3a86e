import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from trailsight.operators.history import attack_scenarios, first_uses, known_addresses
from trailsight.plans import training
from trailsight.sources.log_files import load_log_files

START = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def brute_force(events):
    """Each step looks for its case among all of them."""
    cases, steps = {}, {}
    for e in events:
        kind = "roleName" if "Role" in e["event_name"] else "userName"
        request = json.loads(e["request_json"]) if e["request_json"] and e["request_json"].startswith("{") and e["request_json"].endswith("}") else {}
        e["key"] = (e["account"], kind, request.get(kind)) if isinstance(request.get(kind), str) else None
        e["usable"] = e["key"] and e["event_time"] and not e["is_error"]
        if e["usable"] and e["event_name"] in ("CreateUser", "CreateRole"):
            cases[e["event_id"]] = e
    for e in events:
        if e["usable"] and e["event_name"] in ("CreateAccessKey", "AttachUserPolicy", "AttachRolePolicy"):
            open_cases = [c for c in cases.values() if c["key"] == e["key"] and c["event_time"] <= e["event_time"]]
            if open_cases:
                case = max(open_cases, key=lambda c: (c["event_time"], c["event_id"]))
                steps.setdefault(case["event_id"], []).append(e)
    found = []
    for name, taken in steps.items():
        def first(event, admin=False, taken=taken):
            return min((s["event_time"] for s in taken if s["event_name"] == event and (not admin or "AdministratorAccess" in s["request_json"])), default=None)
        case, keys = cases[name], first("CreateAccessKey")
        if first("AttachRolePolicy"):
            scenario, done = "Lateral_Movement", first("AttachRolePolicy")
        elif keys and first("AttachUserPolicy", True):
            scenario, done = "Privilege_Escalation", max(keys, first("AttachUserPolicy", True))
        elif keys and first("AttachUserPolicy"):
            scenario, done = "Data_Exfiltration", max(keys, first("AttachUserPolicy"))
        else:
            continue
        found.append((name, case["account"], case["key"][2], scenario, case["user_name"], case["event_time"], done))
    return sorted(found)


def made_up_calls(seed, n=500):
    """Invented calls, with ties, failures, unreadable requests and names that are no text."""
    rng = random.Random(seed)
    for i in range(n):
        name = rng.choice(["CreateUser", "CreateRole", "CreateAccessKey", "AttachUserPolicy", "AttachRolePolicy", "ListUsers"])
        who = rng.choice(["ann", "Ann", "bo", 7, None, ""])
        request = json.dumps({"userName": who, "roleName": who, "policyArn": rng.choice(["x", "arn:policy/AdministratorAccess"])})
        yield {
            "event_id": f"e{rng.randrange(10**6)}-{i}", "account": rng.choice(["1", "2"]), "event_name": name, "user_name": f"u{i % 5}",
            "event_time": rng.choice([None] + [START + dt.timedelta(days=rng.randrange(0, 90), hours=rng.randrange(3)) for _ in range(20)]),
            "is_error": int(rng.random() < 0.2), "request_json": rng.choice([request] * 9 + [request[:-1], None]),
        }


@pytest.mark.parametrize("seed", [1, 2])
def test_attack_scenarios_match_brute_force(spark, seed):
    calls = list(made_up_calls(seed))
    schema = "event_id string, account string, event_name string, user_name string, event_time timestamp, is_error int, request_json string"
    got = attack_scenarios(spark.createDataFrame(calls, schema).repartition(7))
    assert got.columns == ["start_event_id", "account", "name", "scenario", "creator", "start_time", "completed_time"]
    want = [(*w[:5], *(t.replace(tzinfo=None) for t in w[5:])) for w in brute_force(calls)]
    utc = got.select("start_event_id", "account", "name", "scenario", "creator", F.date_format("start_time", "yyyy-MM-dd HH:mm:ss"), F.date_format("completed_time", "yyyy-MM-dd HH:mm:ss"))
    assert sorted(map(tuple, utc.collect())) == [(*w[:5], *map(str, w[5:])) for w in want]
    assert len({w[3] for w in want}) == 3


def test_known_addresses(spark):
    rng = random.Random(3)
    rows = [(f"e{i}", rng.choice(["1", "Unknown"]), rng.choice(["ann", "bo"]), rng.choice(["10.0.0.1", " 10.0.0.1", "", None, "x.com"]),
             rng.choice([None] + [START + dt.timedelta(seconds=s) for s in range(6)])) for i in range(200)]
    df = spark.createDataFrame(rows, "event_id string, account_id string, user_name string, source_ip string, event_time timestamp")
    earlier = df.where("event_id < 'e5'")
    got = {r.event_id: r for r in known_addresses(df, first_uses(df, earlier)).select("event_id", F.unix_seconds("first_used").alias("first"), "known_address").collect()}
    assert len(got) == 200
    for name, account, user, address, time in rows:
        uses = [r[4] for r in rows if r[1:4] == (account, user, address) and r[4]] if address else []
        assert got[name].first == (int(min(uses).timestamp()) if uses else None)
        assert got[name].known_address == bool(uses and time and min(uses) < time)


def test_drift_is_zero_over_the_fitted_year(spark, mid_dir):
    rows = training.feature_drift(spark, mid_dir).collect()
    assert len({r.month for r in rows}) * 4 == len(rows)
    for feature in {r.feature for r in rows}:
        fitted = [r for r in rows if r.feature == feature and r.month.year == 2018]
        assert abs(sum(r.mean_z * r.events for r in fitted) / sum(r.events for r in fitted)) < 1e-9


def test_every_listed_log_file_is_accounted_for(spark, tmp_path):
    record = {"eventID": "a", "eventTime": "2020-01-02T00:00:00Z", "requestParameters": {"userName": "ann"}}  # invented
    whole = json.dumps({"Records": [record, {"eventID": "b", "eventTime": "n/a"}]}, indent=1)
    texts = {"one": whole, "none": '{"Records": []}', "half": whole[:80], "twice": whole + whole, "empty": "\n", "unlisted": whole}
    logs = tmp_path / "logs" / "2020"
    logs.mkdir(parents=True)
    for name, text in texts.items():
        (logs / f"{name}.json").write_text(text)
    listed = spark.createDataFrame([(f"{logs}/{n}.json",) for n in ["one", "none", "half", "twice", "empty", "gone", "one"]], "path string")
    out = str(tmp_path / "out")
    rows = load_log_files(spark, str(tmp_path / "logs"), listed, out).collect()
    assert {r.path.rsplit("/")[-1][:-5]: (r.status, r.events) for r in rows} == {
        "one": ("loaded", 2), "none": ("loaded", 0), "half": ("malformed", 0), "twice": ("malformed", 0), "empty": ("malformed", 0), "gone": ("missing", 0)}
    loaded = spark.read.parquet(f"{out}/records").orderBy("eventID").collect()
    assert [r.eventID for r in loaded] == ["a", "b"] and json.loads(loaded[0].requestParameters) == {"userName": "ann"}
    assert spark.read.parquet(f"{out}/quarantine").count() == 3
    with pytest.raises(FileNotFoundError):
        load_log_files(spark, str(tmp_path / "logs"), listed.where("path LIKE '%gone%'"), out)
