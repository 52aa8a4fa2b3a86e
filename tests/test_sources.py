import json

from pyspark.sql import functions as F

from trailsight.sources import audit_records as ar
from trailsight.sources import lookup


def test_read_log_files_explodes_records(spark, tmp_path):
    # Made-up delivered log files for the test: one indented, one compact, one not JSON.
    rec = {"eventID": "e1", "eventTime": "2020-01-01T10:00:00Z", "eventName": "ListUsers", "eventSource": "iam.amazonaws.com",
           "userIdentity": {"type": "IAMUser", "userName": "alice", "accountId": "111111111111",
                            "sessionContext": {"attributes": {"mfaAuthenticated": "true"}}},
           "requestParameters": {"maxItems": 10}, "resources": [{"ARN": "arn:x"}], "unknownField": 1}
    (tmp_path / "a.json").write_text(json.dumps({"Records": [rec, dict(rec, eventID="e2", eventTime="bad")]}, indent=2))
    (tmp_path / "b.json").write_text(json.dumps({"Records": [dict(rec, eventID="e3")]}))
    (tmp_path / "c.json").write_text("{not json")
    records = ar.read_log_files(spark, str(tmp_path))
    got = {r.eventID: r for r in records.collect()}
    assert set(got) == {"e1", "e2", "e3"}
    assert got["e1"].log_file.endswith("a.json") and json.loads(got["e1"].requestParameters) == {"maxItems": 10}
    scanned = {r.event_id: (r.record_ok, r.problem) for r in ar.scan_audit_logs(records).collect()}
    assert scanned == {"e1": (True, None), "e2": (False, "bad_time"), "e3": (True, None)}
    ev = {r.event_id: r for r in ar.normalize_events(records).collect()}
    assert ev["e1"].session_mfa and ev["e1"].user_name == "alice" and ev["e1"].outcome == "Success"


def test_normalize_defaults_and_latest_copy(spark):
    rows = [("e1", "f1", "2020-01-01T00:00:00Z", None, ""), ("e1", "f2", "2020-01-01T00:00:00Z", {"type": "Root"}, None),
            ("e2", "f1", "2020-01-01T00:00:00Z", None, None)]
    df = spark.createDataFrame(
        [(i, f, t, None if u is None else (u["type"], None, None, None, None, None, None, None), e) for i, f, t, u, e in rows],
        "eventID string, log_file string, eventTime string, userIdentity struct<type:string,principalId:string,arn:string,"
        "accountId:string,userName:string,accessKeyId:string,invokedBy:string,sessionContext:struct<attributes:struct<"
        "mfaAuthenticated:string,creationDate:string>,sessionIssuer:struct<type:string,userName:string,arn:string>>>, "
        "errorCode string")
    for c in ["requestID", "eventName", "eventSource", "eventType", "awsRegion", "sourceIPAddress", "userAgent",
              "errorMessage", "sessionCredentialFromConsole", "requestParameters", "responseElements", "recipientAccountId"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.withColumn("resources", F.lit(None).cast("array<string>"))
    got = {r.event_id: r for r in ar.normalize_events(df).collect()}
    assert got["e1"].user_type == "Root" and got["e1"].is_error == 0 and got["e1"].user_name == "Unknown"
    assert got["e2"].user_type == "Unknown" and got["e2"].account_id == "Unknown" and got["e2"].session_mfa is False


def test_lookup_events_fall_back_to_envelope(spark):
    # Made-up exported page for the test: a parsed record, a truncated one and a missing one.
    full = json.dumps({"eventID": "x1", "eventName": "CreateUser", "eventSource": "iam.amazonaws.com",
                       "awsRegion": "eu-west-1", "userIdentity": {"type": "IAMUser", "userName": "bob", "accountId": "1"},
                       "requestParameters": {"userName": "n"}, "sessionCredentialFromConsole": "true"})
    events = [
        ("x1", None, "CreateUser", "iam.amazonaws.com", "bob", None, full, None, None, None, None, None, None),
        ("x2", None, "ListUsers", "iam.amazonaws.com", "root", ["r"], full[:30], "us-east-1", None, "AccessDenied",
         '{"a":1}', None, "true"),
        (None, None, "GetUser", "iam.amazonaws.com", None, None, None, None, None, None, None, None, None),
    ]
    schema = ("page_file string, NextToken string, Events array<struct<EventId:string,EventTime:timestamp,EventName:string,"
              "EventSource:string,Username:string,Resources:array<string>,CloudTrailEvent:string,AwsRegion:string,"
              "SourceIPAddress:string,ErrorCode:string,RequestParameters:string,ResponseElements:string,"
              "mfaAuthenticated:string>>")
    pages = spark.createDataFrame([("p1", None, events)], schema)
    got = {r.event_id: r for r in lookup.scan_lookup_events(pages).collect()}
    assert got["x1"].parsed_ok and got["x1"].region == "eu-west-1" and got["x1"].from_console
    assert got["x1"].request_json == '{"userName":"n"}' and got["x1"].account_id == "1"
    assert not got["x2"].parsed_ok and got["x2"].region == "us-east-1" and got["x2"].error_code == "AccessDenied"
    assert got["x2"].user_type == "Unknown" and got["x2"].actor_name == "root" and got["x2"].mfa_authenticated
    assert got[None].event_name == "GetUser" and got[None].actor_name == "Unknown"
