"""Per-event feature rules on small built rows, including nulls and case variants."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from trailsight.operators import features as feat
from trailsight.plans import training_data as td


def test_operation_flags_substrings_and_nulls(spark):
    rows = [("AttachUserPolicy",), ("attachpolicy",), ("PutTargets",), ("listusers",), (None,), ("RunInstances",)]
    df = spark.createDataFrame(rows, "event_name string")
    got = [tuple(r) for r in df.select(*feat.operation_columns()).collect()]
    assert got == [(0, 0, 0), (0, 0, 1), (1, 1, 0), (1, 0, 0), (0, 0, 0), (0, 0, 1)]


def test_agent_categories_first_match(spark):
    rows = [("Boto3/1.26 aws-cli/2",), ("AWS-CLI/2.0",), ("Terraform/1.5",), ("console.amazonaws.com",), ("curl",),
            (None,), ("",)]
    df = spark.createDataFrame(rows, "user_agent string")
    got = [tuple(r) for r in df.select(*feat.agent_columns()).collect()]
    assert got == [("Boto_SDK", 1), ("AWS_CLI", 1), ("Terraform", 1), ("AWS_Console", 0), ("Other", 0),
                   ("Unknown", 0), ("Other", 0)]


def test_time_parts_are_utc(spark):
    utc = dt.timezone.utc
    rows = [(dt.datetime(2020, 1, 4, 9, 0, tzinfo=utc),), (dt.datetime(2020, 1, 6, 17, 59, tzinfo=utc),),
            (dt.datetime(2020, 1, 6, 18, 0, tzinfo=utc),), (dt.datetime(1969, 12, 31, 23, 0, tzinfo=utc),)]
    df = spark.createDataFrame(rows, "event_time timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [tuple(r) for r in df.select(*feat.time_columns()).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [(9, 5, 1, 1), (17, 0, 0, 1), (18, 0, 0, 0), (23, 2, 0, 0)]


def test_payload_flags_on_odd_requests(spark):
    # Made-up request and response payloads for the test, including malformed text.
    rows = [
        ('{"roleName": "r", "policyArn": "arn:aws:iam::aws:policy/AdministratorAccess"}', '{"a": 1}', ["x"], "AttachRolePolicy"),
        ('{"UserName": "u"}', "{}", None, "CreateUser"),
        ("not json AdministratorAccess", "[]", [], "ListUsers"),
        (None, "0", None, None),
        ('["role"]', '"text"', ["a", "b"], "GetRole"),
    ]
    df = spark.createDataFrame(rows, "request_json string, response_json string, resources array<string>, event_name string")
    with_flags = df.select("*", *feat.iam_action_columns())
    got = [tuple(r) for r in with_flags.select(*feat.payload_columns()).collect()]
    assert got == [
        (2, 1, 1, 0, 1, 1, 1, 1, 1, 1),
        (1, 0, 0, 1, 0, 0, 0, 0, 0, 0),
        (0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        (0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        (0, 0, 0, 0, 0, 0, 0, 0, 2, 1),
    ]


def test_context_signals_nulls_are_false(spark):
    rows = [(None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "event_time timestamp, user_agent string, from_console boolean, user_type string, "
                                     "session_issuer_type string, mfa_authenticated boolean, error_code string, source_ip string")
    got = df.select(*feat.context_columns()).first()
    assert tuple(got) == (False,) * 7


def test_csv_copy_holds_the_stored_feature_rows(spark, small_dir, tmp_path, monkeypatch):
    features = td.feature_rows
    marked = F.udf(lambda: uuid.uuid4().hex).asNondeterministic()  # differs each time that the rows are computed
    monkeypatch.setattr(td, "feature_rows", lambda *at: features(*at).withColumn("event_type", marked()))
    monkeypatch.setattr("trailsight.session.fresh_dir", lambda _, name: f"{tmp_path}/{name}")
    td.feature_table_io(spark, small_dir)
    copy = td.read_feature_csv(spark, f"{tmp_path}/feature-table-io/csv").select("event_id", "event_type")
    stored = spark.read.parquet(f"{tmp_path}/feature-table-io/parquet").select("event_id", "event_type")
    assert stored.count() > 0 and copy.exceptAll(stored).isEmpty() and stored.exceptAll(copy).isEmpty()
