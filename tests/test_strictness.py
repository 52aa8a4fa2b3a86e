"""Cases where data was once lost or misread. All input is made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from trailsight.functions.ipaddr import is_private_ip
from trailsight.functions.jsontext import is_json_array, is_json_object
from trailsight.operators.evaluation import tune_threshold
from trailsight.operators.rolling import with_chunks
from trailsight.plans import ingest, training_data


@pytest.mark.parametrize("text, is_object, is_array", [
    ('{"a": 1}', True, False), (' {"a": [1, {}]}\n', True, False), ("{}", True, False), ("[1, [2]]", False, True), ("[]", False, True),
    ('{"a": 1} x', False, False), ('{"a": 1}{"b": 2}', False, False), ('{"a": 1}, {"b": 2}', False, False), ('{"a": 1}, "b": 2', False, False),
    ('{"a": 1}}', False, False), ("[1] x", False, False), ("[1], [2]", False, False), ("[1]]", False, False), ("1", False, False), ("", False, False), (None, False, False),
])
def test_one_json_value_and_nothing_after_it(spark, text, is_object, is_array):
    df = spark.createDataFrame([(text,)], "t string")
    assert tuple(df.select(is_json_object(F.col("t")), is_json_array(F.col("t"))).first()) == (is_object, is_array)


def test_address_with_a_line_break_is_malformed(spark):
    df = spark.createDataFrame([("10.0.0.1",), ("10.0.0.1\n",), ("fe80::1\n",), ("fe80::1",)], "ip string")
    assert [r[0] for r in df.select(F.coalesce(is_private_ip(F.col("ip")), F.lit(False))).collect()] == [True, False, False, True]


def test_threshold_without_threats_in_the_truth(spark):
    df = spark.createDataFrame([("m", "validation", "Normal", "Suspicious", 0.9)],
                               "model_version string, split string, true_label string, threat_type string, confidence double")
    row = tune_threshold(df).first()
    assert (row.threshold, row.recall, row.precision, row.fpr) == (0.8, None, None, None)


def test_one_busy_user_is_cut_into_chunks_of_bounded_size(spark):
    start = dt.datetime(2020, 1, 1)
    rows = [(f"e{i:05d}", "busy" if i % 2 else f"u{i}", start + dt.timedelta(seconds=8 * i)) for i in range(4000)]
    events = spark.createDataFrame(rows, "event_id string, user_name string, event_time timestamp")
    sizes = with_chunks(events, "user_name", 100).groupBy("user_name", "_chunk").count()
    assert sizes.agg(F.sum("count"), F.max("count")).first()[0] == 4000
    assert sizes.agg(F.max("count")).first()[0] <= 104


def test_event_that_moves_to_another_date_is_there_once(spark, small_dir, tmp_path):
    records = spark.read.parquet(f"{small_dir}/trail_records.parquet")
    table = ingest.ingest_records(records, str(tmp_path))
    first = table.orderBy("event_time", "event_id").first()  # the only event of its date
    total = table.count()
    pages = training_data.timed_events(spark, small_dir).where(F.col("event_id") == first.event_id).select(
        "*", F.lit(True).alias("parsed_ok"), F.lit("p").alias("page_file")
    ).withColumn("event_time", F.col("event_time") + F.expr("interval 400 days"))
    merged = ingest.upsert_into_event_table(spark, f"{tmp_path}/events", pages)
    assert merged.count() == total == merged.select("event_id").distinct().count()
    assert merged.where(F.col("event_id") == first.event_id).first().event_time == first.event_time + dt.timedelta(days=400)


def test_jobs_leave_each_others_tables_alone(spark, small_dir):
    events = ingest.ingest_trail_logs(spark, small_dir)
    before = events.count()
    ingest.upsert_lookup_events(spark, small_dir)
    assert events.count() == before


def test_feature_csv_round_trip(spark, tmp_path):
    base = spark.createDataFrame([("a", dt.datetime(2020, 1, 1, 0, 0, 0, 123456), 'x\n"y", z', ""), ("b", None, None, "\\")],
                                 "event_id string, event_time timestamp, user_agent string, region string")
    base.write.options(**training_data.FEATURE_CSV).csv(f"{tmp_path}/csv")
    back = spark.read.schema(base.schema).options(**training_data.FEATURE_CSV, multiLine=True).csv(f"{tmp_path}/csv")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, base.collect()))


def test_time_features_write_nothing_and_labels_read_no_payload(spark, small_dir):
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert "requestParameters" not in plan(training_data.time_features(spark, small_dir)).split("Relation")[0]
    assert "request_json" not in plan(training_data.feature_rows(spark, small_dir))
