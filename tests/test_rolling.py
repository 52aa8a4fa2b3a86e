import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from trailsight.operators.rolling import rolling_behavior, sliding_sequences, with_history
from trailsight.plans import training_data as td


def _brute_force(events: pd.DataFrame) -> pd.DataFrame:
    ev = events.sort_values(["user_name", "event_time", "event_id"]).reset_index(drop=True)
    rows = []
    for _, g in ev.groupby("user_name", sort=False):
        g = g.reset_index(drop=True)
        for i in range(len(g)):
            w = g.iloc[max(0, i - 9): i + 1]
            span = (w.event_time.max() - w.event_time.min()).total_seconds() / 60
            rows.append(dict(
                event_id=g.event_id[i], event_index=i, window_size=len(w), error_rate=w.is_error.mean(),
                unique_regions=w.region.dropna().nunique(), unique_services=w.event_source.dropna().nunique(),
                unique_operations=w.event_name.dropna().nunique(),
                read_write_ratio=w.is_read_operation.sum() / max(1, w.is_write_operation.sum()),
                high_risk_count=w.is_high_risk_operation.sum(), time_span_minutes=span,
                events_per_minute=len(w) / max(1, span)))
    return pd.DataFrame(rows).set_index("event_id")


def _compare(got: pd.DataFrame, want: pd.DataFrame):
    got = got.set_index("event_id").sort_index()
    want = want.sort_index()
    assert list(got.index) == list(want.index)
    for col in want.columns:
        assert (got[col].astype(float) - want[col].astype(float)).abs().max() < 1e-9, col


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_rolling_matches_per_user_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ft = td.feature_rows(spark, data_dir).toPandas()
    _compare(ft[["event_id", *_brute_force(ft).columns]], _brute_force(ft))


def _built_events(spark):
    # Made-up events: one hot user spread over many days with ties in time, plus a light user.
    base = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(300):
        t = base + dt.timedelta(hours=(i // 3) * 7)
        rows.append((f"h{i:04d}", "hot", t, i % 4 == 0, ["us-east-1", "eu-west-1", None][i % 3],
                     ["iam", "ec2"][i % 2], ["ListUsers", "CreateUser", "PutRolePolicy"][i % 3]))
    for i in range(5):
        rows.append((f"l{i}", "light", base + dt.timedelta(days=i), False, "us-east-1", "iam", "GetUser"))
    df = spark.createDataFrame(rows, "event_id string, user_name string, event_time timestamp, err boolean, "
                                     "region string, event_source string, event_name string")
    return df.select(
        "event_id", "user_name", "event_time", F.col("err").cast("int").alias("is_error"), "region", "event_source",
        "event_name",
        F.col("event_name").rlike("(?i)list|get").cast("int").alias("is_read_operation"),
        F.col("event_name").rlike("(?i)create|put").cast("int").alias("is_write_operation"),
        F.col("event_name").rlike("(?i)createuser").cast("int").alias("is_high_risk_operation"),
    )


@pytest.mark.parametrize("chunk_rows", [1, 25, 1000])
def test_chunked_window_equals_unchunked(spark, chunk_rows):
    events = _built_events(spark)
    got = rolling_behavior(events, chunk_rows=chunk_rows).toPandas()
    want = _brute_force(events.toPandas())
    _compare(got[["event_id", *want.columns]], want)


def test_sliding_sequences_count_and_order(spark):
    events = _built_events(spark).withColumn("security_label", F.lit("Normal"))
    seqs = sliding_sequences(events, chunk_rows=7).toPandas()
    assert len(seqs) == 300 - 19
    ev = events.toPandas().sort_values(["user_name", "event_time", "event_id"])
    hot = list(ev[ev.user_name == "hot"].event_id)
    for _, row in seqs.iterrows():
        end = hot.index(row.end_event_id)
        assert list(row.event_ids) == hot[end - 19: end + 1]


def test_windows_of_a_missing_user_reach_over_chunks(spark):
    events = _built_events(spark)
    unnamed = events.withColumn("user_name", F.when(F.col("user_name") != "hot", F.col("user_name")))
    got = rolling_behavior(unnamed, chunk_rows=25).select("event_id", "window_size", "event_index")
    want = rolling_behavior(events, chunk_rows=1000).select("event_id", "window_size", "event_index")
    assert got.where(F.col("event_id").startswith("h")).exceptAll(want).isEmpty() and got.count() == want.count()


def test_events_are_shuffled_for_their_windows_alone(spark, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the events were many
    try:
        rolling_behavior(_built_events(spark)).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_only_the_last_events_before_a_chunk_are_its_context(spark, capsys):
    framed = with_history(_built_events(spark), "user_name", 9, 50)
    context = framed.where("_ctx").groupBy("user_name", "_chunk").count().collect()
    assert len(context) == 5 and {r["count"] for r in context} == {9}
    framed.explain()
    ranked = capsys.readouterr().out.split("WindowGroupLimit", 1)[1]
    assert "Generate explode" in ranked  # no other event is sorted to find them


def test_records_are_dealt_by_id_before_they_are_sorted(spark, small_dir, capsys):
    td.normalize_events(spark, small_dir).explain()
    below = capsys.readouterr().out.rsplit("Sort [", 1)[1]
    assert "Exchange hashpartitioning(event_id" in below
