import json
import tempfile

import pytest
from pyspark.sql import functions as F
from trailsight.plans import streaming
from trailsight.streaming import scoring as sc


def _routed(spark, rows):
    df = spark.createDataFrame(rows, "delivery_seq long, arrival_time timestamp, id string, detail string, inputs string")
    return sc.stream_ingest(df)


def _zero():
    return [[0.0] * 20 for _ in range(20)]


@pytest.mark.parametrize("inputs,want", [
    ("[1,2]", 1), ("[[1,2],[3,4]]", 2), ("[[[1,2],[3,4]]]", 1), ("[]", 1), (None, 1), ("[[0.1, 0.2], [0.3", 0),
    ('{"a": 1}', 0), ("[[[1],[2]],[[3]]]", 2),
])
def test_request_nesting_rule(spark, inputs, want):
    got = sc.coerce_tensors(_routed(spark, [(1, None, None, None, inputs)])).orderBy("item").collect()
    assert len(got) == want
    for r in got:
        assert len(r.matrix) == 20 and all(len(row) == 20 for row in r.matrix)


def test_request_matrix_values(spark):
    rows = [(1, None, None, None, "[1,2]"), (2, None, None, None, "[[1,2],[3,4]]"),
            (3, None, None, None, "[[[1,2],[3,4]]]"), (4, None, None, None, json.dumps(list(range(30)))),
            (5, None, None, None, None)]
    got = {(r.delivery_seq, r.item): r.matrix for r in sc.coerce_tensors(_routed(spark, rows)).collect()}
    m = _zero(); m[0][:2] = [1.0, 2.0]
    assert got[(1, 0)] == m
    m = _zero(); m[0][:2] = [3.0, 4.0]
    assert got[(2, 1)] == m
    m = _zero(); m[0][:2] = [1.0, 2.0]; m[1][:2] = [3.0, 4.0]
    assert got[(3, 0)] == m
    assert got[(4, 0)][0] == [float(x) for x in range(20)]
    assert got[(5, 0)] == _zero()


def test_stream_features(spark):
    # Made-up audit records for the test, one of them deliberately truncated.
    detail = json.dumps({"eventTime": "2020-12-01T13:05:00+08:00", "eventName": "CreateUser",
                         "userAgent": "Signin.amazonaws.com", "userIdentity": {"type": "IAMUser"}})
    rows = [(1, None, "x", detail, None), (2, None, "y", '{"eventTime": "bad"', None),
            (3, None, "z", json.dumps({"eventTime": "2020"}), None)]
    got = {r.delivery_seq: r.features for r in sc.stream_features(_routed(spark, rows)).collect()}
    assert set(got) == {1, 3}
    import hashlib
    f2 = (int(hashlib.md5(b"CreateUser").hexdigest()[:8], 16) % 10) / 10
    assert got[1] == [13 / 23, 1.0, f2, 1.0, 0.0]
    assert got[3][0] == 0.0


def _write_envelopes(spark, folder, rows, name):
    import pyarrow as pa
    import pyarrow.parquet as pq

    cols = list(zip(*rows))
    table = pa.table({
        "delivery_seq": pa.array(cols[0], pa.int64()), "arrival_time": pa.array(cols[1], pa.timestamp("us", tz="UTC")),
        "id": pa.array(cols[2], pa.string()), "detail": pa.array(cols[3], pa.string()),
        "inputs": pa.array(cols[4], pa.string()),
    })
    pq.write_table(table, f"{folder}/{name}.parquet")


@pytest.mark.parametrize("query", [
    "stream_ingest",
    "dedupe_stream_redeliveries",
    "latest_score_per_key",
    "stream_alerts",
    "stream_features",
    "stream_rolling_features",
    "stream_score_job",
    "stream_score_sink",
    "stream_scores",
])
def test_a_folder_of_files_gives_the_rows_of_one_file(spark, tmp_path, query):
    # Made-up envelopes for the test: events and direct requests.
    import datetime as dt
    t0 = dt.datetime(2020, 12, 1, 10, tzinfo=dt.timezone.utc)
    rows = [(i, t0 + dt.timedelta(minutes=i), f"id-{i}",
             json.dumps({"eventID": f"e{i}", "eventName": f"E{i}", "eventTime": f"2020-12-01T10:0{i}:00Z"}) if i % 2 else None,
             None if i % 2 else "[0.5, 0.1]") for i in range(1, 9)]
    (tmp_path / "one").mkdir()
    (tmp_path / "many" / "stream_envelopes.parquet").mkdir(parents=True)
    _write_envelopes(spark, tmp_path / "one", rows, "stream_envelopes")
    _write_envelopes(spark, tmp_path / "many" / "stream_envelopes.parquet", rows[:4], "part-0")
    _write_envelopes(spark, tmp_path / "many" / "stream_envelopes.parquet", rows[4:], "part-1")
    one, many = (sorted(map(repr, getattr(streaming, query)(spark, str(tmp_path / d)).collect())) for d in ("one", "many"))
    assert many == one and (one or query == "stream_alerts")  # alerts are off unless a threshold is given


def test_fallback_key_is_content_hash(spark):
    rows = [(1, None, None, None, "[1]"), (2, None, None, '{"a":1}', None), (3, None, "kept", None, None)]
    df = spark.createDataFrame(rows, "delivery_seq long, arrival_time timestamp, id string, detail string, inputs string")
    got = {r.delivery_seq: r.k for r in df.select(
        "delivery_seq", sc.fallback_key(F.col("id"), F.col("detail"), F.col("inputs")).alias("k")).collect()}
    import hashlib
    assert got == {1: hashlib.md5(b"[1]").hexdigest(), 2: hashlib.md5(b'{"a":1}').hexdigest(), 3: "kept"}
