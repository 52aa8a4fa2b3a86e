import datetime as dt
import json
import os
import random
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from trailsight.operators.features import operation_columns
from trailsight.operators.rolling import rolling_behavior
from trailsight.plans import streaming
from trailsight.sources.tables import load
from trailsight.streaming.stateful import HOUR_MS, REMEMBERED, _roll, streamed_events

START = dt.datetime(2020, 12, 1, tzinfo=dt.timezone.utc)
SCHEMA = pa.schema([("delivery_seq", pa.int64()), ("arrival_time", pa.timestamp("us", tz="UTC")), ("id", pa.string()), ("detail", pa.string()), ("inputs", pa.string())])


def expected(envelopes):
    """All on-time events at once, through the batch operator."""
    events = streamed_events(envelopes).where("on_time")
    first = events.groupBy("event_id").agg(F.min("delivery_seq").alias("delivery_seq"))
    rows = rolling_behavior(events.join(first, ["event_id", "delivery_seq"]).select("*", *operation_columns()))
    return rows.select(
        "event_id", "user_name", "event_time", "window_size", "error_rate", "unique_regions", "unique_services", "unique_operations",
        "read_write_ratio", "high_risk_count", "time_span_minutes", "events_per_minute")


def made_up_messages(seed, n=400):
    """Invented audit events of three users, some late, redelivered, unreadable or out of order."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        arrival = START + dt.timedelta(minutes=2 * i)
        event = arrival - dt.timedelta(minutes=rng.choice([0, 1, 5, 30, 59, 60, 61, 500]))
        detail = {"eventID": f"e{i}", "eventTime": event.strftime("%Y-%m-%dT%H:%M:%SZ"), "eventName": rng.choice(["ListUsers", "CreateUser", "PutObject"]),
                  "awsRegion": rng.choice(["a", "b", None]), "eventSource": "iam", "userIdentity": {"userName": rng.choice(["ann", "bo", None])}}
        if rng.random() < 0.2:
            detail["errorCode"] = "AccessDenied"
        text = rng.choice(["{", None, "[]"]) if rng.random() < 0.05 else json.dumps(detail)
        rows.append((arrival, f"m{i}", text))
        if rng.random() < 0.1:
            rows.append((arrival + dt.timedelta(minutes=rng.choice([3, 45, 90])), f"m{i}", text))
    rows.sort(key=lambda r: r[0])
    return [(i, arrival, None if i % 17 == 0 else name, text, None) for i, (arrival, name, text) in enumerate(rows)]


def write_files(folder, rows, parts, first=0):
    size = -(-len(rows) // parts)
    for i in range(parts):
        path = os.path.join(folder, f"stream_envelopes_{first + i:03d}.parquet")
        pq.write_table(pa.table(list(zip(*rows[i * size:(i + 1) * size], strict=True)), schema=SCHEMA), path)
        os.utime(path, (1_600_000_000 + first + i,) * 2)  # files are read in the order of their times


def table(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_gives_the_training_features(spark, data_root, folder):
    got = streaming.stream_rolling_features(spark, os.path.join(data_root, folder))
    want = expected(load(spark, os.path.join(data_root, folder), "stream_envelopes"))
    assert got.columns == want.columns and table(got) == table(want)


class MemoryState:
    """Stands in for a user's state, with a watermark ten minutes behind the last arrival."""

    exists, hasTimedOut, get, now = False, False, None, 0

    def update(self, value):
        self.exists, self.get = True, value

    def getCurrentWatermarkMs(self):
        return self.now - 600_000

    def setTimeoutTimestamp(self, at):
        assert at > self.getCurrentWatermarkMs()


def test_state_does_not_grow_with_the_stream():
    state, sizes = MemoryState(), []
    for i in range(2000):
        state.now = HOUR_MS * 100 + i * 60_000
        row = dict.fromkeys(REMEMBERED, 0) | {"event_us": state.now * 1000, "event_id": f"e{i:05d}", "delivery_seq": i}
        (out,) = _roll(10)(("ann",), [pd.DataFrame([row])], state)
        assert len(out) == 1
        sizes.append(len(state.get[0]))
    assert max(sizes[200:]) < 1.1 * sizes[200]
