"""Stream operators that remember: rolling behaviour of users, and redelivered messages.

State is Spark's own: it is checkpointed with the stream, and a restart continues from it. What is remembered
is let go as the watermark on arrival times moves on, so it does not grow with the age of the stream.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trailsight.functions import rules
from trailsight.functions.jsontext import is_json_object
from trailsight.operators.features import operation_columns
from trailsight.sources.audit_records import RECORD_SCHEMA, flatten_records

HOUR_MS = 3_600_000
#: What an event's window needs to know of it.
REMEMBERED = [
    "event_us", "event_id", "delivery_seq", "is_error", "region", "event_source", "event_name",
    "is_read_operation", "is_write_operation", "is_high_risk_operation",
]
BEHAVIOUR = (
    "event_id string, user_name string, event_time timestamp, window_size int, error_rate double, unique_regions int, unique_services int, "
    "unique_operations int, read_write_ratio double, high_risk_count int, time_span_minutes double, events_per_minute double"
)
STATE = "events string"


def streamed_events(envelopes: DataFrame) -> DataFrame:
    """Audit events of the messages, in the event schema, with ``delivery_seq``, ``arrival_time`` and ``on_time``.

    Messages whose detail is no JSON object, or has no event id or no time that can be read, give no event. An event is on time if its
    message arrived within an hour of it.
    """
    records = envelopes.where(is_json_object(F.col("detail"))).select(
        F.from_json("detail", RECORD_SCHEMA).alias("r"), F.lit(None).cast("string").alias("log_file"), "delivery_seq", "arrival_time")
    events = flatten_records(records.select("r.*", "log_file", "delivery_seq", "arrival_time"), [F.col("delivery_seq"), F.col("arrival_time")])
    on_time = F.unix_micros("arrival_time") - F.unix_micros("event_time") <= HOUR_MS * 1000
    return events.where(F.col("event_id").isNotNull() & F.col("event_time").isNotNull()).withColumn("on_time", on_time)


def behaviour(window: list[dict]) -> tuple:
    """The rolling behaviour columns of the window's last event."""
    size = len(window)
    span = (window[-1]["event_us"] - window[0]["event_us"]) / 60e6

    def total(name: str) -> int:
        return sum(e[name] for e in window)

    def distinct(name: str) -> int:
        return len({e[name] for e in window} - {None})

    return (
        size, total("is_error") / size, distinct("region"), distinct("event_source"), distinct("event_name"),
        total("is_read_operation") / max(1, total("is_write_operation")), total("is_high_risk_operation"), span, size / max(1.0, span),
    )


def _remember(state: GroupState, events: list[dict], watermark_ms: int, rows: int) -> None:
    """Keep what later events can still need: the last hour before the watermark, and the events just before that."""
    settled = sum(e["event_us"] < (watermark_ms - HOUR_MS) * 1000 for e in events)
    kept = events[max(0, settled - rows + 1):]
    state.update((json.dumps(kept),))
    if len(kept) >= rows:
        state.setTimeoutTimestamp(max(watermark_ms, kept[-1]["event_us"] // 1000) + HOUR_MS + 1)


def _roll(rows: int):
    def update(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        events = json.loads(state.get[0]) if state.exists else []
        watermark = max(0, state.getCurrentWatermarkMs())
        if state.hasTimedOut:
            _remember(state, events, watermark, rows)
            return
        known = {e["event_id"]: e for e in events}
        new = set()
        for frame in frames:
            for values in frame[REMEMBERED].itertuples(index=False):
                event = {n: None if pd.isna(v) else getattr(v, "item", lambda v=v: v)() for n, v in zip(REMEMBERED, values, strict=True)}
                before = known.get(event["event_id"])
                if before is None or event["delivery_seq"] < before["delivery_seq"]:
                    known[event["event_id"]] = event
                    new.add(event["event_id"])
        events = sorted(known.values(), key=lambda e: (e["event_us"], e["event_id"].encode()))
        found, stale = [], 0  # how many more windows hold a new event
        for i, e in enumerate(events):
            stale = rows if e["event_id"] in new else stale - 1
            if stale > 0:
                time = pd.Timestamp(e["event_us"], unit="us")
                found.append((e["event_id"], key[0], time, *behaviour(events[max(0, i - rows + 1): i + 1])))
        _remember(state, events, watermark, rows)
        yield pd.DataFrame(found, columns=[c.split()[0] for c in BEHAVIOUR.split(", ")])

    return update


def rolling_behaviour(envelopes: DataFrame, rows: int = rules.ROLLING_ROWS, disorder: str = "10 minutes") -> DataFrame:
    """Behaviour of each on-time event's user over the event and its ``rows - 1`` predecessors, as training computes it.

    A row comes as soon as its event does, and again when an event that arrives later belongs into its window; the last row of an
    event holds. Redeliveries change nothing. ``disorder`` is how far apart messages may be read out of the order in which they arrived.
    """
    events = streamed_events(envelopes.withWatermark("arrival_time", disorder)).where("on_time")
    narrow = events.select("user_name", "arrival_time", F.unix_micros("event_time").alias("event_us"), *[c for c in REMEMBERED[1:7]], *operation_columns())
    return narrow.groupBy("user_name").applyInPandasWithState(_roll(rows), BEHAVIOUR, STATE, "update", GroupStateTimeout.EventTimeTimeout)


def _first_deliveries(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    seen = json.loads(state.get[0]) if state.exists else {}
    watermark = max(0, state.getCurrentWatermarkMs())
    rows = pd.concat(list(frames)).sort_values("delivery_seq") if not state.hasTimedOut else None
    if rows is not None:
        kept = []
        for message, arrived in zip(rows["id"], rows["arrival_us"], strict=True):
            last = seen.get(message)
            kept.append(last is None or arrived - last > HOUR_MS * 1000)
            seen[message] = int(arrived) if last is None else max(last, int(arrived))
        yield rows.loc[kept, ["delivery_seq", "arrival_time", "id"]]
    seen = {message: last for message, last in seen.items() if last >= (watermark - HOUR_MS) * 1000}
    if seen:
        state.update((json.dumps(seen),))
        state.setTimeoutTimestamp(max(watermark, min(seen.values()) // 1000 + HOUR_MS) + 1)
    elif state.exists:
        state.remove()


def first_deliveries(envelopes: DataFrame, groups: int = 256, disorder: str = "10 minutes") -> DataFrame:
    """Messages with an id of which no earlier delivery came within the hour before: delivery_seq, arrival_time, id.

    Ids are remembered for an hour, in ``groups`` groups, so that many short-lived ones share one state.
    """
    named = envelopes.where(F.col("id").isNotNull()).withWatermark("arrival_time", disorder)
    rows = named.select("delivery_seq", "arrival_time", "id", F.unix_micros("arrival_time").alias("arrival_us"), F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"))
    return rows.groupBy("group").applyInPandasWithState(
        _first_deliveries, "delivery_seq long, arrival_time timestamp, id string", STATE, "append", GroupStateTimeout.EventTimeTimeout)
