"""Per-user rolling windows that stay parallel when one user owns a large share of events.

A plain ``Window.partitionBy(user)`` sends every event of a user to one task. Audit logs are
skewed (automation identities and the ``Unknown`` user can own a large share of all rows), so
rolling features are computed over *chunks*: a user with more than ``chunk_rows`` events is counted
by minute, and a new chunk begins about every ``chunk_rows`` events. Every chunk receives copies of
the last ``lookback`` events before it as context rows. A row frame of ``lookback`` preceding rows
then sees exactly what a per-user window would see, while the largest window partition is one chunk
and one minute.

Only one exchange moves the event rows (the window's). Where the chunks begin is a small table, one
row per busy user, that is sent to every task; it also says how many events come before each chunk
(for the zero-based ``event_index``). Users with a single chunk need no context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailsight.functions import rules

DEFAULT_CHUNK_ROWS = 50_000
SLOT_SECONDS = 60


def _order(prefix: str = "") -> list[Column]:
    return [F.col(prefix + "event_time"), F.col(prefix + "event_id")]


def _minute() -> Column:
    return F.floor(F.unix_seconds("event_time") / SLOT_SECONDS)


def chunk_starts(events: DataFrame, key: str, chunk_rows: int, lookback: int = 0) -> DataFrame:
    """Users with more than ``chunk_rows`` events, with ``_starts``: each chunk's number, first minute and the number of events before it.

    ``since`` is the minute from which on ``lookback`` events come before the chunk, null if the user has fewer before it.
    There are at most as many users here as ``chunk_rows`` goes into all events.
    """
    minutes = events.select(F.col(key).alias("_key"), _minute().alias("minute"))
    busy = minutes.groupBy(F.col("_key").alias("_busy")).count().where(F.col("count") > chunk_rows)
    sizes = minutes.join(F.broadcast(busy), F.col("_key").eqNullSafe(F.col("_busy")), "left_semi").groupBy("_key", "minute").count()
    earlier = Window.partitionBy("_key").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_key", "minute", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    far_enough = Window.partitionBy("_key").orderBy("before").rangeBetween(Window.unboundedPreceding, -lookback)
    reached = before.withColumn("since", F.max("minute").over(far_enough))
    first = reached.groupBy("_key", F.floor(F.col("before") / chunk_rows)).agg(F.min(F.struct("minute", "before", "since")).alias("start"))
    numbered = F.transform(F.sort_array(F.collect_list("start")), lambda s, i: F.struct((i + 1).alias("chunk"), *[s[c].alias(c) for c in ("minute", "before", "since")]))
    return first.groupBy("_key").agg(numbered.alias("_starts"))


def with_chunks(events: DataFrame, key: str, chunk_rows: int, starts: DataFrame | None = None) -> DataFrame:
    """Events with ``_chunk``: a user's events in time order, about ``chunk_rows`` to a chunk.

    A minute is never split, so a chunk holds fewer than ``chunk_rows`` events and one minute more.
    ``_offset`` is the number of the user's events before the chunk, null for users with a single chunk.
    """
    starts = starts or chunk_starts(events, key, chunk_rows)
    begun = F.filter("_starts", lambda s: s["minute"] <= F.col("_slot"))
    placed = events.withColumn("_slot", _minute()).join(F.broadcast(starts), events[key].eqNullSafe(starts["_key"]), "left").withColumn("_last", F.element_at(begun, -1))
    return placed.select(*events.columns, F.coalesce("_last.chunk", F.lit(0)).alias("_chunk"), F.col("_last.before").alias("_offset"))


def with_history(
    events: DataFrame,
    key: str,
    lookback: int,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Events plus carried context rows, ready for a row frame of ``lookback`` predecessors.

    Returns every input row with ``_chunk`` and ``_ctx = false``, plus for each chunk the
    ``lookback`` events immediately preceding it (from any earlier chunk) with ``_ctx = true``.
    Window with :func:`chunk_window` and drop ``_ctx`` rows afterwards. ``event_index`` is each
    real row's zero-based position in its user's full (time, id) order.
    """
    starts = chunk_starts(events, key, chunk_rows, lookback)
    chunked = with_chunks(events, key, chunk_rows, starts)

    # Only the few minutes before a chunk can hold its context, so no more than these are ranked.
    slot = F.col("_slot")
    next_up = F.filter("_starts", lambda s: (s["minute"] > slot) & (s["since"].isNull() | (s["since"] <= slot)))
    near = (
        events.withColumn("_slot", _minute()).join(F.broadcast(starts), events[key].eqNullSafe(starts["_key"]))
        .select(*events.columns, F.explode(next_up).alias("_next"))
        .select(*events.columns, F.col("_next.chunk").alias("_chunk"), F.col("_next.before").alias("_offset"))
    )
    latest = Window.partitionBy(key, "_chunk").orderBy(*[c.desc() for c in _order()])
    ctx_rows = near.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") <= lookback).drop("_rank").withColumn("_ctx", F.lit(True))
    both = chunked.withColumn("_ctx", F.lit(False)).unionByName(ctx_rows)

    # context rows come before all others of their chunk
    so_far = Window.partitionBy(key, "_chunk").orderBy(*_order()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    position = F.sum(F.when(F.col("_ctx"), 0).otherwise(1)).over(so_far) - 1
    return both.withColumn("event_index", (F.coalesce("_offset", F.lit(0)) + position).cast("int")).drop("_offset")


def chunk_window(key: str, lookback: int) -> Window:
    """Row frame of the current row and ``lookback`` predecessors over :func:`with_history`."""
    return Window.partitionBy(key, "_chunk").orderBy(*_order()).rowsBetween(-lookback, 0)


ROLLING_COLUMNS = [
    "event_index", "window_size", "error_rate", "unique_regions", "unique_services",
    "unique_operations", "read_write_ratio", "high_risk_count", "time_span_minutes",
    "events_per_minute",
]


def rolling_columns(key: str, rows: int = rules.ROLLING_ROWS) -> list[Column]:
    """Behaviour over each event and its ``rows - 1`` predecessors of the same user."""
    w = chunk_window(key, rows - 1)
    size = F.count(F.lit(1)).over(w)
    span = (
        (F.unix_micros(F.col("event_time")) - F.min(F.unix_micros(F.col("event_time"))).over(w))
        / F.lit(60_000_000.0)
    )
    return [
        F.col("event_index"),
        size.cast("int").alias("window_size"),
        F.avg(F.col("is_error").cast("double")).over(w).alias("error_rate"),
        F.size(F.collect_set("region").over(w)).alias("unique_regions"),
        F.size(F.collect_set("event_source").over(w)).alias("unique_services"),
        F.size(F.collect_set("event_name").over(w)).alias("unique_operations"),
        (F.sum("is_read_operation").over(w) / F.greatest(F.lit(1), F.sum("is_write_operation").over(w)))
        .cast("double").alias("read_write_ratio"),
        F.sum("is_high_risk_operation").over(w).cast("int").alias("high_risk_count"),
        span.alias("time_span_minutes"),
        (size / F.greatest(F.lit(1.0), span)).alias("events_per_minute"),
    ]


def rolling_behavior(
    events: DataFrame,
    key: str = "user_name",
    rows: int = rules.ROLLING_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add the rolling behaviour columns to timed events carrying operation flags."""
    framed = with_history(events, key, rows - 1, chunk_rows)
    return framed.select(*events.columns, *rolling_columns(key, rows), "_ctx").where(~F.col("_ctx")).drop("_ctx")


def security_label(rate_limit: float = 10.0) -> Column:
    """Ordered labelling rules over rolling behaviour; the first match wins, null is false."""
    name = F.col("event_name")
    code = F.col("error_code")

    def c(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False))

    return (
        F.when(c(F.col("events_per_minute") > rate_limit), F.lit("Automated_Attack"))
        .when(c(name.contains("RunInstances") & (code.contains("InstanceLimitExceeded") | code.contains("Unsupported"))),
              F.lit("Resource_Abuse"))
        .when(c((F.col("high_risk_count") > 0) & (F.col("is_error") == 1)), F.lit("Privilege_Escalation"))
        .when(c((F.col("unique_regions") > 3) & (F.col("time_span_minutes") < 30)), F.lit("Reconnaissance"))
        .when(c(F.col("error_rate") > 0.7), F.lit("Suspicious"))
        .otherwise(F.lit("Normal"))
    )


def sliding_sequences(labelled: DataFrame, key: str = "user_name", length: int = rules.SEQUENCE_LENGTH,
                      chunk_rows: int = DEFAULT_CHUNK_ROWS, extra: dict[str, Column] | None = None) -> DataFrame:
    """Every full run of ``length`` consecutive events per user, labelled by its last event.

    ``extra`` maps output names to per-event columns whose values are also collected over the
    run, oldest first (for example a feature vector).
    """
    extra = extra or {}
    base = labelled.select(key, "event_id", "event_time", "security_label",
                           *[col.alias(name) for name, col in extra.items()])
    framed = with_history(base, key, length - 1, chunk_rows)
    w = chunk_window(key, length - 1)
    out = framed.select(
        F.col(key), F.col("event_id").alias("end_event_id"), F.col("event_time").alias("end_time"),
        F.collect_list("event_id").over(w).alias("event_ids"),
        F.col("security_label").alias("label"),
        *[F.collect_list(name).over(w).alias(name) for name in extra],
        "event_index", "_ctx",
    )
    return out.where(~F.col("_ctx") & (F.col("event_index") >= length - 1)).drop("_ctx", "event_index")


def sequence_ends(labelled: DataFrame, key: str = "user_name", length: int = rules.SEQUENCE_LENGTH) -> DataFrame:
    """User, last event, its time and label of every run that :func:`sliding_sequences` gives, without a second window."""
    return labelled.where(F.col("event_index") >= length - 1).select(
        key, F.col("event_id").alias("end_event_id"), F.col("event_time").alias("end_time"), F.col("security_label").alias("label")
    )
