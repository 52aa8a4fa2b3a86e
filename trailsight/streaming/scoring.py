"""Per-message stream scoring: routing, stateless features, input matrices, scores, records.

Every function here is a column-level transform usable on a batch or a streaming DataFrame;
none of them needs state. The stream job (:mod:`trailsight.streaming.jobs`) applies them to
each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailsight.functions import rules
from trailsight.functions.jsontext import is_json_array, is_json_object
from trailsight.sources.audit_records import RECORD_SCHEMA

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("delivery_seq", T.LongType()), T.StructField("arrival_time", T.TimestampType()),
    T.StructField("id", T.StringType()), T.StructField("detail", T.StringType()), T.StructField("inputs", T.StringType()),
])
DEFAULT_INPUTS = "[0.0, 0.0, 0.0, 0.0, 0.0]"
SIZE = rules.SEQUENCE_LENGTH


def stream_ingest(envelopes: DataFrame, *also: Column) -> DataFrame:
    """Route each message: an audit event when it carries ``detail``, else a direct request; ``also`` adds columns."""
    is_event = F.col("detail").isNotNull()
    return envelopes.select(
        "delivery_seq", "arrival_time",
        F.when(is_event, F.lit("eventbridge")).otherwise(F.lit("api")).alias("source"),
        F.col("id").alias("envelope_id"), "detail",
        F.when(is_event, F.lit(None).cast("string")).otherwise(F.coalesce(F.col("inputs"), F.lit(DEFAULT_INPUTS)))
        .alias("inputs"), *also,
    )


def detail_ok(detail: Column) -> Column:
    return is_json_object(detail)


def stream_feature_vector(detail: Column) -> Column:
    """Five stateless features of an audit record given as JSON text."""
    rec = F.from_json(detail, RECORD_SCHEMA)
    return record_vector(rec["eventTime"], rec["userAgent"], rec["eventName"], rec["userIdentity"]["type"])


def record_vector(t: Column, agent: Column, name: Column, user_type: Column) -> Column:
    """Five stateless features from the raw fields of an audit record."""
    hh = F.substring(t, 12, 2)
    f0 = F.when((F.length(t) >= 13) & hh.rlike(r"^[0-9]{2}$"), hh.cast("int") / 23.0).otherwise(F.lit(0.0))
    agent = F.lower(agent)
    f1 = F.coalesce(agent.startswith("signin") | agent.contains("console"), F.lit(False)).cast("double")
    digest = F.conv(F.substring(F.md5(F.coalesce(name, F.lit(""))), 1, 8), 16, 10).cast("long")
    f2 = F.pmod(digest, F.lit(10)) / 10.0
    f3 = F.coalesce(user_type == "IAMUser", F.lit(False)).cast("double")
    return F.array(f0.cast("double"), f1, f2.cast("double"), f3, F.lit(0.0))


def stream_features(routed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feature vector of every event message whose detail parses as a JSON object; ``keep`` names more columns to carry along."""
    events = routed.where((F.col("source") == "eventbridge") & detail_ok(F.col("detail")))
    return events.select("delivery_seq", *({"envelope_id": 0} | dict.fromkeys(keep)), stream_feature_vector(F.col("detail")).alias("features"))


def _pad(values: Column, n: int = SIZE) -> Column:
    """Cut or zero-pad an array of doubles to length ``n``."""
    v = F.transform(F.coalesce(values, F.array().cast("array<double>")), lambda x: F.coalesce(x, F.lit(0.0)))
    return F.slice(F.concat(v, F.array_repeat(F.lit(0.0), n)), 1, n)


def _is_array_text(text: Column) -> Column:
    return F.coalesce(F.ltrim(text).startswith("["), F.lit(False))


def item_matrix(item: Column) -> Column:
    """A 20x20 matrix from one request item (JSON text): flat fills row 0, nested fills rows."""
    elems = F.from_json(item, "array<string>")
    nested = (F.size(elems) > 0) & _is_array_text(F.element_at(elems, 1))
    zero_row = F.array_repeat(F.lit(0.0), SIZE)
    rows_ = F.transform(F.slice(elems, 1, SIZE), lambda r: _pad(F.from_json(r, "array<double>")))
    nested_m = F.slice(F.concat(rows_, F.array_repeat(zero_row, SIZE)), 1, SIZE)
    flat_m = F.concat(F.array(_pad(F.from_json(item, "array<double>"))), F.array_repeat(zero_row, SIZE - 1))
    return F.when(F.coalesce(nested, F.lit(False)), nested_m).otherwise(flat_m)


def request_items(inputs: Column) -> Column:
    """Items of a request: X's elements when X[0] is an array, else X itself; null if X is no array."""
    x = F.when(is_json_array(inputs), F.from_json(inputs, "array<string>"))
    listed = (F.size(x) > 0) & _is_array_text(F.element_at(x, 1))
    return F.when(x.isNull(), F.lit(None).cast("array<string>")) \
        .when(F.coalesce(listed, F.lit(False)), x).otherwise(F.array(inputs))


def coerce_tensors(routed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One 20x20 matrix per item of every direct request whose inputs parse as a JSON array."""
    api = routed.where(F.col("source") == "api").select(
        "delivery_seq", request_items(F.coalesce(F.col("inputs"), F.lit(DEFAULT_INPUTS))).alias("items"), *keep)
    return api.where(F.col("items").isNotNull()).select(
        "delivery_seq", F.posexplode("items").alias("item", "text"), *keep
    ).select("delivery_seq", F.col("item").cast("int"), item_matrix(F.col("text")).alias("matrix"), *keep)


def scoring_items(routed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every item to score: an event's features in row 0 of a zero matrix, or a request's items."""
    zero_row = F.array_repeat(F.lit(0.0), SIZE)
    events = stream_features(routed, keep).select(
        "delivery_seq", F.lit(0).alias("item"),
        F.concat(F.array(_pad(F.col("features"))), F.array_repeat(zero_row, SIZE - 1)).alias("matrix"),
        F.lit("eventbridge").alias("source"), *keep,
    )
    requests = coerce_tensors(routed, keep).withColumn("source", F.lit("api"))
    return events.unionByName(requests)


def stream_scores(routed: DataFrame, scorer, keep: tuple[str, ...] = ()) -> DataFrame:
    """Class probabilities per item and the largest probability as risk."""
    scored = scorer.score(scoring_items(routed, keep), "matrix", "probs")
    return scored.select("delivery_seq", "item", "source", "probs", F.array_max("probs").alias("risk"), *keep)


def fallback_key(envelope_id: Column, detail: Column, inputs: Column) -> Column:
    """The envelope id, else the MD5 of the detail, else of the raw inputs, else of ''."""
    return F.coalesce(envelope_id, F.md5(F.coalesce(detail, inputs, F.lit(""))))


def score_records(envelopes: DataFrame, scorer) -> DataFrame:
    """One keyed score record per message that has a score for item 0."""
    key = fallback_key(F.col("id"), F.col("detail"), F.col("inputs")).alias("pk")
    routed = stream_ingest(envelopes, key, F.unix_seconds("arrival_time").alias("ts"))
    scores = stream_scores(routed, scorer, ("pk", "ts", "envelope_id")).where("item = 0")
    return scores.select("delivery_seq", "pk", "ts", "risk", "probs", F.struct("source", F.col("envelope_id").alias("eventId")).alias("meta"))


def alerts(records: DataFrame, threshold: float = 1.01) -> DataFrame:
    """Records whose risk reaches the alert threshold; the default 1.01 means alerts are off."""
    return records.where(F.col("risk") >= threshold).select(
        "delivery_seq", "pk", "risk", "probs", F.col("meta.source").alias("source"),
        F.col("meta.eventId").alias("event_id"))


def quarantine(routed: DataFrame) -> DataFrame:
    """Messages that cannot be scored: unparseable detail or inputs, with the reason."""
    bad_detail = (F.col("source") == "eventbridge") & ~detail_ok(F.col("detail"))
    bad_inputs = (F.col("source") == "api") & ~is_json_array(F.col("inputs"))
    return routed.where(bad_detail | bad_inputs).select(
        "delivery_seq", F.when(bad_detail, F.lit("unparseable_detail")).otherwise(F.lit("unparseable_inputs"))
        .alias("reason"))
