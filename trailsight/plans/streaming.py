"""Stream jobs over the delivered envelopes of a data folder.

Each function runs its stream to completion (``availableNow``) into a fresh folder under the
shared folder, with its own checkpoint, and returns the published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsight.ml.scorers import LinearSoftmaxScorer
from trailsight.functions import rules
from trailsight.session import ensure_utc, fresh_dir
from trailsight.sources.tables import load
from trailsight.streaming import jobs
from trailsight.streaming import scoring as sc

GLOB = "stream_envelopes*"


def default_scorer() -> LinearSoftmaxScorer:
    """Fixed-weight scorer over the five security classes, for runs without a trained model."""
    return LinearSoftmaxScorer.seeded(len(rules.SECURITY_LABELS), layout="stream")


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return jobs.read_envelopes(spark, data_dir, GLOB)


def _sink(spark: SparkSession, stream: DataFrame, name: str) -> DataFrame:
    out = fresh_dir(spark, name)
    jobs.run_file_sink(stream, f"{out}/table", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/table")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every arriving message routed as an audit event or a direct scoring request."""
    return _sink(spark, sc.stream_ingest(_stream(spark, data_dir)), "stream-ingest")


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five stateless features of every streamed audit event."""
    return _sink(spark, sc.stream_features(sc.stream_ingest(_stream(spark, data_dir))), "stream-features")


def stream_scores(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    """Probabilities and risk of every streamed item."""
    scores = sc.stream_scores(sc.stream_ingest(_stream(spark, data_dir)), scorer or default_scorer())
    return _sink(spark, scores, "stream-scores")


def coerce_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """20x20 input matrices of every direct request, one per batch item."""
    ensure_utc(spark)
    return sc.coerce_tensors(sc.stream_ingest(load(spark, data_dir, "stream_envelopes")))


def score_job(spark: SparkSession, data_dir: str, scorer=None, threshold: float = 1.01) -> str:
    ensure_utc(spark)
    out = fresh_dir(spark, "stream-score-job")
    jobs.run_score_job(spark, data_dir, out, scorer or default_scorer(), threshold, GLOB)
    return out


def stream_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole streaming job; returns the final score table."""
    return jobs.read_scores(spark, score_job(spark, data_dir))


def stream_score_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final content of the durable score table after the whole stream."""
    return jobs.read_scores(spark, score_job(spark, data_dir))


def latest_score_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score table read back as a key-value view: the latest record per key."""
    return jobs.latest_per_key(jobs.read_scores(spark, score_job(spark, data_dir)))


def stream_alerts(spark: SparkSession, data_dir: str, threshold: float = 1.01) -> DataFrame:
    """Alerts raised for records whose risk reaches the threshold (1.01 means off)."""
    return jobs.read_alerts(spark, score_job(spark, data_dir, threshold=threshold))


def dedupe_stream_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages left after dropping redeliveries of an id within one hour."""
    ensure_utc(spark)
    out = fresh_dir(spark, "stream-dedupe")
    jobs.run_dedupe_job(spark, data_dir, out, GLOB)
    return jobs.read_deduped(spark, out)


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling behaviour of every on-time event of the stream, as training computes it."""
    ensure_utc(spark)
    out = fresh_dir(spark, "stream-behaviour")
    jobs.run_rolling_job(spark, data_dir, out, GLOB)
    return jobs.read_behaviour(spark, out)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables stating what these queries return; the tests compare them.

STREAM_INGEST_SQL = """
SELECT delivery_seq, arrival_time, CASE WHEN detail IS NOT NULL THEN 'eventbridge' ELSE 'api' END AS source,
       id AS envelope_id, detail,
       CASE WHEN detail IS NULL THEN coalesce(inputs, '[0.0, 0.0, 0.0, 0.0, 0.0]') END AS inputs
FROM stream_envelopes"""

DEDUPE_STREAM_REDELIVERIES_SQL = """
SELECT s.delivery_seq, s.arrival_time, s.id FROM stream_envelopes s
WHERE s.id IS NULL OR NOT EXISTS (
  SELECT 1 FROM stream_envelopes e
  WHERE e.id = s.id AND e.delivery_seq < s.delivery_seq AND e.arrival_time >= s.arrival_time - INTERVAL 1 HOUR)"""

STREAM_FEATURES_SQL = """
WITH ev AS (
  SELECT delivery_seq, id, detail, json_extract_string(detail, '$.eventTime') AS t,
         json_extract_string(detail, '$.userAgent') AS agent, json_extract_string(detail, '$.eventName') AS name,
         json_extract_string(detail, '$.userIdentity.type') AS utype
  FROM stream_envelopes
  WHERE CASE WHEN json_valid(detail) THEN json_type(detail) = 'OBJECT' ELSE false END
)
SELECT delivery_seq, id AS envelope_id, [
  CASE WHEN length(t) >= 13 AND regexp_full_match(substr(t, 12, 2), '[0-9]{2}') THEN CAST(substr(t, 12, 2) AS INTEGER) / 23.0
       ELSE 0.0 END,
  CASE WHEN starts_with(lower(agent), 'signin') OR contains(lower(agent), 'console') THEN 1.0 ELSE 0.0 END,
  (CAST(('0x' || substr(md5(coalesce(name, '')), 1, 8)) AS UBIGINT) % 10) / 10.0,
  CASE WHEN utype = 'IAMUser' THEN 1.0 ELSE 0.0 END,
  0.0] AS features
FROM ev"""

# A JSON array of numbers (nulls count as 0) cut or zero-padded to 20 values; anything else is 20 zeros.
_ROW_SQL = """CASE WHEN json_type({v}) = 'ARRAY'
       AND list_bool_and(list_transform(CAST({v} AS JSON[]),
                                        lambda e: json_type(e) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')))
     THEN list_transform(range(20), lambda j: coalesce(TRY_CAST((CAST({v} AS JSON[]))[j + 1] AS DOUBLE), 0.0))
     ELSE list_transform(range(20), lambda j: 0.0) END"""

COERCE_TENSORS_SQL = f"""
WITH api AS (
  SELECT delivery_seq, coalesce(inputs, '[0.0, 0.0, 0.0, 0.0, 0.0]') AS t FROM stream_envelopes WHERE detail IS NULL
), parsed AS (
  SELECT delivery_seq, t,
         CASE WHEN json_valid(t) THEN CASE WHEN json_type(t) = 'ARRAY' THEN CAST(CAST(t AS JSON) AS JSON[]) END END AS xs
  FROM api
), items AS (
  SELECT delivery_seq,
         CASE WHEN len(xs) > 0 AND json_type(xs[1]) = 'ARRAY' THEN xs ELSE [CAST(t AS JSON)] END AS its
  FROM parsed WHERE xs IS NOT NULL
), exploded AS (
  SELECT delivery_seq, CAST(unnest(range(len(its))) AS INTEGER) AS item, unnest(its) AS it FROM items
), shaped AS (
  SELECT delivery_seq, item, it,
         CASE WHEN json_type(it) = 'ARRAY' THEN CAST(it AS JSON[]) ELSE CAST([] AS JSON[]) END AS els
  FROM exploded
)
SELECT delivery_seq, item,
  CASE WHEN len(els) > 0 AND json_type(els[1]) = 'ARRAY'
    THEN list_transform(range(20), lambda r: CASE WHEN r < len(els) THEN {_ROW_SQL.format(v="els[r + 1]")}
                                                ELSE list_transform(range(20), lambda j: 0.0) END)
    ELSE [{_ROW_SQL.format(v="it")}] || list_transform(range(19), lambda r: list_transform(range(20), lambda j: 0.0))
  END AS matrix
FROM shaped"""
