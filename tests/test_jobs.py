"""Whole jobs: reruns replace rather than duplicate their outputs."""

from pyspark.sql import functions as F

from trailsight.plans import detector_run, ingest


def _rows(df):
    return sorted(tuple(r) for r in df.select("event_id", "event_time", "event_name", "error_code", "outcome").collect())


def test_upsert_is_idempotent_and_keyed(spark, small_dir):
    first = _rows(ingest.upsert_lookup_events(spark, small_dir))
    assert len(first) == len({r[0] for r in first})
    again = _rows(ingest.upsert_lookup_events(spark, small_dir))
    assert first == again


def test_ingest_rerun_gives_same_table(spark, small_dir):
    a = _rows(ingest.ingest_trail_logs(spark, small_dir))
    b = _rows(ingest.ingest_trail_logs(spark, small_dir))
    assert a == b and len(a) == len({r[0] for r in a})


def test_detector_rerun_replaces_reports_and_archive(spark, small_dir):
    verdicts, out, run_id = detector_run.detector_job(spark, small_dir)
    first_reports = detector_run.read_reports(spark, out, run_id).count()
    first_archive = detector_run.read_archive(spark, out, run_id).count()
    detector_run.detector_job(spark, small_dir)
    assert detector_run.read_reports(spark, out, run_id).count() == first_reports == verdicts.count()
    assert detector_run.read_archive(spark, out, run_id).count() == first_archive
    archive = detector_run.read_archive(spark, out, run_id)
    per_account = archive.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"), F.max("run_total_events").alias("t"))
    assert per_account.where("n <> t").count() == 0


def test_ingest_after_merge_equals_clean_ingest(spark, small_dir):
    clean = _rows(ingest.ingest_trail_logs(spark, small_dir))
    merged = _rows(ingest.upsert_lookup_events(spark, small_dir))
    assert len(merged) > len(clean)
    assert _rows(ingest.ingest_trail_logs(spark, small_dir)) == clean
