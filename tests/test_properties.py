"""Results do not depend on how the input is partitioned or ordered."""

from pyspark.sql import functions as F

from trailsight.operators import detection as det
from trailsight.operators.feature_table import feature_table
from trailsight.operators.features import detector_features
from trailsight.operators.verdicts import detect
from trailsight.sources import audit_records as ar
from trailsight.sources import lookup
from trailsight.sources.tables import load


def _sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_feature_table_ignores_partitioning(spark, small_dir):
    records = load(spark, small_dir, "trail_records")
    a = feature_table(ar.timed_events(records))
    b = feature_table(ar.timed_events(records.repartition(7).orderBy(F.rand(11))))
    cols = ["event_id", "event_index", "window_size", "error_rate", "events_per_minute", "security_label"]
    assert _sorted_rows(a.select(*cols)) == _sorted_rows(b.select(*cols))


def test_verdicts_ignore_partitioning(spark, small_dir):
    import datetime as dt

    pages = load(spark, small_dir, "lookup_pages")
    as_of = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)

    def verdicts(p):
        events = detector_features(lookup.detector_events(lookup.scan_lookup_events(p)))
        window = det.filter_lookback(events, as_of)
        return detect(window, events.select("account_id").distinct(), ["account_id"]).verdicts

    assert _sorted_rows(verdicts(pages)) == _sorted_rows(verdicts(pages.repartition(5).orderBy(F.rand(3))))
