import pytest
from pyspark.sql import functions as F

from trailsight.operators.feature_table import FEATURE_TABLE_COLUMNS, feature_table
from trailsight.plans import feature_updates as fu
from trailsight.plans.training_data import records
from trailsight.session import fresh_dir
from trailsight.sources.audit_records import timed_events


def by_id(rows):
    return {r.event_id: r for r in rows.select(*FEATURE_TABLE_COLUMNS).collect()}


def expected_changes(before, after):
    for event_id in before.keys() | after.keys():
        old, new = before.get(event_id), after.get(event_id)
        if old != new:
            row = new or old
            yield event_id, "added" if not old else "removed" if not new else "changed", row.user_name, row.event_time, old and old.security_label, new and new.security_label


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_an_updated_table_equals_a_new_one(spark, data_root, folder):
    """Files arrive in an order that has nothing to do with their events' times, so that many events come late."""
    delivered, path = records(spark, f"{data_root}/{folder}"), fresh_dir(spark, "updates")
    # made up: some copies in later files have lost their time, or belong to another user
    odd = delivered.where("crc32(eventID) % 7 = 0").withColumns({"log_file": F.concat(F.lit("z"), "log_file"), "eventTime": F.when(F.crc32("eventID") % 2 == 0, F.col("eventTime"))})
    odd = odd.withColumn("userIdentity", F.col("userIdentity").withField("userName", F.lit("moved")))
    delivered, turn = delivered.unionByName(odd), F.crc32("log_file") % 3
    fu.store_features(delivered.where(turn == 0), path)
    before = by_id(fu.read_features(spark, path))
    kinds = set()
    for last in (1, 2):
        sofar = delivered.where(turn <= last)
        changes = fu.update_features(sofar, path)
        after = by_id(feature_table(timed_events(sofar)))
        assert by_id(fu.read_features(spark, path)) == after
        assert fu.read_features(spark, path).count() == len(after)
        assert sorted(map(tuple, changes.collect())) == sorted(expected_changes(before, after))
        kinds |= {r.change for r in changes.collect()}
        before = after
    assert kinds == {"added", "removed", "changed"}
    assert fu.update_features(delivered, path).count() == 0
    assert by_id(fu.read_features(spark, path)) == before


def test_a_stopped_update_is_finished_by_the_next_run(spark, small_dir, monkeypatch):
    delivered, path = records(spark, small_dir), fresh_dir(spark, "updates")
    fu.store_features(delivered.where("crc32(log_file) % 2 = 0"), path)
    with monkeypatch.context() as stop:
        stop.setattr(fu, "_finish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            fu.update_features(delivered, path)
    before = by_id(fu.read_features(spark, path))
    changes = fu.update_features(delivered, path)
    after = by_id(feature_table(timed_events(delivered)))
    assert by_id(fu.read_features(spark, path)) == after
    assert sorted(map(tuple, changes.collect())) == sorted(expected_changes(before, after))
    assert fu.update_features(delivered, path).count() == 0
