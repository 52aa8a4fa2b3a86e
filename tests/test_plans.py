"""Physical-plan properties: event-sized work is partitioned, stays on the JVM and prunes columns."""

import pytest

from trailsight.ml import preparation as prep
from trailsight.operators.rolling import sequence_ends, sliding_sequences
from trailsight.plans import detection, evaluation, training_data


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda s, d: training_data.feature_rows(s, d),
    lambda s, d: training_data.sequences(s, d),
    lambda s, d: detection.lookback(s, d),
    lambda s, d: detection.detect_threats_backfill(s, d),
    lambda s, d: evaluation.classification_report(s, d),
    lambda s, d: prep.stratified_split(training_data.sequences(s, d)),
])
def test_no_python_and_no_single_partition_exchange(spark, small_dir, build):
    plan = _plan(build(spark, small_dir))
    assert "EvalPython" not in plan
    assert "SinglePartition" not in plan


def test_record_scan_reads_only_needed_columns(spark, small_dir):
    plan = training_data.scan_audit_logs(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<eventID:string,log_file:string,eventTime:string,eventName:string,eventSource:string>" in plan


def test_rolling_window_limits_tails_before_shuffle(spark, small_dir):
    plan = _plan(training_data.rolling_behavior_table(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_sequence_ends_are_those_of_the_sequences(spark, odd_dir):
    features = training_data.feature_rows(spark, odd_dir)
    ends = sequence_ends(features)
    runs = sliding_sequences(features).select(ends.columns)
    assert ends.count() > 0
    assert ends.exceptAll(runs).count() == runs.exceptAll(ends).count() == 0
