"""Audit-log threat analytics on Spark: features, labels, detection, reporting and scoring."""
