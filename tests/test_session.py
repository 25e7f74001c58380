"""Cluster settings never override what the session already chose."""

from crease.session import CLUSTER_SETTINGS, apply_cluster_settings


def test_settings_fill_only_unset_values(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    applied = apply_cluster_settings(spark)
    assert "spark.sql.shuffle.partitions" not in applied
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    for key, value in applied.items():
        assert CLUSTER_SETTINGS[key] == value
    for key in applied:
        spark.conf.unset(key)
