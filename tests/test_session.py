"""Partition sizing for cluster runs."""

from __future__ import annotations


def test_scale_settings_bounds():
    from siteledger.session import scale_settings
    big = scale_settings(100 * 2**40, 8000)
    assert big["spark.sql.shuffle.partitions"] == "32768"
    assert scale_settings(10 * 2**30, 8)["spark.sql.shuffle.partitions"] == "16"
    assert scale_settings(1000 * 2**30, 100)["spark.sql.shuffle.partitions"] == "500"
    assert big["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == big["spark.sql.shuffle.partitions"]
