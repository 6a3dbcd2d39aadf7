"""Shared-folder resolution and session settings for large inputs."""

from __future__ import annotations

from fibremart.session import new_run_dir, recommended_settings, shared_dir


def test_run_folders_live_under_the_checkpoint_folder(spark):
    root = shared_dir(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_recommended_settings_scale_with_input():
    small = recommended_settings(1 << 30, total_cores=8)
    large = recommended_settings(100 << 40, total_cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16  # two waves of 8 cores beat 4 partitions of 256 MB
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
