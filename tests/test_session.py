"""Session helpers: the work folder and sizing of settings."""

from __future__ import annotations

from fitlake.session import checkpoint_root, scale_settings, work_folder


def test_work_folders_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = work_folder(spark, "job"), work_folder(spark, "job")
    assert first != second and first.startswith(root) and second.startswith(root)


def test_scale_settings_grow_with_input():
    small = scale_settings(10 << 20, total_cores=8)
    large = scale_settings(100 << 40, total_cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert large["spark.sql.adaptive.enabled"] == "true"
