"""The shared output folder and partition sizing."""

from __future__ import annotations

from revspark.session import checkpoint_root, new_run_dir, output_root, shuffle_partitions_for


def test_run_folders_live_under_the_shared_root(spark):
    root = checkpoint_root(spark)
    assert output_root(spark).startswith(root)
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first != second and first.startswith(output_root(spark) + "/job/")


def test_output_root_setting_wins(spark, scratch_dir):
    spark.conf.set("revspark.output.dir", scratch_dir)
    try:
        assert output_root(spark) == scratch_dir
    finally:
        spark.conf.unset("revspark.output.dir")


def test_shuffle_partitions_scale_with_input():
    assert shuffle_partitions_for(1024) == 200
    assert shuffle_partitions_for(100 * 1024**4) == 819200
