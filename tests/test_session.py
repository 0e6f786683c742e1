"""Storage locations come from the session's settings."""

from __future__ import annotations

from vaxlake.session import ensure_checkpoint_dir, run_dir, shared_dir


def test_checkpoint_dir_is_kept_when_set(spark):
    before = spark.sparkContext.getCheckpointDir()
    assert before
    assert ensure_checkpoint_dir(spark) == before
    assert spark.sparkContext.getCheckpointDir() == before


def test_run_dirs_are_fresh_and_below_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b
    assert a.startswith(base.rstrip("/")) and b.startswith(base.rstrip("/"))
