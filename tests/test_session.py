"""Shared-folder handling: the session's setting is read, never replaced when present."""

from chronicle.plans.runs import output_folder
from chronicle.session import CHECKPOINT_KEY, ensure_checkpoint_dir, shared_dir


def test_shared_dir_comes_from_the_session(spark):
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    assert shared_dir(spark) == configured.rstrip("/")
    before = spark.sparkContext.getCheckpointDir()
    ensure_checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir() == before


def test_publishing_folders_are_fixed_per_input_and_purpose(spark):
    a = output_folder(spark, "gold", "/data/x")
    assert a == output_folder(spark, "gold", "/data/x/")
    assert a != output_folder(spark, "gold", "/data/y")
    assert a != output_folder(spark, "trends", "/data/x")
    assert a.startswith(shared_dir(spark))
