"""Tests that checkpointing restores the original Spark session configuration."""

from contextlib import ExitStack

from metercast.llm.tables import _SHUFFLE_CLEANUP, _shuffle_cleanup_enabled


def test_overlapping_checkpoints_restore_config_after_last_exit(spark):
    original_value = spark.conf.get(_SHUFFLE_CLEANUP)
    with ExitStack() as stack:
        with _shuffle_cleanup_enabled(spark):
            stack.enter_context(_shuffle_cleanup_enabled(spark))
        assert spark.conf.get(_SHUFFLE_CLEANUP) == "true"
    assert spark.conf.get(_SHUFFLE_CLEANUP) == original_value == "false"
