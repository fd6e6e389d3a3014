"""Helpers for reading corpus tables and checkpointing results so they survive executor loss."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from metercast.operators.joins import MAX_BROADCAST_ROWS
from metercast.session import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of running checkpoints, and the config value to restore afterwards.
_active_checkpoints: Counter[SparkSession] = Counter()
_saved_settings: dict[SparkSession, str] = {}
_lock = Lock()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and have Spark delete its upstream shuffle files.

    Those files are never read again, so peak disk usage is bounded by the job's largest step.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df.select("*"))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup. The config is session-wide, so the last thread to exit restores it."""
    with _lock:
        _saved_settings.setdefault(spark, spark.conf.get(_SHUFFLE_CLEANUP))
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
        _active_checkpoints[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_checkpoints[spark] -= 1
            if not _active_checkpoints[spark]:
                del _active_checkpoints[spark]
                spark.conf.set(_SHUFFLE_CLEANUP, _saved_settings.pop(spark))


def broadcast_if_small(df: DataFrame, n_items: Column | None = None) -> DataFrame:
    """Checkpoint ``df`` ahead of a join to the texts, and broadcast it if it is small enough.

    ``n_items`` is the number of array elements per row, which count towards the size limit.
    Above the limit, a sort-merge join is used, which shuffles both sides.
    """
    df = checkpoint_and_cleanup(df)
    size = df.agg(F.sum(lit(1) if n_items is None else n_items + 1)).first()[0] or 0
    return broadcast(df) if size <= MAX_BROADCAST_ROWS else df.hint("merge")
