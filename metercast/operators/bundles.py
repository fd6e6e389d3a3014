"""Batch properties into bundles of a few dozen for grouped Python UDFs.

The per-group transfer overhead between Spark and Python exceeds the work for a typical property.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, pmod, xxhash64

from metercast.session import spread

PROPERTIES_PER_BUNDLE = 32
# Minimum number of bundles per task, to avoid skew.
_BUNDLES_PER_TASK = 16


def group_into_bundles(df: DataFrame, n_properties: int) -> GroupedData:
    """Group rows by a hash bucket of ``property_id``. Bucket count scales with ``n_properties``."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_bundles = max(
        n_properties // PROPERTIES_PER_BUNDLE, n_partitions * _BUNDLES_PER_TASK
    )
    bundle_id = pmod(xxhash64(col("property_id").cast("long")), n_bundles)
    return spread(df.withColumn("bundle", bundle_id), ["bundle"]).groupBy("bundle")


class Bundle:
    """One bundle's rows within a task, sorted for lookup by ``property_id``."""

    def __init__(self, table: pa.Table):
        self._rows = table.sort_by("property_id")
        self._owners = self._rows["property_id"].to_numpy()

    def of(self, property_id: int) -> pa.Table:
        """Return the rows for ``property_id``, or an empty table if there are none."""
        start, end = (
            np.searchsorted(self._owners, property_id, side)
            for side in ("left", "right")
        )
        return self._rows.slice(start, end - start)
