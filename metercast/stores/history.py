"""Readings bucketed by property, for efficient full-history reads of a few properties."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, pmod, xxhash64

from metercast.operators.joins import broadcast_if_small
from metercast.sources.tables import Table
from metercast.stores.sequences import get_high_water_mark

READING_COLUMNS = (
    "seq bigint, property_id bigint, reading_time timestamp_ntz, consumption double, "
    "temp_outside double, appended_at timestamp_ntz"
)

# Properties are hashed to sub-buckets (the "shelf" column). Each bucket directory holds a contiguous
# range of sub-buckets, and its files are sorted by sub-bucket so scans can skip row groups.
N_SHELVES = 4096
N_BUCKETS = 32


def property_bucket() -> Column:
    """Hash ``property_id`` to its sub-bucket (``shelf``)."""
    return pmod(xxhash64("property_id"), N_SHELVES)


class ReadingHistory:
    """Stores all readings, including duplicates and corrections, bucketed by property."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{READING_COLUMNS}, shelf bigint"
        partition_spec = ("shelf", N_SHELVES // N_BUCKETS)
        self.table = Table(
            spark, f"{folder}/reading_history", schema, period=partition_spec
        )

    def append(self, readings: DataFrame, token: str | None = None) -> None:
        """Append new readings to their buckets."""
        self.table.append(readings.withColumn("shelf", property_bucket()), token)

    def catch_up(self, readings: DataFrame) -> None:
        """Incrementally load an append-only table. The ``seq`` filter lets the scan skip old files."""
        if self.table.n_writes():
            readings = readings.where(
                col("seq") > get_high_water_mark(self.table, "seq")
            )
        if not readings.isEmpty():
            self.append(readings)

    def of(self, properties: DataFrame) -> DataFrame:
        """Return the readings for the given properties, scanning only their buckets."""
        property_ids = broadcast_if_small(properties.select("property_id").distinct())
        (sub_buckets,) = property_ids.agg(collect_set(property_bucket())).first()
        readings = self.table.read(
            {sub_bucket // self.table.period[1] for sub_bucket in sub_buckets}
        )
        in_list = ", ".join(map(str, sub_buckets)) or "NULL"
        return readings.where(f"shelf IN ({in_list})").join(
            property_ids, "property_id", "left_semi"
        )
