"""As-of, lookup and range joins that handle data skewed by property."""

from collections.abc import Sequence
from copy import copy

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lit,
    struct,
    when,
)

from metercast.functions.clock import (
    HOUR,
    ceil_time,
    from_micros,
    in_time_range,
    to_micros,
)
from metercast.functions.numbers import ColumnOrName
from metercast.session import materialize

# Row limit for broadcast joins. With a few numeric columns, this is tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def join_as_of_origin(
    origins: DataFrame,
    events: DataFrame,
    order_by: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """As-of join each (property, hour-aligned origin) to its latest event at or before the origin.

    ``order_by`` must start with the event time; its columns and those in ``carry`` are added to the
    output. Only the latest event in each hour can match, so the window has at most two rows per
    property and hour.
    """
    time_col, *other_cols = *order_by, *carry
    # max uses hash aggregation on a plain column, but sort aggregation on a struct.
    latest_event = (
        F.max(struct(time_col, *other_cols))
        if other_cols
        else struct(F.max(time_col).alias(time_col))
    )
    hourly_events = events.groupBy(
        "property_id", ceil_time(time_col, HOUR).alias("origin")
    ).agg(latest_event.alias("_event"))
    cumulative_window = (
        Window.partitionBy("property_id")
        .orderBy("origin")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        origins.unionByName(hourly_events, allowMissingColumns=True)
        .withColumn("_current", last("_event", True).over(cumulative_window))
        .where(col("_event").isNull())
        .select(*origins.columns, "_current.*")
    )


def skew_aware_join(
    skewed_df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``skewed_df``, which may have hot keys, to a ``table`` grouped by the join keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. The rebalance hint forces one even when ``table`` is already partitioned by the keys.
    """
    return skewed_df.join(table.hint("rebalance"), list(keys), how)


def broadcast_if_small(df: DataFrame, otherwise: str = "merge") -> DataFrame:
    """Materialize a narrow, fixed-width DataFrame and broadcast it if within the row limit."""
    df = materialize(df)
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df.hint(otherwise)


class Ranges:
    """Per-property time ranges (``after``, ``until``], open-ended if ``until`` is omitted.

    The bounds are columns of a table with one row per property, which is materialized as ``rows``.
    """

    def __init__(
        self, df: DataFrame, after: ColumnOrName, until: ColumnOrName | None = None
    ):
        self.rows = materialize(df)
        self._after = after
        self._until = until
        end_micros = lit(None).cast("long") if until is None else to_micros(until)
        n_rows, self._earliest, self._latest = self.rows.agg(
            count("*"),
            F.min(to_micros(after)),
            when(count(end_micros) == count("*"), F.max(end_micros)),
        ).first()
        self.are_few = n_rows <= MAX_BROADCAST_ROWS

    def open_ended(self) -> "Ranges":
        """Return a copy of these ranges without an upper bound."""
        ranges = copy(self)
        ranges._until = None
        return ranges

    def select(self, df: DataFrame, time: str) -> DataFrame:
        """Return the rows whose ``time`` falls within their property's range.

        A small range table is broadcast. Otherwise each range is replicated for its property's
        days in range and joined on (property, day), distributing a hot property over many tasks.
        """
        until = lit(None).cast("timestamp_ntz") if self._until is None else self._until
        bounds = self.rows.select("property_id", self._after, until)
        bounds = bounds.toDF("property_id", "_after", "_until")
        df = self._within_span(df, time)
        if self.are_few:
            joined = df.join(broadcast(bounds), "property_id")
        else:
            df_with_day = df.withColumn("_day", col(time).cast("date"))
            join_keys = ["property_id", "_day"]
            daily_bounds = (
                df_with_day.select(*join_keys).distinct().join(bounds, "property_id")
            )
            day_in_range = (
                "_day >= date(_after) AND (_until IS NULL OR _day <= date(_until))"
            )
            joined = df_with_day.join(daily_bounds.where(day_in_range), join_keys)
        in_range = in_time_range(time, col("_after"), coalesce("_until", time))
        return joined.where(in_range).select(*df.columns)

    def prune(self, df: DataFrame, time: str) -> DataFrame:
        """Prune rows without a shuffle. This is best-effort, so out-of-range rows may remain.

        The overall time bounds are pushed down to the scan. Per-property ranges are also applied
        if the range table is small enough to broadcast.
        """
        return self.select(df, time) if self.are_few else self._within_span(df, time)

    def _within_span(self, df: DataFrame, time: str) -> DataFrame:
        if self._earliest is not None:
            df = df.where(col(time) > from_micros(self._earliest))
        if self._until is not None and self._latest is not None:
            df = df.where(col(time) <= from_micros(self._latest))
        return df
