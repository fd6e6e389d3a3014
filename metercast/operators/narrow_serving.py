"""Serve a micro-batch of forecast queries, reading only the properties and times they need."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exists,
    lit,
    transform,
)

from metercast.functions import clock
from metercast.functions.model import Holidays
from metercast.operators import joins, serving
from metercast.operators.days import actual_days
from metercast.operators.joins import Ranges
from metercast.operators.serving import QUERY_KEY, ServingTables
from metercast.session import materialize
from metercast.settings import HORIZON, N_LAGS


class ScanPruner:
    """Prune each table to the rows relevant to ``queries``, pushing time filters down to scans."""

    def __init__(self, queries: DataFrame):
        origin_bounds = queries.groupBy("property_id").agg(
            F.min("origin").alias("first"), F.max("origin").alias("last")
        )
        self._lookbacks = Ranges(
            origin_bounds, clock.add_hours("first", -N_LAGS), "last"
        )
        self._properties = self._lookbacks.rows.select("property_id")
        if self._lookbacks.are_few:
            self._properties = broadcast(self._properties)
        bounds = (F.min(clock.to_micros("first")), F.max(clock.to_micros("last")))
        self._first, self._last = (
            ts or 0 for ts in self._lookbacks.rows.agg(*bounds).first()
        )

    def readings(self, readings: DataFrame) -> DataFrame:
        """Prune readings to the queries' lookback windows."""
        return self._lookbacks.prune(readings, "reading_time")

    def outlooks(self, outlooks: DataFrame) -> DataFrame:
        """Keep issues from the first that covers a requested hour; older ones are not needed."""
        queried = outlooks.join(self._properties, "property_id", "left_semi")
        first = clock.from_micros(self._first)
        last = clock.from_micros(self._last)
        in_horizon = queried.where(
            clock.in_time_range("ds", first, clock.add_hours(last, HORIZON))
        )
        (oldest,) = in_horizon.agg(
            clock.to_micros(coalesce(F.min("issued_at"), last))
        ).first()
        return queried.where(col("issued_at").between(clock.from_micros(oldest), last))

    def models(self, models: DataFrame) -> DataFrame:
        """Keep the queried properties' models published at or before the latest origin."""
        published = models.where(col("published_at") <= clock.from_micros(self._last))
        return published.join(self._properties, "property_id", "left_semi")


def answer_with_pruning(
    queries: DataFrame,
    readings: DataFrame,
    outlooks: DataFrame,
    models: DataFrame,
    holidays: Holidays,
    load_readings: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the same results as :func:`serving.answer`, at a cost that scales with the queries.

    Only non-positive forecasts need the full history, to floor them at the lowest actual so far.
    ``load_readings`` loads it for a DataFrame of properties; if omitted, ``readings`` is scanned.
    """
    pruner = ScanPruner(queries)
    days = actual_days(pruner.readings(readings))
    tables = ServingTables(
        days, pruner.outlooks(outlooks), pruner.models(models), holidays
    )
    inputs = serving.gather_inputs(queries, tables).withColumn(
        "lowest", lit(None).cast("double")
    )
    forecasts = materialize(serving.forecast(inputs, tables.models, holidays))
    to_floor = forecasts.where(exists("yhat", lambda value: value.isNull())).select(
        *QUERY_KEY
    )
    n_to_floor, max_origin = to_floor.agg(
        count("*"), F.max(clock.to_micros("origin"))
    ).first()
    if not n_to_floor:
        return forecasts
    source_readings = load_readings(to_floor) if load_readings else readings
    past_readings = source_readings.where(
        col("reading_time") <= clock.from_micros(max_origin)
    )
    if n_to_floor <= joins.MAX_BROADCAST_ROWS:
        history = actual_days(
            past_readings.join(broadcast(to_floor), "property_id", "left_semi")
        )
    else:
        # Aggregate before the shuffle join to avoid skew from a hot property's raw readings.
        history = actual_days(past_readings).join(to_floor, "property_id", "left_semi")
    floors = serving.with_history(to_floor, history).drop("lags")
    floored = transform("yhat", lambda value: coalesce(value, "lowest"))
    return forecasts.join(floors, QUERY_KEY, "left").withColumn("yhat", floored)
