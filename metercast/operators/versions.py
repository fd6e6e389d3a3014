"""Point-in-time views of readings, before late-arriving rows and corrections were applied."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    when,
)

from metercast.functions import clock
from metercast.functions.numbers import floor_div, is_finite, aggregate_per_slot
from metercast.operators.days import MEASURES
from metercast.operators.joins import broadcast_if_small, skew_aware_join
from metercast.operators.readings import floored, filter_on_the_hour, filter_usable
from metercast.operators.ridge import Measure
from metercast.session import materialize
from metercast.settings import HORIZON, N_LAGS


def reading_versions(
    readings: DataFrame, cutoffs: DataFrame, time_col: str
) -> DataFrame:
    """Return the hourly reading versions needed for each property's ``cutoffs``.

    ``known_at`` is when a version becomes visible. Readings for an hour that arrived on the same
    day with no cutoff between them are compacted into one row. This keeps the row count low however
    often an hour is resent, and lets many cutoffs share the same versions.
    """
    cutoffs = cutoffs.select("property_id", clock.to_micros(time_col).alias("moment"))
    latest_cutoffs = cutoffs.groupBy("property_id").agg(
        F.max("moment").alias("last_moment")
    )
    day_end = (floor_div("moment", clock.DAY) + 1) * clock.DAY - 1
    cutoffs_by_day = cutoffs.groupBy("property_id", day_end.alias("day_end")).agg(
        collect_set("moment").alias("moments")
    )
    next_cutoff = array_min(F.filter("moments", lambda cutoff: cutoff >= col("moment")))
    valid_seqs = {
        name: when(is_finite(raw_col), col("seq")) for name, raw_col in MEASURES.items()
    }
    return (
        filter_on_the_hour(readings)
        .withColumn("moment", clock.to_micros("appended_at"))
        .join(broadcast_if_small(latest_cutoffs), "property_id")
        .where("moment <= last_moment")
        .withColumn("day_end", day_end)
        .join(broadcast_if_small(cutoffs_by_day), ["property_id", "day_end"], "left")
        .groupBy(
            "property_id",
            clock.to_epoch_hour("ds").alias("hour"),
            coalesce(next_cutoff, "day_end").alias("known_at"),
        )
        .agg(
            *(
                max_by(raw_col, valid_seqs[name]).alias(name)
                for name, raw_col in MEASURES.items()
            ),
            *(F.max(seq).alias(f"{name}_seq") for name, seq in valid_seqs.items()),
        )
        .withColumn("y", floored("y"))
    )


def with_first_available_history(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Add each forecast request's ``lags`` as of the earliest time it could be served.

    ``as_of`` is the latest of the origin and the initial arrival times of the first and last lags,
    in epoch microseconds. It falls back to the end of the horizon if either has not arrived by then.
    """
    origin = col("origin_hour")
    lag_hours = col("origin_hour") - col("hour")
    lookback_days = sequence(
        floor_div(origin - (N_LAGS - 1), 24), floor_div(origin, 24)
    )
    keyed_requests = requests.withColumn("origin_hour", clock.to_epoch_hour("origin"))
    hourly_readings = filter_usable(readings).withColumn(
        "hour", clock.to_epoch_hour("ds")
    )
    join_keys = ["property_id", "origin_hour"]
    lag_readings = materialize(
        hourly_readings.withColumn("day", floor_div("hour", 24))
        .join(
            keyed_requests.select(*join_keys, explode(lookback_days).alias("day")),
            ["property_id", "day"],
        )
        .where(lag_hours.between(0, N_LAGS - 1))
        .withColumns(
            {"slot": N_LAGS - 1 - lag_hours, "arrival": clock.to_micros("appended_at")}
        )
        .select(*join_keys, "slot", "arrival", "seq", floored("consumption").alias("y"))
    )
    deadline = (origin + HORIZON) * clock.HOUR
    boundary_arrivals = (
        F.min(when(col("slot") == slot, col("arrival"))) for slot in (0, N_LAGS - 1)
    )
    as_of = greatest(
        origin * clock.HOUR,
        *(least(arrival, deadline) for arrival in boundary_arrivals),
    )
    lags = aggregate_per_slot(
        "max_by(y, if(slot = {slot} AND arrival <= as_of, seq, null))", N_LAGS
    )
    lag_features = (
        skew_aware_join(
            lag_readings,
            lag_readings.groupBy(*join_keys).agg(as_of.alias("as_of")),
            join_keys,
        )
        .groupBy(*join_keys, "as_of")
        .agg(lags.alias("lags"))
    )
    null_lags = array_repeat(lit(None).cast("double"), N_LAGS)
    return keyed_requests.join(lag_features, join_keys, "left").select(
        *requests.columns,
        coalesce("as_of", deadline).alias("as_of"),
        coalesce("lags", null_lags).alias("lags"),
    )


class ReadingHistory:
    """In-memory view of one property's :func:`reading_versions`, for lookups within a task."""

    def __init__(self, versions: pa.Table):
        self._measures = []
        for name in MEASURES:
            non_null = versions.filter(versions[name].is_valid())
            non_null = non_null.sort_by(
                [("hour", "ascending"), (f"{name}_seq", "ascending")]
            )
            self._measures.append(
                [non_null[column].to_numpy() for column in ("hour", "known_at", name)]
            )

    def as_of(self, cutoff: int) -> list[Measure]:
        """Return each hour's latest finite consumption and temperature as of ``cutoff``."""
        measures = []
        for hours, known_at, values in self._measures:
            visible_idx = np.flatnonzero(known_at <= cutoff)
            latest_idx = visible_idx[np.diff(hours[visible_idx], append=np.inf) > 0]
            measures.append(Measure(hours[latest_idx], values[latest_idx]))
        return measures
