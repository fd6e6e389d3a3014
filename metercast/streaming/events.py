"""Pack a time slice of readings and forecasts into a small number of input rows for a ``Watch``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_contains,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    lit,
    max_by,
    when,
)

from metercast.functions import clock
from metercast.functions.numbers import finite, floor_div
from metercast.operators.joins import broadcast_if_small, skew_aware_join
from metercast.operators.readings import floored, filter_usable
from metercast.session import materialize
from metercast.stores.history import ReadingHistory
from metercast.streaming.arrivals import TimeSlice
from metercast.streaming.watch import (
    HORIZON_DURATION,
    PACKED_SCHEMA,
    START_OF_TIME,
    needs_history,
    pack,
)

EVENTS_SCHEMA = f"{PACKED_SCHEMA}, recalled boolean"

_LOWEST_SEQ = -(2**63)
# Compaction requires shuffles, so it only pays off for properties above this threshold.
_VERSIONS_PER_HOUR = 4


def _versions(
    df: DataFrame, is_prediction: bool, time_col: str, value: Column
) -> DataFrame:
    return df.select(
        "property_id",
        lit(is_prediction).alias("is_prediction"),
        clock.to_micros("ds").alias("ds"),
        clock.to_micros(time_col).alias("time"),
        when(value.isNull(), _LOWEST_SEQ).otherwise(col("seq")).alias("seq"),
        value.alias("value"),
    )


def _compact_versions(versions: DataFrame, end_times: DataFrame) -> DataFrame:
    """Keep each hour's latest value per forecast origin and per possible decision time.

    A decision can occur when an hour is first measured or when a forecast ends. Decision times are
    collected by property and day, so the calendar bounds how much data one task receives here.
    """
    time = col("time")
    day = floor_div("time", clock.DAY).alias("day")
    measured = versions.where("NOT is_prediction")
    first_arrivals = (
        measured.groupBy("property_id", "ds").agg(F.min(time).alias("time")).drop("ds")
    )
    window = Window.partitionBy("property_id").orderBy(desc("day"))
    next_time = F.min(array_min("moments")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    times_by_day = (
        first_arrivals.unionByName(end_times)
        .select("property_id", day, time)
        .unionByName(measured.select("property_id", day), allowMissingColumns=True)
        .groupBy("property_id", "day")
        .agg(collect_set(time).alias("moments"))
        .withColumn("following", next_time)
    )
    same_day_match = array_min(F.filter("moments", lambda candidate: candidate > time))
    exact_match = when(col("is_prediction") | array_contains("moments", time), time)
    decision_time = coalesce(exact_match, same_day_match, "following").alias("moment")
    latest_aggs = (F.max(time), F.max("seq"), max_by("value", "seq"))
    joined = skew_aware_join(
        versions.select("*", day), times_by_day, ["property_id", "day"], "left"
    )
    compacted = joined.groupBy("property_id", "is_prediction", "ds", decision_time).agg(
        *latest_aggs
    )
    return compacted.drop("moment").toDF(*versions.columns)


def pack_events(
    time_slice: TimeSlice,
    history: ReadingHistory,
    grace: int,
    extra_forecasts: DataFrame | None = None,
) -> DataFrame:
    """Return ``EVENTS_SCHEMA`` rows with the versions of each hour that can affect a decision.

    If a property repeatedly resends the same hours, partial aggregation keeps only the latest value
    between two possible decisions, so resends don't increase the input of that property's task.

    If a forecast needs hours that may have been evicted from state after ``grace``, its property is
    flagged as ``recalled`` and its full history is included. ``extra_forecasts`` has the (property,
    ``origin``, ``is_new``) of forecasts that the state receives or holds outside the slice's log.
    """
    value = when(clock.is_whole_hour("ds"), finite("yhat"))
    # Micro-batch scans get no filter pushdown, so each use of the log would rescan the readings.
    predicted = materialize(_versions(time_slice.log, True, "origin", value))
    forecasts = predicted.select("property_id", "time", "ds", lit(True).alias("is_new"))
    if extra_forecasts is not None:
        origin = clock.to_micros("origin")
        extra_rows = extra_forecasts.select(
            "property_id", origin, origin + clock.HOUR, "is_new"
        )
        forecasts = forecasts.union(extra_rows)

    needs_reload = needs_history(col("time"), col("ds"), time_slice.since, grace)
    candidate_ids = (
        forecasts.where(col("is_new") & needs_reload).select("property_id").distinct()
    )
    reload_ids = (
        materialize(candidate_ids)
        if time_slice.since > START_OF_TIME
        else candidate_ids.limit(0)
    )
    readings = time_slice.readings
    if not reload_ids.isEmpty():
        readings = readings.join(reload_ids, "property_id", "left_anti")
        readings = readings.unionByName(history.of(reload_ids))

    measured = _versions(
        filter_usable(readings), False, "appended_at", floored("consumption")
    )
    end_times = forecasts.select(
        "property_id", (col("time") + HORIZON_DURATION).alias("time")
    )
    versions = measured.unionByName(predicted)
    rate = (count("*") / approx_count_distinct("ds", 0.2)).alias("rate")
    rates = versions.groupBy("property_id").agg(rate)
    hot_keys = broadcast_if_small(rates.where(col("rate") > _VERSIONS_PER_HOUR))
    if not hot_keys.isEmpty():
        hot_versions, hot_end_times = (
            df.join(hot_keys, "property_id", "left_semi")
            for df in (versions, end_times)
        )
        compacted = _compact_versions(materialize(hot_versions), hot_end_times)
        versions = versions.join(hot_keys, "property_id", "left_anti").unionByName(
            compacted
        )
    packed = versions.mapInArrow(
        lambda batches: map(pack, filter(len, batches)), PACKED_SCHEMA
    )
    return packed.unionByName(reload_ids.withColumn("recalled", lit(True)), True)
