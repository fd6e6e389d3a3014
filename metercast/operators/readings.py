"""Clean raw meter readings and aggregate them to one value per hour.

Raw readings include duplicates, corrections and off-hour values, so they can be heavily skewed by
property. These operators first aggregate by property and time, which spreads a hot property across
partitions and combines duplicates before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    avg,
    bit_or,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    get,
    getbit,
    lit,
    max_by,
    min_by,
    pmod,
    raise_error,
    sequence,
    size,
    transform,
    when,
)

from metercast.functions import clock
from metercast.functions.numbers import (
    array_sum,
    bit_mask,
    ceil_div,
    finite,
    floor_div,
    floor_non_positive,
    is_finite,
    last_finite,
    aggregate_per_slot,
)
from metercast.operators.joins import Ranges
from metercast.operators.ordering import with_row_number
from metercast.session import estimate_num_tasks
from metercast.settings import DAY_START_HOUR, READING_FLOOR, TEST_SIZE, VALID_SIZE


def floored(consumption: Column | str) -> Column:
    """Replace non-positive consumption with ``READING_FLOOR`` so errors can be divided by it."""
    return floor_non_positive(consumption, READING_FLOOR)


def identified(readings: DataFrame) -> DataFrame:
    """Drop readings with a null property or timestamp, and rename ``reading_time`` to ``ds``."""
    return readings.where(
        col("property_id").isNotNull() & col("reading_time").isNotNull()
    ).withColumnRenamed("reading_time", "ds")


def filter_on_the_hour(readings: DataFrame) -> DataFrame:
    """Keep readings that have non-null keys and were taken exactly on the hour."""
    return identified(readings).where(clock.is_whole_hour("ds"))


def filter_usable(readings: DataFrame) -> DataFrame:
    """Keep on-the-hour readings with a finite consumption value."""
    return filter_on_the_hour(readings).where(is_finite("consumption"))


def prune_to_event_range(
    readings: DataFrame, events: DataFrame, time_col: str = "ds", hours_before: int = 0
) -> DataFrame:
    """Drop readings outside their property's event time range, when it is cheap to do so."""
    event_ranges = events.groupBy("property_id").agg(
        F.min(time_col).alias("start"), F.max(time_col).alias("end")
    )
    lower_bound = clock.add_micros("start", -hours_before * clock.HOUR - 1)
    return Ranges(event_ranges, lower_bound, "end").prune(readings, "reading_time")


def repartition_by_time_range(readings: DataFrame) -> DataFrame:
    """Drop null keys and range-partition by property and time into partitions of bounded size.

    Duplicates are co-located and a hot property spans many partitions, so :func:`clean` and
    :func:`chronological_split` can both reuse this shuffle.
    """
    partition_cols = ["property_id", "reading_time"]
    n_partitions = estimate_num_tasks(readings.sparkSession, readings.count())
    return readings.dropna(subset=partition_cols).repartitionByRange(
        n_partitions, *partition_cols
    )


def get_first_arrivals(readings: DataFrame) -> DataFrame:
    """Keep the lowest ``seq`` per property, time and raw consumption; non-finite counts as null."""
    return (
        identified(readings)
        .groupBy("property_id", "ds", finite("consumption").alias("consumption"))
        .agg(
            F.min("seq").alias("seq"),
            min_by(finite("temp_outside"), "seq").alias("temp"),
        )
        .withColumn("y", floored("consumption"))
        .select("seq", "property_id", "ds", "y", "temp", "consumption")
    )


def clean(readings: DataFrame) -> DataFrame:
    """Deduplicate, then floor consumption. Conflicting values and off-hour readings are kept."""
    return get_first_arrivals(readings).drop("consumption")


def actuals(readings: DataFrame) -> DataFrame:
    """Return ground truth ``y``: the last finite consumption per property and hour, floored."""
    return (
        filter_usable(readings)
        .groupBy("property_id", "ds")
        .agg(floored(max_by("consumption", "seq")).alias("y"))
    )


def _value_or_raise_on_conflict(measure: str) -> Column:
    min_value = F.min(finite(measure))
    max_value = F.max(finite(measure))
    message = concat_ws(" ", lit(f"conflicting {measure} for"), "property_id", "ds")
    return when(min_value < max_value, raise_error(message)).otherwise(min_value)


# Conflict resolution strategies for hours with multiple finite values.
CONFLICT_RESOLVERS = {
    "last": last_finite,
    "mean": lambda measure: avg(finite(measure)),
    "error": _value_or_raise_on_conflict,
}


def hourly_values(readings: DataFrame, on_conflict: str = "last") -> DataFrame:
    """Resolve on-the-hour readings to one finite ``y`` and ``temp`` per hour, with ``n_rows``."""
    resolve = CONFLICT_RESOLVERS[on_conflict]
    return (
        filter_on_the_hour(readings)
        .groupBy("property_id", "ds")
        .agg(
            floored(resolve("consumption")).alias("y"),
            resolve("temp_outside").alias("temp"),
            F.count("*").alias("n_rows"),
        )
    )


def chronological_split(
    cleaned: DataFrame,
    test_size: int = TEST_SIZE,
    valid_size: int = VALID_SIZE,
    in_ranges: bool = False,
) -> DataFrame:
    """Number each property's rows by time and split them into ``train``, ``valid`` and ``test``.

    Set ``in_ranges`` if :func:`repartition_by_time_range` was applied before cleaning.
    """
    numbered = with_row_number(
        cleaned, ["property_id"], ["ds", "seq"], "pos", in_ranges
    )
    n_following = col("pos_total") - col("pos")
    split = (
        when(n_following < test_size, "test")
        .when(n_following < test_size + valid_size, "valid")
        .otherwise("train")
    )
    return numbered.withColumn("split", split).drop("pos_total")


def quality_report(readings: DataFrame) -> DataFrame:
    """Count each property's duplicates, conflicts, invalid values and gaps in one scan."""
    n_rows = col("n_rows")
    consumption = col("consumption")

    def count_rows_where(condition):
        return F.sum(when(condition, n_rows).otherwise(0))

    per_value = (
        identified(readings)
        .groupBy("property_id", "ds", finite("consumption").alias("consumption"))
        .agg(
            F.count("*").alias("n_rows"),
            count_if(finite("temp_outside").isNull()).alias("n_no_temp"),
            F.max("appended_at").alias("appended_at"),
        )
    )
    per_time = per_value.groupBy(
        "property_id", clock.to_micros("ds").alias("time")
    ).agg(
        F.sum(n_rows).alias("n_rows"),
        F.sum(n_rows - 1).alias("n_repeats"),
        F.count(consumption).alias("n_values"),
        count_rows_where(consumption <= 0).alias("n_non_positive"),
        count_rows_where(consumption.isNull()).alias("n_no_consumption"),
        F.sum("n_no_temp").alias("n_no_temp"),
        F.max("appended_at").alias("appended_at"),
    )
    is_whole_hour = col("time") % clock.HOUR == 0
    counts = {
        "n_rows": F.sum(n_rows),
        "n_repeats": F.sum("n_repeats"),
        "n_conflicts": count_if(col("n_values") > 1),
        "n_off_hour": count_rows_where(~is_whole_hour),
        "n_non_positive": F.sum("n_non_positive"),
        "n_no_consumption": F.sum("n_no_consumption"),
        "n_no_temp": F.sum("n_no_temp"),
    }
    observed_hour = when(
        is_whole_hour & (col("n_values") > 0), floor_div("time", clock.HOUR)
    )
    per_day = per_time.groupBy(
        "property_id", floor_div("time", clock.DAY).alias("day")
    ).agg(
        *(count.alias(name) for name, count in counts.items()),
        F.max(clock.to_micros("appended_at") - col("time")).alias("delay"),
        bit_or(bit_mask(pmod(observed_hour, lit(24)))).alias("known_bits"),
    )
    return (
        _with_gaps(per_day)
        .groupBy("property_id")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            (F.max("delay") / clock.HOUR).alias("max_delay_hours"),
            F.sum(array_sum("gaps", "long")).alias("missing_hours"),
            coalesce(F.max(array_max("gaps")), lit(0)).alias("longest_gap"),
        )
    )


def _with_gaps(per_day: DataFrame) -> DataFrame:
    """Add ``gaps``: the number of missing hours before each of the day's observed hours."""
    slots = F.filter(sequence(lit(0), lit(23)), lambda i: getbit("known_bits", i) == 1)
    preceding_days = (
        Window.partitionBy("property_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def gap_before(hour, i):
        return hour - 1 - coalesce(get("known", i - 1), "known_before", hour - 1)

    return (
        per_day.withColumn(
            "known", transform(slots, lambda slot: col("day") * 24 + slot)
        )
        .withColumn("known_before", F.max(array_max("known")).over(preceding_days))
        .withColumn("gaps", transform("known", gap_before))
    )


def daily_slices(readings: DataFrame) -> DataFrame:
    """Count and sum readings per forecast day; 15:00 also counts in the next day's ``n_closed``."""
    time, day = col("time"), col("day")
    slot = when(
        (time % clock.HOUR == 0) & is_finite("consumption"),
        time / clock.HOUR - day * 24,
    )
    half_open = (
        identified(readings)
        .withColumn("time", clock.to_micros("ds") - DAY_START_HOUR * clock.HOUR)
        .withColumn("day", ceil_div(time, clock.DAY) - 1)
        .withColumn("slot", slot.cast("int") - 1)
        .groupBy("property_id", "day")
        .agg(
            F.count("*").alias("n_rows"),
            count_if(time % clock.DAY == 0).alias("n_at_end"),
            aggregate_per_slot(
                "max_by(consumption, if(slot = {slot}, seq, null))"
            ).alias("y"),
        )
        .withColumn("y", transform(array_compact("y"), floored))
    )
    slices = when(col("n_at_end") > 0, array(day, day + 1)).otherwise(array(day))
    same_day = col("slice") == day
    start_hour = col("slice") * 24 + DAY_START_HOUR
    return (
        half_open.withColumn("slice", explode(slices))
        .groupBy("property_id", clock.from_epoch_hour(start_hour).alias("day_start"))
        .agg(
            F.sum(when(same_day, col("n_rows")).otherwise(col("n_at_end"))).alias(
                "n_closed"
            ),
            F.sum(when(same_day, col("n_rows")).otherwise(0)).alias("n_half_open"),
            F.sum(when(same_day, size("y")).otherwise(0)).alias("n_hours"),
            F.sum(when(same_day & (size("y") > 0), array_sum("y"))).alias("total_y"),
        )
    )


def append_report(readings: DataFrame) -> DataFrame:
    """Compare uploaded rows (those with an ``upload_id``) with each property's stored readings."""
    is_uploaded = col("upload_id").isNotNull()
    upload_stats = (
        identified(
            prune_to_event_range(readings, readings.where(is_uploaded), "reading_time")
        )
        .groupBy("property_id", "ds", finite("consumption").alias("consumption"))
        .agg(bool_or(is_uploaded).alias("appended"), bool_and(is_uploaded).alias("new"))
        .groupBy("property_id", "ds")
        .agg(
            count_if("new").alias("n_new"),
            (bool_or("appended") & (F.count("consumption") > 1)).alias("conflicts"),
        )
        .groupBy("property_id")
        .agg(F.sum("n_new").alias("n_new"), count_if("conflicts").alias("n_conflicts"))
    )
    return (
        identified(readings)
        .groupBy("property_id")
        .agg(
            count_if(~is_uploaded).alias("n_stored"),
            count_if(is_uploaded).alias("n_appended"),
            F.max("ds").alias("last_ds"),
        )
        .join(upload_stats, "property_id", "left")
        .select(
            "property_id", "n_stored", "n_appended", "n_new", "n_conflicts", "last_ds"
        )
        .fillna(0, ["n_new", "n_conflicts"])
    )
