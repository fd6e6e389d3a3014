"""Rule-based Finnish holiday calendar for years not yet covered by a table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, lit, next_day

from metercast.functions.numbers import floor_div

# Finnish public holidays are defined by a fixed (month, day), a day offset from Easter Sunday, or
# the first given weekday on or after a (month, day).
FIXED_DATES = {
    "new_year": (1, 1),
    "epiphany": (1, 6),
    "may_day": (5, 1),
    "independence": (12, 6),
    "christmas_eve": (12, 24),
    "christmas": (12, 25),
    "second_christmas": (12, 26),
}
DAYS_FROM_EASTER = {
    "good_friday": -2,
    "easter": 0,
    "easter_monday": 1,
    "ascension": 39,
    "whitsun": 49,
}
FIRST_WEEKDAYS = {
    "midsummer_eve": ("Friday", 6, 19),
    "midsummer": ("Saturday", 6, 20),
    "all_saints": ("Saturday", 10, 31),
}


def _easter(year: Column) -> Column:
    """Compute the date of Easter, the Sunday after the Gregorian paschal full moon."""
    century = floor_div(year, 100)
    metonic_year = year % 19
    correction = century - floor_div(century, 4) - floor_div(8 * century + 13, 25)
    days = (19 * metonic_year + 15 + correction) % 30
    days -= ((days == 29) | ((days == 28) & (metonic_year > 10))).cast("int")
    full_moon = date_add(F.make_date(year, lit(3), lit(21)), days.cast("int"))
    return next_day(full_moon, "Sunday")


def finnish_holidays(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Build Finland's ``holiday_calendar`` rows for an inclusive range of years."""
    year = col("id").cast("int")

    def make_date(month, day):
        return F.make_date(year, lit(month), lit(day))

    dates = {name: make_date(*month_day) for name, month_day in FIXED_DATES.items()}
    dates |= {name: date_add("easter", days) for name, days in DAYS_FROM_EASTER.items()}
    for name, (weekday, *month_day) in FIRST_WEEKDAYS.items():
        dates[name] = next_day(date_sub(make_date(*month_day), 1), weekday)
    return (
        spark.range(first_year, last_year + 1)
        .withColumn("easter", _easter(year))
        .withColumns(dates)
        .unpivot([], list(dates), "holiday_name", "holiday_date")
        .select("holiday_date", lit("FI").alias("country"), "holiday_name")
    )
