"""Test that readings and model weights are partitioned by property in one shuffle each."""

import math
import random
import re
from contextlib import contextmanager
from datetime import date

import pytest

from metercast.operators import days, joins
from metercast.sources.inputs import read_input
from tests.tables import NAN, add_files, hour, model, reading

READINGS_SCHEMA = (
    "seq bigint, property_id bigint, reading_time timestamp_ntz, "
    "consumption double, temp_outside double"
)


@contextmanager
def setting(spark, name, value):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def shuffled_columns(df) -> list[set[str]]:
    """Return the input column names of each shuffle in the query plan."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def reference_daily_measures(rows) -> dict:
    """Replay readings in order to get hourly consumption and temperature by property and day."""
    packed = {}
    for seq, property_id, time, *values in sorted(rows, key=lambda row: row[0] or 0):
        day = (time.date() - date(1970, 1, 1)).days
        y, temp = packed.setdefault((property_id, day), ([None] * 24, [None] * 24))
        for hourly_values, value in zip((y, temp), values):
            if seq is not None and value is not None and math.isfinite(value):
                hourly_values[time.hour] = (
                    1e-5 if hourly_values is y and value <= 0 else value
                )
    return packed


@pytest.mark.parametrize(
    "owners, n_broadcast", [(None, 10), ([1, 3, 3], 10), ([1, 3, 3], 0)]
)
def test_keeps_latest_finite_value_across_partial_aggregates(
    spark, monkeypatch, owners, n_broadcast
):
    rng = random.Random(1)
    seqs = [*range(-300, 300), *range(2**63 - 50, 2**63), *range(-(2**63), 50 - 2**63)]
    seqs += [None] * 30
    rng.shuffle(seqs)
    times = [hour(h) for h in [*range(30), -600_001, -600_000]]

    def random_value():
        return rng.choice([None, NAN, math.inf, 0.0, -rng.random(), rng.random()])

    rows = [
        (seq, rng.randint(1, 3), rng.choice(times), random_value(), random_value())
        for seq in seqs
    ]
    rows.append((1000, 1, hour(500), NAN, None))
    monkeypatch.setattr(days, "READINGS_PER_FOLD", 40, raising=False)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", n_broadcast)
    properties_df = owners and spark.createDataFrame(
        [(property_id,) for property_id in owners], "property_id bigint"
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "25"):
        readings = spark.createDataFrame(rows, READINGS_SCHEMA).repartition(2)
        packed = days.pack_readings_by_day(readings, properties_df).collect()
    expected = reference_daily_measures(
        row for row in rows if owners is None or row[1] in owners
    )
    assert sorted(map(tuple, packed)) == sorted(
        key + measures for key, measures in expected.items()
    )


def test_readings_are_deduplicated_before_shuffle(spark, data):
    add_files(data, meter_readings=[reading(1, float(n)) for n in range(500)])
    hourly_df = days.filter_on_the_hour(read_input(spark, data, "meter_readings"))
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "25"):
        assert days._partial_aggregates(hourly_df).count() == 1
