"""Tests that streaming jobs match batch results despite incremental input and batch replays."""

import random
import re
from itertools import pairwise
from operator import itemgetter

import pytest

from metercast.operators.narrow_serving import ScanPruner
from metercast.sources.inputs import read_input, stream_input
from metercast.streaming import (
    forecasts,
    forecasts_sql,
    gauges,
    gauges_sql,
    readings,
    readings_sql,
)
from metercast.streaming.batches import read_matching_partitions
from tests.compare import assert_same_rows, column_values, to_records, run_sql
from tests.tables import add_files, hour, load, reading, sample

STATIC_TABLES = [
    "meter_readings",
    "temp_outlooks",
    "forecast_models",
    "holiday_calendar",
]

# Job -> (reference SQL, arrival-order column per input (None for random), output table to fail on).
STREAMS = {
    readings.stream_ingest_uploads: (
        readings_sql.STREAM_INGEST_UPLOADS,
        {"csv_uploads": None},
        "upload_ledger",
    ),
    readings.stream_clean_readings: (
        readings_sql.STREAM_CLEAN_READINGS,
        {"meter_readings": "seq"},
        "cleaned_readings",
    ),
    readings.stream_upsert_actuals: (
        readings_sql.STREAM_UPSERT_ACTUALS,
        {"meter_readings": None},
        "current_actuals",
    ),
    forecasts.stream_serve_forecasts: (
        forecasts_sql.STREAM_SERVE_FORECASTS,
        {"forecast_requests": None},
        "rejected_requests",
    ),
    forecasts.stream_forecast_errors: (
        forecasts_sql.STREAM_FORECAST_ERRORS,
        {"meter_readings": None, "prediction_log": None},
        "forecast_errors",
    ),
    gauges.stream_metric_windows: (
        gauges_sql.STREAM_METRIC_WINDOWS,
        {"metric_samples": "received_at"},
        "metric_windows",
    ),
    gauges.stream_error_alerts: (
        gauges_sql.STREAM_ERROR_ALERTS,
        {"metric_samples": "received_at"},
        "error_alerts",
    ),
}


def split_into_batches(data_dir, order_cols, fractions=(0.5, 0.8, 0.97)):
    """Yield the tables' rows in arrival order, split into batches at the cumulative fractions."""
    rng = random.Random(0)
    arrivals = [
        (row[order_col] if order_col else rng.random(), name, row)
        for name, order_col in order_cols.items()
        for row in to_records(load(data_dir, name))
    ]
    arrivals.sort(key=itemgetter(0))
    for start, end in pairwise(
        int(fraction * len(arrivals)) for fraction in (0, *fractions, 1)
    ):
        batch = arrivals[start:end]
        yield {
            name: [row for _, table, row in batch if table == name]
            for name in order_cols
        }


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward, data, out, crash_before, job
):
    reference_sql, order_cols, crash_table = STREAMS[job]
    add_files(
        data,
        **{
            name: load(awkward, name)
            for name in STATIC_TABLES
            if name not in order_cols
        },
    )
    for batch_index, batch in enumerate(
        split_into_batches(awkward, order_cols, (0.6, 0.95))
    ):
        add_files(data, **batch)
        if batch_index == 1:
            with crash_before(crash_table):
                job(spark, data, out)
        else:
            assert_same_rows(job(spark, data, out), run_sql(data, reference_sql))


def test_upsert_actuals_is_idempotent(spark, awkward, out):
    batch_df = spark.read.parquet(f"{awkward}/meter_readings.parquet")
    for _ in range(2):
        actuals = readings.current_actuals(spark, out)
        readings.upsert_actuals(actuals, batch_df, "batch-0")
    expected = run_sql(awkward, readings_sql.STREAM_UPSERT_ACTUALS)
    assert_same_rows(actuals.read().drop("day"), expected)


def test_follow_mode_picks_up_new_files(spark, data, out):
    add_files(data, meter_readings=[reading(0, 1.0)])
    stream_df = stream_input(spark, data, "meter_readings", files_per_batch=1)
    query = readings.start_cleaning(stream_df, out, follow=True)
    try:
        add_files(
            data,
            meter_readings=[reading(0, 1.0) | {"seq": 5}, reading(1, 2.0) | {"seq": 6}],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert column_values(
        readings.cleaned_readings(spark, out).read(), "y", by="ds"
    ) == [1, 2]


def test_late_sample_merges_two_alerts(spark, data, out):
    samples = [
        sample(offset, "model_mae", value)
        for offset, value in [(0, 1.0), (30, 0.0), (45, 1.0)]
    ]
    samples += [sample(0, "model_mape", 50.0), sample(90, "other", 0.0)]
    add_files(data, metric_samples=samples)
    assert column_values(gauges.stream_error_alerts(spark, data, out), "firing_at") == [
        None,
        None,
    ]
    add_files(data, metric_samples=[sample(30, "model_mae", 1.0)])
    assert column_values(gauges.stream_error_alerts(spark, data, out), "firing_at") == [
        hour(1 / 60)
    ]


@pytest.mark.parametrize("table", [readings.cleaned_readings, readings.current_actuals])
def test_single_day_batch_reads_only_its_weekly_partition(spark, data, out, table):
    add_files(data, meter_readings=[reading(24 * day, 1.0) for day in range(70)])
    is_cleaned = table is readings.cleaned_readings
    job = (
        readings.stream_clean_readings if is_cleaned else readings.stream_upsert_actuals
    )
    assert len(job(spark, data, out).inputFiles()) >= 10
    batch_df = table(spark, out).read().orderBy("day").offset(30).limit(1)
    stored_df = read_matching_partitions(table(spark, out), batch_df)
    assert len(stored_df.inputFiles()) == 1
    assert column_values(stored_df, "ds") == [hour(24 * 30)]


def test_serving_pushes_down_time_range_filters(spark, awkward):
    requests_sql = f"SELECT 1L AS property_id, TIMESTAMP_NTZ '{hour(0)}' AS origin"
    pruner = ScanPruner(spark.sql(requests_sql))
    for prune, name, time_col in [
        (pruner.readings, "meter_readings", "reading_time"),
        (pruner.outlooks, "temp_outlooks", "issued_at"),
    ]:
        plan = prune(read_input(spark, awkward, name))._jdf.queryExecution().sparkPlan()
        pushed_filters = plan.collectLeaves().head().metadata().apply("PushedFilters")
        assert re.search(
            rf"GreaterThan\w*\({time_col},.*LessThanOrEqual\({time_col},",
            pushed_filters,
        )
