"""Test ingest job outputs and hourly series transformations on synthetic readings."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from metercast.plans import ingest, ingest_sql, series
from metercast.stores.uploads import UploadStore
from metercast.stores.workspace import Workspace
from tests.compare import assert_same_rows, column_values, to_records, run_sql
from tests.tables import add_files, load, reading


def test_missing_input_fails_job(spark, data):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest.ingest_reading_uploads(spark, data)


def test_ingest_loads_or_quarantines_lines_idempotently(spark, awkward, out):
    ingest.ingest_reading_uploads(spark, awkward, out)
    lines = ingest.ingest_reading_uploads(spark, awkward, out)
    assert_same_rows(lines, run_sql(awkward, ingest_sql.INGEST_READING_UPLOADS))
    store = UploadStore(spark, out)
    assert None not in column_values(store.readings.read(), "cal_hour")
    csv_by_id = {
        row["upload_id"]: row["csv_text"]
        for row in to_records(load(awkward, "csv_uploads"))
    }
    for record in to_records(store.quarantine.read()):
        assert record["status"] != "ok"
        source_line = csv_by_id[record["upload_id"]].split("\n")[record["line_no"] - 1]
        assert record["line"] == source_line.rstrip("\r")


def test_uploads_are_appended_in_order_without_duplicates(spark, awkward, data, out):
    uploads = load(awkward, "csv_uploads")
    initial = load(awkward, "meter_readings")
    add_files(data, meter_readings=initial, csv_uploads=uploads.slice(7))
    ingest.append_daily_readings(spark, data, out)
    add_files(data, csv_uploads=uploads.slice(0, 7))
    report = ingest.append_daily_readings(spark, data, out)
    assert_same_rows(report, run_sql(awkward, ingest_sql.APPEND_DAILY_READINGS))

    stored = Workspace(spark, data, out).stored_readings.read().toArrow()
    assert column_values(stored, "seq", by="seq") == list(range(1, stored.num_rows + 1))
    appended_ids = column_values(stored, "upload_id", by="seq")[initial.num_rows :]
    assert appended_ids == sorted(appended_ids)


def test_splits_are_sized_by_row_count_and_overwrite_previous_output(
    spark, awkward, data, out
):
    long_series = [reading(h, 1.0) for h in range(100)]
    short_series = [reading(h, 1.0, 2) for h in range(60)]
    ingest.preprocess_readings(spark, awkward, out)
    result = ingest.preprocess_readings(
        spark, add_files(data, meter_readings=long_series + short_series), out
    )
    assert sorted(result.groupBy("property_id", "split").count().collect()) == [
        (1, "test", 24),
        (1, "train", 28),
        (1, "valid", 48),
        (2, "test", 24),
        (2, "valid", 36),
    ]
    for split in ("train", "valid", "test"):
        expected = result.where(result.split == split).drop("split")
        written = spark.read.csv(
            f"{out}/splits/split={split}", expected.schema, header=True
        )
        assert_same_rows(written, expected)


def test_deduplication_runs_before_flooring(spark, data):
    add_files(data, meter_readings=[reading(0, y) for y in (0.3, 0.3, 0.4, 0.0, -1.0)])
    assert column_values(ingest.preprocess_readings(spark, data), "y", by="pos") == [
        0.3,
        0.4,
        1e-5,
        1e-5,
    ]


def test_read_upload_applies_inferred_schema(spark, awkward, out):
    ingest.read_delimited_uploads(spark, awkward, out)
    uploads = to_records(load(awkward, "csv_uploads"))
    (upload_id,) = [
        row["upload_id"] for row in uploads if row["csv_text"].startswith('"a;b"')
    ]
    df = ingest.read_upload(spark, out, upload_id)
    assert df.columns == ["a;b", "a", "a", "", "t"]
    assert max(map(tuple, df.collect())) == (
        1,
        1.5,
        True,
        None,
        datetime(2024, 3, 31, 3),
    )


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (series.hourly_grid, [1, None, None, 4]),
        (series.fill_gaps_with_mean, [1, 2.5, 2.5, 4]),
        (series.impute_gaps, [1, 2, 3, 4]),
    ],
)
def test_gaps_are_left_null_or_imputed(spark, data, report, expected):
    add_files(
        data, meter_readings=[reading(1, 1.0), reading(2.5, 9.0), reading(4, 4.0)]
    )
    assert column_values(report(spark, data), "y", by="ds") == expected


def test_hourly_grid_applies_conflict_resolution_strategy(spark, data):
    add_files(data, meter_readings=[reading(0, 1.0), reading(0, 2.0), reading(0, None)])
    assert column_values(series.hourly_grid(spark, data, "last"), "y") == [2.0]
    assert column_values(series.hourly_grid(spark, data, "mean"), "y") == [1.5]
    with pytest.raises(
        Exception, match="conflicting consumption for 1 2024-03-29 15:00"
    ):
        series.hourly_grid(spark, data, "error").collect()


def test_hourly_grid_spans_multi_year_gap(spark, data):
    add_files(data, meter_readings=[reading(0, 1.0), reading(20_000, 2.0)])
    hours = column_values(series.hourly_grid(spark, data), "ds")
    assert len(hours) == len(set(hours)) == 20_001


def test_multi_year_gap_is_filled_by_multiple_tasks(spark, data):
    # Hours -343 and -344 lie on either side of a block boundary.
    hours = [-90_000, -344, -343, 0]
    add_files(data, meter_readings=[reading(h, 1.0) for h in hours])
    pdf = (
        series.hourly_grid(spark, data)
        .selectExpr("*", "spark_partition_id() task")
        .toPandas()
    )
    assert len(pdf) == pdf.ds.nunique() == 90_001
    assert pdf.n_rows.sum() == pdf.y.count() == len(hours)
    assert pdf.task.value_counts().max() < 0.7 * len(pdf)
