"""Tests for the file readers, holiday rules and CLI. The malformed CSV lines are synthetic."""

from datetime import date, datetime

import pytest
from dateutil.easter import easter
from pyspark.errors import AnalysisException

from metercast import cli
from metercast.operators.uploads import parse_readings
from metercast.sources import files
from metercast.sources.holidays import finnish_holidays
from metercast.sources.inputs import read_input
from tests.compare import assert_same_rows, to_records

HEADER = "Hour,Time,Note,Property_id,Consumption,Temp_outside,Year,Month,Day\n"
VALID_ROW_TEMPLATE = '3,2024-03-31 03:00:00,"a,b",7.0,{},NA,2024,3,31\n'


def test_readings_csv_maps_columns_by_name_and_preserves_file_order(
    spark, tmp_path, empty
):
    (tmp_path / "a.csv").write_text(HEADER + VALID_ROW_TEMPLATE.format(3))
    (tmp_path / "b.csv").write_text(
        HEADER + VALID_ROW_TEMPLATE.format(2) + VALID_ROW_TEMPLATE.format(-1)
    )
    readings_df = files.read_readings_csv(spark, str(tmp_path))
    assert readings_df.dtypes == read_input(spark, empty, "meter_readings").dtypes
    assert sorted(row[:5] for row in readings_df.collect()) == [
        (seq, 7, datetime(2024, 3, 31, 3), value, None)
        for seq, value in enumerate([3, 2, -1], 1)
    ]


def test_strict_reader_raises_on_invalid_value(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + VALID_ROW_TEMPLATE.format("much"))
    with pytest.raises(Exception, match="bad Consumption: much"):
        files.read_readings_csv(spark, str(tmp_path))


@pytest.mark.parametrize(
    "read", [files.read_readings_csv, files.read_delimited, files.read_as_uploads]
)
def test_missing_path_raises(spark, out, read):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read(spark, out)


def test_read_delimited_infers_schema_from_all_rows(spark, tmp_path):
    lines = ["n;x.y;ok;at;note;none", '1;2;TRUE;2024-03-31T03:00:00;"a;""b""";']
    lines += ["short;line", ";.5;;;7;"]
    (tmp_path / "lab.csv").write_text("\ufeff" + "\r\n".join(lines), encoding="utf-8")
    df = files.read_delimited(spark, str(tmp_path / "lab.csv"), ";")
    assert df.columns == lines[0].split(";")
    expected_types = [
        "bigint",
        "double",
        "boolean",
        "timestamp_ntz",
        "string",
        "string",
    ]
    assert [data_type for _, data_type in df.dtypes] == expected_types
    assert list(map(tuple, df.collect())) == [
        (1, 2.0, True, datetime(2024, 3, 31, 3), 'a;"b"', None),
        (None, 0.5, None, None, "7", None),
    ]
    assert len(df.select("n").collect()) == df.count() == 2


def test_reads_directory_as_uploads(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        HEADER + VALID_ROW_TEMPLATE.format(1) + VALID_ROW_TEMPLATE.format("much")
    )
    (tmp_path / "b.csv").write_text("x\n1\n")
    lines = to_records(parse_readings(files.read_as_uploads(spark, str(tmp_path))))
    assert sorted(line["status"] for line in lines) == ["bad_header", "bad_value", "ok"]
    assert len({line["upload_id"] for line in lines}) == 2


def test_holiday_rules_match_reference_calendar(spark, smallest):
    expected_df = read_input(spark, smallest, "holiday_calendar").where(
        "country = 'FI'"
    )
    actual_df = finnish_holidays(spark, 2019, 2030)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(
        *(
            calendar.select("holiday_date").distinct()
            for calendar in (actual_df, expected_df)
        )
    )


def test_easter_dates_match_dateutil(spark):
    easter_rows = (
        finnish_holidays(spark, 1600, 2999).where("holiday_name = 'easter'").collect()
    )
    assert sorted(row.holiday_date for row in easter_rows) == list(
        map(easter, range(1600, 3000))
    )


def test_cli_forwards_options(spark, awkward, out, capsys):
    cli.main(
        ["retrain_decision", "--data-dir", awkward, "--max-mae", "99", "--save", out]
    )
    statuses = {row.status for row in spark.read.parquet(out).collect()}
    assert "ok" in statuses and "retrain" not in statuses
    cli.main(["finnish_holidays", "--first-year", "2040", "--last-year", "2040"])
    assert str(date(2040, 12, 6)) in capsys.readouterr().out


def test_cli_parses_list_and_mapping_options():
    parse_args = cli.build_parser().parse_args
    assert parse_args(
        ["tune_elastic_net", "--data-dir", "d", "--alphas", "1", "2"]
    ).alphas == [1.0, 2.0]
    args = parse_args(
        ["gated_regression", "--data-dir", "d", "--thresholds", '{"mae": 1}']
    )
    assert (args.thresholds, args.alpha, args.output_dir) == ({"mae": 1}, 0.5, None)
    assert "serve_forecasts" in cli.build_parser().format_help()
