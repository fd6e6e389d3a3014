"""Readings are numbered in arrival order without including forecast columns in the sort."""

from pyspark.sql.functions import lit

from metercast.operators.ordering import number_all
from metercast.sources.inputs import read_input
from metercast.stores.workspace import Workspace
from metercast.streaming import arrivals
from tests.compare import column_values
from tests.tables import add_files, reading


def test_arrival_sort_excludes_forecast_columns(spark, data, out, monkeypatch):
    add_files(data, meter_readings=[reading(0, 1.0, arrives=5), reading(1, 2.0)])
    sorted_columns = set()

    def number_all_spy(df, *args):
        sorted_columns.update(df.columns)
        return number_all(df, *args)

    monkeypatch.setattr(arrivals, "number_all", number_all_spy)
    batch_df = read_input(spark, data, "meter_readings").withColumn(
        "complete", lit(True)
    )
    arrival_buffer = arrivals.Arrivals(
        Workspace(spark, data, out), out, by_arrival=True
    )
    assert column_values(
        arrival_buffer.release(batch_df, "all").readings, "consumption", by="seq"
    ) == [2.0, 1.0]
    assert "consumption" in sorted_columns and not sorted_columns & {
        "origin",
        "ds",
        "yhat",
        "day",
    }
