"""A combined view of the input tables and the data that jobs have written to an output folder."""

import uuid
from functools import cached_property, reduce
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from metercast.functions.model import Holidays
from metercast.operators.days import actual_days
from metercast.operators.features import holiday_days
from metercast.operators.serving import ServingTables
from metercast.sources.inputs import read_input, read_or_empty, stream_input
from metercast.sources.literals import literal_frame
from metercast.sources.schemas import SCHEMAS
from metercast.sources.tables import Table
from metercast.stores.forecasts import ForecastStore
from metercast.stores.gauges import GaugeStore
from metercast.stores.history import ReadingHistory
from metercast.stores.models import ModelStore
from metercast.stores.monitor import MonitorStore
from metercast.stores.uploads import UploadStore

STORED_READINGS_SCHEMA = f"{SCHEMAS['meter_readings']}, upload_id bigint"
SNAPSHOT_SCHEMA = (
    "property_id bigint, ds timestamp_ntz, issued_at timestamp_ntz, temp double, n_hours bigint, "
    "enough boolean"
)

# ``seq`` offset for rows that must sort after an input table, however large that table grows.
STORED_SEQ_OFFSET = 2**62


class MonitorFolders(NamedTuple):
    """Separate folders for the cursors, decisions and gauges of monitors with different inputs."""

    main: str
    served: str
    uploads: str


def monitor_folders(folder: str) -> MonitorFolders:
    """Return each monitor's path within an output folder."""
    return MonitorFolders(
        folder, f"{folder}/served_monitor", f"{folder}/uploads_monitor"
    )


class Workspace:
    """A view through which jobs that share an output folder read each other's results.

    Uploaded readings feed training, new models and outlooks feed serving, served forecasts feed
    the monitor, and its gauges feed the dashboard. The input tables are read-only.
    """

    def __init__(self, spark: SparkSession, data_dir: str, folder: str):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.stored_readings = Table(
            spark, f"{folder}/meter_readings", STORED_READINGS_SCHEMA
        )
        self.stored_until = Table(
            spark, f"{folder}/stored_until", "input_seq long, n_lines long"
        )
        self.outlook_snapshot = Table(
            spark, f"{folder}/outlook_snapshot", SNAPSHOT_SCHEMA
        )
        self.forecasts = ForecastStore(spark, folder)
        self.uploads = UploadStore(spark, folder)

    @cached_property
    def models(self) -> ModelStore:
        """The model registry, extending the input table of models."""
        return ModelStore(self.spark, self.folder, self._optional("forecast_models"))

    @cached_property
    def monitor(self) -> MonitorStore:
        """The polling monitor's tables, extending the input table of cursors."""
        return MonitorStore(self.spark, self.folder, self._optional("monitor_cursors"))

    @cached_property
    def holidays(self) -> Holidays:
        """Public holidays, as epoch days."""
        return holiday_days(read_input(self.spark, self.data_dir, "holiday_calendar"))

    def input_readings(self) -> DataFrame:
        """Read the current contents of the input readings table."""
        return read_input(self.spark, self.data_dir, "meter_readings")

    def readings(self) -> DataFrame:
        """Return all readings: stored rows, then newer input rows, then newer uploaded lines.

        Each row's ``seq`` is derived from its source ``seq``, so no sort or count is needed.
        """
        return self._in_sequence(**self._reading_tables())

    def readings_of(self, properties: DataFrame) -> DataFrame:
        """Return the :meth:`readings` of a few properties, without the meters' calendar fields.

        Reads from copies bucketed by property. The first call creates the copies and later calls
        update them incrementally, so only one job may call this at a time.
        """

        def sync_and_read(name: str, readings: DataFrame) -> DataFrame:
            history = ReadingHistory(self.spark, f"{self.folder}/by_property/{name}")
            history.catch_up(readings)
            return history.of(properties).drop("shelf")

        tables = self._reading_tables()
        return self._in_sequence(
            **{name: sync_and_read(name, df) for name, df in tables.items()}
        )

    def store_readings(self) -> None:
        """Append all unstored :meth:`readings` to the stored table, continuing its ``seq``."""
        metered = self.input_readings()
        token = uuid.uuid4().hex
        (last_seq,) = metered.agg(
            greatest(F.max("seq"), lit(self._stored_until()[0]))
        ).first()
        offsets = [(last_seq, self.uploads.n_accepted())]
        self.stored_until.replace(
            literal_frame(self.spark, offsets, self.stored_until.schema), token
        )
        unstored = self._unstored(
            metered, self.uploads.accepted_after(0), last_seq or 0
        )
        self.stored_readings.append(unstored, token)

    def metric_samples(self) -> DataFrame:
        """Return the scraped samples, if any, and the samples published by the monitors."""
        published = (table.read() for table in self._published_samples())
        return reduce(
            lambda a, b: a.union(b), published, self._optional("metric_samples")
        )

    def stream_metric_samples(self) -> DataFrame:
        """Read the :meth:`metric_samples` as a stream."""
        scraped = stream_input(
            self.spark, self.data_dir, "metric_samples", optional=True
        )
        published = (table.stream() for table in self._published_samples())
        return reduce(lambda a, b: a.union(b), published, scraped)

    def outlooks(self) -> DataFrame:
        """Return the union of the issued outlooks and the snapshot; either may be missing."""
        issued = self._optional("temp_outlooks")
        snapshot = self.outlook_snapshot.read().withColumnRenamed(
            "temp", "temp_outside"
        )
        return issued.unionByName(snapshot.select(*issued.columns))

    def prediction_log(self) -> DataFrame:
        """Return the input log followed by the forecasts served since; either may be missing."""
        input_log = self._optional("prediction_log")
        if not self.forecasts.log.n_writes():
            return input_log
        (last_seq,) = input_log.agg(coalesce(F.max("seq"), lit(0))).first()
        served = self.forecasts.log.read().withColumn("seq", col("seq") + last_seq)
        return input_log.unionByName(served.select(*input_log.columns))

    def serving_tables(self, readings: DataFrame | None = None) -> ServingTables:
        """Return the current inputs for serving forecasts, using all :meth:`readings` by default."""
        days = actual_days(self.readings() if readings is None else readings)
        return ServingTables(
            days, self.outlooks(), self.models.all_models(), self.holidays
        )

    def _optional(self, name: str) -> DataFrame:
        return read_or_empty(self.spark, self.data_dir, name)

    def _published_samples(self) -> list[Table]:
        return [
            GaugeStore(self.spark, path).samples
            for path in monitor_folders(self.folder)
        ]

    def _stored_until(self) -> tuple[int | None, int]:
        """Return the last input ``seq`` and the uploaded line count in the stored readings."""
        last_write = list(islice(self.stored_readings.recent_tokens(), 1))
        return (
            self.stored_until.read_write(*last_write).first()
            if last_write
            else (None, 0)
        )

    def _reading_tables(self) -> dict[str, DataFrame]:
        """Return the append-only readings tables, each with its own increasing ``seq``."""
        return {
            "stored": self.stored_readings.read(),
            "metered": self.input_readings(),
            "uploaded": self.uploads.accepted_after(0),
        }

    def _in_sequence(
        self, stored: DataFrame, metered: DataFrame, uploaded: DataFrame
    ) -> DataFrame:
        unstored = self._unstored(metered, uploaded, STORED_SEQ_OFFSET)
        return stored.unionByName(unstored).drop("upload_id")

    def _unstored(
        self, metered: DataFrame, lines: DataFrame, seq_offset: int
    ) -> DataFrame:
        last_input_seq, n_lines = self._stored_until()
        if last_input_seq is not None:
            metered = metered.where(col("seq") > last_input_seq)
        lines = lines.where(col("seq") > n_lines).withColumn(
            "seq", col("seq") + seq_offset
        )
        metered = metered.withColumn("seq", col("seq") + n_lines)
        return metered.unionByName(lines.drop("line_no"), allowMissingColumns=True)
