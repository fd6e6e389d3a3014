"""Storage for uploaded readings, loaded by whichever job processes them first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from metercast.operators import uploads
from metercast.operators.ordering import number_all
from metercast.session import run_concurrently
from metercast.sources.tables import Table
from metercast.stores.sequences import get_high_water_mark, filter_new_rows

_LINE_SCHEMA = "upload_id bigint, line_no int, status string"
ACCEPTED_SCHEMA = (
    f"{_LINE_SCHEMA}, property_id bigint, ds timestamp_ntz, y double, temp double, cal_year bigint, "
    "cal_month bigint, cal_day bigint, cal_hour bigint, uploaded_at timestamp_ntz, seq bigint"
)
LEDGER_SCHEMA = (
    "upload_id bigint, object_name string, n_ok bigint, n_bad_header bigint, n_bad_shape bigint, "
    "n_bad_value bigint, n_properties bigint, first_ds timestamp_ntz, last_ds timestamp_ntz"
)


class UploadStore:
    """Tables for accepted lines (``readings``), rejected lines (``quarantine``) and the ``ledger``.

    The ledger has one row per loaded upload. Accepted lines are assigned a ``seq`` once, at load
    time. It starts at 1 and is ordered by load, then by upload and line number.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.loads = Table(spark, f"{folder}/upload_loads")
        self.readings = Table(spark, f"{folder}/uploaded_readings", ACCEPTED_SCHEMA)
        self.quarantine = Table(
            spark, f"{folder}/quarantine", f"{_LINE_SCHEMA}, line string"
        )
        self.ledger = Table(spark, f"{folder}/upload_ledger", LEDGER_SCHEMA)

    def load(self, files: DataFrame) -> None:
        """Finish any interrupted load, then load the readings uploads not yet in the ledger."""
        self._pass_on()
        files = files.where(col("folder") == uploads.READINGS_FOLDER)
        new_files = filter_new_rows(files, self.ledger, "upload_id")
        if not new_files.isEmpty():
            file_metadata = new_files.select("upload_id", "folder", "object_name")
            self.loads.append(
                uploads.parse_readings(new_files).unionByName(file_metadata, True)
            )
            self._pass_on()

    def n_accepted(self) -> int:
        """Return the number of accepted lines, which equals the highest ``seq``."""
        return get_high_water_mark(self.readings, "seq")

    def accepted_after(self, seq: int) -> DataFrame:
        """Return accepted lines after ``seq`` as ``meter_readings`` rows, with upload and line."""
        lines = self.readings.read().where(col("seq") > seq)
        return uploads.to_raw_readings(lines, "upload_id", "line_no")

    def lines(self) -> DataFrame:
        """Return all stored lines, both accepted and quarantined."""
        return self.readings.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )

    def _pass_on(self) -> None:
        token = next(self.loads.recent_tokens(), None)
        if not token or self.ledger.has(token):
            return
        staged = self.loads.read_write(token)
        is_accepted = col("status") == "ok"

        def write_accepted() -> None:
            lines = number_all(
                staged.where(is_accepted), ["upload_id", "line_no"], "place"
            )
            self.readings.append(
                lines.withColumn("seq", col("place") + self.n_accepted()), token
            )

        rejected = staged.where(~is_accepted)
        run_concurrently(
            self.spark, write_accepted, lambda: self.quarantine.append(rejected, token)
        )
        self.ledger.append(
            uploads.ledger(staged, staged.dropna(subset="status")), token
        )
