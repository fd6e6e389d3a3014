"""Merge readings, uploaded lines and forecasts in event-time order.

A reading is due at its arrival time, and a forecast at the end of its horizon. The streams may
advance at different rates, so a row is buffered until all of them have passed its due time. Each
batch then releases a closed time slice. Decisions made on a slice are final and independent of how
the input is split into batches and runs.
"""

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    when,
)

from metercast.functions import clock
from metercast.functions.numbers import floor_div
from metercast.operators.ordering import number_all
from metercast.session import materialize
from metercast.sources.literals import empty_frame, literal_frame
from metercast.sources.tables import Table
from metercast.stores.history import READING_COLUMNS, ReadingHistory
from metercast.stores.sequences import get_high_water_mark
from metercast.stores.uploads import UploadStore
from metercast.stores.workspace import STORED_SEQ_OFFSET, Workspace
from metercast.streaming.batches import WEEKLY_PARTITIONING
from metercast.streaming.watch import HORIZON_DURATION, END_OF_TIME, START_OF_TIME

_BUFFER_SCHEMA = (
    f"{READING_COLUMNS}, upload_id bigint, line_no int, origin timestamp_ntz, ds timestamp_ntz, "
    "yhat double, due bigint, day bigint"
)


class Clock(NamedTuple):
    """Input watermarks and offsets after a batch. Times are epoch microseconds.

    The batch released the rows due in ``[since, now)`` and ingested the uploaded lines in
    ``(lines_before, n_lines]``.
    """

    since: int = START_OF_TIME
    now: int = START_OF_TIME
    measured_until: int = START_OF_TIME
    logged_until: int = START_OF_TIME
    first_upload: int = END_OF_TIME
    lines_before: int = 0
    n_lines: int = 0


class TimeSlice(NamedTuple):
    """The rows due in ``[since, now)``, plus any late rows that missed an earlier slice."""

    since: int
    now: int
    readings: DataFrame
    log: DataFrame


def _materialize_non_readings(batch: DataFrame) -> tuple[DataFrame, int | None]:
    """Return a batch's non-reading rows, materialized, and the latest meter reading arrival time.

    Filters are not pushed down to a micro-batch's scans, so every query on its files, forecasts or
    notices would otherwise scan all its readings too.
    """
    marker_schema = (
        "appended_at timestamp_ntz, origin timestamp_ntz, line_no int, folder string"
    )
    padded = empty_frame(batch.sparkSession, marker_schema).unionByName(batch, True)
    is_reading = expr(
        "origin IS NULL AND line_no IS NULL AND folder IS NULL AND complete IS NULL"
    )
    metrics = Observation()
    last_arrival = clock.to_micros(F.max(when(is_reading, col("appended_at"))))
    non_readings = (
        padded.observe(metrics, last_arrival.alias("last"))
        .where(~is_reading)
        .select(*batch.columns)
    )
    return materialize(non_readings), metrics.get["last"]


class Arrivals:
    """One stream's reorder buffer, watermarks and history of released readings.

    Meter readings are ordered by ``seq``, a sequence that uploaded lines are not part of. From the
    first upload onward, all readings are therefore renumbered once, on release: by arrival time,
    then meter readings by ``seq``, then uploaded lines by upload and line number.

    Args:
        folder: Directory in which these tables are stored.
        lateness_hours: How far a row may lag the newest rows of its stream and still be included in
            its slice. If infinite, all rows are buffered until the input is complete.
        by_arrival: Whether to renumber the readings from the start of the stream.
    """

    def __init__(
        self,
        workspace: Workspace,
        folder: str,
        lateness_hours: float = 0,
        by_arrival: bool = False,
    ):
        if not lateness_hours >= 0:
            raise ValueError(f"lateness can't be {lateness_hours} hours")
        self.workspace = workspace
        self.spark = workspace.spark
        self.folder = folder
        self.lateness_hours = lateness_hours
        self.by_arrival = by_arrival
        ddl = ", ".join(f"{name} bigint" for name in Clock._fields)
        self.clock = Table(self.spark, f"{folder}/clock", ddl)
        self.buffer = Table(
            self.spark, f"{folder}/buffer", _BUFFER_SCHEMA, period=WEEKLY_PARTITIONING
        )

    def history(self) -> ReadingHistory:
        """Return the history of readings released so far."""
        return ReadingHistory(self.spark, self.folder)

    def announce_complete(self) -> None:
        """Signal the end of input so that the next batch flushes the buffer."""
        notice = literal_frame(self.spark, [(True,)], "complete boolean")
        notice.write.mode("append").parquet(f"{self.folder}/notices")

    def stream(self, *sources: DataFrame) -> DataFrame:
        """Union the sources into one stream that also triggers a batch when uploads are loaded."""
        reader = self.spark.readStream.schema("complete boolean")
        notices = reader.parquet(f"{self.folder}/notices/*.parquet")
        loads = self.workspace.uploads.ledger.stream().select("upload_id")
        return reduce(lambda a, b: a.unionByName(b, True), [notices, loads, *sources])

    def release(self, batch: DataFrame, token: str) -> TimeSlice:
        """Ingest a batch of :meth:`stream` and the newly loaded lines, and release a time slice.

        Uploaded files in the batch are loaded first. Replaying a batch returns the same slice.
        """
        uploads = UploadStore(self.spark, self.workspace.folder)
        non_readings, last_arrival = _materialize_non_readings(batch)
        if not self.clock.has(token):
            if "csv_text" in batch.columns:
                uploads.load(non_readings)
            next_clock = self._moved_on(non_readings, last_arrival, uploads)
            self.clock.replace(
                literal_frame(self.spark, [next_clock], self.clock.schema), token
            )
        time, due = self._time(), col("due")
        lines = uploads.accepted_after(time.lines_before).where(
            col("seq") <= time.n_lines
        )
        arrived, logged = (
            self._with_due(df, lines).drop("complete") for df in (batch, non_readings)
        )
        if time.now < END_OF_TIME:
            self.buffer.append(arrived.where(due >= time.now), token)
        week = WEEKLY_PARTITIONING[1] * clock.DAY
        buffered = self.buffer.read(range(time.since // week, time.now // week + 1))
        buffered = buffered.where(due >= time.since)
        released, log = (
            df.unionByName(buffered).where(due < time.now) for df in (arrived, logged)
        )
        readings = self._remember(
            released.dropna(subset=["property_id", "reading_time"]), time, token
        )
        return TimeSlice(time.since, time.now, readings, log.dropna(subset="origin"))

    def _time(self) -> Clock:
        return Clock(*self.clock.read().first()) if self.clock.n_writes() else Clock()

    def _with_due(self, batch: DataFrame, lines: DataFrame) -> DataFrame:
        empty_df = self.buffer.read_write()
        due = coalesce(
            clock.to_micros("appended_at"), clock.to_micros("origin") + HORIZON_DURATION
        )
        return (
            empty_df.unionByName(batch, True)
            .unionByName(lines, True)
            .withColumns({"due": due, "day": floor_div(due, clock.DAY)})
            .select(*empty_df.columns, "complete")
        )

    def _moved_on(
        self, non_readings: DataFrame, last_arrival: int | None, uploads: UploadStore
    ) -> Clock:
        previous = self._time()
        due = col("due")
        is_logged = col("origin").isNotNull()
        last_line_due = F.max(when(~is_logged, due))
        aggregations = (
            greatest(last_line_due, lit(last_arrival), lit(previous.measured_until)),
            greatest(F.max(when(is_logged, due)), lit(previous.logged_until)),
            least(
                F.min(when(col("line_no").isNotNull(), due)), lit(previous.first_upload)
            ),
            bool_or("complete"),
        )
        arrived = self._with_due(non_readings, uploads.accepted_after(previous.n_lines))
        measured_until, logged_until, first_upload, is_complete = arrived.agg(
            *aggregations
        ).first()
        watermark = END_OF_TIME if is_complete else previous.now
        if math.isfinite(self.lateness_hours):
            min_progress = (
                min(measured_until, logged_until)
                if "origin" in non_readings.columns
                else measured_until
            )
            watermark = max(
                watermark, min_progress - round(self.lateness_hours * clock.HOUR)
            )
        offsets = previous.n_lines, uploads.n_accepted()
        return Clock(
            previous.now,
            watermark,
            measured_until,
            logged_until,
            first_upload,
            *offsets,
        )

    def _remember(self, readings: DataFrame, time: Clock, token: str) -> DataFrame:
        """Assign the released readings their final ``seq`` and append them to the history."""
        history = self.history()
        readings = readings.where(clock.is_whole_hour("reading_time"))
        if not history.table.has(token) and not readings.isEmpty():
            start = START_OF_TIME if self.by_arrival else time.first_upload
            if start < time.now:
                # Numbering materializes every input column, so drop those the history doesn't need.
                readings = readings.drop("origin", "ds", "yhat", "day")
                sort_keys = ["due", "upload_id", "line_no", "seq"]
                is_renumbered = col("due") >= start
                last_seq = max(
                    get_high_water_mark(history.table, "seq"), STORED_SEQ_OFFSET
                )
                numbered = number_all(readings.where(is_renumbered), sort_keys, "place")
                numbered = numbered.withColumn("seq", col("place") + last_seq).drop(
                    "place"
                )
                pre_upload = readings.where(~is_renumbered)
                readings = (
                    numbered if self.by_arrival else pre_upload.unionByName(numbered)
                )
            history.append(readings, token)
        return history.table.read_write(token)
