"""Helpers for building small input tables in tests."""

import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from metercast.operators.arrow_output import arrow_schema
from metercast.sources.schemas import SCHEMAS

# 15:00 on a day shortly before Finland's spring DST transition.
START = datetime(2024, 3, 29, 15)

NAN, INF = float("nan"), float("inf")


def hour(n: float) -> datetime:
    """Return the timestamp ``n`` hours after ``START``."""
    return START + timedelta(hours=n)


def reading(
    event_hour: float,
    consumption,
    property_id=1,
    temp=5.0,
    arrives: float | None = None,
) -> dict:
    """Build a meter reading whose arrival time defaults to its event time."""
    return {
        "property_id": property_id,
        "reading_time": hour(event_hour),
        "consumption": consumption,
        "temp_outside": temp,
        "appended_at": hour(event_hour if arrives is None else arrives),
    }


def forecast(origin: float, yhat, property_id=1, steps=range(1, 25)) -> list[dict]:
    """Build prediction log rows for a forecast; ``yhat`` is a number or a function of the hour."""
    return [
        {
            "property_id": property_id,
            "origin": hour(origin),
            "ds": hour(origin + step),
            "yhat": yhat(origin + step) if callable(yhat) else yhat,
        }
        for step in steps
    ]


def model(
    run_id: int, property_id=1, version=1, published: float = -100, **weights
) -> dict:
    """Build a published forecast model row whose weights default to zero."""
    return {
        "run_id": run_id,
        "property_id": property_id,
        "model_version": version,
        "published_at": hour(published),
        "trained_until": hour(published),
        **dict.fromkeys(
            ("base_level", "trend_slope", "holiday_weight", "temp_weight"), 0.0
        ),
        "yearly_weights": [0.0] * 12,
        "weekly_weights": [0.0] * 6,
        "daily_weights": [0.0] * 12,
        "lag_weights": [[0.0] * 24] * 24,
        **weights,
    }


def request(
    request_id: int, origin: float, property_id=1, received: float | None = None
) -> dict:
    """Build a well-formed forecast request."""
    return {
        "request_id": request_id,
        "property_id": property_id,
        "received_at": hour(origin if received is None else received),
        "payload": f'{{"from_date": "{hour(origin).isoformat()}"}}',
    }


def outlook(
    issued_hour: float, property_id=1, temp=5.0, hours=range(1, 25)
) -> list[dict]:
    """Build temperature outlook rows for the hours after ``issued_hour``."""
    base_row = {
        "property_id": property_id,
        "issued_at": hour(issued_hour),
        "temp_outside": temp,
    }
    return [
        base_row | {"ds": hour(issued_hour // 1 + lead_hours)} for lead_hours in hours
    ]


def sample(second: float, name: str, value: float, /, **labels: str) -> dict:
    """Build a metric sample scraped and received ``second`` seconds after ``START``."""
    timestamp = START + timedelta(seconds=second)
    return {
        "ts": timestamp,
        "metric_name": name,
        "labels": labels,
        "sample_value": value,
        "received_at": timestamp,
    }


def to_arrow(name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to Arrow with an input table's schema. ``seq`` defaults to the row number."""
    rows_with_seq = [{"seq": position} | row for position, row in enumerate(rows, 1)]
    return pa.Table.from_pylist(rows_with_seq, arrow_schema(SCHEMAS[name]))


def add_files(data_dir, **tables: list[dict] | pa.Table) -> str:
    """Add one Parquet file to each of the named input tables."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        table = rows if isinstance(rows, pa.Table) else to_arrow(name, rows)
        pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def load(data_dir, name: str) -> pa.Table:
    """Read an input table without Spark."""
    return pq.read_table(Path(data_dir, f"{name}.parquet"))
