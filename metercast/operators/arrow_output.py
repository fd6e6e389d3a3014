"""Convert NumPy results to Arrow tables for Spark without creating a Python object per value."""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_table(schema: pa.Schema, n_rows: int, columns: dict) -> pa.Table:
    """Build an Arrow table from a dict of columns.

    Scalars are repeated, extra dimensions become lists, and NaNs and missing columns become null.
    """

    def build_column(field):
        if field.name not in columns:
            return pa.nulls(n_rows, field.type)
        values = np.asarray(columns[field.name])
        return _to_array(values if values.ndim else values.repeat(n_rows), field.type)

    return pa.table([build_column(field) for field in schema], schema=schema)


def rows_to_tables(schema: pa.Schema, rows: Iterable[dict]) -> list[pa.Table]:
    """Group single-row dicts in :func:`to_table` format into one table per set of columns."""
    groups = defaultdict(list)
    names = set(schema.names)
    for row in rows:
        record = {
            k: v[0] if isinstance(v, list) else v for k, v in row.items() if k in names
        }
        groups[tuple(record)].append(record.values())
    return [
        to_table(schema, len(group), dict(zip(cols, zip(*group))))
        for cols, group in groups.items()
    ]


def _to_array(values: np.ndarray, data_type: pa.DataType) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values, data_type, from_pandas=True)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    items = _to_array(
        values.reshape(offsets[-1], *values.shape[2:]), data_type.value_type
    )
    return pa.ListArray.from_arrays(offsets, items, data_type)
