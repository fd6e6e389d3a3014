"""Look up high-water marks and existing ids without scanning a table's full history."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2

from metercast.sources.tables import Table


def get_high_water_mark(table: Table, column: str) -> int:
    """Return the maximum of a column that increases across writes, or 0 if the table is empty."""
    writes = map(table.read_write, table.recent_tokens())
    max_values = (df.agg(F.max(column)).first()[0] for df in writes)
    return next((value for value in max_values if value is not None), 0)


def prune_by_id_range(table: Table, df: DataFrame, key: str) -> DataFrame:
    """Return the stored rows whose integer ``key`` falls within the id ranges of ``df``.

    Ids tend to increase, so range predicates let the scan skip old files. Ids are bucketed by log2
    distance from the maximum id into at most 65 ranges, so an old outlier doesn't widen them.
    """
    distance = df.select(F.max(key).cast("double")).scalar() - col(key)
    bucketed = df.select(key, floor(log2(distance + 1)).alias("scale"))
    ranges = bucketed.groupBy("scale").agg(F.min(key), F.max(key)).collect()
    predicates = (col(key).between(min_id, max_id) for _, min_id, max_id in ranges)
    return table.read().where(reduce(or_, predicates, lit(False)))


def filter_new_rows(df: DataFrame, table: Table, key: str) -> DataFrame:
    """Return the rows whose integer ``key`` is not yet in the table."""
    if not table.n_writes():
        return df
    return df.join(prune_by_id_range(table, df, key), key, "left_anti")
