"""Small DataFrames built from literals, such as settings and fitted coefficients."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType


def literal_frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a DataFrame with its rows inlined in the query plan to avoid starting Python workers."""
    structs = array(*(struct(*map(lit, row)) for row in rows))
    typed_structs = structs.cast(ArrayType(StructType.fromDDL(schema)))
    return spark.range(0, 1, 1, 1).select(inline(typed_structs))


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Build an empty DataFrame with ``schema`` such that the optimizer can eliminate joins to it."""
    return literal_frame(spark, [], schema).limit(0)
