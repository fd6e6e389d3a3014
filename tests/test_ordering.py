"""Test skew-resistant operators against plain Python, with half the rows on one hot key."""

import random
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from metercast.operators import joins, ordering
from tests.compare import to_records


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    return [
        {
            "key": rng.choice([5, rng.randrange(20)]),
            "position": position,
            "weight": rng.randrange(9),
            "mark": position if rng.random() < 0.004 else None,
        }
        for position in range(3000)
    ]


@pytest.fixture
def frame(spark, rows):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    yield spark.createDataFrame(
        pa.Table.from_pylist(random.Random(4).sample(rows, len(rows)))
    )
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def group_by_key(rows, column):
    grouped = {}
    for row in sorted(rows, key=lambda row: row["position"]):
        grouped.setdefault(row["key"], []).append(row[column])
    return grouped


def test_running_sums_continue_across_partitions(frame, rows):
    sums_df = ordering.running_sums(
        frame, ["key"], ["position"], {"so_far": col("weight")}
    )
    result = to_records(sums_df)
    weights = group_by_key(rows, "weight")
    assert group_by_key(result, "so_far") == {
        key: list(accumulate(w)) for key, w in weights.items()
    }
    assert all(row["so_far_total"] == sum(weights[row["key"]]) for row in result)


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_row_numbering_distributes_hot_key_across_tasks(
    frame, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    numbered_df = ordering.with_row_number(frame, ["key"], ["position"], "place")
    result = to_records(numbered_df.withColumn("task", spark_partition_id()))
    row_numbers = group_by_key(result, "place")[5]
    assert row_numbers == list(range(1, len(row_numbers) + 1))
    assert len(set(group_by_key(result, "task")[5])) >= 4


def test_all_rows_are_numbered_in_order(frame, rows):
    result = to_records(ordering.number_all(frame, [desc("position")], "place"))
    assert len(result) == len(rows)
    assert all(row["place"] == len(rows) - row["position"] for row in result)


def test_forward_fill_spans_all_null_partitions(frame, rows):
    result = to_records(
        ordering.forward_fill(frame, ["key"], ["position"], "mark", "before")
    )

    def lag_ignore_nulls(values):
        return list(
            accumulate([None, *values[:-1]], lambda acc, x: acc if x is None else x)
        )

    expected = {
        key: lag_ignore_nulls(values)
        for key, values in group_by_key(rows, "mark").items()
    }
    assert group_by_key(result, "before") == expected
