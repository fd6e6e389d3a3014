"""Tests for output tables and the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from metercast import session
from metercast.sources import folders, tables
from metercast.sources.literals import literal_frame
from metercast.sources.tables import Table
from metercast.stores.sequences import (
    get_high_water_mark,
    filter_new_rows,
    prune_by_id_range,
)

SCHEMA = "id int, text string"


def content(spark, out, **options):
    return sorted(map(tuple, Table(spark, out, SCHEMA, **options).read().collect()))


def test_missing_table_reads_as_empty_with_schema(spark, out):
    df = Table(spark, out, SCHEMA).read()
    assert df.dtypes == [("id", "int"), ("text", "string")]
    assert df.count() == 0


def test_append_is_idempotent_per_token_across_restarts(spark, out):
    for text, token in [("first", "a"), ("again", "a"), ("first", "b")]:
        Table(spark, out, SCHEMA).append(
            literal_frame(spark, [(1, text)], SCHEMA), token
        )
    assert content(spark, out) == [(1, "first"), (1, "first")]


def test_failed_write_is_not_committed_and_can_be_retried(spark, out):
    df = literal_frame(spark, [(1, "x")], SCHEMA)
    with pytest.raises(Exception, match="planned"):
        failing_df = df.withColumn("text", raise_error("planned").cast("string"))
        Table(spark, out, SCHEMA).append(failing_df, "a")
    assert content(spark, out) == []
    Table(spark, out, SCHEMA).append(df, "a")
    assert content(spark, out) == [(1, "x")]


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, out):
    table = Table(spark, out, SCHEMA, keys=["id"])
    table.append(
        literal_frame(spark, [(1, "old"), (2, "kept"), (3, "old")], SCHEMA), "a"
    )
    table.append(literal_frame(spark, [(1, "new"), (3, None)], SCHEMA), "b")
    expected = [(1, "new"), (2, "kept"), (3, None)]
    assert content(spark, out, keys=["id"]) == expected
    table.compact()
    table.append(literal_frame(spark, [(1, "replayed")], SCHEMA), "b")
    assert len(table.current_folders()) == 1
    assert (
        list(table.recent_tokens()) == ["b", "a"] and table.read_write("b").count() == 2
    )
    assert content(spark, out, keys=["id"]) == expected


def test_appends_are_compacted_incrementally(spark, out, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_WIDTH", 2)
    options = {"keys": ["id"], "period": ("id", 2)}
    table = Table(spark, out, SCHEMA, **options)
    for n in range(1, 8):
        table.append(literal_frame(spark, [(n % 5 - 1, str(n))], SCHEMA), f"batch-{n}")
        assert len(table.current_folders()) == n.bit_count()
    assert content(spark, out, **options) == [
        (-1, "5"),
        (0, "6"),
        (1, "7"),
        (2, "3"),
        (3, "4"),
    ]
    assert sorted(map(tuple, table.read({-1, 1}).collect())) == [
        (-1, "5"),
        (2, "3"),
        (3, "4"),
    ]
    assert table.read_write("batch-2").collect() == [(1, "2")]


def test_file_system_calls_do_not_grow_with_write_count(spark, tmp_path, monkeypatch):
    calls, locate = [], folders._locate

    class FileSystemSpy:
        def __init__(self, file_system):
            self.file_system = file_system

        def __getattr__(self, name):
            def record_call(*args):
                result = getattr(self.file_system, name)(*args)
                calls.append((name, len(result) if name == "listStatus" else 1))
                return result

            return record_call

    def capture_calls_after(n_writes):
        path = tmp_path / str(n_writes)
        df = literal_frame(spark, [(1, "x")], SCHEMA)
        Table(spark, str(path), SCHEMA).append(df, "last")
        version = (path / "versions" / "1").read_text()
        # Fake the remaining writes; running them through Spark would take an hour.
        for n in range(2, n_writes + 1):
            (path / "versions" / str(n)).write_text(version)
            (path / "writes" / f"batch-{n}").mkdir()
        calls.clear()
        table = Table(spark, str(path), SCHEMA)
        for token in ("last", "next"):
            table.append(df, token)
        assert (table.read().count(), get_high_water_mark(table, "id")) == (2, 1)
        return list(calls)

    monkeypatch.setattr(
        folders,
        "_locate",
        lambda *args: (FileSystemSpy(locate(*args)[0]), locate(*args)[1]),
    )
    assert capture_calls_after(100) == capture_calls_after(20_000)


def test_rejects_append_from_stale_writer(spark, out):
    df = literal_frame(spark, [(1, "x")], SCHEMA)
    stale_writer = Table(spark, out, SCHEMA)
    stale_writer.append(df)
    Table(spark, out, SCHEMA).append(df)
    with pytest.raises(FileExistsError):
        stale_writer.append(df)
    assert len(content(spark, out)) == 2


def test_single_old_id_does_not_widen_pruned_range(spark, out):
    table = Table(spark, out, "id bigint")
    table.append(spark.range(10_000))
    batch_df = spark.range(9_998, 10_003).union(spark.range(5, 6))
    assert sorted(prune_by_id_range(table, batch_df, "id").collect()) == [
        (5,),
        (9_998,),
        (9_999,),
    ]
    assert sorted(filter_new_rows(batch_df, table, "id").collect()) == [
        (10_000,),
        (10_001,),
        (10_002,),
    ]


def test_intermediate_results_use_configured_shared_folder(spark):
    shared_folder = spark.conf.get(session.SHARED_FOLDER_SETTING)
    materialized_df = session.materialize(spark.range(3))
    assert session.resolve_output_folder(spark, None, "job").startswith(
        f"{shared_folder}/job-"
    )
    assert (
        any(Path(shared_folder).glob("*/rdd-*/part-*")) and materialized_df.count() == 3
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
