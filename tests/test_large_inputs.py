"""Test parallel parsing of large files and caching of custom models across batches and tasks."""

import os
import random
from collections import Counter
from contextlib import contextmanager

import pyarrow as pa

from metercast.operators import scoring
from metercast.operators.uploads import parse_delimited_rows
from metercast.plans import tabular
from metercast.sources.files import read_as_uploads, read_file_rows
from tests.compare import assert_same_rows, column_values
from tests.tables import add_files


@contextmanager
def setting(spark, name, value):
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def test_file_is_parsed_in_parallel_and_fit_matches_upload(spark, tmp_path, data):
    rng = random.Random(0)
    input_dir = tmp_path / "files"
    # Synthetic tables with intentionally malformed lines.
    edge_cases = ["", "1;2", '"3";"4";5', "1;x;2", "1\r;2;3"]
    lines = [
        rng.choice([f"{rng.random()};{n % 7};{n % 5}"] * 20 + edge_cases)
        for n in range(1500)
    ]
    file_contents = {
        "large": '\ufeff"a;b";quality;ä\r\n' + "\r\n".join(lines),
        "small": "quality;c\n1;2\n\n3;5\n4;9\n2;2\n",
        "headless": "\nquality;c\n1;2\n3;4\n",
        "empty": "",
    }
    input_dir.mkdir()
    for name, text in file_contents.items():
        (input_dir / f"{name}.csv").write_bytes(text.encode())
    uploads = read_as_uploads(spark, str(input_dir), "lab", ";")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "3001"):
        parsed_df = read_file_rows(spark, str(input_dir), ";")
        fitted = tabular.regression_from_files(
            spark, str(input_dir), alpha=0.01
        ).toArrow()
    assert_same_rows(parsed_df, parse_delimited_rows(uploads))
    rows_per_task = Counter(
        column_values(parsed_df.selectExpr("spark_partition_id() AS task"), "task")
    )
    assert len(rows_per_task) >= 10 and max(rows_per_task.values()) < 200
    add_files(data, csv_uploads=uploads.toArrow())
    assert_same_rows(fitted, tabular.regression_from_uploads(spark, data, alpha=0.01))


def test_model_is_loaded_once_per_worker_across_batches_and_tasks(spark, tmp_path):
    load_log = tmp_path / "loads"

    def load_model(artifact):
        with load_log.open("a") as log_file:
            log_file.write(f"{os.getpid()} {artifact['intercepts']}\n")
        return artifact["intercepts"][0]

    def predict(intercept, instances):
        return {"value": instances[:, 0] + intercept}

    requests = spark.range(0, 2400, 1, 40).selectExpr(
        "id AS request_id",
        "id % 3 AS run_id",
        """'{"instances": [[0.5]]}' AS payload""",
        "struct(array(0D) AS means, array(double(id % 3)) AS intercepts) AS artifact",
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "6"):
        values = column_values(
            scoring.score_with_model(requests, load_model, predict, "value double"),
            "value",
        )
    assert Counter(values) == {0.5: 800, 1.5: 800, 2.5: 800}
    assert set(Counter(load_log.read_text().splitlines()).values()) == {1}


def test_worker_cache_evicts_least_recently_used_model():
    loaded = []
    for run_id in [1, 2, 1, 3, 1, 2]:
        scoring._get_or_load_model(
            ("own call", run_id), loaded.append, pa.scalar(run_id), capacity=2
        )
    assert loaded == [1, 2, 3, 2] and len(scoring._get_worker_model_cache()) == 2
