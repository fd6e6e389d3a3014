"""Test every report and job against its reference SQL, where one exists."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from operator import itemgetter

import pytest

from metercast.cli import discover_commands
from tests.compare import assert_same_rows, run_sql

JOBS = {
    name: job
    for name, job in discover_commands().items()
    if "data_dir" in job.__annotations__
}


def get_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently, yielding futures of their rows and executed plans."""

    def run_job(name, data_dir):
        result = JOBS[name](spark, data_dir)
        return result.toArrow(), result._jdf.queryExecution().executedPlan().toString()

    selected = [item for item in request.session.items if item.module is request.module]
    cases = dict.fromkeys(
        itemgetter("name", "tables")(item.callspec.params) for item in selected
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            case: pool.submit(run_job, case[0], request.getfixturevalue(case[1]))
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward", "smallest"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_result_matches_reference_sql(request, outcomes, name, tables):
    rows, _ = outcomes[name, tables].result()
    assert rows.num_rows > 0
    assert_same_rows(
        rows, run_sql(request.getfixturevalue(tables), get_reference_sql(name))
    )


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input(outcomes, name, tables):
    rows, _ = outcomes[name, tables].result()
    assert rows.num_rows == (9 if name == "retrain_limit_sweep" else 0)


@pytest.mark.parametrize("tables", ["smallest"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_plan_avoids_unscalable_operators(outcomes, name, tables):
    _, plan = outcomes[name, tables].result()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"Sort \[.*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize("tables", ["smallest"])
@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("truth_readiness", r"FileScan parquet \[property_id#\w+,reading_time#\w+\]"),
        ("model_as_of", r"FileScan parquet \[run_id[\w#,]+trained_until#\w+\]"),
        ("network_pressure", r"PushedFilters: \[[^\]]*In\(metric_name"),
        ("alignment_audit", r"WindowGroupLimit .* Partial"),
    ],
)
def test_plan_applies_pruning_and_pushdown_before_shuffle(
    outcomes, name, expected, tables
):
    assert re.search(expected, outcomes[name, tables].result()[1])
