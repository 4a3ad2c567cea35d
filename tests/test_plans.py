"""Tests for invariants shared by all plans."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from barflow import plans
from barflow.sources.schemas import INPUT_SCHEMAS
from tests.builders import append_input_files
from tests.compare import assert_same_rows, run_duckdb_query


def all_plans():
    """Yield (name, plan, sql) for each plan, where sql is the reference query of the same name or None."""
    for module in pkgutil.iter_modules(plans.__path__):
        if not module.name.endswith("_sql"):
            plan_module = importlib.import_module(f"barflow.plans.{module.name}")
            sql_module = importlib.import_module(f"barflow.plans.{module.name}_sql")
            for name, plan in inspect.getmembers(plan_module, inspect.isfunction):
                if (
                    not name.startswith("_")
                    and "data_dir" in inspect.signature(plan).parameters
                ):
                    yield name, plan, getattr(sql_module, name.upper(), None)


PLANS = {name: plan for name, plan, _ in all_plans()}
SQL_STATEMENTS = {name: sql for name, _, sql in all_plans() if sql}


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("no_rows")
    append_input_files(folder, **{name: [] for name in INPUT_SCHEMAS})
    return str(folder)


@pytest.fixture(scope="module")
def outcomes(request, spark, sample, awkward, no_rows):
    """Yield futures of each selected test's rows and executed plan. Plans run concurrently, as each uses few cores."""
    folders = {"sample": sample, "awkward": awkward, "no_rows": no_rows}

    def run_plan(name: str, folder: str) -> tuple[pa.Table, str]:
        df = PLANS[name](spark, folders[folder])
        return df.toArrow(), df._jdf.queryExecution().executedPlan().toString()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["folder"]): pool.submit(run_plan, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("folder", ["sample", "awkward"])
def test_plan_matches_reference_sql(request, outcomes, name, folder):
    expected = run_duckdb_query(request.getfixturevalue(folder), SQL_STATEMENTS[name])
    rows, executed_plan = outcomes.pop((name, folder)).result()
    assert len(expected) > 0
    assert_same_rows(rows, expected)
    for expensive_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "SinglePartition",
        "BatchEvalPython",
    ):
        assert expensive_operator not in executed_plan


@pytest.mark.parametrize("name", PLANS)
@pytest.mark.parametrize("folder", ["no_rows"])
def test_plan_handles_empty_tables(outcomes, name, folder):
    rows, _ = outcomes.pop((name, folder)).result()
    assert len(rows) == (9720 if name == "candidate_grid" else 0)


@pytest.mark.parametrize(
    "other", [[[1.0, 2.001]], [[1.0, None]], [[1.0]], [None], [[1.0, float("nan")]], []]
)
def test_assert_same_rows_detects_differences(other):
    list_type = pa.list_(pa.float64())
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table(
                {
                    "key": pa.array([1] * len(other), pa.int64()),
                    "values": pa.array(other, list_type),
                }
            ),
            pa.table({"key": [1], "values": pa.array([[1.0, 2.0]], list_type)}),
        )
