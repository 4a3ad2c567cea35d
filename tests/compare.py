"""Helpers for comparing results with each other and with DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barflow.sources.schemas import INPUT_SCHEMAS


def run_duckdb_query(input_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the input tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(input_dir) / f"{table}.parquet"
            connection.execute(
                f"create view {table} as from '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def assert_same_columns(actual: pa.Table, expected: pa.Table) -> None:
    """Apply ``assert_same_rows`` to only the columns present in ``expected``."""
    assert_same_rows(actual.select(expected.column_names), expected)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled(df: DataFrame, metric: str) -> int:
    """Execute ``df`` and sum ``metric`` across the shuffle exchanges in its physical plan."""

    def sum_metric(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return sum_metric(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        node_value = node.metrics().apply(metric).value() if name == "Exchange" else 0
        return node_value + sum(
            sum_metric(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), err_msg=f"nulls of {name}"
    )
    if pa.types.is_list(actual.type):
        np.testing.assert_array_equal(
            pc.list_value_length(actual), pc.list_value_length(expected), err_msg=name
        )
        _assert_same_values(actual.flatten(), expected.flatten(), name)
    elif pa.types.is_struct(actual.type):
        for field in actual.type:
            _assert_same_values(
                actual.field(field.name),
                expected.field(field.name),
                f"{name}.{field.name}",
            )
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.drop_null(), expected.drop_null(), rtol=1e-9, atol=1e-9, err_msg=name
        )
    else:
        assert actual.type == expected.type, name
        np.testing.assert_array_equal(
            actual.drop_null(), expected.drop_null(), err_msg=name
        )
