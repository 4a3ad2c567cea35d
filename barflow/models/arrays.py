"""Helpers for converting between Spark's Arrow batches and NumPy arrays."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barflow.operators.frames import aggregate_by


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def columns_to_matrix(
    table: pa.Table | pa.RecordBatch, columns: Sequence[str]
) -> np.ndarray:
    """Stack ``columns`` into a matrix of doubles, converting nulls to NaN."""
    return np.stack(
        [table[name].to_numpy(zero_copy_only=False) for name in columns],
        axis=1,
        dtype=float,
    )


def sum_partition_arrays(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: Sequence[int],
) -> np.ndarray:
    """Sum the arrays of a fixed ``shape`` that ``partition_fn`` computes from each partition's batches.

    Spark sums them element-wise, so the data collected to the driver does not grow with the row or partition count.
    """

    def emit_nonzero_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = partition_fn(batches).ravel()
        nonzero_idx = np.flatnonzero(values)
        yield pa.record_batch(
            {"cell": nonzero_idx, "value": values[nonzero_idx].astype(float)}
        )

    sums = aggregate_by(
        df.mapInArrow(emit_nonzero_cells, "cell bigint, value double"),
        ["cell"],
        value="sum(value)",
    ).toArrow()
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total
