"""Generic DataFrame helpers shared by the other operators."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, expr

from barflow.functions.numbers import finite_or_null


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, given as SQL expressions."""
    return rows.withColumns({name: expr(sql) for name, sql in columns.items()})


def with_columns_no_pushdown(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Like ``with_columns``, but stop predicate pushdown from copying expensive expressions into filters."""
    fields = ", ".join(f"'{name}', {sql}" for name, sql in columns.items())
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.selectExpr(
        *passthrough_columns, f"inline(array(named_struct({fields})))"
    )


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregations: str
) -> DataFrame:
    """Group by ``keys`` and compute the given SQL aggregates."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{sql} as {name}") for name, sql in aggregations.items())
    )


def first_by(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the lowest ``order`` for each key.

    Uses an aggregate rather than a window, so any number of duplicates is reduced map-side before the shuffle.
    """
    return _pick_row_per_key(rows, keys, "min_by", order)


def last_by(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the highest ``order`` for each key."""
    return _pick_row_per_key(rows, keys, "max_by", order)


def _pick_row_per_key(
    rows: DataFrame, keys: Sequence[str], agg_func: str, order: str
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in keys]
    if order.startswith("struct("):
        # Use a single aggregate: each one shuffles its own copy of the sort key, which is only cheap for a scalar.
        packed = aggregate_by(
            rows,
            keys,
            picked=f"{agg_func}(struct({', '.join(value_columns)}), {order})",
        )
        return packed.select(*keys, "picked.*")
    return aggregate_by(
        rows, keys, **{name: f"{agg_func}({name}, {order})" for name in value_columns}
    )


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every double column."""
    return with_columns(
        rows,
        **{
            name: finite_or_null(name)
            for name, dtype in rows.dtypes
            if dtype == "double"
        },
    )


def drop_null_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``."""
    return rows.dropna(subset=list(columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a step that is expensive relative to its input size.

    With only a few shuffle partitions per core, the partition count is pinned, since coalescing
    would leave cores idle. Otherwise adaptive query execution (AQE) fits the count to the data.
    """
    num_partitions = get_shuffle_partitions(rows)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions <= 4 * _get_default_parallelism(rows)
        else rows.repartition(*keys)
    )


def repartition_by_key_count(
    rows: DataFrame, key: str, keys_per_partition: int
) -> DataFrame:
    """Repartition to at most roughly ``keys_per_partition`` distinct keys per task, before a high fan-out step.

    AQE sizes tasks by their input alone. Counting the distinct keys costs one scan of the ``key`` column.
    """
    (key_count,) = rows.select(approx_count_distinct(key)).first()
    return rows.repartition(
        max(
            1,
            min(key_count, _get_default_parallelism(rows)),
            math.ceil(key_count / keys_per_partition),
        ),
        key,
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work such as parsing.

    A large input already has enough splits and is not shuffled.
    """
    cores = _get_default_parallelism(df)
    return df.repartition(cores) if df.rdd.getNumPartitions() < 2 * cores else df


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a join side that is far larger than Spark's file-based size estimate."""
    return rows.hint("merge")


def require_columns(rows: DataFrame, columns: Sequence[str]) -> None:
    missing = [name for name in columns if name not in rows.columns]
    if missing:
        raise ValueError(f"Missing columns: {', '.join(missing)}")
