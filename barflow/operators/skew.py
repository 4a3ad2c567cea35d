"""Utilities for handling skewed keys that have too many rows for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from barflow.functions.series import Series
from barflow.operators.frames import with_columns, aggregate_by
from barflow.session import materialise

# Maximum number of rows in a group processed by a single task.
GROUP_ROWS = 50_000
MAX_BROADCAST_ROWS = 200_000

Transform = Callable[[DataFrame], DataFrame]


def broadcast_if_small(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame of at most ``limit`` rows; larger ones use a shuffle join."""
    return broadcast(df) if df.count() <= limit else df


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    group_rows: int = GROUP_ROWS,
    limit: int = MAX_BROADCAST_ROWS,
) -> DataFrame | None:
    """Return the keys with more than ``group_rows`` rows, or None if there are none.

    The threshold is independent of cluster and table size. Up to ``limit`` keys are returned with a
    broadcast hint. Larger results are materialised to the shared directory and joined from there.
    """
    hot_keys_df = (
        aggregate_by(df, keys, size="count(*)")
        .filter(f"size > {group_rows}")
        .select(*keys)
        .dropna()
    )
    collected_keys = hot_keys_df.limit(limit + 1).toArrow()
    if len(collected_keys) > limit:
        return materialise(hot_keys_df)
    return (
        broadcast(df.sparkSession.createDataFrame(collected_keys))
        if len(collected_keys)
        else None
    )


def transform_by_key_skew(
    df: DataFrame, hot_keys_df: DataFrame | None, ordinary: Transform, split: Transform
) -> DataFrame:
    """Apply ``split`` to rows with hot keys and ``ordinary`` to all other rows, then union the results."""
    if hot_keys_df is None:
        return ordinary(df)
    regular_df, skewed_df = (
        df.join(hot_keys_df, hot_keys_df.columns, how)
        for how in ("left_anti", "left_semi")
    )
    return ordinary(regular_df).unionByName(split(skewed_df))


def add_hot_key_row_numbers(df: DataFrame, series: Series) -> DataFrame:
    """Add 1-based ``position`` and ``series_rows`` to hot-key rows without shuffling a whole key to one task.

    Rows are range-partitioned and sorted, and each partition's row numbers are offset by the row counts
    of the preceding partitions. The sort order must have no ties.
    """
    sort_key = [*series.keys, expr(series.order)]
    partitioned_df = df.repartitionByRange(*sort_key).sortWithinPartitions(*sort_key)
    # Range boundaries are sampled, so materialise to give both downstream steps the same partitioning.
    partitioned_df = materialise(
        with_columns(
            partitioned_df,
            part="spark_partition_id()",
            serial="monotonically_increasing_id()",
        )
    )
    partition_series = Series(series.keys, "part")
    partition_sizes_df = aggregate_by(
        partitioned_df,
        [*series.keys, "part"],
        size="count(*)",
        last_serial="max(serial)",
    )
    offsets_df = partition_sizes_df.selectExpr(
        *series.keys,
        "part",
        f"{partition_series.running('sum(size)')} - last_serial as shift",
        f"{partition_series.overall('sum(size)')} as series_rows",
    )
    joined_df = partitioned_df.join(
        broadcast_if_small(offsets_df), [*series.keys, "part"]
    )
    return with_columns(joined_df, position="serial + shift").drop(
        "part", "serial", "shift"
    )


def add_row_numbers(
    df: DataFrame, series: Series, hot_keys_df: DataFrame | None
) -> DataFrame:
    """Add each row's 1-based ``position`` within its series, handling hot keys separately to avoid skew."""
    return transform_by_key_skew(
        df,
        hot_keys_df,
        ordinary=lambda regular_df: with_columns(
            regular_df, position=series.position()
        ),
        split=lambda skewed_df: add_hot_key_row_numbers(skewed_df, series).drop(
            "series_rows"
        ),
    )
