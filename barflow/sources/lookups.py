"""Look up the stored rows that match a batch's keys, at a cost that scales with the batch rather than the table.

A lookup prunes partitions that do not overlap the batch. In the remaining partitions, its keys are pushed down to the
Parquet reader, which skips row groups using min/max statistics, dictionaries and, where available, Bloom filters.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from barflow.functions.literals import is_in
from barflow.operators.frames import with_columns
from barflow.operators.skew import MAX_BROADCAST_ROWS
from barflow.sources.stored_table import StoredTable

# Maximum number of distinct values to push down for a string key. More would match most row groups anyway.
MAX_PUSHDOWN_VALUES = 2000

_LOOKUP_ROW_GROUP_ROWS = 2048
# Every pushed-down value is tested against each row group's Bloom filter, so the false positive rate must be very low.
_BLOOM_FILTER_FPP = 1e-6


def bloom_filter_options(
    column: str, rows_per_group: int = _LOOKUP_ROW_GROUP_ROWS
) -> dict[str, str]:
    """Return Parquet write options that enable a Bloom filter on an unsorted lookup ``column``, such as a URL.

    Row groups are kept small because a Bloom filter can only skip a whole row group.
    """
    return {
        "parquet.block.row.count.limit": str(rows_per_group),
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.expected.ndv#{column}": str(rows_per_group),
        f"parquet.bloom.filter.fpp#{column}": str(_BLOOM_FILTER_FPP),
        # Parquet omits the Bloom filter for dictionary-encoded columns, even if the dictionary is as large as the column.
        f"parquet.enable.dictionary#{column}": "false",
    }


def lookup_stored_rows(
    table: StoredTable,
    batch_df: DataFrame,
    keys: Sequence[str],
    broadcast_limit: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the stored rows that match the batch on ``keys``, reading only the partitions that overlap the batch."""
    keys_df = batch_df.selectExpr(*keys, f"{table.partition or 0} as part").distinct()
    return _filter_by_keys(table, keys_df, broadcast_limit)


def histories(table: StoredTable, batch_df: DataFrame) -> DataFrame:
    """Return all stored rows for the symbols in the batch."""
    return _filter_by_keys(
        table, batch_df.select("symbol").distinct(), MAX_BROADCAST_ROWS
    )


def union_with_stored_rows(
    batch_df: DataFrame,
    table: StoredTable,
    keys: Sequence[str],
    compare_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Union the batch, flagged as ``fresh``, with the rows of ``table`` that match it on ``keys``.

    If ``compare_columns`` is given, stored rows keep only those columns and the keys; their other columns are null.
    """
    incoming_df = with_columns(batch_df, fresh="true")
    if not table.exists():
        return incoming_df
    stored_df = lookup_stored_rows(table, batch_df, keys).select(
        *(batch_df.columns if compare_columns is None else (*keys, *compare_columns))
    )
    return incoming_df.unionByName(
        with_columns(stored_df, fresh="false"), allowMissingColumns=True
    )


def insert_missing_by_lookup(table: StoredTable, df: DataFrame) -> DataFrame:
    """Like ``insert_missing``, but find existing rows with a key lookup. Keys must be non-null."""
    return table.extend(
        lambda: table.absent(df, lookup_stored_rows(table, df, table.key))
    )


def _filter_by_keys(
    table: StoredTable, keys_df: DataFrame, broadcast_limit: int
) -> DataFrame:
    """Semi-join the table with ``keys_df``, broadcasting up to ``broadcast_limit`` keys to avoid shuffling the table."""
    join_keys, partitions, predicates = (
        [name for name in keys_df.columns if name != "part"],
        None,
        ["true"],
    )
    collected_keys = keys_df.limit(broadcast_limit + 1).toArrow()
    if "part" in keys_df.columns:
        partitions = set(
            (
                collected_keys
                if len(collected_keys) <= broadcast_limit
                else keys_df.select("part").distinct().toArrow()
            )["part"].to_pylist()
        )
    if len(collected_keys) <= broadcast_limit:
        keys_df = broadcast(keys_df.sparkSession.createDataFrame(collected_keys))
        predicates += filter(
            None,
            (_build_pushdown_filter(name, collected_keys[name]) for name in join_keys),
        )
    return table.read(
        lambda df: df.filter(" and ".join(predicates)).join(
            keys_df, join_keys, "left_semi"
        ),
        partitions,
    )


def _build_pushdown_filter(column_name: str, column: pa.ChunkedArray) -> str | None:
    distinct_values = column.drop_null().unique()
    if (
        pa.types.is_string(column.type)
        and 0 < len(distinct_values) <= MAX_PUSHDOWN_VALUES
    ):
        return is_in(column_name, distinct_values.to_pylist())
    return None
