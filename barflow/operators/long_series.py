"""Block-wise window operations for series that are too long for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barflow.functions.series import Series
from barflow.operators.frames import with_columns, repartition_by_keys, aggregate_by
from barflow.operators.skew import add_hot_key_row_numbers


def split_into_blocks(
    df: DataFrame, series: Series, block_rows: int, before: int = 0, after: int = 0
) -> DataFrame:
    """Split each series into consecutive blocks, adding ``block`` and ``margin`` columns.

    Blocks overlap: each gets copies of the ``before`` preceding rows (margin -1) and the ``after`` following
    rows (margin 1); its own rows have margin 0. The block size grows beyond ``block_rows`` to the square
    root of the series length, so that both the block size and the block count stay small.
    """
    indexed = with_columns(
        add_hot_key_row_numbers(df, series),
        block_size=f"greatest({max(block_rows, before, after)}, ceil(sqrt(series_rows)))",
        index="position - 1",
    )
    first_block = f"greatest(index - {after}, 0) div block_size"
    last_block = f"least(index + {before}, series_rows - 1) div block_size"
    exploded = with_columns(
        indexed, block=f"explode(sequence({first_block}, {last_block}))"
    )
    blocks = exploded.selectExpr(
        *df.columns, "block", "int(index div block_size - block) as margin"
    )
    return repartition_by_keys(blocks, *series.keys, "block")


def forward_fill_across_blocks(
    blocks: DataFrame, series: Series, columns: Sequence[str]
) -> DataFrame:
    """Replace nulls with the last non-null value, carrying it across any number of blocks."""
    block_series = series.within("block")
    block_last_values = aggregate_by(
        blocks.filter("margin = 0"),
        block_series.keys,
        **{
            name: f"max_by({name}, {series.order}) filter (where {name} is not null)"
            for name in columns
        },
    )
    cross_block_series = Series(series.keys, "block")
    carried_values = block_last_values.selectExpr(
        *block_series.keys,
        *(
            f"{cross_block_series.last_before(name)} as carried_{name}"
            for name in columns
        ),
    )
    filled = with_columns(
        blocks.join(carried_values, list(block_series.keys)),
        **{
            name: f"coalesce({block_series.filled(name)}, carried_{name})"
            for name in columns
        },
    )
    return filled.select(*blocks.columns)
