"""Exponential moving averages (EMAs) of the close, and the MACD lines derived from them.

An EMA depends recursively on every earlier value, which no window frame can express, so tasks compute
it with pandas. The recurrence is linear in its initial state, so a long series can be split into
blocks that are processed in parallel and still give the exact result.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from barflow.functions.series import DAILY, Series
from barflow.operators.frames import with_columns
from barflow.operators.long_series import split_into_blocks
from barflow.sources.schemas import double_columns_ddl

FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN = 12, 26, 9
EMA_COLUMNS = ("ema12", "ema26", "macd_signal")
MACD_COLUMNS = ("ema12", "ema26", "macd", "macd_signal", "macd_histogram")

_INITIAL_EMA_STATE = (np.nan, np.nan, np.nan)
# After this many consecutive null closes, the previous EMA's weight is 0 in double precision.
_MAX_GAP_ROWS = 10_000
_BLOCK_TRANSITION_SCHEMA = (
    "waiting bigint, first_close double, idle bigint, transition array<double>"
)


def add_macd(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add ``MACD_COLUMNS`` to series that each fit in a single task."""

    def append_series_emas(table: pa.Table) -> pa.Table:
        return _append_emas(table.sort_by(series.order), _INITIAL_EMA_STATE, 0)

    return _add_macd_lines(
        bars.groupBy(*series.keys).applyInArrow(
            append_series_emas, _schema_with_emas(bars)
        )
    )


def add_macd_in_blocks(bars: DataFrame, series: Series, block_rows: int) -> DataFrame:
    """Add ``MACD_COLUMNS`` to series of any length.

    Each block is first reduced to a compact state transition. A prefix scan over these transitions gives
    every block its exact initial state, from which it then computes its EMAs.
    """
    block_keys = list(series.within("block").keys)
    blocks = split_into_blocks(bars, series, block_rows).drop("margin")
    key_schema = blocks.select(*block_keys).schema.toDDL()

    def compute_transition(pdf: pd.DataFrame) -> pd.DataFrame:
        closes = pdf.sort_values(series.order)["close"].to_numpy(float)
        return pdf[block_keys].head(1).assign(**_compute_block_transition(closes))

    def compute_initial_states(transitions: pd.DataFrame) -> pd.DataFrame:
        transitions = transitions.sort_values("block")
        emas, gap_rows = zip(*_iter_initial_states(transitions), strict=True)
        return transitions[block_keys].assign(means=list(emas), idle=gap_rows)

    def append_block_emas(table: pa.Table, initial_state: pa.Table) -> pa.Table:
        emas = np.array(initial_state["means"][0].as_py(), float)
        gap_rows = initial_state["idle"][0].as_py()
        return _append_emas(
            table.drop_columns("block").sort_by(series.order), emas, gap_rows
        )

    transitions = blocks.groupBy(*block_keys).applyInPandas(
        compute_transition, f"{key_schema}, {_BLOCK_TRANSITION_SCHEMA}"
    )
    initial_states = transitions.groupBy(*series.keys).applyInPandas(
        compute_initial_states, f"{key_schema}, means array<double>, idle bigint"
    )
    cogrouped = blocks.groupBy(*block_keys).cogroup(initial_states.groupBy(*block_keys))
    return _add_macd_lines(
        cogrouped.applyInArrow(append_block_emas, _schema_with_emas(bars))
    )


def _schema_with_emas(bars: DataFrame) -> str:
    return ", ".join(
        [
            *(f"{name} {dtype}" for name, dtype in bars.dtypes),
            double_columns_ddl(EMA_COLUMNS),
        ]
    )


def _add_macd_lines(df: DataFrame) -> DataFrame:
    return with_columns(
        df, macd="ema12 - ema26", macd_histogram="ema12 - ema26 - macd_signal"
    )


def _append_emas(
    table: pa.Table, initial_emas: Sequence[float], gap_rows: int
) -> pa.Table:
    for name, values in zip(
        EMA_COLUMNS,
        _compute_emas(table["close"].to_numpy(), initial_emas, gap_rows),
        strict=True,
    ):
        table = table.append_column(name, pa.array(values, from_pandas=True))
    return table


def _compute_emas(
    closes: np.ndarray, initial_emas: Sequence[float], gap_rows: int
) -> np.ndarray:
    """Compute the fast, slow and signal EMAs at each close, resuming from ``initial_emas`` after ``gap_rows`` null closes."""
    nan_padding = [np.nan] * min(gap_rows, _MAX_GAP_ROWS)
    fast = _compute_ema([initial_emas[0], *nan_padding], closes, FAST_SPAN)
    slow = _compute_ema([initial_emas[1], *nan_padding], closes, SLOW_SPAN)
    return np.stack(
        [fast, slow, _compute_ema([initial_emas[2]], fast - slow, SIGNAL_SPAN)]
    )


def _compute_ema(seed_values: list[float], values: np.ndarray, span: int) -> np.ndarray:
    series = pd.Series(np.concatenate([seed_values, values]))
    return series.ewm(span=span, adjust=False).mean().to_numpy()[len(seed_values) :]


def _compute_final_emas(
    closes: np.ndarray, initial_emas: np.ndarray, gap_rows: int = 0
) -> np.ndarray:
    return (
        _compute_emas(closes, initial_emas, gap_rows)[:, -1]
        if len(closes)
        else initial_emas
    )


def _compute_block_transition(closes: np.ndarray) -> dict:
    """Summarise a block as its leading and trailing null counts, its first close and the affine map of the remaining rows.

    The first non-null close is stored separately because its weight depends on the gap since the previous one.
    """
    valid_indices = np.flatnonzero(~np.isnan(closes))
    first_index = valid_indices[0] if len(valid_indices) else len(closes) - 1
    remaining_closes = closes[first_index + 1 :]
    coefficients = [
        _compute_final_emas(remaining_closes * 0, basis_vector)
        for basis_vector in np.eye(len(EMA_COLUMNS))
    ]
    return {
        "waiting": first_index,
        "first_close": closes[first_index],
        "idle": (
            len(closes) - 1 - valid_indices[-1] if len(valid_indices) else len(closes)
        ),
        "transition": [
            np.concatenate(
                [
                    *coefficients,
                    _compute_final_emas(remaining_closes, np.zeros(len(EMA_COLUMNS))),
                ]
            )
        ],
    }


def _iter_initial_states(transitions: pd.DataFrame):
    emas, gap_rows = np.array(_INITIAL_EMA_STATE), 0
    for block in transitions.itertuples():
        yield emas, gap_rows
        emas = _compute_final_emas(
            np.append(np.full(block.waiting, np.nan), block.first_close), emas, gap_rows
        )
        emas = np.append(emas, 1) @ block.transition.reshape(-1, len(EMA_COLUMNS))
        gap_rows = gap_rows + block.idle if np.isnan(block.first_close) else block.idle
