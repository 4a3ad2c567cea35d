"""Build fixed-length sliding windows of consecutive rows as input for sequence models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barflow.functions.literals import literal
from barflow.functions.numbers import as_double_array
from barflow.functions.series import DAILY
from barflow.operators.frames import (
    drop_null_rows,
    with_columns,
    require_columns,
    aggregate_by,
)
from barflow.operators.splits import split_by_period, filter_trailing_years
from barflow.settings import ALL_FEATURES, SEQ_LEN, TARGETS, TEST_SIZE, TRAIN_YEARS


def split_recent_history(
    processed_df: DataFrame, years: int = TRAIN_YEARS, test_size: int = TEST_SIZE
) -> DataFrame:
    """Drop rows with null features or targets, keep each symbol's trailing ``years``, and split by period."""
    return split_by_period(
        filter_trailing_years(
            drop_null_rows(processed_df, (*ALL_FEATURES, *TARGETS)), years
        ),
        test_size,
    )


def build_sequence_windows(df: DataFrame, seq_len: int = SEQ_LEN) -> DataFrame:
    """Return one row per sliding window of ``seq_len`` consecutive rows within a symbol and split (``side``).

    ``features`` becomes an array of the window's feature arrays, oldest first. All other columns
    come from the window's last row, and ``first_date`` is the date of its first row.
    """
    windows = with_columns(
        df,
        features=DAILY.trailing("collect_list(features)", seq_len),
        first_date=DAILY.earlier("date", seq_len - 1),
        first_side=DAILY.earlier("side", seq_len - 1),
    )
    return windows.filter("first_side = side").drop("first_side")


def build_latest_windows(
    df: DataFrame, features: Sequence[str], seq_lens: Sequence[int]
) -> DataFrame:
    """Return each symbol's latest window for each length in ``seq_lens``, or a ``status`` explaining its absence."""
    require_columns(df, features)
    ranked = with_columns(
        df, from_end=DAILY.from_end(), total_rows=DAILY.overall("count(*)")
    )
    tails = aggregate_by(
        ranked.filter(f"from_end <= {max(seq_lens)}"),
        ["symbol"],
        date="max(date)",
        total_rows="max(total_rows)",
        tail=f"sort_array(collect_list(struct(date, {as_double_array(features)} as inputs))).inputs",
    )
    with_seq_len = with_columns(tails, seq_len=f"explode({literal(seq_lens)})")
    windows = with_columns(with_seq_len, features="slice(tail, -seq_len, seq_len)")
    validated = with_columns(
        windows,
        status="""case
            when total_rows < seq_len then 'short_history'
            when exists(flatten(features), value -> value is null) then 'null_feature'
            else 'ok' end""",
    )
    return validated.selectExpr(
        "symbol",
        "seq_len",
        "date",
        "total_rows",
        "status",
        "if(status = 'ok', features, null) as features",
    )


def collect_symbol_histories(split_df: DataFrame) -> DataFrame:
    """Collect split, null-free rows into one row per symbol with training data, for models that pool symbols.

    ``cells`` holds each day's features and targets, oldest first; the first ``train_rows`` days are the training set.
    Its size is bounded by the date range. Tasks slice windows from it, so their overlap is never stored or shuffled.
    """
    histories = aggregate_by(
        split_df,
        ["symbol"],
        train_rows="count_if(side = 'train')",
        days=f"sort_array(collect_list(struct(date, {as_double_array((*ALL_FEATURES, *TARGETS))} as cells)))",
    )
    return with_columns(
        histories.filter("train_rows > 0"),
        dates="days.date",
        cells="flatten(days.cells)",
    ).drop("days")
