"""Training period selection and chronological train/test splits per symbol."""

import logging
from numbers import Integral, Real

from pyspark.sql import DataFrame

from barflow.functions.dates import period_label, subtract_years
from barflow.functions.series import DAILY
from barflow.operators.features import build_complete_labelled_bars, summarise_history
from barflow.operators.frames import with_columns, aggregate_by
from barflow.settings import TEST_FRACTION, TEST_SIZE, TRAIN_YEARS, WARM_UP_ROWS

log = logging.getLogger(__name__)


def filter_trailing_years(rows: DataFrame, years: int = TRAIN_YEARS) -> DataFrame:
    """Keep rows on or after ``period_start``, which is ``years`` calendar years before each symbol's latest date."""
    period_df = with_columns(
        rows, period_start=subtract_years(DAILY.overall("max(date)"), years)
    )
    return period_df.filter("date >= period_start")


def filter_trailing_years_by_anchor(
    rows: DataFrame, completeness_predicate: str, years: int = TRAIN_YEARS
) -> DataFrame:
    """Return the complete rows in the trailing period, once for each ``anchor`` (period end date).

    Candidate search ends the period at the latest date of any row (``all_rows``), while retraining
    ends it at the latest date of a complete row (``complete_rows``).
    """
    end_dates_df = with_columns(
        rows,
        latest=DAILY.overall("max(date)"),
        latest_complete=DAILY.overall(f"max(if({completeness_predicate}, date, null))"),
    )
    anchored_df = end_dates_df.filter(completeness_predicate).selectExpr(
        *rows.columns,
        "stack(2, 'all_rows', latest, 'complete_rows', latest_complete) as (anchor, period_end)",
    )
    period_df = with_columns(
        anchored_df, period_start=subtract_years("period_end", years)
    )
    return period_df.filter("date >= period_start").drop("period_end")


def no_split(rows: DataFrame) -> DataFrame:
    """Assign every row to the ``train`` split."""
    return with_columns(rows, side="'train'")


def split_by_ratio(
    rows: DataFrame, test_fraction: float = TEST_FRACTION, held_out: str = "test"
) -> DataFrame:
    """Add ``position`` and ``side``, holding out the most recent ``test_fraction`` of each symbol's rows."""
    if (
        isinstance(test_fraction, bool)
        or not isinstance(test_fraction, Real)
        or not 0 <= test_fraction <= 1
    ):
        log.warning(
            "The test share %r is not a fraction from 0 to 1; using %s.",
            test_fraction,
            TEST_FRACTION,
        )
        test_fraction = TEST_FRACTION
    # Use a decimal literal to keep the split boundary exact; a double could fall just below an integer.
    train_rows_expr = (
        f"{DAILY.overall('count(*)')} * (1 - {float(test_fraction):.12f}BD)"
    )
    numbered_df = with_columns(
        rows, position=DAILY.position(), train_rows=train_rows_expr
    )
    return with_columns(
        numbered_df, side=f"if(position <= train_rows, 'train', '{held_out}')"
    ).drop("train_rows")


def get_holdout_size(test_size: int = TEST_SIZE, warm_up: int = WARM_UP_ROWS) -> int:
    """Return the holdout row count for a period split: ``test_size`` plus the preceding ``warm_up`` rows."""
    if isinstance(test_size, bool) or not isinstance(test_size, Integral):
        log.warning(
            "The test size %r is not an integer; using %s.", test_size, TEST_SIZE
        )
        test_size = TEST_SIZE
    return int(test_size) + warm_up


def split_by_period(
    rows: DataFrame,
    test_size: int = TEST_SIZE,
    warm_up: int = WARM_UP_ROWS,
    purge: int = 0,
) -> DataFrame:
    """Add ``from_end`` and ``side``, holding out each symbol's last ``test_size + warm_up`` rows.

    Labels of the last training rows overlap the test period; ``purge`` drops that many rows to avoid leakage.
    """
    holdout_size = get_holdout_size(test_size, warm_up)
    numbered_df = with_columns(rows, from_end=DAILY.from_end())
    if purge:
        numbered_df = numbered_df.filter(
            f"from_end not between {holdout_size + 1} and {holdout_size + purge}"
        )
    return with_columns(
        numbered_df, side=f"if(from_end <= {holdout_size}, 'test', 'train')"
    )


def summarize_datasets(
    bars_df: DataFrame, years: int = TRAIN_YEARS, test_size: int = TEST_SIZE
) -> DataFrame:
    """Return each symbol's row count after each preparation step, with its training period and dataset name."""
    complete_df = with_columns(
        build_complete_labelled_bars(bars_df), complete_rows=DAILY.overall("count(*)")
    )
    split_stats_df = aggregate_by(
        split_by_period(filter_trailing_years(complete_df, years), test_size),
        ["symbol"],
        complete_rows="max(complete_rows)",
        train_rows="count_if(side = 'train')",
        test_rows="count_if(side = 'test')",
        start_date="min(date) filter (where side = 'train')",
        end_date="max(date) filter (where side = 'train')",
    )
    summary_df = (
        summarise_history(bars_df)
        .drop("latest_date")
        .join(split_stats_df, "symbol", "left")
        .fillna(0)
    )
    period_expr = period_label("start_date", "end_date")
    return with_columns(
        summary_df, data_period=period_expr, dataset_name=dataset_name(period_expr)
    )


def dataset_name(period_expr: str) -> str:
    return f"concat(lower(symbol), '_train_dataset_', {period_expr})"
