"""Build training data for the price-level model, which forecasts a future close from indicator windows."""

from pyspark.sql import DataFrame

from barflow.functions.numbers import population_std
from barflow.functions.series import DAILY
from barflow.operators.frames import with_columns, aggregate_by
from barflow.operators.scaling import standardise
from barflow.operators.sequences import build_sequence_windows
from barflow.operators.splits import split_by_ratio
from barflow.settings import NEXT_CLOSE_FEATURES, SEQ_LEN, TEST_FRACTION


def split_and_label(
    indicators: DataFrame, validation_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Split indicator rows into ``train`` and ``val``, and add the ``label`` for the window ending at each row.

    The label is the next row's ``next_close``, or null if the next row is not in the same split.
    """
    with_next_close = with_columns(indicators, next_close=DAILY.later("close")).filter(
        "next_close is not null"
    )
    split_df = split_by_ratio(with_next_close, validation_fraction, held_out="val")
    return with_columns(
        split_df,
        label=f"if({DAILY.later('side')} = side, {DAILY.later('next_close')}, null)",
    )


def build_next_close_windows(
    labelled_df: DataFrame, seq_len: int = SEQ_LEN
) -> DataFrame:
    """Build scaled feature windows with unscaled labels from the output of ``split_and_label``."""
    scaled = standardise(labelled_df, NEXT_CLOSE_FEATURES).select(
        "symbol", "date", "side", "features", "label"
    )
    return (
        build_sequence_windows(scaled, seq_len)
        .filter("label is not null")
        .drop("first_date")
    )


def summarise_label_distribution(
    labelled_df: DataFrame, seq_len: int = SEQ_LEN
) -> DataFrame:
    """Compute label count, mean and standard deviation per symbol and split without materialising the windows."""
    window_ends = with_columns(
        labelled_df, first_side=DAILY.earlier("side", seq_len - 1)
    )
    return aggregate_by(
        window_ends.filter("first_side = side and label is not null"),
        ["symbol", "side"],
        samples="count(*)",
        label_mean="avg(label)",
        label_std=population_std("label"),
    )
