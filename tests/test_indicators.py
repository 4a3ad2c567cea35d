"""Tests for technical indicators and the processed table, checked against hand-computed or row-by-row reference values."""

import random

import pytest
from barflow.jobs.process import process_data, process_new_bars
from barflow.jobs.update_data import update_prices
from barflow.operators import features, indicators
from barflow.operators.macd import add_macd
from barflow.streaming.stores import stream_prices
from tests.builders import (
    NAN,
    bars,
    column,
    day,
    make_price_record,
    create_input_df,
    make_instrument,
    append_input_files,
    add_row_numbers,
    signal,
    to_sorted_tuples,
)
from tests.compare import assert_same_rows


def make_daily_series(spark, closes):
    return features.prepare_daily_series(
        create_input_df(spark, "daily_bars", bars("A", closes))
    )


def processed(spark, closes, signals=()):
    bars_df = create_input_df(spark, "daily_bars", bars("A", closes))
    return features.build_processed_table(
        bars_df, create_input_df(spark, "news_signals", add_row_numbers(list(signals)))
    )


def test_moving_average_requires_full_window(spark):
    result = indicators.add_moving_averages(
        make_daily_series(spark, [1.0, 2.0, 6.0, NAN, 0.0, 3.0, 6.0]), [3]
    )
    assert column(result, "ma3", "date") == [None, None, 3.0, None, None, None, 3.0]


def test_rsi_is_100_for_only_gains_and_null_for_flat_prices(spark):
    result = indicators.add_momentum(
        make_daily_series(spark, [1.0, 2.0, 2.0, 2.0, 2.0, 1.0, 4.0]), rows=3
    )
    assert column(result, "rsi3", "date") == [None, None, 100.0, 100.0, None, 0.0, 75.0]


def test_true_range_uses_previous_close(spark):
    result = indicators.add_momentum(
        make_daily_series(spark, [10.0, 20.0, None, 5.0]), rows=2
    )
    assert column(result, "true_range", "date") == [2.0, 11.0, None, 2.0]
    assert column(result, "atr", "date") == [None, 6.5, None, None]


def test_indicators_use_raw_closes_and_returns_use_forward_filled_closes(spark):
    result = processed(spark, [10.0] * 20 + [None, 30.0, 0.0, 5.0, 5.0])
    assert column(result, "ma20", "date")[18:] == [None, *[10.0] * 6]
    assert column(result, "return_2", "date")[18:] == pytest.approx(
        [0.0, 2.0, -1.0, -25 / 30, None, None, None]
    )


def test_latest_signal_per_day_is_used_and_not_forward_filled(spark):
    result = processed(
        spark,
        [1.0] * 4,
        [signal("A", -4, 0.1), signal("a", -4, 0.2), signal("A", -2, NAN)],
    )
    assert column(result, "confidence", "date") == [0.2, None, 0.0, None]


def exponential_moving_average(values, span):
    alpha = 2 / (span + 1)
    mean = None
    gap = 0
    means = []
    for value in values:
        gap += 1
        if value is not None:
            weight = (1 - alpha) ** gap
            mean = (
                value
                if mean is None
                else (weight * mean + alpha * value) / (weight + alpha)
            )
            gap = 0
        means.append(mean)
    return means


def test_macd_of_flat_prices_is_exactly_zero(spark):
    assert set(
        column(add_macd(make_daily_series(spark, [0.1] * 50)), "macd_histogram")
    ) == {0.0}


def test_incremental_merge_matches_full_rebuild(workspace):
    history = bars("A", [5.0 + i % 7 for i in range(40)] + [None] * 30, end=-4) + bars(
        "B", [1.0] * 30
    )
    append_input_files(
        workspace,
        instruments=[make_instrument("A"), make_instrument("C")],
        daily_bars=history,
    )
    process_data(workspace)
    append_input_files(
        workspace,
        price_feed=add_row_numbers(
            [
                make_price_record("A", -3, None),
                make_price_record("A", -2, 9.0),
                make_price_record("C", -1, 2.0),
            ]
        ),
    )
    update_prices(workspace)

    change_counts_df = process_new_bars(workspace).groupBy("symbol", "is_new").count()

    assert to_sorted_tuples(change_counts_df, "symbol", "is_new", "count") == [
        ("A", False, 14),
        ("A", True, 2),
        ("C", True, 1),
    ]
    assert_same_rows(workspace.processed.read(), workspace.fresh_features())
    assert process_new_bars(workspace).count() == 0


def test_backfilled_bar_triggers_recompute_of_its_symbol(workspace):
    history = [
        bar
        for bar in bars("A", [5.0 + i % 7 for i in range(60)])
        if bar["date"] != day(-25)
    ]
    append_input_files(
        workspace,
        instruments=[make_instrument("A")],
        daily_bars=history,
        price_feed=add_row_numbers([make_price_record("A", -25, 1.0)]),
    )
    process_data(workspace)
    stream_prices(workspace).awaitTermination()
    process_new_bars(workspace)
    assert workspace.processed.read().count() == 60
    assert_same_rows(workspace.processed.read(), workspace.fresh_features())
