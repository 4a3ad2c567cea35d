"""Tests for walk-forward backtesting of the retraining schedule."""

import numpy as np
import pyarrow as pa
import pytest

from barflow.models import backtest, linear
from barflow.models.backtest import replay_retraining
from barflow.operators.frames import with_columns
from barflow.plans import training, training_sql
from barflow.settings import ALL_FEATURES, TARGETS
from tests.builders import make_nonlinear_df, day, to_sorted_tuples
from tests.compare import (
    assert_same_columns,
    assert_same_rows,
    run_duckdb_query,
    get_executed_plan,
)


def test_daily_forecasts_use_correct_training_rows(spark, tables, sample):
    result = training.backtest_retraining(spark, tables).toArrow()
    assert_same_columns(
        result, run_duckdb_query(tables, training_sql.BACKTEST_BASELINES)
    )
    assert np.isfinite(result["predicted"]).all()
    ranks = (
        result.to_pandas().query("target == 'return_2'")[["predicted", "actual"]].rank()
    )
    assert tables != sample or ranks.corr().iloc[0, 1] > 0.05


def test_forecasts_have_no_lookahead_bias(spark):
    df = make_nonlinear_df(spark, "A", 150)
    # Forward returns only become available up to 14 rows after the row they label.
    target_overrides = {name: f"if(date > '{day(-54)}', 9, {name})" for name in TARGETS}
    perturbed_df = with_columns(
        df, close=f"if(date > '{day(-40)}', 9, close)", **target_overrides
    )
    expected, actual = (
        replay_retraining(input_df).where(f"date <= '{day(-40)}'").drop("actual")
        for input_df in (df, perturbed_df)
    )
    assert expected.count() > 0 and get_executed_plan(expected).count("Exchange") == 1
    assert_same_rows(actual, expected)


def test_schedule_skips_short_months_and_requires_retraining_days(spark):
    df = make_nonlinear_df(spark, "A", 150)
    trained_on_by_date = dict(
        to_sorted_tuples(
            replay_retraining(df, retraining_days=[31]), "date", "trained_on"
        )
    )
    assert (
        f"{trained_on_by_date[day(-17)]:%m-%d}",
        f"{trained_on_by_date[day(-16)]:%m-%d}",
    ) == ("03-31", "05-31")
    with pytest.raises(ValueError, match="days of the month"):
        replay_retraining(df, retraining_days=[])


@pytest.mark.parametrize(("seq_len", "spike"), [(30, 1), (3, 1), (30, 1e15)])
def test_fits_with_shared_moments_match_independent_fits(seq_len, spike, monkeypatch):
    values = np.random.default_rng(0).normal(
        size=(900, len(ALL_FEATURES) + len(TARGETS))
    )
    values[:, 0], values[:400, 1], values[100, 2] = values[:, 0] + 1e4, 0.1, spike
    dates = np.datetime64(day(-900)) + np.arange(900)
    date_columns = {"date": dates, "known_on": dates + 14, "period_start": dates - 200}
    history = pa.table(
        date_columns | dict(zip((*ALL_FEATURES, *TARGETS), values.T, strict=True))
    )
    original_moments = linear.moments
    moments_calls = []
    with monkeypatch.context() as patch:
        patch.setattr(
            linear,
            "moments",
            lambda inputs, labels: moments_calls.append(len(inputs))
            or original_moments(inputs, labels),
        )
        batches = list(
            backtest._walk_forward(history, backtest.RETRAINING_DAYS, seq_len)
        )
    row_indices, trained_on, window_counts, outputs = map(
        np.concatenate, zip(*batches, strict=True)
    )
    assert len(moments_calls) < len(set(trained_on)) / 2 and list(row_indices) == list(
        range(row_indices[0], 900)
    )
    for row_index, stop, window_count, output in zip(
        row_indices,
        np.searchsorted(dates + 14, trained_on),
        window_counts,
        outputs,
        strict=True,
    ):
        start = max(stop - 201, 0)
        (expected,) = backtest._fit_and_forecast(
            values[start:], stop - start, seq_len, np.array([row_index - start])
        )
        assert window_count == stop - start - seq_len + 1 and output[
            len(TARGETS) :
        ] == pytest.approx(expected, rel=1e-9, abs=1e-9)
