"""Find days that need a news signal, select the signals to store, and measure signal accuracy."""

import datetime

from pyspark.sql import DataFrame

from barflow.functions.dates import date_sequence
from barflow.functions.horizons import explode_horizons, direction_matches
from barflow.functions.literals import literal
from barflow.functions.numbers import correlation, is_finite
from barflow.functions.series import Series
from barflow.operators.features import attach_signals, build_labelled_closes
from barflow.operators.frames import (
    with_columns,
    last_by,
    disable_broadcast,
    repartition_by_keys,
    aggregate_by,
)
from barflow.settings import SIGNAL_FEATURES

SIGNAL_KEY = ("stock", "date")
_STOCK_DATE_SERIES = Series(("stock",), "date")
_DAY_BITMASK_SQL = "shiftleft(1L, pmod(unix_date(date), 64))"


def find_pending_days(
    instruments: DataFrame, signals: DataFrame, run_date: datetime.date
) -> DataFrame:
    """Return each instrument's calendar days before ``run_date`` that still need scoring, with a ``reason``.

    A day is ``incomplete`` if a stored row has a null or non-finite signal value, ``missing`` if it is a gap
    between stored days, and ``new`` if it follows the last stored day.
    """
    stocks = instruments.selectExpr("symbol as stock", "start_date")
    buckets = stocks.join(
        disable_broadcast(
            repartition_by_keys(_build_stored_day_bitmaps(signals), "stock")
        ),
        "stock",
        "left",
    )
    # Each bucket covers the dates from its first stored day up to, but excluding, that of the next bucket.
    buckets = with_columns(
        buckets, next_day=Series(("stock",), "stretch").later("first_day")
    )
    dates_expr = date_sequence(
        "coalesce(first_day, start_date)", f"least(next_day, {literal(run_date)}) - 1"
    )
    days = with_columns(buckets, date=f"explode({dates_expr})")
    reason_expr = f"""case
        when date <= last_day and broken & {_DAY_BITMASK_SQL} <> 0 then 'incomplete'
        when date <= last_day and stored & {_DAY_BITMASK_SQL} <> 0 then null
        when date < coalesce(next_day, last_day) then 'missing'
        else 'new' end"""
    return days.selectExpr(*SIGNAL_KEY, f"{reason_expr} as reason").filter(
        "reason is not null"
    )


def _build_stored_day_bitmaps(signals: DataFrame) -> DataFrame:
    """Encode ``stored`` and incomplete (``broken``) days as bitmaps per stock and 64-day bucket to reduce shuffle."""
    is_complete = " and ".join(map(is_finite, SIGNAL_FEATURES))
    bucketed = with_columns(
        signals.filter("date is not null"),
        stock="upper(stock)",
        stretch="floor(unix_date(date) / 64)",
    )
    return aggregate_by(
        bucketed,
        ["stock", "stretch"],
        first_day="min(date)",
        last_day="max(date)",
        stored=f"bit_or({_DAY_BITMASK_SQL})",
        broken=f"bit_or(if({is_complete}, 0L, {_DAY_BITMASK_SQL}))",
    )


def join_responses_to_pending_days(
    pending_days: DataFrame, replies: DataFrame, final_attempts: DataFrame
) -> DataFrame:
    """Add each pending day's ``last_reply`` and final attempt, and the stock's first unscored day as ``stopped_at``."""
    last_replies = aggregate_by(replies, SIGNAL_KEY, last_reply="max(ingest_seq)")
    days = pending_days.select(*SIGNAL_KEY)
    for right_df in (last_replies, final_attempts):
        days = days.join(disable_broadcast(right_df), list(SIGNAL_KEY), "left")
    return with_columns(
        days,
        stopped_at=_STOCK_DATE_SERIES.overall(
            "min(if(confidence is null, date, null))"
        ),
    )


def select_new_signals(scoring_results: DataFrame) -> DataFrame:
    """Return the signals before each stock's ``stopped_at``. Later ones are deferred so days are stored in order."""
    return scoring_results.filter("stopped_at is null or date < stopped_at").drop(
        "stopped_at"
    )


def summarize_blocked_stocks(scoring_results: DataFrame) -> DataFrame:
    """Return each blocked stock with its ``stopped_at`` date and the number of ``days_left`` from that date on."""
    return aggregate_by(
        scoring_results.filter("date >= stopped_at"),
        ["stock", "stopped_at"],
        days_left="count(*)",
    )


def find_retry_exhausted_days(scoring_results: DataFrame) -> DataFrame:
    """Return the days on which a stock is blocked with no retries left, each with its ``last_reply``."""
    return scoring_results.filter("date = stopped_at and attempt is not null").select(
        *SIGNAL_KEY, "last_reply"
    )


def get_latest_signals(signal_store: DataFrame) -> DataFrame:
    """Return the latest signal per stock and date. Assumes each stock and date has a single ``origin``."""
    latest = last_by(
        signal_store.filter("date is not null"), [*SIGNAL_KEY, "origin"], "ingest_seq"
    )
    return latest.select(*SIGNAL_KEY, *SIGNAL_FEATURES, "origin")


def compute_signal_accuracy(signals: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute directional accuracy and correlation of signals against forward returns, per symbol and horizon."""
    labelled_df = build_labelled_closes(
        attach_signals(bars.select("symbol", "date", "close"), signals)
    )
    pairs = labelled_df.selectExpr(
        "symbol",
        explode_horizons(
            horizon="{k}", signal="return_{k}_signal", actual="return_{k}"
        ),
    )
    return aggregate_by(
        pairs.filter("signal is not null and actual is not null"),
        ["symbol", "horizon"],
        samples="count(*)",
        direction_accuracy=f"avg({direction_matches('signal', 'actual')})",
        correlation=correlation("signal", "actual"),
    )
