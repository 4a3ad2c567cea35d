"""Populate the signal store from ingested replies, a live language model or the learned scorer."""

import datetime
import time

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barflow.functions.literals import literal
from barflow.models import news_scorer
from barflow.models.language_model import (
    CallLimits,
    ModelFactory,
    send_prompts,
    iter_prompt_batches,
)
from barflow.operators import replies, signals
from barflow.operators.frames import with_columns, first_by
from barflow.operators.news_windows import signal_prompts
from barflow.operators.signals import SIGNAL_KEY
from barflow.session import cached, materialise, run_concurrently
from barflow.settings import (
    HORIZONS,
    HTTP_RATE_LIMITED,
    NEWS_LOOKBACK_DAYS,
    SIGNAL_FEATURES,
)
from barflow.sources.schemas import INPUT_SCHEMAS, double_columns_ddl
from barflow.sources.stored_table import StoredTable
from barflow.workspace import Workspace

REPLY_KEY = (*SIGNAL_KEY, "ingest_seq")
_JUDGED_REPLIES = f"{INPUT_SCHEMAS['scorer_replies']}, verdict string"
_LIVE_REPLIES = f"{_JUDGED_REPLIES}, {double_columns_ddl(SIGNAL_FEATURES)}, attempt int"


def prompts_table(workspace: Workspace) -> StoredTable:
    """Return the table of the latest scoring prompt for every day that has ever been pending."""
    return workspace.table("signal_prompts", SIGNAL_KEY)


def live_replies(workspace: Workspace) -> StoredTable:
    """Return the table of all replies received by ``score_news_live``, with their validation ``verdict``."""
    return workspace.table("live_replies", REPLY_KEY, _LIVE_REPLIES)


def rejected_replies(workspace: Workspace) -> StoredTable:
    """Return the table of replies that failed validation, with their ``verdict`` and text."""
    # Partition by ingestion order; otherwise the few rejects from a backfill would create a small file for every month.
    return workspace.table(
        "rejected_replies",
        REPLY_KEY,
        _JUDGED_REPLIES,
        partition="ingest_seq div 10000000",
    )


def signal_stops(workspace: Workspace, origin: str = "reply") -> StoredTable:
    """Return the table of the date each stock was blocked on in the last run for ``origin`` (``reply`` or ``live``)."""
    return workspace.table(
        f"signal_stops/{origin}",
        ["stock"],
        "stock string, stopped_at date, days_left bigint",
    )


def spent_replies(workspace: Workspace) -> StoredTable:
    """Return the table of days whose retries were exhausted, with the ``last_reply`` ingested at that point."""
    return workspace.table(
        "spent_replies", SIGNAL_KEY, "stock string, date date, last_reply bigint"
    )


def validate_replies(workspace: Workspace) -> DataFrame:
    """Split the ingested replies into ``accepted_replies`` and ``rejected_replies``, and return all validation results."""
    ingested = replies.normalise_replies(workspace.inputs.read("scorer_replies"))
    with cached(replies.validate_distinct_replies(ingested)) as validated:
        accepted, rejected = run_concurrently(
            workspace.spark,
            lambda: workspace.table("accepted_replies", REPLY_KEY).replace(
                replies.select_accepted_signals(validated)
            ),
            lambda: rejected_replies(workspace).replace(replies.rejected(validated)),
        )
    results = with_columns(accepted, verdict="'ok'").unionByName(
        rejected, allowMissingColumns=True
    )
    return results.select("ingest_seq", *SIGNAL_KEY, "verdict", *SIGNAL_FEATURES)


def request_signals(
    workspace: Workspace, run_date: datetime.date, lookback: int = NEWS_LOOKBACK_DAYS
) -> DataFrame:
    """Write and return a prompt for each pending day, without reading any replies."""
    return _write_prompts(workspace, _find_due_days(workspace, run_date), lookback)


def generate_signals(
    workspace: Workspace, run_date: datetime.date, lookback: int = NEWS_LOOKBACK_DAYS
) -> DataFrame:
    """Write a prompt for each pending day, and upsert and return the signals parsed from ingested replies.

    Each stock is blocked at its first day without a valid reply, and that day's attempt count carries over to later runs.
    The count resets only after a rate limit or the final attempt, and then includes only replies ingested since.
    """
    ingested = replies.normalise_replies(workspace.inputs.read("scorer_replies"))
    exhausted_table = spent_replies(workspace)
    final_attempts = replies.get_final_attempts(
        replies.drop_consumed_replies(
            replies.validate_distinct_replies(ingested), exhausted_table.read()
        )
    )
    with (
        cached(_find_due_days(workspace, run_date)) as pending_days,
        cached(
            signals.join_responses_to_pending_days(
                pending_days, ingested, final_attempts
            )
        ) as daily_responses,
    ):
        new_signals, *_ = run_concurrently(
            workspace.spark,
            lambda: _store_answers(workspace, daily_responses, "reply"),
            lambda: exhausted_table.upsert(
                signals.find_retry_exhausted_days(daily_responses)
            ),
            lambda: _write_prompts(workspace, pending_days, lookback),
        )
    return new_signals


def score_news_live(
    workspace: Workspace,
    run_date: datetime.date,
    model_factory: ModelFactory,
    limits: CallLimits = CallLimits(),
    lookback: int = NEWS_LOOKBACK_DAYS,
) -> DataFrame:
    """Score each pending day with a language model, and upsert and return the valid scores.

    Batches are processed sequentially, and each day has its own retry budget. If a day's final attempt is still
    rate limited, no further requests are sent in this run. All replies are persisted in ``live_replies`` with
    their validation results, so later runs never pay for the same reply again.
    """
    prompts = request_signals(workspace, run_date, lookback)
    replies_table = live_replies(workspace)

    def read_valid_replies() -> DataFrame:
        return (
            replies_table.read()
            .filter("verdict = 'ok'")
            .select(*REPLY_KEY, *SIGNAL_FEATURES, "attempt")
        )

    for batch in iter_prompt_batches(
        prompts.join(read_valid_replies(), list(SIGNAL_KEY), "left_anti"), limits
    ):
        if not _score_batch_with_retries(batch, replies_table, model_factory, limits):
            break
    first_valid_replies = first_by(read_valid_replies(), SIGNAL_KEY, "ingest_seq")
    with cached(
        signals.join_responses_to_pending_days(
            prompts, replies_table.read(), first_valid_replies
        )
    ) as daily_responses:
        return _store_answers(workspace, daily_responses, "live")


def _score_batch_with_retries(
    portion: DataFrame,
    replies_table: StoredTable,
    model_factory: ModelFactory,
    limits: CallLimits,
) -> bool:
    """Retry a batch until each day has a valid reply or no attempts left; return False if a final attempt is rate limited."""
    pending = with_columns(portion, attempt="1")
    while True:
        responses = replies_table.append(
            replies.judge(send_prompts(pending, model_factory, limits))
        )
        failures = responses.filter("verdict <> 'ok'")
        rate_limited_expr = f"max(attempt) filter (where status = {HTTP_RATE_LIMITED})"
        max_failed_attempt, max_rate_limited_attempt = failures.selectExpr(
            "max(attempt)", rate_limited_expr
        ).first()
        if max_failed_attempt is None or max_rate_limited_attempt == limits.attempts:
            return max_failed_attempt is None
        retry_candidates = pending.join(
            responses.select(*SIGNAL_KEY, "verdict"), list(SIGNAL_KEY), "left"
        )
        retry_candidates = with_columns(
            retry_candidates.filter("not verdict <=> 'ok'"),
            attempt="attempt + int(verdict is not null)",
        )
        pending = materialise(
            retry_candidates.filter(f"attempt <= {limits.attempts}").drop("verdict")
        )
        if pending.isEmpty():
            return True
        time.sleep(max_failed_attempt * limits.retry_seconds)


def learn_news_scorer(workspace: Workspace, cutoff: datetime.date) -> DataFrame:
    """Train and save a scorer on the signals before ``cutoff``, and return its predictions from ``cutoff`` onward.

    Signals produced by a learned scorer are never used as examples.
    """
    articles = workspace.articles_to_score()
    cutoff_literal = literal(cutoff)
    examples = news_scorer.get_training_examples(
        workspace.signals.read().filter("origin <> 'learned'")
    )
    train_df = news_scorer.add_window_words(
        examples.filter(f"date < {cutoff_literal}"),
        articles.filter(f"date < {cutoff_literal}"),
    )
    weights = news_scorer.fit_scorer(train_df)
    arrow_weights = pa.table({"input": range(len(weights)), "weights": list(weights)})
    _scorer_table(workspace).replace(
        workspace.spark.createDataFrame(arrow_weights).coalesce(1)
    )
    test_df = news_scorer.add_window_words(
        examples.filter(f"date >= {cutoff_literal}"),
        articles.filter(f"date >= {cutoff_literal} - {NEWS_LOOKBACK_DAYS}"),
    )
    return news_scorer.apply_scorer(test_df.filter("articles > 0"), weights).selectExpr(
        *SIGNAL_KEY,
        "articles",
        *(f"return_{k}_signal as stored_{k}" for k in HORIZONS),
        *(f"learned_return_{k}_signal as predicted_{k}" for k in HORIZONS),
    )


def score_news_learned(workspace: Workspace, run_date: datetime.date) -> DataFrame:
    """Score each pending day with the saved scorer, and upsert and return the signals.

    This is a fallback for when no language model is available. Days without headlines get a neutral signal with confidence 0.
    """
    weights = np.array(
        _scorer_table(workspace)
        .read()
        .toArrow()
        .sort_by("input")["weights"]
        .to_pylist()
    )
    pending_days = news_scorer.add_window_words(
        _find_due_days(workspace, run_date), workspace.articles_to_score()
    )
    scores = with_columns(
        news_scorer.apply_scorer(pending_days, weights),
        **{name: f"if(articles > 0, learned_{name}, 0D)" for name in SIGNAL_FEATURES},
        ingest_seq="0L",
        origin="'learned'",
    )
    return workspace.signals.upsert(scores).select(*SIGNAL_KEY, *SIGNAL_FEATURES)


def _scorer_table(workspace: Workspace) -> StoredTable:
    return workspace.table("news_scorer", ["input"])


def _find_due_days(workspace: Workspace, run_date: datetime.date) -> DataFrame:
    pending_days = signals.find_pending_days(
        workspace.inputs.read("instruments"), workspace.signals.read(), run_date
    )
    return pending_days.select(*SIGNAL_KEY)


def _write_prompts(
    workspace: Workspace, pending_days: DataFrame, lookback: int
) -> DataFrame:
    return prompts_table(workspace).upsert(
        signal_prompts(pending_days, workspace.articles_to_score(), lookback)
    )


def _store_answers(
    workspace: Workspace, daily_responses: DataFrame, origin: str
) -> DataFrame:
    """Upsert each stock's signals up to its first pending day without a valid reply, then record that day."""
    new_signals = workspace.signals.upsert(
        with_columns(
            signals.select_new_signals(daily_responses), origin=literal(origin)
        )
    )
    signal_stops(workspace, origin).replace(
        signals.summarize_blocked_stocks(daily_responses)
    )
    return new_signals.select(*SIGNAL_KEY, *SIGNAL_FEATURES, "attempt")
