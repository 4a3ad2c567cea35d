"""Tests for prompts, reply validation and the three jobs that populate the signal store. All replies are synthetic."""

import datetime
import json
import os
import time
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.compute as pc
import pytest

from barflow.jobs import signals as jobs
from barflow.models.language_model import CallLimits
from barflow.operators import news_windows, replies
from barflow.plans import news, news_sql
from barflow.workspace import Workspace
from tests.builders import (
    NAN,
    TODAY,
    column,
    day,
    create_input_df,
    make_instrument,
    append_input_files,
    add_row_numbers,
    reply,
    make_reply_json,
    signal,
    to_sorted_tuples,
)
from tests.compare import assert_same_columns, assert_same_rows, run_duckdb_query

NEW_YEAR = datetime.date(2026, 1, 1)


def test_reply_validation_assigns_expected_verdicts(spark):
    cases = [
        (f"Here: ```{make_reply_json(' +.5 ')}``` Good luck.", "ok"),
        (make_reply_json(7)[:-1] + ", " + make_reply_json(-1)[1:], "ok"),
        (None, "no_reply"),
        ("No news.", "not_json"),
        (f"{make_reply_json()} or {make_reply_json()}", "not_json"),
        (f"{make_reply_json()}], [{make_reply_json()}", "not_json"),
        (make_reply_json(NAN), "not_json"),
        (make_reply_json(stock=5), "missing_field"),
        (make_reply_json("x", confidence=None), "missing_field"),
        (make_reply_json("NaN"), "not_number"),
        (make_reply_json(True), "not_number"),
        (make_reply_json(confidence=1.5), "out_of_range"),
        (make_reply_json(7).replace("7", "1e999"), "out_of_range"),
    ]
    replies_df = create_input_df(
        spark,
        "scorer_replies",
        add_row_numbers([reply("a", -1, text) for text, _ in cases]),
    )
    validated = replies.judge(replies_df).toArrow().sort_by("ingest_seq")
    assert validated["verdict"].to_pylist() == [verdict for _, verdict in cases]
    assert validated["confidence"].to_pylist() == [
        0.5,
        -1.0,
        *[None] * (len(cases) - 2),
    ]
    assert column(replies.judge(replies_df, min_confidence=0), "verdict", "ingest_seq")[
        :2
    ] == ["ok", "out_of_range"]


def test_rejected_replies_keep_their_reason_and_text(workspace):
    append_input_files(
        workspace,
        scorer_replies=add_row_numbers([reply("A", -1), reply("A", -2, "Sorry.")]),
    )
    jobs.validate_replies(workspace)
    assert to_sorted_tuples(
        jobs.rejected_replies(workspace).read(), "verdict", "response"
    ) == [("not_json", "Sorry.")]
    assert column(
        workspace.table("accepted_replies", jobs.REPLY_KEY).read(), "confidence"
    ) == [0.25]


def test_prompts_match_seven_day_news_windows(spark, tables):
    prompts = news.signal_prompts(spark, tables).toArrow().to_pylist()
    windows = {
        (row["symbol"], row["date"]): row
        for row in run_duckdb_query(tables, news_sql.DUE_DAY_WINDOWS).to_pylist()
    }
    assert len(prompts) == len(windows)
    for row in prompts:
        window = windows[row["stock"], row["date"]]
        assert row["window_start"] == row["date"] - datetime.timedelta(days=7)
        for kind in ("company", "industry"):
            items = [
                item | {"date": str(item["date"])} for item in window[f"{kind}_news"]
            ]
            assert json.loads(row[f"{kind}_json"]) == items
            assert row[f"{kind}_count"] == window[f"{kind}_count"]
        for field in ("stock", "date", "window_start", "company_json", "industry_json"):
            assert str(row[field]) in row["prompt"]


def test_signal_generation_stops_at_failed_day_and_resumes_after_valid_reply(workspace):
    append_input_files(
        workspace,
        instruments=[
            make_instrument("A"),
            make_instrument("LIMITED", -1),
            make_instrument("WORN", -1),
        ],
        news_signals=add_row_numbers(
            [signal("a", -5, NAN), signal("A", -5), signal("A", -4)]
        ),
        scorer_replies=add_row_numbers(
            [reply("A", -5, "Hm."), reply("A", -5), reply("A", -3), reply("A", -1)]
            + [reply("LIMITED", -1, status=429), reply("LIMITED", -1)]
            + [*[reply("WORN", -1, status=500)] * 10, reply("WORN", -1)]
        ),
    )
    stops_table = jobs.signal_stops(workspace)

    assert to_sorted_tuples(
        jobs.generate_signals(workspace, TODAY), "date", "attempt"
    ) == [(day(-5), 2), (day(-3), 1)]
    assert to_sorted_tuples(stops_table.read(), "stock", "stopped_at") == [
        ("A", day(-2)),
        ("LIMITED", day(-1)),
        ("WORN", day(-1)),
    ]
    assert jobs.prompts_table(workspace).read().count() == 6

    append_input_files(
        workspace, scorer_replies=add_row_numbers([reply("A", -2)], start=100)
    )
    assert column(jobs.generate_signals(workspace, TODAY), "date") == [day(-2), day(-1)]
    assert column(workspace.signals.read(), "confidence", "date") == [
        0.25,
        0.5,
        0.25,
        0.25,
        0.25,
    ]

    append_input_files(
        workspace, scorer_replies=add_row_numbers([reply("LIMITED", -1)], start=200)
    )
    assert to_sorted_tuples(
        jobs.generate_signals(workspace, TODAY), "stock", "attempt"
    ) == [("LIMITED", 1)]
    assert column(stops_table.read(), "stock") == ["WORN"]


def test_rerun_continues_attempt_count_for_pending_day(workspace):
    append_input_files(
        workspace, instruments=[make_instrument("A", -1), make_instrument("B", -1)]
    )
    append_input_files(
        workspace,
        scorer_replies=add_row_numbers(
            [reply("A", -1, "Hm.")] * 3 + [reply("B", -1, "Hm.")] * 9
        ),
    )
    assert jobs.generate_signals(workspace, TODAY).count() == 0
    append_input_files(
        workspace,
        scorer_replies=add_row_numbers(
            [reply("A", -1), reply("B", -1, "Hm."), reply("B", -1)], start=100
        ),
    )
    assert to_sorted_tuples(
        jobs.generate_signals(workspace, TODAY), "stock", "attempt"
    ) == [("A", 4)]
    append_input_files(
        workspace, scorer_replies=add_row_numbers([reply("B", -1, "Hm.")], start=200)
    )
    assert jobs.generate_signals(workspace, TODAY).count() == 0
    append_input_files(
        workspace, scorer_replies=add_row_numbers([reply("B", -1)], start=300)
    )
    assert to_sorted_tuples(
        jobs.generate_signals(workspace, TODAY), "stock", "attempt"
    ) == [("B", 2)]


def test_stored_prompts_include_all_articles_in_lookback_window(spark, workspace):
    links = [(None, -2), ("twice", -2), ("twice", -1), ("too old", -5)]
    articles = [
        {
            "symbol": "A",
            "kind": "company",
            "link": link,
            "date": day(offset),
            "title": "T",
        }
        for link, offset in links
    ]
    append_input_files(
        workspace,
        instruments=[make_instrument("A", -1)],
        news_articles=add_row_numbers(articles),
    )
    jobs.generate_signals(workspace, TODAY, lookback=3)
    prompts_df = jobs.prompts_table(workspace).read()
    assert column(prompts_df, "company_count") == [3]
    due_days_df = prompts_df.select("stock", "date")
    assert_same_rows(
        prompts_df,
        news_windows.signal_prompts(
            due_days_df, workspace.inputs.read("news_articles"), 3
        ),
    )


def make_scripted_model(log_dir: Path, responses_by_date: dict[str, list]):
    """Return a factory for a fake model that logs its call times in ``log_dir``.

    For each date, the model plays back the scripted responses and then returns valid replies.
    """
    valid_reply = make_reply_json()

    def generate_reply(prompt: str) -> str:
        date = prompt.rsplit('"date": "', 1)[1][:10]
        with open(log_dir / date, "a+") as call_log:
            call_log.write(f"{time.time()}\n")
            call_log.seek(0)
            response = [*responses_by_date.get(date, []), *[valid_reply] * 20][
                len(call_log.readlines()) - 1
            ]
        if response is SystemExit:
            os._exit(1)
        if isinstance(response, int):
            error = OSError("refused")
            error.code = response
            raise error
        return response

    return lambda: generate_reply


def read_call_times(log_dir: Path) -> dict[str, list[float]]:
    return {
        path.name: [*map(float, path.read_text().split())]
        for path in sorted(log_dir.glob("20*"))
    }


def test_live_scoring_retries_only_failures_and_reuses_successful_replies(
    workspace, tmp_path
):
    append_input_files(workspace, instruments=[make_instrument("A", -4)])
    model = make_scripted_model(
        tmp_path,
        {str(day(-4)): [429], str(day(-3)): ["Hm."], str(day(-2)): [500, "{}", 503]},
    )
    limits = CallLimits(
        requests_per_second=1000, connections=1, attempts=3, retry_seconds=0
    )

    first_run_df = jobs.score_news_live(workspace, TODAY, model, limits)
    assert to_sorted_tuples(first_run_df, "date", "attempt") == [
        (day(-4), 2),
        (day(-3), 2),
    ]
    assert column(jobs.score_news_live(workspace, TODAY, model, limits), "date") == [
        day(-2),
        day(-1),
    ]
    assert [len(calls) for calls in read_call_times(tmp_path).values()] == [2, 2, 4, 1]
    assert column(workspace.signals.read(), "origin") == ["live"] * 4


def test_rate_limit_delays_later_batches_without_consuming_their_attempts(
    workspace, tmp_path, monkeypatch
):
    append_input_files(workspace, instruments=[make_instrument("A", -6)])
    sleep_calls = []
    fake_time = SimpleNamespace(
        sleep=lambda seconds: sleep_calls.append(
            (seconds, len(read_call_times(tmp_path)))
        )
    )
    monkeypatch.setattr(jobs, "time", fake_time)
    limits = CallLimits(
        requests_per_second=1000, connections=1, retry_seconds=60, prompts_per_commit=2
    )
    scored_df = jobs.score_news_live(
        workspace,
        TODAY,
        make_scripted_model(tmp_path, {str(day(-6)): [429, 429]}),
        limits,
    )
    assert column(scored_df, "attempt", "date") == [3, 1, 1, 1, 1, 1]
    assert sleep_calls == [(60, 1), (120, 1)]


def test_persistent_rate_limit_ends_live_run_without_blocking_ingested_replies(
    workspace, tmp_path
):
    append_input_files(workspace, instruments=[make_instrument("A", -2)])
    limits = CallLimits(
        requests_per_second=1000,
        connections=1,
        attempts=2,
        retry_seconds=0,
        prompts_per_commit=1,
    )
    rate_limited_model = make_scripted_model(tmp_path, {str(day(-2)): [429] * 2})
    assert (
        jobs.score_news_live(workspace, TODAY, rate_limited_model, limits).count() == 0
    )
    assert list(read_call_times(tmp_path)) == [str(day(-2))]
    assert to_sorted_tuples(
        jobs.signal_stops(workspace, "live").read(), "stopped_at", "days_left"
    ) == [(day(-2), 2)]
    append_input_files(
        workspace, scorer_replies=add_row_numbers([reply("A", -2), reply("A", -1)])
    )
    assert jobs.generate_signals(workspace, TODAY).count() == 2


def test_live_scoring_recovers_from_worker_crash(workspace, tmp_path):
    append_input_files(workspace, instruments=[make_instrument("A", -12)])
    model = make_scripted_model(tmp_path, {str(day(-3)): [SystemExit]})
    limits = CallLimits(requests_per_second=1000, connections=2, prompts_per_commit=5)
    assert column(jobs.score_news_live(workspace, TODAY, model, limits), "date") == [
        *map(day, range(-12, 0))
    ]
    assert len(read_call_times(tmp_path)[str(day(-3))]) == 2
    assert (
        jobs.live_replies(workspace).read().count(),
        jobs.live_replies(workspace).version(),
    ) == (12, 3)


def test_live_scoring_respects_cluster_wide_rate_limit(workspace, tmp_path):
    append_input_files(workspace, instruments=[make_instrument("A", -24)])
    limits = CallLimits(requests_per_second=20, connections=4)
    assert (
        jobs.score_news_live(
            workspace, TODAY, make_scripted_model(tmp_path, {}), limits
        ).count()
        == 24
    )
    call_times = [
        timestamp for calls in read_call_times(tmp_path).values() for timestamp in calls
    ]
    assert (
        len(call_times) == 24
        and max(call_times) - min(call_times) > (24 - 4) / 20 - 0.01
    )


def test_learned_scorer_scores_exactly_the_holdout_examples(spark, tables):
    scored = news.learn_news_scorer(spark, tables).toArrow()
    assert_same_columns(
        scored,
        run_duckdb_query(tables, news_sql.SCORER_EXAMPLES).filter(
            pc.field("date") >= NEW_YEAR
        ),
    )
    assert np.abs(scored.to_pandas().filter(like="predicted")).to_numpy().max() <= 1


def test_learned_scorer_outperforms_training_mean_baseline(spark, sample):
    scored_pdf = news.learn_news_scorer(spark, sample).toArrow().to_pandas()
    train_pdf = (
        run_duckdb_query(sample, news_sql.SCORER_EXAMPLES)
        .filter(pc.field("date") < NEW_YEAR)
        .to_pandas()
    )
    actual, predicted = (
        scored_pdf.filter(like=name).to_numpy() for name in ("stored", "predicted")
    )
    train_means = train_pdf.filter(like="stored").mean().to_numpy()
    assert ((predicted - actual) ** 2).mean() < 0.9 * (
        (train_means - actual) ** 2
    ).mean()


def test_holdout_signals_do_not_leak_into_scorer(spark, awkward, tmp_path):
    workspace = Workspace(spark, awkward, tmp_path)
    before = (
        jobs.learn_news_scorer(workspace, NEW_YEAR)
        .select("stock", "date", "predicted_2")
        .toArrow()
    )
    negated_signal_expr = f"if(date >= '{NEW_YEAR}', -return_2_signal, return_2_signal) as return_2_signal"
    workspace.signals.replace(
        workspace.signals.read().selectExpr(
            "* except (return_2_signal)", negated_signal_expr
        )
    )
    assert_same_rows(
        jobs.learn_news_scorer(workspace, NEW_YEAR).select(*before.column_names), before
    )


def test_saved_scorer_scores_all_due_days(workspace):
    sentiments = {
        offset: 1 if offset // 10 % 2 else -1 for offset in range(-2000, 0, 10)
    }
    titles = {1: "Sales soar", -1: "Sales sink"}
    articles = [
        {
            "symbol": "A",
            "kind": "company",
            "link": None,
            "date": day(offset),
            "title": titles[sentiment],
        }
        for offset, sentiment in sentiments.items()
    ]
    stored_signals = [
        signal("A", offset, 0.8 * sentiments[offset // 10 * 10] * (offset % 10 < 8))
        for offset in range(-2000, -20)
    ]
    append_input_files(
        workspace,
        instruments=[make_instrument("A")],
        news_articles=add_row_numbers(articles),
        news_signals=add_row_numbers(stored_signals),
    )
    jobs.learn_news_scorer(workspace, TODAY)

    scores = dict(
        to_sorted_tuples(
            jobs.score_news_learned(workspace, TODAY), "date", "return_2_signal"
        )
    )

    assert (
        len(scores) == 20
        and scores[day(-20)] < -0.5
        and scores[day(-10)] > 0.5
        and scores[day(-1)] == 0
    )
    assert jobs.score_news_learned(workspace, TODAY).count() == 0
    assert (
        jobs.learn_news_scorer(workspace, day(-20)).count() == 0
    ), "its own scores became examples"


def test_scoring_raises_without_saved_scorer(workspace):
    with pytest.raises(FileNotFoundError, match="news_scorer"):
        jobs.score_news_learned(workspace, TODAY)
