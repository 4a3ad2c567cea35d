"""Tests for incrementally merging raw price and news data into the stores."""

import datetime
import json
from pathlib import Path

import pytest

from barflow.jobs.update_data import (
    plan_downloads,
    update_data,
    update_news,
    update_prices,
)
from barflow.operators import news
from barflow.workspace import Workspace
from tests.builders import (
    TODAY,
    bars,
    column,
    day,
    make_price_record,
    create_input_df,
    make_instrument,
    append_input_files,
    make_timestamp,
    add_row_numbers,
    page,
    to_sorted_tuples,
)
from tests.compare import assert_same_rows


def test_update_prices_resumes_after_last_stored_date_and_skips_incomplete_day(
    workspace,
):
    dividend = {
        "symbol": "A",
        "ex_time": make_timestamp(-2, 900),
        "exchange_tz": "Asia/Tokyo",
        "dividends": 0.5,
    }
    append_input_files(
        workspace,
        instruments=[make_instrument("A")],
        daily_bars=bars("A", [1.0], end=-3),
        price_feed=add_row_numbers(
            [
                make_price_record("a", offset, close)
                for close in (None, 2.0)
                for offset in range(-5, 1)
            ]
        ),
        dividend_feed=add_row_numbers([dividend]),
    )
    update_prices(workspace)
    stored_rows = to_sorted_tuples(
        workspace.prices.read(), "date", "close", "dividends"
    )
    assert stored_rows == [
        (day(-3), 1.0, None),
        (day(-2), None, None),
        (day(-1), None, 0.5),
    ]


def test_update_news_stops_at_failed_slice_and_resumes_after_successful_retry(
    workspace,
):
    pages = [
        page("A", -21, ["one"], date="recently"),
        page("A", -14, [], status=500),
        page("A", -7, ["three"]),
    ]
    append_input_files(workspace, news_pages=add_row_numbers(pages) * 2)
    report_table = workspace.table("news_ingest_report", news.SEARCH_KEY)

    assert column(update_news(workspace), "link") == ["one"]
    assert to_sorted_tuples(
        report_table.read(), "symbol", "kind", "stopped_at", "unreadable_dates"
    ) == [("A", "company", day(-14), 1)]

    append_input_files(
        workspace,
        news_pages=add_row_numbers([page("A", -14, ["two", "one"])], start=10),
    )
    assert column(update_news(workspace), "link") == ["three", "two"]
    assert column(report_table.read(), "stopped_at") == [None]


def test_rerun_completes_interrupted_update(spark, awkward, tmp_path, monkeypatch):
    baseline, interrupted = (
        Workspace(spark, awkward, tmp_path / name) for name in ("unbroken", "stopped")
    )
    update_data(baseline)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(interrupted.news["industry"], "extend", lambda additions: 1 / 0)
        update_data(interrupted)

    assert set(column(update_data(interrupted).filter("rows_added > 0"), "store")) == {
        "industry"
    }
    assert_same_rows(interrupted.prices.read(), baseline.prices.read())
    assert_same_rows(interrupted.articles(), baseline.articles())
    assert all(
        Path(f"{store.path}.schema.json").exists()
        for store in (interrupted.prices, *interrupted.news.values())
    )


def test_downloads_are_planned_from_updated_stores(workspace):
    append_input_files(
        workspace,
        instruments=[make_instrument("A", -3, company_keywords=["A Co", "A"])],
        price_feed=add_row_numbers([make_price_record("A", -2, 1.0)]),
    )
    update_prices(workspace)
    resume_dates = dict(
        to_sorted_tuples(plan_downloads(workspace, TODAY), "store", "resume_date")
    )
    assert resume_dates == {
        "prices": day(-1),
        "signals": day(-3),
        "company": day(-10),
        "industry": day(-10),
    }
    searches_df = workspace.table("requests/news_searches", ["symbol"]).read()
    slices = to_sorted_tuples(
        searches_df, "slice_start", "slice_end", "query", "date_filter"
    )
    assert [request[:2] for request in slices] == [
        (day(-10), day(-10)),
        (day(-9), day(-3)),
        (day(-2), day(-1)),
    ]
    assert slices[-1][2:] == (
        '"A Co" OR "A"',
        "cdr:1,cd_min:06/14/2026,cd_max:06/15/2026",
    )


def test_parses_absolute_and_relative_article_dates(spark):
    expected = {
        "2026-06-03": "2026-06-03",
        " JUN 3, 2026 ": "2026-06-03",
        "3 Jun 2026": "2026-06-03",
        "60 minutes ago": "2024-03-31",
        "2 Hours ago": "2024-03-30",
        "3 weeks ago": "2024-03-10",
        "1 month ago": "2024-02-29",
        "1 years ago": "2023-03-31",
        "30 Feb 2026": None,
        "yesterday": None,
        "9999999999 days ago": None,
    }
    pages = [
        page("A", 0, ["x"], date=date_text)
        | {"fetched_at": datetime.datetime(2024, 3, 31, 1)}
        for date_text in expected
    ]
    parsed_df = news.parse_page_articles(
        create_input_df(spark, "news_pages", add_row_numbers(pages))
    )
    assert (
        dict(
            to_sorted_tuples(
                parsed_df.selectExpr("date_text", "string(date) as day"),
                "date_text",
                "day",
            )
        )
        == expected
    )


def test_duplicate_json_keys_use_last_value_without_dropping_articles(spark):
    # Synthetic response bodies with intentionally duplicated JSON keys.
    bodies = [
        '{"news": [{"link": "old", "link": "a"}]}',
        '{"x": 1, "x": 2, "news": [3, {"link": "b"}]}',
    ]
    pages = add_row_numbers([page("A", 0, []) | {"body": body} for body in bodies])
    assert to_sorted_tuples(
        news.parse_page_articles(create_input_df(spark, "news_pages", pages)),
        "link",
        "position",
    ) == [("a", 1), ("b", 2)]


def test_out_of_range_wire_timestamp_is_null(spark):
    body = json.dumps(
        [
            {"id": epoch_seconds, "datetime": epoch_seconds, "headline": "a"}
            for epoch_seconds in (86_400, 9 * 10**18)
        ]
    )
    pages_df = create_input_df(
        spark,
        "news_pages",
        add_row_numbers([page("A", 0, [], kind="wire") | {"body": body}]),
    )
    assert column(news.parse_wire_headlines(pages_df), "published_at", "id") == [
        datetime.datetime(1970, 1, 2),
        None,
    ]
