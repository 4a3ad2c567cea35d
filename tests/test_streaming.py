"""Tests that streaming results are unaffected by micro-batch boundaries, duplicate rows and replays."""

from pathlib import Path

import pytest

from barflow.jobs.signals import rejected_replies
from barflow.plans import streams, streams_sql
from barflow.sources.lookups import lookup_stored_rows
from barflow.sources.stored_table import StoredTable
from barflow.streaming import rollups, stores
from barflow.streaming.batches import StreamOptions
from barflow.workspace import Workspace
from tests.awkward_tables import build_edge_case_tables
from tests.builders import (
    bars,
    column,
    day,
    make_price_record,
    make_instrument,
    append_input_files,
    add_row_numbers,
    page,
    reply,
    to_sorted_tuples,
)
from tests.compare import assert_same_rows, run_duckdb_query

STREAMS = {
    "stream_price_upsert": (stores.stream_prices, "price_feed"),
    "stream_news_upsert": (stores.stream_news, "news_pages"),
    "stream_signal_upsert": (stores.stream_signals, "scorer_replies"),
    "stream_daily_bars": (rollups.stream_daily_bars, "price_feed"),
    "stream_latest_indicators": (rollups.stream_latest_indicators, "price_feed"),
    "stream_prediction_monitor": (rollups.stream_prediction_monitor, "predictions"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_results_are_unaffected_by_batching_restarts_and_replays(
    spark, awkward, workspace, monkeypatch, name
):
    start_stream, source = STREAMS[name]
    input_dir = workspace.inputs.folder
    static_tables = build_edge_case_tables()
    rows = static_tables.pop(source)
    append_input_files(input_dir, **static_tables, **{source: rows[0::3]})
    append_input_files(input_dir, **{source: rows[1::3]})
    start_stream(workspace, StreamOptions(files_per_batch=1)).awaitTermination()

    # Simulate a crash after the second batch was merged but before Spark committed it to the checkpoint.
    commit_files = list(Path(workspace.root).glob("streams/*/commits/*1*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    append_input_files(input_dir, **{source: rows[2::3] + rows[:20]})
    monkeypatch.setattr(Workspace, "scratch", lambda *_: workspace)

    assert_same_rows(
        getattr(streams, name)(spark, input_dir),
        run_duckdb_query(awkward, getattr(streams_sql, name.upper())),
    )


ROW_FACTORIES = {
    "stream_price_upsert": lambda offset: make_price_record("A", offset, 5.0),
    "stream_news_upsert": lambda offset: page(f"S{offset}", offset, ["link"]),
    "stream_signal_upsert": lambda offset: reply("A", offset),
    "stream_daily_bars": lambda offset: make_price_record("A", offset, 5.0, "1m"),
    "stream_prediction_monitor": lambda offset: {
        "run_id": "r",
        "symbol": "A",
        "date": day(offset),
        "target": "return_2",
    },
}


@pytest.mark.parametrize("name", ROW_FACTORIES)
def test_late_row_scans_and_compacts_only_its_partition(workspace, monkeypatch, name):
    (start_stream, source), make_row = STREAMS[name], ROW_FACTORIES[name]
    seq_col = "log_seq" if source == "predictions" else "ingest_seq"
    append_input_files(
        workspace,
        instruments=[make_instrument("A", -900)],
        daily_bars=bars("A", [1.0] * 400) * (source == "predictions"),
    )
    append_input_files(
        workspace,
        **{
            source: add_row_numbers(
                [make_row(offset) for offset in range(-390, 0, 30)], seq_col, start=10
            )
        },
    )
    start_stream(workspace).awaitTermination()
    assert (
        len({path.name for path in Path(workspace.root).glob("*/commit=*/part=*")}) > 5
    )

    scanned_dirs = set()
    original_scan = StoredTable._scan
    monkeypatch.setattr(
        StoredTable,
        "_scan",
        lambda table, directories: scanned_dirs.update(directories)
        or original_scan(table, directories),
    )
    append_input_files(
        workspace, **{source: [make_row(-300) | {seq_col: seq} for seq in (1, 99)]}
    )
    start_stream(workspace, StreamOptions(compact_every=2)).awaitTermination()

    (partition,) = {directory.split("/")[1] for directory in scanned_dirs}
    assert name == "stream_news_upsert" or partition == f"part={day(-300):%Y%m}"
    assert {
        path.name for path in Path(workspace.root).glob("*/commit=*-compacted-*/part=*")
    } == {partition}


def test_lookup_returns_same_rows_above_and_below_broadcast_limit(workspace):
    append_input_files(
        workspace, daily_bars=bars("A", [1.0] * 100) + bars("B", [2.0] * 100)
    )
    stored_df = workspace.prices.replace(workspace.prices.read())
    batch_df = stored_df.filter(f"symbol = 'A' and date > '{day(-20)}'")
    for limit in (5, 50):
        matched_df = lookup_stored_rows(
            workspace.prices, batch_df, workspace.prices.key, limit
        )
        assert_same_rows(matched_df, batch_df)


def test_running_stream_corrects_daily_bar_when_earlier_record_arrives_late(workspace):
    daily_bars_table = rollups.rolled_up_days(workspace)
    query = rollups.stream_daily_bars(
        workspace, StreamOptions(every="100 milliseconds", compact_every=2)
    )
    try:
        minute_bars = [
            make_price_record("A", -900, 50.0, "1m"),
            make_price_record("A", -900, 5.0, "1m", 1),
        ]
        append_input_files(workspace, price_feed=add_row_numbers(minute_bars, start=2))
        query.processAllAvailable()
        assert to_sorted_tuples(
            daily_bars_table.read(), "open", "high", "close", "bars"
        ) == [(50.0, 51.0, 5.0, 2)]
        append_input_files(
            workspace,
            price_feed=add_row_numbers([make_price_record("A", -900, 3.0, "1m")]),
        )
        query.processAllAvailable()
        assert to_sorted_tuples(
            daily_bars_table.read(), "open", "high", "close", "bars"
        ) == [(3.0, 6.0, 5.0, 2)]
        assert len(daily_bars_table.superseded()) == 2
    finally:
        query.stop()


def test_monthly_accuracy_drops_month_when_forecasts_are_retracted(workspace):
    forecast = {"run_id": "r", "symbol": "A", "date": day(-3), "target": "return_2"}
    append_input_files(workspace, daily_bars=bars("A", [1.0, 1.0, 2.0]))
    for log_seq, (predicted, expected_mae) in enumerate([(0.25, [0.75]), (None, [])]):
        append_input_files(
            workspace,
            predictions=[forecast | {"log_seq": log_seq, "predicted": predicted}],
        )
        rollups.stream_prediction_monitor(workspace).awaitTermination()
        assert column(rollups.monthly_accuracy(workspace), "mae") == expected_mae


def test_invalid_replies_are_quarantined_without_duplicates(workspace):
    for _ in range(2):
        append_input_files(
            workspace, scorer_replies=add_row_numbers([reply("A", -1, "Sorry.")]) * 2
        )
        stores.stream_signals(workspace).awaitTermination()
    assert to_sorted_tuples(
        rejected_replies(workspace).read(), "verdict", "response"
    ) == [("not_json", "Sorry.")]
