"""Tests for streaming daily bars that are finalised by a watermark."""

from pathlib import Path

import pyarrow.parquet as pq

from barflow.plans import streams_sql
from barflow.streaming.batches import StreamOptions
from barflow.streaming.closed_days import (
    build_closed_day_report,
    closed_days,
    late_rows,
    stream_closed_days,
)
from tests.builders import (
    column,
    day,
    make_price_record,
    append_input_files,
    make_timestamp,
    add_row_numbers,
    to_sorted_tuples,
)
from tests.compare import assert_same_rows, run_duckdb_query


def minute(
    symbol: str,
    day_offset: int,
    close: float = 5.0,
    at: int = 0,
    fetched: tuple | None = None,
) -> dict:
    """Build a one-minute bar whose fetch time defaults to its start time."""
    return make_price_record(symbol, day_offset, close, "1m", at) | {
        "fetched_at": make_timestamp(*(fetched or (day_offset, at)))
    }


def process_backlog(workspace, rows: list[dict], **options):
    append_input_files(workspace, price_feed=rows)
    query = stream_closed_days(workspace, StreamOptions(files_per_batch=1), **options)
    query.awaitTermination()
    return query


def test_stream_is_idempotent_under_restarts_replays_and_duplicates(workspace, sample):
    feed = (
        pq.read_table(f"{sample}/price_feed.parquet").sort_by("fetched_at").to_pylist()
    )
    feed = [row for row in feed if row["bar_size"] != "1d"]
    chunk_size = len(feed) // 2 + 1
    for start in range(0, len(feed), chunk_size):
        # Simulate a crash after the last batch was written but before Spark committed it to the checkpoint.
        if commit_files := sorted(
            Path(workspace.root).glob("streams/*/commits/[0-9]*")
        ):
            for commit_file in commit_files[-1].parent.glob(
                f"*{commit_files[-1].name}*"
            ):
                commit_file.unlink()
        process_backlog(workspace, feed[start : start + chunk_size] + feed[:start:50])
    assert_same_rows(
        build_closed_day_report(workspace),
        run_duckdb_query(sample, streams_sql.STREAM_CLOSED_DAYS),
    )


def test_day_stays_open_until_deadline_and_is_immutable_afterwards(workspace):
    def collect_report():
        return to_sorted_tuples(
            build_closed_day_report(workspace),
            "symbol",
            "date",
            "open",
            "close",
            "bars",
            "late_rows",
        )

    process_backlog(
        workspace,
        add_row_numbers(
            [minute("A", -9, 5.0, at=1), minute("B", -8, at=1439)], start=10
        ),
    )
    on_time_bars = [
        minute("a", -9, 4.0, at=1, fetched=(-8, 1439)),
        minute("A", -9, 6.0, at=2, fetched=(-8, 1439)),
    ]
    process_backlog(
        workspace, add_row_numbers([*on_time_bars, minute("C", -9, fetched=(-7, 0))])
    )
    assert collect_report() == [] and column(late_rows(workspace).read(), "symbol") == [
        "C"
    ]

    process_backlog(workspace, add_row_numbers([minute("B", -7)], start=20))
    assert collect_report() == [
        ("A", day(-9), 4.0, 6.0, 2, 0),
        ("C", day(-9), None, None, 0, 1),
    ]

    late_bars = [
        minute("A", -9, 9.0, at=3, fetched=(-7, 5)),
        minute("A", -9, 9.0, at=4),
    ]
    process_backlog(
        workspace,
        add_row_numbers(late_bars, start=30) * 2 + add_row_numbers(on_time_bars),
    )
    assert collect_report()[0] == ("A", day(-9), 4.0, 6.0, 2, 1)
    quarantined_rows = to_sorted_tuples(
        late_rows(workspace).read(), "ingest_seq", "reason"
    )
    assert quarantined_rows[2:] == [
        (3, "fetched_late"),
        (30, "fetched_late"),
        (31, "landed_late"),
    ]


def test_future_dated_bar_does_not_close_any_day(workspace):
    process_backlog(
        workspace, add_row_numbers([minute("A", -9), minute("A", 500, fetched=(-9, 5))])
    )
    assert closed_days(workspace).read().count() == 0


def test_state_is_retained_only_for_open_days(workspace):
    state_row_counts = []
    for week in range(-3, 0):
        rows = [
            minute("A", 7 * week + offset, at=minute_of_day)
            for offset in range(7)
            for minute_of_day in range(10)
        ]
        progress = process_backlog(
            workspace, add_row_numbers(rows, start=1000 * (week + 3)), grace_days=2
        ).lastProgress
        state_row_counts.append(
            sum(operator.numRowsTotal for operator in progress.stateOperators)
        )
    assert state_row_counts == [30, 30, 30]
    assert to_sorted_tuples(closed_days(workspace).read(), "date", "bars") == [
        (day(offset), 10) for offset in range(-21, -3)
    ]
