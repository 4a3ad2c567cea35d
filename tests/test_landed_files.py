"""Tests for ingesting corrupt files from landing folders. All corruption is synthetic."""

import io
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barflow.jobs import landed_files
from barflow.jobs.cycle import retraining_cycle
from barflow.jobs.landed_files import (
    feed_bars_table,
    ledger,
    load_price_files,
    quarantine,
    update_from_files,
)
from barflow.jobs.signals import prompts_table
from barflow.plans import streams, streams_sql
from barflow.sources.landing import MAX_WHOLE_FILE_BYTES, LandingZone
from barflow.sources.schemas import INPUT_SCHEMAS
from barflow.sources.stored_table import StoredTable
from tests.awkward_tables import build_edge_case_tables
from tests.builders import (
    TODAY,
    column,
    day,
    make_price_record,
    append_input_files,
    make_timestamp,
    add_row_numbers,
    table,
    to_sorted_tuples,
)
from tests.compare import assert_same_rows, run_duckdb_query, shuffled


def serialize_rows(rows: pa.Table) -> bytes:
    pq.write_table(rows, buffer := io.BytesIO(), row_group_size=50)
    return buffer.getvalue()


def feed(symbol: str, close: float = 5.0, start: int = 1, count: int = 2) -> pa.Table:
    return table(
        "price_feed",
        add_row_numbers(
            [make_price_record(symbol, -1, close, "1m", i) for i in range(count)],
            start=start,
        ),
    )


def index_by_file_name(df, *columns: str) -> dict[str, tuple]:
    return {
        Path(file).name: tuple(values)
        for file, *values in to_sorted_tuples(df, "file", *columns)
    }


@pytest.fixture
def folder(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.mark.parametrize(
    "whole_file_bytes",
    [MAX_WHOLE_FILE_BYTES, 0],
    ids=["in one task", "split among tasks"],
)
def test_file_is_fully_loaded_or_rejected_with_reason(spark, folder, whole_file_bytes):
    valid_bytes = serialize_rows(feed("BAD", count=200))
    last_group_offset = (
        pq.ParquetFile(io.BytesIO(valid_bytes))
        .metadata.row_group(3)
        .column(0)
        .data_page_offset
    )
    invalid_files = {
        "cut": valid_bytes[: len(valid_bytes) // 2],
        "text": b"<html>Service unavailable</html>",
        "inside": valid_bytes[:last_group_offset]
        + b"\xff" * 40
        + valid_bytes[last_group_offset + 40 :],
        "column": serialize_rows(feed("BAD").drop_columns("close")),
        "type": serialize_rows(
            feed("BAD")
            .drop_columns("close")
            .append_column("close", pa.array(["n/a"] * 2))
        ),
    }
    for name, content in (
        invalid_files
        | {"sound [1] 100%": serialize_rows(feed("A")), "nothing": b"", "_hidden": b"?"}
    ).items():
        (folder / name).write_bytes(content)

    landing_zone = LandingZone(
        spark, str(folder), INPUT_SCHEMAS["price_feed"], whole_file_bytes
    )
    result = landing_zone.check(
        dict(to_sorted_tuples(landing_zone.listing(), "file", "size"))
    )
    expected = {"sound%20%5B1%5D%20100%25": ("loaded", 2), "nothing": ("empty", None)}
    assert index_by_file_name(
        result.verdicts, "status", "rows_read"
    ) == expected | dict.fromkeys(invalid_files, ("unreadable", None))
    reasons = index_by_file_name(result.verdicts.filter("length(reason) > 0"), "reason")
    assert set(reasons) == {*invalid_files, "nothing"} and reasons["column"] == (
        "Missing columns: close",
    )
    assert column(result.rows, "symbol") == ["A", "A"]


def test_repaired_file_is_reloaded_and_overrides_later_duplicates(
    workspace, folder, caplog
):
    def get_versions():
        return [
            stored_table.version()
            for stored_table in (
                bars_table,
                quarantine_table,
                ledger(workspace, "price_feed"),
            )
        ]

    bars_table = feed_bars_table(workspace)
    quarantine_table = quarantine(workspace, "price_feed")
    first_file_bytes = serialize_rows(feed("A", 1.0, count=1))
    (folder / "first").write_bytes(first_file_bytes[:100])
    (folder / "second").write_bytes(serialize_rows(feed("a", 2.0, start=10)))
    load_price_files(workspace, str(folder), files_per_step=1)
    assert (
        column(bars_table.read(), "close", "ts") == [2.0, 2.0]
        and "1 landed files cannot be read" in caplog.text
    )
    assert index_by_file_name(quarantine_table.read(), "status", "resolved") == {
        "first": ("unreadable", False)
    }
    versions_before = get_versions()
    load_price_files(workspace, str(folder))
    assert get_versions() == versions_before

    (folder / "first").write_bytes(first_file_bytes)
    assert column(load_price_files(workspace, str(folder)), "status") == [
        "loaded",
        "loaded",
    ]
    assert column(bars_table.read(), "close", "ts") == [1.0, 2.0]
    assert index_by_file_name(quarantine_table.read(), "status", "resolved") == {
        "first": ("unreadable", True)
    }


def test_workspace_matches_clean_load_after_files_are_repaired(
    spark, workspace, awkward, monkeypatch
):
    input_tables = build_edge_case_tables()
    repaired_files = {}
    for name in ("price_feed", "news_pages", "scorer_replies"):
        rows = input_tables.pop(name)
        append_input_files(workspace, **{name: rows[1::2]})
        repaired_files[Path(workspace.inputs.folder, f"{name}.parquet", "damaged")] = (
            serialize_rows(table(name, rows[::2]))
        )
    append_input_files(workspace, **input_tables)
    for path, content in repaired_files.items():
        path.write_bytes(content[:-9])
    assert column(update_from_files(workspace), "feed") == [
        "news_pages",
        "price_feed",
        "scorer_replies",
    ]
    assert all(
        stored_table.version()
        for stored_table in (
            workspace.prices,
            workspace.news["company"],
            workspace.signals,
        )
    )

    for path, content in repaired_files.items():
        path.write_bytes(content)
    assert update_from_files(workspace).count() == 0
    monkeypatch.setattr(streams, "_after", lambda *_: workspace)
    for name in ("stream_price_upsert", "stream_news_upsert", "stream_signal_upsert"):
        assert_same_rows(
            getattr(streams, name)(spark, awkward),
            run_duckdb_query(awkward, getattr(streams_sql, name.upper())),
        )


def test_cycle_skips_corrupt_dividend_file_and_backfills_after_repair(workspace):
    def make_dividend(offset: int, amount: float) -> dict:
        return {
            "symbol": "A",
            "ex_time": make_timestamp(offset),
            "exchange_tz": "UTC",
            "dividends": amount,
        }

    append_input_files(
        workspace,
        instruments=[{"symbol": "A", "start_date": day(-3)}],
        price_feed=add_row_numbers(
            [make_price_record("A", offset, 5.0) for offset in (-3, -2, -1)]
        ),
        dividend_feed=add_row_numbers([make_dividend(-3, 0.9)], start=10),
    )
    earlier_file_bytes = serialize_rows(
        table(
            "dividend_feed",
            add_row_numbers([make_dividend(-3, 0.1), make_dividend(-2, 0.2)]),
        )
    )
    corrupt_path = Path(workspace.inputs.folder, "dividend_feed.parquet", "damaged")
    corrupt_path.write_bytes(earlier_file_bytes[:-9])
    assert to_sorted_tuples(
        retraining_cycle(workspace, TODAY, 0, by_file=True),
        "bars_added",
        "processed_rows",
    ) == [(3, 3)]
    assert column(workspace.prices.read(), "dividends", "date") == [0.9, None, None]
    assert index_by_file_name(
        quarantine(workspace, "landed_dividend_feed").read(), "status"
    ) == {"damaged": ("unreadable",)}
    assert prompts_table(workspace).read().count() == 3

    corrupt_path.write_bytes(earlier_file_bytes)
    assert update_from_files(workspace).count() == 0
    assert column(workspace.prices.read(), "dividends", "date") == [0.1, 0.2, None]


def test_retry_after_failed_ledger_write_is_idempotent(workspace, folder, monkeypatch):
    (folder / "only").write_bytes(serialize_rows(feed("A")))
    original_upsert = StoredTable.upsert
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            StoredTable,
            "upsert",
            lambda self, df: (
                1 / 0 if "size" in df.columns else original_upsert(self, df)
            ),
        )
        load_price_files(workspace, str(folder))
    assert to_sorted_tuples(
        load_price_files(workspace, str(folder)), "status", "rows_read"
    ) == [("loaded", 2)]
    assert (
        feed_bars_table(workspace).read().count() == 2
        and feed_bars_table(workspace).version() == 1
    )


def test_empty_folder_loads_nothing_and_missing_folder_raises(workspace, folder):
    assert load_price_files(workspace, str(folder)).count() == 0
    with pytest.raises(FileNotFoundError, match="mistyped"):
        load_price_files(workspace, str(folder / "mistyped"))


def test_deduplication_does_not_shuffle_file_names(workspace, folder, monkeypatch):
    (folder / ("long" * 50)).write_bytes(serialize_rows(feed("A", count=1000)))
    original_upsert = landed_files._upsert_any
    shuffle_bytes = {}

    def upsert_spy(stored_table, df):
        shuffle_bytes[stored_table.path] = shuffled(df, "dataSize")
        original_upsert(stored_table, df)

    monkeypatch.setattr(landed_files, "_upsert_any", upsert_spy)
    load_price_files(workspace, str(folder))
    bars_table = feed_bars_table(workspace)
    assert index_by_file_name(bars_table.read().groupBy("file").count(), "count") == {
        "long" * 50: (1000,)
    }
    assert 0 < shuffle_bytes[bars_table.path] < 1000 * 250
