"""Tests that bucketing by symbol and Bloom filters on links reduce shuffles and scans without changing results."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from barflow.jobs import maintenance
from barflow.jobs.process import refresh_actuals, process_data, process_new_bars
from barflow.jobs.update_data import update_news, update_prices
from barflow.operators import features
from barflow.operators.evaluation import compute_actual_returns
from barflow.operators.frames import with_columns
from barflow.operators.sequences import split_recent_history
from barflow.sources import files
from barflow.sources.stored_table import StoredTable
from barflow.streaming import rollups, stores
from barflow.workspace import Workspace
from tests.builders import (
    bars,
    column,
    day,
    make_price_record,
    create_input_df,
    make_instrument,
    append_input_files,
    add_row_numbers,
    page,
)
from tests.compare import assert_same_rows, get_executed_plan

SYMBOLS = [f"S{number}" for number in range(100)]


@pytest.fixture
def laid_out(workspace, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    append_input_files(
        workspace,
        daily_bars=[
            bar for symbol in SYMBOLS[:12] for bar in bars(symbol, [5.0, 7.0, 6.0] * 15)
        ],
    )
    maintenance.lay_out_by_symbol(workspace)
    return workspace


def test_indicators_and_splits_avoid_shuffle_in_new_session(spark, laid_out):
    reopened_workspace = Workspace(
        spark.newSession(), laid_out.inputs.folder, laid_out.root
    )
    indicators_df = features.add_price_features(
        features.prepare_daily_series(
            reopened_workspace.prices.read().drop("ingest_seq")
        )
    )
    for df in (
        indicators_df,
        split_recent_history(reopened_workspace.processed.read()),
    ):
        assert "Window" in get_executed_plan(
            df
        ) and "Exchange" not in get_executed_plan(df)
    assert_same_rows(
        indicators_df,
        features.add_price_features(
            features.prepare_daily_series(laid_out.inputs.read("daily_bars"))
        ),
    )


def test_symbol_filter_prunes_to_one_bucket(laid_out):
    symbol_df = features.add_price_features(
        laid_out.prices.read().filter("symbol = 'S3'")
    )
    assert (
        "SelectedBucketsCount: 1 out of 4" in get_executed_plan(symbol_df)
        and symbol_df.count() == 45
    )


def test_stale_bucketed_copy_is_skipped_and_rebuilt_by_compaction(spark, laid_out):
    laid_out.prices.append(create_input_df(spark, "daily_bars", bars("NEW", [1.0])))
    assert laid_out.prices.read().filter("symbol = 'NEW'").count() == 1
    superseded = maintenance.compact(laid_out)
    compacted_df = features.add_price_features(laid_out.prices.read())
    assert (
        "Exchange" not in get_executed_plan(compacted_df)
        and compacted_df.filter("symbol = 'NEW'").count() == 1
    )
    assert sum("_bucketed" in folder for folder in superseded) == 1


def count_rows_per_layer(table: StoredTable) -> list[int]:
    layers = sorted(Path(table.path, "_bucketed").iterdir())
    return [
        sum(pq.read_metadata(file).num_rows for file in layer.glob("*.parquet"))
        for layer in layers
    ]


def assert_bucketed_read_matches(table: StoredTable) -> None:
    assert "Exchange" not in get_executed_plan(
        with_columns(
            table.read(), before="lag(close) over (partition by symbol order by date)"
        )
    )
    assert_same_rows(table.read(), StoredTable.read(table))


def landed(spark, rows: list[dict]) -> DataFrame:
    return with_columns(create_input_df(spark, "daily_bars", rows), ingest_seq="1L")


def test_daily_jobs_preserve_bucketing_with_incremental_writes(laid_out):
    append_input_files(
        laid_out, instruments=[make_instrument("S3"), make_instrument("NEW")]
    )
    append_input_files(
        laid_out,
        price_feed=add_row_numbers(
            [make_price_record("NEW", -3, 4.0), make_price_record("NEW", -2, 5.0)]
        ),
    )
    update_prices(laid_out)
    process_new_bars(laid_out)
    for table in (laid_out.prices, laid_out.processed):
        assert count_rows_per_layer(table) == [12 * 45, 2]
        assert_bucketed_read_matches(table)
    symbol_df = features.add_price_features(
        laid_out.prices.read().filter("symbol = 'NEW'")
    )
    assert (
        "SelectedBucketsCount: 1 out of 4" in get_executed_plan(symbol_df)
        and symbol_df.count() == 2
    )
    process_data(laid_out)
    assert_bucketed_read_matches(laid_out.processed)


def test_bucketed_layers_apply_upserts_and_are_merged_by_compaction(spark, laid_out):
    prices = laid_out.prices
    prices.upsert(landed(spark, bars("S1", [1.0, 2.0])))
    prices.append(landed(spark, bars("NEW", [3.0, 4.0])))
    prices.upsert(landed(spark, bars("S1", [8.0])))
    prices.catch_up()
    for updates in (bars("NEW", [9.0]), []):
        prices.upsert(landed(spark, updates))
        prices.catch_up()
    assert count_rows_per_layer(prices) == [12 * 45, 5, 1, 0] and not any(
        "_bucketed" in name for name in prices.superseded()
    )
    assert column(
        prices.read().filter("ingest_seq = 1"), "close", "symbol", "date"
    ) == [3.0, 9.0, 1.0, 8.0]
    assert_bucketed_read_matches(prices)
    prices.compact()
    assert (
        count_rows_per_layer(prices)[-1] == 12 * 45 + 2
        and sum("_bucketed" in name for name in prices.superseded()) == 4
    )
    assert_bucketed_read_matches(prices)


def test_failed_layer_write_or_concurrent_commit_does_not_duplicate_rows(
    spark, laid_out, monkeypatch
):
    prices = laid_out.prices
    original_updates = laid_out.prices._updates
    prices.append(landed(spark, bars("NEW", [3.0])))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "rename", lambda *_: False)
        prices.catch_up()
    assert prices.read().count() == 12 * 45 + 1

    def updates_with_concurrent_commit(*versions):
        prices.append(landed(spark, bars("OTHER", [4.0])))
        return original_updates(*versions)

    with monkeypatch.context() as patch:
        patch.setattr(prices, "_updates", updates_with_concurrent_commit)
        prices.catch_up()
    prices.catch_up()
    assert prices.read().count() == 12 * 45 + 2
    assert_bucketed_read_matches(prices)


@pytest.fixture
def rows_read(monkeypatch, settings):
    """Return a function that runs a job and counts the Parquet rows scanned by its stored table reads."""
    settings({"spark.sql.adaptive.enabled": "false"})

    def count_scanned_rows(df: DataFrame) -> int:
        df.collect()
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
        scans = (
            leaf
            for leaf in map(leaves.apply, range(leaves.size()))
            if "parquet" in leaf.nodeName()
        )
        return sum(scan.longMetric("numOutputRows").value() for scan in scans)

    def measure(job) -> int:
        captured_dfs, original_read = [], StoredTable.read

        def read_spy(*args, **kwargs):
            captured_dfs.append(df := original_read(*args, **kwargs))
            return df

        with monkeypatch.context() as patch:
            patch.setattr(StoredTable, "read", read_spy)
            job()
        return sum(map(count_scanned_rows, captured_dfs))

    return measure


@pytest.mark.parametrize(
    "job",
    [update_news, lambda workspace: stores.stream_news(workspace).awaitTermination()],
)
def test_small_news_batch_across_many_symbols_scans_fraction_of_table(
    spark, workspace, rows_read, job
):
    news_table = workspace.news["company"]
    num_stored_rows = 300_000
    columns = (
        "concat('S', id % 100) as symbol",
        "'company' as kind",
        "md5(string(id)) as link",
        "false as landed",
    )
    news_table.replace(
        spark.range(num_stored_rows).selectExpr("id as ingest_seq", *columns)
    )
    (existing_link,) = column(news_table.read().filter("ingest_seq = 7"), "link")
    append_input_files(
        workspace,
        news_pages=add_row_numbers(
            [
                page(symbol, -7, [f"7{symbol}", f"c{symbol}", existing_link])
                for symbol in SYMBOLS
            ]
        ),
    )

    assert 0 < rows_read(lambda: job(workspace)) < num_stored_rows / 50
    assert news_table.read().count() == num_stored_rows + 3 * len(SYMBOLS) - 1


def test_rows_scanned_for_small_forecast_batch_are_independent_of_history_length(
    spark, tmp_path, rows_read
):
    def make_forecasts(offsets, start):
        keys = (
            {"run_id": symbol, "symbol": symbol, "date": day(offset)}
            for symbol in SYMBOLS
            for offset in offsets
        )
        return add_row_numbers(
            [key | {"target": "return_2", "predicted": 0.1} for key in keys],
            "log_seq",
            start,
        )

    def measure_rows_scanned(history_days: int) -> int:
        folder = tmp_path / str(history_days)
        history = [
            bar
            for symbol in SYMBOLS
            for bar in bars(symbol, [5.0, 6.0, 7.0] * (history_days // 3))
        ]
        append_input_files(
            folder,
            daily_bars=history,
            predictions=make_forecasts(range(-history_days, 0, 30), 1),
        )
        workspace = Workspace(spark, folder, folder / "workspace")
        rollups.stream_prediction_monitor(workspace).awaitTermination()
        append_input_files(folder, predictions=make_forecasts([-25], 100_000))
        return rows_read(
            lambda: rollups.stream_prediction_monitor(workspace).awaitTermination()
        )

    assert measure_rows_scanned(90) == measure_rows_scanned(900) > 0


def test_stored_returns_reflect_new_late_and_restated_bars(spark, workspace):
    append_input_files(
        workspace,
        daily_bars=[
            *bars("A", [5.0, None, 7.0] * 30, -40),
            *bars("B", [1.0, 2.0] * 40),
        ],
    )
    prices = workspace.prices
    for updates in (
        bars("A", [8.0] * 20),
        bars("A", [3.0], -30) + bars("C", [1.0]),
        bars("A", [9.0], -60),
        None,
    ):
        (
            prices.upsert(
                with_columns(
                    create_input_df(spark, "daily_bars", updates), ingest_seq="1L"
                )
            )
            if updates
            else prices.compact()
        )
        assert_same_rows(
            refresh_actuals(workspace).read(), compute_actual_returns(prices.read())
        )
    assert refresh_actuals(workspace).version() == 4
