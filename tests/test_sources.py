"""Tests for input directories, CSV files, stored tables and scratch space."""

import json
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from barflow.operators.frames import nullify_non_finite
from barflow.plans.ingest import clean_price_feed
from barflow.session import new_scratch_path
from barflow.sources import files
from barflow.sources.bars_csv import CSV_DIALECT, read_bars_csv, write_bars_csv
from barflow.sources.inputs import InputReader
from barflow.sources.stored_table import StoredTable
from tests.builders import INF, NAN, bars, day, create_input_df, to_sorted_tuples
from tests.compare import assert_same_rows

SYMBOL_VALUE_SCHEMA = "symbol string, value int"


def test_missing_table_or_empty_landing_directory_reads_as_empty(spark, tmp_path):
    (tmp_path / "price_feed.parquet").mkdir()
    assert clean_price_feed(spark, str(tmp_path)).count() == 0
    assert (
        InputReader(spark, tmp_path).read("daily_bars").select("dividends").count() == 0
    )


def test_missing_input_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="mistyped"):
        InputReader(spark, tmp_path / "mistyped").read("daily_bars")


@pytest.mark.parametrize(("layout", "options"), [("json", {}), ("csv", CSV_DIALECT)])
def test_price_feed_can_be_read_from_json_or_csv(
    spark, awkward, tmp_path, layout, options
):
    feed_df = InputReader(spark, awkward).read("price_feed")
    feed_df.write.options(**options).save(
        str(tmp_path / f"price_feed.{layout}"), layout
    )
    assert_same_rows(
        clean_price_feed(spark, str(tmp_path)), clean_price_feed(spark, awkward)
    )


def test_bars_round_trip_through_csv(spark, tmp_path):
    closes = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, None, NAN, INF, -INF]
    symbols = [
        "007",
        " padded ",
        "a,b",
        'say "x"',
        "back\\slash",
        "symbol",
        "#hash",
        "null",
        "é",
    ]
    rows = [
        bar | {"volume": 2**53 + 1}
        for symbol in symbols
        for bar in bars(symbol, closes)
    ]
    source_df = create_input_df(spark, "daily_bars", rows).drop("dividends")
    write_bars_csv(source_df.repartition(3), str(tmp_path / "bars"))
    loaded_df = read_bars_csv(spark, str(tmp_path / "bars"))
    assert to_sorted_tuples(loaded_df, *source_df.columns) == to_sorted_tuples(
        nullify_non_finite(source_df), *source_df.columns
    )


def test_reads_csv_with_vendor_specific_header(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        f"Date,Adj Close,Close,High,Low,Open,Volume\n{day(0)},9,4,2,3,1,\n"
    )
    loaded_df = read_bars_csv(spark, str(tmp_path / "one.csv"), symbol="O'NE")
    assert to_sorted_tuples(loaded_df, *loaded_df.columns) == [
        ("O'NE", day(0), 1.0, 2.0, 3.0, 4.0, None)
    ]


def test_error_lists_missing_csv_columns(spark, tmp_path):
    (tmp_path / "one.csv").write_text("symbol,date,open,high,low\n")
    with pytest.raises(ValueError, match="close, volume"):
        read_bars_csv(spark, str(tmp_path / "one.csv"))


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(pairs, SYMBOL_VALUE_SCHEMA)


@pytest.fixture(params=[None, "ascii(symbol)"], ids=["whole", "in parts"])
def table(request, spark, tmp_path, rows):
    create_initial_df = partial(rows, ("A", 1), ("A", 2), ("B", 3))
    return StoredTable(
        spark,
        str(tmp_path / "pairs"),
        ["symbol"],
        SYMBOL_VALUE_SCHEMA,
        create_initial_df,
        request.param,
    )


def content(table):
    return to_sorted_tuples(table.read(), "symbol", "value")


def test_updates_apply_on_top_of_initial_rows(table, rows):
    snapshot_df = table.read()
    assert to_sorted_tuples(
        table.insert_missing(rows(("B", 9), ("C", 4))), "symbol"
    ) == [("C",)]
    version = table.version()
    table.upsert(rows(("A", 5), ("C", 6)))
    table.upsert(rows(("C", 7)))
    table.append(rows(("D", 8)))
    assert content(table) == [("A", 5), ("B", 3), ("C", 7), ("D", 8)]
    assert to_sorted_tuples(table.written_since(version), "value") == [
        (5,),
        (6,),
        (7,),
        (8,),
    ]
    assert snapshot_df.count() == 3


def test_first_update_materializes_initial_rows(spark, table, rows):
    table.append(rows(("C", 4)))
    assert len(content(StoredTable(spark, table.path, table.key))) == 4


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows(("A", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            rows(("A", 2), ("B", 0)).selectExpr("symbol", "int(10 / value) as value")
        )
    assert content(table) == [("A", 1)]


@pytest.mark.parametrize("lost", ["full", "append"])
@pytest.mark.parametrize(
    "step", ["claim", "write_text"], ids=["before its claim", "before its marker"]
)
def test_interrupted_write_can_be_retried(table, rows, monkeypatch, lost, step):
    original_func = getattr(files, step)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            files,
            step,
            lambda *args: (
                1 / 0 if f"{lost}-" in str(args[1:]) else original_func(*args)
            ),
        )
        table.insert_missing(rows(("C", 4)))
    assert (("C", 4) in content(table)) == ((lost, step) != ("append", "claim"))
    table.insert_missing(rows(("C", 4)))
    assert content(table) == [("A", 1), ("A", 2), ("B", 3), ("C", 4)]


def test_compaction_preserves_rows_and_superseded_commits(table, rows):
    table.upsert(rows(("A", 5)))
    assert table.superseded() == []
    table.compact()
    superseded_dirs = table.superseded()
    assert content(table) == [("A", 5), ("B", 3)]
    assert len(superseded_dirs) == 2 and all(
        Path(directory).exists() for directory in superseded_dirs
    )


def test_unpartitioned_table_is_partitioned_on_next_compaction(spark, table, rows):
    table.append(rows(("C", 4)))
    partitioned_table = StoredTable(
        spark, table.path, table.key, SYMBOL_VALUE_SCHEMA, partition="ascii(symbol)"
    )
    partitioned_table.upsert(rows(("A", 5)))
    assert content(partitioned_table) == [("A", 5), ("B", 3), ("C", 4)]
    partitioned_table.compact()
    assert content(partitioned_table) == [("A", 5), ("B", 3), ("C", 4)]
    assert to_sorted_tuples(
        partitioned_table.read(parts=[ord("B"), ord("Z")]), "value"
    ) == [(3,)]


def test_symbol_filter_is_pushed_down_to_file_scan(table, rows):
    table.append(rows(("007", 4)))
    filtered_df = table.read().filter("symbol = '007'")
    assert to_sorted_tuples(filtered_df, "value") == [(4,)]
    assert (
        "EqualTo(symbol,007)"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_schema_file_is_written_next_to_table(spark, workspace):
    df = spark.sql(
        "select 'A' a, current_date() b, localtimestamp() c, 1 d, 1L e, 1D f, true g, array(1) h"
    )
    workspace.table("kinds", ["a"]).replace(df)
    expected_types = [
        "string",
        "datetime",
        "datetime",
        "int",
        "int",
        "float",
        "unknown",
        "unknown",
    ]
    assert json.loads(Path(workspace.root, "kinds.schema.json").read_text()) == dict(
        zip("abcdefgh", expected_types)
    )


def test_scratch_path_is_under_checkpoint_directory(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_directory_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "x")
