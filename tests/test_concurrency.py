"""Tests for concurrent writes to the same table."""

import threading
from functools import partial

import pytest

from barflow.jobs import training
from barflow.operators import registry
from barflow.session import run_concurrently
from barflow.sources import files
from tests.builders import column

SYMBOL_VALUE_SCHEMA = "symbol string, value int"


@pytest.fixture
def collide(monkeypatch):
    """Return a helper that forces a commit conflict: all writers must finish their files before any can claim commit 1."""

    def install_barrier(num_writers: int) -> None:
        barrier = threading.Barrier(num_writers, timeout=120)
        original_claim = files.claim

        def claim_after_barrier(spark, path, owner):
            if path.endswith("/1"):
                barrier.wait()
            return original_claim(spark, path, owner)

        monkeypatch.setattr(files, "claim", claim_after_barrier)

    return install_barrier


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path):
    for trial in range(10):
        claim_tasks = (
            partial(files.claim, spark, f"{tmp_path}/{trial}", f"writer{n}")
            for n in range(8)
        )
        assert sum(run_concurrently(spark, *claim_tasks)) == 1


def test_conflicting_writers_all_commit_without_duplicate_keys(
    spark, workspace, collide
):
    def make_write_task(method, *rows):
        return partial(
            getattr(workspace.table("pairs", ["symbol"], SYMBOL_VALUE_SCHEMA), method),
            spark.createDataFrame(rows, SYMBOL_VALUE_SCHEMA),
        )

    collide(4)
    insert_tasks = (
        make_write_task("insert_missing", ("shared", 0), (symbol, 1)) for symbol in "CD"
    )
    run_concurrently(
        spark,
        make_write_task("append", ("A", 1)),
        make_write_task("upsert", ("B", 1)),
        *insert_tasks,
    )
    table = workspace.table("pairs", ["symbol"], SYMBOL_VALUE_SCHEMA)
    assert (
        column(table.read(), "symbol") == [*"ABCD", "shared"] and table.version() == 4
    )


def test_compaction_preserves_concurrent_append(spark, workspace, monkeypatch):
    table, other_writer = (
        workspace.table("pairs", ["symbol"], SYMBOL_VALUE_SCHEMA) for _ in range(2)
    )
    for symbol in "AB":
        table.append(spark.createDataFrame([(symbol, 1)], SYMBOL_VALUE_SCHEMA))

    def write_with_concurrent_append(df, path):
        other_writer._write_files(df, path)
        assert column(other_writer.read(), "symbol") == ["A", "B"]
        other_writer.append(spark.createDataFrame([("C", 1)], SYMBOL_VALUE_SCHEMA))

    monkeypatch.setattr(table, "_write_files", write_with_concurrent_append)
    table.compact()
    assert column(table.read(), "symbol") == ["A", "B", "C"]
