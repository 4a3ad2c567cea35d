"""Tests that the fallbacks for hot keys and oversized broadcasts return the same results as the default paths."""

import re

import pytest

from barflow.functions.series import Series
from barflow.models import serving
from barflow.operators import keywords, skew
from barflow.operators.features import build_extended_features, build_processed_table
from barflow.operators.long_series import split_into_blocks
from barflow.plans import news_sql, serving_sql
from barflow.sources.inputs import InputReader
from tests.builders import column
from tests.compare import assert_same_rows, run_duckdb_query


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame with a third of its rows under key 0 and the rest spread over 200 keys."""
    return spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id % 300) as key", "id")


def test_phrase_matching_falls_back_to_join_above_broadcast_limit(spark, tables):
    read = InputReader(spark, tables).read
    mentions_df = keywords.find_company_mentions(
        read("news_articles"), read("instruments"), automaton_bytes=0
    )
    assert_same_rows(mentions_df, run_duckdb_query(tables, news_sql.COMPANY_MENTIONS))


def test_model_versions_can_be_scored_in_separate_tasks(spark, awkward):
    read = InputReader(spark, awkward).read
    processed_df = build_processed_table(read("daily_bars"), read("news_signals"))
    scored_df = serving.score_history(
        processed_df, read("registry_log"), read("model_runs"), versions_per_task=1
    )
    assert "share" in get_executed_plan(scored_df)
    assert_same_rows(scored_df, run_duckdb_query(awkward, serving_sql.SCORE_HISTORY))


def test_only_keys_above_row_threshold_are_hot(lopsided):
    assert column(skew.find_hot_keys(lopsided, ["key"], group_rows=100), "key") == [0]
    assert skew.find_hot_keys(lopsided, ["key"], group_rows=10_000) is None


@pytest.mark.parametrize(("partitions", "limit"), [("4", 10), ("8", 10), ("4", 9)])
def test_ten_equally_sized_hot_series_are_all_split(spark, settings, partitions, limit):
    settings(
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = spark.range(10_050).selectExpr("id div 1000 as key", "id")
    hot_keys_df = skew.find_hot_keys(df, ["key"], group_rows=500, limit=limit)
    assert column(hot_keys_df, "key") == list(range(10))
    assert (
        "BroadcastHashJoin"
        in get_executed_plan(df.join(hot_keys_df, "key", "left_semi"))
    ) == (limit == 10)
    assert column(
        skew.add_row_numbers(df, Series(("key",), "id"), hot_keys_df), "position", "id"
    ) == [n % 1000 + 1 for n in range(10_050)]


def test_feature_tables_shuffle_once(spark, awkward):
    read = InputReader(spark, awkward).read
    for df in (
        build_processed_table(read("daily_bars"), read("news_signals")),
        build_extended_features(read("daily_bars")),
    ):
        assert (
            len(
                re.findall(
                    r"\bExchange\b",
                    get_executed_plan(df).partition("== Initial Plan ==")[0],
                )
            )
            == 1
        )


def test_hot_series_is_split_into_even_blocks_across_tasks(lopsided):
    blocks_df = split_into_blocks(
        lopsided.filter("key = 0"),
        Series(("key",), "id"),
        block_rows=500,
        before=19,
        after=14,
    )
    block_sizes_df = (
        blocks_df.selectExpr("block", "spark_partition_id() as task")
        .groupBy("block", "task")
        .count()
    )
    assert column(block_sizes_df, "count", "block") == [514, *[533] * 18, 519]
    assert len(set(column(block_sizes_df, "task"))) == 4


@pytest.mark.parametrize(("limit", "broadcast"), [(10, True), (9, False)])
def test_keys_are_broadcast_only_within_limit(
    spark, lopsided, settings, limit, broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = lopsided.join(skew.broadcast_if_small(spark.range(10), limit), "id")
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == broadcast


def test_hot_symbol_uses_skew_join_when_instruments_cannot_be_broadcast(
    spark, awkward, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    articles_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id as ingest_seq",
        "if(id % 3 = 0, 'AAA.X', string(id)) as symbol",
        "'company' as kind",
        "md5(string(id)) as title",
        "'' as snippet",
    )
    assert "skew=true" in get_executed_plan(
        keywords.match_search_keywords(
            articles_df, InputReader(spark, awkward).read("instruments")
        )
    )
