"""Tests that sketch-based approximations stay within their error bounds of the exact results."""

import pytest

from barflow.operators import profiles
from barflow.plans import news, news_sql
from tests.compare import assert_same_columns, run_duckdb_query


def align_rows(actual, exact, keys):
    sort_order = [(key, "ascending") for key in keys]
    return zip(
        actual.sort_by(sort_order).to_pylist(),
        exact.sort_by(sort_order).to_pylist(),
        strict=True,
    )


def test_news_coverage_approximates_exact_distinct_counts(spark, tables):
    actual = news.news_reach(spark, tables).toArrow()
    exact = run_duckdb_query(tables, news_sql.EXACT_NEWS_REACH)
    assert_same_columns(actual, exact.drop_columns(["links", "symbols"]))
    for row, exact_row in align_rows(actual, exact, ["source", "year"]):
        assert (row["links"], row["symbols"]) == pytest.approx(
            (exact_row["links"], exact_row["symbols"]), rel=0.03, abs=1
        )


def test_news_coverage_stays_accurate_at_high_cardinality(spark):
    articles_df = spark.range(400_000).selectExpr(
        "'Wire' as source",
        "date'2026-01-01' as date",
        "string(id div 2) as link",
        "string(id % 30000) as symbol",
    )
    row = profiles.summarise_news_coverage(articles_df).first()
    assert (row.links, row.symbols) == pytest.approx((200_000, 30_000), rel=0.03)
