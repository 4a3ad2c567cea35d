"""Tests for caching intermediate results across Spark actions."""

from barflow.session import cached


def test_cache_is_eagerly_materialized_with_row_count_stats(spark):
    with cached(spark.range(100).filter("id % 2 = 0")) as df:
        cache_builder = (
            df.select("*")
            ._jdf.queryExecution()
            .withCachedData()
            .collectLeaves()
            .head()
            .cacheBuilder()
        )
        assert (
            cache_builder.isCachedColumnBuffersLoaded()
            and cache_builder.rowCountStats().value() == 50
        )
    assert not df.is_cached
