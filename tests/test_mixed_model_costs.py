"""Tests that boosted-tree job pipelines compute features once and avoid unnecessary copies."""

import pytest
from tests.builders import column

NUM_DAYS = 200


def test_table_is_cached_only_when_read_is_not_a_plain_scan(spark, workspace):
    table = workspace.table("numbers", ["id"], "id bigint")
    for write, is_cached in ((table.replace, False), (table.upsert, True)):
        write(spark.range(3))
        with table.hold() as df:
            assert (df.is_cached, column(df, "id")) == (is_cached, [0, 1, 2])
