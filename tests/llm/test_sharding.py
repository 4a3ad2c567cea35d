from collections import Counter

import pytest

from barflow.llm import queries
from barflow.llm.corpus import text_size
from barflow.llm.sharding import (
    address,
    assign_shards,
    plan_shards,
    read_shards,
    write_shards,
)
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    random_text,
    read_table_rows,
)

DUPLICATE_ROWS = [(1000 + n, random_text(7, 20)) for n in range(300)]
NULL_ID_ROWS = [(None, random_text(n, 20)) for n in range(100)]


def reference_split(entries, max_bytes, prefix=""):
    total_bytes = sum(size for _, size in entries)
    if total_bytes <= max_bytes or len({key for key, _ in entries}) == 1:
        return (
            {f"s{prefix}": (len(entries), total_bytes, total_bytes > max_bytes)}
            if entries
            else {}
        )
    halves = [
        [entry for entry in entries if f"{entry[0]:062b}"[len(prefix)] == bit]
        for bit in "01"
    ]
    return reference_split(halves[0], max_bytes, f"{prefix}0") | reference_split(
        halves[1], max_bytes, f"{prefix}1"
    )


def test_every_sample_document_is_read_back_once(spark, sample):
    expected = [
        (doc_id, len(text.encode()))
        for doc_id, text in read_table_rows(sample, "documents", "doc_id", "text")
    ]
    assert sort_rows(
        queries.document_shards(spark, sample).select("doc_id", "n_bytes").collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows() + DUPLICATE_ROWS + NULL_ID_ROWS, []],
    ids=["odd", "none"],
)
def test_splits_only_oversized_buckets_and_writes_one_file_per_shard(
    spark, tmp_path, rows
):
    docs = documents(spark, rows, clashing=True)
    sharded_df = write_shards(docs, str(tmp_path), max_bytes=3000)
    expected = reference_split(docs.select(address(), text_size()).collect(), 3000)
    directory = spark.read.parquet(f"{tmp_path}/directory").collect()
    assert {
        row.shard: (row.n_docs, row.n_bytes, row.oversized) for row in directory
    } == expected
    assert all(row.n_docs == 1 for row in directory if row.oversized)
    assert Counter(row.shard for row in sharded_df.collect()) == {
        shard: count for shard, (count, *_) in expected.items()
    }
    assert sort_rows(sharded_df.drop("shard").collect()) == sort_rows(
        docs.drop("shard").collect()
    )
    assert len(list(tmp_path.glob("documents/*/*.parquet"))) == len(expected)
    assert not rows or read_shards(spark, str(tmp_path)).columns == sharded_df.columns


def test_corpus_growth_moves_documents_only_to_child_shards(spark):
    def get_shard_assignments(rows):
        docs = documents(spark, rows)
        return {
            row.doc_id: row.shard
            for row in assign_shards(docs, plan_shards(docs, 3000)).collect()
        }

    before = get_shard_assignments(DUPLICATE_ROWS[:200])
    after = get_shard_assignments(DUPLICATE_ROWS[:230])
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert (
        0
        < sum(after[doc_id] == shard for doc_id, shard in before.items())
        < len(before)
    )
