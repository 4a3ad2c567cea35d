import math

import numpy as np
import pytest

from barflow.llm import queries, queries_sql
from barflow.llm.maxscore import find_pairs_above_threshold, quantise, top_k
from tests.compare import assert_same_rows
from tests.llm.corpora import sort_rows, run_duckdb_query

SCHEMA = (
    "vec_id long, embedding array<double>, score string, weights string, shard string"
)


def search(spark, rows, **size_options):
    vectors = quantise(
        spark.createDataFrame([(*row, "mine", "mine", "mine") for row in rows], SCHEMA)
    )
    return sort_rows(
        top_k(vectors.filter("vec_id % 10 = 0"), vectors, 5, **size_options).collect()
    )


def brute_force(rows):
    weights = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    for query_id in (vec_id for vec_id in weights if vec_id % 10 == 0):
        candidates = weights.keys() - {query_id}
        scores = [
            (
                -sum(a * b for a, b in zip(weights[query_id], weights[candidate])),
                candidate,
            )
            for candidate in candidates
        ]
        yield from (
            (query_id, rank, candidate, -score)
            for rank, (score, candidate) in enumerate(sorted(scores)[:5], 1)
        )


def test_sample_matches_sql(spark, sample):
    assert_same_rows(
        queries.nearest_vectors(spark, sample),
        run_duckdb_query(sample, queries_sql.NEAREST_VECTORS),
    )


def test_multiple_shards_and_blocks_with_ties_and_duplicate_vectors(spark):
    vectors = np.random.default_rng(0).integers(-2, 3, (1500, 6)) / 256
    vectors[::3] = vectors[1]
    rows = list(enumerate(vectors.tolist(), -200))
    assert search(spark, rows, shard_rows=400, block_rows=60) == sort_rows(
        brute_force(rows)
    )


def test_edge_case_vectors_and_fewer_candidates_than_k(spark):
    valid_rows = [
        (0, [0.5, -0.001]),
        (10, []),
        (1, [1e6, 1e6, 3.0]),
        (20, [1e6 + 0.01]),
        (2, [-1.0, 0.0]),
    ]
    invalid_rows = [
        (None, [1.0]),
        (30, None),
        (3, [None, 1.0]),
        (4, [math.nan]),
        (40, [-math.inf]),
        valid_rows[0],
        (2, [9.0]),
    ]
    assert search(spark, valid_rows + invalid_rows) == sort_rows(
        brute_force(valid_rows)
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]],
    ids=["none", "alone", "no query"],
)
def test_missing_queries_or_candidates_return_no_rows(spark, rows):
    assert search(spark, rows) == []


@pytest.mark.parametrize("density", [0.1, 1.0])
def test_pruning_preserves_all_pairs_above_threshold(density):
    rng = np.random.default_rng(1)
    shapes = [(60, 30), (30, 500)]
    block, postings = (
        rng.integers(-9, 10, shape) * (rng.random(shape) < density) for shape in shapes
    )
    thresholds = rng.integers(-50, 900 * density, 60)
    scores = block @ postings
    query_idx, row_idx = np.nonzero(scores > thresholds[:, None])
    np.testing.assert_array_equal(
        find_pairs_above_threshold(block, postings, thresholds),
        (query_idx, row_idx, scores[query_idx, row_idx]),
    )


def test_large_components_give_exact_scores_or_null_on_overflow(spark):
    rows = [
        (0, [5e6, 1.0]),
        (1, [1.0, 2.0]),
        (2, [2.0, 1.0]),
        (3, [5e6 + 1 / 256, 1 / 256]),
    ]
    assert search(spark, rows) == sort_rows(brute_force(rows))
    rows += [(4, [1e9, 0.0]), (5, [2e9, 0.0])]
    assert search(spark, rows) == sort_rows(
        (*row, score if score < 2**63 else None) for *row, score in brute_force(rows)
    )


@pytest.mark.parametrize(("density", "share"), [(1.0, 0.9), (0.1, 0.2)])
def test_pruning_reduces_multiplications(density, share):
    multiplications = []

    class CountingWeight(int):
        def __mul__(self, other):
            multiplications.append(other)
            return int(self) * other

    rng = np.random.default_rng(2)
    shapes = [(10, 64), (64, 1000)]
    block, postings = (
        (rng.normal(0, 32, shape) * (rng.random(shape) < density)).astype(int)
        for shape in shapes
    )
    thresholds = np.sort(block @ postings)[:, -5] - 1
    query_idx, _, _ = find_pairs_above_threshold(
        np.frompyfunc(CountingWeight, 1, 1)(block), postings.astype(object), thresholds
    )
    assert (
        len(query_idx) >= 50
        and 0 < len(multiplications) < share * len(block) * postings.size
    )
