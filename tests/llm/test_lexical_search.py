"""Test ranked search against a brute-force reference that scores every document for every query."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from barflow.llm import queries, queries_sql
from barflow.llm.impact_index import IMPACT_TYPE, Bm25, build_index, read_index
from barflow.llm.lexical_search import no_random_access_top_k, search
from barflow.llm.ragged import lengths_to_offsets
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_edge_case_rows,
    reference_words,
    get_executed_plan,
    random_text,
    run_duckdb_query,
)


def items(spark, rows):
    return (
        documents(spark, rows, clashing=True)
        .withColumnRenamed("doc_id", "item_id")
        .withColumn("query", lit(0))
    )


def brute_force(docs, query_rows, k, k1=12, b=25):
    doc_terms = [
        (doc_id, Counter(reference_words(text)))
        for doc_id, text in docs
        if doc_id is not None
    ]
    doc_terms = [(doc_id, terms) for doc_id, terms in doc_terms if terms]
    doc_freqs = Counter(term for _, terms in doc_terms for term in terms)
    num_docs = len(doc_terms)
    total_length = sum(terms.total() for _, terms in doc_terms)
    weights = {
        term: math.floor(1000 * math.log((2 * num_docs + 2) / (2 * df + 1)))
        for term, df in doc_freqs.items()
    }
    for item_id, text in set(query_rows):
        query_terms, scores = Counter(reference_words(text)), []
        for doc_id, terms in doc_terms:
            norm = 100 - b + b * terms.total() * num_docs // total_length
            impacts = {
                term: 10**9 * tf // (1000 * tf + k1 * norm)
                for term, tf in terms.items()
                if term in query_terms
            }
            scores.append(
                (
                    -sum(
                        query_terms[term] * weights[term] * impact
                        for term, impact in impacts.items()
                    ),
                    doc_id,
                )
            )
        yield from (
            (item_id, rank, doc, -score)
            for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)
            if score
        )


def to_posting_lists(impacts):
    """Convert a term-by-document matrix to impact-sorted posting lists; -1 marks a document without the term."""
    doc_numbers = [
        np.argsort(-row, kind="stable")[: np.count_nonzero(row >= 0)] for row in impacts
    ]
    offsets = lengths_to_offsets(np.array([len(postings) for postings in doc_numbers]))
    values = np.concatenate(
        [row[postings] for row, postings in zip(impacts, doc_numbers)]
    )
    return np.concatenate(doc_numbers), values, offsets[:-1], offsets[1:]


def test_ranked_documents_matches_sql(spark, sample):
    result = queries.ranked_documents(spark, sample)
    assert_same_rows(result, run_duckdb_query(sample, queries_sql.RANKED_DOCUMENTS))
    assert "CartesianProduct" not in get_executed_plan(
        result
    ) and "NestedLoop" not in get_executed_plan(result)


@pytest.mark.parametrize(
    "options",
    [{}, {"block_terms": 9000, "broadcast_bytes": 0}],
    ids=["broadcast", "in blocks"],
)
def test_edge_cases_and_ties_match_brute_force(spark, tmp_path, options):
    docs = [
        *make_edge_case_rows(),
        *((200 - n, random_text(n % 25, 12, "ab")) for n in range(100)),
        (-5, "ab AB"),
    ]
    query_rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(1, 30_000),
                random_text(2, 40),
                "unheard",
                "aa ab ab ba bbb",
            ]
        )
    ]
    query_rows += [query_rows[-1], (3, "bab"), (None, "AB")]
    docs_df = documents(spark, docs, clashing=True).repartition(3)
    result = search(
        build_index(docs_df, str(tmp_path / "index"), segment_bytes=900),
        items(spark, query_rows),
        3,
        **options,
    )
    assert sort_rows(result.collect()) == sort_rows(brute_force(docs, query_rows, 3))


def test_saved_index_is_sorted_by_impact_and_preserves_bm25_parameters(spark, tmp_path):
    docs = [(n, random_text(n, 5 + n, "abc")) for n in range(60)]
    query_rows = [(0, "ab ca abc")]
    build_index(
        documents(spark, docs),
        str(tmp_path / "index"),
        Bm25(k1_tenths=20, b_percent=75),
    )
    index = read_index(spark, str(tmp_path / "index"))
    impact_lists = [
        np.frombuffer(row.impacts, IMPACT_TYPE).tolist() for row in index.collect()
    ]
    assert all(impacts == sorted(impacts, reverse=True) for impacts in impact_lists)
    assert sort_rows(
        search(index, items(spark, query_rows), 99).collect()
    ) == sort_rows(brute_force(docs, query_rows, 99, 20, 75))


def test_splits_segment_when_document_limit_is_exceeded(spark, tmp_path):
    docs = spark.range(70_000, numPartitions=1).selectExpr(
        "id as doc_id", "if(id % 23000 = 0, 'rare', 'x') as text"
    )
    index = build_index(docs, str(tmp_path / "index"))
    assert index.select("segment").distinct().count() == 2
    result = search(index, items(spark, [(0, "rare")]), 5).orderBy("rank")
    assert [row.doc_id for row in result.collect()] == [0, 23_000, 46_000, 69_000]


@pytest.mark.parametrize(
    ("docs", "asked"),
    [([], [(1, "a")]), ([(1, None), (2, "!")], [(1, "a")]), ([(1, "a")], [])],
)
def test_empty_index_or_queries_return_no_rows(spark, tmp_path, docs, asked):
    assert (
        search(
            build_index(documents(spark, docs), str(tmp_path / "index")),
            items(spark, asked),
            5,
        ).count()
        == 0
    )


@pytest.mark.parametrize("levels", [2, 4, 1000])
def test_pruning_preserves_top_k_and_tie_order(levels):
    rng = np.random.default_rng(levels)
    for _ in range(150):
        num_terms, num_docs, k = rng.integers(1, [7, 400, 12])
        has_term = rng.random((num_terms, num_docs)) < rng.random((num_terms, 1))
        has_term[:, 0] = True
        impacts = np.where(has_term, rng.integers(0, levels, (num_terms, num_docs)), -1)
        weights = rng.integers(1, 4, num_terms)
        scores = weights @ impacts.clip(min=0)
        min_score = max(1, rng.choice([0, *rng.choice(scores, 2)]))
        expected = [
            doc_number
            for doc_number in np.argsort(-scores, kind="stable")[:k]
            if scores[doc_number] >= min_score
        ]
        result = no_random_access_top_k(
            *to_posting_lists(impacts), weights, num_docs, k, min_score
        )
        assert (result.numbers.tolist(), result.scores.tolist()) == (
            expected,
            scores[expected].tolist(),
        )


def test_terminates_early_when_top_k_is_final_or_threshold_is_unreachable():
    impacts = np.random.default_rng(0).integers(1, 1000, (4, 20_000))
    impacts[:, [7, 70, 700]] = 5000
    posting_lists = to_posting_lists(impacts)
    weights = np.ones(4, np.int64)
    top_k_result = no_random_access_top_k(*posting_lists, weights, 20_000, k=3)
    assert (
        top_k_result.numbers.tolist() == [7, 70, 700]
        and top_k_result.read < impacts.size / 100
    )
    threshold_result = no_random_access_top_k(
        *posting_lists, weights, 20_000, k=10, bar=4000
    )
    assert (
        threshold_result.numbers.tolist() == [7, 70, 700]
        and threshold_result.read < impacts.size / 100
    )
