"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

Each dimension is a term whose posting list holds the vectors' weights in that dimension. Query terms whose combined
upper bounds cannot exceed the current k-th score are non-essential. Only the essential lists are traversed;
a non-essential list is probed for a candidate only while that candidate can still enter the top k.

Vectors are hash-partitioned into shards and queries into blocks, both of a fixed size. A task searches one shard for
one block, and the shards' results are merged per query. The first shard is searched first, and its k-th scores are
the initial thresholds for all other shards.
"""

from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, row_number, sequence

from barflow.llm.corpus import (
    default_parallelism,
    compute_num_groups,
    compute_num_partitions,
)
from barflow.session import materialise

_QUERIES_PER_BATCH = 128
# Postings are read in chunks that double in size, since thresholds rise fastest at the start.
_FIRST_STRETCH, _LONGEST_STRETCH = 32, 1024
_NO_ROW = -1
# Scores are merged as decimals, which hold far more than 64 bits.
_SCORE_PRECISION = 38
_RESULT_SCHEMA = f"query_id long, vec_id long, score decimal({_SCORE_PRECISION}, 0)"


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise the ``embedding`` column, returning ``vec_id`` and integer ``weights``, ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the smallest vector. Other columns are ignored.
    """
    is_valid = "vec_id is not null and forall(embedding, x -> x is not null and abs(double(x)) < double('inf'))"
    valid_df = embeddings.select(col("vec_id").cast("long"), "embedding").filter(
        is_valid
    )
    weights = expr(f"transform(embedding, x -> floor({scale:d} * double(x)))")
    return materialise(valid_df.groupBy("vec_id").agg(F.min(weights).alias("weights")))


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` vectors, excluding its own id, as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs must be in the format ``quantise`` returns. Ties go to the smaller id, and shorter vectors are
    zero-padded. With fewer than ``k`` candidates all are returned, and if either input is empty so is the result.
    A score that overflows 64 bits is ranked correctly up to 38 digits, but returned as null.
    """
    # The queries are often a subset of the vectors, so materialise them to avoid an ambiguous self-join.
    queries = materialise(queries.select("vec_id", "weights"))
    num_blocks = compute_num_groups(queries.count(), block_rows)
    num_shards = compute_num_groups(
        vectors.count(),
        shard_rows,
        compute_num_groups(default_parallelism(vectors), num_blocks) + 1,
    )
    queries = queries.selectExpr(
        "vec_id as query_id",
        "weights as query",
        f"pmod(hash(vec_id), {num_blocks}) as block",
    )
    vectors = vectors.selectExpr(
        "vec_id", "weights", f"pmod(hash(vec_id), {num_shards}) as shard"
    )

    def search_shards(
        queries_with_thresholds: DataFrame, shard_ids: range
    ) -> DataFrame:
        def replicate_and_group(df: DataFrame, key_col: str, key_range: range):
            df = df.withColumn(
                key_col, explode(sequence(lit(key_range[0]), lit(key_range[-1])))
            )
            return df.repartition(
                compute_num_partitions(len(shard_ids) * num_blocks), "shard", "block"
            ).groupBy("shard", "block")

        grouped_vectors = replicate_and_group(
            vectors.filter(col("shard").between(shard_ids[0], shard_ids[-1])),
            "block",
            range(num_blocks),
        )
        return (
            replicate_and_group(queries_with_thresholds, "shard", shard_ids)
            .cogroup(grouped_vectors)
            .applyInArrow(
                lambda block, shard: _search_shard(block, shard, k), _RESULT_SCHEMA
            )
        )

    first_shard_results = materialise(
        _top_k_per_query(
            search_shards(queries.withColumn("bar", lit(None).cast("long")), range(1)),
            k,
        )
    )
    thresholds = first_shard_results.filter(col("rank") == k).selectExpr(
        "query_id", "score as bar"
    )
    remaining_results = search_shards(
        queries.join(thresholds, "query_id", "left"), range(1, num_shards)
    )
    top_results = _top_k_per_query(
        remaining_results.unionByName(first_shard_results.drop("rank")), k
    )
    return top_results.select(
        "query_id", "rank", "vec_id", col("score").try_cast("long")
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return the shard's top ``k`` vectors for each query, among those scoring at least its threshold (``bar``)."""
    shard = shard.sort_by("vec_id")
    num_terms = max(
        pc.max(pc.list_value_length(column)).as_py() or 1
        for column in (block["query"], shard["weights"])
    )
    queries, vectors = _cast_to_exact_dtype(
        _to_dense_matrix(block["query"], num_terms),
        _to_dense_matrix(shard["weights"], num_terms),
    )
    query_ids = block["query_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    initial_thresholds = np.array(
        [
            -np.inf if threshold is None else int(threshold) - 1
            for threshold in block["bar"].to_pylist()
        ],
        queries.dtype,
    )
    scores = np.repeat(initial_thresholds[:, None], k, axis=1)
    rows = np.full((len(block), k), _NO_ROW)
    start = 0
    while start < len(shard):
        end = start + min(max(start, _FIRST_STRETCH), _LONGEST_STRETCH)
        postings = np.ascontiguousarray(vectors[start:end].T)
        for batch_start in range(0, len(block), _QUERIES_PER_BATCH):
            batch = slice(batch_start, batch_start + _QUERIES_PER_BATCH)
            query_idx, row_idx, pair_scores = find_pairs_above_threshold(
                queries[batch], postings, scores[batch, -1]
            )
            not_self = query_ids[batch][query_idx] != vec_ids[start + row_idx]
            scores[batch], rows[batch] = _merge_top_k(
                scores[batch],
                rows[batch],
                query_idx[not_self],
                start + row_idx[not_self],
                pair_scores[not_self],
            )
        start = end
    query_idx, rank_idx = np.nonzero(rows != _NO_ROW)
    max_score = 10**_SCORE_PRECISION - 1
    clamped_scores = [
        Decimal(max(-max_score, min(int(score), max_score)))
        for score in scores[query_idx, rank_idx]
    ]
    columns = (
        query_ids[query_idx],
        vec_ids[rows[query_idx, rank_idx]],
        pa.array(clamped_scores, pa.decimal128(_SCORE_PRECISION)),
    )
    return pa.table(list(columns), names=["query_id", "vec_id", "score"])


def find_pairs_above_threshold(
    queries: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query index, row index and exact score of every pair that scores above the query's threshold."""
    all_query_idx = np.arange(len(queries))
    upper_bounds = (
        queries * np.where(queries > 0, postings.max(axis=1), postings.min(axis=1))
    ).clip(min=0)
    terms_by_bound = np.argsort(upper_bounds, axis=1)
    # Maximum total contribution of each query's n lowest-bound terms, starting at n = 0.
    cumulative_bounds = np.cumulative_sum(
        np.take_along_axis(upper_bounds, terms_by_bound, axis=1),
        axis=1,
        include_initial=True,
    )
    num_unscored = (cumulative_bounds[:, 1:] <= thresholds[:, None]).sum(axis=1)

    essential_terms = (
        terms[num_non_essential:]
        for terms, num_non_essential in zip(terms_by_bound, num_unscored)
    )
    partial_scores = np.stack(
        [
            weights[terms] @ postings.take(terms, axis=0)
            for weights, terms in zip(queries, essential_terms)
        ]
    )
    query_idx, row_idx = np.nonzero(
        partial_scores
        > (thresholds - cumulative_bounds[all_query_idx, num_unscored])[:, None]
    )
    scores = partial_scores[query_idx, row_idx]
    while len(probe_idx := np.flatnonzero(num_unscored.take(query_idx))):
        next_term, probe_queries, num_unscored = (
            terms_by_bound[all_query_idx, num_unscored - 1],
            query_idx.take(probe_idx),
            (num_unscored - 1).clip(min=0),
        )
        scores[probe_idx] += (
            queries[all_query_idx, next_term].take(probe_queries)
            * postings[next_term.take(probe_queries), row_idx.take(probe_idx)]
        )
        keep_idx = np.flatnonzero(
            scores
            > (thresholds - cumulative_bounds[all_query_idx, num_unscored]).take(
                query_idx
            )
        )
        query_idx = query_idx.take(keep_idx)
        row_idx = row_idx.take(keep_idx)
        scores = scores.take(keep_idx)
    return query_idx, row_idx, scores


def _cast_to_exact_dtype(
    queries: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast to doubles, which multiply fastest, if no sum can lose precision; otherwise to Python integers."""
    max_abs = [
        np.abs(matrix.astype(float)).max(axis=0, initial=0)
        for matrix in (queries, vectors)
    ]
    dtype = float if max_abs[0] @ max_abs[1] < 2.0**51 else object
    return queries.astype(dtype), vectors.astype(dtype)


def _merge_top_k(
    scores: np.ndarray, rows: np.ndarray, *candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``candidates`` (query indices, row indices and scores) into each query's top ``scores`` and ``rows``."""
    num_queries, k = scores.shape
    existing = np.repeat(np.arange(num_queries), k), rows.ravel(), scores.ravel()
    query_idx, row_idx, merged_scores = map(np.concatenate, zip(existing, candidates))
    order = np.lexsort((row_idx, -merged_scores, query_idx))
    top_idx = order[
        np.searchsorted(query_idx[order], np.arange(num_queries))[:, None]
        + np.arange(k)
    ]
    return merged_scores[top_idx], row_idx[top_idx]


def _to_dense_matrix(weights: pa.ChunkedArray, num_terms: int) -> np.ndarray:
    matrix = np.zeros((len(weights), num_terms), np.int64)
    matrix[np.arange(num_terms) < pc.list_value_length(weights).to_numpy()[:, None]] = (
        pc.list_flatten(weights).to_numpy()
    )
    return matrix
