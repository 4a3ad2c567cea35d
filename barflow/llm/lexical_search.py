"""Exact top-k search over an ``impact_index`` with the no-random-access algorithm (Fagin, Lotem and Naor, 2001).

A query's posting lists are scanned in descending impact order. A document's partial score is its lower bound; adding
the next impact of every list in which it has not been seen gives its upper bound. A list is scanned until it is
exhausted or every remaining candidate has been seen in it, so the final scores are exact as well as the ranking.

Queries are joined to posting lists on term, and each task searches one segment for one block of queries. Pilot
segments are searched first, and their k-th best scores act as thresholds for early termination in the other segments.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
)

from barflow.llm.corpus import (
    compute_num_groups,
    select_without_inlining,
    compute_num_partitions,
    text_or_empty,
    words,
)
from barflow.llm.impact_index import DOC_ID_TYPE, HEADER_TERM, IMPACT_TYPE, NUMBER_TYPE
from barflow.llm.ragged import (
    flatten_bytes,
    unpack_binary_column,
    concat_ranges,
    run_bounds,
)
from barflow.operators.frames import disable_broadcast
from barflow.session import materialise

# If the query terms exceed this size, use a shuffle join instead of a broadcast join.
BROADCAST_BYTES = 32 << 20
# Target number of (query, term) pairs per block.
BLOCK_TERMS = 200_000

_BYTES_PER_TERM = 64
_SALTS = 64
_FIRST_READ, _GROWTH = 16, 3


class TopKResult(NamedTuple):
    """The top documents' ``numbers`` and ``scores`` in rank order, and the number of postings ``read``."""

    numbers: np.ndarray
    scores: np.ndarray
    read: int


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_terms: int = BLOCK_TERMS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` documents scoring above 0: ``item_id``, 1-based ``rank``, ``doc_id``, ``score``.

    ``queries`` has an ``item_id`` and a ``text`` of any length. Each occurrence of a query term adds the term's impact
    times its IDF, floor(1000 ln((2N + 2) / (2df + 1))). Ties are broken by ascending ``doc_id``.

    Identical queries are deduplicated, and different texts sharing an id (including null) are ranked separately. Null
    text, text with no indexed terms, an empty index and empty ``queries`` produce no rows. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    unique_queries = queries.select("item_id", text_or_empty().alias("text")).distinct()
    unique_queries = materialise(
        unique_queries.withColumn("query", monotonically_increasing_id())
    )
    query_terms = select_without_inlining(
        unique_queries, "query", terms=words()
    ).select("query", explode("terms").alias("term"))
    query_terms = materialise(
        query_terms.groupBy("query", "term").agg(count("*").alias("repeats"))
    )
    num_pairs, estimated_bytes = query_terms.agg(
        count("*"), F.sum(octet_length("term") + _BYTES_PER_TERM)
    ).first()
    num_blocks = compute_num_groups(num_pairs, block_terms)
    use_broadcast = (estimated_bytes or 0) <= broadcast_bytes

    headers = index.filter(col("term") == HEADER_TERM)
    num_segments, num_pilots, num_docs = headers.agg(
        count("*"), count_if("pilot"), F.sum("documents")
    ).first()
    weighted_terms = materialise(
        _compute_query_weights(query_terms, index, num_docs or 0, use_broadcast)
    )

    pilot_hits = _search_segments(
        index.filter("pilot"),
        num_pilots,
        weighted_terms.withColumn("bar", lit(1)),
        num_blocks,
        k,
        use_broadcast,
    )
    pilot_hits = materialise(_top_k_per_query(pilot_hits, k))
    thresholds = pilot_hits.filter(col("rank") == k).select(
        "query", col("score").alias("bar")
    )
    terms_with_thresholds = weighted_terms.join(thresholds, "query", "left").fillna(
        {"bar": 1}
    )
    remaining_hits = _search_segments(
        index.filter("not pilot"),
        num_segments - num_pilots,
        terms_with_thresholds,
        num_blocks,
        k,
        use_broadcast,
    )
    top_hits = _top_k_per_query(remaining_hits.unionByName(pilot_hits.drop("rank")), k)
    return top_hits.join(unique_queries.select("query", "item_id"), "query").select(
        "item_id", "rank", "doc_id", "score"
    )


def _compute_query_weights(
    query_terms: DataFrame, index: DataFrame, num_docs: int, use_broadcast: bool
) -> DataFrame:
    """Return the ``weight`` (IDF times query term frequency) of each ``query`` and ``term`` with a positive IDF."""
    doc_freqs = index.select("term", "documents")
    if use_broadcast:
        doc_freqs = doc_freqs.join(
            broadcast(query_terms.select("term").distinct()), "term", "left_semi"
        )
    idf = floor(1000 * log((2 * num_docs + 2) / (2 * F.sum("documents") + 1)))
    term_idfs = doc_freqs.groupBy("term").agg(idf.alias("rarity")).filter("rarity > 0")
    return query_terms.join(term_idfs, "term").select(
        "query", "term", (col("rarity") * col("repeats")).alias("weight")
    )


def _search_segments(
    index: DataFrame,
    num_segments: int,
    query_terms: DataFrame,
    num_blocks: int,
    k: int,
    use_broadcast: bool,
) -> DataFrame:
    """Return the top ``k`` documents per segment and query among those meeting the query's score threshold, ``bar``."""
    query_list = collect_list(
        struct("query", "weight", col("bar").cast("long").alias("bar"))
    ).alias("uses")
    queries_by_term = query_terms.groupBy(
        pmod(F.hash("query"), lit(num_blocks)).alias("block"), "term"
    ).agg(query_list)
    postings = index.select("segment", "term", "numbers", "impacts")
    if use_broadcast:
        postings = postings.join(broadcast(queries_by_term), "term")
    else:
        # Salt the join key to avoid skew: a common term has a posting list in every segment.
        num_salts = max(min(_SALTS, num_segments), 1)
        queries_by_term = queries_by_term.withColumn(
            "salt", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        postings = postings.withColumn("salt", pmod(F.hash("segment"), lit(num_salts)))
        postings = postings.join(disable_broadcast(queries_by_term), ["term", "salt"])
    block_col = explode(sequence(lit(0), lit(num_blocks - 1))).alias("block")
    headers = index.filter(col("term") == HEADER_TERM).select(
        "segment", block_col, "doc_ids"
    )
    segment_rows = postings.drop("term", "salt").unionByName(
        headers, allowMissingColumns=True
    )
    groups = segment_rows.repartition(
        compute_num_partitions(num_segments * num_blocks), "segment", "block"
    ).groupBy("segment", "block")
    return groups.applyInArrow(
        lambda segment: _search_segment(segment, k),
        "query long, doc_id long, score long",
    )


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    """Keep each query's top ``k`` hits. Spark pushes the limit below the shuffle, so a task sends at most ``k`` each."""
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "doc_id")
    )
    return hits.withColumn("rank", rank).filter(col("rank") <= k)


def _search_segment(segment: pa.Table, k: int) -> pa.Table:
    doc_ids = unpack_binary_column(segment["doc_ids"], DOC_ID_TYPE)
    data, offsets = flatten_bytes(segment["numbers"])
    doc_numbers = np.frombuffer(data, NUMBER_TYPE)
    impacts = unpack_binary_column(segment["impacts"], IMPACT_TYPE)
    offsets //= doc_numbers.itemsize
    hits = [np.zeros((3, 0), np.int64)]
    for query_id, list_ids, weights, threshold in _group_postings_by_query(
        segment["uses"].combine_chunks()
    ):
        top_k = no_random_access_top_k(
            doc_numbers,
            impacts,
            offsets[list_ids],
            offsets[list_ids + 1],
            weights,
            len(doc_ids),
            k,
            threshold,
        )
        hits.append(
            np.stack(
                [
                    np.full(len(top_k.scores), query_id),
                    doc_ids[top_k.numbers],
                    top_k.scores,
                ]
            )
        )
    return pa.table(list(np.hstack(hits)), names=["query", "doc_id", "score"])


def _group_postings_by_query(
    queries_by_list: pa.ListArray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Yield each query's id, posting list indices, term weights and score threshold."""
    list_ids = pc.list_parent_indices(queries_by_list).to_numpy()
    entries = queries_by_list.flatten()
    query_ids, weights, thresholds = (
        entries.field(name).to_numpy() for name in ("query", "weight", "bar")
    )
    order = np.argsort(query_ids)
    for indices in np.split(order, run_bounds(query_ids[order])[1:])[:-1]:
        yield query_ids[indices[0]], list_ids[indices], weights[indices], thresholds[
            indices[0]
        ]


def no_random_access_top_k(
    doc_numbers: np.ndarray,
    impacts: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    weights: np.ndarray,
    num_docs: int,
    k: int,
    bar: int = 1,
) -> TopKResult:
    """Return the top ``k`` documents scoring at least ``bar``, breaking ties by ascending doc number.

    ``starts`` and ``stops`` delimit the query's posting lists in ``doc_numbers`` and ``impacts``. Each list is only
    read sequentially.
    """
    cursors = starts.copy()
    lower_bounds = np.zeros(num_docs, np.int64)
    is_candidate = np.ones(num_docs, bool)
    # The (document, list) pairs seen so far, kept while the document is a candidate and the list has impacts left.
    seen_docs = seen_lists = top_docs = np.zeros(0, np.int64)
    active_lists = np.arange(len(starts))
    read_size = _FIRST_READ
    while len(active_lists):
        counts = np.minimum(read_size, stops[active_lists] - cursors[active_lists])
        positions = concat_ranges(cursors[active_lists], counts)
        list_ids = np.repeat(active_lists, counts)
        cursors[active_lists] += counts
        candidate_mask = is_candidate.take(doc_numbers.take(positions))
        positions = positions[candidate_mask]
        list_ids = list_ids[candidate_mask]
        np.add.at(
            lower_bounds, doc_numbers[positions], weights[list_ids] * impacts[positions]
        )
        seen_docs = np.append(seen_docs, doc_numbers[positions])
        seen_lists = np.append(seen_lists, list_ids)

        next_scores = weights * impacts.take(cursors, mode="clip") * (cursors < stops)
        upper_bounds = lower_bounds + next_scores.sum()
        np.subtract.at(upper_bounds, seen_docs, next_scores[seen_lists])
        qualifying_docs = np.flatnonzero(is_candidate & (lower_bounds >= bar))
        top_docs = qualifying_docs[
            np.argsort(-lower_bounds[qualifying_docs], kind="stable")[:k]
        ]
        if len(top_docs) == k:
            bar = lower_bounds[top_docs[-1]]
            # Documents with a higher number lose ties, so they must strictly exceed the k-th score.
            upper_bounds[top_docs[-1] + 1 :] -= 1
        is_candidate &= upper_bounds >= bar

        keep_mask = is_candidate[seen_docs] & (next_scores[seen_lists] > 0)
        seen_docs = seen_docs[keep_mask]
        seen_lists = seen_lists[keep_mask]
        has_unseen_candidates = np.bincount(
            seen_lists, minlength=len(starts)
        ) < np.count_nonzero(is_candidate)
        active_lists = np.flatnonzero(has_unseen_candidates & (next_scores > 0))
        read_size = read_size * _GROWTH
    return TopKResult(top_docs, lower_bounds[top_docs], int((cursors - starts).sum()))
