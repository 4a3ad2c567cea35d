import random
from itertools import pairwise

import numpy as np
import pytest
import xxhash

from barflow.llm import queries
from barflow.llm.components import find_connected_components
from barflow.llm.corpus import prepare_for_skew_join
from barflow.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    fingerprint,
    link_fingerprints,
)
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    reference_words,
    get_executed_plan,
    random_text,
    read_table_rows,
)

ROWS = make_edge_case_rows() + [
    (100 + n, f"{random_text(8, 900)} {random_text(n, n % 4)}") for n in range(30)
]


def reference_fingerprint(text):
    words = reference_words(text, r"[^\x20\x09-\x0D]+")
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def groups_of(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_pairs_within_distance(values, distance):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def brute_force(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    components = groups_of(values, find_pairs_within_distance(values, 2))
    for doc_id, value in fingerprints:
        member_ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in components[value] and other_id is not None
        ]
        yield doc_id, value, min(member_ids, default=None)


def test_shingles_span_chunk_boundaries_in_long_text():
    text = f"One {'x' * 1_200_000} two{' ' * 2_500_000}three four\x1cfive"
    assert fingerprint(text.encode()) == reference_fingerprint(text)


def test_sample_matches_brute_force(spark, sample):
    expected = brute_force(read_table_rows(sample, "documents", "doc_id", "text"))
    actual = queries.near_duplicates(spark, sample).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, f"{value:016x}", canonical_id)
        for doc_id, value, canonical_id in expected
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "none"])
def test_edge_cases_match_brute_force_and_dedup_keeps_one_row_per_cluster(spark, rows):
    docs = documents(spark, rows, clashing=True)
    expected = list(brute_force(rows))
    actual = find_near_duplicates(docs).collect()
    assert sort_rows(
        (doc_id, value % 2**64, canonical_id) for doc_id, value, canonical_id in actual
    ) == sort_rows(expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    values = {value for _, value, _ in expected}
    components = groups_of(values, find_pairs_within_distance(values, 2))
    representatives = {
        (canonical_id, min(components[value])) for _, value, canonical_id in expected
    }
    assert sort_rows(
        (row.doc_id, min(components[reference_fingerprint(row.text)]))
        for row in deduplicated_df.collect()
    ) == sort_rows(representatives)


@pytest.mark.parametrize(
    ("distance", "cell_size"), [(2, 1024), (2, 3), (3, 3), (1, 1024)]
)
def test_fingerprint_edges_yield_same_components_as_all_pairs_search(
    spark, distance, cell_size
):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(700):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    values = {value - 2**63 for value in values}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, distance, cell_size).collect()
    assert groups_of(values, edges) == groups_of(
        values, find_pairs_within_distance(values, distance)
    )


def test_connected_components_of_long_paths_and_star_graph(spark):
    shuffled = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *pairwise(range(40)),
        *pairwise(shuffled),
        *((999, node) for node in range(200, 500)),
        (7, 7),
        (-5, -5),
    ]
    components = groups_of({node for edge in edges for node in edge}, edges)
    roots = find_connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sort_rows(roots) == sort_rows(
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    )


def test_skew_join_splits_hot_key_when_joining_rows_to_their_aggregates(
    spark, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) as root", "xxhash64(id) as node"
    )
    joined_df = skewed_df.join(
        prepare_for_skew_join(skewed_df.groupBy("root").min("node")), "root"
    )
    assert len(joined_df.collect()) == 30_000 and "skew=true" in get_executed_plan(
        joined_df
    )
