import pytest

from barflow.llm import decontamination, queries, queries_sql
from barflow.llm.decontamination import (
    BROADCAST_BYTES,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    sort_rows,
    make_edge_case_rows,
    reference_words,
    random_text,
    run_duckdb_query,
)

QUESTION = random_text(50, 25).split()
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[5:]).upper()),
    (10, "ab " * 12),
    (3, "X"),
    (4, "two, lines"),
    (5, "isn't it?"),
    (5, "isn't it?"),
    (6, "?!"),
    (7, None),
    (None, "nameless item of five words"),
]
ROWS = [
    *make_edge_case_rows(),
    (100, ", ".join(QUESTION[:10])),
    (101, " ".join(QUESTION[:9])),
    (
        102,
        f"{random_text(51, 30)} {' '.join(QUESTION[3:])}\n{' '.join(QUESTION[:12])} x",
    ),
    (103, " ".join([*QUESTION[:6], "other", *QUESTION[7:16]])),
    (104, " ".join(reversed(QUESTION))),
    (105, "A nameless item of five words"),
    (None, " ".join(QUESTION[15:])),
]


def brute_force(rows, items, window_words=10):
    item_ids_by_window = {}
    for item_id, text in items:
        words = reference_words(text)
        for start in range(max(len(words) - window_words + 1, bool(words))):
            item_ids_by_window.setdefault(
                tuple(words[start : start + window_words]), set()
            ).add(item_id)
    for doc_id, text in rows:
        words = reference_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in set(map(len, item_ids_by_window)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_window.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids.update(item_ids)
        yield doc_id, len(words), sorted(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


def benchmark(spark, items):
    return documents(spark, items, clashing=True).withColumnRenamed("doc_id", "item_id")


def test_query_matches_reference_sql(spark, sample):
    expected = run_duckdb_query(sample, queries_sql.BENCHMARK_OVERLAP)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, sample), expected)


@pytest.mark.parametrize("limit", [BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"])
def test_edge_cases_match_brute_force(spark, limit):
    result_df = find_contamination(
        documents(spark, ROWS, clashing=True),
        benchmark(spark, BENCHMARK_ITEMS),
        broadcast_bytes=limit,
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force(ROWS, BENCHMARK_ITEMS)
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], BENCHMARK_ITEMS), (ROWS, [])],
    ids=["no documents", "no items"],
)
def test_empty_tables(spark, rows, items):
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert sort_rows(result_df.collect()) == sort_rows(brute_force(rows, items))


def test_windows_shorter_than_a_shingle_match_brute_force(spark):
    result_df = find_contamination(
        documents(spark, ROWS), benchmark(spark, BENCHMARK_ITEMS), window_words=2
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force(ROWS, BENCHMARK_ITEMS, 2)
    )


def test_candidate_windows_require_all_shingles_in_corpus_and_join_on_rarest(spark):
    docs_df = documents(spark, [(1, "a b c d"), (2, "a b c"), (3, "d e f")])
    windows_df = decontamination._find_candidate_windows(
        docs_df, benchmark(spark, [(1, "a b c d e f")]), 4, BROADCAST_BYTES
    )
    assert [
        tuple(row) for row in windows_df.select("window", "offset", "count").collect()
    ] == [("a b c d", 1, 1)]


def test_salting_common_shingles_preserves_matches(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "GROUP_ROWS", 7)
    result_df = find_contamination(
        documents(spark, ROWS), benchmark(spark, BENCHMARK_ITEMS), broadcast_bytes=0
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force(ROWS, BENCHMARK_ITEMS)
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    shingles_df = spark.range(500_000).selectExpr("id", "xxhash64(id) as shingle")
    filtered_df = decontamination._prefilter_by_shingle(
        shingles_df, shingles_df.filter("id < 20000"), 20_000
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000 and false_positives < 4800


def test_drops_only_contaminated_rows(spark):
    clean_df = drop_contaminated(
        documents(spark, ROWS, clashing=True), benchmark(spark, BENCHMARK_ITEMS)
    )
    expected_rows = [
        row
        for row, overlap in zip(ROWS, brute_force(ROWS, BENCHMARK_ITEMS))
        if not overlap[2]
    ]
    assert sort_rows(clean_df.collect()) == sort_rows(
        (*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in expected_rows
    )
