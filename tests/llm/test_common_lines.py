"""Tests for line deduplication against a brute-force reference implementation."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from barflow.llm import common_lines, queries, queries_sql
from barflow.llm.common_lines import (
    drop_common_lines,
    find_common_lines,
    list_common_lines,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    sort_rows,
    make_edge_case_rows,
    get_executed_plan,
    run_duckdb_query,
)


def brute_force(rows, min_documents, min_length=1):
    def normalize(line):
        return line.encode().strip().lower().decode()

    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add((doc_id, text or ""))
    frequent_lines = {
        line
        for line, docs in docs_by_line.items()
        if len(line) >= min_length and len(docs) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        dropped_positions = [
            position
            for position, line in enumerate(lines)
            if normalize(line) in frequent_lines
        ]
        yield doc_id, len(lines), dropped_positions, "\n".join(
            line for line in lines if normalize(line) not in frequent_lines
        )


def test_query_matches_reference_sql_without_python_workers(spark, sample):
    result_df = queries.deduplicated_lines(spark, sample)
    expected = run_duckdb_query(sample, queries_sql.DEDUPLICATED_LINES)
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_rows(result_df, expected)
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


@pytest.mark.parametrize(
    ("min_documents", "min_length"), [(1, 1), (3, 1), (12, 2), (3, 0)]
)
def test_edge_cases_match_brute_force(spark, min_documents, min_length):
    rng = random.Random(0)
    line_pool = [
        "Menu",
        " menu\r",
        "\tMENU\x0b",
        "É",
        "é",
        "😀",
        "",
        " ",
        "\xa0menu",
        "a\rb",
        "x y",
        *"0123456789",
    ]
    rows = [
        (100 + n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 9))))
        for n in range(50)
    ]
    rows += [
        *make_edge_case_rows(),
        rows[0],
        (999, "\n".join(["menu", "kept"] * 20_000)),
    ]
    result_df = find_common_lines(
        documents(spark, rows, clashing=True).repartition(5), min_documents, min_length
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force(rows, min_documents, min_length)
    )


def test_threshold_counts_distinct_documents(spark):
    rows = [
        (1, "twice\ntwice\ntwice\nthrice"),
        (2, "twice\nthrice"),
        (2, "twice\nthrice"),
        (3, "own\n THRICE \n"),
    ]
    result_df = find_common_lines(documents(spark, rows), min_documents=3).select(
        "doc_id", "kept"
    )
    assert sort_rows(result_df.collect()) == [
        (1, "twice\ntwice\ntwice"),
        (2, "twice"),
        (2, "twice"),
        (3, "own\n"),
    ]


def test_drop_common_lines_preserves_rows_and_columns(spark):
    docs_df = documents(
        spark,
        [(1, "Menu\nfirst"), (2, "menu"), (3, None), (None, "last\nmenu")],
        clashing=True,
    )
    cleaned_df = drop_common_lines(docs_df, min_documents=3)
    assert cleaned_df.columns == docs_df.columns
    expected = [(1, "first"), (2, ""), (3, None), (None, "last")]
    assert sort_rows(cleaned_df.collect()) == [
        (*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in expected
    ]


def test_skewed_line_is_salted_across_slices(spark):
    docs_df = spark.range(4000).select(
        col("id").alias("doc_id"), lit("Accept all cookies").alias("text")
    )
    max_group_size = (
        common_lines._hash_lines(docs_df, 1)
        .groupBy("hash", "slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_group_size < 400
    assert (
        find_common_lines(docs_df).filter("kept = '' and dropped = array(0)").count()
        == 4000
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_common_lines(documents(spark, [])).count()
        == drop_common_lines(documents(spark, [])).count()
        == 0
    )


def test_list_common_lines_returns_dropped_lines_with_counts(spark):
    rows = [
        (1, "Menu\nown\n menu\r\nÉ"),
        (2, "x\nMENU\né\n"),
        (None, "É\nmenu"),
        (3, None),
        (3, "own too"),
    ]
    docs_df = documents(spark, [*rows, rows[2]], clashing=True).repartition(3)
    expected = [("menu", 3, 4), ("É", 2, 2)]
    assert sort_rows(list_common_lines(docs_df, 2).collect()) == sort_rows(expected)
    assert sort_rows(
        list_common_lines(docs_df, 2, min_length=0).collect()
    ) == sort_rows([*expected, ("", 2, 2)])
    assert list_common_lines(documents(spark, [])).count() == 0


def test_occurrences_sum_to_dropped_line_count(spark, sample):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    dropped_count = sum(
        run_duckdb_query(sample, queries_sql.DEDUPLICATED_LINES)[
            "n_dropped"
        ].to_pylist()
    )
    assert (
        list_common_lines(docs_df).agg(F.sum("occurrences")).first()[0] == dropped_count
    )
