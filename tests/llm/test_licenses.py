import re

from hypothesis import find
from hypothesis import settings as examples
from hypothesis import strategies as st

from barflow.llm import queries, queries_sql
from barflow.llm.license_rules import RULES, Rule
from barflow.llm.licenses import scan_licenses
from tests.compare import assert_same_columns
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    reference_words,
    get_executed_plan,
    random_text,
    run_duckdb_query,
)

# Synthetic license notices with manually assigned labels.
EXPECTED_LICENSES_BY_NOTICE = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Photo: CC BY, all rights\nRESERVED": ["cc-by", "reserved"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "See the GNU Lesser General Public License for more details.": ["lgpl"],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["mit", "apache-2.0"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Copyright © 2021 Someone. Tous droits réservés.": ["copyright", "reserved"],
    "This is not licensed under the MIT License.": [],
    "Ich komme mit dem Zug; acc by noon, cc bye, all rights reservedé": [],
}


def brute_force(text, rules):
    """Match every rule against the text and resolve overlaps by comparing all pairs of detections."""
    normalized_text = f" {' '.join(reference_words(text))} "
    detections = [
        (
            start := normalized_text.count(" ", 0, match.start()) - 1,
            start + len(match[0].split(" ")),
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f"(?<= )(?:{rule.pattern})(?= )", normalized_text)
    ]

    def suppresses(a, b):
        contains = a[0] <= b[0] and b[1] <= a[1] and (a[:2] != b[:2] or a[2] < b[2])
        return (
            a[0] < b[1]
            and b[0] < a[1]
            and (rules[a[2]].priority, contains) > (rules[b[2]].priority, False)
        )

    return sorted(
        b
        for b in detections
        if rules[b[2]].label and not any(suppresses(a, b) for a in detections)
    )


def assert_equals_brute_force(spark, rows, rules=RULES):
    result = scan_licenses(documents(spark, rows, clashing=True), rules).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            [tuple(detection[:3]) for detection in row.detections],
        )
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, len(reference_words(text)), brute_force(text, rules))
        for doc_id, text in rows
    )


def test_sample_base_phrases_match_sql(spark, sample):
    result = queries.license_scan(spark, sample).toArrow()
    assert_same_columns(
        result, run_duckdb_query(sample, queries_sql.BASE_LICENSE_PHRASES)
    )
    for row in result.to_pylist():
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])


def test_labels_notice_with_most_specific_rule(spark):
    result = scan_licenses(
        documents(spark, list(enumerate(EXPECTED_LICENSES_BY_NOTICE)))
    )
    assert [
        [detection.label for detection in row.detections]
        for row in sorted(result.collect())
    ] == list(EXPECTED_LICENSES_BY_NOTICE.values())
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(result))


def test_keyword_prefilter_does_not_skip_matching_rules(spark):
    find_settings = examples(database=None, phases=["generate"], derandomize=True)
    matches = [
        find(st.from_regex(rule.pattern, fullmatch=True), bool, settings=find_settings)
        for rule in RULES
    ]
    assert all(rule.keyword in match.split(" ") for rule, match in zip(RULES, matches))
    assert_equals_brute_force(spark, list(enumerate([*matches, " ".join(matches)])))


def test_edge_cases_and_empty_input(spark):
    assert_equals_brute_force(
        spark,
        [*make_edge_case_rows(), (None, "cc by"), (90, "CC BY-SA cc cc by by; " * 200)],
    )
    assert_equals_brute_force(spark, [])


def test_dense_overlaps_and_ties_between_rules(spark):
    patterns = [
        "aa",
        "aa ab",
        "aa [ab]+",
        "[ab]+ aa",
        "aa(?: [ab]+){1,6}",
        "bb aa",
        "aa ab",
    ]
    rules = [
        Rule(f"rule{index}", "aa", pattern, index % 2, 0.5)
        for index, pattern in enumerate(patterns)
    ]
    assert_equals_brute_force(
        spark, [(seed, random_text(seed, 400, "ab")) for seed in range(20)], rules
    )
