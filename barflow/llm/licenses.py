"""Detect license statements with prioritised regex rules, in one pass of built-in functions and without a shuffle.

A rule's pattern runs only on texts that contain its keyword, so most texts skip regex matching entirely. When two
detections overlap, the lower-priority one is suppressed; at equal priority, one contained in the other is suppressed.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_join,
    concat,
    expr,
    from_json,
    lit,
    rlike,
    size,
    split,
    when,
)

from barflow.llm.corpus import select_without_inlining, select_id_and_text, words
from barflow.llm.license_rules import RULES, Rule

_RULE_SCHEMA = "rule int, label string, keyword string, pattern string, priority int, confidence double, base boolean"

# The normalised text has no punctuation, so angle brackets can mark the first and last word of each match.
_DETECTIONS_SQL = """
    sort_array(flatten(zip_with(
        fired,
        transform(fired, r -> split(trim(regexp_replace(line, r.pattern, '<$0>')), ' ')),
        (r, marked) -> zip_with(
            filter(sequence(0, size(marked) - 1), i -> startswith(marked[i], '<')),
            filter(sequence(1, size(marked)), i -> endswith(marked[i - 1], '>')),
            (start, stop) -> named_struct(
                'start', start, 'stop', stop, 'rule', r.rule, 'label', r.label,
                'priority', r.priority, 'confidence', r.confidence, 'base', r.base)))))
"""

# A rule's matches never overlap each other, which bounds the distance between overlapping detections in sorted order.
_OVERLAP_RADIUS_SQL = "size(fired) * array_max(transform(found, d -> d.stop - d.start))"

_RESOLVE_OVERLAPS_SQL = """
    filter(found, (d, i) -> d.label is not null and not exists(
        slice(found, greatest(i - reach, 0) + 1, 2 * reach + 1),
        other -> other.start < d.stop and d.start < other.stop and (
            other.priority > d.priority
            or other.priority = d.priority and other.start <= d.start and d.stop <= other.stop
                and (other.stop - other.start > d.stop - d.start or other.rule < d.rule))))
"""


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the unsuppressed ``detections`` and all ``base`` detections for each input row.

    A detection has zero-based ``start`` and ``stop`` word offsets, its ``rule`` index in ``rules``, and that rule's
    ``label``, ``priority`` and ``confidence``. Rows are processed independently, so null and duplicate ids pass
    through. Null and empty texts have no words and no detections, and long texts are never truncated. Other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    rule_records = [
        {**rule._asdict(), "rule": index, "pattern": f"(?<= )(?:{rule.pattern})(?= )"}
        for index, rule in enumerate(rules)
    ]
    all_rules = from_json(
        lit(json.dumps(rule_records)), f"array<struct<{_RULE_SCHEMA}>>"
    )
    keywords = split(lit(" ".join(sorted({rule.keyword for rule in rules}))), " ")
    has_keyword = size("keywords") > 0

    df = select_without_inlining(select_id_and_text(docs), "doc_id", words=words())
    df = select_without_inlining(
        df, "doc_id", "words", keywords=array_intersect("words", keywords)
    )
    normalised_text = when(
        has_keyword, concat(lit(" "), array_join("words", " "), lit(" "))
    )
    df = select_without_inlining(
        df,
        "doc_id",
        "keywords",
        n_words=size("words").cast("long"),
        line=normalised_text,
    )
    matched_rules = F.filter(
        all_rules,
        lambda rule: array_contains("keywords", rule.keyword)
        & rlike("line", rule.pattern),
    )
    df = select_without_inlining(
        df,
        "doc_id",
        "n_words",
        "line",
        fired=when(has_keyword, matched_rules).otherwise(array()),
    )
    df = select_without_inlining(
        df, "doc_id", "n_words", "fired", found=expr(_DETECTIONS_SQL)
    )
    df = select_without_inlining(
        df, "doc_id", "n_words", "found", reach=expr(_OVERLAP_RADIUS_SQL)
    )
    return df.selectExpr(
        "doc_id",
        "n_words",
        f"{_RESOLVE_OVERLAPS_SQL} as detections",
        "filter(found, d -> d.base) as base",
    )
