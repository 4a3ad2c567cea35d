import hashlib
import os
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from barflow.llm import queries, repeats
from barflow.llm.bwt import StringCollection, SpillFiles, sort_suffixes
from barflow.llm.letters import RecordShuffle
from barflow.llm.passages import (
    ANCHOR_ASSIGNMENT_FIELDS,
    ANCHOR_REPORT_FIELDS,
    AnchoredBlock,
    assign_anchor_partitions,
)
from barflow.llm.ragged import flatten_bytes, lengths_to_offsets
from barflow.llm.repeats import RepeatSearchConfig, find_repeats, remove_repeats
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    sort_rows,
    make_edge_case_rows,
    get_executed_plan,
    random_text,
    read_table_rows,
)


def brute_force(rows, min_length=50):
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_rank = {}
    for rank, data in sorted(ranked_docs):
        for start in range(len(data) - min_length + 1):
            first_rank.setdefault(data[start : start + min_length], rank)
    for (doc_id, _), (rank, data) in zip(rows, ranked_docs):
        is_removed = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if first_rank[data[start : start + min_length]] < rank:
                is_removed[start : start + min_length] = True
        boundaries = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        yield doc_id, len(data), list(
            zip(boundaries[::2], boundaries[1::2])
        ), np.frombuffer(data, np.uint8)[~is_removed].tobytes()


def found(docs, config):
    rows = find_repeats(docs, config).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


def build(collections, spill_dir=None):
    def to_collection(strings):
        sizes = np.array(list(map(len, strings)))
        return StringCollection(
            np.frombuffer(b"".join(strings), np.uint8),
            lengths_to_offsets(sizes)[:-1],
            sizes,
        )

    with SpillFiles(spill_dir) as spill_files:
        return list(sort_suffixes(list(map(to_collection, collections)), spill_files))


BYTE_STRINGS = st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=20).map(
    bytes
)


@examples(deadline=None, database=None)
@given(st.lists(st.lists(BYTE_STRINGS, min_size=1, max_size=8), min_size=1, max_size=3))
def test_column_wise_construction_matches_naive_suffix_sort(collections):
    for strings, result in zip(collections, build(collections), strict=True):
        entries = (
            (text[pos:], -len(text), row, pos)
            for row, text in enumerate(strings)
            for pos in range(len(text) + 1)
        )
        suffixes, offsets = sorted(entries), lengths_to_offsets(list(map(len, strings)))
        assert result.bwt.tolist() == [
            strings[row][pos - 1] + 1 if pos else 0 for *_, row, pos in suffixes
        ]
        assert result.start.tolist() == [
            offsets[row] + pos if suffix else -1 for suffix, _, row, pos in suffixes
        ]
        assert result.lcp.tolist() == [
            0,
            *(len(os.path.commonprefix([a[0], b[0]])) for a, b in pairwise(suffixes)),
        ]


def test_shared_spill_files_match_in_memory_result_and_are_cleaned_up(
    tmp_path, monkeypatch
):
    collections = [[b"banana" * 5, b"bandana", b"ana"]] * 20
    spill_paths = set()
    original_hand_over = SpillFiles.hand_over
    in_memory = build(collections)

    def spy_hand_over(spill_files, results):
        read_back = original_hand_over(spill_files, results)
        spill_paths.update(tmp_path.iterdir())
        return read_back

    monkeypatch.setattr(SpillFiles, "hand_over", spy_hand_over)
    np.testing.assert_array_equal(build(collections, str(tmp_path)), in_memory)
    assert len(spill_paths) == 4 and not list(tmp_path.iterdir())


def test_removes_nothing_when_lcp_array_is_zeroed(spark, sample, monkeypatch):
    def sort_with_zero_lcp(*args):
        return (result._replace(lcp=0 * result.lcp) for result in sort_suffixes(*args))

    monkeypatch.setattr(repeats, "sort_suffixes", sort_with_zero_lcp)
    assert queries.repeated_passages(spark, sample).where("n_removed > 0").count() == 0


def test_duplicate_passage_shuffles_compactly_and_hot_anchor_is_split_across_partitions():
    def get_shuffled_passages(texts, skew_threshold):
        data, offsets = flatten_bytes(pa.array(texts))
        block = AnchoredBlock(0, data, offsets, 50, 1)
        shuffle = RecordShuffle(ANCHOR_REPORT_FIELDS, 1, 2)
        assignments = assign_anchor_partitions(
            shuffle.open(shuffle.send(0, block.report())), skew_threshold
        )
        shuffle = RecordShuffle(ANCHOR_ASSIGNMENT_FIELDS, 1, 2)
        return block.passages(
            shuffle.open(shuffle.send(0, assignments)),
            np.arange(len(texts)),
            skew_threshold,
        ).to_pandas()

    duplicates = get_shuffled_passages(
        [random_text(1, 300), random_text(2, 300), random_text(1, 300)],
        skew_threshold=10,
    )
    assert set(duplicates.owner) == {
        0,
        2,
    } and duplicates.text.str.len().sum() < 2.3 * len(random_text(1, 300))
    periodic = get_shuffled_passages(["ab" * 50_000], skew_threshold=100)
    assert (
        periodic.crowded.all()
        and periodic.text.str.len().groupby(periodic.home).sum().max() < 2500
    )


def test_shuffle_routes_records_to_target_partitions_with_bounded_fan_out(spark):
    shuffle = RecordShuffle({"to": "<u4", "sender": "<u2"}, stops=11, fan_out=3)
    batches = [
        shuffle.send(sender, {"to": np.arange(11), "sender": np.full(11, sender)})
        for sender in range(11)
    ]
    assert max(map(len, batches)) <= 3

    def decode_partition(partition):
        records = {
            name: values.astype(int) for name, values in shuffle.open(partition).items()
        }
        return pa.table(
            records | {"at": pa.repeat(partition["stop"][0], len(records["to"]))}
        )

    sent_df = spark.createDataFrame(pa.concat_tables(batches))
    received_df = shuffle.deliver(sent_df).applyInArrow(
        decode_partition, "to long, sender long, at int"
    )
    assert sort_rows(received_df.collect()) == sort_rows(
        (target, sender, target) for target in range(11) for sender in range(11)
    )


def test_sample_matches_brute_force_and_shuffles_texts_once(spark, sample):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force(
            read_table_rows(sample, "documents", "doc_id", "text")
        )
    ]
    result = queries.repeated_passages(spark, sample)
    assert sort_rows(result.collect()) == sort_rows(expected)
    plan = get_executed_plan(result).partition("== Initial Plan ==")[0]
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)


SMALL_PARTITION_SEARCH = RepeatSearchConfig(
    block_bytes=20_000, crowd=2, collection_bytes=2000, fan_out=3, external=False
)


@pytest.mark.parametrize("search", [RepeatSearchConfig(), SMALL_PARTITION_SEARCH])
def test_edge_cases_and_frequent_passage_match_brute_force(spark, search):
    passage = random_text(9, 30)
    rows = make_edge_case_rows() + [
        (
            100 + n,
            f"{random_text(100 + n, 5)} {passage[n % 7 :]} {random_text(200 + n, 5)}",
        )
        for n in range(60)
    ]
    rows += [
        (-3, "a" * 49),
        (300, "a" * 50),
        (301, "ab " * 40),
        (302, passage[:25]),
        (303, passage[25:60]),
    ]
    assert found(documents(spark, rows, clashing=True), search) == sort_rows(
        brute_force(rows)
    )


@pytest.mark.parametrize("length", [1, 7, 12])
def test_repetitive_small_alphabet_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    rows = [
        (rng.randrange(50), "".join(rng.choices("aé", k=rng.randrange(90))))
        for _ in range(80)
    ]
    assert found(
        documents(spark, rows), RepeatSearchConfig(length, crowd=40)
    ) == sort_rows(brute_force(rows, length))


def test_removal_preserves_valid_utf8_and_other_columns(spark):
    passage = random_text(5, 20)
    rows = [
        (1, f"é{passage}é"),
        (2, f"start ©{passage}è end"),
        (3, passage),
        (4, None),
        (5, ""),
        *[(6, "own")] * 2,
    ]
    docs = documents(spark, rows, clashing=True)
    result = remove_repeats(docs)
    assert result.columns == docs.columns
    expected = [rows[0], (2, "start  end"), *rows[3:]]
    assert sort_rows(result.collect()) == [
        (*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_repeats(documents(spark, [])).collect()
        == remove_repeats(documents(spark, [])).collect()
        == []
    )
