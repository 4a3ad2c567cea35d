import json
import random
import subprocess
import sys
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barflow.llm import queries
from barflow.llm.grammar import Grammar, compress
from barflow.llm.packing import (
    OpenBins,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from barflow.llm.token_store import read_range, read_tokens, write_tokens
from barflow.llm.tokens import Encoder, broadcast_encoder, vocabulary_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_edge_case_rows,
    read_table_rows,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [
    *"aZs1.,'!Σé́😀 \n\t\r\x1c\x85   　あ",
    "  ",
    "'ll",
    "<|endoftext|>",
    " the",
    "\ue000",
    " \ue001",
]


@cache
def tokenizer(name):
    return Tokenizer.from_file(vocabulary_file(name))


@cache
def forgetful_encoder(name):
    return Encoder(
        Path(vocabulary_file(name)).read_text(), end_id=7, remembered_words=40
    )


def reference_token_ids(name, text, end_id):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize("name", [WORDS, BYTES])
@examples(deadline=None, database=None, max_examples=400)
@given(
    texts=st.lists(
        st.sampled_from(EDGE_CASE_TEXTS)
        | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = forgetful_encoder(name).encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        reference_token_ids(name, text, 7) for text in texts
    ]


@pytest.mark.parametrize("name", [WORDS, BYTES])
@pytest.mark.parametrize("blanks", ["\n\n", " \n", "\n ", "\n\n\n\n", "\xa0 "])
def test_whitespace_is_not_split_at_end_of_text_or_before_added_token(name, blanks):
    texts = [
        f"The end.{blanks}",
        "Next",
        f"Again{blanks}",
        "",
        f"a{blanks}<|endoftext|>",
        f"a{blanks}<b>",
    ]
    ids, offsets = forgetful_encoder(name).encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        reference_token_ids(name, text, 7) for text in texts
    ]


def test_added_token_spanning_word_boundary_is_not_split():
    extended_tokenizer = Tokenizer.from_file(vocabulary_file(BYTES))
    extended_tokenizer.add_tokens(["New York"])
    ids, _ = Encoder(extended_tokenizer.to_str(), 0).encode(pa.array(["In New York."]))
    assert ids[:-1].tolist() == extended_tokenizer.encode("In New York.").ids


def test_packing_tied_pieces_is_deterministic_across_row_order_and_partitioning(spark):
    rows = [(n, "The end.\n\n") for n in range(40)]
    baseline, repartitioned = (
        sort_rows(
            pack_pieces(
                tokenize_and_split(docs, vocabulary_file(BYTES), end_id=0), capacity=16
            ).collect()
        )
        for docs in (
            documents(spark, rows).coalesce(1),
            documents(spark, rows[::-1]).repartition(7),
        )
    )
    assert baseline == repartitioned and {
        length for _, _, _, length, *_ in baseline
    } == {5}


def test_falls_back_to_full_text_encoding_when_tokenizer_cannot_split_by_word():
    definition = json.loads(Path(vocabulary_file(BYTES)).read_text())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    definition = json.dumps(definition)
    text = "One, two.\nThree"
    ids, _ = Encoder(definition, 0).encode(pa.array([text]))
    assert ids[:-1].tolist() == Tokenizer.from_str(definition).encode(text).ids


def test_broadcast_encoder_unpickles_without_package_installed(spark, tmp_path):
    broadcast = broadcast_encoder(spark, vocabulary_file(BYTES), end_id=5)
    script = f"import pickle, sys; sys.modules['barflow'] = None; pickle.load(open({broadcast._path!r}, 'rb')).encode"
    subprocess.run([sys.executable, "-c", script], cwd=tmp_path, check=True)


@examples(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1, max_size=60),
    st.integers(1, 40),
    st.data(),
)
def test_grammar_round_trip_and_random_access(ids, copies, data):
    ids = np.array(ids * copies, np.uint32)
    grammar = Grammar.from_bytes(compress(ids, min_count=2).to_bytes())
    np.testing.assert_array_equal(grammar.decode(), ids)
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start, len(ids)))
    np.testing.assert_array_equal(grammar.extract(start, stop), ids[start:stop])


@pytest.mark.parametrize("distinct", [1, 500, 40_000])
def test_nested_grammar_rules_compress_repeated_sequences(distinct):
    ids = np.tile(
        np.random.default_rng(0).permutation(distinct).astype(np.uint32),
        400_000 // distinct,
    )
    grammar = compress(ids)
    assert len(grammar.sequence) < len(ids) / 10 and grammar.lengths.max() > 8
    np.testing.assert_array_equal(grammar.decode(), ids)
    np.testing.assert_array_equal(
        grammar.extract(123_456, 125_000), ids[123_456:125_000]
    )


def test_stored_sample_matches_reference_tokenizer(spark, sample):
    docs = sorted(read_table_rows(sample, "documents", "doc_id", "text"))
    rows = [(doc_id, reference_token_ids(WORDS, text, 1)) for doc_id, text in docs]
    starts = accumulate((len(ids) for _, ids in rows), initial=0)
    expected = [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, ids), start in zip(rows, starts)
    ]
    assert sort_rows(queries.stored_tokens(spark, sample).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_token_store_round_trip_and_range_reads(spark, tmp_path, rows):
    path = str(tmp_path / "store")
    write_tokens(
        documents(spark, rows, clashing=True),
        path,
        vocabulary_file(WORDS),
        end_id=1,
        shard_bytes=500,
    )
    rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0], (row[1] or "").encode())
    )
    expected = [(doc_id, reference_token_ids(WORDS, text, 1)) for doc_id, text in rows]
    assert [
        (row.doc_id, unpack_token_ids(row.ids))
        for row in read_tokens(spark, path).orderBy("start").collect()
    ] == expected
    stream = [token for _, ids in expected for token in ids]
    for start, stop in [(3, 900), (40_000, 40_010), (len(stream), len(stream) + 5)]:
        parts = sorted(read_range(spark, path, start, stop).collect())
        assert (
            unpack_token_ids(b"".join(part.ids for part in parts)) == stream[start:stop]
        )


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = reference_token_ids(BYTES, text, 0)
        ends = sorted(range(len(ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, checksum(ids[start:end])


def sequence_sizes(packed_rows):
    sizes = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sizes[row.sequence_id]
        sizes[row.sequence_id] += row.length
    return list(sizes.values())


def test_sample_is_packed_tightly_without_gaps(spark, sample):
    packed_rows = queries.packed_pieces(spark, sample).collect()
    expected = expected_pieces(
        read_table_rows(sample, "documents", "doc_id", "text"), 2048
    )
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(expected)
    sizes = sequence_sizes(packed_rows)
    assert max(sizes) <= 2048 and len(sizes) <= 1.005 * sum(sizes) / 2048


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_sequences_contain_every_piece_at_its_offset(spark, rows):
    pieces_df = tokenize_and_split(
        documents(spark, rows, clashing=True),
        vocabulary_file(BYTES),
        end_id=0,
        capacity=100,
    )
    packed_df = pack_pieces(
        pieces_df, capacity=100, open_bins=2, lookahead=20, lane_pieces=300
    )
    packed_rows = packed_df.collect()
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(
        expected_pieces(rows, 100)
    )
    assert max(sequence_sizes(packed_rows), default=0) <= 100
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        checksum(sequences[row.sequence_id][row.offset :][: row.length])
        == row.ids_crc32
        for row in packed_rows
    )


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_bitset_best_fit_matches_list_based_reference(limit):
    bins, free_capacities, rng = OpenBins(64, limit), [], random.Random(limit)
    for length in rng.choices(range(1, 65), k=2000):
        best_fit = min(
            (capacity for capacity in free_capacities if capacity >= length), default=64
        )
        if best_fit < 64:
            free_capacities.remove(best_fit)
        free_capacities = sorted(filter(None, [*free_capacities, best_fit - length]))[
            -limit:
        ]
        assert bins.place(length)[1] == 64 - best_fit and bins.open == len(
            free_capacities
        )
