import base64
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from barflow.llm import queries
from barflow.llm.language import (
    LanguageModels,
    identify_languages,
    log_likelihoods,
    train_languages,
)
from barflow.llm.lattice import Vocabulary, expected_counts
from barflow.llm.tokens import vocabulary_file
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    random_text,
    read_table_rows,
)

VOCABULARY = Vocabulary(
    piece.encode()
    for piece in ["ab", "ba", "aba", "abab", " a", " ab", "bbbb", "é", "aé", "a b"]
)


def enumerate_segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :])
            )


def random_log_probs(num_models):
    return np.log(
        np.random.default_rng(0)
        .dirichlet(np.ones(len(VOCABULARY.pieces)), num_models)
        .T
    )


def test_forward_pass_sums_over_all_segmentations():
    texts = ["ababa ab aé", "", "bbbbbb  a b", "x", "abab"]
    log_probs = random_log_probs(3)
    actual = log_likelihoods(
        pa.array(texts), LanguageModels(VOCABULARY, list("xyz"), np.zeros(3), log_probs)
    )
    path_log_probs = [
        [
            log_probs[segmentation].sum(axis=0)
            for segmentation in enumerate_segmentations(text.encode())
        ]
        for text in texts
    ]
    expected = [
        np.logaddexp.reduce(text_log_probs) for text_log_probs in path_log_probs
    ]
    np.testing.assert_allclose(actual, expected)


def test_long_texts_without_spaces_match_reference_forward_pass_on_full_vocabulary():
    path = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    vocabulary = Vocabulary.from_ranks(path)
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(vocabulary.pieces)}
    assert piece_ids.keys() == {
        base64.b64decode(line.split()[0])
        for line in Path(path).read_text().splitlines()
    } - {b""}
    log_probs = np.log(np.random.default_rng(0).dirichlet(np.ones(len(piece_ids)), 4).T)
    # In the last model, the likelihood ratio of the longest pieces to their individual bytes overflows a double.
    log_probs[[len(piece) < 25 for piece in piece_ids], -1] = -900

    def run_reference_forward_pass(data):
        log_alphas = [np.zeros(4)]
        for end in range(1, len(data) + 1):
            candidate_edges = (
                (start, piece_ids.get(data[start:end]))
                for start in range(max(end - 64, 0), end)
            )
            log_alphas.append(
                np.logaddexp.reduce(
                    [
                        log_alphas[start] + log_probs[piece_id]
                        for start, piece_id in candidate_edges
                        if piece_id is not None
                    ]
                )
            )
        return log_alphas[-1]

    longest_pieces_text = b"".join(sorted(piece_ids, key=len)[-4:]).decode()
    texts = [
        "これは日本語のテキストです。" * 240,
        "a" * 10_000 + " b",
        "x" + "." * 9000,
        longest_pieces_text,
    ]
    actual = log_likelihoods(
        pa.array(texts),
        LanguageModels(vocabulary, list("wxyz"), np.zeros(4), log_probs),
    )
    np.testing.assert_allclose(
        actual,
        [run_reference_forward_pass(text.encode()) for text in texts],
        rtol=1e-10,
    )


def test_expected_counts_weight_segmentations_by_probability():
    log_probs = random_log_probs(1)[:, 0]
    expected = np.zeros(len(VOCABULARY.pieces))
    for word, count in [(b" ababa", 3), (b"bab", 5)]:
        segmentations = list(enumerate_segmentations(word))
        weights = np.exp(
            [log_probs[segmentation].sum() for segmentation in segmentations]
        )
        for segmentation, weight in zip(segmentations, weights):
            np.add.at(expected, segmentation, count * weight / weights.sum())
    lattice = VOCABULARY.edges(
        np.frombuffer(b" abababab", np.uint8), np.array([0, 6]), np.array([6, 3])
    )
    np.testing.assert_allclose(
        expected_counts(list(lattice), np.array([3, 5]), log_probs), expected
    )


def test_held_out_accuracy(spark, sample):
    labels = dict(read_table_rows(sample, "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, sample).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )


def test_training_and_prediction_handle_edge_cases(spark):
    training_rows = [
        (n, random_text(n, 30, alphabet), alphabet)
        for n in range(60)
        for alphabet in ("ab", "xyz")
    ]
    training_rows += [
        (None, None, "ab"),
        (1, "123", "digits"),
        (2, "qqq", None),
        training_rows[0],
    ]
    models = train_languages(
        documents(spark, training_rows, clashing=True, extra="lang"),
        VOCABULARY,
        docs_per_language=20,
    )
    assert models.languages == ["ab", "xyz"]
    minority_prefix_text = f"{random_text(1, 50, 'xyz')} {random_text(2, 9000, 'ab')}"
    rows = [
        *make_edge_case_rows(),
        (100, "xyzzy" * 3000),
        (101, "12, 34!"),
        (102, minority_prefix_text),
    ]
    predictions = identify_languages(
        documents(spark, rows, clashing=True), models
    ).collect()
    has_letters = [(doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows]
    assert sort_rows(
        (row.doc_id, row.lang_pred != "und") for row in predictions
    ) == sort_rows(has_letters)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in predictions
    )
    assert {(8, "ab"), (100, "xyz"), (102, "ab")} <= {row[:2] for row in predictions}


def test_tie_resolves_to_first_language(spark):
    models = LanguageModels(
        VOCABULARY, ["aa", "bb"], np.zeros(2), np.tile(random_log_probs(1), 2)
    )
    assert sort_rows(
        identify_languages(documents(spark, [(1, "ab")]), models).collect()
    ) == [(1, "aa", 0.5)]
    assert identify_languages(documents(spark, []), models).collect() == []


@pytest.mark.parametrize("rows", [[(1, "text", None)], []], ids=["unlabelled", "none"])
def test_predicts_undetermined_without_training_data(spark, rows):
    docs_df = documents(spark, rows, extra="lang")
    predictions = identify_languages(
        docs_df, train_languages(docs_df, VOCABULARY)
    ).collect()
    assert sort_rows(predictions) == [(1, "und", 0.0)] * len(rows)
