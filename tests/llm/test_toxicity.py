import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barflow.llm import queries, text_cnn
from barflow.llm.text_cnn import FILTER_WIDTHS, TextCnn, hash_words
from barflow.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    classify_toxicity,
    train_toxicity,
)
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    random_text,
    read_table_rows,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic token that stands in for a toxic word.
TOXIC_WORD = "grumblewart"


def collect_toxicity_scores(spark, data_dir):
    return {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, str(data_dir)).collect()
    }


def test_held_out_f1_score(spark, sample):
    data_dir = Path(sample).with_name("sf0.1")
    scores = collect_toxicity_scores(spark, data_dir)
    assert len(scores) == len(read_table_rows(data_dir, "documents", "doc_id"))
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = read_table_rows(data_dir, "labels", "doc_id", "toxic")
    y_true, y_pred = np.array(
        [
            (toxic, scores[doc_id].predicted)
            for doc_id, toxic in labels
            if scores[doc_id].held_out
        ]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) > 0.9


def test_scores_are_independent_of_held_out_labels_and_language(
    spark, sample, tmp_path
):
    baseline = collect_toxicity_scores(spark, sample)
    labels = read_table_rows(sample, "labels", "doc_id", "toxic")
    labels = [
        {"doc_id": doc_id, "toxic": toxic ^ baseline[doc_id].held_out}
        for doc_id, toxic in labels
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    docs = read_table_rows(sample, "documents", "doc_id", "text")
    docs = [{"doc_id": doc_id, "text": text, "lang": "xx"} for doc_id, text in docs]
    pq.write_table(pa.Table.from_pylist(docs[::-1]), tmp_path / "documents.parquet")
    assert all(
        row.score == pytest.approx(baseline[doc_id].score)
        for doc_id, row in collect_toxicity_scores(spark, tmp_path).items()
    )


def test_drop_toxic_detects_last_word_of_long_text_and_keeps_edge_case_rows(spark):
    train_rows = [
        (
            1000 + n,
            f"{random_text(n, 20)} {TOXIC_WORD * (n % 4 == 0)} {random_text(-n, 9)}",
        )
        for n in range(200)
    ]
    labels = [(doc_id, int(TOXIC_WORD in text)) for doc_id, text in train_rows] + [
        (1000, 0),
        (1001, None),
        (None, 1),
        (1002, 7),
    ]
    rows = [
        *make_edge_case_rows(),
        *train_rows,
        (500, f"{random_text(77, 30_000)} {TOXIC_WORD.upper()}!"),
        (None, TOXIC_WORD),
        (5, TOXIC_WORD),
    ]
    rows_with_lang = [(*row, None if n % 2 else "en") for n, row in enumerate(rows)]
    docs = documents(spark, rows_with_lang, clashing=True, extra="lang")
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    filtered_df = drop_toxic(docs, labels, train_toxicity(docs, labels, max_docs=150))
    assert filtered_df.columns == docs.columns
    expected = [row for row in rows if TOXIC_WORD not in str(row).lower()]
    assert sort_rows(row[:2] for row in filtered_df.collect()) == sort_rows(expected)


def test_long_documents_do_not_dominate_training_sample(spark):
    short_rows = [
        (n, f"{random_text(n, 12)} {TOXIC_WORD * (n % 4 == 0)}") for n in range(80)
    ]
    long_rows = [(100 + n, f"{random_text(n, 3500)} {TOXIC_WORD}") for n in range(80)]
    labels = spark.createDataFrame(
        [(doc_id, int(TOXIC_WORD in text)) for doc_id, text in short_rows + long_rows],
        LABELS_SCHEMA,
    )
    assert (
        train_toxicity(
            documents(spark, short_rows + long_rows), labels, max_bytes=20_000
        ).share
        == 0.25
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_no_documents_are_rejected_without_labels(spark, rows):
    docs = documents(spark, [(*row, "en") for row in rows], extra="lang")
    labels = spark.createDataFrame([], LABELS_SCHEMA)
    classified = classify_toxicity(docs, labels, train_toxicity(docs, labels)).collect()
    assert [(row.score, row.threshold, row.rejected) for row in classified] == [
        (0.0, 0.3, False)
    ] * len(rows)


def test_thresholds_are_calibrated_per_language(spark):
    scores_by_lang = {
        "low": (0.05, 0.125),
        "high": (0.555, 0.9),
        "wide": (0.0, 1.0),
        None: (0.6, 0.7),
    }
    rows = [
        (lang, class_scores[toxic], toxic)
        for lang, class_scores in scores_by_lang.items()
        for toxic in (0, 1)
    ] * 20
    rows = list(enumerate([*rows, ("rare", 0.8, 0), ("rare", 0.9, 1)]))
    scores = spark.createDataFrame(
        [(doc_id, *row[:2]) for doc_id, row in rows],
        "doc_id long, lang string, score double",
    )
    labels = spark.createDataFrame(
        [(doc_id, row[2]) for doc_id, row in rows], LABELS_SCHEMA
    )
    assert dict(calibrate_thresholds(scores, labels).collect()) == {
        "low": 0.12,
        "high": 0.56,
        "wide": 0.3,
    }


def test_unseen_words_are_classified_by_stem():
    labels = np.arange(260) % 5 == 0
    toxic_variants = [
        " ".join(TOXIC_WORD + suffix for suffix in random_text(n, 3 * label).split())
        for n, label in enumerate(labels)
    ]
    texts = hash_words(
        pa.array(
            [
                f"{random_text(1000 + n, 50)} {variants}"
                for n, variants in enumerate(toxic_variants)
            ]
        )
    )
    model = TextCnn().fit(texts[:200], labels[:200].astype(int), epochs=3)
    assert [model.score(text) > 0.3 for text in texts[200:]] == labels[200:].tolist()
    model.embeddings[:] = 0
    assert len({model.score(text) for text in texts[200:]}) == 1


def random_network():
    model, rng = TextCnn(), np.random.default_rng(0)
    for name in ("embeddings", "biases", "output", "intercept"):
        setattr(model, name, rng.normal(0, 0.2, getattr(model, name).shape))
    model.filters, model.share = model.filters.astype(float), 0.5
    return model


@pytest.mark.parametrize("count", [0, 1, 4, 40])
def test_score_matches_reference_implementation(count):
    model, (hashes,) = random_network(), hash_words(pa.array([random_text(0, count)]))
    vectors = model.embed(hashes)
    logit = model.intercept[0]
    widths = np.repeat(FILTER_WIDTHS, len(model.filters) // len(FILTER_WIDTHS))
    for width, weights, bias, output_weights in zip(
        widths, model.filters, model.biases, model.output
    ):
        kernel = weights.reshape(max(FILTER_WIDTHS), -1)[:width]
        activations = {
            pos: sum(tap @ vector for tap, vector in zip(kernel, vectors[pos:]))
            for pos in range(max(count, 1))
        }
        for weight in output_weights:
            if activations:
                max_pos = max(activations, key=activations.get)
                logit += weight * max(activations[max_pos] + bias, 0)
                activations = {
                    pos: activation
                    for pos, activation in activations.items()
                    if abs(pos - max_pos) >= width
                }
    assert model.score(hashes) == pytest.approx(1 / (1 + np.exp(-logit)))


@pytest.mark.parametrize("pooling", [TextCnn.gradients, TextCnn.soft_gradients])
def test_gradients_match_finite_differences(pooling):
    model, (hashes,) = random_network(), hash_words(pa.array([random_text(0, 30)]))
    gradients = pooling(model, hashes, 0)
    embedding_gradient = np.zeros_like(model.embeddings)
    np.add.at(
        embedding_gradient,
        text_cnn._embedding_indices(gradients.words),
        gradients.embeddings,
    )
    for params, gradient in zip(
        [*model.weights(), model.embeddings], [*gradients.weights, embedding_gradient]
    ):
        step = 1e-7 * np.random.default_rng(1).normal(size=params.shape) * (params != 0)
        losses = []
        for delta in (step, -2 * step, step):
            params += delta
            # For label 0, the intercept's gradient is the probability of label 1.
            losses.append(-np.log1p(-pooling(model, hashes, 0).weights[-1][0]))
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            np.vdot(gradient, step), rel=1e-4, abs=1e-14
        )


def test_multiple_matches_score_higher_than_one_at_any_distance():
    def make_text(seed, num_matches, gap=6):
        parts = [
            f"{random_text(10 * seed + n, gap)} {TOXIC_WORD * (n < num_matches)}"
            for n in range(3)
        ]
        return " ".join([*parts, random_text(-seed, gap)])

    match_counts = np.resize([0, 0, 1, 3], 400)
    train_texts = hash_words(
        pa.array(
            [make_text(seed, count) for seed, count in enumerate(match_counts.tolist())]
        )
    )
    model = TextCnn().fit(train_texts, (match_counts == 3).astype(int), epochs=3)
    test_texts = hash_words(
        pa.array(
            [make_text(900, count, gap) for gap in (6, 9000) for count in (0, 1, 3)]
        )
    )
    assert [model.score(text) >= 0.3 for text in test_texts] == [False, False, True] * 2


def test_wider_filters_learn_word_order():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 900)
    filler = [" ".join(rng.choice(random_text(0, 20).split(), 3)) for _ in labels]
    phrases = ["blue red", "red blue"]
    texts = hash_words(
        pa.array(
            [
                f"{words} {phrases[label]} {words}"
                for words, label in zip(filler, labels)
            ]
        )
    )
    model = TextCnn().fit(texts[:800], labels[:800], epochs=20)
    assert (
        np.mean(
            [
                (model.score(text) > 0.5) == label
                for text, label in zip(texts[800:], labels[800:])
            ]
        )
        > 0.9
    )


def test_hashes_depend_on_whole_word_and_not_on_context():
    first, second, empty, third = hash_words(
        pa.array(["ÉTÉ abcdefghijklmnopq", "abcdefghXjklmnopq, été", None, "été"])
    )
    assert first[0].tolist() == second[1].tolist() == third[0].tolist() and not len(
        empty
    )
    assert first[1, 0] != second[0, 0] and first[1, 1] == second[0, 1]
