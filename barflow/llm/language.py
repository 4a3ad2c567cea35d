"""Language identification with one unigram model per language over a fixed, shared vocabulary of subword pieces.

A text's likelihood is marginalised over all segmentations, so each language can segment it differently. Piece
probabilities are trained by expectation maximisation (Kudo, 2018) on word counts aggregated in Spark.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64

from barflow.llm.corpus import (
    default_parallelism,
    share,
    select_id_and_text,
    text_or_empty,
)
from barflow.llm.lattice import (
    Vocabulary,
    expected_counts,
    score_long_word,
    word_scores,
)
from barflow.llm.ragged import (
    pack_binary_column,
    flatten_bytes,
    slices_by_size,
    concat_ranges,
    split_batches,
)
from barflow.session import materialise

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_LETTER_PATTERN = r"\p{L}"
# Longer words (e.g. in scripts without spaces) are split at boundaries no piece spans, which preserves the likelihood.
# Anything still over the threshold, such as a run of one character, gets its own forward pass.
_LONG_WORD_THRESHOLD = 256
_BATCH_BYTES = 4 << 20
# Limits the forward probabilities held in memory at once (bytes x languages).
_CELLS_PER_BATCH = 1 << 20
_SMOOTHING = 0.1


@dataclass(frozen=True)
class LanguageModels:
    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    # Shape: (pieces, languages).
    log_probs: np.ndarray


def train_languages(
    docs: DataFrame,
    vocabulary: Vocabulary,
    docs_per_language: int = 5000,
    iterations: int = 3,
    max_word_bytes: int = 1024,
) -> LanguageModels:
    """Train one model per language on rows with a non-null ``lang`` and a ``text`` containing a letter.

    Languages with more than ``docs_per_language`` rows are downsampled to about that many by row hash. Unsplittable
    words longer than ``max_word_bytes``, such as horizontal rules, are dropped from the sample. Priors are computed
    before sampling. Only aggregated counts are collected to the driver. More than ``MAX_LANGUAGES`` distinct labels
    raise a ``ValueError``.
    """
    train_df = docs.select(
        "doc_id", col("lang").cast("string"), text_or_empty().alias("text")
    )
    train_df = train_df.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    lang_counts = (
        train_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"There are more than {MAX_LANGUAGES} different values of lang."
        )
    doc_counts = lang_counts["count"].to_numpy()
    log_probs = np.full(
        (len(vocabulary.pieces), len(lang_counts)), -np.log(len(vocabulary.pieces))
    )
    if len(lang_counts):
        lang_lookup = docs.sparkSession.createDataFrame(
            lang_counts.append_column("language", [np.arange(len(lang_counts))])
        )
        train_df = train_df.join(broadcast(lang_lookup), "lang")
        train_df = train_df.filter(
            pmod(xxhash64("doc_id", "text"), "count") < docs_per_language
        ).select("language", "text")
        count_words = partial(_count_words, share(docs.sparkSession, vocabulary))
        word_counts = train_df.mapInArrow(
            count_words, "language long, word binary, count long"
        )
        word_counts = word_counts.filter(octet_length("word") <= max_word_bytes)
        word_counts = word_counts.groupBy("language", "word").agg(
            F.sum("count").alias("count")
        )
        word_counts = materialise(
            word_counts.repartition(2 * default_parallelism(docs)).sortWithinPartitions(
                "language"
            )
        )
        for _ in range(iterations):
            log_probs = _run_em_step(word_counts, vocabulary, log_probs)
    return LanguageModels(
        vocabulary,
        lang_counts["lang"].to_pylist(),
        np.log(doc_counts / max(doc_counts.sum(), 1)),
        log_probs,
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Predict each row's language from its text alone, returning ``doc_id``, ``lang_pred`` and the posterior ``score``.

    Text that is null or has no letters gets "und" with score 0, as does every row if ``models`` has no languages.
    Ties are broken by language name. Texts are never truncated. Null and duplicate ids pass through, other columns
    are ignored, and empty input produces empty output.
    """
    if not models.languages:
        return select_id_and_text(docs).select(
            "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
    models_bc = share(docs.sparkSession, models)
    labels = pa.array([*models.languages, UNDETERMINED])

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(
            batches, min(_BATCH_BYTES, 32 * _BATCH_BYTES // len(labels))
        ):
            scores = (
                log_likelihoods(batch["text"], models_bc.value)
                + models_bc.value.log_priors
            )
            posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            has_letter = batch["readable"].to_numpy(zero_copy_only=False)
            predictions = labels.take(
                np.where(has_letter, scores.argmax(axis=1), len(labels) - 1)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": predictions,
                    "score": posterior * has_letter,
                }
            )

    input_df = select_id_and_text(docs).withColumn(
        "readable", col("text").rlike(_LETTER_PATTERN)
    )
    return input_df.mapInArrow(
        predict_partition, "doc_id long, lang_pred string, score double"
    )


def log_likelihoods(texts: pa.Array, models: LanguageModels) -> np.ndarray:
    """Return log-likelihoods of shape (texts, languages), running the forward pass once per distinct word."""
    words, text_indices = _split_words(texts, models.vocabulary)
    scores = np.empty((len(models.languages), len(words.dictionary)))
    is_long = pc.binary_length(words.dictionary).to_numpy() > _LONG_WORD_THRESHOLD
    short_word_ids = np.flatnonzero(~is_long)
    for indices, lattice in _build_lattices(
        words.dictionary.take(short_word_ids), models.vocabulary, len(models.languages)
    ):
        scores[:, short_word_ids[indices]] = word_scores(
            lattice, len(indices), models.log_probs
        ).T
    for word_id in np.flatnonzero(is_long):
        data = np.frombuffer(words.dictionary[word_id].as_buffer(), np.uint8)
        scores[:, word_id] = score_long_word(models.vocabulary, data, models.log_probs)
    word_ids = words.indices.to_numpy()
    return np.stack(
        [
            np.bincount(text_indices, lang_scores.take(word_ids), len(texts))
            for lang_scores in scores
        ],
        axis=1,
    )


def _split_words(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into words, keeping leading spaces, and return them with the index of each word's source text."""
    data, offsets = flatten_bytes(texts)
    is_word_start = np.append(data == ord(" "), True)
    is_word_start[offsets] = True
    bounds = np.flatnonzero(is_word_start)
    long_words = np.flatnonzero(np.diff(bounds) > _LONG_WORD_THRESHOLD)
    long_word_positions = concat_ranges(
        bounds[long_words], bounds[long_words + 1] - bounds[long_words]
    )
    is_word_start[
        long_word_positions[vocabulary.seams(data[long_word_positions])] + 1
    ] = True
    bounds = np.flatnonzero(is_word_start)
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(bounds, offsets))
    )
    return pack_binary_column(data, bounds).dictionary_encode(), text_indices


def _build_lattices(
    words: pa.Array, vocabulary: Vocabulary, models: int
) -> Iterator[tuple[np.ndarray, Iterator]]:
    """Yield the word indices and lattice edges for each chunk of ``words``, longest words first."""
    data, offsets = flatten_bytes(words)
    lengths = np.diff(offsets).astype(np.int16)
    order = np.argsort(-lengths, kind="stable")
    for chunk in slices_by_size(lengths[order], _CELLS_PER_BATCH // models):
        yield order[chunk], vocabulary.edges(
            data, offsets[order[chunk]], lengths[order[chunk]]
        )


def _count_words(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BATCH_BYTES):
        words, text_indices = _split_words(batch["text"], vocabulary.value)
        lang_word_keys = (
            batch["language"].to_numpy()[text_indices] * len(words.dictionary)
            + words.indices.to_numpy()
        )
        lang_word_keys, counts = np.unique(lang_word_keys, return_counts=True)
        lang_ids, word_ids = np.divmod(lang_word_keys, len(words.dictionary))
        yield pa.record_batch(
            {
                "language": lang_ids,
                "word": words.dictionary.take(word_ids),
                "count": counts,
            }
        )


def _run_em_step(
    word_counts: DataFrame, vocabulary: Vocabulary, log_probs: np.ndarray
) -> np.ndarray:
    """Run one EM iteration: compute expected piece counts per partition, then sum and normalise them."""
    params_bc = share(word_counts.sparkSession, (vocabulary, log_probs.T.copy()))

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, lang_log_probs = params_bc.value
        expected = np.zeros_like(lang_log_probs)
        for batch in batches:
            batch_lang_ids = batch["language"].to_numpy()
            for lang_id in np.unique(batch_lang_ids):
                lang_batch = batch.filter(batch_lang_ids == lang_id)
                for indices, lattice in _build_lattices(
                    lang_batch["word"], vocab, models=1
                ):
                    word_freqs = lang_batch["count"].to_numpy()[indices]
                    expected[lang_id] += expected_counts(
                        list(lattice), word_freqs, lang_log_probs[lang_id]
                    )
        lang_id, piece_id = np.nonzero(expected)
        yield pa.record_batch(
            {
                "piece": piece_id,
                "language": lang_id,
                "count": expected[lang_id, piece_id],
            }
        )

    piece_counts = word_counts.mapInArrow(
        run_e_step, "piece long, language long, count double"
    ).groupBy("piece", "language")
    piece_counts = piece_counts.agg(F.sum("count").alias("count")).toArrow()
    params_bc.destroy()
    expected = np.full(log_probs.shape, _SMOOTHING)
    expected[
        piece_counts["piece"].to_numpy(), piece_counts["language"].to_numpy()
    ] += piece_counts["count"].to_numpy()
    return np.log(expected / expected.sum(axis=0))
