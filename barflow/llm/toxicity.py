"""Score texts for toxicity with a convolutional classifier and filter them using per-language thresholds.

Only training uses a sample. Scoring and threshold calibration use all rows and untruncated texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    row_number,
    sequence,
    xxhash64,
)

from barflow.llm.corpus import (
    row_key,
    share,
    text_size,
    select_id_and_text,
    anti_join_by_key,
)
from barflow.llm.ragged import release_memory, slices_by_text_size
from barflow.llm.text_cnn import TextCnn, hash_words
from barflow.operators.skew import broadcast_if_small
from barflow.session import materialise

DEFAULT_THRESHOLD = 0.3

_THRESHOLD_STEPS = 100
_BATCH_BYTES = 1 << 19


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 12_000,
    max_bytes: int = 24 << 20,
    epochs: int = 3,
    max_doc_fraction: float = 0.01,
) -> TextCnn:
    """Train on a hash-based sample of the labelled texts, limited to ``max_docs`` texts and ``max_bytes`` in total.

    Texts larger than ``max_doc_fraction`` of ``max_bytes`` are excluded, as they could crowd out the other class.
    Labels with a null id or a ``toxic`` value other than 0 or 1 are ignored, and conflicting labels resolve to
    toxic. Rows are deduplicated. Every text scores 0 if there are no toxic examples, and 1 if all examples are toxic.
    """
    sizes = select_id_and_text(docs).select(
        "doc_id", row_key().alias("key"), text_size().alias("size")
    )
    candidates = (
        sizes.join(_deduplicate_labels(labels), "doc_id")
        .distinct()
        .withColumn("draw", xxhash64("key"))
    )
    candidates = (
        candidates.filter(col("size") <= max_doc_fraction * max_bytes)
        .orderBy("draw")
        .limit(max_docs)
        .toArrow()
    )
    candidates = candidates[
        : np.searchsorted(np.cumsum(candidates["size"].to_numpy()), max_bytes, "right")
    ]
    sample_labels = broadcast(
        docs.sparkSession.createDataFrame(candidates.select(["draw", "toxic"]))
    )
    sample = (
        select_id_and_text(docs)
        .select(xxhash64(row_key()).alias("draw"), "text")
        .join(sample_labels, "draw")
        .distinct()
    )
    model = TextCnn().fit(*_collect_training_examples(sample.toArrow()), epochs)
    release_memory()
    return model


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return ``doc_id``, ``key``, ``lang`` and a ``score`` from 0 to 1 for each row. Only the text affects the score.

    Null text is scored as empty, and texts are never truncated. ``lang`` is null if the input has no such column.
    Null and duplicate ids pass through, other columns are ignored, and empty input gives an empty result.
    """
    broadcast_model = share(docs.sparkSession, model)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for batch in batches:
            yield pa.array(
                map(broadcast_model.value.score, _hash_texts(batch)), pa.float64()
            )

    score_col = score(col("text").cast("string")).alias("score")
    lang_col = col("lang") if "lang" in docs.columns else lit(None)
    return docs.select(
        "doc_id",
        row_key().alias("key"),
        lang_col.cast("string").alias("lang"),
        score_col,
    )


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, min_examples: int = 20
) -> DataFrame:
    """Return the ``threshold`` for each ``lang``, in steps of 0.01, that maximises F1 over its labelled rows.

    Ties go to the threshold nearest the default. Languages with fewer than ``min_examples`` rows in either class
    are omitted.
    """
    bins = scores.join(_deduplicate_labels(labels), "doc_id").filter("lang is not null")
    bins = bins.groupBy("lang", floor(col("score") * _THRESHOLD_STEPS).alias("step"))
    bins = bins.agg(F.sum("toxic").alias("toxic"), count("*").alias("rows"))
    candidates = bins.withColumn(
        "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    ).groupBy("lang", "cut")
    candidates = candidates.agg(
        expr(
            "try_divide(2 * sum(if(step >= cut, toxic, 0)), sum(if(step >= cut, rows, 0)) + sum(toxic)) as f1"
        ),
        expr("least(sum(toxic), sum(rows - toxic)) as examples"),
    )
    candidates = candidates.filter(col("examples") >= min_examples).withColumn(
        "threshold", col("cut") / _THRESHOLD_STEPS
    )
    rank_window = Window.partitionBy("lang").orderBy(
        desc("f1"), F.abs(col("threshold") - DEFAULT_THRESHOLD), "cut"
    )
    return (
        candidates.withColumn("rank", row_number().over(rank_window))
        .filter("rank = 1")
        .select("lang", "threshold")
    )


def classify_toxicity(docs: DataFrame, labels: DataFrame, model: TextCnn) -> DataFrame:
    """Return ``score_toxicity`` rows with their ``threshold`` and a ``rejected`` flag for scores at or above it.

    Null languages, and those omitted by ``calibrate_thresholds``, use the default threshold.
    """
    scores = materialise(score_toxicity(docs, model))
    joined = scores.join(
        broadcast_if_small(materialise(calibrate_thresholds(scores, labels))),
        "lang",
        "left",
    )
    return joined.fillna({"threshold": DEFAULT_THRESHOLD}).withColumn(
        "rejected", col("score") >= col("threshold")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, model: TextCnn) -> DataFrame:
    """Drop the rows of ``docs`` that ``classify_toxicity`` rejects, preserving all columns."""
    return anti_join_by_key(
        docs, classify_toxicity(docs, labels, model).filter("rejected")
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    labels = labels.select("doc_id", col("toxic").cast("int")).filter("toxic in (0, 1)")
    return labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _collect_training_examples(sample: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Return hashed texts and their labels sorted by ``draw``, so that training does not depend on partitioning."""
    hashed_texts = [
        hashes for chunk in sample["text"].chunks for hashes in _hash_texts(chunk)
    ]
    order = np.argsort(sample["draw"].to_numpy())
    return [hashed_texts[i] for i in order], sample["toxic"].to_numpy()[order]


def _hash_texts(batch: pa.Array) -> Iterator[np.ndarray]:
    for row_slice in slices_by_text_size(batch, _BATCH_BYTES):
        yield from hash_words(batch[row_slice])
