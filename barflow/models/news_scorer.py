"""An in-cluster news scorer: ridge regression that predicts stored signals from headline words.

Words are hashed into a fixed number of buckets and pre-aggregated per symbol and day. This bounds
the size of each daily aggregate, regardless of how many articles a symbol has.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barflow.functions.numbers import finite_or_null, is_finite
from barflow.models.arrays import columns_to_matrix, sum_partition_arrays
from barflow.operators.frames import (
    with_columns,
    last_by,
    repartition_by_keys,
    aggregate_by,
)
from barflow.operators.signals import SIGNAL_KEY
from barflow.settings import NEWS_LOOKBACK_DAYS, RETURN_SIGNALS, SIGNAL_FEATURES
from barflow.sources.schemas import double_columns_ddl

WORD_BUCKETS = 1024
RIDGE_PENALTY = 30.0
# An article's weight decays with each day of age, and is reduced if it is not about the company itself.
DAILY_DECAY, INDUSTRY_WEIGHT = 0.85, 0.5

SCORE_COLUMNS = tuple(f"learned_{name}" for name in SIGNAL_FEATURES)

# The last input is the intercept.
_NUM_INPUTS = WORD_BUCKETS + 1


def get_training_examples(signals: DataFrame) -> DataFrame:
    """Return the latest signal for each stock and date, dropping it unless all three return signals are finite."""
    normalised_df = with_columns(
        signals.filter("date is not null"), stock="upper(stock)"
    )
    latest_df = last_by(
        normalised_df.select(*SIGNAL_KEY, *SIGNAL_FEATURES, "ingest_seq"),
        SIGNAL_KEY,
        "ingest_seq",
    )
    examples = latest_df.filter(" and ".join(map(is_finite, RETURN_SIGNALS))).drop(
        "ingest_seq"
    )
    return with_columns(
        examples, confidence=f"coalesce({finite_or_null('confidence')}, 0D)"
    )


def _aggregate_daily_words(articles: DataFrame) -> DataFrame:
    # Append one empty-string token to each article as a sentinel for counting articles.
    tokens_expr = r"array_distinct(array_append(regexp_extract_all(lower(title), r'\p{L}+', 0), ''))"
    tokens_df = articles.filter("title is not null and date is not null").selectExpr(
        "symbol as stock",
        "date",
        f"if(kind = 'company', 1D, {INDUSTRY_WEIGHT}D) as weight",
        f"explode({tokens_expr}) as word",
    )
    buckets_df = aggregate_by(
        with_columns(tokens_df, bucket=f"pmod(hash(word), {WORD_BUCKETS})"),
        [*SIGNAL_KEY, "bucket"],
        weight="sum(weight)",
        articles="count_if(word = '')",
    )
    return aggregate_by(
        repartition_by_keys(buckets_df, "stock"),
        SIGNAL_KEY,
        articles="sum(articles)",
        words="collect_list(struct(date, bucket, weight))",
    )


def add_window_words(stock_dates: DataFrame, articles: DataFrame) -> DataFrame:
    """Add the count of titled ``articles`` and their hashed ``words`` in the lookback window of each stock and date."""
    combined_df = with_columns(stock_dates, wanted="true").unionByName(
        _aggregate_daily_words(articles), allowMissingColumns=True
    )
    window = f"over (partition by stock order by unix_date(date) range {NEWS_LOOKBACK_DAYS} preceding)"
    windowed_df = with_columns(
        repartition_by_keys(combined_df, "stock"),
        articles=f"coalesce(sum(articles) {window}, 0)",
        words=f"flatten(collect_list(words) {window})",
    )
    return windowed_df.filter("wanted").drop("wanted")


def _build_design_matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the inputs present in an ``add_window_words`` batch, and a dense matrix of those inputs."""
    row_indices = batch["words"].value_parent_indices().to_numpy()
    words = batch["words"].flatten()
    age_days = (
        batch["date"].cast(pa.int32()).to_numpy()[row_indices]
        - words.field("date").cast(pa.int32()).to_numpy()
    )
    weight = (
        words.field("weight").to_numpy()
        * (DAILY_DECAY ** np.arange(NEWS_LOOKBACK_DAYS + 1))[age_days]
    )
    bucket = words.field("bucket").to_numpy()
    is_present = np.append(np.bincount(bucket, minlength=WORD_BUCKETS) > 0, True)
    num_columns = is_present.sum()
    bucket_to_column = is_present.cumsum() - 1
    weight_sums = np.bincount(
        row_indices * num_columns + bucket_to_column[bucket],
        weight,
        len(batch) * num_columns,
    ).reshape(-1, num_columns)
    design_matrix = (
        weight_sums / np.sqrt(np.maximum(batch["articles"].to_numpy(), 1))[:, None]
    )
    design_matrix[:, -1] = 1
    return np.flatnonzero(is_present), design_matrix


def fit_scorer(examples: DataFrame) -> np.ndarray:
    """Fit ridge weights of shape (input, signal feature) on examples prepared by ``add_window_words``."""
    shape = (_NUM_INPUTS, _NUM_INPUTS + len(SIGNAL_FEATURES))

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(shape)
        for batch in batches:
            input_indices, design_matrix = _build_design_matrix(batch)
            totals[np.ix_(input_indices, input_indices)] += np.triu(
                design_matrix.T @ design_matrix
            )
            totals[input_indices, _NUM_INPUTS:] += design_matrix.T @ columns_to_matrix(
                batch, SIGNAL_FEATURES
            )
        return totals

    gram_upper, cross = np.split(
        sum_partition_arrays(
            examples.filter("articles > 0"), aggregate_partition, shape
        ),
        [_NUM_INPUTS],
        axis=1,
    )
    return np.linalg.solve(
        gram_upper + np.triu(gram_upper, 1).T + RIDGE_PENALTY * np.eye(_NUM_INPUTS),
        cross,
    )


def apply_scorer(stock_dates: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``SCORE_COLUMNS`` to the output of ``add_window_words``: three signals in [-1, 1] and a confidence in [0, 1]."""
    lower_bounds = [*(-1 for _ in RETURN_SIGNALS), 0]

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            input_indices, design_matrix = _build_design_matrix(batch)
            scored = batch.drop_columns("words")
            for name, values in zip(
                SCORE_COLUMNS,
                (design_matrix @ weights[input_indices]).clip(lower_bounds, 1).T,
                strict=True,
            ):
                scored = scored.append_column(name, pa.array(values))
            yield scored

    return stock_dates.mapInArrow(
        score_partition,
        f"{stock_dates.drop('words').schema.toDDL()}, {double_columns_ddl(SCORE_COLUMNS)}",
    )
