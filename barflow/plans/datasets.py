"""Plans for training data: periods, splits, scalers and sequence windows."""

from pyspark.sql import DataFrame, SparkSession

from barflow.functions.numbers import as_double_array
from barflow.jobs.process import export_tensors, scalers_table
from barflow.operators import features, next_close, scaling, sequences, splits
from barflow.operators.frames import with_columns
from barflow.settings import OHLCV_COLUMNS, BASE_FEATURES, SEARCH_GRID, TARGETS
from barflow.sources.inputs import InputReader
from barflow.workspace import DAY_KEY, Workspace

_VALUE_COLUMNS = (*OHLCV_COLUMNS, *TARGETS)


def _read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputReader(spark, data_dir).read("daily_bars")


def _read_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_complete_labelled_bars(_read_bars(spark, data_dir))


def trailing_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's complete rows from the last two years, for both anchors used by the training jobs."""
    completeness_predicate = " and ".join(
        f"{column} is not null" for column in _VALUE_COLUMNS
    )
    trailing_df = splits.filter_trailing_years_by_anchor(
        features.build_labelled_bars(_read_bars(spark, data_dir)),
        completeness_predicate,
    )
    return trailing_df.select("anchor", *DAY_KEY, "period_start", *_VALUE_COLUMNS)


def split_by_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each symbol's complete rows into the oldest 80% for training and the rest for testing."""
    return splits.split_by_ratio(_read_complete_rows(spark, data_dir)).select(
        *DAY_KEY, "position", "side", *_VALUE_COLUMNS
    )


def split_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each symbol's complete rows, holding out the last 14 and their 60 warm-up rows."""
    return splits.split_by_period(_read_complete_rows(spark, data_dir)).select(
        *DAY_KEY, "from_end", "side", *_VALUE_COLUMNS
    )


def fit_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return each symbol's feature and target scalers, using only its training rows."""
    scalers_df = scaling.fit_scalers(
        splits.split_by_period(_read_complete_rows(spark, data_dir)),
        BASE_FEATURES,
        TARGETS,
    )
    return scaling.explode_scalers(
        scalers_table(Workspace.scratch(spark, data_dir), "base_features").replace(
            scalers_df
        )
    )


def scale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise training and test rows using training set statistics."""
    scaled_df = scaling.standardise(
        splits.split_by_period(_read_complete_rows(spark, data_dir)),
        BASE_FEATURES,
        TARGETS,
    )
    return scaled_df.select(*DAY_KEY, "side", "features", "targets")


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unscaled 30-row sliding windows, each labelled with its last row's forward returns."""
    vectors_df = with_columns(
        splits.no_split(_read_complete_rows(spark, data_dir)),
        features=as_double_array(BASE_FEATURES),
        targets=as_double_array(TARGETS),
    )
    return sequences.build_sequence_windows(vectors_df).select(
        *DAY_KEY, "first_date", "features", "targets"
    )


def latest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest input window for inference, or a status explaining why it has none."""
    labelled_df = features.build_labelled_bars(_read_bars(spark, data_dir))
    return sequences.build_latest_windows(
        labelled_df, BASE_FEATURES, SEARCH_GRID["seq_len"]
    )


def dataset_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's training dataset name and its row count after each preparation step."""
    return splits.summarize_datasets(_read_bars(spark, data_dir))


def training_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export scaled training and test windows of all sixteen features for use by any sequence model."""
    return export_tensors(Workspace.scratch(spark, data_dir))


def next_close_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scaled indicator windows labelled with a future close, split into training and validation sets."""
    indicators_df = features.build_extended_features(_read_bars(spark, data_dir))
    return next_close.build_next_close_windows(
        next_close.split_and_label(indicators_df)
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label mean and standard deviation per split, to detect distribution shift before training."""
    closes_df = features.build_extended_closes(_read_bars(spark, data_dir))
    return next_close.summarise_label_distribution(
        next_close.split_and_label(closes_df)
    )
