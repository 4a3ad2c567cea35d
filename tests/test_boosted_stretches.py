"""Tests that boosted trees train on every value of every window without materialising or shuffling the windows."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor

from barflow.models import boosted
from barflow.models.boosted import BoostingParams
from barflow.models.kinds import apply_pipeline
from barflow.models.windows import training_set
from barflow.operators.frames import with_columns
from barflow.operators.sequences import split_recent_history
from barflow.settings import FORECAST_COLUMNS, SEQ_LEN
from tests.builders import make_nonlinear_df, day
from tests.compare import assert_same_rows


def cached_bytes(spark) -> int:
    return sum(
        rdd_info.memSize() + rdd_info.diskSize()
        for rdd_info in spark.sparkContext._jsc.sc().getRDDStorageInfo()
    )


def test_training_set_caches_each_row_once(spark):
    bytes_before = cached_bytes(spark)
    with training_set(
        split_recent_history(make_nonlinear_df(spark, "ABC", 400)), SEQ_LEN
    ):
        assert cached_bytes(spark) - bytes_before < 3 * 400 * 250


def test_trees_match_spark_ml_trained_on_full_windows(spark):
    params = {
        "maxIter": 3,
        "maxDepth": 3,
        "stepSize": 0.25 / 2,
        "minInstancesPerNode": 20,
    }
    stages = [
        GBTRegressor(labelCol=f"label_{i}", predictionCol=name, **params)
        for i, name in enumerate(FORECAST_COLUMNS)
    ]
    with training_set(
        split_recent_history(make_nonlinear_df(spark, "ABC", 300)), 3
    ) as data:
        train_df = with_columns(
            data.windows.filter("side = 'train'"),
            **{f"label_{i}": f"labels[{i}]" for i in range(3)},
        )
        reference_model = Pipeline(stages=stages).fit(
            train_df.withColumn("features", array_to_vector("inputs"))
        )
        expected = (
            apply_pipeline(reference_model, data.windows).drop("inputs").toArrow()
        )
        model = boosted.fit_trees(data.stretches, BoostingParams(3, 3, 0.25, 20))
        assert_same_rows(boosted.score_windows(model, data.stretches), expected)
        assert_same_rows(apply_pipeline(model, data.windows).drop("inputs"), expected)


def test_windows_with_non_finite_features_or_labels_are_dropped(spark):
    df = with_columns(
        make_nonlinear_df(spark, "ABC", 200),
        atr=f"if(symbol = 'A' and date = '{day(-20)}' or symbol = 'C' and date = '{day(-150)}', double('inf'), atr)",
        return_5=f"if(symbol = 'B' and date = '{day(-9)}', double('inf'), return_5)",
    )
    with training_set(split_recent_history(df), 4) as data:
        model = boosted.fit_trees(
            data.stretches, BoostingParams(2, 2, min_leaf_windows=10)
        )
        scored_df = boosted.score_windows(model, data.stretches)
        assert_same_rows(scored_df, apply_pipeline(model, data.windows).drop("inputs"))
        assert scored_df.count() == 2 * (200 - 2 * 3) - 4 - 1


def test_fit_uses_all_windows_of_many_symbols_regardless_of_partitioning(spark):
    with training_set(
        split_recent_history(
            make_nonlinear_df(spark, [f"S{i}" for i in range(60)], 700)
        ),
        2,
    ) as data:
        train_df = data.stretches.filter("side = 'train'")
        model, single_partition_model = (
            boosted.fit_trees(df, BoostingParams(1, 3))
            for df in (train_df, train_df.coalesce(1))
        )
        grouped_by_leaf = with_columns(
            boosted.score_windows(model, train_df), leaf="outputs[0]", label="labels[0]"
        ).groupBy("leaf")
        leaf_values, label_means = np.transpose(grouped_by_leaf.avg("label").collect())
        assert (
            data.train_windows > 2 * 16_384
            and len(leaf_values) == 8
            and leaf_values == pytest.approx(label_means)
        )
        losses = boosted.compute_staged_losses(model, data.stretches, "test")
        assert losses.max() < 0.2 and losses == pytest.approx(
            boosted.compute_staged_losses(
                single_partition_model, data.stretches, "test"
            )
        )
