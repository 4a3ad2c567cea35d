"""Tests that training and evaluating boosted trees avoids recomputing the results of earlier passes."""

import numpy as np
import pytest

from barflow.functions.numbers import as_double_array
from barflow.models import boosted, kinds
from barflow.models.boosted import BoostingParams
from barflow.models.windows import training_set
from barflow.operators.sequences import split_recent_history
from barflow.settings import FORECAST_COLUMNS
from tests.builders import column, make_nonlinear_df
from tests.compare import assert_same_rows


@pytest.fixture
def calls(monkeypatch):
    """Return a helper that spies on a module function and returns a list recording ``capture(*args)`` for each call."""

    def spy(module, name, capture=lambda *args: None):
        recorded, original = [], getattr(module, name)
        monkeypatch.setattr(
            module,
            name,
            lambda *args: recorded.append(capture(*args)) or original(*args),
        )
        return recorded

    return spy


def test_each_pass_applies_only_recent_trees_without_changing_model(
    spark, calls, monkeypatch
):
    tree_counts = calls(
        boosted,
        "_error_sums",
        lambda batches, bins, ensembles, nodes: len(ensembles[0]),
    )
    with training_set(
        split_recent_history(make_nonlinear_df(spark, "AB", 300)), 2
    ) as data:
        incremental_model = boosted.fit_trees(data.stretches, BoostingParams(18, 1))
        assert max(tree_counts) < 8
        monkeypatch.setattr(boosted, "_TREES_PER_RENEWAL", 18)
        baseline_model = boosted.fit_trees(data.stretches, BoostingParams(18, 1))
        assert_same_rows(
            *(
                boosted.score_windows(model, data.stretches)
                for model in (incremental_model, baseline_model)
            )
        )


def test_large_nodes_aggregate_by_feature_pair_with_correct_histograms(calls):
    rng = np.random.default_rng(0)
    seq_len = 3
    num_windows = 20_000
    bin_indices = rng.integers(0, 32, (16, num_windows + seq_len - 1), np.uint8)
    residuals = rng.normal(size=(3, num_windows))
    residuals[:, ::7] = np.nan
    bins = boosted._Bins(
        [np.arange(32.0)] * 16, np.tile(np.arange(32, dtype=np.uint8), (seq_len, 16, 1))
    )
    values = np.vstack(
        [bin_indices[:, offset : offset + num_windows] for offset in range(seq_len)]
    )
    node_masks = {
        (0, ()): True,
        (1, ((17, 0.0, True),)): values[17] <= 0,
        (2, ((40, 9.0, False),)): values[40] > 9,
    }
    pairwise_calls = calls(boosted, "_sums_by_pair")
    histograms = boosted._compute_node_histograms(
        boosted._BinnedBatch(bin_indices, residuals), bins, list(node_masks)
    )
    for ((horizon, _), mask), histogram in zip(
        node_masks.items(), histograms, strict=True
    ):
        mask = mask & ~np.isnan(residuals[0])
        expected = [
            (values[:, mask] <= bin_index) @ (residuals[horizon, mask] + 1j)
            for bin_index in range(32)
        ]
        np.testing.assert_allclose(
            histogram.reshape(-1, 32), np.transpose(expected), rtol=1e-12
        )
    assert len(pairwise_calls) == 2 * 8


def test_inference_skips_vector_conversion_and_matches_pipeline_transform(
    spark, monkeypatch
):
    with training_set(
        split_recent_history(make_nonlinear_df(spark, "AB", 200)), 2
    ) as data:
        pipeline = boosted.fit_trees(data.stretches, BoostingParams(2, 2))
        expected = pipeline.transform(
            data.windows.withColumn("features", kinds.array_to_vector("inputs"))
        )
        monkeypatch.delattr(kinds, "array_to_vector")
        actual = kinds.apply_pipeline(pipeline, data.windows)
        assert_same_rows(
            actual,
            expected.selectExpr(
                *data.windows.columns, f"{as_double_array(FORECAST_COLUMNS)} as outputs"
            ),
        )
