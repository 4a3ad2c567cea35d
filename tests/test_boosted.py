"""Tests for gradient-boosted trees trained on full windows and their hyperparameter search."""

import json
import shutil
from pathlib import Path

import numpy as np
import pytest
from barflow.jobs import training
from barflow.jobs.promotion import promote_challengers
from barflow.models import boosted
from barflow.models.boosted import BoostingParams, build_boosting_grid
from barflow.models.kinds import apply_pipeline
from barflow.models.windows import training_set
from barflow.operators import registry
from barflow.operators.sequences import split_recent_history
from tests.builders import column, make_nonlinear_df
from tests.compare import assert_same_rows

SMALL_BOOSTING_CONFIG = BoostingParams(trees=3, max_depth=3, min_leaf_windows=10)


@pytest.fixture
def curved(spark, workspace):
    workspace.processed.replace(make_nonlinear_df(spark, "ABC", 400))
    return workspace


def test_truncated_ensemble_matches_fit_with_fewer_trees(spark, curved):
    with training_set(split_recent_history(curved.processed.read()), 2) as data:
        truncated_model = boosted.truncate_ensembles(
            spark, boosted.fit_trees(data.windows, BoostingParams(trees=4)), 2
        )
        models = truncated_model, boosted.fit_trees(
            data.windows, BoostingParams(trees=2)
        )
        assert_same_rows(
            *(
                apply_pipeline(model, data.windows).select("symbol", "date", "outputs")
                for model in models
            )
        )


def test_default_grid_has_all_combinations_and_params_are_validated():
    assert len(set(build_boosting_grid())) == 18
    with pytest.raises(ValueError, match="learning rate"):
        BoostingParams(learning_rate=0)
