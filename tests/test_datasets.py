"""Tests for train/test splits, scalers and window exports."""

import json

import pytest

from barflow.functions.numbers import as_double_array
from barflow.jobs.process import export_tensors, scalers_table
from barflow.operators import features, scaling, sequences, splits
from barflow.settings import ALL_FEATURES, BASE_FEATURES, TARGETS
from barflow.sources.inputs import InputReader
from barflow.workspace import Workspace
from tests.builders import bars, column, create_input_df, to_sorted_tuples
from tests.compare import assert_same_rows


def training_rows(split_df) -> int:
    return split_df.filter("side = 'train'").count()


@pytest.mark.parametrize(
    ("rows", "share", "expected"),
    [(1, 0.2, 0), (5, 0.2, 4), (90, 0.7, 27), (3, 0, 3), (3, 1, 0)],
)
def test_ratio_split_is_exact_at_boundary(spark, rows, share, expected):
    assert (
        training_rows(
            splits.split_by_ratio(
                create_input_df(spark, "daily_bars", bars("A", [1.0] * rows)), share
            )
        )
        == expected
    )


@pytest.mark.parametrize("share", [1.5, -0.1, "0.5", None, True, float("nan")])
def test_invalid_test_fraction_warns_and_uses_default(spark, caplog, share):
    assert (
        training_rows(
            splits.split_by_ratio(
                create_input_df(spark, "daily_bars", bars("A", [1.0] * 10)), share
            )
        )
        == 8
    )
    assert "not a fraction" in caplog.text


@pytest.mark.parametrize("size", [0.2, "14", None])
def test_invalid_test_size_warns_and_uses_default(spark, caplog, size):
    assert (
        training_rows(
            splits.split_by_period(
                create_input_df(spark, "daily_bars", bars("A", [1.0] * 80)), size
            )
        )
        == 6
    )
    assert "not an integer" in caplog.text


def test_purging_drops_training_rows_adjacent_to_test_period(spark):
    df = create_input_df(spark, "daily_bars", bars("A", [1.0, 2.0, 3.0, 4.0, 5.0]))
    split_df = splits.split_by_period(df, test_size=1, warm_up=1, purge=2)
    assert to_sorted_tuples(split_df, "close", "side") == [
        (1.0, "train"),
        (4.0, "test"),
        (5.0, "test"),
    ]


def test_scaler_fits_on_training_rows_and_only_centres_constant_features(spark):
    df = create_input_df(
        spark,
        "daily_bars",
        bars("A", [1.0, 3.0, 100.0]) + bars("FLAT", [0.1] * 7 + [0.6] * 3),
    )
    scaled_df = scaling.standardise(
        splits.split_by_ratio(df, 0.3), ["close"]
    ).selectExpr("*", "features[0] as x")
    assert column(scaled_df, "x", "symbol", "date") == pytest.approx(
        [-1, 1, 98, *[0] * 7, *[0.5] * 3]
    )


def test_saved_scalers_match_standardise_and_are_invertible(spark, awkward, workspace):
    split_df = splits.split_by_period(
        features.build_complete_labelled_bars(
            InputReader(spark, awkward).read("daily_bars")
        )
    )
    scalers_table(workspace, "base").replace(
        scaling.fit_scalers(split_df, BASE_FEATURES, TARGETS)
    )
    scalers_df = scalers_table(workspace, "base").read()

    scaled_df = scaling.apply_scalers(split_df, scalers_df, BASE_FEATURES, TARGETS)

    assert_same_rows(scaled_df, scaling.standardise(split_df, BASE_FEATURES, TARGETS))
    assert_same_rows(
        scaling.unscale_targets(scaled_df, scalers_df).select(
            "symbol", "date", "targets"
        ),
        scaled_df.selectExpr(
            "symbol", "date", f"{as_double_array(TARGETS)} as targets"
        ),
    )


def test_missing_feature_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="rsi14"):
        sequences.build_latest_windows(
            create_input_df(spark, "daily_bars", []), ["close", "rsi14"], [30]
        )


def test_tensors_are_exported_per_split_with_scalers(spark, awkward, tmp_path):
    workspace = Workspace(spark, awkward, tmp_path)
    export_tensors(workspace, seq_len=5)
    for split in ("train", "test"):
        windows_df = spark.read.parquet(str(tmp_path / "tensors" / split))
        shapes_df = windows_df.selectExpr(
            "side", "size(features) as days", "size(features[0]) as width"
        ).distinct()
        assert to_sorted_tuples(shapes_df, "side", "days", "width") == [(split, 5, 16)]
    assert scalers_table(workspace, "tensors").read().first().feature_names == list(
        ALL_FEATURES
    )


def test_manifest_references_only_latest_export(spark, awkward, tmp_path):
    workspace = Workspace(spark, awkward, tmp_path)
    export_tensors(workspace, seq_len=5)
    latest_df = export_tensors(workspace, seq_len=3)
    manifest = json.loads((tmp_path / "tensors" / "manifest.json").read_text())
    for split in ("train", "test"):
        assert_same_rows(
            spark.read.parquet(manifest[split]), latest_df.filter(f"side = '{split}'")
        )
    assert_same_rows(
        spark.read.parquet(manifest["scalers"]),
        scalers_table(workspace, "tensors").read(),
    )
