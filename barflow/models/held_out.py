"""Evaluate saved models of any kind on the test windows that training on the latest data would hold out."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from barflow.functions.horizons import explode_horizons
from barflow.functions.numbers import as_double_array
from barflow.models.kinds import ModelFlavor, forecast_all
from barflow.models.windows import compute_fit_scores
from barflow.operators.frames import drop_null_rows, with_columns, aggregate_by
from barflow.operators.registry import VERSION_KEY
from barflow.operators.scaling import fit_scalers
from barflow.settings import ALL_FEATURES, FORECAST_COLUMNS, TARGETS, WEIGHT_DECAY


def evaluate(
    split_df: DataFrame, models: DataFrame, kinds: Mapping[str, ModelFlavor]
) -> DataFrame:
    """Evaluate one model per symbol from ``resolve_served_models``, as ``per_symbol.evaluate`` does for linear models.

    Each model forecasts with its own scalers. Its loss is normalised by the variance of the training rows in
    ``split_df``, so it is comparable across model ages and kinds. A symbol needs training rows and a test window.
    """
    periods_df = aggregate_by(
        split_df,
        ["symbol"],
        start_date="min(date)",
        end_date="max(date) filter (where side = 'train')",
        fingerprint=f"bit_xor(xxhash64(date, {', '.join((*ALL_FEATURES, *TARGETS))}))",
    )
    fit_fields = f"{WEIGHT_DECAY}D as weight_decay, start_date, fingerprint, version as source_version, test as incumbent"
    scores_df = _compute_test_scores(split_df, models, kinds).join(periods_df, "symbol")
    return scores_df.selectExpr(
        "symbol", "struct(end_date) as bundle", f"struct({fit_fields}) as fit"
    )


def compute_feature_ablation(
    split_df: DataFrame, models: DataFrame, kinds: Mapping[str, ModelFlavor]
) -> DataFrame:
    """Return the ``test_loss`` from ``evaluate`` and the ablated ``blind_loss`` for each model, feature and target.

    The model is not retrained. The feature is replaced with the model's training mean in every row of a window.
    """
    # Each trial is served as a separate version; trial 0 is the unablated baseline. An infinite scale zeroes a feature.
    trials_df = with_columns(
        models.filter("fault is null"),
        trial="explode(sequence(0L, size(bundle.features)))",
    )
    scales_expr = "transform(bundle.feature_scale, (scale, i) -> if(i + 1 = trial, double('inf'), scale))"
    ablated_df = with_columns(trials_df, version="trial", scales=scales_expr)
    ablated_df = ablated_df.withColumn(
        "bundle", ablated_df.bundle.withField("feature_scale", ablated_df.scales)
    )
    scores_df = _compute_test_scores(
        split_df, ablated_df.select(models.columns), kinds
    ).withColumnRenamed("version", "trial")
    scores_df = with_columns(
        scores_df,
        whole="max(if(trial = 0, test.loss, null)) over (partition by symbol)",
    ).filter("trial > 0")
    feature_names_df = trials_df.selectExpr(
        *VERSION_KEY, "kind", "trial", "get(bundle.features, int(trial) - 1) as feature"
    )
    losses_expr = explode_horizons(
        target="'return_{k}'", test_loss="whole[{i}]", blind_loss="test.loss[{i}]"
    )
    return scores_df.join(feature_names_df, ["symbol", "trial"]).selectExpr(
        *VERSION_KEY,
        "kind",
        "int(trial) as position",
        "feature",
        "test.windows",
        losses_expr,
    )


def _compute_test_scores(
    split_df: DataFrame, models: DataFrame, kinds: Mapping[str, ModelFlavor]
) -> DataFrame:
    """Compute each version's ``test`` scores over the windows whose forecasts are all finite."""
    test_df = split_df.filter("side = 'test'").select(
        "symbol", "date", *ALL_FEATURES, *TARGETS
    )
    target_scales_df = fit_scalers(split_df, ALL_FEATURES, TARGETS).select(
        "symbol", "target_scale"
    )
    outputs, labels = (
        as_double_array(f"{name} / target_scale[{i}]" for i, name in enumerate(names))
        for names in (FORECAST_COLUMNS, TARGETS)
    )
    forecasts_df = drop_null_rows(
        forecast_all(test_df, models, kinds), FORECAST_COLUMNS
    ).join(target_scales_df, "symbol")
    scores_df = compute_fit_scores(
        with_columns(forecasts_df, side="'test'", outputs=outputs, labels=labels),
        VERSION_KEY,
    )
    return scores_df.select(*VERSION_KEY, "test")
