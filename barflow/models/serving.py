"""Load saved linear models and apply them to the processed table. See ``kinds`` for serving models of any kind."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from barflow.functions.literals import literal, is_in
from barflow.functions.numbers import as_double_array, is_finite, population_std
from barflow.functions.series import DAILY
from barflow.models.arrays import ddl_to_arrow_schema, columns_to_matrix
from barflow.models.linear import row_weights_expr
from barflow.operators.frames import (
    with_columns,
    with_columns_no_pushdown,
    disable_broadcast,
    require_columns,
    repartition_by_keys,
    aggregate_by,
)
from barflow.operators.registry import model_versions, resolve_aliases
from barflow.operators.skew import find_hot_keys
from barflow.settings import ALL_FEATURES, FORECAST_COLUMNS, TARGETS
from barflow.sources.schemas import describe_schema, double_columns_ddl

# Default model kind for runs that do not specify one.
LINEAR = "linear"
# To limit skew, a symbol with many versions is scored in shards of this many versions.
VERSIONS_PER_TASK = 32

_HAS_KNOWN_FEATURES = f"forall(bundle.features, name -> {is_in('name', ALL_FEATURES)})"


def _is_valid_array(
    array_expr: str, expected_size: str | int, element_condition: str = "true"
) -> str:
    return f"size({array_expr}) = {expected_size} and forall({array_expr}, x -> {is_finite('x')} and {element_condition})"


_HAS_VALID_SCALERS = " and ".join(
    [
        "bundle.seq_len > 0 and bundle.end_date is not null and size(bundle.features) > 0",
        _HAS_KNOWN_FEATURES,
        _is_valid_array("bundle.feature_mean", "size(bundle.features)"),
        _is_valid_array("bundle.feature_scale", "size(bundle.features)", "x > 0"),
        _is_valid_array("bundle.target_mean", len(TARGETS)),
        _is_valid_array("bundle.target_scale", len(TARGETS), "x > 0"),
    ]
)
_HAS_VALID_WEIGHTS = (
    f"size(bundle.weights) = {len(TARGETS)} and "
    f"forall(bundle.weights, w -> {_is_valid_array('w', 'bigint(bundle.seq_len) * size(bundle.features)')})"
)


def load_bundles(runs_df: DataFrame, any_kind: bool = False) -> DataFrame:
    """Prepare and validate each run's ``bundle``. Invalid bundles are set to null, with the reason in ``fault``.

    A valid bundle has known features, finite values, positive scales and arrays of the expected lengths. Non-linear
    models have no weights; they are accepted if ``any_kind`` is set, and flagged as ``not_linear`` otherwise.
    """
    if "band_weights" in runs_df.columns:
        expanded_weights = row_weights_expr(
            "band_weights", "size(bundle.features)", "bundle.seq_len"
        )
        weights = expr(f"coalesce(bundle.weights, {expanded_weights})")
        runs_df = runs_df.withColumn(
            "bundle", col("bundle").withField("weights", weights)
        ).drop("band_weights")
    is_non_linear = f"kind <> '{LINEAR}'" if "kind" in runs_df.columns else "false"
    fault_expr = f"""case when {is_non_linear} and not {any_kind} then 'not_linear'
        when {_HAS_VALID_SCALERS} and ({is_non_linear} or {_HAS_VALID_WEIGHTS}) then null
        when not {_HAS_KNOWN_FEATURES} then 'unknown_feature' else 'unusable' end"""
    return with_columns(
        with_columns_no_pushdown(runs_df, fault=fault_expr),
        bundle="if(fault is null, bundle, null)",
    )


def _join_runs(versions_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    version_keys_df = versions_df.select("symbol", "version", "run_id")
    return load_bundles(
        version_keys_df.join(
            disable_broadcast(runs_df.drop("symbol")), "run_id", "left"
        )
    )


def get_models_by_alias(
    log: DataFrame, runs_df: DataFrame, alias: str = "production"
) -> DataFrame:
    """Resolve ``alias`` to a ``version`` for each symbol and join its run, validated by ``load_bundles``."""
    return _join_runs(resolve_aliases(log, [alias]), runs_df)


def apply_bundle(bundle: pa.StructScalar, history: pa.Table) -> np.ndarray:
    """Return forecasts for the window ending at each row, or NaN if the window is incomplete or contains a null."""
    feature_mean, feature_scale, target_mean, target_scale = (
        bundle[name].values.to_numpy()
        for name in ("feature_mean", "feature_scale", "target_mean", "target_scale")
    )
    seq_len = bundle["seq_len"].as_py()
    forecasts = np.full((len(history), len(TARGETS)), np.nan)
    if len(history) >= seq_len:
        scaled_features = (
            columns_to_matrix(history, bundle["features"].as_py()) - feature_mean
        ) / feature_scale
        weights = (
            bundle["weights"]
            .values.flatten()
            .to_numpy()
            .reshape(len(TARGETS), seq_len, -1)
        )
        # Compute one matrix product per time step on a shifted view, to avoid copying the windows.
        shifted_views = np.lib.stride_tricks.sliding_window_view(
            scaled_features, len(history) - seq_len + 1, axis=0
        )
        forecasts[seq_len - 1 :] = (
            target_mean
            + target_scale * (weights.swapaxes(0, 1) @ shifted_views).sum(axis=0).T
        )
    return forecasts


def forecast(
    processed_df: DataFrame,
    models_df: DataFrame,
    carry: Sequence[str] = (),
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Score every complete window of a symbol with each of its models that has a bundle.

    The result contains the model ``version``, the window's end ``date``, an ``after_training`` flag,
    the ``FORECAST_COLUMNS`` and the passthrough columns listed in ``carry``.
    """
    require_columns(processed_df, ALL_FEATURES)
    passthrough_columns = ["symbol", "date", *carry]
    schema = f"{processed_df.select(*passthrough_columns).schema.toDDL()}, version bigint, after_training boolean, {double_columns_ddl(FORECAST_COLUMNS)}"
    empty_table = ddl_to_arrow_schema(schema).empty_table()

    def score_group(history: pa.Table, versions: pa.Table) -> pa.Table:
        history = history.sort_by("date")
        results = [empty_table]
        for version, bundle in zip(
            versions["version"], versions["bundle"], strict=True
        ):
            if bundle.is_valid:
                forecasts = apply_bundle(bundle, history)
                after_training = history["date"].to_numpy() > np.datetime64(
                    bundle["end_date"].value, "D"
                )
                columns = [
                    *history.select(passthrough_columns).columns,
                    pa.repeat(version, len(history)),
                    after_training,
                    *forecasts.T,
                ]
                results.append(
                    pa.table(columns, schema=empty_table.schema).filter(
                        ~np.isnan(forecasts[:, 0])
                    )
                )
        return pa.concat_tables(results)

    grouped_histories = processed_df.select(
        *dict.fromkeys([*keys, *passthrough_columns, *ALL_FEATURES])
    ).groupBy(*keys)
    return grouped_histories.cogroup(
        models_df.select(*keys, "version", "bundle").groupBy(*keys)
    ).applyInArrow(score_group, schema)


def forecast_since_training(
    processed_df: DataFrame, models_df: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Run ``forecast`` for the dates after each model's training period, using only the rows those windows need.

    Expects one model per symbol.
    """
    valid_models_df = models_df.filter("bundle is not null").select(
        "symbol", "bundle.end_date", "bundle.seq_len"
    )
    rows_since_training = (
        f"{DAILY.position()} - {DAILY.overall('count_if(date <= end_date)')}"
    )
    recent_df = with_columns(
        processed_df.join(valid_models_df, "symbol"), since=rows_since_training
    ).filter("since > 1 - seq_len")
    return forecast(recent_df, models_df, carry)


def score_history(
    processed_df: DataFrame,
    log: DataFrame,
    runs_df: DataFrame,
    versions_per_task: int = VERSIONS_PER_TASK,
) -> DataFrame:
    """Score each symbol's full history with every registered version of its model.

    If a symbol has more than ``versions_per_task`` versions, versions are sharded across tasks and the
    history is replicated to each shard.
    """
    registrations_df = log.filter("action = 'register'")
    models_df = _join_runs(model_versions(log), runs_df)
    keys = ["symbol"]
    if find_hot_keys(registrations_df, keys, versions_per_task) is not None:
        shard_expr = f"version div {versions_per_task}"
        keys = ["symbol", "share"]
        models_df = with_columns(models_df, share=shard_expr)
        processed_df = repartition_by_keys(
            processed_df.join(
                with_columns(registrations_df, share=shard_expr)
                .select(*keys)
                .distinct(),
                "symbol",
            ),
            *keys,
        )
    return forecast(processed_df, models_df, keys=keys).select(
        "symbol", "version", "date", "after_training", *FORECAST_COLUMNS
    )


def _join_scaled_inputs(
    models_df: DataFrame, processed_df: DataFrame, condition: str, how: str
) -> DataFrame:
    """Join each model to its symbol's rows that match ``condition``, adding ``scaled`` features in model order."""
    require_columns(processed_df, ALL_FEATURES)
    inputs_df = processed_df.selectExpr(
        "symbol as row_symbol",
        "date",
        f"{DAILY.from_end()} as from_end",
        f"{as_double_array(ALL_FEATURES)} as inputs",
    )
    feature_indices = f"transform(bundle.features, name -> int(array_position({literal(ALL_FEATURES)}, name)) - 1)"
    joined_df = with_columns(models_df, slots=feature_indices).join(
        disable_broadcast(inputs_df), expr(f"symbol = row_symbol and {condition}"), how
    )
    scaled_expr = "transform(slots, (slot, i) -> (inputs[slot] - bundle.feature_mean[i]) / bundle.feature_scale[i])"
    return with_columns(joined_df, scaled=scaled_expr)


def forecast_latest(
    instruments_df: DataFrame, processed_df: DataFrame, models_df: DataFrame
) -> DataFrame:
    """Forecast from each instrument's latest window. If the forecasts are null, ``status`` gives the reason."""
    instrument_models_df = instruments_df.select("symbol").join(
        disable_broadcast(models_df), "symbol", "left"
    )
    inputs_df = _join_scaled_inputs(
        instrument_models_df,
        processed_df,
        "from_end <= coalesce(bundle.seq_len, 1)",
        "left",
    )
    forecasts_df = aggregate_by(
        with_columns(
            inputs_df,
            **{
                target: _row_contribution_expr(f"bundle.weights[{i}]")
                for i, target in enumerate(TARGETS)
            },
        ),
        ["symbol", "version"],
        date="max(date)",
        status=f"""case
            when version is null then 'no_model'
            when max(bundle.seq_len) is null then 'unusable'
            when count(date) < max(bundle.seq_len) then 'short_history'
            when count({TARGETS[0]}) < max(bundle.seq_len) then 'null_feature'
            else 'ok' end""",
        **{
            target: f"max(bundle.target_mean[{i}]) + max(bundle.target_scale[{i}]) * sum({target})"
            for i, target in enumerate(TARGETS)
        },
    )
    return with_columns(
        forecasts_df,
        **{target: f"if(status = 'ok', {target}, null)" for target in TARGETS},
    )


def _row_contribution_expr(weights_expr: str) -> str:
    """Return SQL for one row's contribution to the latest window's scaled forecast; null if any feature is null."""
    row_weights = f"slice({weights_expr}, int(bundle.seq_len - from_end) * size(scaled) + 1, size(scaled))"
    return f"aggregate(zip_with(scaled, {row_weights}, (x, w) -> x * w), 0D, (total, term) -> total + term)"


def compute_feature_drift(processed_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Compute statistics per model and feature for post-training values, standardised by the model's own scaler."""
    inputs_df = _join_scaled_inputs(
        models_df, processed_df, "date > bundle.end_date", "inner"
    )
    values_df = inputs_df.selectExpr(
        "symbol",
        "version",
        "bundle.features as names",
        "posexplode(scaled) as (index, value)",
    )
    return aggregate_by(
        with_columns(
            values_df.filter("value is not null"),
            position="index + 1",
            feature="names[index]",
        ),
        ["symbol", "position", "feature", "version"],
        samples="count(*)",
        mean_scaled="avg(value)",
        std_scaled=population_std("value"),
        max_abs_scaled="max(abs(value))",
    )


def find_unservable_symbols(processed_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Return symbols that have bars but no model, or whose model is invalid, with the reason in ``fault``."""
    faults_df = models_df.select("symbol", "version", "fault")
    symbols_df = (
        processed_df.select("symbol").distinct().join(faults_df, "symbol", "full")
    )
    return with_columns(
        symbols_df, fault="if(version is null, 'no_model', fault)"
    ).filter("fault is not null")


def get_model_signatures(
    log: DataFrame, runs_df: DataFrame, processed_schema: StructType
) -> DataFrame:
    """Return each registered version's input and output columns, with their types in ``processed_schema``.

    The type is null for an input missing from the processed table, which exposes the mismatch before a forecast fails.
    """
    type_entries = ", ".join(
        f"'{name}', '{type_name}'"
        for name, type_name in describe_schema(processed_schema).items()
    )
    run_features_df = runs_df.select("run_id", "bundle.features").filter(
        "features is not null"
    )
    roles_df = (
        model_versions(log)
        .join(run_features_df, "run_id")
        .selectExpr(
            "symbol",
            "version",
            f"explode(map('input', features, 'output', {literal(TARGETS)})) as (role, names)",
        )
    )
    return roles_df.selectExpr(
        "symbol", "version", "role", "posexplode(names) as (index, name)"
    ).selectExpr(
        "symbol",
        "version",
        "role",
        "index + 1 as position",
        "name",
        f"map({type_entries})[name] as type",
    )
