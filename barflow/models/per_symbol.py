"""One return forecaster per symbol and setting.

A symbol's training period is a few hundred rows, so one task fits all of its models, and the cluster
works on many symbols at once.
"""

import zlib
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from barflow.functions.horizons import horizon_weights
from barflow.models import linear
from barflow.models.arrays import ddl_to_arrow_schema, columns_to_matrix
from barflow.models.serving import apply_bundle
from barflow.operators.frames import repartition_by_keys
from barflow.operators.run_settings import parse_run_params
from barflow.settings import ALL_FEATURES, TARGETS, WEIGHT_DECAY
from barflow.sources.schemas import MODEL_BUNDLE_TYPE
from barflow.sources.stored_table import partition_by_bucket

# Settings that a retrained run takes over from its source without using them.
INHERITED_PARAM_TYPES = {
    "projection_size": "int",
    "hidden_size": "int",
    "num_layers": "int",
    "num_epochs": "int",
    "lr": "double",
}

# Per target: the squared error in units of the training rows' variance, the absolute error as a plain
# return, and the direction accuracy.
_SCORES_TYPE = "struct<windows: bigint, loss: array<double>, mae: array<double>, direction: array<double>>"
FIT_SUMMARY_TYPE = (
    "struct<weight_decay: double, start_date: date, fingerprint: bigint, source_version: bigint, "
    "label_variance: array<double>, baseline_loss: array<double>, "
    f"train: struct<windows: bigint, loss: array<double>>, test: {_SCORES_TYPE}, incumbent: {_SCORES_TYPE}>"
)
_FITS_SCHEMA = (
    f"symbol string, bundle {MODEL_BUNDLE_TYPE}, band_weights array<array<double>>, fit {FIT_SUMMARY_TYPE}, "
    f"inherited struct<{', '.join(f'{name}: {kind}' for name, kind in INHERITED_PARAM_TYPES.items())}>"
)

_COLUMNS = (*ALL_FEATURES, *TARGETS)
_FEATURE_SLICE = slice(0, len(ALL_FEATURES))
_TARGET_SLICE = slice(len(ALL_FEATURES), None)
# Where ``linear.band_means`` puts each band and feature.
_INPUT_INDICES = np.arange(linear.BANDS * len(ALL_FEATURES)).reshape(linear.BANDS, -1)


def fit_grid(
    rows: DataFrame,
    feature_sets: Sequence[Sequence[str]],
    seq_lens: Sequence[int],
    decays: Sequence[float],
    test_rows: int,
) -> DataFrame:
    """Fit every combination of settings that has training windows, for every symbol of the processed ``rows``.

    Each feature set drops the rows with a null in its own columns, and then holds out the last
    ``test_rows``. Sets that keep the same rows share their scaling and sums of products.
    """
    schema = ddl_to_arrow_schema(_FITS_SCHEMA)

    def fit(history: pa.Table) -> pa.Table:
        history = history.sort_by("date")
        missing = np.isnan(columns_to_matrix(history, _COLUMNS))
        sets_by_rows, fits = {}, []
        for features in feature_sets:
            kept = ~missing[:, _get_column_indices((*features, *TARGETS))].any(axis=1)
            sets_by_rows.setdefault(kept.tobytes(), (kept, []))[1].append(features)
        for kept, sets in sets_by_rows.values():
            train_rows = int(kept.sum()) - test_rows
            for seq_len in (length for length in seq_lens if length <= train_rows):
                windows = _ScaledWindows(history.filter(kept), train_rows, seq_len)
                fits += windows.fit(sets, decays)
        return pa.Table.from_pylist(fits, schema)

    return (
        rows.select("symbol", "date", *_COLUMNS)
        .groupBy("symbol")
        .applyInArrow(fit, _FITS_SCHEMA)
    )


def select_source_models(models: DataFrame) -> DataFrame:
    """Of ``aliased_models``, what retraining needs: the bundle and the run's other settings."""
    return repartition_by_keys(parse_run_params(models), "symbol").selectExpr(
        "symbol",
        "version",
        "bundle",
        f"if(weight_decay between 0 and 1, weight_decay, {WEIGHT_DECAY}D) as weight_decay",
        f"struct({', '.join(INHERITED_PARAM_TYPES)}) as inherited",
    )


def filter_retraining_rows(processed: DataFrame, sources: DataFrame) -> DataFrame:
    """The processed rows in which all returns and the features of the symbol's model are known."""
    used = sources.selectExpr("symbol", "bundle.features as used")
    known = [f"{name} is not null" for name in ("used", *TARGETS)]
    known += [
        f"({name} is not null or not array_contains(used, '{name}'))"
        for name in ALL_FEATURES
    ]
    # Symbols without a usable model are dropped ahead of the shuffle. Their buckets bound what is broadcast.
    bucket = partition_by_bucket("symbol", 1 << 23)
    wanted = (
        used.filter("used is not null").selectExpr(f"{bucket} as wanted").distinct()
    )
    rows = processed.join(broadcast(wanted), expr(f"{bucket} = wanted"), "left_semi")
    return rows.join(used, "symbol").filter(" and ".join(known)).drop("used")


def refit(split: DataFrame, sources: DataFrame) -> DataFrame:
    """Fit each symbol's model anew, with the same settings, on the ``train`` side of ``rows_for_sources``.

    If there are test windows, the old model is scored on them too, as the ``incumbent``.
    """
    schema = ddl_to_arrow_schema(_FITS_SCHEMA)

    def fit(history: pa.Table, source: pa.Table) -> pa.Table:
        train_rows = history["side"].to_pylist().count("train")
        if not train_rows or train_rows < source["bundle"][0]["seq_len"].as_py():
            return schema.empty_table()
        history = history.sort_by("date")
        bundle = source["bundle"][0]
        (settings,) = source.drop_columns("bundle").to_pylist()
        windows = _ScaledWindows(history, train_rows, bundle["seq_len"].as_py())
        (model,) = windows.fit([bundle["features"].as_py()], [settings["weight_decay"]])
        model["inherited"] = settings["inherited"]
        model["fit"] |= {
            "source_version": settings["version"],
            "incumbent": windows.score_saved(bundle),
        }
        return pa.Table.from_pylist([model], schema)

    return _cogroup_with_sources(split, sources, fit)


def evaluate(split: DataFrame, sources: DataFrame) -> DataFrame:
    """``refit`` without the fit: just the training period and the ``incumbent``, where there are test windows."""
    schema = ddl_to_arrow_schema(_FITS_SCHEMA)

    def score(history: pa.Table, source: pa.Table) -> pa.Table:
        train_rows = history["side"].to_pylist().count("train")
        if not train_rows:
            return schema.empty_table()
        (settings,) = source.drop_columns("bundle").to_pylist()
        bundle = source["bundle"][0]
        sides = _TrainTestSplit(
            history.sort_by("date"), train_rows, bundle["seq_len"].as_py()
        )
        features = bundle["features"].as_py()
        fit = sides.summary(features) | {"incumbent": sides.score_saved(bundle)}
        fit |= {
            "weight_decay": settings["weight_decay"],
            "source_version": settings["version"],
        }
        row = {"symbol": sides.symbol, "bundle": sides.bundle(features), "fit": fit}
        return pa.Table.from_pylist([row], schema)

    return _cogroup_with_sources(split, sources, score).filter(
        "fit.incumbent is not null"
    )


def _cogroup_with_sources(
    split: DataFrame, sources: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table]
) -> DataFrame:
    histories = split.select("symbol", "date", "side", *_COLUMNS).groupBy("symbol")
    return histories.cogroup(sources.groupBy("symbol")).applyInArrow(work, _FITS_SCHEMA)


def _get_column_indices(names: Sequence[str]) -> np.ndarray:
    return np.array([_COLUMNS.index(name) for name in names])


class _TrainTestSplit:
    """One symbol's training period with its scalers, and the test windows that forecasts are scored on."""

    def __init__(self, rows: pa.Table, train_rows: int, seq_len: int):
        self.symbol = rows["symbol"][0].as_py()
        self.test_rows = rows[train_rows:]
        self.seq_len = seq_len
        self.start_date = rows["date"][0].as_py()
        self.end_date = rows["date"][train_rows - 1].as_py()
        values = columns_to_matrix(rows, _COLUMNS)
        self.checksums = np.array([zlib.crc32(column.tobytes()) for column in values.T])
        self.mean, self.scale = linear.fit_scaler(values[:train_rows])
        self.values = values
        self.test_labels = values[train_rows + seq_len - 1 :, _TARGET_SLICE].T

    def score_saved(self, bundle: pa.StructScalar) -> dict | None:
        """The scores of a saved model, with its own scalers, on the test windows."""
        return self._scores(
            apply_bundle(bundle, self.test_rows)[self.seq_len - 1 :].T[None]
        )[0]

    def bundle(self, features: Sequence[str]) -> dict:
        slots = _get_column_indices(features)
        return {
            "features": features,
            "seq_len": self.seq_len,
            "end_date": self.end_date,
            "feature_mean": self.mean[slots],
            "feature_scale": self.scale[slots],
            "target_mean": self.mean[_TARGET_SLICE],
            "target_scale": self.scale[_TARGET_SLICE],
        }

    def summary(self, features: Sequence[str]) -> dict:
        fingerprint = zlib.crc32(
            self.checksums[_get_column_indices((*features, *TARGETS))]
        )
        return {"start_date": self.start_date, "fingerprint": fingerprint}

    def _scores(self, forecasts: np.ndarray) -> list[dict | None]:
        """Scores of plain test forecasts, laid out by model, target and window; None without windows."""
        windows = self.test_labels.shape[1]
        if not windows:
            return [None] * len(forecasts)
        errors = forecasts - self.test_labels
        losses = (errors**2).mean(axis=2) / self.scale[_TARGET_SLICE] ** 2
        maes = np.abs(errors).mean(axis=2)
        directions = ((forecasts > 0) == (self.test_labels > 0)).mean(axis=2)
        return [
            {"windows": windows, "loss": loss, "mae": mae, "direction": direction}
            for loss, mae, direction in zip(losses, maes, directions, strict=True)
        ]


class _ScaledWindows(_TrainTestSplit):
    """The scaled windows of both sides, over all features at once."""

    def __init__(self, rows: pa.Table, train_rows: int, seq_len: int):
        super().__init__(rows, train_rows, seq_len)
        # Only the features that a model does not use can be NaN.
        train, test = np.split(
            np.nan_to_num((self.values - self.mean) / self.scale), [train_rows]
        )
        self.moments = linear.moments(
            linear.compute_band_means(train[:, _FEATURE_SLICE], seq_len),
            train[seq_len - 1 :, _TARGET_SLICE],
        )
        self.label_variance = self.values[seq_len - 1 : train_rows, _TARGET_SLICE].var(
            axis=0
        )
        self.test_inputs = linear.compute_band_means(test[:, _FEATURE_SLICE], seq_len)

    def fit(
        self, feature_sets: Sequence[Sequence[str]], decays: Sequence[float]
    ) -> list[dict]:
        """One fitted and scored model per feature set and decay."""
        loss_weights = np.array([horizon_weights(decay) for decay in decays])
        # With zeros for the inputs that a model does not use, all models are scored in one go.
        padded = np.zeros((len(feature_sets), *loss_weights.shape, _INPUT_INDICES.size))
        baseline = linear.compute_mse(self.moments, padded[0, 0])
        models = []
        for features, own in zip(feature_sets, padded, strict=True):
            used = _INPUT_INDICES[:, _get_column_indices(features)].ravel()
            weights = linear.solve_ridge(self.moments, loss_weights, used)
            np.add.at(own, (..., used), weights)
            bundle = self.bundle(features)
            summary = self.summary(features) | {
                "label_variance": self.label_variance,
                "baseline_loss": baseline,
            }
            for decay, band_weights in zip(decays, weights, strict=True):
                fit = summary | {"weight_decay": decay}
                models.append(
                    {
                        "symbol": self.symbol,
                        "bundle": bundle,
                        "band_weights": list(band_weights),
                        "fit": fit,
                    }
                )
        padded = np.concatenate(padded)
        tests = self._scores(
            self.mean[_TARGET_SLICE, None]
            + self.scale[_TARGET_SLICE, None] * (padded @ self.test_inputs.T)
        )
        for model, loss, test in zip(
            models, linear.compute_mse(self.moments, padded), tests, strict=True
        ):
            model["fit"] |= {
                "train": {
                    "windows": linear.get_window_count(self.moments),
                    "loss": loss,
                },
                "test": test,
            }
        return models
