"""Serve registered models of any kind.

Each run records its ``kind`` and a ``bundle`` with the symbol's scalers, features and last training date. The bundle
fully defines a linear model. Other kinds are stored at the run's ``artifact`` path, which many symbols share: a Spark
ML pipeline, a single file (``make_predictor_loader``), or a folder with one file per symbol
(``make_per_symbol_loader``). ONNX networks are supported in both of the latter layouts.

To plug in a custom kind, add it to ``KINDS`` when calling a job::

    monitor_models(workspace, today, kinds=KINDS | {"network": make_file_flavor(make_predictor_loader(load_network))})
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, regexp_extract, upper

from barflow.functions.literals import literal, is_in
from barflow.functions.numbers import finite_or_null
from barflow.functions.series import DAILY
from barflow.models import boosted, serving
from barflow.models.arrays import ddl_to_arrow_schema
from barflow.models.onnx_networks import open_network
from barflow.models.windows import add_unscaled_forecasts, build_serving_windows
from barflow.operators.frames import (
    with_columns,
    disable_broadcast,
    aggregate_by,
    union_all,
)
from barflow.operators.registry import VERSION_KEY, resolve_aliases
from barflow.session import materialise, new_scratch_path
from barflow.settings import ALL_FEATURES, FORECAST_COLUMNS, TARGETS
from barflow.sources import files
from barflow.sources.inputs import empty_table
from barflow.sources.schemas import double_columns_ddl

# Maps processed rows and models of one kind to forecasts for all complete windows, in the ``FORECAST_DAYS`` schema.
ModelFlavor = Callable[[DataFrame, DataFrame], DataFrame]
# Adds ``outputs``, the scaled forecast of each horizon, to windows that have scaled ``inputs``.
Scorer = Callable[[DataFrame], DataFrame]
Loader = Callable[[SparkSession, str], Scorer]
# The NumPy equivalent of a scorer, operating on matrices with one row per window.
Predictor = Callable[[np.ndarray], np.ndarray]

FORECAST_DAYS = f"symbol string, version bigint, date date, {double_columns_ddl(TARGETS)}, {double_columns_ddl(FORECAST_COLUMNS)}"
# Model files up to this size are broadcast. Larger files are fetched by each executor.
BROADCAST_BYTES = 64 << 20

_DAY_COLUMNS = (*VERSION_KEY, "date", *TARGETS, *FORECAST_COLUMNS)


def apply_pipeline(pipeline: PipelineModel, windows: DataFrame) -> DataFrame:
    """Add ``outputs`` using a pipeline that reads a ``features`` vector and writes scaled ``FORECAST_COLUMNS``."""
    if [type(stage) for stage in pipeline.stages] == [boosted.BoostedTrees]:
        # Skip the vector conversion, since ``BoostedTrees`` would only convert it back to an array.
        return windows.withColumn("outputs", pipeline.stages[0].outputs(col("inputs")))
    scored_df = pipeline.transform(
        windows.withColumn("features", array_to_vector("inputs"))
    )
    return scored_df.select(*windows.columns, array(*FORECAST_COLUMNS).alias("outputs"))


def spark_pipeline(spark: SparkSession, artifact: str) -> Scorer:
    """Load a scorer from any saved Spark ML pipeline that ``apply_pipeline`` supports. Runs without Python workers."""
    pipeline = PipelineModel.read().session(spark).load(artifact)
    return lambda windows: apply_pipeline(pipeline, windows)


def make_predictor_loader(
    load_predictor: Callable[[bytes], Predictor], broadcast_bytes: int = BROADCAST_BYTES
) -> Loader:
    """Create a loader for single-file models. ``load_predictor`` deserialises the file once per task."""

    def load_scorer(spark: SparkSession, artifact: str) -> Scorer:
        fetch_bytes = _distribute_file(spark, artifact, broadcast_bytes)

        @arrow_udf("array<double>")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            predictor = load_predictor(fetch_bytes())
            for inputs in batches:
                yield _outputs(predictor, inputs)

        # Mark the UDF as nondeterministic so a downstream filter on the forecasts does not evaluate it twice.
        return lambda windows: windows.withColumn(
            "outputs", predict.asNondeterministic()("inputs")
        )

    return load_scorer


def make_per_symbol_loader(load_predictor: Callable[[bytes], Predictor]) -> Loader:
    """Create a loader for a folder of per-symbol models (see ``read_symbol_files``), deserialised by ``load_predictor``.

    Files are neither broadcast nor collected to the driver: each is sent only to the task with its symbol's windows.
    """

    def load_scorer(spark: SparkSession, artifact: str) -> Scorer:
        def score(windows: DataFrame) -> DataFrame:
            schema = f"{windows.drop('inputs').schema.toDDL()}, outputs array<double>"
            empty_result = ddl_to_arrow_schema(schema).empty_table()

            def predict(symbol_windows: pa.Table, model_files: pa.Table) -> pa.Table:
                if not len(symbol_windows):
                    return empty_result
                if len(model_files) != 1:
                    raise ValueError(
                        f"{artifact} must hold one file for {symbol_windows['symbol'][0]}, and not {len(model_files)}."
                    )
                outputs = _outputs(
                    load_predictor(model_files["content"][0].as_py()),
                    symbol_windows["inputs"].combine_chunks(),
                )
                return symbol_windows.drop_columns("inputs").append_column(
                    "outputs", outputs
                )

            files_by_symbol = read_symbol_files(spark, artifact).groupBy("symbol")
            return (
                windows.groupBy("symbol")
                .cogroup(files_by_symbol)
                .applyInArrow(predict, schema)
            )

        return score

    return load_scorer


def read_symbol_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``content`` of each file in ``folder``, parsing ``symbol`` from file names such as ``AAPL.US.onnx``."""
    symbol = upper(regexp_extract("path", r"([^/]*)\.[^./]*$", 1))
    return spark.read.load(folder, "binaryFile").select(
        symbol.alias("symbol"), "content"
    )


def _outputs(predictor: Predictor, inputs: pa.Array) -> pa.Array:
    outputs = np.asarray(
        predictor(inputs.flatten().to_numpy().reshape(len(inputs), -1)), float
    )
    if outputs.shape != (len(inputs), len(TARGETS)):
        raise ValueError(
            f"A model gave forecasts of shape {outputs.shape} for {len(inputs)} windows."
        )
    return pa.FixedSizeListArray.from_arrays(outputs.ravel(), len(TARGETS)).cast(
        pa.list_(pa.float64())
    )


def _distribute_file(
    spark: SparkSession, path: str, broadcast_bytes: int
) -> Callable[[], bytes]:
    """Distribute a file to the executors and return a function that reads its bytes inside a task."""
    if files.size(spark, path) <= broadcast_bytes:
        broadcast_content = spark.sparkContext.broadcast(files.read_bytes(spark, path))
        return lambda: broadcast_content.value
    # SparkFiles identifies files by basename, which two models may share, so copy to a unique name first.
    scratch_path = files.copy(spark, path, new_scratch_path(spark, "predictor"))
    spark.sparkContext.addFile(scratch_path)
    return lambda: Path(SparkFiles.get(Path(scratch_path).name)).read_bytes()


def make_file_flavor(loader: Loader) -> ModelFlavor:
    """Create a model flavor that loads each artifact with ``loader`` once for all the symbols it serves."""

    def forecast(rows: DataFrame, models: DataFrame) -> DataFrame:
        spark, forecast_dfs = rows.sparkSession, []
        for artifact, seq_len in (
            models.select("artifact", "bundle.seq_len").distinct().toLocalIterator()
        ):
            artifact_models = models.filter(
                (col("artifact") == artifact) & (col("bundle.seq_len") == seq_len)
            )
            forecasts_df = add_unscaled_forecasts(
                loader(spark, artifact)(
                    build_serving_windows(rows, artifact_models, seq_len)
                )
            )
            # Materialise the forecasts so this model is released before the next one is loaded.
            forecast_dfs.append(materialise(forecasts_df.select(*_DAY_COLUMNS)))
        return union_all([empty_table(spark, FORECAST_DAYS), *forecast_dfs])

    return forecast


def _forecast_linear(rows: DataFrame, models: DataFrame) -> DataFrame:
    missing_features = {
        name: "double(null)" for name in ALL_FEATURES if name not in rows.columns
    }
    return serving.forecast(
        with_columns(rows, **missing_features), models, carry=TARGETS
    )


KINDS: dict[str, ModelFlavor] = {
    serving.LINEAR: _forecast_linear,
    boosted.KIND: make_file_flavor(spark_pipeline),
    "spark_pipeline": make_file_flavor(spark_pipeline),
    "onnx": make_file_flavor(make_predictor_loader(open_network)),
    "onnx_per_symbol": make_file_flavor(make_per_symbol_loader(open_network)),
}


def resolve_served_models(
    log: DataFrame,
    runs: DataFrame,
    aliases: Sequence[str],
    kinds: Mapping[str, ModelFlavor],
    columns: Sequence[str],
) -> DataFrame:
    """Resolve each symbol and ``alias`` to its ``version``, ``kind``, ``artifact`` and ``bundle``.

    Models that cannot be served from a table with the given ``columns`` get a ``fault``: ``unknown_kind``,
    ``unknown_feature``, ``unusable`` for an invalid bundle, or ``missing_files``.
    """
    aliased_runs = resolve_aliases(log, aliases).join(
        disable_broadcast(runs.drop("symbol")), "run_id", "left"
    )
    models = serving.load_bundles(
        with_columns(aliased_runs, kind=f"coalesce(kind, '{serving.LINEAR}')"),
        any_kind=True,
    )
    models = materialise(
        models.select(
            "symbol", "alias", "version", "kind", "artifact", "bundle", "fault"
        )
    )
    artifacts = models.select("artifact").dropna().distinct().toLocalIterator()
    missing_artifacts = [
        artifact
        for (artifact,) in artifacts
        if not files.exists(log.sparkSession, artifact)
    ]
    return with_columns(
        models,
        fault=f"""case
            when not {is_in("kind", list(kinds))} then 'unknown_kind'
            when fault is not null then fault
            when size(array_except(bundle.features, {literal(columns)})) > 0 then 'unknown_feature'
            when {is_in("artifact", ["", *missing_artifacts])} then 'missing_files' end""",
    )


def forecast_all(
    processed: DataFrame, models: DataFrame, kinds: Mapping[str, ModelFlavor]
) -> DataFrame:
    """Forecast every complete window with each valid served model, in the ``FORECAST_DAYS`` schema."""
    return _forecast_by_flavor(processed, models, kinds, "true")


def forecast_since_training(
    processed: DataFrame, models: DataFrame, kinds: Mapping[str, ModelFlavor]
) -> DataFrame:
    """Forecast the dates after each valid served model's last training date, in the ``FORECAST_DAYS`` schema."""
    train_count_expr = DAILY.overall("count_if(date <= end_date)")
    forecasts_df = _forecast_by_flavor(
        processed,
        models,
        kinds,
        f"{DAILY.position()} - {train_count_expr} > 1 - seq_len",
    )
    end_dates_df = models.select(*VERSION_KEY, "bundle.end_date").distinct()
    return (
        forecasts_df.join(end_dates_df, list(VERSION_KEY))
        .filter("date > end_date")
        .drop("end_date")
    )


def forecast_latest_rows(
    processed: DataFrame, models: DataFrame, kinds: Mapping[str, ModelFlavor]
) -> DataFrame:
    """Return each served model's forecasts for its symbol's latest row, with a ``status`` explaining missing ones."""
    forecasts_df = _forecast_by_flavor(
        processed, models, kinds, f"{DAILY.from_end()} <= seq_len"
    )
    latest_df = aggregate_by(
        processed, ["symbol"], date="max(date)", stored_rows="count(*)"
    )
    status_expr = f"""case when fault is not null then fault
        when coalesce(stored_rows, 0) < bundle.seq_len then 'short_history'
        when {FORECAST_COLUMNS[0]} is null then 'null_feature' else 'ok' end as status"""
    joined_df = models.join(latest_df, "symbol", "left").join(
        forecasts_df, [*VERSION_KEY, "date"], "left"
    )
    return joined_df.selectExpr(
        "symbol", "alias", "version", "kind", "date", status_expr, *FORECAST_COLUMNS
    )


def _forecast_by_flavor(
    processed: DataFrame,
    models: DataFrame,
    kinds: Mapping[str, ModelFlavor],
    needed: str,
) -> DataFrame:
    """Run each flavor on the rows matching the ``needed`` predicate. A version with several aliases is scored once."""
    valid_models = (
        models.filter("fault is null").drop("alias").dropDuplicates(list(VERSION_KEY))
    )
    forecast_dfs = []
    for (kind,) in valid_models.select("kind").distinct().collect():
        kind_models = valid_models.filter(col("kind") == kind)
        lookback_df = aggregate_by(
            kind_models,
            ["symbol"],
            end_date="min(bundle.end_date)",
            seq_len="max(bundle.seq_len)",
        )
        forecast_dfs.append(
            kinds[kind](
                _filter_required_rows(processed, lookback_df, needed), kind_models
            ).select(*_DAY_COLUMNS)
        )
    forecasts_df = union_all(
        forecast_dfs or [empty_table(processed.sparkSession, FORECAST_DAYS)]
    )
    return with_columns(
        forecasts_df, **{name: finite_or_null(name) for name in FORECAST_COLUMNS}
    )


def _filter_required_rows(
    processed: DataFrame, reach: DataFrame, needed: str
) -> DataFrame:
    """Keep each symbol's trailing rows that match ``needed``.

    The cutoff is computed from the dates alone, so older values are not shuffled.
    """
    dates_df = with_columns(
        processed.select("symbol", "date").join(reach, "symbol"), needed=needed
    ).filter("needed")
    # Materialise the cutoffs so Spark knows their size when planning the join.
    cutoffs_df = materialise(
        aggregate_by(dates_df, reach.columns, first_needed="min(date)")
    )
    recent_df = processed.join(cutoffs_df, "symbol").filter(
        "date is null or date >= first_needed"
    )
    return (
        with_columns(recent_df, needed=needed)
        .filter("needed")
        .select(*processed.columns)
    )
