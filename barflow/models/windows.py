"""Scaled sliding windows, one per row, for multi-symbol models that take a full window as input.

Training and serving both scale windows with the scalers in a symbol's ``bundle``. Windows overlap, so they are never
stored or shuffled: training caches segments of consecutive rows, and tasks slice their windows from those.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barflow.functions.horizons import direction_matches
from barflow.functions.literals import literal
from barflow.functions.numbers import as_double_array, is_finite
from barflow.functions.series import Series
from barflow.operators.frames import (
    with_columns,
    with_columns_no_pushdown,
    repartition_by_keys,
    aggregate_by,
)
from barflow.operators.scaling import fit_scalers
from barflow.session import cached, materialise
from barflow.settings import ALL_FEATURES, FORECAST_COLUMNS, TARGETS

# Every fit and evaluation runs over all tasks, so smaller tasks are not worth the overhead.
WINDOWS_PER_TASK = 4096

_MAX_TASKS_PER_CORE = 4
_MAX_WINDOWS_PER_TASK = 65_536


@dataclass(frozen=True)
class TrainingSet:
    """Cached train and test segments (``stretches``), and the ``bundles`` of all symbols with training rows.

    ``fingerprint`` is a deterministic hash of the source ``rows``.
    """

    rows: DataFrame
    stretches: DataFrame
    bundles: DataFrame
    seq_len: int
    train_windows: int
    test_windows: int
    fingerprint: int

    @property
    def windows(self) -> DataFrame:
        """The segments' labelled windows, one per row. They are not cached, so every action recomputes them."""
        return build_labelled_windows(self.rows, self.bundles, self.seq_len)


def scalers_to_bundles(scalers_df: DataFrame, seq_len: int) -> DataFrame:
    """Convert ``fit_scalers`` rows with added ``start_date`` and ``end_date`` columns to bundles without weights."""
    fields = f"feature_names as features, {seq_len:d} as seq_len, end_date, feature_mean, feature_scale, "
    fields += "target_mean, target_scale, cast(null as array<array<double>>) as weights"
    return scalers_df.selectExpr("symbol", "start_date", f"struct({fields}) as bundle")


def build_scaled_windows(
    df: DataFrame, bundles_df: DataFrame, seq_len: int, keys: Sequence[str]
) -> DataFrame:
    """Return the processed rows that end a window, with the window's scaled features in ``inputs``, oldest first.

    A symbol's rows are replicated and scaled once per bundle, then partitioned into series by ``keys``. Windows with
    a null or non-finite feature are dropped.
    """
    available_features = [name for name in ALL_FEATURES if name in df.columns]
    feature_indices = f"transform(bundle.features, name -> int(array_position({literal(available_features)}, name)) - 1) as slots"
    scaler_columns = [
        f"bundle.{role}_{stat}"
        for role in ("feature", "target")
        for stat in ("mean", "scale")
    ]
    df = df.join(
        bundles_df.selectExpr("* except (bundle)", feature_indices, *scaler_columns),
        "symbol",
    )
    scaled_expr = "transform(slots, (slot, i) -> (plain[slot] - feature_mean[i]) / feature_scale[i])"
    df = with_columns_no_pushdown(
        with_columns_no_pushdown(df, plain=as_double_array(available_features)),
        inputs=scaled_expr,
    )
    df = df.drop("plain", "slots", "feature_mean", "feature_scale")
    # collect_list skips nulls, so a window with an invalid row fails the size filter below.
    df = with_columns(
        df, inputs=f"if(forall(inputs, x -> {is_finite('x')}), inputs, null)"
    )
    windows_df = with_columns(
        df, inputs=Series(tuple(keys), "date").trailing("collect_list(inputs)", seq_len)
    )
    return with_columns(
        windows_df.filter(f"size(inputs) = {seq_len:d}"), inputs="flatten(inputs)"
    )


@contextmanager
def training_set(split: DataFrame, seq_len: int) -> Iterator[TrainingSet]:
    """Scale complete rows that have a train/test ``side`` and cache them as labelled segments for reuse across fits.

    Scalers are fitted on training rows only. The rows are first materialised to shared storage, so segments are cheap
    to recompute if an executor is lost. The shuffle happens before segments are built, never after.
    """
    split = materialise(split.select("symbol", "date", "side", *ALL_FEATURES, *TARGETS))
    symbol_stats_df = aggregate_by(
        split,
        ["symbol"],
        start_date="min(date)",
        end_date="max(date) filter (where side = 'train')",
        **{
            side: f"greatest(count_if(side = '{side}') - {seq_len - 1}, 0)"
            for side in ("train", "test")
        },
        digest=f"bit_xor(xxhash64({', '.join(split.columns)}))",
    ).filter("end_date is not null")
    train_count, test_count, fingerprint = (
        symbol_stats_df.selectExpr("sum(train)", "sum(test)", "bit_xor(digest)")
        .fillna(0)
        .first()
    )
    bundles_df = materialise(
        scalers_to_bundles(
            fit_scalers(split, ALL_FEATURES, TARGETS).join(symbol_stats_df, "symbol"),
            seq_len,
        )
    )

    with cached(
        build_labelled_segments(
            split.repartition(_choose_num_partitions(split, train_count), "symbol"),
            bundles_df,
            seq_len,
        )
    ) as segments_df:
        yield TrainingSet(
            split,
            segments_df,
            bundles_df,
            seq_len,
            train_count,
            test_count,
            fingerprint,
        )


def build_labelled_windows(
    df: DataFrame, bundles_df: DataFrame, seq_len: int
) -> DataFrame:
    """Build scaled windows within each ``side`` and add scaled ``labels``. Expects one bundle per symbol."""
    label_exprs = (
        f"({target} - target_mean[{i}]) / target_scale[{i}]"
        for i, target in enumerate(TARGETS)
    )
    windows_df = build_scaled_windows(
        df, bundles_df.select("symbol", "bundle"), seq_len, ["symbol", "side"]
    ).selectExpr(
        "symbol",
        "date",
        "side",
        *TARGETS,
        "inputs",
        f"{as_double_array(label_exprs)} as labels",
        "target_mean",
        "target_scale",
    )
    return windows_df.filter(f"forall(labels, x -> {is_finite('x')})")


def build_labelled_segments(
    df: DataFrame, bundles_df: DataFrame, seq_len: int
) -> DataFrame:
    """Pack the labelled windows of each symbol and ``side`` into one row. The bundles must use all features.

    ``inputs`` holds the scaled features of every row, oldest first, so each window is a slice of it. ``dates``,
    ``returns`` and ``labels`` hold each window's values in order. Array sizes are bounded by the number of dates.
    """

    def scaled_array_expr(columns: Sequence[str], role: str) -> str:
        return as_double_array(
            f"({name} - {role}_mean[{i}]) / {role}_scale[{i}]"
            for i, name in enumerate(columns)
        )

    # Scale before collecting: Spark generates code for column expressions, but interprets array lambdas per element.
    scaled_fields = f"{scaled_array_expr(ALL_FEATURES, 'feature')} as inputs, {scaled_array_expr(TARGETS, 'target')} as labels"
    df = df.join(bundles_df.select("symbol", "bundle.*"), "symbol")
    segments_df = aggregate_by(
        with_columns_no_pushdown(
            df,
            scaled=f"struct(date, {scaled_fields}, {as_double_array(TARGETS)} as returns)",
        ),
        ["symbol", "side"],
        target_mean="first(target_mean)",
        target_scale="first(target_scale)",
        days="sort_array(collect_list(scaled))",
    )
    window_ends = f"slice(days, {seq_len:d}, size(days))"
    return segments_df.filter(f"size(days) >= {seq_len:d}").selectExpr(
        *("symbol", "side", "target_mean", "target_scale"),
        f"{window_ends}.date as dates",
        f"flatten({window_ends}.returns) as returns",
        "flatten(days.inputs) as inputs",
        f"flatten({window_ends}.labels) as labels",
    )


def _choose_num_partitions(df: DataFrame, num_windows: int) -> int:
    max_tasks = _MAX_TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(num_windows // WINDOWS_PER_TASK, max_tasks),
        num_windows // _MAX_WINDOWS_PER_TASK,
    )


def build_serving_windows(
    processed_df: DataFrame, models_df: DataFrame, seq_len: int
) -> DataFrame:
    """Build scaled windows from the processed rows for each symbol and ``version`` in ``models_df``."""
    keys = ["symbol", "version"]
    return build_scaled_windows(
        repartition_by_keys(processed_df, "symbol"),
        models_df.select(*keys, "bundle"),
        seq_len,
        keys,
    )


def add_unscaled_forecasts(scored_df: DataFrame) -> DataFrame:
    """Add the ``FORECAST_COLUMNS`` by converting a model's scaled ``outputs`` back to returns."""
    unscale_template = "target_mean[{0}] + target_scale[{0}] * outputs[{0}]"
    return with_columns(
        scored_df,
        **{name: unscale_template.format(i) for i, name in enumerate(FORECAST_COLUMNS)},
    )


def compute_fit_scores(forecasts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute a run's label variance, baseline loss and ``train`` and ``test`` scores per key.

    Expects the output of ``add_unscaled_forecasts``.
    """

    def mean_per_target(side: str, template: str) -> str:
        exprs = (
            template.format(i=i, actual=TARGETS[i], predicted=FORECAST_COLUMNS[i])
            for i in range(len(TARGETS))
        )
        return as_double_array(
            f"avg({expr}) filter (where side = '{side}')" for expr in exprs
        )

    loss_template = "pow(outputs[{i}] - labels[{i}], 2)"
    direction_template = direction_matches("{predicted}", "{actual}")
    return aggregate_by(
        forecasts_df,
        keys,
        label_variance=as_double_array(
            f"var_pop({target}) filter (where side = 'train')" for target in TARGETS
        ),
        baseline_loss=mean_per_target("train", "pow(labels[{i}], 2)"),
        train=f"struct(count_if(side = 'train') as windows, {mean_per_target('train', loss_template)} as loss)",
        test=f"""if(count_if(side = 'test') = 0, null, struct(
            count_if(side = 'test') as windows, {mean_per_target("test", loss_template)} as loss,
            {mean_per_target("test", "abs({predicted} - {actual})")} as mae, {mean_per_target("test", direction_template)} as direction))""",
    )
