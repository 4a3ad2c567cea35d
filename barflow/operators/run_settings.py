"""Parse training run parameters and build the hyperparameter search grid."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from barflow.functions import json_values
from barflow.functions.dates import parse_compact_day
from barflow.functions.literals import literal
from barflow.functions.numbers import finite_or_null, parse_decimal, parse_digits
from barflow.operators.frames import with_columns, aggregate_by
from barflow.settings import BASE_FEATURES, EXTRA_FEATURES, SEARCH_GRID, SIGNAL_FEATURES

PARAM_TYPES = {
    "model": "text",
    "input_size": "integer",
    "output_size": "integer",
    "projection_size": "integer",
    "hidden_size": "integer",
    "num_layers": "integer",
    "seq_len": "integer",
    "num_epochs": "integer",
    "lr": "number",
    "weight_decay": "number",
    "feature_columns": "list",
    "target_columns": "list",
    "data_period": "text",
    "scaler": "text",
    "end_date": "day",
}

IS_FINISHED_CANDIDATE = "experiment = 'candidate' and status = 'FINISHED'"

_QUOTED_PATTERN = "'([^']*)'"
_QUOTED_LIST_PATTERN = rf"\A\[ *({_QUOTED_PATTERN}( *, *{_QUOTED_PATTERN})*+)? *\]\z"


def param_text_expr(key: str) -> str:
    """Return SQL for the string value of the last ``params`` entry with the given key."""
    return (
        f"try_element_at(filter(params, entry -> entry.key = {literal(key)}), -1).value"
    )


def param_number_expr(key: str) -> str:
    return finite_or_null(parse_decimal(param_text_expr(key)))


def _parse_list(text: str) -> str:
    """Return SQL that parses a list literal such as ``['a', 'b']`` into an array."""
    return f"if({text} rlike {literal(_QUOTED_LIST_PATTERN)}, regexp_extract_all({text}, {literal(_QUOTED_PATTERN)}), null)"


_JSON_PARSERS = {
    "text": json_values.as_text,
    "integer": lambda field: json_values.as_integer(field, "int"),
    "number": lambda field: finite_or_null(json_values.as_number(field)),
    "list": json_values.as_text_list,
    "day": lambda field: parse_compact_day(json_values.as_text(field)),
}
_TEXT_PARSERS = {
    "text": lambda text: text,
    "integer": parse_digits,
    "number": lambda text: finite_or_null(parse_decimal(text)),
    "list": _parse_list,
    "day": parse_compact_day,
}


def parse_run_params(runs: DataFrame) -> DataFrame:
    """Add each run's typed parameters and their ``source``: the JSON ``config``, falling back to string ``params``.

    A malformed parameter becomes null without affecting the others.
    """
    raw_params = with_columns(
        runs,
        saved=json_values.parse_json_object("config", list(PARAM_TYPES)),
        **{name: param_text_expr(name) for name in PARAM_TYPES},
    )
    parsed_params = with_columns(
        raw_params,
        source="case when saved is not null then 'config' when size(params) > 0 then 'params' else 'none' end",
        **{
            name: f"if(saved is null, {_TEXT_PARSERS[param_type](name)}, {_JSON_PARSERS[param_type](f'saved.{name}')})"
            for name, param_type in PARAM_TYPES.items()
        },
    )
    return parsed_params.drop("saved")


def list_feature_sets() -> list[tuple[str, ...]]:
    """Combine the base features with every non-empty subset of the extra features, without and with signals."""
    extra_subsets = [
        subset
        for size in range(len(EXTRA_FEATURES))
        for subset in combinations(EXTRA_FEATURES, size + 1)
    ]
    return [
        (*BASE_FEATURES, *subset, *signals)
        for signals in ((), SIGNAL_FEATURES)
        for subset in extra_subsets
    ]


def describe_feature_set(features_expr: str) -> dict[str, str]:
    """Return the ``extras`` and ``with_signals`` column expressions that identify a set from ``list_feature_sets``."""
    return {
        "extras": f"array_join(array_intersect({features_expr}, {literal(EXTRA_FEATURES)}), ',')",
        "with_signals": f"arrays_overlap({features_expr}, {literal(SIGNAL_FEATURES)})",
    }


def build_search_grid(spark: SparkSession) -> DataFrame:
    """Return one row per feature set and combination of ``SEARCH_GRID`` values."""
    grid = spark.sql(
        f"select explode({literal(list_feature_sets())}) as feature_columns"
    )
    grid = with_columns(
        grid,
        **describe_feature_set("feature_columns"),
        input_size="size(feature_columns)",
    )
    for param, values in SEARCH_GRID.items():
        grid = with_columns(grid, **{param: f"explode({literal(values)})"})
    return grid.select(
        "extras", "with_signals", *SEARCH_GRID, "feature_columns", "input_size"
    )


def compute_grid_progress(runs: DataFrame) -> DataFrame:
    """Return the search grid with the number of ``finished_runs`` for each combination."""
    key_columns = ["feature_columns", *SEARCH_GRID]
    raw_params = runs.filter(IS_FINISHED_CANDIDATE).selectExpr(
        *(f"{param_text_expr(name)} as {name}" for name in key_columns)
    )
    # The raw parameter strings have low cardinality, so aggregate before parsing.
    run_counts = with_columns(
        aggregate_by(raw_params, key_columns, runs="count(*)"),
        feature_columns=_parse_list("feature_columns"),
        **{param: parse_decimal(param) for param in SEARCH_GRID},
    )
    grid = build_search_grid(runs.sparkSession)
    grid_with_counts = grid.join(
        aggregate_by(run_counts, key_columns, runs="sum(runs)"), key_columns, "left"
    )
    return grid_with_counts.selectExpr(
        *grid.columns, "coalesce(runs, 0) as finished_runs"
    )
