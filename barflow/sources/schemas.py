"""Explicit schemas for the input tables. Schemas are never inferred from landed files."""

from collections.abc import Iterable

from pyspark.sql import types

OHLCV_SCHEMA = "open double, high double, low double, close double, volume bigint"

BARS_SCHEMA = f"symbol string, date date, {OHLCV_SCHEMA}"

# A saved linear forecaster with its scalers. For a window x of seq_len rows and F features, it predicts
# target_mean[t] + target_scale[t] * sum(weights[t][r * F + f] * standardised x[r][f]).
MODEL_BUNDLE_TYPE = (
    "struct<features: array<string>, seq_len: int, end_date: date, "
    "feature_mean: array<double>, feature_scale: array<double>, "
    "target_mean: array<double>, target_scale: array<double>, weights: array<array<double>>>"
)

INPUT_SCHEMAS = {
    "instruments": (
        "symbol string, start_date date, company_keywords array<string>, industry_keywords array<string>"
    ),
    "daily_bars": f"{BARS_SCHEMA}, dividends double",
    "price_feed": (
        f"ingest_seq bigint, symbol string, bar_size string, ts timestamp_ntz, {OHLCV_SCHEMA}, "
        "fetched_at timestamp_ntz"
    ),
    "dividend_feed": (
        "ingest_seq bigint, symbol string, ex_time timestamp_ntz, exchange_tz string, dividends double"
    ),
    "news_articles": (
        "ingest_seq bigint, symbol string, kind string, title string, link string, snippet string, "
        "date date, source string, image_url string"
    ),
    "news_pages": (
        "ingest_seq bigint, symbol string, kind string, slice_start date, slice_end date, status int, "
        "fetched_at timestamp_ntz, body string"
    ),
    "news_signals": (
        "ingest_seq bigint, stock string, date date, return_2_signal double, return_5_signal double, "
        "return_14_signal double, confidence double"
    ),
    "scorer_replies": "ingest_seq bigint, stock string, date date, status int, response string",
    "model_runs": (
        "run_id string, symbol string, experiment string, status string, started_at timestamp_ntz, "
        f"params array<struct<key: string, value: string>>, config string, bundle {MODEL_BUNDLE_TYPE}"
    ),
    "run_metrics": "log_seq bigint, run_id string, step bigint, name string, value double",
    "predictions": (
        "log_seq bigint, run_id string, symbol string, date date, target string, predicted double"
    ),
    "registry_log": (
        "log_seq bigint, symbol string, action string, version bigint, run_id string, name string, "
        "value string"
    ),
}

_TYPE_CATEGORIES = {
    "datetime": (types.DateType, types.TimestampType, types.TimestampNTZType),
    "int": types.IntegralType,
    "float": types.FractionalType,
    "string": types.StringType,
}


def double_columns_ddl(columns: Iterable[str]) -> str:
    """Return a DDL schema string that declares the given columns as doubles."""
    return ", ".join(f"{column} double" for column in columns)


def describe_schema(schema: types.StructType) -> dict[str, str]:
    """Map each column to its type category: ``datetime``, ``int``, ``float``, ``string`` or ``unknown``."""
    return {
        field.name: next(
            (
                category
                for category, data_types in _TYPE_CATEGORIES.items()
                if isinstance(field.dataType, data_types)
            ),
            "unknown",
        )
        for field in schema
    }
