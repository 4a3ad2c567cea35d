"""Read and write daily bars as CSV files with a header."""

from pyspark.sql import DataFrame, SparkSession

from barflow.functions.literals import literal
from barflow.functions.numbers import finite_or_null
from barflow.settings import PRICE_COLUMNS

CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "positiveInf": "inf",
    "negativeInf": "-inf",
    # Validate every file's header against the schema, and fail on type mismatches.
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

_COLUMN_TYPES = {
    "symbol": "string",
    "date": "date",
    **dict.fromkeys(PRICE_COLUMNS, "double"),
    "volume": "bigint",
}


def write_bars_csv(bars_df: DataFrame, output_dir: str) -> None:
    """Export bars to a new directory, with nulls as empty fields and prices at full precision."""
    bars_df.select(*_COLUMN_TYPES).write.options(**CSV_DIALECT).csv(output_dir)


def read_bars_csv(
    spark: SparkSession, path: str, symbol: str | None = None
) -> DataFrame:
    """Read typed bars from a CSV file or directory, replacing non-finite prices with null.

    Header columns may be in any order or case and extra columns are ignored, but all files must have the same header.
    Pass ``symbol`` for a single-instrument download that has no symbol column.
    """
    reader = spark.read.options(**CSV_DIALECT)
    header = [name.lower() for name in reader.csv(path).columns]
    required_columns = [
        name for name in _COLUMN_TYPES if not (symbol and name == "symbol")
    ]
    missing_columns = [name for name in required_columns if name not in header]
    if missing_columns:
        raise ValueError(
            f"The CSV header in {path} lacks required columns: {', '.join(missing_columns)}"
        )
    schema = ", ".join(
        f"`{name}` {_COLUMN_TYPES.get(name, 'string')}" for name in header
    )
    return (
        reader.schema(schema)
        .csv(path)
        .selectExpr(
            f"{literal(symbol)} as symbol" if symbol else "symbol",
            "date",
            *(f"{finite_or_null(column)} as {column}" for column in PRICE_COLUMNS),
            "volume",
        )
    )
