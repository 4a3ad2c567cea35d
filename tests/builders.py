"""Builders for small test input tables. All names, text and numbers in the tests are synthetic."""

import datetime
import json
import uuid
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barflow.models.arrays import ddl_to_arrow_schema
from barflow.settings import ALL_FEATURES, CALENDAR_FEATURES, SIGNAL_FEATURES, TARGETS
from barflow.sources.schemas import INPUT_SCHEMAS
from barflow.workspace import Workspace

NAN, INF = float("nan"), float("inf")
TODAY = datetime.date(2026, 6, 16)


def day(offset: int) -> datetime.date:
    """Return the date ``offset`` days from ``TODAY``."""
    return TODAY + datetime.timedelta(days=offset)


def make_timestamp(offset: int, minutes: int = 0) -> datetime.datetime:
    return datetime.datetime.combine(day(offset), datetime.time()) + datetime.timedelta(
        minutes=minutes
    )


def table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling missing columns with null."""
    return pa.Table.from_pylist(rows, ddl_to_arrow_schema(INPUT_SCHEMAS[table_name]))


def create_input_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(table(table_name, rows), INPUT_SCHEMAS[table_name])


def append_input_files(
    destination: Workspace | Path | str, **tables: list[dict]
) -> None:
    """Append one Parquet file to each given table, under a directory or a workspace's input directory."""
    input_dir = (
        destination.inputs.folder if isinstance(destination, Workspace) else destination
    )
    for table_name, rows in tables.items():
        table_dir = Path(input_dir) / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table(table_name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
        )


def add_row_numbers(
    rows: list[dict], seq_column: str = "ingest_seq", start: int = 1
) -> list[dict]:
    return [
        row | {seq_column: row_number} for row_number, row in enumerate(rows, start)
    ]


def make_instrument(symbol: str, start: int = -30, **keywords: list) -> dict:
    return {"symbol": symbol, "start_date": day(start), **keywords}


def prices(close: float | None) -> dict:
    return {
        "open": close,
        "high": close and close + 1,
        "low": close and close - 1,
        "close": close,
        "volume": 100,
    }


def bars(symbol: str, closes: list, end: int = -1) -> list[dict]:
    """Build one bar per calendar day, ending on ``day(end)``."""
    start = end + 1 - len(closes)
    return [
        {"symbol": symbol, "date": day(offset), **prices(close)}
        for offset, close in enumerate(closes, start)
    ]


def make_nonlinear_df(spark: SparkSession, symbols: str, num_days: int) -> DataFrame:
    """Build processed rows with random features and returns that grow with the absolute value of the day's signal."""
    rng = np.random.default_rng(0)
    num_rows = len(symbols) * num_days
    columns = {name: rng.uniform(-1, 1, num_rows) for name in ALL_FEATURES}
    columns |= {
        name: rng.integers(1, 13, num_rows, np.int32)
        for name in ("volume", *CALENDAR_FEATURES)
    }
    columns |= {
        name: np.abs(columns[f"{name}_signal"]) / 10
        + rng.normal(-0.05, 0.003, num_rows)
        for name in TARGETS
    }
    keys = {
        "symbol": np.repeat(list(symbols), num_days),
        "date": list(map(day, range(-num_days, 0))) * len(symbols),
    }
    return spark.createDataFrame(pa.table(keys | columns))


def make_price_record(
    symbol: str,
    offset: int,
    close: float | None,
    bar_size: str = "1d",
    minutes: int = 0,
) -> dict:
    timestamps = {
        "ts": make_timestamp(offset, minutes),
        "fetched_at": make_timestamp(0, 600),
    }
    return {"symbol": symbol, "bar_size": bar_size, **timestamps, **prices(close)}


def page(
    symbol: str,
    start: int,
    links: list[str],
    status: int | None = 200,
    kind: str = "company",
    **fields,
) -> dict:
    articles = [
        {"title": f"About {link}", "link": link, "date": "1 day ago", **fields}
        for link in links
    ]
    time_fields = {
        "slice_start": day(start),
        "slice_end": day(start + 6),
        "fetched_at": make_timestamp(0),
    }
    return {
        "symbol": symbol,
        "kind": kind,
        "status": status,
        "body": json.dumps({"news": articles}),
        **time_fields,
    }


def signal(stock: str, offset: int, value: float | None = 0.5) -> dict:
    return {
        "stock": stock,
        "date": day(offset),
        **dict.fromkeys(SIGNAL_FEATURES, value),
    }


def make_reply_json(value: object = 0.25, **fields) -> str:
    return json.dumps({"stock": "X", **dict.fromkeys(SIGNAL_FEATURES, value), **fields})


def reply(
    stock: str,
    offset: int,
    response: str | None = make_reply_json(),
    status: int | None = 200,
) -> dict:
    return {"stock": stock, "date": day(offset), "status": status, "response": response}


def column(df: DataFrame, name: str, *order_by: str) -> list:
    return df.orderBy(*(order_by or [name])).toArrow()[name].to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return [
        tuple(row.values())
        for row in df.select(*columns).orderBy(*columns).toArrow().to_pylist()
    ]
