"""Small test corpora. All text is synthetic."""

import random
import re
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "anchor block bucket component_id depth fingerprint hash ids key labels length n_bytes n_words offset piece "
    "position row score sequence_id shard slot spans start threshold words x"
).split() + ["with.dot and space"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "\x00\x01 nul \x7f",
    "İSTANBUL K ÉTÉ Straße ΟΔΟΣ é",
    "日本語のテキスト 😀😀    a　 b\x85 c",
    "it's  two\n\nlines,\n  isn't it?! <|endoftext|> 'll 1,000.5 end. \n",
    "a" * 700,
    "ab " * 300,
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering edge-case texts, a very long text, a duplicate row, an ID with two texts, and null IDs."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(1, 30_000),
                random_text(2, 40),
                random_text(2, 40),
            ]
        )
    )
    return [
        *rows,
        rows[-1],
        (5, random_text(3, 30)),
        (None, random_text(2, 40)),
        (None, random_text(4, 30)),
        (None, None),
    ]


def documents(spark, rows, clashing: bool = False, extra: str = ""):
    """Create a DataFrame with ``doc_id``, ``text`` and an optional string column named by ``extra``.

    If ``clashing`` is true, also add every column in ``CONFLICTING_COLUMNS``.
    """
    fields = [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        *([(extra, pa.string())] if extra else []),
    ]
    columns = {
        name: pa.array([row[index] for row in rows], dtype)
        for index, (name, dtype) in enumerate(fields)
    }
    if clashing:
        columns |= {
            name: pa.array(["mine"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        }
    return spark.createDataFrame(pa.table(columns))


def read_table_rows(input_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{input_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def reference_words(
    text: str | None, pattern: str = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
) -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_duckdb_query(input_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the corpus tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"create view {table} as from '{input_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))
