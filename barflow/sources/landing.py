"""Read and validate landed Parquet files that may be empty, truncated or in the wrong format or schema.

Spark's built-in reader either fails on such a file or silently skips the rest of it. Here the executors decode each
file in full, so every file loads either all of its rows or none and always gets a status record.
"""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barflow.functions.literals import literal, is_in
from barflow.models.arrays import ddl_to_arrow_schema
from barflow.operators.frames import with_columns, require_columns, union_all
from barflow.session import materialise
from barflow.sources import files
from barflow.sources.inputs import empty_table

LOADED = "loaded"
EMPTY = "empty"
UNREADABLE = "unreadable"
FILE_LISTING_SCHEMA = "file string, size bigint, modified bigint"
FILE_STATUS_SCHEMA = "status string, reason string, rows_read bigint"

# Files up to this size are decoded in memory by one task. Each larger file is split across tasks in a separate job.
MAX_WHOLE_FILE_BYTES = 32 << 20

# Spark formats URIs without a host as either scheme:/// or scheme:/.
_NORMALISE_URI_TEMPLATE = "regexp_replace({}, '^([a-z]+):///', '$1:/')"
_MAX_REASON_LENGTH = 300


class ValidationResult(NamedTuple):
    """The ``rows`` of valid files and per-file ``verdicts`` (``FILE_STATUS_SCHEMA``), both with a ``file`` URI column."""

    rows: DataFrame
    verdicts: DataFrame


class LandingZone:
    """Recursively lists and validates the files in ``folder``, except hidden ones starting with ``.`` or ``_``.

    A valid file has every column in ``schema``, with values that can be cast to the declared types.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    ):
        self.spark = spark
        self.schema = schema
        self.whole_file_bytes = whole_file_bytes
        if not files.exists(spark, str(folder)):
            raise FileNotFoundError(f"The landing folder {folder} does not exist.")
        # Tasks emit no status for files that cannot be fetched from storage, so ``check`` marks those as unreadable.
        options = dict.fromkeys(
            ("recursiveFileLookup", "ignoreCorruptFiles", "ignoreMissingFiles"), True
        )
        self._scan = spark.read.load(str(folder), "binaryFile", **options)

    def listing(self) -> DataFrame:
        """List every file with its ``size`` and ``modified`` time in epoch milliseconds. Both are 0 for empty files."""
        metadata_df = self._files(
            "length as size", "unix_millis(modificationTime) as modified"
        )
        # The scan skips empty files, but inputFiles() includes them.
        uris_df = self.spark.createDataFrame(
            pa.table({"uri": pa.array(self._scan.inputFiles(), pa.string())})
        )
        return (
            uris_df.selectExpr(f"{_NORMALISE_URI_TEMPLATE.format('uri')} as file")
            .join(metadata_df, "file", "left")
            .fillna(0)
        )

    def check(self, file_sizes: Mapping[str, int]) -> ValidationResult:
        """Validate the given files from ``listing``, reading each once so that rows and statuses are consistent."""
        small_files = [
            file
            for file, size in file_sizes.items()
            if 0 < size <= self.whole_file_bytes
        ]
        decoded_df = self._decode(
            self._files("content").filter(is_in("file", ["", *small_files]))
        )
        valid_dfs = [decoded_df.filter("verdict is null").drop("verdict")]
        statuses = {
            file: (UNREADABLE, "The file could not be fetched.", None)
            for file in small_files
        }
        statuses |= dict(
            decoded_df.filter("verdict is not null").select("file", "verdict").collect()
        )
        for file, size in file_sizes.items():
            if not size:
                statuses[file] = EMPTY, "The file has no bytes.", None
            elif size > self.whole_file_bytes:
                valid_df, statuses[file] = self._read_large(file)
                valid_dfs.append(with_columns(valid_df, file=literal(file)))
        status_schema = ddl_to_arrow_schema(f"file string, {FILE_STATUS_SCHEMA}")
        status_table = pa.Table.from_pylist(
            [
                dict(zip(status_schema.names, (file, *statuses[file])))
                for file in file_sizes
            ],
            status_schema,
        )
        return ValidationResult(
            union_all(valid_dfs), self.spark.createDataFrame(status_table)
        )

    def _files(self, *columns: str) -> DataFrame:
        return self._scan.selectExpr(
            f"{_NORMALISE_URI_TEMPLATE.format('_metadata.file_path')} as file", *columns
        )

    def _decode(self, contents_df: DataFrame) -> DataFrame:
        """Decode each file into its data rows plus one row with the file's status in the ``verdict`` column."""
        output_ddl = f"{self.schema}, file string, verdict struct<{FILE_STATUS_SCHEMA}>"
        expected_schema = ddl_to_arrow_schema(self.schema)
        output_schema = ddl_to_arrow_schema(output_ddl)

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for file, content in zip(
                    batch["file"].to_pylist(), batch["content"], strict=True
                ):
                    table, status = _decode_file(content.as_buffer(), expected_schema)
                    metadata_columns = pa.repeat(file, len(table)), pa.nulls(
                        len(table), output_schema.field("verdict").type
                    )
                    yield from pa.table(
                        [*table.columns, *metadata_columns], schema=output_schema
                    ).to_batches(10_000)
                    yield pa.RecordBatch.from_pylist(
                        [{"file": file, "verdict": status}], output_schema
                    )

        return materialise(contents_df.mapInArrow(decode_batches, output_ddl))

    def _read_large(self, file: str) -> tuple[DataFrame, tuple]:
        try:
            raw_df = self.spark.read.parquet(
                re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(file))
            )
            expected_schema = StructType.fromDDL(self.schema)
            require_columns(raw_df, expected_schema.names)
            valid_df = materialise(raw_df.to(expected_schema))
        except (PySparkException, Py4JJavaError, ValueError) as error:
            return empty_table(self.spark, self.schema), _unreadable_status(
                getattr(error, "java_exception", error)
            )
        return valid_df, (LOADED, None, valid_df.count())


def _decode_file(
    content: pa.Buffer, expected_schema: pa.Schema
) -> tuple[pa.Table, tuple]:
    try:
        parquet_file = pq.ParquetFile(
            pa.BufferReader(content), page_checksum_verification=True
        )
        if missing_columns := [
            name
            for name in expected_schema.names
            if name not in parquet_file.schema_arrow.names
        ]:
            raise ValueError(f"Missing columns: {', '.join(missing_columns)}")
        table = parquet_file.read(expected_schema.names, use_threads=False).cast(
            expected_schema
        )
        table.validate(full=True)
    except (pa.ArrowException, OSError, ValueError) as error:
        return expected_schema.empty_table(), _unreadable_status(error)
    return table, (LOADED, None, len(table))


def _unreadable_status(error: object) -> tuple:
    return UNREADABLE, str(error).partition("\n")[0][-_MAX_REASON_LENGTH:], None
