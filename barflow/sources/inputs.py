"""Access to the read-only input tables: configuration, imported history and landed downloads."""

import logging

from pyspark.sql import DataFrame, SparkSession

from barflow.sources import files
from barflow.sources.bars_csv import CSV_DIALECT
from barflow.sources.schemas import INPUT_SCHEMAS

log = logging.getLogger(__name__)

# Supported input formats and their reader options, in order of precedence.
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {**CSV_DIALECT, "multiLine": "true"},
}


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from joins and unions."""
    return spark.sql(f"select inline(cast(null as array<struct<{schema}>>)) limit 0")


class InputReader:
    """Reads tables stored in ``folder`` as a file or directory named ``<table>.<format>``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def has(self, table: str) -> bool:
        return self._format_of(table) is not None

    def read(self, table: str) -> DataFrame:
        """Read the table with its declared schema, or return an empty DataFrame if it has not landed yet."""
        file_format = self._format_of(table)
        if file_format is None:
            log.warning("No %s in %s; treating it as empty.", table, self.folder)
            return empty_table(self.spark, INPUT_SCHEMAS[table])
        path = f"{self.folder}/{table}.{file_format}"
        return self.spark.read.load(
            path, file_format, INPUT_SCHEMAS[table], **_FORMAT_OPTIONS[file_format]
        )

    def stream(self, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the table as a file stream with its declared schema."""
        file_format = self._format_of(table) or "parquet"
        reader = self.spark.readStream.options(**_FORMAT_OPTIONS[file_format])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # A literal streaming source path must be a directory; a glob pattern also matches a single file.
        return reader.load(
            f"{self.folder}/{table}.{{{file_format}}}",
            file_format,
            INPUT_SCHEMAS[table],
        )

    def _format_of(self, table: str) -> str | None:
        for file_format in _FORMAT_OPTIONS:
            if files.exists(self.spark, f"{self.folder}/{table}.{file_format}"):
                return file_format
        if not files.exists(self.spark, self.folder):
            raise FileNotFoundError(f"The input folder {self.folder} does not exist.")
        return None
