"""Transactional Parquet tables backed by append-only commits.

Each write goes to a new subdirectory and becomes visible only after it atomically claims the table's
next commit number. As a result, a failed job leaves the table unchanged, multiple jobs can write
concurrently, an update writes only the affected rows, and previously read DataFrames remain valid.
Files are never deleted.

In a partitioned table, each commit has one directory per partition, such as a month. Reads support
partition pruning, and compaction rewrites only the updated partitions.
"""

import json
import math
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext, suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import StructType

from barflow.session import cached, run_concurrently
from barflow.sources import files
from barflow.sources.inputs import empty_table
from barflow.sources.schemas import describe_schema

SCHEMA_SUFFIX = ".schema.json"

# A full commit overwrites the whole table; a compacted commit overwrites only the partitions it contains.
FULL = "full"
COMPACTED = "compacted"
APPEND = "append"
UPSERT = "upsert"
_PARTITIONED_SUFFIX = "-parts"
_LABEL_TYPES = ("string", "date", "int")


class WriteConflict(Exception):
    """Raised when a concurrent writer has committed since the table was read for this write."""


def partition_by_month(date_col: str = "date") -> str:
    """Return a SQL expression for yyyyMM partitions, such as 202606. Null dates map to partition 0."""
    return f"coalesce(100 * year({date_col}) + month({date_col}), 0)"


def partition_by_bucket(key: str, num_buckets: int) -> str:
    return f"pmod(hash({key}), {num_buckets})"


class StoredTable:
    """A Parquet table at ``path`` whose files are sorted by ``key``, so reads by symbol skip most data.

    ``initial`` returns the table's seed data, which is copied in on the first update. If ``schema`` is
    omitted, it is inferred from the written data. ``partition`` is an integer SQL expression that must give
    the same value for all rows with the same key. The column names ``commit`` and ``part`` are reserved for
    the directory layout. ``options`` are passed to the Parquet writer. ``sieve`` is a SQL expression like
    ``partition``, but with much higher cardinality, that ``read_like`` uses to prefilter rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str | None = None,
        initial: Callable[[], DataFrame] | None = None,
        partition: str | None = None,
        options: Mapping[str, str] | None = None,
        sieve: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = tuple(key)
        self.schema = schema
        self.initial = initial
        self.partition = partition
        self.options = dict(options or {})
        self.sieve = sieve

    def exists(self) -> bool:
        """Return whether the table has seed data or at least one commit."""
        return self.initial is not None or self._latest() is not None

    def read(
        self,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
        parts: Collection[int] | None = None,
    ) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        ``key_filter`` can select a subset of keys. It is applied first, so upserts are resolved only for those keys.
        If they all fall within ``parts``, pass it to avoid listing or scanning other partitions.
        """
        commits = self._live_commits()
        if not commits:
            return key_filter(self._unwritten())
        folders = self._live_folders(commits, parts)
        # Without seed data, the first commit has no earlier rows to replace.
        upsert_folders = [
            name
            for name in folders
            if UPSERT in name and (self.initial or not name.startswith(commits[0]))
        ]
        df = self._scan(folders)
        if self.initial and FULL not in commits[0]:
            df = df.unionByName(self.initial().withColumn("commit", lit("")))
        df = key_filter(df)
        if upsert_folders:
            latest_upserts_df = (
                key_filter(self._scan(upsert_folders))
                .groupBy(*self.key)
                .agg(F.max("commit").alias("commit"))
            )
            is_superseded = self._same_key("stored.commit < incoming.commit")
            # Rows from the last upsert onward cannot have been superseded, so they skip the join and its shuffle.
            is_recent = (
                col("commit") >= f"{_parse_commit_number(upsert_folders[-1]):08d}"
            )
            older_df = (
                df.filter(~is_recent)
                .alias("stored")
                .join(latest_upserts_df.alias("incoming"), is_superseded, "left_anti")
            )
            df = older_df.unionByName(df.filter(is_recent))
        return df.drop("commit")

    def hold(self) -> AbstractContextManager[DataFrame]:
        """Return a context manager that yields a snapshot, cached unless the table is a single full commit."""
        commits = self._live_commits()
        return (
            nullcontext(self.read())
            if len(commits) == 1 and FULL in commits[0]
            else cached(self.read())
        )

    def read_like(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose ``sieve`` value occurs in ``df``, filtering before any shuffle."""
        if not self.sieve:
            return self.read()
        lookup_df = broadcast(df.selectExpr(f"{self.sieve} as wanted").distinct())
        return self.read(
            lambda stored_df: stored_df.join(
                lookup_df, expr(f"{self.sieve} = wanted"), "left_semi"
            )
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``. Like all write methods, this returns the written rows."""
        return self._write(df, FULL, self.version() + 1)

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows whose keys are known to be new."""
        return self._update(df, APPEND)

    def extend(self, build_new_rows: Callable[[], DataFrame]) -> DataFrame:
        """Append the rows that ``build_new_rows`` derives from the table, using optimistic concurrency control.

        The callback is retried on a write conflict, so its result always reflects all earlier commits.
        """
        while True:
            version = self.version()
            with suppress(WriteConflict):
                return self._update(build_new_rows(), APPEND, after=version)

    def insert_missing(self, df: DataFrame, among: str | None = None) -> DataFrame:
        """Insert rows whose keys are not yet stored. The SQL predicate ``among`` limits which stored rows are checked."""

        def find_missing_rows() -> DataFrame:
            return self.absent(
                df,
                (
                    self.read(lambda stored_df: stored_df.filter(among))
                    if among
                    else self.read_like(df)
                ),
            )

        return self.extend(find_missing_rows)

    def absent(self, df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in ``stored_df``."""
        return df.alias("incoming").join(
            stored_df.alias("stored"), self._same_key(), "left_anti"
        )

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert rows, replacing all stored rows with a matching key."""
        return self._update(df, UPSERT)

    def version(self) -> int:
        """Return the latest commit number, which increases with every write. See ``written_since``."""
        latest_commit = self._latest()
        return _parse_commit_number(latest_commit) if latest_commit else 0

    def written_since(self, version: int) -> DataFrame:
        """Return the rows appended or upserted after ``version``, excluding any since compacted or overwritten."""
        update_folders = self._updates(version)
        return (
            self._scan(update_folders).drop("commit")
            if update_folders
            else self.read().limit(0)
        )

    def rewritten_since(self, version: int) -> bool:
        """Return whether an overwrite or compaction after ``version`` may have made ``written_since`` incomplete."""
        return any(
            _parse_commit_number(name) > version
            for name in (self._latest(FULL), self._latest(COMPACTED))
            if name
        )

    def compact(self) -> None:
        """Rewrite the updated data as a single commit to speed up reads.

        If another writer commits concurrently, compaction is aborted and has no effect.
        """
        version = self.version()
        commits = self._live_commits()
        with suppress(WriteConflict):
            if (
                all(_PARTITIONED_SUFFIX in commit for commit in commits)
                and not self._lacks_initial()
            ):
                folder_counts = Counter(
                    map(_parse_partition, self._live_folders(commits))
                )
                if updated_partitions := [
                    part for part, count in folder_counts.items() if count > 1
                ]:
                    self._update(
                        self.read(parts=updated_partitions), COMPACTED, after=version
                    )
            elif len(commits) > 1:
                self._write(self.read(), FULL, version + 1, strictly=True)

    def folders(self) -> list[str]:
        """Return the current snapshot's directories. After ``replace``, any Parquet reader can read them directly."""
        return [
            f"{self.path}/{folder}"
            for folder in self._live_folders(self._live_commits())
        ]

    def superseded(self) -> list[str]:
        """Return the directories that new readers no longer need because of a later overwrite or compaction."""
        commits = self._live_commits()
        last_full_commit = self._latest(FULL) or ""
        replaced_folders = set(self._folders(commits)) - set(
            self._live_folders(commits)
        )
        older_commits = [
            commit for commit in self._all_commits() if commit < last_full_commit
        ]
        return [
            f"{self.path}/{folder}"
            for folder in (*older_commits, *sorted(replaced_folders))
        ]

    def _updates(self, after: int, through: float = math.inf) -> list[str]:
        """Return the live append and upsert directories in the version range (``after``, ``through``]."""
        folders_in_range = (
            folder
            for folder in self._live_folders(self._live_commits())
            if after < _parse_commit_number(folder) <= through
        )
        return [
            folder
            for folder in folders_in_range
            if APPEND in folder or UPSERT in folder
        ]

    def _same_key(self, *conditions: str) -> Column:
        return expr(
            " and ".join(
                [
                    *(f"stored.{name} <=> incoming.{name}" for name in self.key),
                    *conditions,
                ]
            )
        )

    def _unwritten(self) -> DataFrame:
        if self.initial:
            return self.initial()
        if self.schema:
            return empty_table(self.spark, self.schema)
        raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")

    def _update(self, df: DataFrame, mode: str, after: int | None = None) -> DataFrame:
        """Commit an update. If ``after`` is given, the commit must immediately follow that version."""
        commit_number, strictly = (
            (self.version() + 1, False) if after is None else (after + 1, True)
        )
        if not self._lacks_initial():
            return self._write(df, mode, commit_number, strictly)
        written_df, _ = run_concurrently(
            self.spark,
            lambda: self._write(df, mode, commit_number, strictly),
            self._copy_initial,
        )
        return written_df

    def _copy_initial(self) -> None:
        with suppress(WriteConflict):
            self._commit(self.initial(), FULL, 0, strictly=True)

    def _write(
        self, df: DataFrame, mode: str, commit_number: int, strictly: bool = False
    ) -> DataFrame:
        folder = self._commit(df, mode, commit_number, strictly)
        written_df = (
            self.spark.read.schema(self.schema or df.schema)
            .parquet(folder)
            .drop("part")
        )
        if mode == FULL or not files.exists(self.spark, self.path + SCHEMA_SUFFIX):
            files.write_text(
                self.spark,
                self.path + SCHEMA_SUFFIX,
                json.dumps(describe_schema(written_df.schema)),
            )
        return written_df

    def _commit(
        self, df: DataFrame, mode: str, commit_number: int, strictly: bool
    ) -> str:
        """Commit ``df`` as ``commit_number``. On conflict, raise if ``strictly``, otherwise use the next free number."""
        name = f"{mode}-{uuid.uuid4().hex[:8]}{_PARTITIONED_SUFFIX if self.partition else ''}"
        self._write_files(df, self._folder(commit_number, name))
        while not files.claim(self.spark, self._claim(commit_number), name):
            if strictly:
                raise WriteConflict(
                    f"Commit {commit_number} of {self.path} has gone to another writer."
                )
            if not files.rename(
                self.spark,
                self._folder(commit_number, name),
                self._folder(commit_number + 1, name),
            ):
                raise OSError(
                    f"Could not renumber {self._folder(commit_number, name)}."
                )
            commit_number += 1
        files.write_text(
            self.spark, f"{self._folder(commit_number, name)}/_SUCCESS", ""
        )
        return self._folder(commit_number, name)

    def _write_files(self, df: DataFrame, folder: str) -> None:
        partition_cols = ["part"] if self.partition else []
        if self.schema:
            df = df.to(StructType.fromDDL(self.schema))
        if self.partition:
            # Rebalance so that small partitions get a single file and large ones are split across tasks.
            df = df.withColumn("part", expr(self.partition)).hint("rebalance", "part")
        sorted_df = df.sortWithinPartitions(*partition_cols, *self.key)
        sorted_df.write.options(**_parquet_options(df) | self.options).parquet(
            folder, partitionBy=partition_cols
        )

    def _folder(self, commit_number: int, name: str) -> str:
        return f"{self.path}/commit={commit_number:08d}-{name}"

    def _claim(self, commit_number: int) -> str:
        return f"{self.path}/_claims/{commit_number}"

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, f"{self.schema}, commit string")
        reader = self.spark.read.option("basePath", self.path)
        if self.schema:
            reader = reader.schema(f"{self.schema}, commit string")
        # A table first written without partitioning contains both layouts until it is compacted.
        folders_by_layout = (
            [
                folder
                for folder in folders
                if (_PARTITIONED_SUFFIX in folder) == is_partitioned
            ]
            for is_partitioned in (False, True)
        )
        scans = [
            reader.parquet(*(f"{self.path}/{folder}" for folder in group)).drop("part")
            for group in folders_by_layout
            if group
        ]
        return scans[0].unionByName(scans[1]) if len(scans) > 1 else scans[0]

    def _all_commits(self) -> list[str]:
        return [
            name
            for name in files.children(self.spark, self.path)
            if name.startswith("commit=")
        ]

    def _finished(self, commit: str) -> bool:
        """Return whether a commit is complete. Its claim suffices, as the writer may fail before writing ``_SUCCESS``."""
        marker_paths = (
            f"{self.path}/{commit}/_SUCCESS",
            f"{self._claim(_parse_commit_number(commit))}/{commit.partition('-')[2]}",
        )
        return any(
            files.exists(self.spark, marker_path) for marker_path in marker_paths
        )

    def _latest(self, mode: str = "") -> str | None:
        """Return the latest completed commit, optionally filtered by ``mode``."""
        return next(
            (
                name
                for name in reversed(self._all_commits())
                if mode in name and self._finished(name)
            ),
            None,
        )

    def _lacks_initial(self) -> bool:
        return self.initial is not None and self._latest(FULL) is None

    def _live_commits(self) -> list[str]:
        """Return the completed commits from the last full commit onward, oldest first."""
        live_commits = []
        for commit in filter(self._finished, reversed(self._all_commits())):
            live_commits.insert(0, commit)
            if FULL in commit:
                break
        return live_commits

    def _folders(
        self, commits: Sequence[str], parts: Collection[int] | None = None
    ) -> list[str]:
        """Return the data directories of ``commits``, oldest first: one per commit, or per commit and partition."""
        folders, partitioned_commits = (
            [
                commit
                for commit in commits
                if (_PARTITIONED_SUFFIX in commit) == is_partitioned
            ]
            for is_partitioned in (False, True)
        )
        if partitioned_commits and (parts is None or parts):
            pattern = f"{self.path}/{build_glob_pattern(partitioned_commits)}/part={'*' if parts is None else build_glob_pattern(parts)}"
            folders += [
                "/".join(path.split("/")[-2:])
                for path in files.glob_paths(self.spark, pattern)
            ]
        return sorted(folders)

    def _live_folders(
        self, commits: Sequence[str], parts: Collection[int] | None = None
    ) -> list[str]:
        folders = self._folders(commits, parts)
        last_compacted = {
            _parse_partition(folder): folder
            for folder in folders
            if COMPACTED in folder
        }
        return [
            folder
            for folder in folders
            if folder >= last_compacted.get(_parse_partition(folder), "")
        ]


def _parquet_options(df: DataFrame) -> dict[str, str]:
    # Dictionary encoding on continuous numeric columns doubles write time and saves no space.
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": "true"
        for name, dtype in df.dtypes
        if dtype in _LABEL_TYPES
    }
    encoding_options = {
        "compression": "zstd",
        "parquet.enable.dictionary": "false",
        **dictionary_options,
    }
    return {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        **encoding_options,
    }


def build_glob_pattern(names: Collection) -> str:
    """Return a glob pattern that matches exactly the given names."""
    return f"{{{','.join(map(str, names))}}}"


def _parse_commit_number(folder: str) -> int:
    return int(folder.removeprefix("commit=").split("-")[0])


def _parse_partition(folder: str) -> int | None:
    return int(folder.rpartition("=")[2]) if _PARTITIONED_SUFFIX in folder else None
