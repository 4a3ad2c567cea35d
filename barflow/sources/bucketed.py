"""A secondary, bucketed layout for read-heavy tables that are processed by symbol.

Commits are partitioned by month, which suits updates but forces a shuffle in every job that reads full histories.
A bucketed snapshot performs that shuffle once. Windows, aggregations and joins by symbol then need no further shuffle,
and bucket pruning limits a read of a few symbols to their buckets.

The snapshot is updated incrementally in layers. Each layer holds only the rows written since the previous one, with
the same bucketing, so a daily update writes one day's rows. Spark reads a bucket's files from all layers in one task.
"""

import re
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame

from barflow.functions.literals import literal
from barflow.operators.frames import with_columns, get_shuffle_partitions
from barflow.sources import files
from barflow.sources.stored_table import UPSERT, StoredTable, build_glob_pattern

_SNAPSHOT_NAME_PATTERN = re.compile(r"version-(\d+)-buckets-(\d+)-")
_LAYERS_MARKER_FILE = "_LAYERS_BELOW"
# Layer types: the full table, inserts only, or upserts that may replace earlier rows.
_WHOLE = "whole"
_ADDITIONS = "additions"
_CHANGES = "changes"


class _BucketedSnapshot(NamedTuple):
    """A bucketed snapshot of the table at ``version``. ``layers`` lists its directory names, oldest first."""

    version: int
    buckets: int
    layers: list[str]


class BucketedTable(StoredTable):
    """A stored table with a declared schema that can be bucketed by its first key column.

    Reads use the bucketed snapshot if it is up to date and fall back to the commits otherwise. The snapshot's directory
    name and marker file hold all the metadata Spark needs, so any session can read it without a metastore.
    """

    def lay_out(self, num_buckets: int | None = None) -> None:
        """Write the current rows as one sorted file per bucket, unless that snapshot already exists.

        Defaults to one bucket per shuffle partition, which lets Spark optimise away even an explicit repartition.
        """
        if not self.version():
            self.replace(self.read())
        version = None
        # Retry on a concurrent commit, whose rows would otherwise be duplicated in the next layer.
        while version != self.version():
            version, df = self.version(), super().read()
        num_buckets = num_buckets or get_shuffle_partitions(df)
        snapshot = self._newest_copy()
        if not snapshot or (
            snapshot.version,
            snapshot.buckets,
            len(snapshot.layers),
        ) != (version, num_buckets, 1):
            self._write_layer(df, version, num_buckets, _WHOLE, below=[])

    def catch_up(self) -> None:
        """Refresh the bucketed snapshot, if any, by appending a layer, or rebuild it if the table was rewritten."""
        snapshot = self._newest_copy()
        if not snapshot or (version := self.version()) == snapshot.version:
            return
        update_dirs = self._updates(snapshot.version, version)
        if self.rewritten_since(snapshot.version):
            self.lay_out(snapshot.buckets)
        else:
            layer_type = (
                _CHANGES
                if any(UPSERT in update_dir for update_dir in update_dirs)
                else _ADDITIONS
            )
            self._write_layer(
                self._scan(update_dirs),
                version,
                snapshot.buckets,
                layer_type,
                below=snapshot.layers,
            )

    def read(
        self,
        row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
        parts: Collection[int] | None = None,
    ) -> DataFrame:
        snapshot = self._newest_copy() if parts is None else None
        if snapshot is None or snapshot.version != self.version():
            return super().read(row_filter, parts)
        location = literal(f"{self._copies()}/{build_glob_pattern(snapshot.layers)}")
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"""
                create table {table_name} ({self.schema}, commit string) using parquet location {location}
                clustered by ({self.key[0]}) sorted by ({", ".join(self.key)}) into {snapshot.buckets} buckets"""
            )
            df = row_filter(self.spark.table(table_name))
        if any(_CHANGES in layer for layer in snapshot.layers):
            # Each key maps to one bucket, so dropping superseded rows needs no shuffle. Base layer rows have a null commit.
            latest_upsert = f"max(if(contains(commit, '{UPSERT}'), commit, '')) over (partition by {', '.join(self.key)})"
            df = (
                with_columns(df, is_current=f"coalesce(commit, '') >= {latest_upsert}")
                .filter("is_current")
                .drop("is_current")
            )
        return df.drop("commit")

    def compact(self) -> None:
        """Compact the table and rebuild its bucketed snapshot, if any, as a single layer."""
        super().compact()
        if snapshot := self._newest_copy():
            self.lay_out(snapshot.buckets)

    def superseded(self) -> list[str]:
        active_layers = snapshot.layers if (snapshot := self._newest_copy()) else [""]
        stale_layers = (
            name
            for name in files.children(self.spark, self._copies())
            if name < active_layers[-1] and name not in active_layers
        )
        return [
            *super().superseded(),
            *(f"{self._copies()}/{name}" for name in stale_layers),
        ]

    def _write_layer(
        self,
        df: DataFrame,
        version: int,
        num_buckets: int,
        layer_type: str,
        below: Sequence[str],
    ) -> None:
        """Write a layer and commit it by renaming its marker file into place. The marker lists the layers ``below`` it."""
        label = f"version-{version:08d}-buckets-{num_buckets}-{layer_type}"
        layer_dir = (
            f"{self._copies()}/{self._next_layer():08d}-{label}-{uuid.uuid4().hex[:8]}"
        )
        # Repartitioning and bucketing use the same hash, so each task writes one file.
        writer = (
            df.repartition(num_buckets, self.key[0])
            .write.bucketBy(num_buckets, self.key[0])
            .sortBy(*self.key)
        )
        with self._catalog_entry() as table_name:
            writer.saveAsTable(table_name, "parquet", path=layer_dir)
        files.write_text(self.spark, f"{layer_dir}/_pending", "\n".join(below))
        if not files.rename(
            self.spark, f"{layer_dir}/_pending", f"{layer_dir}/{_LAYERS_MARKER_FILE}"
        ):
            raise OSError(f"Could not finish {layer_dir}.")

    def _copies(self) -> str:
        # Qualify the path, since the catalog would resolve a relative one against its warehouse directory.
        return files.qualify_path(self.spark, f"{self.path}/_bucketed")

    def _next_layer(self) -> int:
        return (
            max(
                (
                    int(name.partition("-")[0])
                    for name in files.children(self.spark, self._copies())
                ),
                default=0,
            )
            + 1
        )

    def _newest_copy(self) -> _BucketedSnapshot | None:
        if not (
            marker_paths := files.glob_paths(
                self.spark, f"{self._copies()}/*/{_LAYERS_MARKER_FILE}"
            )
        ):
            return None
        earlier_layers = files.read_bytes(self.spark, marker_paths[-1]).decode().split()
        latest_layer = marker_paths[-1].split("/")[-2]
        return _BucketedSnapshot(
            *map(int, _SNAPSHOT_NAME_PATTERN.search(latest_layer).groups()),
            [*earlier_layers, latest_layer],
        )

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary name for an external table used only for planning. Dropping it on exit keeps the files."""
        table_name = f"barflow_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"drop table if exists {table_name}")
