"""Shuffle small records in bulk, packed into one row per source and next-hop partition.

In an all-to-all shuffle, the number of packed rows would grow quadratically with the data and each would be nearly
empty. Each task's fan-out is therefore bounded, and records are routed over multiple hops when there are more
partitions than that.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from barflow.llm.corpus import group_by_partition_id
from barflow.llm.ragged import pack_binary_column, unpack_binary_column, run_bounds

# Equal-length columns. ``to`` holds each record's destination partition.
Records = dict[str, np.ndarray]


@dataclass(frozen=True)
class RecordShuffle:
    """A multi-hop shuffle. ``fields`` maps column names to numpy dtypes, and ``stops`` is the number of partitions."""

    fields: Mapping[str, str]
    stops: int
    fan_out: int

    def __post_init__(self):
        if self.fan_out < 2:
            raise ValueError("A task must be allowed to write to at least two others.")

    @property
    def schema(self) -> str:
        return ", ".join(["stop int", *(f"`{name}` binary" for name in self.fields)])

    def send(self, source_partition: int, records: Records) -> pa.Table:
        return self._letters(source_partition, records, self._spans()[0])

    def deliver(self, packed_df: DataFrame) -> GroupedData:
        """Route the packed rows from ``send`` to their destinations, returning one group per non-empty partition."""
        for span in self._spans()[1:]:
            packed_df = self._forward(packed_df, span)
        return group_by_partition_id(packed_df, "stop", self.stops)

    def open(self, packed_table: pa.Table) -> Records:
        return {
            name: unpack_binary_column(packed_table[name], dtype)
            for name, dtype in self.fields.items()
        }

    def _spans(self) -> list[int]:
        """Return each hop's span. A hop moves a record into the range of that many partitions around its destination."""
        spans = [1]
        while spans[0] * self.fan_out < self.stops:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _forward(self, packed_df: DataFrame, span: int) -> DataFrame:
        def route_partition(packed_table: pa.Table) -> pa.Table:
            return self._letters(
                packed_table["stop"][0].as_py(), self.open(packed_table), span
            )

        return group_by_partition_id(packed_df, "stop", self.stops).applyInArrow(
            route_partition, self.schema
        )

    def _letters(self, source_partition: int, records: Records, span: int) -> pa.Table:
        """Pack records into one row per next hop. Sources use different partitions of a range to balance the load."""
        order = np.argsort(records["to"], kind="stable")
        next_hops = (
            records["to"][order].astype(np.int32) // span * span
            + source_partition % span
        )
        bounds = run_bounds(next_hops)
        packed = {
            name: pack_binary_column(records[name][order].astype(dtype), bounds)
            for name, dtype in self.fields.items()
        }
        return pa.table({"stop": next_hops[bounds[:-1]], **packed})
