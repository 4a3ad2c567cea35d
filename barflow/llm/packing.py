"""Pack documents into training sequences with bounded-space online best-fit bin packing.

Only documents longer than a sequence are split. The pieces are hash-partitioned into fixed-size groups (lanes),
so no single source or long document can skew a task, and each lane streams through one packer.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    pmod,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from barflow.llm.corpus import MAX_TASKS, compute_num_groups, select_id_and_text
from barflow.llm.ragged import (
    pack_binary_column,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from barflow.llm.tokens import BATCH_BYTES, broadcast_encoder
from barflow.session import materialise

SEQUENCE_TOKENS = 2048

_PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
)
_PLACEMENT_FIELDS = [
    StructField("sequence_id", LongType()),
    StructField("offset", LongType()),
]
_LANE_SHIFT = 32


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise each row, append ``end_id``, and split it into pieces of ``capacity`` tokens; the first may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, ``ids``
    (little-endian 32-bit) and their checksum ``ids_crc32``. A null or empty text yields one piece with only the end
    id. Rows with a null or duplicate id are split like any other. Other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, end_id)

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            token_ids, doc_offsets = encoder.value.encode(batch["text"])
            doc_lengths = np.diff(doc_offsets)
            piece_counts = -(-doc_lengths // capacity)
            row_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            end = (
                doc_lengths[row_idx]
                - (piece_counts[row_idx] - 1 - piece_idx) * capacity
            )
            start = np.maximum(end - capacity, 0)
            piece_offsets = lengths_to_offsets(end - start)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids_crc32": pa.array(
                        map(zlib.crc32, np.split(token_ids, piece_offsets[1:-1])),
                        pa.int64(),
                    ),
                    "ids": pack_binary_column(token_ids, piece_offsets),
                }
            )

    return select_id_and_text(docs).mapInArrow(split_into_pieces, _PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = 1024,
    lookahead: int = 2048,
    lane_pieces: int = 32_768,
    lane_tokens: int = 1 << 24,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``. Sequences have no gaps and hold at most ``capacity`` tokens.

    Each lane runs in its own task and holds at most roughly ``lane_pieces`` pieces and ``lane_tokens`` tokens. Pieces
    are processed in buckets of about ``lookahead``, longest first, so that short ones are left to fill gaps; a
    placement is never revised. The order depends only on the pieces, so tie-breaking and task retries are
    deterministic. Drop ``ids`` first to get only the packing plan. Empty input returns an empty DataFrame.
    """
    pieces = materialise(pieces.drop("sequence_id", "offset"))
    num_pieces, num_tokens = pieces.agg(count("*"), F.sum("length")).first()
    num_lanes = max(
        compute_num_groups(num_pieces, lane_pieces),
        compute_num_groups(num_tokens or 0, lane_tokens),
    )
    bucket = pmod(
        xxhash64("doc_id", "piece", "ids_crc32"),
        lit(compute_num_groups(num_pieces, lookahead, num_lanes)),
    )
    partitioned_df = pieces.withColumn(
        "sequence_id", shiftleft(bucket % num_lanes, _LANE_SHIFT)
    )
    partitioned_df = partitioned_df.repartitionById(
        min(num_lanes, MAX_TASKS), (bucket % num_lanes).cast("int")
    )

    def assign_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_lane, bins = None, None
        for batch in batches:
            placements = np.empty((2, len(batch)), np.int64)
            for row_idx, (lane, length) in enumerate(
                zip(batch["sequence_id"].to_pylist(), batch["length"].to_pylist())
            ):
                if lane != current_lane:
                    current_lane = lane
                    bins = OpenBins(capacity, open_bins, first_id=lane)
                placements[:, row_idx] = bins.place(length)
            batch = batch.drop_columns("sequence_id")
            yield batch.append_column(
                "sequence_id", pa.array(placements[0])
            ).append_column("offset", pa.array(placements[1]))

    partitioned_df = partitioned_df.sortWithinPartitions(
        "sequence_id", bucket, desc("length"), "doc_id", "start", "ids_crc32"
    )
    return partitioned_df.mapInArrow(
        assign_sequences, StructType([*pieces.schema.fields, *_PLACEMENT_FIELDS])
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


class OpenBins:
    """Best-fit packer with at most ``limit`` open sequences. Bit ``n`` is set if any has exactly ``n`` free slots."""

    def __init__(self, capacity: int, limit: int, first_id: int = 0):
        self.capacity = capacity
        self.limit = limit
        self.open = 0
        self._next_id = first_id
        self._bitset = 0
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Add a piece to the sequence where it leaves the fewest free slots, and return the sequence id and offset."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece of {length} ids does not fit a sequence of {self.capacity}."
            )
        if self._bitset >> length:
            sequence_id, free_slots = self._take_fullest(length)
        else:
            sequence_id = self._next_id
            free_slots = self.capacity
            self._next_id += 1
        if free_slots > length:
            self._with_room[free_slots - length].append(sequence_id)
            self._bitset |= 1 << (free_slots - length)
            self.open += 1
            if self.open > self.limit:
                self._take_fullest(1)
        return sequence_id, self.capacity - free_slots

    def _take_fullest(self, min_free_slots: int) -> tuple[int, int]:
        candidate_bits = self._bitset >> min_free_slots
        free_slots = (
            min_free_slots + (candidate_bits & -candidate_bits).bit_length() - 1
        )
        sequence_id = self._with_room[free_slots].pop()
        if not self._with_room[free_slots]:
            self._bitset ^= 1 << free_slots
        self.open -= 1
        return sequence_id, free_slots
