"""Exact substring deduplication: use suffix sorting to remove passages that occur in an earlier document.

A single task cannot sort the suffixes of the whole corpus, so the corpus is split into collections such that all
copies of a window land in the same one. Documents are hash-partitioned into blocks of a fixed target size, and then:

1. Each block reports its anchors and receives an anchor partition (``home``) for each one that occurs more than once.
2. The passages around those anchors are shuffled to their partitions. The remaining text cannot contain repeats.
3. Each partition builds the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of its passages,
   and uses them to find the windows that occur in an earlier document.

Hashes are used only for routing; nothing is merged or compared before the BWT is built. A hot anchor is spread over
several partitions, and only the first occurrences of a window in each are then compared across partitions.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, when
from pyspark.sql.types import StructType

from barflow.llm import passages
from barflow.llm.bwt import StringCollection, SpillFiles, SortedSuffixes, sort_suffixes
from barflow.llm.corpus import (
    default_parallelism,
    corpus_bytes,
    compute_num_groups,
    group_by_partition_id,
    select_id_and_text,
)
from barflow.llm.letters import RecordShuffle
from barflow.llm.ragged import (
    pack_binary_column,
    flatten_bytes,
    lengths_to_offsets,
    slices_by_size,
    concat_ranges,
    run_bounds,
    stretches,
    substrings,
)
from barflow.session import new_scratch_path

# Spans of ``size`` bytes starting at ``places``: confirmed repeats if ``window`` is null, otherwise candidates.
_FINDINGS = "places array<long>, size long, owner long, window binary"
_FOUND = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"

_MAX_LENGTH = 1000
_LAST = np.iinfo(np.int64).max
# Corpus size per build task, in blocks. All collections in a task share one spill file per pass.
_BLOCKS_PER_BUILD = 2
# Roughly balances the cost of a string, which is quadratic in its length, against its overlap with the next one.
_WINDOWS_PER_STRING = 64


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Repeat search settings. ``length`` is the minimum repeat length in bytes; the rest never affect the result."""

    length: int = 50
    block_bytes: int = 8 << 20
    # Approximate maximum number of occurrences of one anchor per partition.
    crowd: int = 4096
    # Target passage bytes per collection, small enough for a pass to stay in the CPU cache.
    collection_bytes: int = 1 << 17
    # Maximum number of tasks that a single task sends anchors to.
    fan_out: int = 512
    # Whether to spill to the shared directory between passes instead of keeping the data in memory.
    external: bool = True


def find_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Find all bytes covered by a ``search.length``-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``spans`` of repeated bytes in the UTF-8
    text, and the remaining ``kept`` bytes. Matches never cross document boundaries and are evaluated against the
    original input. Repeats within a document, or between rows with the same id, are retained. Null ids sort last,
    null text is treated as empty, texts are never truncated, and other columns are ignored. Empty input produces
    empty output.
    """

    def summarise_repeats(block: _Block, repeat_mask: np.ndarray) -> pa.Table:
        sizes = np.diff(block.offsets)
        row_indices, start, stop = stretches(repeat_mask, block.offsets)
        row_starts = block.offsets[row_indices]
        spans = pa.StructArray.from_arrays(
            [start - row_starts, stop - row_starts], ["start", "stop"]
        )
        bounds = np.searchsorted(row_indices, np.arange(len(sizes) + 1))
        return pa.table(
            {
                "doc_id": block.rows["doc_id"],
                "n_bytes": sizes,
                "spans": pa.ListArray.from_arrays(bounds.astype(np.int32), spans),
                "kept": pack_binary_column(
                    block.data[~repeat_mask],
                    block.offsets - lengths_to_offsets(stop - start)[bounds],
                ),
            }
        )

    return _map_blocks_with_repeat_mask(
        select_id_and_text(docs), search, summarise_repeats, _FOUND
    )


def remove_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` from ``text``, leaving all other columns unchanged.

    Partially covered multi-byte characters are removed entirely, and rows whose whole text is removed are dropped.
    Rows without repeats are returned unchanged, including those with null or empty text.
    """

    def strip_repeats(block: _Block, repeat_mask: np.ndarray) -> pa.Table:
        row_indices, start, stop = stretches(~repeat_mask, block.offsets)
        is_changed = np.bincount(row_indices, stop - start, len(block.rows)) < np.diff(
            block.offsets
        )
        fragments = {row: [] for row in np.flatnonzero(is_changed).tolist()}
        for row, begin, end in np.stack([row_indices, start, stop], axis=1)[
            is_changed[row_indices]
        ].tolist():
            fragments[row].append(
                block.data[begin:end].tobytes().decode(errors="ignore")
            )
        old_text = block.rows["text"].combine_chunks()
        new_text = pc.replace_with_mask(
            old_text,
            is_changed,
            pa.array(map("".join, fragments.values()), old_text.type),
        )
        is_emptied = pc.and_kleene(pa.array(is_changed), pc.equal(new_text, ""))
        return (
            block.rows.drop_columns("block")
            .set_column(1, "text", new_text)
            .filter(pc.invert(is_emptied))
        )

    # Alias pass-through columns by position so that they cannot collide with the search's internal columns.
    aliases = [
        name if name in ("doc_id", "text") else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]
    passthrough_cols = [name for name in aliases if name not in ("doc_id", "text")]
    rows = docs.toDF(*aliases).select(
        col("doc_id").cast("long"), col("text").cast("string"), *passthrough_cols
    )
    return (
        _map_blocks_with_repeat_mask(rows, search, strip_repeats, rows.schema)
        .select(*aliases)
        .toDF(*docs.columns)
    )


def _map_blocks_with_repeat_mask(
    rows: DataFrame,
    search: RepeatSearchConfig,
    block_fn: Callable[["_Block", np.ndarray], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``block_fn`` to each block and its mask of repeated bytes. All stages reuse one shuffle of the texts."""
    if not 0 < search.length <= _MAX_LENGTH:
        raise ValueError(
            f"The length of a repeat must be from 1 to {_MAX_LENGTH} bytes."
        )
    num_full_blocks = compute_num_groups(corpus_bytes(rows), search.block_bytes)
    num_blocks = max(num_full_blocks, default_parallelism(rows))
    num_builds = compute_num_groups(
        num_full_blocks,
        _BLOCKS_PER_BUILD,
        min(num_full_blocks, default_parallelism(rows)),
    )
    report_shuffle, assignment_shuffle = (
        RecordShuffle(fields, num_blocks, search.fan_out)
        for fields in (passages.ANCHOR_REPORT_FIELDS, passages.ANCHOR_ASSIGNMENT_FIELDS)
    )
    spill_dir = (
        new_scratch_path(rows.sparkSession, "suffix-passes")
        if search.external
        else None
    )

    def report_anchors(table: pa.Table) -> pa.Table:
        block = _Block(table)
        return report_shuffle.send(
            block.number, block.anchored(search.length, num_blocks).report()
        )

    def assign_partitions(messages: pa.Table) -> pa.Table:
        return assignment_shuffle.send(
            messages["stop"][0].as_py(),
            passages.assign_anchor_partitions(
                report_shuffle.open(messages), search.crowd
            ),
        )

    def extract_passages(table: pa.Table, messages: pa.Table) -> pa.Table:
        block = _Block(table)
        doc_ids = block.rows["doc_id"].fill_null(_LAST).to_numpy()
        return block.anchored(search.length, num_blocks).passages(
            assignment_shuffle.open(messages), doc_ids, search.crowd
        )

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with SpillFiles(spill_dir) as spill_files:
            yield from _compare_passages(
                pa.Table.from_batches(batches).sort_by("home"), search, spill_files
            )

    def finalise_block(table: pa.Table, spans: pa.Table) -> pa.Table:
        block = _Block(table)
        return block_fn(
            block, block.covered(spans["start"].to_numpy(), spans["size"].to_numpy())
        )

    blocks = group_by_partition_id(
        rows.withColumn("block", pmod(F.hash("doc_id", "text"), lit(num_blocks))),
        "block",
        num_blocks,
    )
    assignments_df = report_shuffle.deliver(
        blocks.applyInArrow(report_anchors, report_shuffle.schema)
    ).applyInArrow(assign_partitions, assignment_shuffle.schema)
    passages_df = blocks.cogroup(
        assignment_shuffle.deliver(assignments_df)
    ).applyInArrow(extract_passages, passages.PASSAGES_SCHEMA)
    passages_df = passages_df.withColumn(
        "build", (col("home") % num_builds).cast("int")
    )
    spans = _resolve_repeated_spans(
        group_by_partition_id(passages_df, "build", num_builds).applyInArrow(
            find_matches, _FINDINGS
        )
    )
    return blocks.cogroup(
        group_by_partition_id(spans, "block", num_blocks)
    ).applyInArrow(finalise_block, schema)


class _Block:
    """The documents of one block, sorted deterministically so that byte offsets are consistent across stages."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.data, self.offsets = flatten_bytes(self.rows["text"])

    def anchored(self, length: int, buckets: int) -> passages.AnchoredBlock:
        return passages.AnchoredBlock(
            self.number, self.data, self.offsets, length, buckets
        )

    def covered(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes covered by the given spans.

        Each window is reported only once, so no two spans share a start offset or a stop offset.
        """
        deltas = np.zeros(len(self.data) + 1, np.int16)
        deltas[starts] += 1
        deltas[starts + sizes] -= 1
        return np.cumsum(deltas[:-1], dtype=np.int16) > 0


def _compare_passages(
    passage_table: pa.Table, search: RepeatSearchConfig, spill_files: SpillFiles
) -> Iterator[pa.RecordBatch]:
    """Yield the matches among passages sorted by ``home``. An anchor partition is never split across collections."""
    partition_bounds = run_bounds(passage_table["home"].to_numpy())
    offsets = lengths_to_offsets(pc.binary_length(passage_table["text"]).to_numpy())
    chunks = slices_by_size(np.diff(offsets[partition_bounds]), search.collection_bytes)
    parts = [
        passage_table[partition_bounds[chunk.start] : partition_bounds[chunk.stop]]
        for chunk in chunks
    ]
    collections = [
        _split_passages(*flatten_bytes(part["text"]), search.length) for part in parts
    ]
    for part, suffixes in zip(
        parts, sort_suffixes(collections, spill_files, search.length), strict=True
    ):
        yield from _find_duplicate_windows(part, suffixes, search.length)


def _split_passages(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> StringCollection:
    """Split each passage evenly into overlapping strings, so that each window falls in exactly one string."""
    window_counts = np.diff(offsets) - length + 1
    string_counts = -(-window_counts // _WINDOWS_PER_STRING)
    passage_ids = np.repeat(np.arange(len(string_counts)), string_counts)
    split_indices = concat_ranges(np.zeros_like(string_counts), string_counts)
    starts, next_starts = (
        offsets[passage_ids]
        + index * window_counts[passage_ids] // string_counts[passage_ids]
        for index in (split_indices, split_indices + 1)
    )
    return StringCollection(data, starts, next_starts - starts + length - 1)


def _find_duplicate_windows(
    passage_table: pa.Table, suffixes: SortedSuffixes, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the confirmed repeats, then the hot-anchor candidates that must be compared across partitions.

    Adjacent suffixes with an LCP of at least ``length`` start with the same window. Every occurrence outside the
    earliest document containing that window is a repeat.
    """
    data, offsets = flatten_bytes(passage_table["text"])
    doc_ids = passage_table["owner"].to_numpy()
    position_shifts = passage_table["place"].to_numpy() - offsets[:-1]
    valid_indices = np.flatnonzero(suffixes.start >= 0)
    starts = suffixes.start[valid_indices]
    is_new_window = suffixes.lcp[valid_indices] < length
    passage_ids = np.repeat(np.arange(len(passage_table)), np.diff(offsets))[starts]
    window_ids = np.cumsum(is_new_window) - 1
    is_duplicate = (
        doc_ids[passage_ids]
        > np.minimum.reduceat(doc_ids[passage_ids], np.flatnonzero(is_new_window))[
            window_ids
        ]
    )

    def build_batch(
        passage_ids: np.ndarray,
        starts: np.ndarray,
        bounds: np.ndarray,
        sizes: np.ndarray,
        windows: pa.Array,
    ):
        positions = pa.ListArray.from_arrays(
            bounds.astype(np.int32), starts + position_shifts[passage_ids]
        )
        match_doc_ids = doc_ids[passage_ids[bounds[:-1]]]
        return pa.record_batch(
            {
                "places": positions,
                "size": sizes,
                "owner": match_doc_ids,
                "window": windows,
            }
        )

    is_repeat_start = np.zeros(len(data), bool)
    is_repeat_start[starts[is_duplicate]] = True
    run_passage_ids, begin, end = stretches(is_repeat_start, offsets)
    yield build_batch(
        run_passage_ids,
        begin,
        np.arange(len(begin) + 1),
        end - begin + length - 1,
        pa.nulls(len(begin), pa.binary()),
    )

    if len(
        candidates := np.flatnonzero(
            passage_table["crowded"].to_numpy()[passage_ids] & ~is_duplicate
        )
    ):
        bounds = run_bounds(window_ids[candidates])
        sizes = np.full(len(bounds) - 1, length)
        yield build_batch(
            passage_ids[candidates],
            starts[candidates],
            bounds,
            sizes,
            substrings(data, starts[candidates[bounds[:-1]]], sizes),
        )


def _resolve_repeated_spans(matches_df: DataFrame) -> DataFrame:
    """Resolve hot-anchor windows, which have one row per anchor partition. Confirmed repeats pass straight through."""
    window_spec = Window.partitionBy(
        "window", when(col("window").isNull(), col("places")[0])
    )
    with_earliest_df = matches_df.withColumn(
        "earliest", F.min("owner").over(window_spec)
    )
    spans = with_earliest_df.filter("window is null or owner > earliest").select(
        explode("places").alias("place"), "size"
    )
    return spans.selectExpr(
        f"int(place div {passages.BLOCK_STRIDE}) as block",
        f"place % {passages.BLOCK_STRIDE} as start",
        "size",
    )
