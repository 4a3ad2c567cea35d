"""Near-duplicate detection with SimHash (Charikar, 2002) and an inverted index keyed by byte position and value.

Fingerprints at Hamming distance ``d`` have the same byte in at least ``8 - d`` positions. The index maps each
position and byte to a posting list of fingerprints. Pairs are counted across these lists, and the exact distance
is computed only for pairs that reach that threshold.

A single global index would have only 2,048 posting lists, each growing with the corpus. The index is therefore built
per *cell*: a bucket of fingerprints that agree at a fixed set of positions, with enough such sets that every close
pair shares a cell. Identical fingerprints are deduplicated, and oversized cells are split on additional positions.
"""

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from barflow.llm.components import find_connected_components
from barflow.llm.corpus import (
    default_parallelism,
    compute_num_groups,
    with_row_key,
    row_key,
    prepare_for_skew_join,
    text_or_empty,
)
from barflow.llm.ragged import slices_by_size, concat_ranges, run_bounds
from barflow.operators.skew import broadcast_if_small
from barflow.session import materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
CELL_SIZE = 1024

_BYTE_POSITIONS = range(8)
_ENTRIES_PER_TASK = 250_000
_PAIRS_PER_BATCH = 1 << 20
_SEED = 42
# Long texts are tokenised in chunks of about 1 MB.
_CHUNK_PATTERN = re.compile(rb".{1,1000000}\S*", re.DOTALL)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``key`` and its SimHash ``fingerprint`` as a signed 64-bit integer."""

    @arrow_udf("long")
    def simhash(batch: pa.Array) -> pa.Array:
        return pa.array(
            np.fromiter(
                (fingerprint(text, shingle_words) for text in batch.to_pylist()), "u8"
            ).view("i8")
        )

    fingerprint_col = simhash(text_or_empty().cast("binary"))
    return docs.select(row_key().alias("key"), fingerprint_col.alias("fingerprint"))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of ``text`` as the bitwise majority of its shingles' XXH64 hashes.

    Lowercasing and whitespace splitting apply to ASCII characters only.
    """
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in _CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        shingles = map(
            b" ".join, zip(*(words[start:] for start in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles, words = num_shingles + len(hashes), words[len(hashes) :]
    if words and not num_shingles:
        return xxh64_intdigest(b" ".join(words), _SEED)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), "little")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    A text shorter than one shingle is treated as a single shingle. Null, empty and blank texts have fingerprint 0
    and are matched like any other; a tied majority vote leaves the bit unset. Rows with a null id are matched too,
    and ``component_id`` is null only if all ids in the component are null. Duplicate rows get the same result,
    texts are never truncated, and other columns are ignored. Empty input produces empty output.
    """
    fingerprints_df, representatives_df = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    return fingerprints_df.join(representatives_df, "fingerprint").selectExpr(
        "key.doc_id", "fingerprint", "first.doc_id as component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per ``find_near_duplicates`` component: the one with the smallest id."""
    _, representatives_df = _cluster_fingerprints(docs, shingle_words, max_distance)
    keys_df = representatives_df.select(col("first").alias("key")).distinct()
    # Drop exact duplicates first, so that the join can reuse the resulting partitioning by key.
    return (
        with_row_key(docs).dropDuplicates(["key"]).join(keys_df, "key").select("row.*")
    )


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints that give the same components as all close pairs."""
    if not 0 <= max_distance <= len(_BYTE_POSITIONS) - 2:
        raise ValueError("The distance must be from 0 to 6 bits.")
    # The differing bits affect at most max_distance of these blocks, so at least two blocks match exactly.
    blocks = [
        part.tolist() for part in np.array_split(_BYTE_POSITIONS, max_distance + 2)
    ]
    coarse_masks = [
        _byte_mask(first + second) for first, second in combinations(blocks, 2)
    ]
    fine_masks = [
        _byte_mask(positions)
        for positions in combinations(
            _BYTE_POSITIONS, len(_BYTE_POSITIONS) - max_distance
        )
    ]
    cell = col("fingerprint").bitwiseAND(col("mask")).alias("cell")

    entries = fingerprints_df.select(
        "fingerprint", explode(lit(coarse_masks).cast("array<long>")).alias("mask")
    ).select("*", cell)
    oversized_cells = (
        entries.groupBy("mask", "cell").count().filter(col("count") > cell_size)
    )
    entries = entries.join(
        broadcast_if_small(materialise(oversized_cells)), ["mask", "cell"], "left"
    )
    # Only max_distance bytes can vary within a fine cell, which bounds its size regardless of data skew.
    refined_masks = F.filter(
        lit(fine_masks).cast("array<long>"),
        lambda mask: mask.bitwiseAND(col("mask")) == col("mask"),
    )
    masks = when(col("count").isNull(), array("mask")).otherwise(refined_masks)
    entries = entries.select("fingerprint", explode(masks).alias("mask"))
    num_tasks = compute_num_groups(
        fingerprints_df.count() * len(coarse_masks),
        _ENTRIES_PER_TASK,
        2 * default_parallelism(fingerprints_df),
    )
    entries = entries.withColumn("task", pmod(xxhash64("mask", cell), lit(num_tasks)))
    return entries.groupBy("task").applyInArrow(
        lambda table: _link_cells(table, max_distance), "a long, b long"
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row fingerprints, and a mapping from each distinct one to its component's ``first`` row key."""
    fingerprints_df = materialise(compute_fingerprints(docs, shingle_words))
    min_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"]
    distinct_df = materialise(
        fingerprints_df.groupBy("fingerprint").agg(min_key.alias("key"))
    )
    roots_df = find_connected_components(
        link_fingerprints(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    distinct_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    representatives_df = prepare_for_skew_join(
        distinct_df.groupBy("root").agg(min_key.alias("first"))
    )
    return fingerprints_df, distinct_df.join(representatives_df, "root").select(
        "fingerprint", "first"
    )


def _byte_mask(positions: list[int] | tuple[int, ...]) -> int:
    return int.from_bytes(
        bytes(255 * (position in positions) for position in _BYTE_POSITIONS),
        "little",
        signed=True,
    )


def _link_cells(entries: pa.Table, max_distance: int) -> pa.Table:
    """Index a task's cells and return one edge from each non-root fingerprint to the root of its local component."""
    masks = entries["mask"].to_numpy()
    fingerprints, node_ids = np.unique(
        entries["fingerprint"].to_numpy(), return_inverse=True
    )
    roots = np.arange(len(fingerprints))
    for mask in np.unique(masks):
        members = np.unique(node_ids[masks == mask])
        for a, b in _find_close_pairs(fingerprints[members], mask, max_distance):
            roots = _union_sets(roots, members[a], members[b])
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return pa.table({"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]})


def _find_close_pairs(
    fingerprints: np.ndarray, mask: np.int64, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of pairs within ``max_distance`` that share a cell under ``mask``, in bounded batches."""
    is_fixed = np.array([mask]).view(np.uint8) > 0
    # Fixed positions always match within a cell, so index one only if a close pair could differ at all the others.
    positions = np.argsort(is_fixed, kind="stable")[
        : max(np.count_nonzero(~is_fixed), max_distance + 1)
    ]
    min_matches = len(positions) - max_distance
    cell_ids = np.unique(fingerprints & mask, return_inverse=True)[1]
    terms = (
        (cell_ids[:, None] * 8 + positions) * 256
        + fingerprints.view(np.uint8).reshape(-1, 8)[:, positions]
    ).ravel()
    order = np.argsort(terms, kind="stable")
    postings = order // len(positions)
    bounds = run_bounds(terms[order])
    # For each fingerprint and position, the offset and length of the remainder of its posting list.
    tail_starts = np.empty_like(order)
    tail_lengths = np.empty_like(order)
    tail_starts[order] = np.arange(1, len(order) + 1)
    tail_lengths[order] = np.repeat(bounds[1:], np.diff(bounds)) - tail_starts[order]
    tail_starts = tail_starts.reshape(len(fingerprints), -1)
    tail_lengths = tail_lengths.reshape(len(fingerprints), -1)
    for batch in slices_by_size(tail_lengths.sum(axis=1), _PAIRS_PER_BATCH):
        left = np.repeat(
            np.arange(batch.start, batch.stop), tail_lengths[batch].sum(axis=1)
        )
        right = postings[
            concat_ranges(tail_starts[batch].ravel(), tail_lengths[batch].ravel())
        ]
        pairs, match_counts = np.unique(
            left * len(fingerprints) + right, return_counts=True
        )
        a, b = np.divmod(pairs[match_counts >= min_matches], len(fingerprints))
        is_close = (
            np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
            <= max_distance
        )
        yield a[is_close], b[is_close]


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of each pair in ``a`` and ``b``. ``roots`` maps every node to the smallest member of its set."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
