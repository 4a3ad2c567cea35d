"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of string collections.

Implements the algorithm of Bauer, Cox and Rosone (2011), with the longest common prefix (LCP) extension of Cox et
al. (2016). Strings are left-aligned, and each round inserts one symbol of every string, from the last column to the
first. Suffixes are never compared directly.

Many collections are built together. Each pass reads the previous pass's spill file sequentially, advances each
collection by a few rounds, and writes the next file, so only one collection's BWT is in memory at a time.
"""

import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched
from typing import NamedTuple, Self
from urllib.parse import urlparse

import numpy as np
from pyarrow.fs import FileSystem

from barflow.llm.ragged import lengths_to_offsets, run_bounds

ROUNDS_PER_PASS = 8

_Arrays = tuple[np.ndarray, ...]


class StringCollection(NamedTuple):
    """Non-empty strings, stored as possibly overlapping slices of ``data``."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


class SortedSuffixes(NamedTuple):
    """One entry per suffix, in sorted order. Ties are broken by string length (longest first), then input order."""

    # The byte preceding the suffix plus one, or 0 if the suffix is a whole string.
    bwt: np.ndarray
    # Length in bytes of the longest common prefix with the previous entry.
    lcp: np.ndarray
    # Start offset in the data, or -1 if the suffix is shorter than the minimum length.
    start: np.ndarray


class SpillFiles:
    """Stores arrays between passes in sequential files under ``folder``, or in memory if no folder is given.

    File names are unique per task attempt, and each file is deleted once the next one is written.
    """

    def __init__(self, folder: str | None):
        self._store = self._file = None
        if folder:
            location = folder if urlparse(folder).scheme else os.path.abspath(folder)
            self._store, self._folder = FileSystem.from_uri(location)
            self._store.create_dir(self._folder)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._replace_file(None)

    def hand_over(self, results: Iterable[_Arrays]) -> Iterable[_Arrays]:
        """Write all ``results`` eagerly, and return an iterable that reads them back lazily."""
        if self._store is None:
            return list(results)
        path = f"{self._folder}/{uuid.uuid4().hex}"
        layouts = []
        with self._store.open_output_stream(path, compression=None) as stream:
            for arrays in results:
                stream.writelines(array.data for array in arrays)
                layouts.append([(array.dtype, array.nbytes) for array in arrays])
        self._replace_file(path)
        return self._read(path, layouts)

    def _read(
        self, path: str, layouts: list[list[tuple[np.dtype, int]]]
    ) -> Iterator[_Arrays]:
        with self._store.open_input_stream(path, compression=None) as stream:
            for layout in layouts:
                yield tuple(
                    np.frombuffer(stream.read(size), dtype) for dtype, size in layout
                )

    def _replace_file(self, path: str | None) -> None:
        if self._file:
            self._store.delete_file(self._file)
        self._file = path


def sort_suffixes(
    collections: Sequence[StringCollection],
    spill_files: SpillFiles,
    min_length: int = 1,
) -> Iterator[SortedSuffixes]:
    """Sort the suffixes of each collection, and find the start offsets of those with at least ``min_length`` bytes."""
    builders = list(map(_BwtBuilder, collections))
    states = [builder.nothing() for builder in builders]
    for columns in batched(
        range(max(builder.sizes[0] for builder in builders), -1, -1), ROUNDS_PER_PASS
    ):
        builder_states = zip(builders, states, strict=True)
        states = spill_files.hand_over(
            reduce(builder.insert, columns, state) for builder, state in builder_states
        )
    for builder, (bwt, lcp) in zip(builders, states, strict=True):
        yield SortedSuffixes(bwt, lcp, builder.locate(bwt, min_length))


class _BwtBuilder:
    """Builds one collection's BWT. Between passes it keeps the row of each string's last inserted suffix in memory."""

    def __init__(self, strings: StringCollection):
        longest_first = np.argsort(-strings.sizes, kind="stable")
        self.data = strings.data
        self.starts = strings.starts[longest_first]
        self.sizes = strings.sizes[longest_first]
        # reaching[n] is the number of strings with at least n bytes.
        self.reaching = np.cumsum(np.bincount(self.sizes)[::-1])[::-1].tolist()
        # Rows of the last inserted suffixes in ascending order, and the start offsets of their strings.
        self.row = self.head = np.zeros(0, np.int64)

    def nothing(self) -> _Arrays:
        return tuple(
            np.zeros(0, np.min_scalar_type(int(max_value) + 1))
            for max_value in (self.data.max(), self.sizes[0])
        )

    def insert(self, state: _Arrays, column: int) -> _Arrays:
        """Insert the suffixes that start at ``column``, including the empty suffix of each string that ends there."""
        if column >= len(self.reaching):
            return state
        (bwt, lcp), num_started, num_active = (
            state,
            len(self.row),
            self.reaching[column],
        )
        order = np.argsort(bwt.take(self.row), kind="stable")
        rank, lcp_above, lcp_below = (
            values.take(order) for values in _extend_suffixes(bwt, lcp, self.row)
        )
        extended_rows = num_active + rank
        self.row = np.concatenate([np.arange(num_started, num_active), extended_rows])
        self.head = np.concatenate(
            [self.starts[num_started:num_active], self.head.take(order)]
        )
        is_existing = np.ones(len(bwt) + num_active, bool)
        is_existing[self.row] = False
        bwt, lcp = _scatter(bwt, is_existing), _scatter(lcp, is_existing)
        if column:
            bwt[self.row] = (
                self.data.take(self.head + (column - 1)).astype(bwt.dtype) + 1
            )
        lcp.put(extended_rows + 1, lcp_below, mode="clip")
        lcp[extended_rows] = lcp_above
        return bwt, lcp

    def locate(self, bwt: np.ndarray, min_length: int) -> np.ndarray:
        """Recover suffix start offsets by following the LF mapping from each string's empty suffix to the full string."""
        lf_mapping = np.empty(len(bwt), np.int64)
        suffix_starts = np.full(len(bwt), -1)
        lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
        rows = np.arange(len(self.starts))
        ends = self.starts + self.sizes
        for suffix_length, num_active in enumerate(self.reaching[1:], 1):
            rows = lf_mapping.take(rows[:num_active])
            if suffix_length >= min_length:
                suffix_starts[rows] = ends[:num_active] - suffix_length
        return suffix_starts


def _extend_suffixes(bwt: np.ndarray, lcp: np.ndarray, rows: np.ndarray) -> _Arrays:
    """Extend the suffixes at ``rows`` by one symbol, and return their ranks and their LCPs with both neighbours.

    The neighbours are the extensions of the nearest entries with the same BWT symbol, so each LCP is one plus the
    minimum LCP over the range up to that entry. Repetitive text produces long runs of one symbol, so ranks are
    computed per run.
    """
    bounds = run_bounds(bwt)
    symbols = bwt.take(bounds[:-1], mode="clip")
    runs_by_symbol = np.argsort(symbols, kind="stable")
    sorted_indices = np.empty_like(runs_by_symbol)
    ranks = lengths_to_offsets(np.diff(bounds).take(runs_by_symbol, mode="clip"))
    sorted_indices[runs_by_symbol] = np.arange(len(runs_by_symbol))
    run_ids = np.searchsorted(bounds, rows, "right") - 1
    sorted_index = sorted_indices.take(run_ids)
    offset_in_run = rows - bounds.take(run_ids)

    def compute_lcp_between_runs(left_index: np.ndarray) -> np.ndarray:
        left_run, right_run = (
            runs_by_symbol.take(index, mode="clip")
            for index in (left_index, left_index + 1)
        )
        same_symbol = (symbols.take(left_run) == symbols.take(right_run)) & (
            left_run < right_run
        )
        # Reverse the gaps so that reduceat does not scan the ranges between them.
        gaps = bounds.take(
            np.stack([left_run[same_symbol] + 1, right_run[same_symbol]], axis=1)[::-1]
        )
        prefix_lengths = np.zeros(len(left_run), lcp.dtype)
        prefix_lengths[same_symbol] = (
            np.minimum(
                np.minimum.reduceat(lcp, gaps.ravel())[::2], lcp.take(gaps[:, 1])
            )[::-1]
            + 1
        )
        return prefix_lengths

    lcp_above = lcp.take(rows) + 1
    lcp_below = lcp.take(rows + 1, mode="clip") + 1
    first_in_run = np.flatnonzero(offset_in_run == 0)
    last_in_run = np.flatnonzero(bounds.take(run_ids + 1) == rows + 1)
    lcp_above[first_in_run], lcp_below[last_in_run] = compute_lcp_between_runs(
        sorted_index.take(first_in_run) - 1
    ), compute_lcp_between_runs(sorted_index.take(last_in_run))
    return ranks.take(sorted_index) + offset_in_run, lcp_above, lcp_below


def _scatter(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    result = np.zeros(len(mask), values.dtype)
    result[mask] = values
    return result
