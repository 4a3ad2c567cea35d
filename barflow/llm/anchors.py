"""Split texts into short overlapping runs so that identical windows always fall in runs with the same anchor.

A window's anchor is its minimizer (Roberts et al., 2004): the minimum hash over its k-mers, where k is about half
the window length. It depends only on the window's bytes, and adjacent windows usually share it.
"""

from typing import NamedTuple

import numpy as np

from barflow.llm.ragged import concat_ranges, run_bounds, splitmix64

# Process the data in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
# Shorter anchors repeat more often by chance, while longer ones change more often between windows.
_ANCHOR_LENGTH_RATIO = 0.56


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows in one text that share an anchor. Each covers ``size`` bytes from ``start``."""

    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    text: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_length: int
) -> AnchorRuns:
    """Assign every window of ``window_length`` bytes to exactly one run of at most ``window_length`` windows."""
    anchor_length = max(1, int(_ANCHOR_LENGTH_RATIO * window_length))
    kmers_per_window = window_length - anchor_length + 1
    change_positions, anchors = _find_anchor_changes(
        data, anchor_length, kmers_per_window
    )
    ends = np.maximum(offsets[1:] - window_length + 1, offsets[:-1])
    boundaries = np.sort(
        np.concatenate([change_positions, offsets, ends]), kind="stable"
    )
    boundaries = boundaries[run_bounds(boundaries)[:-1]]
    text_ids = np.repeat(
        np.arange(len(ends)), np.diff(np.searchsorted(boundaries, offsets))
    )
    # Skip windows that span two texts. Split periodic segments, whose anchor never changes, into several runs.
    runs_per_segment = -(-np.diff(boundaries) // kmers_per_window) * (
        boundaries[:-1] < ends[text_ids]
    )
    segment_ids = np.repeat(np.arange(len(runs_per_segment)), runs_per_segment)
    starts = boundaries[segment_ids] + kmers_per_window * concat_ranges(
        np.zeros_like(runs_per_segment), runs_per_segment
    )
    sizes = (
        np.minimum(boundaries[segment_ids + 1] - starts, kmers_per_window)
        + window_length
        - 1
    )
    return AnchorRuns(
        starts,
        sizes,
        splitmix64(anchors[np.searchsorted(change_positions, starts, "right") - 1]),
        text_ids[segment_ids],
    )


def _find_anchor_changes(
    data: np.ndarray, anchor_length: int, kmers_per_window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and anchors of the windows whose anchor differs from the previous window's."""
    window_length = anchor_length + kmers_per_window - 1
    factors = splitmix64(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    positions = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    previous_anchor = None
    for chunk_start in range(0, len(data) - window_length + 1, _CHUNK_SIZE):
        hashes = factors.take(
            data[chunk_start : chunk_start + _CHUNK_SIZE + window_length - 1]
        )
        for factor, step in zip(factors, _doubling_steps(anchor_length)):
            hashes = hashes[:-step] * factor + hashes[step:]
        for step in _doubling_steps(kmers_per_window):
            hashes = np.minimum(hashes[:-step], hashes[step:])
        changed = np.flatnonzero(
            np.concatenate([[hashes[0] != previous_anchor], hashes[1:] != hashes[:-1]])
        )
        positions.append(chunk_start + changed)
        anchors.append(hashes[changed])
        previous_anchor = hashes[-1]
    return np.concatenate(positions), np.concatenate(anchors)


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that build a sliding aggregate over ``width`` values by repeated doubling."""
    return [
        min(1 << level, width - (1 << level))
        for level in range((width - 1).bit_length())
    ]
