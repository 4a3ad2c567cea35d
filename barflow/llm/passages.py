"""Assign each potentially duplicated passage a partition key (``home``) that co-locates all copies of its windows.

The key is the minimum hash of the corpus pages on which an anchor occurs. The anchors of a duplicated passage
occur on the same pages, so they usually get the same key, and the passage is shuffled as a single row.
"""

import numpy as np
import pyarrow as pa

from barflow.llm.anchors import find_anchor_runs
from barflow.llm.letters import Records
from barflow.llm.ragged import concat_ranges, run_bounds, splitmix64, substrings

# The high half of an anchor's hash selects the bucket that counts it, and only the low half is sent in the shuffle.
ANCHOR_REPORT_FIELDS = {
    "to": "<u4",
    "anchor": "<u4",
    "block": "<u4",
    "page": "<u2",
    "count": "<u4",
}
ANCHOR_ASSIGNMENT_FIELDS = {
    "to": "<u4",
    "anchor": "<u4",
    "bucket": "<u4",
    "home": "<u4",
    "crowded": "?",
}
# ``place`` is the block number times ``BLOCK_STRIDE``, plus the byte offset within the block.
PASSAGES_SCHEMA = "home long, crowded boolean, owner long, place long, text binary"
BLOCK_STRIDE = 1 << 32

_PAGE_BYTES = 512


class AnchoredBlock:
    """The texts of one block, indexed as runs of consecutive windows that share an anchor."""

    def __init__(
        self,
        number: int,
        data: np.ndarray,
        offsets: np.ndarray,
        length: int,
        buckets: int,
    ):
        self.number = number
        self.data = data
        self.runs = find_anchor_runs(data, offsets, length)
        keys = _pack_uint64(
            (self.runs.anchor >> 32) * buckets >> 32, self.runs.anchor.astype(np.uint32)
        )
        self.order = np.argsort(keys)
        self.bounds = run_bounds(keys[self.order])
        self.keys = keys[self.order[self.bounds[:-1]]]

    def report(self) -> Records:
        """Return one record per distinct anchor, with its run ``count`` and the ``page`` of its first run."""
        return {
            "to": self.keys >> 32,
            "anchor": self.keys,
            "block": np.full(len(self.keys), self.number),
            "page": self.runs.start[np.minimum.reduceat(self.order, self.bounds[:-1])]
            // _PAGE_BYTES,
            "count": np.diff(self.bounds),
        }

    def passages(
        self, assignments: Records, owners: np.ndarray, skew_threshold: int
    ) -> pa.Table:
        """Merge adjacent runs with the same partition key into passages, dropping runs whose anchor is unassigned."""
        key_idx = np.searchsorted(
            self.keys, _pack_uint64(assignments["bucket"], assignments["anchor"])
        )
        run_counts = np.diff(self.bounds)[key_idx]
        assignment_idx = np.repeat(np.arange(len(run_counts)), run_counts)
        run_idx = np.sort(
            _pack_uint64(
                assignment_idx,
                self.order[concat_ranges(self.bounds[key_idx], run_counts)],
            )
        ).astype(np.uint32)
        # A single block can exceed the skew threshold, e.g. with a long periodic text, so salt the key within it too.
        partition_keys = (
            assignments["home"][assignment_idx]
            + concat_ranges(np.zeros_like(run_counts), run_counts) // skew_threshold
        )
        text_order = np.argsort(run_idx)
        run_idx = run_idx[text_order]
        partition_keys = partition_keys[text_order]
        is_skewed = assignments["crowded"][assignment_idx[text_order]]

        bounds = run_bounds(
            run_idx - np.arange(len(run_idx)),
            self.runs.text[run_idx],
            partition_keys,
            is_skewed,
        )
        first_run = run_idx[bounds[:-1]]
        last_run = run_idx[bounds[1:] - 1]
        starts = self.runs.start[first_run]
        return pa.table(
            {
                "home": partition_keys[bounds[:-1]],
                "crowded": is_skewed[bounds[:-1]],
                "owner": owners[self.runs.text[first_run]],
                "place": self.number * BLOCK_STRIDE + starts,
                "text": substrings(
                    self.data,
                    starts,
                    self.runs.start[last_run] + self.runs.size[last_run] - starts,
                ),
            }
        )


def assign_anchor_partitions(reports: Records, skew_threshold: int) -> Records:
    """Assign a partition key to each of a bucket's reports whose anchor occurs more than once.

    An anchor with more than ``skew_threshold`` runs is salted by block across several keys. The number of salts is a
    power of two, so that neighbouring anchors usually get the same number.
    """
    anchor_idx = np.unique(reports["anchor"], return_inverse=True)[1]
    total_runs = np.bincount(anchor_idx, reports["count"])[anchor_idx]
    duplicates = {name: values[total_runs > 1] for name, values in reports.items()}
    num_salts = 2 ** np.ceil(np.log2(total_runs[total_runs > 1] / skew_threshold)).clip(
        min=0
    ).astype(np.int64)
    salted_keys, group_idx = np.unique(
        _pack_uint64(duplicates["anchor"], duplicates["block"] % num_salts),
        return_inverse=True,
    )
    min_page_hash = np.full(len(salted_keys), np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(
        min_page_hash,
        group_idx,
        splitmix64(~_pack_uint64(duplicates["block"], duplicates["page"])),
    )
    return duplicates | {
        "to": duplicates["block"],
        "bucket": duplicates["to"],
        "home": min_page_hash[group_idx],
        "crowded": num_salts > 1,
    }


def _pack_uint64(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.uint64) << 32 | low.astype(np.uint64)
