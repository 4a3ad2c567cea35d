"""Re-Pair compression (Larsson and Moffat, 2000) of one shard's token ids, replacing many pairs per pass."""

from dataclasses import dataclass, fields

import numpy as np

from barflow.llm.ragged import lengths_to_offsets, concat_ranges, run_bounds

# Storing a rule costs about four symbols, so replacing a less frequent pair saves no space.
MIN_PAIR_COUNT = 5

_MAGIC = b"RPG1"
_SAMPLE_INTERVAL = 256
_PAIRS_PER_PASS = 8192
_MIN_GAIN = 0.01
_TABLE_BITS = 18
_NO_PAIR = np.iinfo(np.uint16).max


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of token ids with random access.

    Symbols below ``len(terminals)`` index into ``terminals``. Every other symbol is a rule that expands to a ``left``
    and a ``right`` symbol. ``lengths`` holds each rule's expanded length, and ``marks`` the decoded offset of every
    256th symbol of ``sequence``. Together they allow seeking to any position without decoding the preceding data.
    """

    terminals: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    marks: np.ndarray
    sequence: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialise as ``RPG1``, each array's item size and count as uint32, then the arrays, all little-endian."""
        arrays = [getattr(self, field.name) for field in fields(self)]
        header = np.array([(array.itemsize, len(array)) for array in arrays], "<u4")
        buffers = (array.astype(f"<u{array.itemsize}").tobytes() for array in arrays)
        return b"".join([_MAGIC, header.tobytes(), *buffers])

    @classmethod
    def from_bytes(cls, data: bytes) -> "Grammar":
        if data[: len(_MAGIC)] != _MAGIC:
            raise ValueError("This is not a grammar of token ids.")
        header = np.frombuffer(data, "<u4", 2 * len(fields(cls)), len(_MAGIC))
        arrays, offset = [], len(_MAGIC) + header.nbytes
        for item_size, count in header.reshape(-1, 2).tolist():
            arrays.append(np.frombuffer(data, f"<u{item_size}", count, offset))
            offset += item_size * count
        return cls(*arrays)

    def decode(self) -> np.ndarray:
        """Decode all token ids. Each rule is expanded once and then copied to every occurrence."""
        sizes = self._sizes()
        expansions = self._expand(np.arange(len(sizes)))
        return expansions.take(
            concat_ranges(
                lengths_to_offsets(sizes).take(self.sequence), sizes.take(self.sequence)
            )
        )

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that overlap that range."""
        first_mark, last_mark = np.searchsorted(self.marks, [start, stop], "right")
        symbols = self.sequence[
            (first_mark - 1) * _SAMPLE_INTERVAL : last_mark * _SAMPLE_INTERVAL
        ]
        offsets = int(self.marks[first_mark - 1]) + lengths_to_offsets(
            self._sizes()[symbols]
        )
        begin = np.searchsorted(offsets, start, "right") - 1
        end = np.searchsorted(offsets, stop)
        return self._expand(symbols[begin:end])[
            start - offsets[begin] : stop - offsets[begin]
        ]

    def _sizes(self) -> np.ndarray:
        return np.concatenate([np.ones(len(self.terminals), np.int64), self.lengths])

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        """Expand symbols to token ids level by level, offsetting each right child by its left sibling's length."""
        sizes = self._sizes()
        offsets = lengths_to_offsets(sizes[symbols])
        token_ids = np.empty(offsets[-1], self.terminals.dtype)
        offsets = offsets[:-1]
        while len(symbols):
            is_terminal = symbols < len(self.terminals)
            token_ids[offsets[is_terminal]] = self.terminals[symbols[is_terminal]]
            rules = symbols[~is_terminal] - len(self.terminals)
            offsets = offsets[~is_terminal]
            symbols = np.concatenate([self.left[rules], self.right[rules]])
            offsets = np.concatenate([offsets, offsets + sizes[self.left[rules]]])
        return token_ids


def compress(token_ids: np.ndarray, min_count: int = MIN_PAIR_COUNT) -> Grammar:
    """Repeatedly replace the most frequent pairs with new symbols until a pass shrinks the sequence by under 1%."""
    is_used = np.bincount(token_ids) > 0
    terminals = np.flatnonzero(is_used).astype(np.uint32)
    symbol_dtype, pair_dtype, bits = (
        (np.uint16, np.uint32, 16)
        if len(terminals) <= 1 << 15
        else (np.uint32, np.uint64, 32)
    )
    sequence = (np.cumsum(is_used) - 1).astype(symbol_dtype).take(token_ids)
    left = np.zeros(0, symbol_dtype)
    right = np.zeros(0, symbol_dtype)
    sizes = np.ones(len(terminals), np.uint32)
    while len(sequence) > 1 and len(sizes) < 1 << bits:
        pairs = (sequence[:-1].astype(pair_dtype) << bits) | sequence[1:]
        candidates = _find_frequent_pairs(
            pairs, min_count, min(_PAIRS_PER_PASS, (1 << bits) - len(sizes))
        )
        positions, ranks = _select_non_overlapping_pairs(pairs, candidates)
        # Skip pairs that fall below min_count once overlaps with more frequent pairs are removed.
        is_frequent = np.bincount(ranks, minlength=len(candidates)) >= min_count
        replace_mask = is_frequent.take(ranks)
        positions = positions[replace_mask]
        candidates = candidates[is_frequent]
        sequence[positions] = (
            (len(sizes) + np.cumsum(is_frequent) - 1)
            .astype(symbol_dtype)
            .take(ranks[replace_mask])
        )
        sequence = np.delete(sequence, positions + 1)
        new_left = (candidates >> bits).astype(symbol_dtype)
        new_right = candidates.astype(symbol_dtype)
        left = np.concatenate([left, new_left])
        right = np.concatenate([right, new_right])
        sizes = np.concatenate([sizes, sizes[new_left] + sizes[new_right]])
        if len(positions) < _MIN_GAIN * len(sequence):
            break
    sampled_offsets = lengths_to_offsets(sizes.take(sequence))[
        ::_SAMPLE_INTERVAL
    ].astype(np.uint32)
    return Grammar(
        terminals, left, right, sizes[len(terminals) :], sampled_offsets, sequence
    )


def _find_frequent_pairs(pairs: np.ndarray, min_count: int, limit: int) -> np.ndarray:
    """Return up to ``limit`` pairs that occur at least ``min_count`` times, most frequent first."""
    sorted_pairs = np.sort(pairs)
    bounds = run_bounds(sorted_pairs)
    counts = np.diff(bounds)
    frequent = np.flatnonzero(counts >= min_count)
    return sorted_pairs[
        bounds[frequent[np.argsort(-counts[frequent], kind="stable")[:limit]]]
    ]


def _select_non_overlapping_pairs(
    pairs: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and frequency ranks of non-overlapping occurrences of ``candidates``.

    When two occurrences overlap, the more frequent pair takes precedence.
    """
    # On a hash collision, the less frequent candidate is deferred to the next pass.
    hash_table = np.full(1 << _TABLE_BITS, _NO_PAIR, np.uint16)
    slots, first_indices = np.unique(_hash_to_slots(candidates), return_index=True)
    hash_table[slots] = first_indices
    ranks = hash_table.take(_hash_to_slots(pairs))
    if len(candidates):
        ranks |= (candidates.take(ranks, mode="clip") != pairs) * np.uint16(_NO_PAIR)
    # Consecutive pairs overlap within a run of the same symbol, so drop every second one.
    repeats = np.flatnonzero(pairs[1:] == pairs[:-1])
    ranks[repeats | 1] = _NO_PAIR
    is_selected = ranks != _NO_PAIR
    is_selected[1:] &= ranks[1:] < ranks[:-1]
    is_selected[:-1] &= ranks[:-1] < ranks[1:]
    positions = np.flatnonzero(is_selected)
    return positions, ranks.take(positions)


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    """Map pairs to slots in the candidate hash table using Fibonacci hashing."""
    bits = 8 * pairs.itemsize
    return (pairs * pairs.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits))) >> (
        bits - _TABLE_BITS
    )
