"""Segmentation lattices for marginalising over all splits of a word into vocabulary pieces."""

import base64
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np

_WEIGHTS_PER_BATCH = 1 << 20
_NO_PIECE = -1


class Edges(NamedTuple):
    """Lattice edges for pieces with the same ``length`` and end position, at most one per ``word``."""

    length: int
    word: np.ndarray
    piece: np.ndarray


class Vocabulary:
    """A trie of byte-string pieces. Every single byte is a piece with its value as id, so any text can be segmented.

    Pieces with a space after their first byte are excluded. No piece can then cross a word boundary, so a
    text's marginal probability is the product of its words' marginal probabilities.
    """

    def __init__(self, pieces: Iterable[bytes]):
        multibyte_pieces = {
            piece for piece in pieces if len(piece) > 1 and b" " not in piece[1:]
        }
        self.pieces = [
            *(bytes([value]) for value in range(256)),
            *sorted(multibyte_pieces),
        ]
        self.longest = max(map(len, self.pieces))
        prefixes = {
            piece[:length]
            for piece in self.pieces
            for length in range(1, len(piece) + 1)
        }
        # Nodes are numbered breadth-first, so a node's children are contiguous and can be located with a bitmap.
        node_ids = {
            prefix: node
            for node, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        transitions = np.array(
            [
                256 * node_ids[prefix[:-1]] + prefix[-1]
                for prefix in node_ids
                if len(prefix) > 1
            ],
            np.int64,
        )
        self._children = np.zeros(4 * len(node_ids), np.uint64)
        np.bitwise_or.at(
            self._children,
            transitions >> 6,
            np.uint64(1) << (transitions & 63).astype(np.uint64),
        )
        child_counts = np.bitwise_count(self._children).astype(np.int32)
        self._first_child = 256 + np.cumsum(child_counts, dtype=np.int32) - child_counts
        self._piece_at = np.full(len(node_ids), _NO_PIECE, np.int32)
        self._piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def from_ranks(cls, path: str) -> "Vocabulary":
        """Load a tiktoken ranks file, where each line starts with a base64-encoded piece."""
        return cls(
            base64.b64decode(line.split()[0])
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )

    def edges(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[list[Edges]]:
        """Yield the edges ending at each byte position, single-byte pieces first. Words must be sorted longest first."""
        active_matches = []
        for position, num_words in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            byte_values = data.take(starts[:num_words] + position)
            byte_edges = Edges(1, np.arange(num_words), byte_values.astype(np.int32))
            ending_edges = [byte_edges]
            next_matches = [byte_edges]
            for length, word_ids, nodes in active_matches:
                word_ids = word_ids[: np.searchsorted(word_ids, num_words)]
                matched, nodes = self._descend(
                    nodes[: len(word_ids)], byte_values.take(word_ids)
                )
                if len(matched):
                    word_ids = word_ids.take(matched)
                    piece_ids = self._piece_at.take(nodes)
                    complete = np.flatnonzero(piece_ids != _NO_PIECE)
                    ending_edges.append(
                        Edges(
                            length + 1,
                            word_ids.take(complete),
                            piece_ids.take(complete),
                        )
                    )
                    next_matches.append((length + 1, word_ids, nodes))
            active_matches = next_matches
            yield ending_edges

    def occurrences(
        self, data: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(length, start offsets, piece ids)`` for the pieces found in ``data``, from length 1 upwards."""
        length = 1
        starts = np.arange(len(data))
        nodes = data.astype(np.int32)
        while len(starts):
            piece_ids = self._piece_at.take(nodes)
            yield length, starts[piece_ids != _NO_PIECE], piece_ids[
                piece_ids != _NO_PIECE
            ]
            starts = starts[: np.searchsorted(starts, len(data) - length)]
            matched, nodes = self._descend(
                nodes[: len(starts)], data.take(starts + length)
            )
            length, starts = length + 1, starts.take(matched)

    def seams(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that end a piece in every segmentation. The likelihood factorises there."""
        ends = np.empty(len(data), np.int64)
        for length, starts, _ in self.occurrences(data):
            ends[starts] = starts + length
        return np.maximum.accumulate(ends) == np.arange(1, len(data) + 1)

    def _descend(
        self, nodes: np.ndarray, byte_values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``nodes`` that have a child for their next byte, and those child nodes."""
        bitmap_indices = 4 * nodes + (byte_values >> 6)
        bit_masks = np.uint64(1) << (byte_values & 63).astype(np.uint64)
        bitmaps = self._children.take(bitmap_indices)
        matched = np.flatnonzero((bitmaps & bit_masks) != 0)
        child_offsets = np.bitwise_count(
            bitmaps.take(matched) & (bit_masks.take(matched) - np.uint64(1))
        )
        return (
            matched,
            self._first_child.take(bitmap_indices.take(matched)) + child_offsets,
        )


def forward(
    lattice: Iterable[list[Edges]], num_words: int, log_probs: np.ndarray
) -> list[np.ndarray]:
    """Run the forward algorithm, returning each word prefix's log-probability per model at each position from 0.

    ``log_probs`` has shape (pieces, models).
    """
    alphas = [np.zeros((num_words, log_probs.shape[1]))]
    for byte_edges, *multibyte_edges in lattice:
        alpha = alphas[-1][: len(byte_edges.word)] + log_probs.take(
            byte_edges.piece, axis=0
        )
        for length, word_ids, piece_ids in multibyte_edges:
            path_scores = alphas[-length].take(word_ids, axis=0) + log_probs.take(
                piece_ids, axis=0
            )
            alpha[word_ids] = np.logaddexp(alpha.take(word_ids, axis=0), path_scores)
        alphas.append(alpha)
    return alphas


def word_scores(
    lattice: Iterable[list[Edges]], num_words: int, log_probs: np.ndarray
) -> np.ndarray:
    """Return each word's log-probability under each model, marginalised over all segmentations."""
    scores = np.zeros((num_words, log_probs.shape[1]))
    for alpha in forward(lattice, num_words, log_probs):
        scores[: len(alpha)] = alpha
    return scores


def score_long_word(
    vocabulary: Vocabulary, data: np.ndarray, log_probs: np.ndarray
) -> np.ndarray:
    """Compute ``word_scores`` for one word of any length, carrying the forward probabilities from chunk to chunk."""
    max_piece_len = vocabulary.longest
    num_models = log_probs.shape[1]
    alphas = np.full((max_piece_len, num_models), -np.inf)
    chunk_size = max(_WEIGHTS_PER_BATCH // (max_piece_len * num_models), max_piece_len)
    alphas[-1] = 0
    for chunk_start in range(0, len(data), chunk_size):
        overlap = min(chunk_start, max_piece_len)
        chunk = data[chunk_start - overlap : chunk_start + chunk_size]
        # Log-probabilities of the pieces ending at each position, longest first.
        weights = np.full((len(chunk), max_piece_len, num_models), -np.inf)
        for length, starts, piece_ids in vocabulary.occurrences(chunk):
            weights[starts + length - 1, max_piece_len - length] = log_probs[piece_ids]
        alphas = np.vstack(
            [alphas[-max_piece_len:], np.empty((len(chunk) - overlap, num_models))]
        )
        for position, edge_weights in enumerate(weights[overlap:]):
            alphas[position + max_piece_len] = np.logaddexp.reduce(
                alphas[position : position + max_piece_len] + edge_weights
            )
    return alphas[-1]


def expected_counts(
    lattice: list[list[Edges]], word_counts: np.ndarray, log_probs: np.ndarray
) -> np.ndarray:
    """Return each piece's expected count under one model, weighting words by ``word_counts``.

    Each word's count is propagated backwards from its end, and split among the incoming edges at each position in
    proportion to their contribution to the forward probability.
    """
    alphas = [
        alpha[:, 0] for alpha in forward(lattice, len(word_counts), log_probs[:, None])
    ]
    node_counts = [word_counts[: len(alpha)].astype(np.float64) for alpha in alphas]
    for position_counts, next_alpha in zip(node_counts, alphas[1:]):
        position_counts[: len(next_alpha)] = 0
    expected = np.zeros(len(log_probs))
    for end in range(len(lattice), 0, -1):
        for length, word_ids, piece_ids in lattice[end - 1]:
            edge_counts = node_counts[end][word_ids] * np.exp(
                alphas[end - length][word_ids]
                + log_probs[piece_ids]
                - alphas[end][word_ids]
            )
            node_counts[end - length][word_ids] += edge_counts
            np.add.at(expected, piece_ids, edge_counts)
    return expected
