"""Tokenize text with a ``tokenizers`` file, caching by word so cost scales with distinct words, not text size."""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from barflow.llm.corpus import share
from barflow.llm.ragged import (
    pack_binary_column,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    slices_by_text_size,
)

# Token ids in binary columns are little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
BATCH_BYTES = 4 << 20

_WORD_CACHE_SIZE = 1_500_000
_BYTES_PER_CALL = 16 << 10
_WORDS_PER_TEXT = 64
# Delimits words that are encoded in one call. It cannot occur within a word, because texts are split at its space.
_SEPARATOR = "\ue000 \ue001"
_PROBE_TEXT = "It's a  test, isn't it?!\nYes.\n\n  Two   spaces;\ttab   été, 12.5% <b>x</b> \n 'll é END \n"


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Broadcast:
    """Broadcast an ``Encoder`` so executors need no access to the file. Each worker reuses its copy across tasks."""
    return share(
        spark, Encoder(Path(tokenizer_file).read_text(encoding="utf-8"), end_id)
    )


class Encoder:
    """A caching encoder that matches the tokenizer's whole-text output, without special tokens but with ``end_id``.

    Texts are split at boundaries that no token can span, and each distinct piece is tokenized once. If splitting
    changes the ids of a probe text, as it does for tokenizers that add a prefix space, the encoder falls back to
    tokenizing whole texts.
    """

    def __init__(
        self, tokenizer_json: str, end_id: int, remembered_words: int = _WORD_CACHE_SIZE
    ):
        self.definition = tokenizer_json
        self.end_id = end_id
        self.remembered_words = remembered_words
        self._tokenizer = None
        self._separator = None
        self._by_word = False
        self._openers = set()
        self._words = pa.array([], pa.binary())
        self._ids = np.zeros(0, ID_TYPE)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's offsets. Nulls are treated as empty."""
        if self._tokenizer is None:
            # A task has one core, and each extra thread would keep its own cache and heap.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = self._load()
            added_tokens = [
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ]
            self._openers = {token.encode()[0] for token in added_tokens}
            probe = pa.array(
                [
                    _PROBE_TEXT,
                    _SEPARATOR,
                    *(f"a{token}. b\n\n{token} c {token}\nd" for token in added_tokens),
                ]
            )
            expected, _ = self._encode_whole(probe)
            self._tokenizer.add_special_tokens([_SEPARATOR])
            self._separator = self._tokenizer.token_to_id(_SEPARATOR)
            self._by_word = np.array_equal(self._encode_by_word(probe)[0], expected)
            if not self._by_word:
                self._tokenizer = self._load()
        ids, offsets = (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode short strings like ``_encode_whole``, concatenating them to amortise the per-text overhead."""
        delimited = pc.binary_join_element_wise(words, b"", _SEPARATOR.encode())
        data, offsets = flatten_bytes(delimited)
        ids, _ = self._encode_whole(
            pack_binary_column(
                data, np.append(offsets[:-1:_WORDS_PER_TEXT], offsets[-1])
            )
        )
        separator_idx = np.flatnonzero(ids == self._separator)
        return np.delete(ids, separator_idx), np.append(
            0, separator_idx - np.arange(len(separator_idx))
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, ID_TYPE)], []
        for row_slice in slices_by_text_size(texts, _BYTES_PER_CALL):
            strings = (
                texts[row_slice]
                .cast(pa.string())
                .fill_null("")
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = [
                enc.ids
                for enc in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), ID_TYPE))
            lengths.extend(map(len, encoded))
        return np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        split_points = _find_safe_split_points(data, offsets, self._openers)
        words = pack_binary_column(data, split_points).dictionary_encode()
        cache_idx = self._remember(words.dictionary)
        codes = words.indices.to_numpy()
        starts = self._offsets[cache_idx]
        lengths = (self._offsets[cache_idx + 1] - starts).take(codes)
        ids = self._ids.take(concat_ranges(starts.take(codes), lengths))
        return ids, lengths_to_offsets(lengths)[np.searchsorted(split_points, offsets)]

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any misses."""
        if len(self._words) > self.remembered_words:
            # Frequent words tend to be seen early, so evict the newer half of the cache.
            num_retained = self.remembered_words // 2
            self._words, self._offsets = (
                self._words[:num_retained],
                self._offsets[: num_retained + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]
        word_idx = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_idx >= 0)
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        ids, offsets = self._encode_words(words.take(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._offsets = np.concatenate([self._offsets, len(self._ids) + offsets[1:]])
        self._ids = np.concatenate([self._ids, ids])
        return cache_idx


def _find_safe_split_points(
    data: np.ndarray, offsets: np.ndarray, added_first_bytes: set[int]
) -> np.ndarray:
    """Return the byte offsets at which byte-level and word-level pre-tokenizers always start a new word.

    The last character of a whitespace run belongs to the following word. The run is not split at the end of a text,
    or before a possible added token, which starts with one of ``added_first_bytes``.
    """
    # Lead bytes of characters that cannot be whitespace. Non-ASCII whitespace starts with C2 or E1 to E3.
    non_space = (
        ((data > 0x20) & (data < 0x7F))
        | ((data > 0xC2) & (data < 0xE1))
        | (data > 0xE3)
    )
    non_space[offsets[offsets < len(data)]] = False
    for byte in added_first_bytes:
        non_space &= data != byte
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_line_end = (data[:-1] == ord("\n")) & non_space[1:]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = is_line_end | ((data[:-1] == ord(" ")) & non_space[1:])
    is_split[1:-1] |= is_line_end | (
        is_letter[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    )
    is_split[offsets] = True
    return np.flatnonzero(is_split)
