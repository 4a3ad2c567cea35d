"""An inverted index with posting lists sorted by impact, the document-dependent factor of a term's BM25 score.

The index is a Parquet table of segments. Each task splits its input partition into segments of bounded size and
inverts them locally, so the build needs no shuffle and even a very common term's posting list is bounded by the
segment size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barflow.llm.corpus import select_id_and_text
from barflow.llm.ragged import (
    pack_binary_column,
    flatten_bytes,
    lengths_to_offsets,
    release_memory,
    run_bounds,
    split_batches,
)

# One posting list per term and segment: document frequency (``documents``), local doc ``numbers`` and ``impacts``.
INDEX_SCHEMA = "segment long, pilot boolean, term string, documents long, numbers binary, impacts binary, doc_ids binary"
NUMBER_TYPE = "<u2"
IMPACT_TYPE = "<u4"
DOC_ID_TYPE = "<i8"
# Marks a segment's header row, which has no postings and holds the sorted ``doc_ids``, indexed by local doc number.
HEADER_TERM = ""

SEGMENT_BYTES = 32 << 20

_NUMBER_BITS, _IMPACT_BITS = 16, 20
_BATCH_BYTES = 2 << 20
# Every Nth task writes ``pilot`` segments, which are searched first.
_TASKS_PER_PILOT = 16
_IS_TERM_BYTE = np.array(
    [value >= 0x80 or chr(value).isalnum() for value in range(256)]
)


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so scores do not depend on summation order. The defaults are k1 = 1.2 and b = 0.25."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 percent."
            )

    def length_norms(
        self, doc_lengths: np.ndarray, total_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return each document's length normalisation factor in percent, given the corpus totals."""
        relative_lengths = (
            self.b_percent * doc_lengths.astype(object) * total_docs // total_terms
        )
        return 100 - self.b_percent + relative_lengths.astype(np.int64)

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the impact scores in millionths."""
        return (
            1_000_000_000 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)
        )


def build_index(
    docs: DataFrame,
    path: str,
    scoring: Bm25 = Bm25(),
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Index the full text of ``docs``, write the index to the new directory ``path``, and return it.

    A term is a run of ASCII letters, digits and non-ASCII characters; only A-Z is lower-cased. Rows with a null id
    or no terms (such as null or empty text) are skipped. Every other row is indexed as a document, including
    duplicate rows and ids. Other columns are ignored, and empty input produces an empty index.
    """
    valid_docs = select_id_and_text(docs).filter(col("doc_id").isNotNull())
    partition_stats = valid_docs.mapInArrow(_count_terms, "documents long, terms long")
    total_docs, total_terms = partition_stats.agg(
        F.sum("documents"), F.sum("terms")
    ).first()

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for segment_number, batch_counts in enumerate(
            _group_into_segments(batches, segment_bytes)
        ):
            for postings in _build_posting_lists(
                batch_counts, scoring, total_docs, total_terms
            ):
                postings = postings.add_column(
                    0,
                    "pilot",
                    pa.repeat(partition_id % _TASKS_PER_PILOT == 0, len(postings)),
                )
                yield postings.add_column(
                    0,
                    "segment",
                    pa.repeat(partition_id << 32 | segment_number, len(postings)),
                )
            release_memory()

    # Parquet dictionaries and statistics would only duplicate the posting lists.
    options = {
        "parquet.enable.dictionary": "false",
        "parquet.block.size": str(32 << 20),
    }
    valid_docs.mapInArrow(index_partition, INDEX_SCHEMA).write.options(
        **options
    ).parquet(path)
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


class _TermCounts(NamedTuple):
    """Sparse term frequencies for one batch of documents.

    ``term`` indexes into the distinct ``terms``, ``document`` into ``doc_ids``, and ``occurrences`` counts each pair.
    """

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: pa.Array
    term: np.ndarray
    document: np.ndarray
    occurrences: np.ndarray


def _term_bounds(
    is_term_byte: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    continues_term = np.zeros(len(is_term_byte) + 1, bool)
    continues_term[1:-1] = is_term_byte[1:] & is_term_byte[:-1]
    continues_term[offsets] = False
    return (
        np.flatnonzero(is_term_byte & ~continues_term[:-1]),
        np.flatnonzero(is_term_byte & ~continues_term[1:]) + 1,
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    num_docs = num_terms = 0
    for batch in split_batches(batches, _BATCH_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        starts, _ = _term_bounds(_IS_TERM_BYTE.take(data), offsets)
        num_docs += np.count_nonzero(np.diff(np.searchsorted(starts, offsets)))
        num_terms += len(starts)
    yield pa.record_batch({"documents": [num_docs], "terms": [num_terms]})


def _count(batch: pa.RecordBatch) -> _TermCounts:
    data, offsets = flatten_bytes(pc.ascii_lower(batch["text"]))
    is_term_byte = _IS_TERM_BYTE.take(data)
    starts, stops = _term_bounds(is_term_byte, offsets)
    doc_lengths = np.diff(np.searchsorted(starts, offsets))
    doc_ids = batch["doc_id"].to_numpy()[doc_lengths > 0]
    doc_lengths = doc_lengths[doc_lengths > 0]
    terms = pack_binary_column(
        data[is_term_byte], lengths_to_offsets(stops - starts)
    ).dictionary_encode()
    term_doc_keys = terms.indices.to_numpy().astype(np.int64) << 32 | np.repeat(
        np.arange(len(doc_lengths)), doc_lengths
    )
    term_doc_keys, term_freqs = np.unique(term_doc_keys, return_counts=True)
    int32_columns = (
        values.astype(np.int32)
        for values in (term_doc_keys >> 32, term_doc_keys & 0xFFFFFFFF, term_freqs)
    )
    return _TermCounts(doc_ids, doc_lengths, terms.dictionary, *int32_columns)


def _group_into_segments(
    batches: Iterable[pa.RecordBatch], segment_bytes: int
) -> Iterator[list[_TermCounts]]:
    """Yield per-batch term counts, grouped into segments. A text larger than a segment gets its own."""
    max_rows = 1 << _NUMBER_BITS
    batch_counts = []
    num_rows = 0
    num_bytes = 0
    capped_batches = (
        batch[start : start + max_rows]
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )
    for batch in split_batches(capped_batches, min(_BATCH_BYTES, segment_bytes)):
        if batch_counts and (
            num_rows + len(batch) > max_rows or num_bytes + batch.nbytes > segment_bytes
        ):
            yield batch_counts
            batch_counts, num_rows, num_bytes = [], 0, 0
        if len((counts := _count(batch)).doc_ids):
            batch_counts = [*batch_counts, counts]
            num_rows = num_rows + len(batch)
            num_bytes = num_bytes + batch.nbytes
    if batch_counts:
        yield batch_counts


def _build_posting_lists(
    batch_counts: list[_TermCounts], scoring: Bm25, total_docs: int, total_terms: int
) -> Iterator[pa.RecordBatch]:
    """Yield a segment's header row, then its posting lists.

    Postings are bit-packed so that a single sort orders them by term, descending impact and doc number.
    """
    doc_ids = np.concatenate([counts.doc_ids for counts in batch_counts])
    vocabulary = pa.concat_arrays(
        [counts.terms for counts in batch_counts]
    ).dictionary_encode()
    batch_doc_numbers = np.split(
        np.argsort(np.argsort(doc_ids)),
        np.cumsum([len(counts.doc_ids) for counts in batch_counts]),
    )
    batch_term_ids = np.split(
        vocabulary.indices.to_numpy().astype(np.int64),
        np.cumsum([len(counts.terms) for counts in batch_counts]),
    )
    max_impact = (1 << _IMPACT_BITS) - 1

    def pack_postings(
        counts: _TermCounts, doc_numbers: np.ndarray, term_ids: np.ndarray
    ) -> np.ndarray:
        norms = scoring.length_norms(counts.lengths, total_docs, total_terms)
        impacts = scoring.impacts(
            counts.occurrences.astype(np.int64), norms[counts.document]
        )
        return (
            term_ids[counts.term] << _IMPACT_BITS | max_impact - impacts
        ) << _NUMBER_BITS | doc_numbers[counts.document]

    postings = np.concatenate(
        list(map(pack_postings, batch_counts, batch_doc_numbers, batch_term_ids))
    )
    postings.sort()
    bounds = run_bounds(postings >> _IMPACT_BITS + _NUMBER_BITS)
    header = np.sort(doc_ids).astype(DOC_ID_TYPE).tobytes()
    yield pa.record_batch(
        {
            "term": [HEADER_TERM],
            "documents": [len(doc_ids)],
            "numbers": [b""],
            "impacts": [b""],
            "doc_ids": [header],
        }
    )
    yield pa.record_batch(
        {
            "term": vocabulary.dictionary.view(pa.string()),
            "documents": np.diff(bounds),
            "numbers": pack_binary_column(postings.astype(NUMBER_TYPE), bounds),
            "impacts": pack_binary_column(
                ~(postings >> _NUMBER_BITS).astype(IMPACT_TYPE) & max_impact, bounds
            ),
            "doc_ids": pa.nulls(len(bounds) - 1, pa.binary()),
        }
    )
