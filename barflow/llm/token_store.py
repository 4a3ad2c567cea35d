"""Store a corpus as a single stream of token ids, in grammar-compressed shards that support random access.

A store is a directory with two Parquet tables, so Spark handles the commit and any Hadoop file system can hold it:

- ``shards``: each shard's document ids and lengths, and its Re-Pair ``grammar`` (see ``Grammar.to_bytes``);
- ``index``: each shard's ``start`` offset in the stream. It is written last and marks the store as complete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit, shiftright

from barflow.llm.corpus import (
    MAX_TASKS,
    default_parallelism,
    corpus_bytes,
    compute_num_groups,
    select_id_and_text,
)
from barflow.llm.grammar import Grammar, compress
from barflow.llm.ragged import pack_binary_column, lengths_to_offsets, split_batches
from barflow.llm.tokens import BATCH_BYTES, broadcast_encoder
from barflow.operators.skew import broadcast_if_small

_SHARDS_SCHEMA = "shard long, n_tokens long, n_rules long, doc_ids array<long>, doc_tokens array<long>, grammar binary"
_INDEX_SCHEMA = "shard long, start long, n_tokens long"
_FILE_BYTES = 32 << 20
# A shard id holds the file number in its high bits and the shard's position within the file in its low bits.
_FILE_SHIFT = 24
# Each row is several megabytes, so keep row groups small and check their size after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = BATCH_BYTES,
) -> None:
    """Tokenize each document, append ``end_id``, and write the ids to a new store in ascending ``doc_id`` order.

    A shard holds whole documents totalling at most ``shard_bytes`` of text; a larger document gets its own shard.
    Null text is treated as empty. Null ids sort last, rows with duplicate ids are all kept and ordered by text,
    and other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_file, end_id)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << _FILE_SHIFT
        for shard_id, batch in enumerate(
            split_batches(batches, shard_bytes), first_shard_id
        ):
            ids, offsets = encoder.value.encode(batch["text"])
            grammar = compress(ids)
            yield pa.record_batch(
                {
                    "shard": [shard_id],
                    "n_tokens": [len(ids)],
                    "n_rules": [len(grammar.lengths)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "doc_tokens": [np.diff(offsets)],
                    "grammar": [grammar.to_bytes()],
                }
            )

    num_files = min(
        compute_num_groups(
            corpus_bytes(docs), max(_FILE_BYTES, shard_bytes), default_parallelism(docs)
        ),
        MAX_TASKS,
    )
    id_order = col("doc_id").asc_nulls_last()
    # Including a text prefix lets range partitioning split rows with duplicate or null ids across partitions.
    sorted_docs = select_id_and_text(docs).repartitionByRange(
        num_files, id_order, left("text", lit(32))
    )
    sorted_docs = sorted_docs.sortWithinPartitions(id_order, "text")
    sorted_docs.mapInArrow(encode_partition, _SHARDS_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{path}/shards")
    _compute_start_offsets(
        _read_shards(spark, path).select("shard", "n_tokens")
    ).write.parquet(f"{path}/index")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, stream offset ``start``, ``n_tokens`` and little-endian 32-bit ``ids``."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_struct_array():
                offsets = lengths_to_offsets(shard["doc_tokens"].values.to_numpy())
                yield pa.record_batch(
                    {
                        "doc_id": shard["doc_ids"].values,
                        "start": shard["start"].as_py() + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pack_binary_column(
                            Grammar.from_bytes(shard["grammar"].as_py()).decode(),
                            offsets,
                        ),
                    }
                )

    shards = _read_shards(spark, path).join(
        broadcast_if_small(_read_index(spark, path).drop("n_tokens")), "shard"
    )
    return shards.mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token ids at stream offsets ``[start, stop)``, as one (``start``, ``ids``) row per overlapping shard."""

    def extract_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_struct_array():
                shard_start = shard["start"].as_py()
                n_tokens = shard["n_tokens"].as_py()
                local_start = max(start - shard_start, 0)
                local_stop = min(stop - shard_start, n_tokens)
                ids = Grammar.from_bytes(shard["grammar"].as_py()).extract(
                    local_start, local_stop
                )
                yield pa.record_batch(
                    {"start": [shard_start + local_start], "ids": [ids.tobytes()]}
                )

    index = _read_index(spark, path).filter(
        f"greatest(start, {start:d}) < least(start + n_tokens, {stop:d})"
    )
    min_shard, max_shard = index.agg(F.min("shard"), F.max("shard")).first()
    shards = (
        _read_shards(spark, path)
        .filter(col("shard").between(min_shard, max_shard))
        .select("shard", "grammar")
    )
    return shards.join(broadcast_if_small(index), "shard").mapInArrow(
        extract_range, "start long, ids binary"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")


def _read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def _compute_start_offsets(shards: DataFrame) -> DataFrame:
    """Compute shard offsets with a two-level prefix sum: within sections of 1,024 files, and across section totals."""
    shards = shards.withColumn("section", shiftright("shard", _FILE_SHIFT + 10))
    totals = shards.groupBy("section").agg(F.sum("n_tokens").alias("total"))
    section_offsets = totals.select(
        "section",
        (F.sum("total").over(Window.orderBy("section")) - col("total")).alias("before"),
    )
    local_offset = F.sum("n_tokens").over(
        Window.partitionBy("section").orderBy("shard")
    ) - col("n_tokens")
    return shards.join(section_offsets, "section").select(
        "shard", (col("before") + local_offset).alias("start"), "n_tokens"
    )
