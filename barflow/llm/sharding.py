"""Split a corpus into size-bounded shards by extendible hashing (Fagin et al., 1979), using only built-in functions.

A shard holds the documents whose hash address starts with its bit prefix. An oversized bucket splits on its next
bit without affecting other buckets, so as the corpus grows, a document can only move to a sub-shard of its shard.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from barflow.llm.corpus import compute_num_partitions, text_size, text_or_empty
from barflow.operators.frames import aggregate_by, union_all
from barflow.operators.skew import broadcast_if_small
from barflow.session import materialise

SHARD_BYTES = 16 << 20

# An address is a hash of the id followed by a hash of the text, which separates rows with duplicate or null ids.
_ID_BITS, _TEXT_BITS = 36, 26
_KEY_BITS = _ID_BITS + _TEXT_BITS
# Number of consecutive split levels resolved in one pass over the row sizes.
_BITS_PER_PASS = 10
_SHARD_AGGREGATES = {
    "n_docs": "sum(n_docs)",
    "n_bytes": "sum(n_bytes)",
    "low": "min(low)",
    "high": "max(high)",
}


def address() -> Column:
    id_hash = shiftrightunsigned(xxhash64(col("doc_id").cast("long")), 64 - _ID_BITS)
    return shiftleft(id_hash, _TEXT_BITS) + shiftrightunsigned(
        xxhash64(text_or_empty()), 64 - _TEXT_BITS
    )


def plan_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return the non-empty shards: ``shard`` ("s" + prefix bits), ``depth``, ``prefix``, ``n_docs`` and ``n_bytes``.

    Sizes are in bytes of UTF-8 text, and null text counts as zero. A shard is ``oversized`` only if it cannot be
    split further: it holds one row that exceeds ``max_bytes``, alone or together with its exact duplicates. Empty
    input produces no shards.
    """
    pending = materialise(
        docs.select(address().alias("low"), text_size().alias("n_bytes"))
    )
    pending = pending.selectExpr("low", "low as high", "1L as n_docs", "n_bytes")
    shards = []
    for min_depth in range(0, _KEY_BITS, _BITS_PER_PASS):
        max_depth = min(min_depth + _BITS_PER_PASS, _KEY_BITS)
        pending = pending.withColumn("cell", shiftright("low", _KEY_BITS - max_depth))
        levels = aggregate_by(pending, ["cell"], **_SHARD_AGGREGATES).selectExpr(
            "*", f"explode(sequence({min_depth}, {max_depth})) as depth"
        )
        levels = levels.selectExpr(
            "*", f"shiftright(cell, {max_depth} - depth) as prefix"
        )
        buckets = aggregate_by(levels, ["depth", "prefix"], **_SHARD_AGGREGATES)
        buckets = materialise(
            buckets.selectExpr("*", f"n_bytes > {max_bytes:d} and low < high as splits")
        )
        child_prefix_expr = "explode(array(2 * prefix, 2 * prefix + 1)) as prefix"
        child_buckets = buckets.filter("splits").selectExpr(
            "depth + 1 as depth", child_prefix_expr
        )
        unsplit_buckets = buckets.filter("not splits")
        shards += [
            unsplit_buckets.filter("depth = 0"),
            unsplit_buckets.join(child_buckets, ["depth", "prefix"], "left_semi"),
        ]
        cells_to_split = buckets.filter(f"splits and depth = {max_depth}").selectExpr(
            "prefix as cell"
        )
        if cells_to_split.isEmpty():
            break
        pending = materialise(
            pending.join(broadcast_if_small(cells_to_split), "cell", "left_semi")
        )
    name_expr = "concat('s', lpad(bin(prefix), depth, '0')) as shard"
    oversized_expr = f"n_bytes > {max_bytes:d} as oversized"
    return materialise(
        union_all(shards).selectExpr(
            name_expr, "depth", "prefix", "n_docs", "n_bytes", oversized_expr
        )
    )


def assign_shards(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """Add each row's ``shard`` from the ``plan_shards`` result, replacing any existing column of that name.

    The directory has about two slots per shard and is indexed by the leading bits of an address. A shallow shard
    spans several slots. Deeper shards share a slot, so that a single very deep split cannot double the directory.
    """
    slot_bits = shards.count().bit_length()
    address_ranges = shards.selectExpr(
        "shard",
        f"shiftleft(prefix, {_KEY_BITS} - depth) as low",
        f"shiftleft(prefix + 1, {_KEY_BITS} - depth) - 1 as high",
    )
    slots = sequence(
        shiftright("low", _KEY_BITS - slot_bits),
        shiftright("high", _KEY_BITS - slot_bits),
    )
    directory = broadcast_if_small(address_ranges.withColumn("slot", explode(slots)))
    rows = docs.drop("shard").select(
        struct("*").alias("row"), address().alias("address")
    )
    rows = rows.withColumn("slot", shiftright("address", _KEY_BITS - slot_bits))
    return (
        rows.join(directory, "slot")
        .filter("address between low and high")
        .select("row.*", "shard")
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one Parquet file per shard, sorted by id, then the shard ``directory``, and return the rows read back.

    The ``shard`` column of the result replaces any column of that name in ``docs``.
    """
    shards = plan_shards(docs, max_bytes)
    rows = assign_shards(docs, shards)
    sorted_rows = rows.repartition(
        compute_num_partitions(shards.count()), "shard"
    ).sortWithinPartitions("shard", "doc_id")
    sorted_rows.write.partitionBy("shard").parquet(f"{path}/documents")
    shards.write.parquet(f"{path}/directory")
    return read_shards(docs.sparkSession, path, rows.schema)


def read_shards(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the written rows with their ``shard``. An empty corpus has no data files, so it requires ``schema``."""
    return spark.read.load(f"{path}/documents", "parquet", schema)
