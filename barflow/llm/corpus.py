"""Corpus readers and column expressions shared by several operators."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    inline,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from barflow.operators.skew import broadcast_if_small
from barflow.session import materialise, set_default_batch_size

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Java tests the ranges of a regex character class in order, so the most common range comes first.
_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"

# A stage with more groups than this processes several groups sequentially in each task.
MAX_TASKS = 100_000
_PARTITIONS_PER_GROUP = 3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table. Calls ``set_default_batch_size``, so the job must not share its session."""
    return read_table(set_default_batch_size(spark), data_dir, "documents")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_single_file(read_corpus(spark, data_dir))


def repartition_if_single_file(rows: DataFrame) -> DataFrame:
    """Repartition a single-file table across all cores. Other tables already have input splits and are not shuffled."""
    return (
        rows.repartition(default_parallelism(rows))
        if len(rows.inputFiles()) == 1
        else rows
    )


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object together with its class, since executors may not have this package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def compute_num_groups(total: int, group_size: int, min_groups: int = 1) -> int:
    """Return the number of groups needed to keep each at about ``group_size``, however large ``total`` grows."""
    return max(min_groups, -(-total // group_size))


def compute_num_partitions(num_groups: int) -> int:
    """Return a partition count for hash-partitioned groups, over-provisioned so that few groups share a task."""
    return min(_PARTITIONS_PER_GROUP * max(num_groups, 1), MAX_TASKS)


def group_by_partition_id(
    rows: DataFrame, group_col: str, num_groups: int
) -> GroupedData:
    """Group by a column of zero-based group ids. Unlike hash partitioning, this distributes the groups evenly."""
    return rows.repartitionById(min(num_groups, MAX_TASKS), group_col).groupBy(
        group_col
    )


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_size() -> Column:
    return octet_length(text_or_empty()).cast("long")


def corpus_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(text_size())).first()[0] or 0


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, with null text as empty, so no other column can collide with an output."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def row_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same id."""
    # Match the type the key has when read back from a file, so joins avoid a cast and an extra shuffle.
    return struct("doc_id", xxhash64(text_or_empty())).cast(
        "struct<doc_id: long, digest: long>"
    )


def with_row_key(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``row`` struct alongside its ``key``, to avoid column name collisions in joins."""
    return docs.select(row_key().alias("key"), struct("*").alias("row"))


def anti_join_by_key(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``row_key`` is not in the ``key`` column of ``rejected``."""
    return (
        with_row_key(docs)
        .join(
            broadcast_if_small(materialise(rejected.select("key"))), "key", "left_anti"
        )
        .select("row.*")
    )


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z in ``text``, leaving all other characters unchanged."""
    # lower() is several times faster, but it also changes non-ASCII letters, so use it only on pure ASCII text.
    lowered = when(octet_length(text) == length(text), lower(text))
    return lowered.otherwise(translate(text, _UPPER_CASE, _UPPER_CASE.lower()))


def words() -> Column:
    """Tokenise the text into runs of a-z, digits and non-ASCII characters, after applying ``ascii_lower``."""
    return regexp_extract_all(ascii_lower(text_or_empty()), lit(_WORD_PATTERN), 0)


def select_without_inlining(
    rows: DataFrame, *kept: str, **expensive_cols: Column
) -> DataFrame:
    """Select columns while preventing Spark from inlining them into later filters or higher-order array functions."""
    return rows.select(
        *kept,
        inline(
            array(
                struct(*(column.alias(name) for name, column in expensive_cols.items()))
            )
        ),
    )


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its grouping key, so that adaptive query execution can split skewed keys.

    Skew handling applies only if both sides come directly from a shuffle, and the join would otherwise reuse the
    aggregate's partitioning.
    """
    return select_without_inlining(
        aggregated, **{name: col(name) for name in aggregated.columns}
    )


def assign_fold(num_folds: int) -> Column:
    """Assign each ``doc_id`` a deterministic, zero-based fold."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
