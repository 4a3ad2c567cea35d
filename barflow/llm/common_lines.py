"""Remove boilerplate lines shared by many documents, such as menus, notices and footers, using only built-in functions.

Lines are shuffled as a hash and a position, and each text is shuffled once, to join it with the positions to drop.
Documents are hashed into slices, which act as a salt: lines are counted and joined per slice, so even a line that
appears in every document is spread over all tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    get,
    inline,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from barflow.llm.corpus import (
    ascii_lower,
    with_row_key,
    row_key,
    select_without_inlining,
    prepare_for_skew_join,
    select_id_and_text,
    text_or_empty,
)
from barflow.operators.frames import disable_broadcast, get_shuffle_partitions
from barflow.session import materialise

MIN_DOCUMENTS = 10

_WHITESPACE = " \t\n\x0b\x0c\r"
_HASH_BYTES = 16
_SLICES_PER_PARTITION = 4


def find_common_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = 1
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, the zero-based ``dropped`` positions and the ``kept`` text for each input row.

    Text is split on line feeds. Lines are normalised for comparison by trimming ASCII whitespace and lower-casing
    A-Z. If a normalised line has at least ``min_length`` characters and appears in at least ``min_documents``
    documents, every occurrence of it is dropped.

    Null or empty text counts as one empty line, and texts are never truncated. A document is identified by its id,
    which may be null, and its text: duplicate rows count once and get the same result. Other columns are ignored,
    and empty input gives empty output.
    """
    return _filter_lines(select_id_and_text(docs), min_documents, min_length).select(
        "row.doc_id", "n_lines", "dropped", "kept"
    )


def drop_common_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = 1
) -> DataFrame:
    """Replace the text of ``docs`` with the ``kept`` text of ``find_common_lines``, leaving other columns unchanged.

    A row whose lines are all dropped is retained with empty text. Null text stays null.
    """
    text = when(col("row.text").isNotNull(), col("kept"))
    rewritten = _filter_lines(docs, min_documents, min_length).select(
        col("row").withField("text", text).alias("row")
    )
    return rewritten.select("row.*")


def list_common_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = 1
) -> DataFrame:
    """Return each normalised ``line`` that ``find_common_lines`` drops, with its ``documents`` and ``occurrences``.

    Use this to preview what a threshold would remove. Duplicate rows count once in both counts, and empty input
    gives empty output. Lines are counted by hash, and the text of each common line is then extracted from the
    first document that contains it.
    """
    line_hashes = _hash_lines(select_id_and_text(docs), min_length).distinct()
    per_doc_counts = line_hashes.groupBy("hash", "key").agg(
        count("*").alias("occurrences"), F.min("position").alias("position")
    )
    totals = per_doc_counts.groupBy("hash").agg(
        count("*").alias("documents"),
        F.sum("occurrences").alias("occurrences"),
        F.min(struct("key", "position")).alias("first"),
    )
    common_lines = totals.filter(col("documents") >= min_documents).select(
        "first.*", "documents", "occurrences"
    )
    positions_by_doc = common_lines.groupBy("key").agg(
        collect_list(struct("position", "documents", "occurrences")).alias("wanted")
    )
    source_docs = with_row_key(select_id_and_text(docs)).join(
        disable_broadcast(prepare_for_skew_join(positions_by_doc)), "key"
    )
    lines = select_without_inlining(
        source_docs, "wanted", lines=_split_lines(col("row.text"))
    ).select("lines", inline("wanted"))
    normalised_line = ascii_lower(btrim(get("lines", "position"), lit(_WHITESPACE)))
    return lines.select(
        normalised_line.alias("line"), "documents", "occurrences"
    ).distinct()


def _filter_lines(docs: DataFrame, min_documents: int, min_length: int) -> DataFrame:
    line_hashes = materialise(_hash_lines(docs, min_length))
    dropped_lines = line_hashes.join(
        disable_broadcast(_find_common_hashes(line_hashes, min_documents)),
        ["hash", "slice"],
        "left_semi",
    )
    dropped_lines = dropped_lines.groupBy("key").agg(
        sort_array(collect_set("position")).alias("dropped")
    )
    split_docs = select_without_inlining(
        with_row_key(docs).join(
            disable_broadcast(prepare_for_skew_join(dropped_lines)), "key", "left"
        ),
        "row",
        lines=_split_lines(coalesce(col("row.text").cast("string"), lit(""))),
        dropped=coalesce("dropped", array()),
    )
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    kept_text = array_join(
        transform(kept_positions, lambda position: get("lines", position)), "\n"
    )
    return split_docs.select(
        "row",
        size("lines").cast("long").alias("n_lines"),
        "dropped",
        kept_text.alias("kept"),
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n", -1)


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the document ``key`` and ``slice``, ``position`` and ``hash`` of each line that meets ``min_length``."""
    lines = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    lines = lines.select(
        "key", posexplode(_split_lines(col("text"))).alias("position", "line")
    )
    lines = select_without_inlining(
        lines, "key", "position", bare=btrim("line", lit(_WHITESPACE))
    )
    return lines.filter(length("bare") >= min_length).select(
        "key",
        pmod(
            xxhash64("key"), lit(_SLICES_PER_PARTITION * get_shuffle_partitions(docs))
        ).alias("slice"),
        "position",
        substring(unhex(sha2(ascii_lower(col("bare")), 256)), 1, _HASH_BYTES).alias(
            "hash"
        ),
    )


def _find_common_hashes(line_hashes: DataFrame, min_documents: int) -> DataFrame:
    """Return each ``hash`` found in at least ``min_documents`` documents, once per ``slice`` in which it occurs."""
    slice_counts = line_hashes.groupBy("hash", "slice").agg(
        count_distinct("key").alias("documents")
    )
    totals = slice_counts.withColumn(
        "documents", F.sum("documents").over(Window.partitionBy("hash"))
    )
    return totals.filter(col("documents") >= min_documents).select("hash", "slice")
