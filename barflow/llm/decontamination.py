"""Find benchmark passages in a corpus with a prefix-filtered set join, using only built-in functions.

Each window of a benchmark item is a set of word shingles, ordered by corpus frequency. A text that contains the
window contains all of its shingles, so only the rarest one is needed as the join prefix. Candidate pairs are
filtered on whether the window fits in the text around the shingle, then verified word by word. A window with a
shingle that is absent from the corpus cannot match, so most of a benchmark is pruned before the join.

A small benchmark is broadcast. For a larger one, only a Bloom filter is broadcast, and only the corpus positions
that pass it are shuffled.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from barflow.llm.corpus import (
    row_key,
    select_without_inlining,
    prepare_for_skew_join,
    anti_join_by_key,
    words,
)
from barflow.operators.frames import disable_broadcast
from barflow.operators.skew import GROUP_ROWS, broadcast_if_small
from barflow.session import materialise

WINDOW_WORDS = 10
# Shingle or window tables larger than this use a shuffle join instead of a broadcast join.
BROADCAST_BYTES = 64 << 20

_SHINGLE_WORDS = 3
# Estimated broadcast size per shingle, and per window excluding its text.
_SHINGLE_BYTES, _WINDOW_BYTES = 64, 128
# The Bloom filter is a table of 64-bit blocks. At maximum size, its false positive rate is under 1% for 8 million shingles.
_MOST_BLOCKS = 1 << 21
_SHINGLES_PER_BLOCK = 4
_BITS_PER_SHINGLE = 5


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` for each input row.

    A window is ``window_words`` consecutive words of an item's ``text``, or the whole text if it is shorter.
    ``hit_words`` holds the zero-based word positions covered by any matching window, and ``item_ids`` the distinct
    ids of the matching items as sorted strings. Null text has no words, and an item without words has no windows.
    An item with a null id still matches but is not listed. Each document row is checked independently and in full,
    regardless of its id and length. Other columns are ignored, an empty benchmark matches nothing, and an empty
    corpus gives empty output.
    """
    windows = _find_candidate_windows(docs, benchmark, window_words, broadcast_bytes)
    occurrences = materialise(
        _find_window_occurrences(docs, windows, window_words, broadcast_bytes)
    )
    word_counts = occurrences.filter("window is null").select("key", "n_words")
    matches = occurrences.filter("window is not null")
    covered_positions = flatten(
        collect_set(sequence("start", col("start") + col("size") - 1))
    )
    hits = matches.groupBy("key").agg(
        sort_array(array_distinct(covered_positions)).alias("hit_words")
    )
    matched_items = (
        matches.select("key", "window")
        .distinct()
        .join(windows.select("window", "item_id"), "window")
    )
    matched_items = matched_items.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return word_counts.join(hits.join(matched_items, "key"), "key", "left").select(
        "key.doc_id",
        "n_words",
        *(coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows of ``docs``, with all their columns, in which ``find_contamination`` finds no match."""
    windows = _find_candidate_windows(docs, benchmark, window_words, broadcast_bytes)
    matches = _find_window_occurrences(
        docs, windows, window_words, broadcast_bytes
    ).filter("window is not null")
    return anti_join_by_key(docs, matches.select("key").distinct())


def _explode_shingles(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return the ``shingle`` of each width at each ``position``, plus a null shingle at position -1 per document row."""
    positions = select_without_inlining(docs, key=row_key(), words=words())
    positions = positions.withColumn(
        "position", explode(sequence(lit(-1), size("words") - 1))
    )
    shingles = when(
        col("position") >= 0, _hash_shingles(sorted(widths) or [_SHINGLE_WORDS])
    )
    positions = positions.withColumn("shingle", explode_outer(shingles))
    return positions.filter("shingle is not null or position < 0")


def _find_candidate_windows(
    docs: DataFrame, benchmark: DataFrame, window_words: int, broadcast_bytes: int
) -> DataFrame:
    """Return each distinct ``item_id`` and ``window`` whose shingles all occur in the corpus, with its rarest shingle.

    That ``shingle`` spans ``width`` words at ``offset`` in a window of ``size`` words, and occurs ``count`` times in
    the corpus. Overlapping windows share their shingle rows, and window text is built only after pruning.
    """
    items = select_without_inlining(
        benchmark, item_id=col("item_id").cast("string"), words=words()
    ).filter(size("words") > 0)
    window_size = least(size("words"), lit(window_words))
    item_columns = {
        "item": monotonically_increasing_id(),
        "size": window_size,
        "width": least(window_size, lit(_SHINGLE_WORDS)),
    }
    items = materialise(items.withColumns(item_columns))
    total_words, widths = items.selectExpr(
        "coalesce(sum(size(words)), 0)", "collect_set(width)"
    ).first()

    item_shingles = items.withColumn(
        "position", explode(sequence(lit(0), size("words") - col("width")))
    )
    shingle_hash = element_at(
        _hash_shingles(range(1, _SHINGLE_WORDS + 1)), col("width")
    )
    item_shingles = item_shingles.select(
        "item", "position", shingle_hash.alias("shingle")
    )
    corpus_shingles = _explode_shingles(docs, widths).select("shingle").dropna()
    if total_words * _SHINGLE_BYTES <= broadcast_bytes:
        corpus_shingles = corpus_shingles.join(
            broadcast(item_shingles.select("shingle").distinct()), "shingle", "semi"
        )
    else:
        corpus_shingles = _prefilter_by_shingle(
            corpus_shingles, item_shingles, total_words
        )

    lookahead = (
        Window.partitionBy("item")
        .orderBy("position")
        .rangeBetween(0, max(window_words - _SHINGLE_WORDS, 0))
    )
    window_starts = item_shingles.join(
        prepare_for_skew_join(corpus_shingles.groupBy("shingle").count()), "shingle"
    ).select(
        "item",
        "position",
        F.count("*").over(lookahead).alias("present"),
        F.min(struct("count", "position", "shingle")).over(lookahead).alias("rarest"),
    )
    windows = (
        window_starts.join(items, "item")
        .filter("present = size - width + 1")
        .selectExpr(
            "item_id",
            "array_join(slice(words, position + 1, size), ' ') as window",
            "size",
            "width",
            "rarest.shingle",
            "rarest.position - position as offset",
            "rarest.count",
        )
    )
    return materialise(windows.distinct())


def _find_window_occurrences(
    docs: DataFrame, windows: DataFrame, window_words: int, broadcast_bytes: int
) -> DataFrame:
    """Return the document ``key`` and ``n_words``, and the ``start``, ``window`` and ``size``, of every occurrence.

    Each document row also yields one row with a null window, so its word count needs no separate scan.
    """
    prefixes = windows.drop("item_id").distinct()
    total_bytes_expr = f"coalesce(sum(octet_length(window) + {_WINDOW_BYTES}), 0)"
    estimated_bytes, num_prefixes, widths = prefixes.selectExpr(
        total_bytes_expr, "count(*)", "collect_set(width)"
    ).first()
    use_broadcast = estimated_bytes <= broadcast_bytes

    # A broadcast join does not move the words. In a shuffle join, each position carries only the words a window could cover.
    context_start = (
        lit(0)
        if use_broadcast
        else greatest(col("position") - window_words + 1, lit(0))
    )
    context_words = when(
        col("position") >= 0, F.slice("words", context_start + 1, 2 * window_words - 1)
    )
    positions = _explode_shingles(docs, widths)
    positions = (
        positions
        if use_broadcast
        else _prefilter_by_shingle(positions, windows, num_prefixes)
    ).select(
        "key",
        "shingle",
        "position",
        size("words").cast("long").alias("n_words"),
        context_start.alias("origin"),
        (col("words") if use_broadcast else context_words).alias("nearby"),
    )
    pairs = (
        positions.join(broadcast(prefixes), "shingle", "left")
        if use_broadcast
        else _join_salted(positions, prefixes)
    )
    pairs = pairs.withColumn("start", col("position") - col("offset"))
    in_bounds = "size <= n_words and start between 0 and n_words - size"
    is_match = "array_join(slice(nearby, start - origin + 1, size), ' ') = window"
    return pairs.filter(f"if({in_bounds}, {is_match}, position < 0)").select(
        "key", "n_words", "start", "window", "size"
    )


def _prefilter_by_shingle(rows: DataFrame, wanted: DataFrame, count: int) -> DataFrame:
    """Keep the rows whose ``shingle`` is null or in ``wanted``, using a broadcast Bloom filter to avoid shuffling them.

    The filter is sized for ``count`` shingles and lets a few false positives through.
    """
    num_blocks = min(count // _SHINGLES_PER_BLOCK + 1, _MOST_BLOCKS)
    block_id = shiftrightunsigned("shingle", 32) % num_blocks
    bits = (
        expr(f"shiftleft(1L, int(shiftright(shingle, {6 * n}) & 63))")
        for n in range(_BITS_PER_SHINGLE)
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = wanted.groupBy(block_id.alias("block")).agg(
        bit_or(mask).alias("bits")
    )
    passes_filter = col("shingle").isNull() | (mask.bitwiseAND(col("bits")) == mask)
    return (
        rows.join(broadcast(bloom_filter), block_id == col("block"), "left")
        .filter(passes_filter)
        .select(*rows.columns)
    )


def _join_salted(places: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Left-join by shuffle, salting each frequent shingle across a number of tasks proportional to its ``count``."""
    prefixes = prefixes.withColumn("salts", ceil(col("count") / GROUP_ROWS))
    hot_shingles = broadcast_if_small(
        prefixes.filter("salts > 1").select("shingle", "salts").distinct()
    )
    position_hash = xxhash64("key", "position")
    salt = when(col("shingle").isNull(), position_hash).otherwise(
        pmod(position_hash, coalesce("salts", lit(1)))
    )
    places = (
        places.join(hot_shingles, "shingle", "left")
        .withColumn("salt", salt)
        .drop("salts")
    )
    salted_prefixes = prefixes.withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    )
    return places.join(disable_broadcast(salted_prefixes), ["shingle", "salt"], "left")


def _hash_shingles(widths: Sequence[int]) -> Column:
    """Return, for each width, the hash of that many ``words`` starting at ``position``, or null if too few remain."""
    position = col("position")
    hashes = {
        width: xxhash64(*(get("words", position + n) for n in range(width)))
        for width in widths
    }
    return array(
        *(
            when(position + width <= size("words"), shingle)
            for width, shingle in hashes.items()
        )
    )
