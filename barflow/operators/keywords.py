"""Case-insensitive substring matching of articles against the instruments' search phrases."""

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from barflow.operators.frames import (
    with_columns,
    disable_broadcast,
    repartition_by_keys,
    aggregate_by,
)

# Maximum total size of the phrases to broadcast as a single Aho-Corasick automaton.
MAX_AUTOMATON_BYTES = 4_000_000


def get_search_phrases(instruments: DataFrame) -> DataFrame:
    """Return the original ``phrases`` per instrument and news ``kind``, excluding null and empty ones."""
    phrases_by_kind = instruments.selectExpr(
        "symbol",
        "stack(2, 'company', company_keywords, 'industry', industry_keywords) as (kind, phrases)",
    )
    return with_columns(
        phrases_by_kind, phrases="filter(phrases, phrase -> phrase <> '')"
    )


def _get_casefolded_phrases(instruments: DataFrame) -> DataFrame:
    normalised_expr = (
        "sort_array(array_distinct(transform(phrases, phrase -> lower(phrase))))"
    )
    return with_columns(get_search_phrases(instruments), phrases=normalised_expr)


def match_search_keywords(articles: DataFrame, instruments: DataFrame) -> DataFrame:
    """For each article, find the search phrases for its symbol and kind that occur in its title or snippet."""
    texts = articles.selectExpr(
        "ingest_seq",
        "symbol",
        "kind",
        "lower(title) as title",
        "lower(snippet) as snippet",
    )
    # Neither side is aggregated before the join, so AQE can split the partition of a skewed symbol.
    joined = texts.join(
        _get_casefolded_phrases(instruments), ["symbol", "kind"], "left"
    )
    matches_expr = "filter(phrases, phrase -> contains(title, phrase) or contains(snippet, phrase))"
    matched = joined.selectExpr(
        "ingest_seq", "symbol", "kind", f"coalesce({matches_expr}, array()) as matched"
    )
    return with_columns(matched, relevant="size(matched) > 0")


def find_company_mentions(
    articles: DataFrame,
    instruments: DataFrame,
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Return one row per instrument and article whose title contains any of the instrument's company phrases."""
    symbol_phrases = (
        _get_casefolded_phrases(instruments)
        .filter("kind = 'company'")
        .selectExpr("symbol", "explode(phrases) as phrase")
    )
    titles = articles.filter("title <> ''").selectExpr(
        "ingest_seq", "symbol as filed_under", "date", "lower(title) as text"
    )
    phrases = symbol_phrases.select("phrase")
    (total_bytes,) = phrases.selectExpr(
        "coalesce(sum(octet_length(phrase)), 0)"
    ).first()
    search_func = (
        _search_with_automaton
        if 0 < total_bytes <= automaton_bytes
        else _search_with_join
    )
    matches = search_func(titles, phrases).join(symbol_phrases, "phrase")
    return aggregate_by(
        matches,
        ["symbol", "ingest_seq", "filed_under", "date"],
        matched="sort_array(collect_list(phrase))",
    )


def _search_with_automaton(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return one row per text and matching phrase, scanning each text once with an Aho-Corasick automaton."""
    automaton = ahocorasick.Automaton()
    for phrase in phrases.toArrow()["phrase"].to_pylist():
        automaton.add_word(phrase, phrase)
    automaton.make_automaton()
    broadcast_automaton = texts.sparkSession.sparkContext.broadcast(automaton)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        iter_matches = broadcast_automaton.value.iter
        for batch in batches:
            matches = [
                list({phrase for _, phrase in iter_matches(text)})
                for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "found", pa.array(matches, pa.list_(pa.string()))
            )

    with_matches = texts.mapInArrow(
        search_batches, f"{texts.drop('text').schema.toDDL()}, found array<string>"
    )
    return with_columns(with_matches, phrase="explode(found)").drop("found")


def _search_with_join(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the same rows as ``_search_with_automaton`` using an equi-join, which scales to any number of phrases.

    A phrase's join key is the hash of its longest prefix whose length is a power of two. Texts are exploded
    into hashed character n-grams of those few lengths, and each candidate is verified against the full phrase.
    """
    with_prefix_width = with_columns(
        phrases.distinct(), width="shiftleft(1, length(bin(length(phrase))) - 1)"
    )
    widths = [
        row.width for row in with_prefix_width.select("width").distinct().collect()
    ] or [1]
    prefix_hashes = with_prefix_width.selectExpr(
        "phrase", "xxhash64(left(phrase, width)) as anchor"
    )
    ngram_exprs = ", ".join(
        f"transform(sequence(1, greatest(length(text) - {width - 1}, 1)), at -> xxhash64(substr(text, at, {width})))"
        for width in widths
    )
    texts = repartition_by_keys(texts, "ingest_seq")
    ngram_hashes = texts.selectExpr(
        "ingest_seq", f"explode(array_distinct(concat({ngram_exprs}))) as anchor"
    )
    candidates = (
        disable_broadcast(ngram_hashes).join(prefix_hashes, "anchor").drop("anchor")
    )
    return (
        texts.join(candidates, "ingest_seq")
        .filter("contains(text, phrase)")
        .drop("text")
    )
