"""Entry points taking ``(spark, data_dir)`` that run each corpus operator on its full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
)

from barflow.llm import (
    common_lines,
    decontamination,
    impact_index,
    language,
    lexical_search,
    licenses,
    maxscore,
    packing,
    repeats,
    sharding,
    simhash,
    token_store,
    toxicity,
    whitening,
)
from barflow.llm.corpus import (
    assign_fold,
    read_corpus,
    read_documents,
    read_table,
    text_size,
)
from barflow.llm.lattice import Vocabulary
from barflow.llm.tokens import vocabulary_file
from barflow.session import new_scratch_path


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match positions for the three base rules, license labels, and highest confidence."""
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").cast("long").alias("first_word"),
        array_max("base.start").cast("long").alias("last_word"),
        _join_distinct_labels(col("base.label")).alias("base_labels"),
        _join_distinct_labels(concat("base.label", "detections.label")).alias("labels"),
        coalesce(array_max("detections.confidence"), lit(0.0)).alias("score"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in spans of 50+ bytes duplicated from an earlier document, and hash the rest."""
    return repeats.find_repeats(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, fitting the model and thresholds without the labels of a 25% holdout set.

    ``predicted`` applies the default threshold, and ``rejected`` applies the threshold for the document's language.
    """
    docs = read_documents(spark, data_dir)
    held_out = assign_fold(4) == 2
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return toxicity.classify_toxicity(
        docs, train_labels, toxicity.train_toxicity(docs, train_labels)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and hash the matching item ids."""
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination_df = decontamination.find_contamination(
        read_documents(spark, data_dir), benchmark
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 20% holdout set from training."""
    docs = read_documents(spark, data_dir)
    held_out = assign_fold(5) == 0
    vocabulary = Vocabulary.from_ranks(vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    predictions = language.identify_languages(
        docs, language.train_languages(docs.filter(~held_out), vocabulary)
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a compressed token store, then read back each document's offset, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    docs = read_corpus(spark, data_dir)
    token_store.write_tokens(docs, path, vocabulary_file("word_bpe_49k.json"), end_id=1)
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th embedding, by inner product after quantisation."""
    vectors = maxscore.quantise(read_table(spark, data_dir, "embeddings"))
    return maxscore.top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shards of at most 16 MiB of text, then read back each document's shard and size."""
    sharded_df = sharding.write_shards(
        read_table(spark, data_dir, "documents"), new_scratch_path(spark, "shards")
    )
    return sharded_df.select(
        "doc_id",
        "shard",
        (length("shard") - 1).alias("depth"),
        text_size().alias("n_bytes"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its cluster, linked at Hamming distance 2 or less."""
    clusters_df = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id and offset of each document piece, packed into training sequences of 2,048 tokens."""
    pieces = packing.tokenize_and_split(
        read_documents(spark, data_dir), vocabulary_file("byte_bpe_50k.json"), end_id=0
    )
    return packing.pack_pieces(pieces.drop("ids"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the corpus, and return the top 20 documents by BM25 score for each benchmark item."""
    index = impact_index.build_index(
        read_documents(spark, data_dir), new_scratch_path(spark, "index")
    )
    return lexical_search.search(index, read_table(spark, data_dir, "benchmark"), k=20)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each embedding onto the top 32 principal components, with each component's explained variance ratio."""
    vectors = whitening.quantise(
        read_table(spark, data_dir, "embeddings"), scale=64, offset=1_000_000
    )
    model = whitening.fit_whitening(vectors, components=32)
    whitened_df = whitening.whiten(vectors, model)
    with_deviation_df = whitened_df.select(
        "vec_id",
        "whitened",
        whitening.scaled_squared_distance(model).alias("deviation"),
    )
    return with_deviation_df.select(
        "vec_id", "deviation", posexplode("whitened").alias("index", "whitened")
    ).select(
        "vec_id",
        (col("index") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained), "index").alias("explained"),
        lit(whitening.identity_error(whitened_df, model)).alias("identity_error"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines that occur in at least ten documents, and hash the remaining lines."""
    return common_lines.find_common_lines(
        read_documents(spark, data_dir), min_documents=10
    ).select(
        "doc_id",
        "n_lines",
        size("dropped").cast("long").alias("n_dropped"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
