"""Convert raw documents into packed training sequences in five stages, each materialised as Parquet.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

``<tables>`` contains ``documents``, ``labels`` and ``benchmark``. An interrupted run resumes after the last
completed stage in ``<output>``, provided the input tables have not changed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from barflow.llm import decontamination, packing, repeats, simhash, toxicity
from barflow.llm.corpus import (
    read_corpus,
    read_table,
    repartition_if_single_file,
    text_or_empty,
)
from barflow.llm.tokens import vocabulary_file
from barflow.session import build_session, new_scratch_path, set_default_batch_size
from barflow.sources import files


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and keep those scoring below their language's threshold.

    Null text is scored as empty, a null language uses the default threshold, and duplicate rows are kept or
    dropped together. If no document is labelled toxic, nothing is dropped.
    """
    labels_df = read_table(spark, sf_dir, "labels")
    model = toxicity.train_toxicity(read_corpus(spark, sf_dir), labels_df)
    return toxicity.drop_toxic(repartition_if_single_file(docs), labels_df, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of near-duplicates.

    Documents are linked when the SimHashes of their three-word shingles are within Hamming distance 2.
    Null, empty and blank texts form one cluster, and null IDs sort last.
    """
    set_default_batch_size(spark)
    return simhash.drop_near_duplicates(
        repartition_if_single_file(docs), shingle_words=3, max_distance=2
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that occur in an earlier document, and reduce ``n_chars`` accordingly.

    Documents left with no text are dropped. Texts that were already null or empty are kept, and null IDs sort last.
    """
    set_default_batch_size(spark)
    if "n_chars" not in docs.columns:
        return repeats.remove_repeats(docs)
    deduplicated_df = repeats.remove_repeats(
        docs.withColumn("n_chars", col("n_chars") - length(text_or_empty()))
    )
    return deduplicated_df.withColumn(
        "n_chars", col("n_chars") + length(text_or_empty())
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Rows are checked independently; null text is kept."""
    return decontamination.drop_contaminated(
        repartition_if_single_file(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a sequence of at most 2,048 tokens.

    Null or empty text yields one chunk containing only the EOS token. ``packing.assemble_sequences`` concatenates the chunks.
    """
    set_default_batch_size(spark)
    return packing.pack_pieces(
        packing.tokenize_and_split(
            repartition_if_single_file(docs),
            vocabulary_file("byte_bpe_50k.json"),
            end_id=0,
        )
    )


# Every stage but the last preserves its input columns, including extra ones. Empty input yields empty output.
STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result under ``output`` (default: a new shared scratch directory)."""
    # A new scratch directory has nothing to resume from, so skip computing the input digest.
    success_marker = f"_FROM_{_compute_input_digest(spark, sf_dir) if output else 0}"
    output = output or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        # Each attempt writes to its own subdirectory, so retries do not need to clean up partial output.
        if marker_paths := files.glob_paths(
            spark, f"{output}/{name}/*/{success_marker}"
        ):
            path = marker_paths[0].removesuffix(f"/{success_marker}")
        else:
            path = f"{output}/{name}/{len(files.children(spark, f'{output}/{name}'))}"
            stage(spark, docs, sf_dir).write.parquet(path)
            files.write_text(spark, f"{path}/{success_marker}", "")
        docs = spark.read.parquet(path)
    return docs


def _compute_input_digest(spark: SparkSession, sf_dir: str) -> str:
    """Return a hash of the paths, sizes and modification times of all input files."""
    table_paths = [
        f"{sf_dir}/{name}.parquet" for name in ("documents", "labels", "benchmark")
    ]
    files_df = spark.read.load(table_paths, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("tables")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
