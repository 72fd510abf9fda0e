"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --py-files growthlens.zip --conf spark.checkpoint.dir=... corpus_pipeline.py SOURCE TARGET

Each stage reads the full output of the previous one. Outputs are materialized, so losing an executor
recomputes at most part of one stage. All stages except the last preserve the document schema.

Every stage processes texts without truncation and returns an empty DataFrame for empty input. Extra
columns may have any names; the first four stages pass them through, and the last ignores them.
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from growthlens.llm.decontamination import drop_contaminated
from growthlens.llm.frames import stored
from growthlens.llm.language_id import filter_by_language_score
from growthlens.llm.packing import assemble_sequences, pack_pieces
from growthlens.llm.queries import (
    SEQUENCE_CAPACITY,
    train_corpus_language_model,
    read_table,
    build_training_pieces,
)
from growthlens.llm.repeats import remove_repeats
from growthlens.llm.simhash import drop_near_duplicates
from growthlens.runtime import (
    released_scratch,
    scratch_folder,
    start_session,
    temporary_folder,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Keep documents that contain a letter and whose top language is more likely than all others combined.

    This drops null and empty texts, ties, and scripts absent from the labelled data. A null `lang` or
    `doc_id` does not exclude a row, and duplicate rows get the same result. If there are no labels,
    every document containing a letter is kept.
    """
    return filter_by_language_score(
        docs, train_corpus_language_model(docs), min_score=0.5
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each cluster.

    Null ids sort last, ties on id are broken by text hash, and duplicate rows collapse to one.
    Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Remove every 100-byte substring seen earlier in the corpus, and drop documents that become empty.

    Null and empty texts pass through unchanged. Null ids sort last. Duplicate rows count as one
    document and get the same edits. `n_chars` is updated to the new text length.
    """
    deduplicated_df = remove_repeats(docs, min_bytes=100)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars",
        coalesce(length("text"), "n_chars").cast(docs.schema["n_chars"].dataType),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Null and empty texts are kept. Each row is checked independently, including duplicates and rows with a null id.
    """
    return drop_contaminated(
        docs, read_table(spark, source, "benchmark"), window_words=10
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence.

    A null or empty text yields only the end token. Duplicate rows and rows with a null id are all packed.
    Chunks of equal length are packed in id order.
    """
    return pack_pieces(build_training_pieces(docs), SEQUENCE_CAPACITY).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply the `STAGES` to the documents in `source`.

    Once a stage is materialized, its intermediate tables and the previous stage's output are released.
    At most two outputs exist at a time, and only the final one is retained.
    """
    docs = read_table(spark, source, "documents")
    with ExitStack() as cleanup_stack:
        for stage_number, (name, stage) in enumerate(STAGES, 1):
            with cleanup_stack.pop_all():
                is_last = stage_number == len(STAGES)
                stage_dir = (
                    scratch_folder(spark, name)
                    if is_last
                    else cleanup_stack.enter_context(temporary_folder(spark, name))
                )
                with released_scratch(spark):
                    docs = stored(stage(spark, docs, source), f"{stage_dir}/rows")
    return docs


def main() -> None:
    """Run the pipeline and write the training sequences as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="new folder for the sequences")
    args = parser.parse_args()
    spark = start_session()
    with released_scratch(spark):
        assemble_sequences(run(spark, args.source)).write.parquet(args.target)


if __name__ == "__main__":
    main()
