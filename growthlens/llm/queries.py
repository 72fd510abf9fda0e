"""Predefined `(spark, source)` reports that each run a corpus operator over a full table.

A source is a directory containing `documents`, `benchmark`, `embeddings` and `pages` as `<name>.parquet`.
Large outputs such as token ids and text are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from growthlens.llm.decontamination import find_contamination
from growthlens.llm.hashed_ngrams import HashedNgrams
from growthlens.llm.language_id import (
    LanguageModel,
    identify_language,
    train_language_model,
)
from growthlens.llm.neighbours import build_index, nearest_neighbours
from growthlens.llm.packing import SequenceCapacity, tokenize_and_split, pack_pieces
from growthlens.llm.repeats import cut_repeats
from growthlens.llm.resampling import fit_and_sample
from growthlens.llm.sharding import write_shards
from growthlens.llm.simhash import find_near_duplicate_groups
from growthlens.llm.token_counts import count_tokens
from growthlens.llm.token_files import read_token_files, write_token_files
from growthlens.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from growthlens.llm.vocabulary import Vocabulary, tokenizer_file
from growthlens.llm.warc import read_warc, write_warc
from growthlens.runtime import scratch_folder

CONTEXT_TOKENS = 4096
SEQUENCE_CAPACITY = SequenceCapacity(tokens=2048)
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the named Parquet table from the source directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language model training; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the labelled documents, excluding the holdout set."""
    return train_language_model(docs.filter(~is_held_out()))


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents with byte-level BPE and split them into pieces that fit `SEQUENCE_CAPACITY`."""
    return tokenize_and_split(
        docs,
        Vocabulary.load(tokenizer_file("byte_bpe_50k.json")),
        end_id=0,
        max_tokens=SEQUENCE_CAPACITY.tokens,
    )


def token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the model's context window."""
    vocabulary = Vocabulary.load(tokenizer_file("piece_bpe_32k.model"))
    counts = count_tokens(read_table(spark, source, "documents"), vocabulary)
    return counts.select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's predicted language and whether it was held out from training."""
    docs = read_table(spark, source, "documents")
    predictions = identify_language(docs, train_corpus_language_model(docs))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def token_file_contents(spark: SparkSession, source: str) -> DataFrame:
    """Write the documents as seekable token files, then read them back and summarize each document."""
    output_dir = scratch_folder(spark, "token-files")
    vocabulary = Vocabulary.load(tokenizer_file("word_bpe_49k.json"))
    write_token_files(
        read_table(spark, source, "documents"), output_dir, vocabulary, end_id=1
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and report each piece's sequence and offset."""
    pieces = build_training_pieces(read_table(spark, source, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_CAPACITY
    )


def repeated_bytes(spark: SparkSession, source: str) -> DataFrame:
    """Report the bytes removed per document by 100-byte substring deduplication, and a digest of the remainder."""
    return cut_repeats(read_table(spark, source, "documents"), min_bytes=100).select(
        "doc_id",
        _n_bytes(),
        (_n_bytes() - length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def similar_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_table(spark, source, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarize the matching benchmark items."""
    docs = read_table(spark, source, "documents")
    benchmark = read_table(spark, source, "benchmark")

    def summarize_items(items: Column) -> dict[str, Column]:
        items_csv = array_join(sort_array(items.cast("array<string>")), ",")
        return {
            "n_items": size(items).cast("long"),
            "items_sha256": sha2(items_csv, 256),
        }

    n_hit = size("hit_words").cast("long")
    return find_contamination(
        docs, benchmark, describe=summarize_items, window_words=10
    ).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        "n_items",
        "items_sha256",
        (n_hit > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Write the pages to WARC with payload deduplication and report each page's record."""
    output_dir = scratch_folder(spark, "web-archive")
    write_warc(read_table(spark, source, "pages"), output_dir, min_revisit_bytes=0)
    records = read_warc(spark, output_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


URL_VERDICTS_SQL = """
WITH rules(rule_verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parts AS (
    SELECT row_number() OVER () AS row_no, page_id,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part
    FROM pages
), urls AS (
    SELECT row_no, page_id, part.path AS path,
           translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM parts
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(rule_verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule_host || rule_path) DESC) = 1
"""


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page as allowed or blocked by `URL_RULES`. Pages that match no rule are allowed."""
    classified = classify_urls(read_table(spark, source, "pages"), URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's SimHash over three-word shingles and group fingerprints within Hamming distance 2."""
    groups = find_near_duplicate_groups(
        read_table(spark, source, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def shuffled_shards(spark: SparkSession, source: str) -> DataFrame:
    """Shuffle the documents into eight shards with equal row counts and report the document in each slot.

    The balancing strategy (`law`) is `rows`. Adding a shard requires a full reshuffle, so `grown_shard` is null.
    """
    docs = read_table(spark, source, "documents")
    output_dir = scratch_folder(spark, "shards")
    return write_shards(docs, output_dir, n_shards=8, is_scan=True).select(
        "doc_id",
        (_n_bytes() + 1).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_like_documents(spark: SparkSession, source: str) -> DataFrame:
    """Weight each document by unigram similarity to the benchmark and report its rank in a 10% weighted sample."""
    docs = read_table(spark, source, "documents")
    benchmark = read_table(spark, source, "benchmark")
    sampled = fit_and_sample(
        docs,
        benchmark,
        HashedNgrams(max_words=1, n_buckets=10_000),
        percent=10,
        min_words=20,
        seed=2024,
    )
    return sampled.select("doc_id", "n_features", "weight", "score", "rank")


def _n_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
