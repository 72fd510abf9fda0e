"""Word-based language identification with character n-gram backoff for out-of-vocabulary words.

A word in any language's vocabulary is scored by its log frequency in each language. Any other word
is scored by the mean log frequency of its longest in-vocabulary character n-grams. A feature that
is missing from a language gets a floor value below every frequency in the model. The predicted
language is the one with the highest total score over the words of the text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    split,
    xxhash64,
)

from growthlens.functions.numeric import total
from growthlens.llm.arrays import (
    split_batches_by_size,
    lengths_to_bounds,
    concat_ranges,
    run_bounds,
)
from growthlens.llm.frames import (
    map_batches,
    get_or_build_cached,
    temp_column_name,
    stored,
    with_arrow_column,
)
from growthlens.llm.segments import BATCH_BYTES, SegmentCache, segment_batches
from growthlens.runtime import temporary_folder

UNDETERMINED = "und"

# The `order` value for whole-word features. For n-grams, `order` is the n-gram length.
_WORD_FEATURE_ORDER = 0
# Size of a model entry, excluding its feature text.
_ENTRY_BYTES = 16
_WORD_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]*")
# A task flushes its buffered counts once they exceed this many entries.
_MAX_PENDING_COUNTS = 1_500_000


@dataclass(frozen=True)
class LanguageModel:
    """Log relative `frequency` per `order`, `feature` and `language` (an index into `languages`)."""

    languages: tuple[str, ...]
    max_order: int
    features: pa.Table = field(repr=False, compare=False)
    identity: str = field(default_factory=lambda: uuid.uuid4().hex, repr=False)


def train_language_model(
    docs: DataFrame,
    *,
    max_order: int = 4,
    max_rows: int = 10_000,
    max_model_bytes: int = 64 << 20,
) -> LanguageModel:
    """Train a word and character n-gram model on a sample of at most `max_rows` full texts labelled with `lang`.

    Texts are sampled by hash, with an equal quota of at least one text per language. Duplicate texts
    count once, and empty input produces a model with no languages. Features are never pruned. The
    model is broadcast to every executor, so if it exceeds `max_model_bytes`, training is retried
    with half as many rows.
    """
    labelled = docs.select(col("lang").cast("string"), "text").dropna()
    with temporary_folder(docs.sparkSession, "language-model") as folder:
        n_texts = approx_count_distinct(xxhash64("text")).alias("n_texts")
        languages = stored(labelled.groupBy("lang").agg(n_texts), f"{folder}/languages")
        quota = max(1, max_rows // max(1, languages.count()))
        while quota:
            counts = _count_features(
                _sample_per_language(labelled, languages, quota),
                max_order,
                f"{folder}/{quota}",
            )
            if (
                counts.agg(total(octet_length("feature") + _ENTRY_BYTES)).first()[0]
                <= max_model_bytes
            ):
                return _build_model(counts.toArrow(), max_order)
            quota //= 2
    raise ValueError(
        f"Even one text of each language makes a model of over {max_model_bytes} bytes."
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and a confidence `score` from 0 to 1, based only on the full `text`.

    Texts that are null or contain no letters get `und` and 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first, and a text with no in-vocabulary letters
    scores 0. Rows are scored independently, so null ids, duplicate rows and empty input pass through.
    Existing `lang_pred` and `score` columns are overwritten, and all other columns are preserved.
    """
    pred_col = temp_column_name("verdict")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        return get_or_build_cached(_LanguageScorer, broadcast_model.value).identify(
            texts
        )

    scored = with_arrow_column(
        docs, pred_col, predict, "text", "struct<lang_pred: string, score: double>"
    )
    return scored.withColumns(
        {name: col(pred_col)[name] for name in ("lang_pred", "score")}
    ).drop(pred_col)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, *, min_score: float = 0.5
) -> DataFrame:
    """Return the unmodified rows of `docs` whose `identify_language` score exceeds `min_score`.

    A model with no languages cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    mask_col = temp_column_name("accepted")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def exceeds_min_score(texts: pa.Array) -> pa.Array:
        return pc.greater(
            get_or_build_cached(_LanguageScorer, broadcast_model.value)
            .identify(texts)
            .field("score"),
            min_score,
        )

    return (
        with_arrow_column(docs, mask_col, exceeds_min_score, "text", "boolean")
        .filter(col(mask_col))
        .drop(mask_col)
    )


def _sample_per_language(
    labelled: DataFrame, languages: DataFrame, quota: int
) -> DataFrame:
    """Sample the `quota` distinct texts with the lowest hashes per language, prefiltering to keep the shuffle small."""
    sample_key = pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)
    candidates = (
        labelled.join(languages, "lang")
        .filter(sample_key < (1.25 * quota + 64) / col("n_texts"))
        .distinct()
    )
    row_num = row_number().over(Window.partitionBy("lang").orderBy(sample_key, "text"))
    sample = candidates.withColumn("place", row_num).filter(col("place") <= quota)
    return sample.repartition(
        labelled.sparkSession.sparkContext.defaultParallelism, "place"
    ).select("lang", "text")


def _count_features(texts: DataFrame, max_order: int, folder: str) -> DataFrame:
    partial_counts = map_batches(
        texts, _count_words, "lang string, feature string, count long"
    )
    words = stored(
        partial_counts.groupBy("lang", "feature").agg(F.sum("count").alias("count")),
        f"{folder}/words",
    )
    counts = words.withColumn("order", lit(_WORD_FEATURE_ORDER)).unionByName(
        _count_ngrams(words, max_order)
    )
    return stored(counts, f"{folder}/features")


def _extract_words(segments: list[str]) -> list[list[str]]:
    return [_WORD_PATTERN.findall(segment.lower()) for segment in segments]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts per language. Segments are pre-aggregated to avoid tokenizing duplicates."""
    pending: list[pa.Table] = []
    for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
        for lang in batch["lang"].unique():
            for chunk in segment_batches(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                segments, counts = chunk.segments.value_counts().flatten()
                pending.append(
                    pa.table(
                        {
                            "lang": pa.repeat(lang, len(counts)),
                            "segment": segments,
                            "count": counts,
                        }
                    )
                )
                if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                    yield from _segment_counts_to_word_counts(pending)
                    pending = []
    if pending:
        yield from _segment_counts_to_word_counts(pending)


def _segment_counts_to_word_counts(
    segment_counts: list[pa.Table],
) -> Iterator[pa.RecordBatch]:
    groups = pa.concat_tables(segment_counts).group_by(
        ["lang", "segment"], use_threads=False
    )
    for batch in groups.aggregate([("count", "sum")]).to_batches(50_000):
        segments = [
            segment.decode(errors="replace")
            for segment in batch["segment"].to_numpy(zero_copy_only=False)
        ]
        words = pa.array(_extract_words(segments), pa.list_(pa.string()))
        row_indices = words.value_parent_indices()
        columns = [
            batch["lang"].take(row_indices),
            words.flatten(),
            batch["count_sum"].take(row_indices),
        ]
        yield pa.record_batch(columns, ["lang", "feature", "count"])


def _count_ngrams(words: DataFrame, max_order: int) -> DataFrame:
    """Count character n-grams per language. Words are padded with spaces to mark their boundaries."""
    padded = words.select(
        "lang",
        "count",
        split(concat(lit(" "), "feature", lit(" ")), "").alias("letters"),
    )
    positions = padded.withColumn("at", explode(sequence(lit(1), size("letters") - 1)))
    longest_ngram = array_join(F.slice("letters", col("at"), max_order), "").alias(
        "longest"
    )
    # Shorter n-grams at a position are prefixes of the longest, so aggregate first and derive them from fewer rows.
    totals = positions.groupBy("lang", longest_ngram).agg(F.sum("count").alias("count"))
    ngrams = totals.withColumn("order", explode(sequence(lit(1), length("longest"))))
    ngrams = ngrams.withColumn("feature", left("longest", col("order"))).filter(
        col("feature") != " "
    )
    return ngrams.groupBy("lang", "order", "feature").agg(F.sum("count").alias("count"))


def _build_model(counts: pa.Table, max_order: int) -> LanguageModel:
    counts = counts.sort_by([("order", "ascending"), ("feature", "ascending")])
    languages = sorted(counts["lang"].unique().to_pylist())
    lang_ids = pc.index_in(
        counts["lang"], value_set=pa.array(languages, pa.string())
    ).to_numpy()
    count = counts["count"].to_numpy()
    group_ids = lang_ids * (max_order + 1) + counts["order"].to_numpy()
    log_freqs = np.log(count / np.bincount(group_ids, count)[group_ids]).astype(
        np.float32
    )
    columns = {
        "order": counts["order"],
        "feature": counts["feature"],
        "language": lang_ids,
        "frequency": log_freqs,
    }
    return LanguageModel(
        tuple(languages), max_order, pa.table(columns).combine_chunks()
    )


class _LanguageScorer:
    """A model indexed for fast lookup. A feature's score for a language is its log frequency minus the floor."""

    def __init__(self, model: LanguageModel):
        self._names = pa.array([*model.languages, UNDETERMINED])
        self._width = len(model.languages)
        orders, features, self._language, log_freqs = (
            column.to_numpy() for column in model.features.columns
        )
        self._evidence = log_freqs - (log_freqs.min(initial=0) - 1)
        self._entries = run_bounds(orders, features)
        self._features: list[dict[str, int]] = [{} for _ in range(model.max_order + 1)]
        for feature_id, start in enumerate(self._entries[:-1].tolist()):
            self._features[orders[start]][features[start]] = feature_id
        self._memo = SegmentCache(self._score_segments)

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the top-scoring language for each text and its softmax probability."""
        sums = np.zeros((len(texts), self._width + 1))
        for batch in segment_batches(texts, BATCH_BYTES // max(1, self._width // 8)):
            scores, positions = self._memo(batch.segments)
            for column, values in enumerate(
                scores.flatten().to_numpy().reshape(-1, self._width + 1).T.copy()
            ):
                sums[batch.rows, column] += np.add.reduceat(
                    values[positions], batch.bounds[:-1], dtype=float
                )
        lang_ids = np.full(len(texts), self._width)
        score = np.zeros(len(texts))
        if self._width:
            has_words = sums[:, -1] > 0
            # Words in a text are not independent, so confidence grows only with the square root of the word count.
            logits = sums[has_words, :-1] / np.sqrt(sums[has_words, -1:])
            lang_ids[has_words] = logits.argmax(axis=1)
            score[has_words] = logits.any(axis=1) / np.exp(
                logits - logits.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [self._names.take(lang_ids), pa.array(score)], ["lang_pred", "score"]
        )

    def _score_segments(self, segments: list[str]) -> pa.Array:
        """Return each segment's total score per language, followed by its word count."""
        words = _extract_words(segments)
        matches = [
            self._known_features(word)
            for segment_words in words
            for word in segment_words
        ]
        n_words, n_matches = (
            np.fromiter(map(len, lists), np.int64, len(lists))
            for lists in (words, matches)
        )
        feature_ids = np.array(
            [feature_id for word_matches in matches for feature_id in word_matches],
            np.int64,
        )
        n_entries = self._entries[feature_ids + 1] - self._entries[feature_ids]
        entries = concat_ranges(self._entries[feature_ids], n_entries)
        word_idx = np.repeat(
            np.arange(len(matches)),
            np.diff(lengths_to_bounds(n_entries)[lengths_to_bounds(n_matches)]),
        )
        flat_idx = (
            np.repeat(np.arange(len(segments)), n_words)[word_idx] * (self._width + 1)
            + self._language[entries]
        )
        scores = np.bincount(
            flat_idx,
            self._evidence[entries] / n_matches[word_idx],
            len(segments) * (self._width + 1),
        )
        scores[self._width :: self._width + 1] = n_words
        return pa.FixedSizeListArray.from_arrays(
            pa.array(scores.astype(np.float32)), self._width + 1
        )

    def _known_features(self, word: str) -> list[int]:
        """Return the feature id of the word, or back off to the ids of its longest in-vocabulary n-grams."""
        if (feature_id := self._features[_WORD_FEATURE_ORDER].get(word)) is not None:
            return [feature_id]
        padded = f" {word} "
        for order in range(len(self._features) - 1, 0, -1):
            vocab = self._features[order]
            ngrams = [
                padded[start : start + order]
                for start in range(len(padded) - order + 1)
            ]
            if feature_ids := [vocab[ngram] for ngram in ngrams if ngram in vocab]:
                return feature_ids
        return []
