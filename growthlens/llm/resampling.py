"""Select documents similar to a target dataset using importance resampling on hashed n-grams.

The corpus and target are each modelled as a bag of hashed n-grams (Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023). A document's weight is the mean log importance
ratio of its features. Gumbel top-k sampling then selects documents without replacement, with
probabilities proportional to the exponentiated weights.

Log ratios are stored as integer thousandths of a nat, so results do not depend on summation order.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    floor,
    lit,
    log,
    sha2,
    substring,
    when,
)

from growthlens.llm.frames import (
    DOC_KEY_COLUMNS,
    document_key,
    map_batches,
    filter_and_deduplicate_documents,
    temp_column_name,
    stored,
    with_arrow_column,
)
from growthlens.llm.hashed_ngrams import HashedNgrams, PackedNgrams
from growthlens.operators.batching import number_rows
from growthlens.runtime import scratch_folder, temporary_folder
from growthlens.sources.folders import Folder

_UNITS_PER_NAT = 1000
_MODEL_FILE = "importance.json"


@dataclass(frozen=True, eq=False)
class ImportanceModel:
    """Log target-to-corpus probability ratios (`gains`) per hash bucket of `features`, in thousandths of a nat."""

    features: HashedNgrams
    gains: np.ndarray

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model for scoring later documents on the same scale. `folder` must not already contain one."""
        payload = {"features": asdict(self.features), "gains": self.gains.tolist()}
        Folder(spark, folder).create_text(_MODEL_FILE, json.dumps(payload))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ImportanceModel:
        """Load a saved model from `folder`."""
        payload = json.loads(Folder(spark, folder).read_text(_MODEL_FILE))
        return cls(
            HashedNgrams(**payload["features"]), np.array(payload["gains"], np.int64)
        )


def fit_importance(
    docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
) -> ImportanceModel:
    """Fit an importance model on the full `text` of both datasets, with add-one smoothing.

    Each task emits one count per bucket, and only the totals are collected. Null and empty texts have
    no features, duplicate rows are counted each time, and an empty dataset has a uniform distribution.
    """
    return ImportanceModel(
        features,
        _log_importance_ratios(
            _count_features(docs, features),
            _count_features(target, features),
            features.n_buckets,
        ),
    )


def _count_features(docs: DataFrame, features: HashedNgrams) -> DataFrame:
    """Return each task's partial feature `count` per `bucket`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (features.counts(batch["text"]) for batch in batches),
            np.zeros(features.n_buckets, np.int64),
        )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    return map_batches(docs.select("text"), count_partition, "bucket long, count long")


def _smoothed_counts(
    corpus_counts: DataFrame, target_counts: DataFrame, n_buckets: int
) -> np.ndarray:
    """Sum the partial counts per bucket for the corpus and the target, and apply add-one smoothing."""
    combined = corpus_counts.withColumn("side", lit(0)).union(
        target_counts.withColumn("side", lit(1))
    )
    totals = combined.groupBy("side", "bucket").sum("count").toArrow()
    side, bucket, total = (column.to_numpy() for column in totals.columns)
    smoothed = np.ones((2, n_buckets))
    smoothed[side, bucket] += total
    return smoothed


def _log_importance_ratios(
    corpus_counts: DataFrame, target_counts: DataFrame, n_buckets: int
) -> np.ndarray:
    corpus, target = _smoothed_counts(corpus_counts, target_counts, n_buckets)
    return np.floor(
        _UNITS_PER_NAT * np.log(target * corpus.sum() / (corpus * target.sum()))
    ).astype(np.int64)


def add_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add `n_features` and `weight` (the floored mean log importance ratio), computed over the full `text`.

    Texts without features, including null and empty ones, get weight 0. Rows are scored independently
    with no shuffle, so null ids, duplicate rows and empty inputs pass through. Existing `n_features`
    and `weight` columns are overwritten; all other columns are preserved.
    """
    field_names = ("n_features", "weight")
    struct_col = temp_column_name("weighed")

    def compute_weights(texts: pa.Array) -> pa.Array:
        n_features, sums = model.features.totals(texts, model.gains)
        return pa.StructArray.from_arrays(
            [n_features, sums // np.maximum(n_features, 1)], field_names
        )

    weighted = with_arrow_column(
        docs,
        struct_col,
        compute_weights,
        "text",
        "struct<n_features: long, weight: long>",
    )
    return weighted.withColumns(
        {name: col(struct_col)[name] for name in field_names}
    ).drop(struct_col)


def sample_documents(
    docs: DataFrame,
    model: ImportanceModel,
    *,
    percent: float,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Score every document and rank those selected for the sample.

    Returns `doc_id`, `DOC_KEY_COLUMNS`, `n_features`, `weight` and `score` for every row, plus a
    1-based `rank` that is null for unsampled rows.

    Samples the highest-scoring `percent` of documents with at least `min_words` words, rounding the
    count down. Ties are broken by ascending id, nulls last. The noise depends only on `seed` and the
    id, so duplicate rows tie and are ranked separately. Other columns are ignored, and empty input
    returns no rows.

    The score cutoff comes from a histogram. Only rows at or above it are sorted, using range
    partitioning so that no single task processes all of them.
    """
    fraction = _share(percent)
    return _sample_gumbel_top_k(
        docs.select("doc_id", *document_key(docs), "text"),
        model,
        fraction,
        min_words,
        seed,
    )


def fit_and_sample(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    *,
    percent: float,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Fit a model and sample from `docs`, equivalent to `fit_importance` followed by `sample_documents`.

    Tokenization dominates both steps, so it runs only once here. Each text's bucket ids are
    materialized to shared storage (two bytes per feature by default) and reused by both steps.
    """
    fraction = _share(percent)
    packed = PackedNgrams(features.max_words, features.n_buckets)
    keyed = docs.select("doc_id", *document_key(docs), "text")
    with temporary_folder(docs.sparkSession, "features") as scratch:
        hashed = stored(
            with_arrow_column(keyed, "text", features.pack, "text", "binary"),
            f"{scratch}/rows",
        )
        log_ratios = _log_importance_ratios(
            _count_features(hashed, packed),
            _count_features(target, features),
            features.n_buckets,
        )
        return _sample_gumbel_top_k(
            hashed, ImportanceModel(packed, log_ratios), fraction, min_words, seed
        )


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    **sample_kwargs: float,
) -> DataFrame:
    """Return the rows of `docs` that `fit_and_sample` selects for `target`, deduplicated but otherwise unchanged."""
    ranked = fit_and_sample(docs, target, features, **sample_kwargs)
    return filter_and_deduplicate_documents(
        docs,
        ranked.select(*DOC_KEY_COLUMNS, col("rank").isNotNull().alias("is_wanted")),
    )


def kl_divergence(
    docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
) -> float:
    """Compute the Kullback-Leibler divergence KL(target || docs) of the feature distributions, in nats.

    A useful sample has a lower divergence than its source corpus, which can be checked before
    training. Features are counted as in `fit_importance`, so two empty inputs return 0.
    """
    smoothed = _smoothed_counts(
        _count_features(docs, features),
        _count_features(target, features),
        features.n_buckets,
    )
    corpus_probs, target_probs = smoothed / smoothed.sum(axis=1, keepdims=True)
    return float(target_probs @ np.log(target_probs / corpus_probs))


def _share(percent: float) -> Fraction:
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100.")
    return Fraction(str(percent)) / 100


def _sample_gumbel_top_k(
    keyed: DataFrame,
    model: ImportanceModel,
    fraction: Fraction,
    min_words: int,
    seed: int,
) -> DataFrame:
    folder = scratch_folder(keyed.sparkSession, "importance")
    weighted = add_importance_weights(keyed, model).drop("text")
    scored = stored(
        weighted.withColumn("score", col("weight") + _gumbel_noise(seed)),
        f"{folder}/scores",
    )
    is_eligible = col("n_features") >= model.features.of_words(min_words)
    sample_size, cutoff = _compute_score_cutoff(scored.filter(is_eligible), fraction)
    is_candidate = is_eligible & (col("score") >= cutoff)
    candidates = scored.filter(is_candidate).withColumn("shortfall", -col("score"))
    ranked = number_rows(
        candidates, order_by=["shortfall", *DOC_KEY_COLUMNS], scratch=folder
    )
    rank = when(col("position") < sample_size, col("position") + 1).alias("rank")
    return ranked.select(*scored.columns, rank).unionByName(
        scored.filter(~is_candidate), allowMissingColumns=True
    )


def _gumbel_noise(seed: int) -> Column:
    """Derive standard Gumbel noise, in thousandths, from the first 32 bits of the SHA-256 of `<seed>:<doc_id>`."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-_UNITS_PER_NAT * log(-log(uniform)))


def _compute_score_cutoff(eligible: DataFrame, fraction: Fraction) -> tuple[int, int]:
    """Return the sample size and the minimum sampled score.

    The histogram is safe to collect: logs of 64-bit counts and 32-bit noise produce fewer than
    120,000 distinct scores regardless of input size.
    """
    histogram = (
        eligible.groupBy("score").count().toArrow().sort_by([("score", "descending")])
    )
    scores, counts = (column.to_numpy() for column in histogram.columns)
    sample_size = math.floor(fraction * int(counts.sum()))
    return sample_size, (
        int(scores[np.searchsorted(np.cumsum(counts), sample_size)])
        if len(scores)
        else 0
    )
