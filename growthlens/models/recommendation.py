"""Next-feature recommendations for new users, based on first-week usage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    create_map,
    datediff,
    getbit,
    lit,
    when,
)

from growthlens.domain import FEATURES
from growthlens.functions.numeric import zero_if_null
from growthlens.operators.activity import active_sessions
from growthlens.runtime import cached
from growthlens.sources.publishing import publish_table

# Prior strength: the number of users with an identical first week needed to outweigh those with a similar one.
SMOOTHING_USERS = 10


def next_feature_recommendation(
    users: DataFrame,
    sessions: DataFrame,
    target: str,
    *,
    suggested_from: date = date(2026, 2, 1),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Recommend an unused feature to each signup since `suggested_from`, based on what similar earlier users adopted.

    Users who used none or all of the features in their first week get no recommendation. Feature sets
    are bitmasks, so the model is just an adoption count per feature for each of `2^len(features)` masks.
    """
    feature_bits = create_map(
        *[
            lit(item)
            for index, name in enumerate(features)
            for item in (name, 1 << index)
        ]
    )
    daily_masks = (
        active_sessions(sessions)
        .filter(col("features_used").isin(*features))
        .groupBy("user_id", "activity_date")
        .agg(bit_or(feature_bits[col("features_used")]).alias("used"))
    )
    day = datediff("activity_date", "signup_date")
    early_mask = col("early")
    user_masks = (
        users.join(daily_masks, "user_id")
        .groupBy("user_id", (col("signup_date") >= suggested_from).alias("is_new"))
        .agg(
            bit_or(when(day.between(0, 6), col("used"))).alias("early"),
            zero_if_null(bit_or(when(day > 6, col("used")))).alias("later"),
        )
        .filter(bit_count(early_mask) < len(features))
    )
    with cached(user_masks):
        adopted_mask = col("later").bitwiseAND(bitwise_not(early_mask))
        adoption_counts = (
            user_masks.filter(~col("is_new") & (adopted_mask != 0))
            .groupBy("early")
            .agg(
                count("*"),
                array(
                    *[
                        F.sum(getbit(adopted_mask, lit(index)))
                        for index in range(len(features))
                    ]
                ),
            )
        )
        feature_by_mask = [
            features[index]
            for index in best_next_features(adoption_counts.collect(), len(features))
        ]
        suggestions = user_masks.filter("is_new").select(
            "user_id",
            bit_count(early_mask).cast("long").alias("early_features"),
            lit(feature_by_mask)[early_mask].alias("suggested_feature"),
        )
        return publish_table(suggestions, target, "suggestions")


def best_next_features(
    adoption_counts: Sequence[tuple[int, int, Sequence[int]]], feature_count: int
) -> list[int]:
    """Return, for every first-week mask, the index of the unused feature most likely to be adopted.

    `adoption_counts` holds, per mask, how many users later adopted any feature and how many adopted each
    one. Rare masks are smoothed toward the mean adoption rates conditional on each feature they contain.
    """
    used = (np.arange(2**feature_count)[:, None] >> np.arange(feature_count)) & 1
    user_counts = np.zeros((len(used), 1))
    adopters = np.zeros(used.shape)
    for mask, user_count, adoptions in adoption_counts:
        user_counts[mask], adopters[mask] = user_count, adoptions

    eligible_counts = user_counts * (1 - used)
    base_rates = (adopters.sum(axis=0) + 1) / (eligible_counts.sum(axis=0) + 2)
    conditional_rates = (used.T @ adopters + base_rates) / (
        used.T @ eligible_counts + 1
    )
    prior_rates = (
        used @ conditional_rates / np.maximum(used.sum(axis=1, keepdims=True), 1)
    )
    smoothed_rates = (adopters + SMOOTHING_USERS * prior_rates) / (
        user_counts + SMOOTHING_USERS
    )
    return np.where(used, -1, smoothed_rates).argmax(axis=1).tolist()
