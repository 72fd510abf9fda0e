"""Upgrade, monthly recurring revenue (MRR) and lifetime value (LTV) metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    from_json,
    get,
    greatest,
    least,
    lit,
    product,
    sort_array,
    struct,
    unix_date,
    when,
)

from growthlens.domain import FREE_PLAN, PERIOD_START, REPORT_DATE
from growthlens.functions.dates import days_between
from growthlens.functions.numeric import (
    is_true,
    percent,
    percent_of_rows,
    safe_divide,
    total,
)
from growthlens.operators.activity import (
    distinct_active_sessions,
    mean_messages,
    mean_minutes,
    session_totals,
)
from growthlens.operators.reshape import join_groups, explode_rows

DAYS_PER_MONTH = 30

# Sentinel end date, in days since the Unix epoch, for subscriptions without a churn date.
_NEVER = 2**31 - 1


def running_on(day: Column | date) -> Column:
    """Return whether a subscription is active on `day`: from `change_date` (inclusive) to `churn_date` (exclusive)."""
    return (col("change_date") <= day) & ~is_true(col("churn_date") <= day)


def _with_tenure(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Filter to subscriptions started by `as_of` and add `cancelled` and `tenure_days` as of that date."""
    return subscriptions.filter(col("change_date") <= as_of).withColumns(
        {
            "cancelled": is_true(col("churn_date") <= as_of),
            "tenure_days": greatest(
                days_between("change_date", least("churn_date", lit(as_of))), lit(0)
            ),
        }
    )


def _billing_totals() -> list[Column]:
    """Return the expressions that pre-aggregate each user's subscriptions before the join with users."""
    return [
        count("*").alias("subscriptions"),
        F.sum("revenue_usd").alias("revenue"),
        count("revenue_usd").alias("priced"),
    ]


def _mean_revenue() -> Column:
    return safe_divide(F.sum("revenue"), F.sum("priced"))


def upgrade_timing(
    users: DataFrame,
    subscriptions: DataFrame,
    *,
    by: Sequence[str] = ("product",),
    edges: Sequence[int] = (3, 7, 14),
) -> DataFrame:
    """Bucket upgrades from the free plan by days since signup, using `edges` as inclusive upper bounds.

    `by` refers to subscription columns. An upgrade dated before signup falls in the first bucket.
    """
    lower_bounds = [0, *[edge + 1 for edge in edges]]
    labels = [
        *[f"{start}-{end} days" for start, end in zip(lower_bounds, edges)],
        f"{lower_bounds[-1]}+ days",
    ]
    delay_days = days_between("signup_date", "change_date")
    bucket_index = sum((delay_days > edge).cast("int") for edge in edges)
    return (
        subscriptions.filter(col("from_plan") == FREE_PLAN)
        .groupBy("user_id", *by, "change_date")
        .agg(*_billing_totals())
        .join(users.select("user_id", "signup_date"), "user_id")
        .groupBy(
            *by,
            bucket_index.alias("position"),
            get(lit(labels), bucket_index).alias("upgrade_window"),
        )
        .agg(
            F.sum("subscriptions").alias("upgrades"),
            F.round(
                F.sum(delay_days * col("subscriptions")) / F.sum("subscriptions"), 1
            ).alias("avg_days_to_upgrade"),
            F.round(_mean_revenue(), 2).alias("avg_revenue_usd"),
            F.sum("revenue").alias("total_revenue_usd"),
        )
        .orderBy(*by, "position")
        .drop("position")
    )


def mrr_impact(
    users: DataFrame,
    subscriptions: DataFrame,
    *,
    by: Sequence[str] = ("product",),
    lift_pp: int = 5,
    elasticity: float = 0.3,
) -> DataFrame:
    """Compute booked MRR and the incremental MRR from a day-7 retention lift of `lift_pp` percentage points.

    Each point of retention is assumed to add `elasticity` points of paid conversion. `mrr_usd`
    includes cancelled subscriptions; use `active_mrr` for active subscriptions only.
    """
    billing_metrics = subscriptions.groupBy(*by).agg(
        count_distinct("user_id").alias("paying_subscribers"),
        F.sum("revenue_usd").alias("mrr_usd"),
        F.round(avg("revenue_usd"), 2).alias("arpu_usd"),
        percent_of_rows(col("churn_date").isNotNull(), 1).alias(
            "subscription_churn_pct"
        ),
    )
    user_counts = users.groupBy(*by).agg(
        count("*").alias("total_users"),
        count_if("activated").alias("activated_users"),
        count_if(col("activated") & col("d7_retained")).alias("retained_users"),
    )
    payers_after_lift = col("paying_subscribers") + col("total_users") * (
        lift_pp * elasticity / 100
    )
    incremental_mrr = payers_after_lift * col("arpu_usd") - col("mrr_usd")
    return (
        join_groups(user_counts.filter(col("activated_users") > 0), billing_metrics, by)
        .select(
            *by,
            "total_users",
            "paying_subscribers",
            percent("paying_subscribers", "total_users", 2).alias(
                "conversion_rate_pct"
            ),
            "mrr_usd",
            "arpu_usd",
            "subscription_churn_pct",
            percent("retained_users", "activated_users", 1).alias("current_d7_ret_pct"),
            F.round(incremental_mrr).alias(f"incremental_mrr_from_{lift_pp}pp_d7_lift"),
        )
        .orderBy(desc_nulls_last("mrr_usd"), *by)
    )


def active_mrr(
    subscriptions: DataFrame,
    *,
    as_of: date = REPORT_DATE,
    by: Sequence[str] = ("product",),
) -> DataFrame:
    """Compute active subscriptions, paying users and MRR on `as_of`."""
    is_active = running_on(as_of)
    return (
        subscriptions.groupBy(*by)
        .agg(
            count_if(is_active).alias("active_subscriptions"),
            count_distinct(when(is_active, col("user_id"))).alias("paying_users"),
            total(when(is_active, col("revenue_usd"))).alias("active_mrr_usd"),
        )
        .withColumn("arpu_usd", safe_divide("active_mrr_usd", "paying_users"))
    )


def mrr_movements(
    subscriptions: DataFrame,
    *,
    first_month: date = PERIOD_START,
    last_month: date = REPORT_DATE,
    by: Sequence[str] = ("product",),
) -> DataFrame:
    """Compute the monthly MRR bridge: opening, new, expansion, contraction, churned and closing MRR."""
    month_starts = [first_month.replace(day=1)]
    while month_starts[-1] <= last_month:
        month_starts.append((month_starts[-1] + timedelta(days=31)).replace(day=1))

    balances = subscriptions.groupBy(*by, "user_id").agg(
        array(
            *[
                total(when(running_on(start - timedelta(days=1)), col("revenue_usd")))
                for start in month_starts
            ]
        ).alias("balance")
    )
    monthly_rows = explode_rows(
        {
            "month_start": start,
            "opening": col("balance")[index],
            "closing": col("balance")[index + 1],
        }
        for index, start in enumerate(month_starts[:-1])
    )
    opening = col("opening")
    closing = col("closing")
    is_retained = (opening != 0) & (closing != 0)
    return (
        balances.select(*by, monthly_rows)
        .groupBy(*by, "month_start")
        .agg(
            F.sum(opening).alias("opening_usd"),
            total(when(opening == 0, closing)).alias("new_usd"),
            total(when(is_retained & (closing > opening), closing - opening)).alias(
                "expansion_usd"
            ),
            total(when(is_retained & (closing < opening), opening - closing)).alias(
                "contraction_usd"
            ),
            total(when(closing == 0, opening)).alias("churned_usd"),
            F.sum(closing).alias("closing_usd"),
        )
    )


def lifetime_value(
    users: DataFrame,
    subscriptions: DataFrame,
    *,
    by: Sequence[str] = ("product", "segment"),
) -> DataFrame:
    """Estimate LTV as mean revenue divided by the share of subscriptions ever cancelled.

    Groups without a cancellation are excluded. This legacy report labels that lifetime share as a
    monthly rate and is kept for continuity; `monthly_churn_ltv` measures churn per month.
    """
    payers = subscriptions.groupBy("user_id").agg(
        *_billing_totals(), count("churn_date").alias("cancellations")
    )
    return (
        users.join(payers, "user_id")
        .groupBy(*by)
        .agg(
            count("*").alias("subscribers"),
            _mean_revenue().alias("mean_revenue"),
            safe_divide(F.sum("cancellations"), F.sum("subscriptions")).alias("churn"),
        )
        .filter(col("churn") > 0)
        .select(
            *by,
            "subscribers",
            F.round("mean_revenue", 2).alias("arpu_usd"),
            F.round(col("churn") * 100, 1).alias("monthly_churn_pct"),
            F.round(safe_divide("mean_revenue", "churn")).alias("estimated_ltv_usd"),
        )
        .orderBy(desc_nulls_last("estimated_ltv_usd"), *by)
    )


def monthly_churn_ltv(
    users: DataFrame,
    subscriptions: DataFrame,
    *,
    as_of: date = REPORT_DATE,
    by: Sequence[str] = ("product", "segment"),
) -> DataFrame:
    """Estimate LTV from a true monthly churn rate: cancellations per 30 paid days up to `as_of`."""
    payers = (
        _with_tenure(subscriptions, as_of)
        .groupBy("user_id")
        .agg(
            *_billing_totals(),
            count_if("cancelled").alias("cancellations"),
            F.sum("tenure_days").alias("days"),
        )
    )
    return (
        users.join(payers, "user_id")
        .groupBy(*by)
        .agg(
            F.sum("subscriptions").alias("subscription_count"),
            F.sum("cancellations").alias("churned_count"),
            F.sum("days").alias("exposure_days"),
            _mean_revenue().alias("arpu_usd"),
        )
        .withColumn(
            "monthly_churn_rate",
            safe_divide(DAYS_PER_MONTH * col("churned_count"), "exposure_days"),
        )
        .withColumn("estimated_ltv_usd", safe_divide("arpu_usd", "monthly_churn_rate"))
    )


def subscription_survival(
    subscriptions: DataFrame,
    *,
    as_of: date = REPORT_DATE,
    by: Sequence[str] = ("product", "to_plan"),
) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate at each subscription tenure with a cancellation."""
    tenure_window = Window.partitionBy(*by).orderBy("tenure_days")
    return (
        _with_tenure(subscriptions, as_of)
        .groupBy(*by, "tenure_days")
        .agg(
            count("*").alias("of_this_age"),
            count_if("cancelled").alias("cancellations"),
        )
        .withColumn(
            "at_risk",
            F.sum("of_this_age").over(
                Window.partitionBy(*by).orderBy(desc("tenure_days"))
            ),
        )
        .filter(col("cancellations") > 0)
        .select(
            *by,
            "tenure_days",
            "at_risk",
            "cancellations",
            product(1 - safe_divide("cancellations", "at_risk"))
            .over(tenure_window)
            .alias("survival"),
        )
    )


def plan_timelines(subscriptions: DataFrame) -> DataFrame:
    """Build each paying user's `timeline` of `plan` entries, effective from `since` (days since the Unix epoch).

    The plan comes from the active subscription with the latest start, with ties broken by highest id,
    and is null when none is active. Consecutive entries may have the same plan.

    Subscriptions with the same start are first trimmed to the intervals not covered by a higher id.
    A single pass in start order then overlays these intervals on the accumulated timeline, so no
    intermediate result has more rows than there are subscriptions.
    """
    start = unix_date("change_date")
    end = coalesce(unix_date("churn_date"), lit(_NEVER))
    priority_window = Window.partitionBy("user_id", "start").orderBy(
        desc("subscription")
    )
    superseded_until = F.max("end").over(
        priority_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    entry = struct("since", col("subscription.to_plan").alias("plan"))
    intervals = (
        subscriptions.filter(end > start)
        .groupBy("user_id", start.alias("start"), end.alias("end"))
        .agg(F.max(struct("subscription_id", "to_plan")).alias("subscription"))
        .withColumn("since", coalesce(superseded_until, "start"))
        .filter(col("since") < col("end"))
        .groupBy("user_id", "start")
        .agg(F.max("end").alias("end"), collect_list(entry).alias("entries"))
    )

    def overlay_interval(timeline: Column, interval: Column) -> Column:
        unaffected = F.filter(
            timeline,
            lambda entry: ~entry["since"].between(interval["start"], interval["end"]),
        )
        resume_entry = struct(
            interval["end"].alias("since"),
            _plan_as_of(timeline, interval["end"]).alias("plan"),
        )
        return concat(unaffected, interval["entries"], array(resume_entry))

    sorted_intervals = sort_array(collect_list(struct("start", "end", "entries")))
    initial = from_json(lit("[]"), "array<struct<since: int, plan: string>>")
    return intervals.groupBy("user_id").agg(
        aggregate(sorted_intervals, initial, overlay_interval).alias("timeline")
    )


def _plan_as_of(timeline: Column, day: Column) -> Column:
    return array_max(F.filter(timeline, lambda entry: entry["since"] <= day))["plan"]


def usage_by_plan_held(
    users: DataFrame,
    sessions: DataFrame,
    subscriptions: DataFrame,
    *,
    by: Sequence[str] = ("product",),
) -> DataFrame:
    """Aggregate engagement by the user's plan as of each session date.

    The plan comes from the user's timeline, falling back to the plan at signup. `by` refers to session columns.
    """
    daily_keys = ["user_id", *by, "activity_date"]
    paid_plan = _plan_as_of(col("timeline"), unix_date("activity_date"))
    return (
        distinct_active_sessions(
            sessions, *daily_keys, "feature_name", "duration_seconds", "message_count"
        )
        .groupBy(*daily_keys)
        .agg(*session_totals(), count("feature_name").alias("feature_sessions"))
        .join(plan_timelines(subscriptions), "user_id", "left")
        .join(users.select("user_id", "plan_type"), "user_id", "left")
        .groupBy(*by, coalesce(paid_plan, "plan_type").alias("plan_held"))
        .agg(
            F.sum("sessions").alias("session_count"),
            count_distinct("user_id").alias("user_count"),
            F.sum("feature_sessions").alias("feature_sessions"),
            mean_messages().alias("avg_messages"),
            mean_minutes().alias("avg_minutes"),
        )
    )
