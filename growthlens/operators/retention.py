"""User retention and churn analysis."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    covar_pop,
    date_add,
    date_sub,
    datediff,
    desc,
    exists,
    explode,
    floor,
    lag,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sqrt,
    stddev_pop,
    to_date,
    transform,
    unix_date,
    var_pop,
    when,
)

from growthlens.domain import (
    ACCOUNT_CREATED,
    AT_RISK_DAYS,
    CHURNED_DAYS,
    REPORT_DATE,
    SESSION_STARTED,
)
from growthlens.functions.dates import days_between, week_start
from growthlens.functions.numeric import (
    count_distinct_small,
    is_true,
    zero_if_null,
    percent,
    percent_of_rows,
    safe_divide,
    integer_divide,
)
from growthlens.operators.activity import (
    active_sessions,
    activity_calendar,
    churn_label,
    aggregate_per_user,
    sessions_near_signup,
    filter_started_by,
)
from growthlens.operators.medians import describe_days
from growthlens.operators.reshape import explode_rows

# Maps each retention day to the inclusive range of days in which a user counts as returned.
RETURN_WINDOWS = {
    1: (1, 2),
    3: (2, 4),
    7: (6, 8),
    14: (13, 15),
    21: (20, 22),
    30: (28, 31),
}


def returned_within(day_zero: Column, window: tuple[int, int]) -> Column:
    """Check whether the `active_on` array has a date within `window`, an inclusive range of days after `day_zero`."""
    return exists("active_on", lambda day: datediff(day, day_zero).between(*window))


def n_day_retention(
    users: DataFrame,
    sessions: DataFrame,
    *,
    by: Sequence[str] = ("product",),
    windows: Mapping[int, tuple[int, int]] = RETURN_WINDOWS,
) -> DataFrame:
    """Compute retention of activated users for each of `windows`, measured from their first active session.

    The cohort includes all activated users, even those with no sessions or too new to reach a window.
    Groups are sorted by day-7 retention, or by the earliest retention day if there is no day-7 window.
    """
    day_zero = col("active_on")[0]
    return_flags = activity_calendar(sessions).select(
        "user_id",
        *[
            returned_within(day_zero, window).alias(f"back_d{day}")
            for day, window in windows.items()
        ],
    )
    sort_day = 7 if 7 in windows else min(windows)
    return (
        users.filter("activated")
        .join(return_flags, "user_id", "left")
        .groupBy(*by)
        .agg(
            count("*").alias("cohort_size"),
            *[count_if(f"back_d{day}").alias(f"returned_d{day}") for day in windows],
            *[
                percent_of_rows(f"back_d{day}", 1).alias(f"d{day}_retention_pct")
                for day in windows
            ],
        )
        .orderBy(desc(f"d{sort_day}_retention_pct"), *by)
    )


def retention_cliff(
    users: DataFrame,
    sessions: DataFrame,
    *,
    by: Sequence[str] = ("product",),
    days: int = 30,
    as_of: date = REPORT_DATE,
    alpha: float = 0.05,
) -> DataFrame:
    """Compute daily retention for `days` days after the first active session and flag the largest significant drop.

    Users are eligible only for days they have reached by `as_of`, so new users do not bias the curve
    downward. The drop from day 0, when all users are active, is excluded, as are drops that are not
    significant given their standard error `drop_se_pp`. A Bonferroni correction keeps the probability
    of flagging a cliff anywhere on a flat curve at about `alpha`.
    """
    day_zero = col("active_on")[0]
    observed_days = least(datediff(lit(as_of), day_zero), lit(days))
    day_window = Window.partitionBy(*by).orderBy("day_no")
    drop_rank_window = Window.partitionBy(*by).orderBy(
        desc("is_real"), desc("drop_pp"), "day_no"
    )
    n_current = col("eligible_users")
    n_previous = lag("eligible_users").over(day_window)
    pooled_rate = (col("returned_users") + lag("returned_users").over(day_window)) / (
        n_current + n_previous
    )
    z_critical = NormalDist().inv_cdf(1 - alpha / max(days - 1, 1))
    return (
        users.join(activity_calendar(filter_started_by(sessions, as_of)), "user_id")
        .filter(observed_days >= 1)
        .withColumn("day_no", explode(sequence(lit(1), observed_days)))
        .groupBy(*by, col("day_no").cast("long").alias("day_no"))
        .agg(
            count("*").alias("eligible_users"),
            count_if(array_contains("active_on", date_add(day_zero, "day_no"))).alias(
                "returned_users"
            ),
        )
        .withColumn("retention_pct", percent("returned_users", "eligible_users"))
        .withColumn(
            "drop_pp", lag("retention_pct").over(day_window) - col("retention_pct")
        )
        .withColumn(
            "drop_se_pp",
            100
            * sqrt(pooled_rate * (1 - pooled_rate) * (1 / n_current + 1 / n_previous)),
        )
        .withColumn("is_real", is_true(col("drop_pp") > z_critical * col("drop_se_pp")))
        .withColumn(
            "is_cliff", (row_number().over(drop_rank_window) == 1) & col("is_real")
        )
        .drop("is_real")
    )


def _signup_cohorts(users: DataFrame, by: Sequence[str]) -> DataFrame:
    return users.filter("activated").select(
        "user_id", *by, week_start("signup_date").alias("cohort_week")
    )


def weekly_cohort_activity(
    users: DataFrame,
    sessions: DataFrame,
    *,
    by: Sequence[str] = ("product",),
    max_weeks: int = 12,
) -> DataFrame:
    """Count activated users with a session, by signup week and weeks since signup.

    This legacy report computes `cohort_size` from each week's active users, so `retention_pct` is always
    100. It is kept for backward compatibility; use `cohort_retention_heatmap` for actual retention rates.
    """
    weeks_since_signup = integer_divide(days_between("cohort_week", "week"), 7)
    return (
        _signup_cohorts(users, by)
        .join(activity_calendar(sessions, grain="week"), "user_id")
        .withColumn("week", explode("active_on"))
        .filter(weeks_since_signup.between(0, max_weeks))
        .groupBy("cohort_week", *by, weeks_since_signup.alias("weeks_since_signup"))
        .agg(count("*").alias("cohort_size"), count("*").alias("active_users"))
        .withColumn("retention_pct", percent("active_users", "cohort_size", 1))
        .orderBy(*by, "cohort_week", "weeks_since_signup")
    )


def cohort_retention_heatmap(
    users: DataFrame,
    sessions: DataFrame,
    *,
    by: Sequence[str] = ("product",),
    max_weeks: int = 12,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Compute the week-N retention percentage of activated users by signup week, with one column per N.

    Weeks with no returning users are 0. Weeks that have not started by `as_of` are null.
    """

    def build_week_column(offset: int) -> Column:
        week = date_add("cohort_week", 7 * offset)
        return when(
            week <= as_of, percent_of_rows(array_contains("active_on", week))
        ).alias(f"week_{offset}")

    return (
        _signup_cohorts(users.filter(col("signup_date") <= as_of), by)
        .join(
            activity_calendar(filter_started_by(sessions, as_of), grain="week"),
            "user_id",
            "left",
        )
        .groupBy(*by, "cohort_week")
        .agg(
            count("*").alias("cohort_size"),
            *[build_week_column(offset) for offset in range(max_weeks + 1)],
        )
    )


def cohort_retention_trend(
    users: DataFrame,
    sessions: DataFrame,
    *,
    by: Sequence[str] = ("product",),
    max_weeks: int = 12,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Estimate the retention trend across weekly signup cohorts, for each week since signup.

    `slope_pp` is the percentage-point change in retention from one cohort to the next, fitted over
    activated users who completed that week by `as_of`. `trend_z` is the Cochran-Armitage test
    statistic: an absolute value above 1.96 indicates a significant trend at the 5% level.
    """
    week = date_add("cohort_week", 7 * col("age"))
    cohort_no = col("cohort_no")
    retained = col("retained")
    covariance = covar_pop(cohort_no, retained)
    correlation = safe_divide(covariance, stddev_pop(cohort_no) * stddev_pop(retained))
    return (
        _signup_cohorts(users, by)
        .join(
            activity_calendar(filter_started_by(sessions, as_of), grain="week"),
            "user_id",
            "left",
        )
        .withColumn("age", explode(lit(list(range(1, max_weeks + 1)))))
        .filter(date_add(week, 6) <= as_of)
        .select(
            *by,
            col("age").cast("long").alias("weeks_since_signup"),
            floor(unix_date("cohort_week") / 7).alias("cohort_no"),
            is_true(array_contains("active_on", week)).cast("int").alias("retained"),
        )
        .groupBy(*by, "weeks_since_signup")
        .agg(
            count("*").alias("user_count"),
            (100 * avg(retained)).alias("retention_pct"),
            percent(covariance, var_pop(cohort_no)).alias("slope_pp"),
            (correlation * sqrt(count("*"))).alias("trend_z"),
        )
    )


def weekly_retention_curve(
    events: DataFrame,
    *,
    start: str = ACCOUNT_CREATED,
    returned: str = SESSION_STARTED,
    max_weeks: int = 12,
) -> DataFrame:
    """Compute the percentage of users with a `returned` event in each 7-day period from their first `start` event."""
    event_name = col("event_name")
    event_date = to_date("event_timestamp")
    weeks = range(max_weeks + 1)
    cohort = (
        events.filter(event_name.isin(start, returned) & col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min(when(event_name == start, event_date)).alias("day_zero"),
            collect_set(when(event_name == returned, event_date)).alias("active_on"),
        )
        .filter(col("day_zero").isNotNull())
        .select(
            transform(
                "active_on", lambda day: floor(datediff(day, "day_zero") / 7)
            ).alias("weeks")
        )
    )
    counts = cohort.agg(
        count("*").alias("starters"),
        array(*[count_if(array_contains("weeks", week)) for week in weeks]).alias(
            "returns"
        ),
    )
    return counts.select(
        "starters", posexplode("returns").alias("week_no", "returned_users")
    ).select(
        col("week_no").cast("long"),
        "starters",
        "returned_users",
        percent("returned_users", "starters").alias("retention_pct"),
    )


def churn_status(
    users: DataFrame,
    sessions: DataFrame,
    *,
    as_of: date = REPORT_DATE,
    by: Sequence[str] = ("product", "segment"),
    at_risk: int = AT_RISK_DAYS,
    churned: int = CHURNED_DAYS,
) -> DataFrame:
    """Count users by churn status on `as_of`, with each row's percentage of users within the first `by` column."""
    recency = activity_calendar(sessions).select(
        "user_id",
        size("active_on").alias("active_days"),
        array_max("active_on").alias("last_active_date"),
    )
    group_total = F.sum("user_count").over(Window.partitionBy(by[0]))
    return (
        users.join(recency, "user_id", "left")
        .groupBy(
            *by,
            churn_label(col("last_active_date"), as_of, at_risk, churned).alias(
                "churn_status"
            ),
        )
        .agg(
            count("*").alias("user_count"),
            F.round(avg("active_days"), 1).alias("avg_active_days"),
            F.round(avg(days_between("last_active_date", lit(as_of))), 1).alias(
                "avg_days_since_last_session"
            ),
        )
        .withColumn(f"pct_of_{by[0]}_users", percent("user_count", group_total, 1))
        .orderBy(by[0], "churn_status", desc("user_count"), *by[1:])
    )


def days_to_churn(
    users: DataFrame,
    sessions: DataFrame,
    *,
    as_of: date = REPORT_DATE,
    by: Sequence[str] = ("product", "segment"),
    churned: int = CHURNED_DAYS,
) -> DataFrame:
    """Summarise days from signup to last activity for churned users, which indicates the re-engagement window."""
    last_seen = aggregate_per_user(
        active_sessions(sessions), F.max("activity_date").alias("last_active_date")
    )
    churned_users = last_seen.filter(
        days_between("last_active_date", lit(as_of)) >= churned
    )
    lifetimes = users.join(churned_users, "user_id").withColumn(
        "days", days_between("signup_date", "last_active_date")
    )
    return describe_days(lifetimes, by, "days").withColumnsRenamed(
        {
            "value_count": "churned_users",
            "mean": "avg_days_to_churn",
            "median": "median_days_to_churn",
        }
    )


def first_week_signals(
    users: DataFrame,
    sessions: DataFrame,
    *,
    as_of: date = REPORT_DATE,
    by: Sequence[str] = ("product",),
    retained_window: tuple[int, int] = RETURN_WINDOWS[30],
) -> DataFrame:
    """Compare five first-week engagement metrics between users active in `retained_window` and all other users.

    Only users whose window has closed by `as_of` are included. The correlation measures association
    and does not imply causation.
    """
    day = col("day")
    in_first_week = day.between(0, 6)
    in_window = day.between(*retained_window)
    signals = {
        "sessions": count_if(in_first_week),
        "active_days": count_distinct_small(when(in_first_week, day)),
        "messages": F.sum(when(in_first_week, col("message_count"))),
        "minutes": F.sum(when(in_first_week, col("duration_seconds"))) / 60,
        "features": count_distinct(when(in_first_week, col("feature_name"))),
    }
    eligible_users = users.filter(
        col("signup_date") <= date_sub(lit(as_of), retained_window[1])
    )
    usage_cols = ("message_count", "duration_seconds", "feature_name")
    user_signals = (
        sessions_near_signup(
            eligible_users,
            active_sessions(sessions),
            in_first_week | in_window,
            *usage_cols,
        )
        .groupBy("user_id")
        .agg(
            bool_or(in_window).alias("retained"),
            *[signal.alias(name) for name, signal in signals.items()],
        )
    )
    signal_rows = explode_rows(
        {"signal_name": name, "signal": zero_if_null(name).cast("double")}
        for name in signals
    )

    retained = col("retained")
    signal = col("signal")
    outcome = col("retained").cast("double")
    has_variance = (F.min(signal) < F.max(signal)) & (F.min(outcome) < F.max(outcome))
    correlation = safe_divide(
        covar_pop(signal, outcome), stddev_pop(signal) * stddev_pop(outcome)
    )
    return (
        eligible_users.join(user_signals, "user_id", "left")
        .select(*by, is_true(retained).alias("retained"), signal_rows)
        .groupBy(*by, "signal_name")
        .agg(
            count_if(retained).alias("retained_users"),
            count_if(~retained).alias("other_users"),
            avg(when(retained, signal)).alias("retained_mean"),
            avg(when(~retained, signal)).alias("other_mean"),
            when(has_variance, correlation).alias("correlation"),
        )
    )
