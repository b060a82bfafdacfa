"""Monthly cohort retention. Events are first reduced to one row per ID and month to bound window partition sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import rounded_ratio
from tallyhouse.functions.periods import month_label, month_index, utc_month


def workspace_retention(events: DataFrame, whole_cohort: bool = True) -> DataFrame:
    """Compute workspace retention per cohort (first active month) and activity month.

    If ``whole_cohort`` is False, ``cohort_size`` counts only that month's active workspaces, so every rate is 1.0.
    """
    counts = (
        events.select("workspace_id", utc_month("event_ts").alias("month"))
        .distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("workspace_id")))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("retained_workspaces"))
    )
    # Every workspace is active in its first month, so the maximum monthly count is the cohort size.
    cohort_size = F.max("retained_workspaces").over(Window.partitionBy("cohort"))
    return counts.withColumn(
        "cohort_size", cohort_size if whole_cohort else F.col("retained_workspaces")
    ).select(
        month_label("cohort").alias("cohort_month"),
        month_label("month").alias("activity_month"),
        "retained_workspaces",
        "cohort_size",
        rounded_ratio("retained_workspaces", "cohort_size").alias("retention_rate"),
    )


def workspace_cohorts(events: DataFrame) -> DataFrame:
    """Return each workspace's first event time, first and last active month, active month count and longest streak."""
    row_number = F.row_number().over(
        Window.partitionBy("workspace_id").orderBy("month")
    )
    streaks = (
        events.groupBy("workspace_id", utc_month("event_ts").alias("month"))
        .agg(F.min("event_ts").alias("first_ts"))
        .withColumn("streak", month_index("month") - row_number)
        .groupBy("workspace_id", "streak")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("month").alias("last_month"),
            F.count("*").alias("months"),
        )
    )
    return streaks.groupBy("workspace_id").agg(
        F.min("first_ts").alias("first_event_ts"),
        month_label(utc_month(F.min("first_ts"))).alias("cohort_month"),
        month_label(F.max("last_month")).alias("last_active_month"),
        F.sum("months").alias("active_months"),
        F.max("months").alias("longest_streak"),
    )


def user_retention_by_channel(users: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the share of signed-up users who are active, by channel, signup month and months since signup."""
    cohort_keys = ["acquisition_channel", "signup_month"]
    active_months = (
        events.select("user_id", utc_month("event_ts").alias("month"))
        .distinct()
        .groupBy("user_id")
        .agg(F.collect_list(month_index("month")).alias("months"))
    )
    # Append a null sentinel month for every user. That group counts the whole cohort, so it has the maximum count.
    months_with_null = F.array_append(
        F.coalesce("months", F.array().cast("array<int>")), F.lit(None).cast("int")
    )
    counts = (
        users.select(
            "user_id",
            "acquisition_channel",
            F.trunc("signup_date", "month").alias("signup_month"),
        )
        .join(active_months, "user_id", "left")
        .withColumn("month", F.explode(months_with_null))
        .groupBy(
            *cohort_keys,
            (F.col("month") - month_index("signup_month")).alias("months_since")
        )
        .agg(F.count("*").alias("retained_users"))
    )
    return (
        counts.withColumn(
            "cohort_size",
            F.max("retained_users").over(Window.partitionBy(*cohort_keys)),
        )
        .filter("months_since >= 0")
        .withColumn("signup_month", month_label("signup_month"))
        .withColumn("retention_rate", rounded_ratio("retained_users", "cohort_size"))
    )
