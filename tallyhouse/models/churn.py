"""Predict churn for active workspaces from point-in-time features."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.periods import utc_day
from tallyhouse.session import materialize

HORIZON_DAYS = 28

# Per-workspace aggregates over daily usage, tickets and subscriptions. An age of 1 is the day before the cutoff.
_USAGE_FEATURES = {
    "days_idle": "min(age) FILTER (WHERE age > 0)",
    "days_known": "least(max(age), 56)",
    "active_days_7": "count_if(age BETWEEN 1 AND 7)",
    "active_days_14": "count_if(age BETWEEN 1 AND 14)",
    "active_days_28": "count_if(age BETWEEN 1 AND 28)",
    "active_days_earlier": "count_if(age BETWEEN 29 AND 56)",
    "events_7": "sum(events) FILTER (WHERE age BETWEEN 1 AND 7)",
    "events_28": "sum(events) FILTER (WHERE age BETWEEN 1 AND 28)",
    "publishes_28": "sum(publishes) FILTER (WHERE age BETWEEN 1 AND 28)",
    "peak_users_28": "max(users) FILTER (WHERE age BETWEEN 1 AND 28)",
}
_SUPPORT_FEATURES = {
    "tickets_28": "count(*)",
    "negative_tickets_28": "count_if(sentiment = 'negative')",
}
_PLAN_FEATURES = {
    "paying": "count_if(status = 'active' AND monthly_recurring_revenue > 0)",
    "past_due": "count_if(status = 'past_due')",
    "cancelled": "count_if(status = 'cancelled')",
    "trials": "count_if(plan_tier = 'trial')",
}


def build_feature_snapshots(
    events: DataFrame, tickets: DataFrame, plans: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Build point-in-time ``features`` and a ``churned`` label for each cutoff and recently active workspace.

    ``tickets`` must be classified, and ``plans`` holds subscription versions with validity intervals. Events are
    pre-aggregated to one row per workspace and day before being exploded across cutoffs.
    """
    keys = ["workspace_id", "cutoff"]

    def aggregate_by_cutoff(
        df: DataFrame, condition: str, agg_exprs: dict[str, str]
    ) -> DataFrame:
        exploded = df.withColumn("cutoff", F.explode(F.lit(list(cutoffs)))).withColumn(
            "age", F.datediff("cutoff", "day")
        )
        return (
            exploded.filter(condition)
            .groupBy(*keys)
            .agg(*(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()))
        )

    daily_usage = events.groupBy("workspace_id", utc_day("event_ts").alias("day")).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("event_name") == "publish").alias("publishes"),
        F.count_distinct("user_id").alias("users"),
    )
    usage = aggregate_by_cutoff(
        daily_usage,
        f"age > -{HORIZON_DAYS}",
        {**_USAGE_FEATURES, "churned": "min(age) > 0"},
    )
    support = aggregate_by_cutoff(
        tickets.withColumn("day", utc_day("created_at")),
        "age BETWEEN 1 AND 28",
        _SUPPORT_FEATURES,
    )
    valid_at_cutoff = "age > 0 AND (valid_to IS NULL OR valid_to >= cutoff)"
    subscriptions = aggregate_by_cutoff(
        plans.withColumnRenamed("valid_from", "day"), valid_at_cutoff, _PLAN_FEATURES
    )
    features = F.array(
        *(
            F.log1p(F.zeroifnull(name))
            for name in (*_USAGE_FEATURES, *_SUPPORT_FEATURES, *_PLAN_FEATURES)
        )
    )
    return (
        usage.filter(F.col("days_idle") <= HORIZON_DAYS)
        .join(support, keys, "left")
        .join(subscriptions, keys, "left")
        .select(*keys, "churned", features.alias("features"))
    )


def predict_churn(
    events: DataFrame,
    tickets: DataFrame,
    plans: DataFrame,
    cutoff: date,
    n_snapshots: int = 6,
) -> DataFrame:
    """Return the churn probability and actual outcome for workspaces active in the four weeks before ``cutoff``.

    Trains a logistic regression on ``n_snapshots`` earlier cutoffs, two weeks apart, whose labels were all
    known by ``cutoff``. Falls back to the smoothed base rate unless the training data contains both classes.
    """
    train_cutoffs = [
        cutoff - timedelta(days=HORIZON_DAYS + 14 * step) for step in range(n_snapshots)
    ]
    snapshots = materialize(
        build_feature_snapshots(events, tickets, plans, [cutoff, *train_cutoffs])
    )
    train_df = snapshots.filter(F.col("cutoff") < cutoff).withColumns(
        {
            "label": F.col("churned").cast("double"),
            "features": array_to_vector(F.col("features")),
        }
    )
    scoring_df = snapshots.filter(F.col("cutoff") == cutoff)

    n_examples, n_churned = train_df.agg(F.count("*"), F.count_if("churned")).first()
    if n_churned in (0, n_examples):
        probability = F.lit((n_churned + 1) / (n_examples + 2))
    else:
        # Regularization carries the weight of a few examples, so its effect shrinks as the training set grows.
        model = LogisticRegression(regParam=5 / n_examples, tol=1e-4).fit(train_df)
        terms = (
            F.get("features", i) * float(weight)
            for i, weight in enumerate(model.coefficients)
        )
        probability = 1 / (1 + F.exp(-sum(terms, model.intercept)))
    return scoring_df.select(
        "workspace_id", "churned", probability.alias("churn_probability")
    )
