"""Standard data quality checks. Each aggregates over its target table; a failed check never aborts a run."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.feeds import BATCH_ID, EVENTS, PLAN_TIERS
from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import is_blank
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.validation import is_valid
from tallyhouse.quality.reconciliation import is_within_tolerance

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"


@dataclass(frozen=True)
class Check:
    """A check's quality log metadata. ``otherwise`` is the status reported when the check doesn't pass."""

    name: str
    target: str
    details: str
    otherwise: str = FAIL

    def result(self, observed: Column, passed: Column | None = None) -> list[Column]:
        """Build the quality log columns. By default, the check passes when ``observed`` is 0."""
        passed = observed == 0 if passed is None else passed
        return [
            F.lit(self.name).alias("check_name"),
            F.lit(self.target).alias("target_name"),
            F.when(passed, PASS).otherwise(self.otherwise).alias("status"),
            observed.cast("string").alias("observed_value"),
            F.lit(self.details).alias("details"),
        ]


UNIQUE_USERS = Check(
    "primary_key_uniqueness",
    "silver_users_workspaces",
    "User ids that occur more than once",
)
VALID_PLAN_TIERS = Check(
    "plan_tier_enum", "silver_subscriptions", "Rows whose plan tier is null or unknown"
)
NO_REJECTED_EVENTS = Check(
    "invalid_event_name",
    "quarantine_app_events",
    "Event rows rejected for any reason",
    WARN,
)
PUBLISH_COUNTS_MATCH = Check(
    "publish_metric_reconciliation",
    "gold_daily_product_metrics",
    "Publishes in both layers",
)
PREDICTIONS_COMPLETE = Check(
    "null_summary_fields",
    "silver_support_feedback_enriched",
    "Blank values per verdict column",
)


def run_standard_checks(
    *,
    users: DataFrame,
    subscriptions: DataFrame,
    events: DataFrame,
    rejected_events: DataFrame,
    daily_metrics: DataFrame,
    enriched_tickets: DataFrame,
) -> DataFrame:
    """Run the five standard checks in a single aggregation and return one row per check."""
    prediction_columns = ("summary", "topic", "sentiment")
    check_inputs = union_by_name(
        [
            users.groupBy("user_id")
            .count()
            .filter("count > 1")
            .selectExpr("1L AS repeated_users"),
            subscriptions.filter(_has_unknown_tier()).selectExpr("1L AS unknown_tiers"),
            rejected_events.selectExpr("1L AS rejects"),
            events.filter("event_name = 'publish'").selectExpr("1L AS silver"),
            daily_metrics.selectExpr("publish_events AS gold"),
            enriched_tickets.select(
                *(
                    is_blank(name).cast("long").alias(name)
                    for name in prediction_columns
                )
            ),
        ]
    )
    silver = F.col("silver")
    gold = F.col("gold")
    blank_counts = [F.col(name) for name in prediction_columns]
    blank_summary = F.format_string(
        "{'summary': %d, 'topic': %d, 'sentiment': %d}", *blank_counts
    )
    results = (
        UNIQUE_USERS.result(F.col("repeated_users")),
        VALID_PLAN_TIERS.result(F.col("unknown_tiers")),
        NO_REJECTED_EVENTS.result(F.col("rejects")),
        PUBLISH_COUNTS_MATCH.result(
            F.format_string("silver=%d,gold=%d", silver, gold),
            is_within_tolerance(silver, gold),
        ),
        PREDICTIONS_COMPLETE.result(blank_summary, sum(blank_counts) == 0),
    )
    totals = check_inputs.agg(
        *(total(name).alias(name) for name in check_inputs.columns)
    )
    return totals.select(F.inline(F.array(*(F.struct(*result) for result in results))))


def run_checks_by_drop(
    raw_users: DataFrame, raw_subscriptions: DataFrame, raw_events: DataFrame
) -> DataFrame:
    """Run the uniqueness, plan tier and quarantine checks on each drop's raw rows, to show when a problem began.

    The rejected event count is cumulative across drops, matching the quarantine table.
    """
    flagged_by_check = {
        UNIQUE_USERS: raw_users.groupBy(BATCH_ID, "user_id").agg(
            (F.count("*") > 1).alias("found")
        ),
        VALID_PLAN_TIERS: raw_subscriptions.withColumn("found", _has_unknown_tier()),
        NO_REJECTED_EVENTS: raw_events.withColumn("found", ~is_valid(EVENTS)),
    }
    check_names = [check.name for check in flagged_by_check]
    running_total = F.sum("found").over(Window.partitionBy("name").orderBy(BATCH_ID))
    observed = (
        union_by_name(
            df.selectExpr(BATCH_ID, f"found AS {check.name}")
            for check, df in flagged_by_check.items()
        )
        .groupBy(BATCH_ID)
        .agg(*(F.count_if(name).alias(name) for name in check_names))
        .unpivot(BATCH_ID, check_names, "name", "found")
        .withColumn(
            "found",
            F.when(F.col("name") == NO_REJECTED_EVENTS.name, running_total).otherwise(
                F.col("found")
            ),
        )
    )
    results = (
        F.when(F.col("name") == check.name, F.struct(*check.result(F.col("found"))))
        for check in flagged_by_check
    )
    return observed.withColumn("result", F.coalesce(*results)).selectExpr(
        f"{BATCH_ID} AS batch_id", "result.*"
    )


def _has_unknown_tier() -> Column:
    return F.isnull("plan_tier") | ~F.col("plan_tier").isin(*PLAN_TIERS)
