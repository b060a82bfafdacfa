"""Statistical inference and health checks for experiments. Window functions run only on aggregated rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.feeds import ASSIGNMENTS, BATCH_ID
from tallyhouse.functions.columns import map_lookup
from tallyhouse.functions.numbers import floor_divide
from tallyhouse.functions.periods import SECONDS_PER_DAY, seconds_between
from tallyhouse.session import materialize

CONTROL = "control"
Z_95 = 1.96
# Chi-square critical values at the 0.001 significance level, keyed by number of variants.
SRM_CHI_SQUARE_THRESHOLDS = {2: 10.828, 3: 13.816}


def compute_significance(
    conversions: DataFrame, goal: str = "published", z_critical: float = Z_95
) -> DataFrame:
    """Compute each variant's lift over control, its unpooled confidence interval and a pooled two-proportion z-test."""
    arms = (
        conversions.groupBy("experiment_id", "variant")
        .agg(F.count("*").alias("n1"), F.count_if(goal).alias("x1"))
        .withColumns({"n0": _control_value("n1"), "x0": _control_value("x1")})
        .filter((F.col("variant") != CONTROL) & F.isnotnull("n0"))
    )
    n0, n1, x0, x1 = (F.col(name) for name in ("n0", "n1", "x0", "x1"))
    p0 = x0 / n0
    p1 = x1 / n1
    p_pooled = (x0 + x1) / (n0 + n1)
    lift = p1 - p0
    margin = z_critical * F.sqrt(p1 * (1 - p1) / n1 + p0 * (1 - p0) / n0)
    z_score = F.try_divide(lift, F.sqrt(p_pooled * (1 - p_pooled) * (1 / n1 + 1 / n0)))
    return arms.select(
        "experiment_id",
        "variant",
        n1.alias("assigned_users"),
        n0.alias("control_users"),
        lift.alias("lift"),
        (lift - margin).alias("ci_low"),
        (lift + margin).alias("ci_high"),
        z_score.alias("z_score"),
        F.coalesce(F.abs(z_score) > z_critical, F.lit(False)).alias("significant"),
    )


def adjusted_lift(outcomes: DataFrame) -> DataFrame:
    """Compute each variant's ``after`` mean and lift, adjusted for the ``before`` covariate (CUPED; Deng et al., 2013).

    The slope ``theta`` is computed from exact integer moments, so zero variance in ``before`` is detected reliably.
    """
    x = F.col("before").cast("decimal(18, 0)")
    y = F.col("after").cast("decimal(18, 0)")
    moments = {"n": F.lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y}
    sums = (F.sum(term).alias(name) for name, term in moments.items())
    arms = outcomes.groupBy("experiment_id", "variant").agg(*sums)

    n, sum_x, sum_y, sum_xx, sum_xy = (
        F.sum(name).over(Window.partitionBy("experiment_id")) for name in moments
    )
    covariance = (n * sum_xy - sum_x * sum_y).cast("double")
    variance = (n * sum_xx - sum_x * sum_x).cast("double")
    mean_x, mean_y = (F.col(name).cast("double") / F.col("n") for name in ("x", "y"))
    theta = F.zeroifnull(F.try_divide(covariance, variance))
    return arms.select(
        "experiment_id",
        "variant",
        F.col("n").alias("assigned_users"),
        theta.alias("theta"),
        mean_y.alias("mean_publishes"),
        (mean_y - theta * (mean_x - sum_x.cast("double") / n)).alias("adjusted_mean"),
    ).withColumn(
        "adjusted_lift", F.col("adjusted_mean") - _control_value("adjusted_mean")
    )


def conversion_curve(flags: DataFrame, observed_until: Column) -> DataFrame:
    """Estimate the cumulative publish conversion rate by variant and days since assignment (Kaplan-Meier).

    Users are right-censored at ``observed_until`` (inclusive), so recent assignments don't bias the curve
    downward. Every variant has a row for each day on which any user in its experiment was still at risk,
    with a rate of 0 before its first conversion.
    """
    day_col = "days_since_assignment"
    duration_days = floor_divide(
        seconds_between("assigned_at", F.least("first_publish_ts", "until")),
        SECONDS_PER_DAY,
    )
    conversion_count = F.count_if(F.col("first_publish_ts") <= F.col("until"))
    daily_counts = materialize(
        flags.withColumn("until", observed_until)
        .filter("assigned_at <= until")
        .groupBy("experiment_id", "variant", duration_days.alias(day_col))
        .agg(F.count("*").alias("leaving"), conversion_count.alias("converted_users"))
    )
    last_day = F.max(day_col).over(Window.partitionBy("experiment_id"))
    arms = daily_counts.select(
        "experiment_id", "variant", last_day.alias("last_day")
    ).distinct()
    arm_window = Window.partitionBy("experiment_id", "variant")
    hazard = F.zeroifnull(F.try_divide("converted_users", "waiting_users"))
    return (
        arms.selectExpr(
            "experiment_id", "variant", f"explode(sequence(0, last_day)) AS {day_col}"
        )
        .join(daily_counts, ["experiment_id", "variant", day_col], "left")
        .fillna(0)
        .withColumn(
            "waiting_users", F.sum("leaving").over(arm_window.orderBy(F.desc(day_col)))
        )
        .withColumn(
            "converted_share",
            1 - F.product(1 - hazard).over(arm_window.orderBy(day_col)),
        )
        .drop("leaving")
    )


def assignment_health(versions: DataFrame) -> DataFrame:
    """Check each experiment for sample ratio mismatch (SRM), variant switching and mixed-variant workspaces."""
    variants = ASSIGNMENTS.field("variant").allowed
    variant_count = sum((F.col(variant) > 0).cast("bigint") for variant in variants)
    per_experiment = (
        versions.groupBy("experiment_id", "user_id")
        .agg(
            F.max_by(F.struct("workspace_id", "variant"), BATCH_ID).alias("current"),
            (F.min("variant") != F.max("variant")).alias("switched"),
        )
        .select("experiment_id", "current.*", "switched")
        .groupBy("experiment_id", "workspace_id")
        .agg(
            F.count_if("switched").alias("switched"),
            *(F.count_if(F.col("variant") == v).alias(v) for v in variants),
        )
        .withColumn("mixed", variant_count > 1)
        .groupBy("experiment_id")
        .agg(
            F.sum("switched").alias("switched_users"),
            F.count_if("mixed").alias("mixed_workspaces"),
            *(F.sum(variant).alias(variant) for variant in variants),
        )
        .withColumns(
            {
                "assigned_users": sum(F.col(variant) for variant in variants),
                "variants": variant_count,
            }
        )
    )
    expected = F.col("assigned_users") / F.col("variants")
    chi_square = sum(
        F.when(F.col(v) > 0, (F.col(v) - expected) ** 2 / expected).otherwise(0.0)
        for v in variants
    )
    critical_value = map_lookup("variants", SRM_CHI_SQUARE_THRESHOLDS)
    return per_experiment.select(
        "experiment_id",
        "assigned_users",
        "variants",
        chi_square.alias("chi_square"),
        F.coalesce(chi_square > critical_value, F.lit(False)).alias("uneven_split"),
        "switched_users",
        "mixed_workspaces",
    )


def _control_value(column: str) -> Column:
    return F.max(F.when(F.col("variant") == CONTROL, F.col(column))).over(
        Window.partitionBy("experiment_id")
    )
