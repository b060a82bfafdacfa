"""Topic trends, spike detection and classifier evaluation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import rounded_ratio, total
from tallyhouse.functions.periods import utc_day
from tallyhouse.session import materialize

UNKNOWN_TOPIC = "unknown"


def topic_trends(classified: DataFrame) -> DataFrame:
    """Compute the ticket count, negative ticket count and mean confidence (null as 0) per UTC day and topic.

    Confidences are summed as decimals, so the mean doesn't depend on row order. Values that overflow the decimal type
    are summed separately as doubles; at that magnitude a double has no precision at the fourth decimal place anyway.
    """
    as_decimal = F.col("confidence").try_cast("decimal(33, 20)")
    count = F.count("*")
    decimal_sum = total(as_decimal)
    overflow_sum = F.sum(F.when(F.isnull(as_decimal), F.col("confidence") / 2.0**64))
    approx_mean = (
        decimal_sum.cast("double") / count
        + F.zeroifnull(overflow_sum) / count * 2.0**64
    )
    mean = F.when(
        (F.zeroifnull(overflow_sum) == 0) & (F.abs(decimal_sum) < 1e14),
        rounded_ratio(decimal_sum, count),
    ).otherwise(approx_mean)
    return classified.groupBy(
        utc_day("created_at").alias("feedback_date"),
        F.coalesce("topic", F.lit(UNKNOWN_TOPIC)).alias("topic"),
    ).agg(
        F.count("*").alias("ticket_count"),
        F.count_if(F.col("sentiment") == "negative").alias("negative_ticket_count"),
        mean.alias("avg_confidence"),
    )


def detect_topic_spikes(
    trends: DataFrame, days: int = 28, num_stddevs: int = 3, min_tickets: int = 5
) -> DataFrame:
    """Flag counts more than ``num_stddevs`` standard deviations above the topic's mean over the preceding ``days``.

    Days with no tickets count as 0, and the baseline is null until a full window of history exists. The comparison
    uses integer arithmetic, so a count exactly on the threshold is never a spike.
    """
    counts = materialize(trends.select("feedback_date", "topic", "ticket_count"))
    first_day = counts.agg(F.min("feedback_date")).scalar()
    window = (
        Window.partitionBy("topic")
        .orderBy(F.unix_date("feedback_date"))
        .rangeBetween(-days, -1)
    )
    count = F.col("ticket_count").cast("decimal(14, 0)")
    has_baseline = F.datediff("feedback_date", "first_day") >= days
    sum_counts, sum_squares = (
        F.when(has_baseline, F.zeroifnull(F.sum(term).over(window)))
        for term in (count, count * count)
    )
    # The deviation from the mean is scaled by ``days``, and the variance by ``days`` squared.
    scaled_deviation = days * count - sum_counts
    scaled_variance = days * sum_squares - sum_counts * sum_counts
    is_spike = (
        (count >= min_tickets)
        & (scaled_deviation > 0)
        & (scaled_deviation * scaled_deviation > num_stddevs**2 * scaled_variance)
    )
    return counts.withColumn("first_day", first_day).select(
        *counts.columns,
        (sum_counts.cast("double") / days).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / days).alias("baseline_stddev"),
        (has_baseline & is_spike).alias("is_spike"),
    )


def confusion_matrices(predictions: DataFrame, classifiers: Sequence[str]) -> DataFrame:
    """Count tickets per ``labelled_topic`` and predicted topic, for each classifier's prediction column."""
    cells = (
        predictions.fillna(UNKNOWN_TOPIC, list(classifiers))
        .unpivot("labelled_topic", list(classifiers), "classifier", "predicted_topic")
        .groupBy("classifier", "labelled_topic", "predicted_topic")
        .agg(F.count("*").alias("ticket_count"))
    )

    def normalize_by(topic_col: str) -> Column:
        return F.col("ticket_count") / F.sum("ticket_count").over(
            Window.partitionBy("classifier", topic_col)
        )

    return cells.withColumns(
        {
            f"share_of_{axis}": normalize_by(f"{axis}_topic")
            for axis in ("labelled", "predicted")
        }
    )
