"""Profile a feed's data quality issues and record changes. Output schemas are the same for every feed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.feeds import BATCH_ID, Feed
from tallyhouse.functions.columns import any_of
from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import is_blank
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.validation import get_invalid_rows, is_valid, rules


def duplicate_keys(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return duplicate keys with their row and drop counts. Keys are not normalized, and nulls compare as equal."""
    return (
        raw_df.groupBy(*feed.key)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(BATCH_ID).alias("drop_count"),
        )
        .filter("row_count > 1")
        .select(*identity(feed), "row_count", "drop_count")
    )


def blank_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows, blanks and nulls for each column in a single pass. An empty DataFrame yields zeros."""
    profiles = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr("count(*) AS row_count"),
            F.count_if(is_blank(name)).alias("blank_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
        )
        for name in columns
    )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def rule_violations(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the violation count, violation rate and most frequent invalid value per drop and violated rule."""
    feed_rules = rules(feed)
    invalid_values = F.array(
        *(F.when(rule.broken, rule.offending_value) for rule in feed_rules)
    )
    top_value = F.min(F.struct(-F.col("count"), "value"))["value"]
    return (
        get_invalid_rows(raw_df, feed)
        .select(BATCH_ID, F.posexplode(invalid_values).alias("rule", "value"))
        .filter("value IS NOT NULL")
        .groupBy(BATCH_ID, "rule", "value")
        .count()
        .groupBy(BATCH_ID, "rule")
        .agg(F.sum("count").alias("violations"), top_value.alias("top_value"))
        .join(raw_df.groupBy(BATCH_ID).count(), BATCH_ID)
        .select(
            F.lit(feed.name).alias("entity"),
            F.col(BATCH_ID).alias("batch_id"),
            F.get(F.lit([rule.name for rule in feed_rules]), "rule").alias("rule_name"),
            F.get(F.lit([rule.column for rule in feed_rules]), "rule").alias(
                "column_name"
            ),
            "violations",
            F.expr("violations / count AS violation_rate"),
            "top_value",
        )
    )


def reject_outcomes(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Count rejected rows by outcome for each drop that has any.

    A rejected row is ``repaired`` if its key has a valid row in the same or a later drop, ``stale`` if silver only
    has an older valid row, ``missing`` if there is no valid row, and ``keyless`` if a blank key makes it untraceable.
    Duplicates are pre-aggregated, so the window processes one row per key and drop.
    """
    last_valid_batch = F.max(F.when(F.col("valid") > 0, F.col(BATCH_ID))).over(
        Window.partitionBy(*feed.key)
    )
    outcome = (
        F.when(any_of(map(is_blank, feed.key)), "keyless")
        .when(F.isnull(last_valid_batch), "missing")
        .when(last_valid_batch < F.col(BATCH_ID), "stale")
        .otherwise("repaired")
    )
    outcome_counts = (
        total(F.when(F.col("outcome") == outcome_name, F.col("rejected"))).alias(
            f"{outcome_name}_rows"
        )
        for outcome_name in ("repaired", "stale", "missing", "keyless")
    )
    return (
        raw_df.groupBy(*feed.key, BATCH_ID)
        .agg(F.count_if(is_valid(feed)).alias("valid"), F.count("*").alias("copies"))
        .withColumns({"outcome": outcome, "rejected": F.expr("copies - valid")})
        .filter("rejected > 0")
        .groupBy(F.lit(feed.name).alias("entity"), F.col(BATCH_ID).alias("batch_id"))
        .agg(F.sum("rejected").alias("rejected_rows"), *outcome_counts)
    )


def find_corrections(versions: DataFrame, feed: Feed) -> DataFrame:
    """Return each record version that differs from the previous one, with the names of the changed columns."""
    value_columns = [name for name in feed.columns if name not in feed.key]
    version_window = Window.partitionBy(*feed.key).orderBy(BATCH_ID)
    changed_columns = (
        F.when(~F.equal_null(name, f"previous.{name}"), name) for name in value_columns
    )
    return (
        versions.withColumns(
            {
                "previous": F.lag(F.struct(*value_columns, BATCH_ID)).over(
                    version_window
                ),
                "is_current": F.isnull(F.lead(BATCH_ID).over(version_window)),
            }
        )
        .filter("previous IS NOT NULL")
        .select(
            *identity(feed),
            F.col(BATCH_ID).alias("batch_id"),
            F.col(f"previous.{BATCH_ID}").alias("previous_batch_id"),
            F.concat_ws(",", *changed_columns).alias("changed_columns"),
            "is_current",
        )
        .filter("changed_columns != ''")
    )


def orphan_references(
    facts: Mapping[str, DataFrame], users: DataFrame, raw_users: DataFrame
) -> DataFrame:
    """Find user and workspace ids in the fact tables that match no current user, and flag those present in bronze."""

    def unpivot_ids(df: DataFrame) -> DataFrame:
        id_columns = [
            name for name in ("user_id", "workspace_id") if name in df.columns
        ]
        return df.unpivot([], id_columns, "column_name", "missing_id")

    join_keys = ["column_name", "missing_id"]
    referenced_ids = (
        union_by_name(
            unpivot_ids(df).withColumn("entity", F.lit(name))
            for name, df in facts.items()
        )
        .groupBy("entity", *join_keys)
        .agg(F.count("*").alias("row_count"))
    )
    dimension_ids = (
        union_by_name(
            [
                unpivot_ids(users).withColumn("known", F.lit(True)),
                unpivot_ids(raw_users).withColumn("known", F.lit(False)),
            ]
        )
        .groupBy(*join_keys)
        .agg(F.bool_or("known").alias("known"))
    )
    return (
        referenced_ids.join(dimension_ids, join_keys, "left")
        .filter("known IS NOT TRUE")
        .selectExpr(
            "entity", *join_keys, "row_count", "known IS NOT NULL AS seen_in_bronze"
        )
    )


def identity(feed: Feed) -> list[Column]:
    """Build the record identifier columns ``entity``, ``key_1`` and ``key_2`` ('' for a single-column key)."""
    second_key = F.col(feed.key[1]) if len(feed.key) > 1 else F.lit("")
    return [
        F.lit(feed.name).alias("entity"),
        F.col(feed.key[0]).alias("key_1"),
        second_key.alias("key_2"),
    ]
