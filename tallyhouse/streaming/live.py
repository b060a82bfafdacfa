"""Streaming aggregations and joins. Every valid row is counted; corrections do not retract earlier rows.

Results are written to log tables partitioned by micro-batch, so a retried micro-batch overwrites its own partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.experiments.conversions import USER_WORKSPACE_KEYS
from tallyhouse.feeds import ASSIGNMENTS, EVENTS, LINEAGE_COLUMNS
from tallyhouse.functions.periods import SECONDS_PER_DAY, add_seconds, time_bucket
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.skew import SALT, salted
from tallyhouse.operators.validation import get_valid_rows
from tallyhouse.operators.versions import first_per_key
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.table import Table
from tallyhouse.streaming.runner import checkpointed_writer
from tallyhouse.usage.funnels import STAGES

_HOURLY_KEYS = ("window_start", "window_end", "event_name")
DEDUP_SALT_BUCKETS = 64


def hourly_counts_job(raw_events: DataFrame, lake: Lake) -> DataStreamWriter:
    """Log each micro-batch's count of new events per hour and feature; :func:`hourly_counts` sums them."""
    hourly = get_valid_rows(raw_events, EVENTS).withColumn(
        "window", F.window("event_ts", "1 hour")
    )
    hourly = hourly.selectExpr(
        "*", "window.start AS window_start", "window.end AS window_end"
    )
    new_events = _deduplicate_with_salt(hourly, *_HOURLY_KEYS, "event_id")

    def write_batch(batch_df: DataFrame, epoch: int) -> None:
        counts = batch_df.groupBy(*_HOURLY_KEYS).agg(
            F.count("*").alias("new_events"), F.lit(epoch).alias("_epoch")
        )
        _hourly_log(lake).replace_partitions(counts)

    return checkpointed_writer(
        new_events, lake, "hourly_feature_counts", _hourly_log(lake)
    ).foreachBatch(write_batch)


def hourly_counts(lake: Lake) -> DataFrame:
    return (
        _hourly_log(lake)
        .read()
        .groupBy(*_HOURLY_KEYS)
        .agg(F.sum("new_events").alias("event_count"))
    )


def _hourly_log(lake: Lake) -> Table:
    schema = "window_start timestamp, window_end timestamp, event_name string, new_events bigint, _epoch bigint"
    return lake.table("gold", "hourly_feature_counts", schema, partition_by="_epoch")


def milestones_job(raw_events: DataFrame, lake: Lake) -> DataStreamWriter:
    """Track when each workspace first reached each stage. The state is five timestamps per workspace."""
    stage_aggs = {
        f"{stage}_at": F.min(F.when(F.col("event_name") == event, F.col("event_ts")))
        for event, stage in STAGES.items()
    }
    milestones_df = (
        get_valid_rows(raw_events, EVENTS)
        .groupBy("workspace_id")
        .agg(*(expr.alias(name) for name, expr in stage_aggs.items()))
        .withColumn(
            "stages_reached", sum(F.isnotnull(name).cast("int") for name in stage_aggs)
        )
    )

    def write_batch(batch_df: DataFrame, epoch: int) -> None:
        milestones_log(lake).replace_partitions(
            batch_df.withColumn("_epoch", F.lit(epoch))
        )

    writer = checkpointed_writer(
        milestones_df, lake, "activation_milestones", milestones_log(lake)
    )
    return writer.outputMode("update").foreachBatch(write_batch)


def milestones(lake: Lake) -> DataFrame:
    return first_per_key(
        milestones_log(lake).read(), ["workspace_id"], [F.desc("_epoch")]
    ).drop("_epoch")


def milestones_log(lake: Lake) -> Table:
    """Return the log table holding the milestones of the workspaces updated by each micro-batch."""
    timestamp_fields = ", ".join(f"{stage}_at timestamp" for stage in STAGES.values())
    schema = (
        f"workspace_id string, {timestamp_fields}, stages_reached int, _epoch bigint"
    )
    return lake.table("gold", "activation_milestones", schema, partition_by="_epoch")


def conversions_table(lake: Lake) -> Table:
    schema = """experiment_id string, variant string, user_id string, assigned_at timestamp,
                event_id string, event_ts timestamp"""
    return lake.table("gold", "experiment_conversions", schema)


def conversions_job(
    raw_assignments: DataFrame, raw_events: DataFrame, lake: Lake, days: int = 7
) -> DataStreamWriter:
    """Join each assignment to its user's publish events in the following ``days``, regardless of arrival order.

    Rows never expire, so both sides are buffered in a table rather than row by row in the state store. Time is split
    into buckets of ``days``. An assignment can only match its own bucket and the next, so a micro-batch joins only the
    buckets it adds rows to. Each match is written once, by the first micro-batch in which both sides are available.
    """
    window_seconds = days * SECONDS_PER_DAY
    target = conversions_table(lake)
    schema = f"{target.schema}, workspace_id string, slot bigint, _epoch bigint"
    candidates_table = lake.table(
        "silver", "conversion_candidates", schema, partition_by="_epoch"
    )
    assignment_bucket = time_bucket("assigned_at", window_seconds)
    assignments = (
        get_valid_rows(raw_assignments, ASSIGNMENTS)
        .select("experiment_id", "variant", *USER_WORKSPACE_KEYS, "assigned_at")
        .withColumn(
            "slot", F.explode(F.array(assignment_bucket, assignment_bucket + 1))
        )
    )
    publishes = (
        get_valid_rows(raw_events, EVENTS)
        .filter("event_name = 'publish'")
        .select(
            *USER_WORKSPACE_KEYS,
            "event_id",
            "event_ts",
            time_bucket("event_ts", window_seconds).alias("slot"),
        )
    )

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        candidates_table.replace_partitions(batch_df.withColumn("_epoch", F.lit(epoch)))
        candidates = candidates_table.read()
        buckets = [
            row.slot
            for row in candidates.filter(F.col("_epoch") == epoch)
            .select("slot")
            .distinct()
            .collect()
        ]

        def get_first_epochs(
            side_df: DataFrame, time_col: str, epoch_col: str
        ) -> DataFrame:
            side_rows = candidates.filter(
                F.col("slot").isin(buckets) & F.isnotnull(time_col)
            )
            return side_rows.groupBy(*side_df.columns).agg(
                F.min("_epoch").alias(epoch_col)
            )

        salted_publishes, salted_assignments = salted(
            get_first_epochs(publishes, "event_ts", "published_in"),
            get_first_epochs(assignments, "assigned_at", "assigned_in"),
            "user_id",
            spread_by="event_id",
        )
        matches = (
            salted_publishes.join(
                salted_assignments, [*USER_WORKSPACE_KEYS, "slot", SALT]
            )
            .filter(
                (F.col("event_ts") >= F.col("assigned_at"))
                & (F.col("event_ts") < add_seconds("assigned_at", window_seconds))
            )
            .groupBy(*target.struct.names)
            .agg(F.min(F.greatest("published_in", "assigned_in")).alias("matched_in"))
        )
        target.write_epoch(matches.filter(F.col("matched_in") == epoch), epoch)

    combined = union_by_name([assignments, publishes])
    return checkpointed_writer(
        combined, lake, "experiment_matches", target, candidates_table
    ).foreachBatch(process_batch)


def _deduplicate_with_salt(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of ``columns``. A salted first pass spreads hot keys across tasks."""
    salted_df = df.select(
        *columns, F.pmod(F.hash(*LINEAGE_COLUMNS), DEDUP_SALT_BUCKETS).alias("_way")
    )
    return salted_df.dropDuplicates().drop("_way").dropDuplicates()
