"""Entry points that replay a directory of raw feed tables through a streaming job.

All rows are delivered, out of order and in several deliveries, and the job is restarted between deliveries. Each
function returns the final state of the job's output table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import ASSIGNMENTS, BATCH_ID, EVENTS, FEEDS, TICKETS
from tallyhouse.functions.columns import any_of
from tallyhouse.functions.text import is_blank
from tallyhouse.operators.frames import union_by_name
from tallyhouse.plans.gold import SUPPORT_TOPIC_TRENDS
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.landing import Landing
from tallyhouse.streaming import layers, live, sessions
from tallyhouse.streaming.replay import (
    NUM_DELIVERIES,
    Replay,
    run_until_caught_up,
    assign_delivery,
)
from tallyhouse.support.keywords import KeywordClassifier


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream files from the landing area into bronze and return the record and blank-key counts per file."""
    lake = Lake.scratch(spark)
    landing = Landing.scratch(spark)
    files = Dataset(spark, data_dir).table("drop_files")
    jobs = [layers.bronze_job(landing, lake, feed) for feed in FEEDS]
    for delivery in range(NUM_DELIVERIES):
        landing.deliver(files.filter(assign_delivery("file_id") == delivery))
        run_until_caught_up(spark, jobs)
    records = union_by_name(
        lake.raw(feed).select(
            F.lit(feed.name).alias("entity"),
            BATCH_ID,
            "_source_file",
            any_of(map(is_blank, feed.key)).alias("keyless"),
        )
        for feed in FEEDS
    )
    return records.groupBy("entity", BATCH_ID, "_source_file").agg(
        F.count("*").alias("record_count"),
        F.count_if("keyless").alias("blank_key_records"),
    )


def stream_silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver events written by the streaming job, which match the batch job's output."""
    lake = Lake.scratch(spark)
    replay = Replay(Dataset(spark, data_dir))
    replay.run(layers.silver_job(replay.stream(EVENTS), lake))
    return lake.current(EVENTS).select(*EVENTS.columns, BATCH_ID)


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily active users, workspaces and publishes, accounting for late events and corrections."""
    lake = Lake.scratch(spark)
    replay = Replay(Dataset(spark, data_dir))
    replay.run(layers.daily_activity_job(replay.stream(EVENTS), lake))
    return layers.DAILY_ACTIVITY.table(lake).read()


def stream_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily topic trends, classifying tickets on arrival and reassigning them when corrected."""
    lake = Lake.scratch(spark)
    replay = Replay(Dataset(spark, data_dir))
    replay.run(
        layers.topic_trends_job(replay.stream(TICKETS), lake, KeywordClassifier())
    )
    return SUPPORT_TOPIC_TRENDS.table(lake).read()


def stream_hourly_feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct events per hour and feature, ignoring duplicates however late they arrive."""
    lake = Lake.scratch(spark)
    replay = Replay(Dataset(spark, data_dir))
    replay.run(live.hourly_counts_job(replay.stream(EVENTS), lake))
    return live.hourly_counts(lake)


def stream_activation_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time each workspace first reached each activation stage."""
    lake = Lake.scratch(spark)
    replay = Replay(Dataset(spark, data_dir))
    replay.run(live.milestones_job(replay.stream(EVENTS), lake))
    return live.milestones(lake)


def stream_experiment_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the assignment and event streams to return each publish in the week after an assignment."""
    lake = Lake.scratch(spark)
    replay = Replay(Dataset(spark, data_dir))
    replay.run(
        live.conversions_job(replay.stream(ASSIGNMENTS), replay.stream(EVENTS), lake)
    )
    return live.conversions_table(lake).read()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user sessions, including open ones, after late events have extended or merged them."""
    lake = Lake.scratch(spark)
    replay = Replay(Dataset(spark, data_dir))
    replay.run(sessions.sessions_job(replay.stream(EVENTS), lake))
    return sessions.sessions_table(lake).read()
