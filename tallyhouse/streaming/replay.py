"""Replay historical data through a streaming job, to backfill it or to test restart recovery."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.feeds import Feed
from tallyhouse.session import new_scratch_path
from tallyhouse.sources import filesystem
from tallyhouse.sources.dataset import Dataset, export_schema, with_lineage
from tallyhouse.sources.table import partitioned_writer
from tallyhouse.streaming.runner import start

NUM_DELIVERIES = 3


def watch(spark: SparkSession, source_dir: str, feed: Feed) -> DataFrame:
    """Stream raw rows from the exported Parquet files that appear anywhere under ``source_dir``."""
    reader = spark.readStream.schema(export_schema(feed)).option(
        "recursiveFileLookup", "true"
    )
    return with_lineage(reader.parquet(source_dir), feed)


def assign_delivery(*columns: str) -> Column:
    """Assign each row to a delivery by hash, not by time, so corrections often arrive before the original."""
    return F.pmod(F.xxhash64(*columns), NUM_DELIVERIES)


def run_until_caught_up(spark: SparkSession, jobs: Iterable[DataStreamWriter]) -> None:
    """Start the jobs from their checkpoints, process all available data, and stop them."""
    queries = [start(spark, job) for job in jobs]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


class Replay:
    """Streams a dataset's feeds in full over several deliveries, restarting the job between deliveries."""

    def __init__(self, data: Dataset) -> None:
        self._data = data
        self._folder = new_scratch_path(data.spark, "replay")

    def stream(self, feed: Feed) -> DataFrame:
        """Stage the feed's raw rows and return a stream that receives them during :meth:`run`."""
        staged_df = self._data.exported(feed).withColumn(
            "delivery", assign_delivery("batch_id", "line_no")
        )
        partitioned_writer(staged_df, "delivery").parquet(
            f"{self._folder}/{feed.name}/waiting"
        )
        inbox_dir = f"{self._folder}/{feed.name}/inbox"
        filesystem.make_dir(self._data.spark, inbox_dir)
        return watch(self._data.spark, inbox_dir, feed)

    def run(self, job: DataStreamWriter) -> None:
        spark = self._data.spark
        for delivery in range(NUM_DELIVERIES):
            for staged_dir in filesystem.glob_paths(
                spark, f"{self._folder}/*/waiting/delivery={delivery}"
            ):
                feed_dir = staged_dir.rsplit("/", 2)[0]
                filesystem.move(spark, staged_dir, f"{feed_dir}/inbox/{delivery}")
            run_until_caught_up(spark, [job])
