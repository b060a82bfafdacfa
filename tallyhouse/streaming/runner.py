"""Starting streaming jobs so that they can be stopped and started again at any time."""

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.session import apply_file_defaults
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.table import Table

# Job state never expires, so RocksDB keeps it on executor disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
STATE_PARTITIONS = 200

_settings_lock = threading.Lock()


def checkpointed_writer(
    df: DataFrame, lake: Lake, job_name: str, *tables: Table
) -> DataStreamWriter:
    """Claim the output ``tables`` for the job and return a stream writer that checkpoints to the lake."""
    lake.claim(job_name, *tables)
    return df.writeStream.option(
        "checkpointLocation", f"{lake.root}/checkpoints/{job_name}"
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a job with trigger interval ``every`` (e.g. '5 minutes'); if omitted, process available data and stop.

    ``state_partitions`` cannot change after a job's first start. It defaults to ``STATE_PARTITIONS``, or one per
    core in local mode. These defaults apply only to this job, and only to settings the session has not set.
    """
    cores = spark.sparkContext.defaultParallelism
    default_partitions = (
        cores if spark.sparkContext.master.startswith("local") else STATE_PARTITIONS
    )
    settings = STATE_SETTINGS | {"spark.sql.shuffle.partitions": default_partitions}
    # A file source lists each micro-batch's files using this session's config, not the job's copy of it.
    apply_file_defaults(spark)
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _settings_lock:
        original_conf = {key: spark.conf.get(key, None) for key in settings}
        overrides = {
            key: value for key, value in settings.items() if original_conf[key] is None
        }
        overrides |= (
            {"spark.sql.shuffle.partitions": state_partitions}
            if state_partitions
            else {}
        )
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            return triggered_writer.start()
        finally:
            for key in overrides:
                spark.conf.unset(key)
                if original_conf[key] is not None:
                    spark.conf.set(key, original_conf[key])
