"""Entry points for inspecting pending CSV files without ingesting them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import TICKETS
from tallyhouse.sources.csv_records import detect_schema_drift
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.landing import Landing


def csv_drop_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw record in the pending ticket files, unmodified, with its source file ID."""
    files = (
        Dataset(spark, data_dir)
        .table("drop_files")
        .filter(F.col("entity") == TICKETS.name)
    )
    return (
        Landing.scratch(spark)
        .deliver(files)
        .read(TICKETS)
        .selectExpr("_file_id AS file_id", *TICKETS.columns)
    )


def drop_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pending file's missing, unknown and reordered columns, and records with the wrong field count."""
    return detect_schema_drift(Dataset(spark, data_dir).table("drop_files"))
