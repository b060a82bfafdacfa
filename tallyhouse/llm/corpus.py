"""Corpus directory layout, in which each table is a Parquet file or directory named ``<table>.parquet``.

* ``documents``: ``doc_id``, ``text``, and any other columns, such as ``n_chars``
* ``labels``: ``doc_id`` and the binary (0 or 1) labels ``quality`` and ``toxic``, for a subset of the documents
* ``pages``: ``page_id``, ``url``, ``html``
* ``embeddings``: ``vec_id``, ``embedding``
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

JUNK, TOXIC, CLEAN = range(3)
# Threshold for including a document in training: keeping a bad one costs as much as dropping four clean ones.
MIN_CLEAN_PROBABILITY = 0.8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_quality_grade(labels: DataFrame) -> DataFrame:
    """Combine both labels into one ``grade``: junk, toxic or clean, in order of precedence. Null if undetermined."""
    grade = (
        F.when(F.col("quality") == 0, JUNK)
        .when(F.col("toxic") == 1, TOXIC)
        .when(F.col("quality") == 1, CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))
