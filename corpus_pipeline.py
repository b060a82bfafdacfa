"""Build packed training sequences from raw documents: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage reads the output of the previous stage. Results are materialized as Parquet in the shared directory, so
losing an executor only requires recomputing the current stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import BpeTokenizer
from tallyhouse.llm.corpus import (
    CLEAN,
    MIN_CLEAN_PROBABILITY,
    with_quality_grade,
    read_table,
)
from tallyhouse.llm.line_dedup import drop_common_lines
from tallyhouse.llm.packing import pack
from tallyhouse.llm.quality import QualityModel
from tallyhouse.llm.sanitization import sanitize
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.session import build_session, materialize_as_parquet

END_OF_TEXT = "<|endoftext|>"


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are much more likely to be clean than junk or toxic. Null and blank texts are dropped."""
    model = QualityModel.fit(
        docs, with_quality_grade(read_table(spark, sf_dir, "labels"))
    )
    return model.select(docs, CLEAN, MIN_CLEAN_PROBABILITY)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. All rows are preserved; null text becomes empty."""
    return _restore_metadata_columns(
        drop_common_lines(_nest_metadata_columns(docs), min_documents=10)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it. All rows are preserved; null text stays null."""
    return _restore_metadata_columns(sanitize(_nest_metadata_columns(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text (treating null as empty), append the end-of-text token and pack into training sequences."""
    tokenizer = BpeTokenizer.load(spark)
    token_ids = F.array_append(
        tokenizer.encode("text"), tokenizer.special_ids[END_OF_TEXT]
    )
    return pack(docs.select("doc_id", token_ids.alias("token_ids")))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return one row per document chunk in a packed sequence."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def _nest_metadata_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with columns that an operator adds."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("original")
    )


def _restore_metadata_columns(nested_docs: DataFrame) -> DataFrame:
    docs = nested_docs.select(
        F.col("original").withField("text", F.col("text")).alias("doc")
    ).select("doc.*")
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the packed sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
