"""Query entry points for a directory of corpus tables. Each runs an operator on a full table and reports the result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import line_dedup, simhash, suffix_dedup
from tallyhouse.llm.bpe import BpeTokenizer
from tallyhouse.llm.corpus import (
    CLEAN,
    MIN_CLEAN_PROBABILITY,
    with_quality_grade,
    read_table,
)
from tallyhouse.llm.extraction import MainTextExtractor, build_weak_labels
from tallyhouse.llm.neighbours import find_nearest_neighbours
from tallyhouse.llm.packing import pack
from tallyhouse.llm.personal_data import ENTITY_TYPES
from tallyhouse.llm.quality import QualityModel
from tallyhouse.llm.sanitization import sanitize


def main_text_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and other boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    extracted = MainTextExtractor.fit(build_weak_labels(pages)).extract(pages)
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of PII and revealing terms in each document, with counts by type."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return sanitize(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(entity_type.name) for entity_type in ENTITY_TYPES),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span.kind != "term")), 256
        ).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        count_spans("term"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade (0 = junk, 1 = toxic, 2 = clean) and whether it is likely clean."""
    docs = read_table(spark, data_dir, "documents")
    model = QualityModel.fit(
        docs, with_quality_grade(read_table(spark, data_dir, "labels"))
    )
    return model.grade(docs, CLEAN, MIN_CLEAN_PROBABILITY).select(
        "doc_id", "expected_grade", "tail_probability", "keep"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = BpeTokenizer.for_corpus(docs, tokenizer_file)
    return docs.select("doc_id", tokenizer.encode("text").alias("ids")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents and return line counts and a digest of each remaining text."""
    cleaned = line_dedup.drop_common_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in an earlier document and return byte counts and a digest of each remaining text."""
    return suffix_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 50
) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each vector whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k=5
    )


def sequence_packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Assign each document's tokens, plus an end-of-document token, to training sequences of several lengths."""
    docs = read_table(spark, data_dir, "documents")
    n_tokens = F.size(BpeTokenizer.load(spark, tokenizer_file).encode("text")) + 1
    return pack(docs.select("doc_id", n_tokens.alias("n_tokens")), "n_tokens")
