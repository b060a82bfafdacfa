"""Main text extraction for web pages, using a conditional random field to label their leaf blocks."""

from dataclasses import dataclass
from difflib import SequenceMatcher
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.crf import Chain, Crf
from tallyhouse.llm.html_blocks import Page
from tallyhouse.llm.html_features import N_TRANSITION_TYPES, build_feature_chain
from tallyhouse.llm.html_labels import declared_main_text, relaid
from tallyhouse.llm.tasks import (
    make_batch_udf,
    configure_workers,
    hash_sample,
    required_partitions,
)
from tallyhouse.session import materialize_as_parquet

LABELLED_PAGE_SCHEMA = "html string, main_text string"
EXAMPLE_SCHEMA = (
    "features array<array<string>>, steps array<int>, labels array<boolean>"
)

_EXAMPLE_TYPE = pa.struct(
    {
        "features": pa.list_(pa.list_(pa.string())),
        "steps": pa.list_(pa.int32()),
        "labels": pa.list_(pa.bool_()),
    }
)


@dataclass(frozen=True)
class MainTextExtractor:
    crf: Crf

    @classmethod
    def fit(cls, labelled_pages: DataFrame, max_pages: int = 1_000) -> Self:
        """Train on a hash-based sample of up to ``max_pages`` rows of ``html`` and ``main_text`` (one line per block).

        Rows with a null in either column are ignored. With no training rows, the model extracts no text.
        """
        configure_workers(labelled_pages.sparkSession)
        sample = hash_sample(
            labelled_pages.select("html", "main_text").dropna(), "html", max_pages
        )
        example = F.arrow_udf(_build_examples, EXAMPLE_SCHEMA)(
            F.make_valid_utf8("html"), F.make_valid_utf8("main_text")
        )
        examples = (
            sample.select(example.alias("example"))
            .select("example.*")
            .toArrow()
            .to_pydict()
        )
        chains = list(map(Chain, examples["features"], examples["steps"]))
        return cls(Crf.fit(chains, examples["labels"], N_TRANSITION_TYPES))

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add a ``text`` column with the main blocks of ``html`` in order, one per line, with whitespace collapsed.

        Null, empty or boilerplate-only HTML yields an empty string. Long or malformed pages are parsed in full.
        Rows are processed independently, so IDs and duplicates don't affect the result. Other columns pass through,
        and an empty input returns an empty DataFrame.
        """

        def extract_batch(htmls: pa.Array) -> pa.Array:
            return pa.array(
                [self.main_text(html or "") for html in htmls.to_pylist()], pa.string()
            )

        extract_udf = make_batch_udf(pages.sparkSession, extract_batch, "string")
        return pages.withColumn("text", extract_udf(F.make_valid_utf8("html")))

    def main_text(self, html: str) -> str:
        page = Page(html)
        return "\n".join(
            block.text
            for block, is_main in zip(
                page.blocks, self.crf.decode(build_feature_chain(page))
            )
            if is_main
        )


def build_weak_labels(
    pages: DataFrame, max_pages: int = 200, n_layouts: int = 800
) -> DataFrame:
    """Build weakly labelled training rows from a hash-based sample of up to ``max_pages`` unlabelled pages.

    The result contains the sampled pages whose markup declares an article, plus about ``n_layouts`` layout
    augmentations generated from the whole sample.
    """
    spark = pages.sparkSession
    sample = hash_sample(
        pages.select(F.make_valid_utf8("html").alias("html")), "html", max_pages
    ).dropna()
    label_udf = make_batch_udf(spark, _extract_declared_main_texts, "string")
    copies = sample.withColumn(
        "copy",
        F.explode(
            F.sequence(
                F.lit(1), F.lit(required_partitions(n_layouts, sample.count() or 1))
            )
        ),
    )
    augmented = F.arrow_udf(_augment_layouts, LABELLED_PAGE_SCHEMA)(
        "html", F.xxhash64("html", "copy")
    )
    augmented = copies.select(augmented.alias("page")).select("page.*")
    return materialize_as_parquet(
        sample.withColumn("main_text", label_udf("html")).unionByName(augmented)
    ).dropna()


def _extract_declared_main_texts(htmls: pa.Array) -> pa.Array:
    return pa.array(map(declared_main_text, htmls.to_pylist()), pa.string())


def _augment_layouts(htmls: pa.Array, seeds: pa.Array) -> pa.Array:
    pages = map(relaid, htmls.to_pylist(), seeds.to_pylist())
    return pa.array(pages, pa.struct({"html": pa.string(), "main_text": pa.string()}))


def _build_examples(htmls: pa.Array, main_texts: pa.Array) -> pa.Array:
    return pa.array(
        map(_build_example, htmls.to_pylist(), main_texts.to_pylist()), _EXAMPLE_TYPE
    )


def _build_example(
    html: str, main_text: str
) -> tuple[list[list[str]], list[int], list[bool]]:
    """Build a training example, labelling blocks by sequence alignment with the lines of the main text.

    Alignment is needed because the same text can appear both inside and outside the article.
    """
    page = Page(html)
    texts = [block.text for block in page.blocks]
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    labels = [False] * len(texts)
    for start, _, length in SequenceMatcher(None, texts, lines).get_matching_blocks():
        labels[start : start + length] = [True] * length
    return *build_feature_chain(page), labels
