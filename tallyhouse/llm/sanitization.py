"""Masking personal data, and the terms from which it could be guessed again. Uses built-in functions only.

A term *t* discloses the share ``PMI(e; t) / IC(e)`` of the information in a protected entity *e* (Sánchez and Batet,
2016). It is 0 for a term that is independent of the entity, and 1 for one that never occurs without it. The
probabilities are shares of all documents, and a term occurs with an entity if it stands near one of its mentions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.personal_data import ENTITY_TYPES, EntityType, label_span
from tallyhouse.llm.spans import let, find_match_spans, replace_spans, extract_contexts
from tallyhouse.operators.skew import broadcast_if_small, is_broadcastable
from tallyhouse.session import materialize_as_parquet

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++"
REDACTION_PLACEHOLDER = "[REMOVED]"


def first_two_characters(term: Column) -> Column:
    """Generalise a term as one does a postal code: ``94110`` becomes ``94*``."""
    return F.concat(F.substring(term, 1, 2), F.lit("*"))


@dataclass(frozen=True)
class SanitizationPolicy:
    """What to protect, and how strictly.

    A term reveals an entity if it discloses at least ``threshold`` of it, and was seen within ``reach`` bytes of it
    in ``min_contexts`` different surroundings; so neither chance nor copies of one text are taken for evidence. It is
    replaced by what ``generalize`` makes of it, unless that is null or reaches ``general_threshold``; it is then
    removed. Terms are words in lower case.
    """

    kinds: Sequence[EntityType] = ENTITY_TYPES
    threshold: float = 0.9
    general_threshold: float = 0.7
    min_contexts: int = 3
    reach: int = 160
    generalize: Callable[[Column], Column] = first_two_characters


def sanitize(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """The rows with their ``text`` masked, and the ``spans`` (``kind``, ``start``, ``end``) of the input that were.

    Entities become placeholders such as ``[EMAIL]``. In a document that mentions one, every term that reveals it
    is generalised or removed; documents without entities stay as they are. Spans are in code points, ordered by the
    policy's kinds, then ``term``, and within these by start.

    A null text stays null and has no spans. Long texts are read whole. Every row counts as a document, whatever its
    id and even if it is repeated. Other columns pass through, and no rows give no rows.
    """
    mentions = _find_mentions(docs, policy)
    revealing = materialize_as_parquet(
        _find_revealing_terms(docs, mentions, policy).select(
            "entity", "term", "replacement"
        )
    )
    edits = materialize_as_parquet(
        mentions.select("row", "entity")
        .distinct()
        .join(broadcast_if_small(revealing), "entity")
        .groupBy("row", "term")
        .agg(
            F.min_by(
                "replacement", F.col("replacement") != REDACTION_PLACEHOLDER
            ).alias("replacement")
        )
        .groupBy("row")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("term", "replacement"))).alias(
                "edits"
            )
        )
    )
    text = F.col("doc.text")
    found = (
        docs.select(_row_key().alias("row"), F.struct("*").alias("doc"))
        .join(broadcast_if_small(edits), "row", "left")
        .select(
            "doc",
            F.concat(
                _entity_spans(text, policy), _term_spans(text, F.col("edits"))
            ).alias("spans"),
        )
    )
    reported = F.transform(
        "spans",
        lambda span: F.struct(*(span[n].alias(n) for n in ("kind", "start", "end"))),
    )
    columns = {
        name: F.col("doc")[name] for name in docs.columns if name.lower() != "spans"
    }
    columns |= {"text": replace_spans(text, F.col("spans")), "spans": reported}
    return found.select(*(value.alias(name) for name, value in columns.items()))


def find_revealing_terms(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """For review: each ``entity`` and ``term`` that reveals it, with its ``disclosure`` and ``replacement``."""
    return _find_revealing_terms(docs, _find_mentions(docs, policy), policy)


def _find_mentions(docs: DataFrame, policy: SanitizationPolicy) -> DataFrame:
    """A stored row per mention. An entity is named by a hash of its value."""
    found = docs.select(
        _row_key().alias("row"),
        F.monotonically_increasing_id().alias("serial"),
        "text",
        _entity_spans(F.col("text"), policy).alias("spans"),
    )
    mentions = F.zip_with(
        "spans",
        extract_contexts(F.col("text"), F.col("spans"), policy.reach),
        lambda span, context: F.struct(
            F.md5(F.lower(span["value"])).alias("entity"), context.alias("context")
        ),
    )
    return materialize_as_parquet(found.select("row", "serial", F.inline(mentions)))


def _find_revealing_terms(
    docs: DataFrame, mentions: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    scored = materialize_as_parquet(_score_disclosures(docs, mentions, policy))
    telling = scored.filter(F.col("disclosure") >= policy.general_threshold)
    is_safe = F.col("general").isNotNull() & F.col("still_tells").isNull()
    return (
        scored.filter(
            (F.col("disclosure") >= policy.threshold)
            & F.col("term").rlike(f"^{WORD_PATTERN}$")
        )
        .withColumn("general", policy.generalize(F.col("term")))
        .join(
            telling.selectExpr("entity", "term AS general", "true AS still_tells"),
            ["entity", "general"],
            "left",
        )
        .withColumn(
            "replacement",
            F.when(is_safe, F.col("general")).otherwise(REDACTION_PLACEHOLDER),
        )
        .select("entity", "term", "disclosure", "replacement")
    )


def _score_disclosures(
    docs: DataFrame, mentions: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    """The ``disclosure`` of each entity by each term or generalisation that was seen near it often enough."""

    def supported(rows: DataFrame, keys: list[str], count: str) -> DataFrame:
        counted = rows.groupBy(*keys).agg(
            F.count_distinct("serial").alias(count),
            F.count_distinct(F.xxhash64("context")).alias("contexts"),
        )
        return materialize_as_parquet(
            counted.filter(F.col("contexts") >= policy.min_contexts).drop("contexts")
        )

    entities = supported(mentions, ["entity"], "with_entity")
    nearby = mentions.join(broadcast_if_small(entities), "entity")
    nearby = nearby.withColumn("term", F.explode(_terms(F.col("context"), policy)))
    pairs = supported(nearby, ["entity", "with_entity", "term"], "with_both")
    terms = docs.select(F.explode(_terms(F.col("text"), policy)).alias("term"))
    wanted = pairs.select("term").distinct()
    if is_broadcastable(wanted):
        terms = terms.join(F.broadcast(wanted), "term", "left_semi")
    frequencies = terms.groupBy("term").agg(F.count("*").alias("with_term"))
    information = F.log(F.lit(docs.count()) / F.col("with_entity"))
    pointwise_mutual = information + F.log(F.col("with_both") / F.col("with_term"))
    disclosure = F.try_divide(pointwise_mutual, information)
    return pairs.join(frequencies, "term").select(
        "entity", "term", disclosure.alias("disclosure")
    )


def _terms(text: Column, policy: SanitizationPolicy) -> Column:
    """The distinct terms of a text, and their generalisations."""
    words = F.transform(
        F.array_distinct(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)),
        lambda word: F.lower(word),
    )
    return let(
        words,
        lambda terms: F.array_union(
            terms, F.transform(terms, lambda term: policy.generalize(term))
        ),
    )


def _entity_spans(text: Column, policy: SanitizationPolicy) -> Column:
    return F.concat(*(kind.spans(text) for kind in policy.kinds))


def _term_spans(text: Column, edits: Column) -> Column:
    def labelled(word: Column) -> Column:
        return label_span(word, "term", F.try_element_at(edits, F.lower(word["value"])))

    found = F.filter(
        F.transform(find_match_spans(text, WORD_PATTERN), labelled),
        lambda word: word["replacement"].isNotNull(),
    )
    return F.when(edits.isNotNull(), found).otherwise(F.array())


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")
