"""Find recurring phrases in tickets that match no keyword rule, to suggest new topics and keywords."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.operators.versions import first_per_key
from tallyhouse.session import materialize
from tallyhouse.support.classifier import TEXT_COLUMN
from tallyhouse.support.keywords import DEFAULT_RULE

OTHER = "(other)"


def discover_themes(
    classified_tickets: DataFrame,
    min_tickets: int = 3,
    min_share: float = 0.002,
    min_lift: float = 3.0,
) -> DataFrame:
    """Return one row per theme with its key phrase, ticket and workspace counts, time range and an example.

    A key phrase meets the minimum support among unmatched tickets and is at least ``min_lift`` times as frequent
    there as in matched tickets, which filters out greetings and boilerplate. Each unmatched ticket is assigned to
    its most frequent key phrase, so co-occurring phrases form one theme without pairwise ticket comparisons.
    Tickets without a large enough theme are counted under ``OTHER``, so the counts sum to all unmatched tickets.
    """
    tickets = materialize(
        classified_tickets.select(
            *("ticket_id", "workspace_id", "created_at", "priority", "summary"),
            (F.col("topic") == DEFAULT_RULE.topic).alias("unmatched"),
            _extract_ngrams(TEXT_COLUMN).alias("phrases"),
        )
    )
    count_exprs = (
        F.count_if("unmatched").alias("here"),
        F.count_if(~F.col("unmatched")).alias("elsewhere"),
    )
    n_unmatched, n_matched = tickets.agg(*count_exprs).first()
    min_support = max(min_tickets, min_share * n_unmatched)

    mentions = tickets.withColumn("theme", F.explode("phrases")).drop("phrases")
    has_min_lift = (
        F.col("here") * float(n_matched) >= F.col("elsewhere") * min_lift * n_unmatched
    )
    key_phrases = materialize(
        mentions.groupBy("theme")
        .agg(*count_exprs)
        .filter((F.col("here") >= min_support) & has_min_lift)
    )
    candidates = mentions.filter("unmatched").join(
        broadcast_if_small(key_phrases), "theme"
    )

    assignments = first_per_key(
        candidates, ["ticket_id"], [F.desc("here"), F.desc(F.length("theme")), "theme"]
    )
    assignments = materialize(assignments.select("ticket_id", "theme"))
    frequent_themes = materialize(
        assignments.groupBy("theme").count().filter(F.col("count") >= min_support)
    )
    ticket_themes = assignments.join(
        broadcast_if_small(frequent_themes), "theme", "left_semi"
    )

    example = F.min(F.struct(F.length("summary"), "ticket_id", "summary"))
    return (
        tickets.filter("unmatched")
        .join(ticket_themes, "ticket_id", "left")
        .groupBy(F.coalesce("theme", F.lit(OTHER)).alias("theme"))
        .agg(
            F.count("*").alias("ticket_count"),
            F.try_divide(F.count("*"), F.lit(n_unmatched)).alias("share_of_unmatched"),
            F.count_distinct("workspace_id").alias("workspaces"),
            F.count_if(F.col("priority") == "high").alias("high_priority_tickets"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
            example["ticket_id"].alias("example_ticket_id"),
            example["summary"].alias("example"),
        )
    )


def _extract_ngrams(text_col: str, n: int = 3) -> Column:
    """Extract distinct word n-grams within clauses, keeping shorter clauses whole. Numbers are replaced with '#'."""

    def build_ngrams(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - n + 1, F.lit(1)))
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, n), " ")
        )

    clauses = F.split(F.regexp_replace(F.lower(text_col), r"\d+", "#"), "[.,:;!?。]")
    tokenized = F.transform(
        clauses, lambda clause: F.regexp_extract_all(clause, F.lit(r"([\p{L}#']+)"))
    )
    return F.array_remove(
        F.array_distinct(F.flatten(F.transform(tokenized, build_ngrams))), ""
    )
