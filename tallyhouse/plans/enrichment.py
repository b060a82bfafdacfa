"""Keep the enriched tickets and their downstream topic trends in sync with silver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import TICKETS
from tallyhouse.functions.columns import any_of
from tallyhouse.operators.frames import compute_aggregate, union_by_name
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.plans import gold
from tallyhouse.plans.audit import StepResult, Step
from tallyhouse.plans.silver import AUDIT_COLUMNS
from tallyhouse.session import materialize
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.table import affected_days
from tallyhouse.support.classifier import (
    CONTEXT_COLUMNS,
    TEXT_COLUMN,
    PREDICTION_COLUMNS,
    Classifier,
)

STEP_NAME = "llm_enrichment"
NEW = "new"
RECLASSIFIED = "reclassified"
REUSED = "reused"
WITHDRAWN = "withdrawn"


def classify_tickets(
    lake: Lake, tickets: DataFrame, classifier: Classifier
) -> DataFrame:
    """Classify silver tickets and add the enriched table's metadata columns."""
    return classifier.classify(
        tickets.withColumns(
            {"_classifier": F.lit(classifier.name), "_enriched_at": lake.now()}
        )
    )


def enrich(
    lake: Lake,
    tickets: DataFrame,
    classifier: Classifier,
    changed_ids: DataFrame | None = None,
) -> DataFrame:
    """Upsert all current ``tickets`` into the enriched table, and return the ``action`` for each changed row.

    Classification can be slow and costly, so a stored prediction is reused unless the ticket's text or context
    changed, the classifier changed, or its topic is null. If the classifier fails, the table is left unchanged.
    If given, ``changed_ids`` must cover all changed tickets; only those and tickets pending classification are joined.
    """
    table = lake.enriched_tickets
    if not table.exists():
        table.overwrite(classify_tickets(lake, tickets, classifier))
        inserted = table.swapping(table.empty(), table.read())
        return inserted.select(
            "ticket_id", F.lit(NEW).alias("action"), "_new_day", "_old_day"
        )

    existing = table.read()
    if changed_ids is not None:
        pending = existing.filter(
            F.isnull("topic") | (F.col("_classifier") != classifier.name)
        )
        candidate_ids = broadcast_if_small(
            materialize(changed_ids.union(pending.select("ticket_id")))
        )
        tickets, existing = (
            df.join(candidate_ids, "ticket_id", "left_semi")
            for df in (tickets, existing)
        )

    def has_changed(*columns: str) -> Column:
        return any_of(~F.equal_null(f"new.{name}", f"old.{name}") for name in columns)

    # Compare text by fingerprint to avoid reading the stored text column.
    is_pending = F.isnull("old.topic") | (F.col("old._classifier") != classifier.name)
    is_stale = has_changed("feedback_hash", *CONTEXT_COLUMNS) | is_pending
    is_modified = has_changed(
        *(name for name in tickets.columns if name not in (TEXT_COLUMN, *AUDIT_COLUMNS))
    )
    is_deleted = F.isnull("new.created_at")
    action = (
        F.when(is_deleted, WITHDRAWN)
        .when(F.isnull("old.created_at"), NEW)
        .when(is_stale, RECLASSIFIED)
    )
    enrichment_columns = (*PREDICTION_COLUMNS, "_classifier", "_enriched_at")
    retained_columns = [
        F.when(~is_deleted, F.col(name)).alias(name) for name in enrichment_columns
    ]
    retained_columns.append(action.otherwise(REUSED).alias("action"))
    changes = table.changes(
        tickets,
        is_stale | is_modified,
        retract=is_deleted,
        keep=retained_columns,
        rivals=existing,
    )

    needs_classification = F.col("action").isin(NEW, RECLASSIFIED)
    classified = classify_tickets(
        lake, changes.filter(needs_classification).drop(*enrichment_columns), classifier
    )
    table.apply(
        materialize(union_by_name([classified, changes.filter(~needs_classification)]))
    )
    return changes.select("ticket_id", "action", "_new_day", "_old_day")


def steps(
    lake: Lake,
    classifier: Classifier,
    tickets: DataFrame | None = None,
    publish_trends: bool = True,
    touched_only: bool = False,
) -> dict[str, Step]:
    """Build the step that enriches ``tickets`` (default: the lake's current tickets) and publishes topic trends.

    ``touched_only`` limits both to changes from the latest silver merge. Tickets without a topic count as rejected.
    """
    table = lake.enriched_tickets
    mart = gold.SUPPORT_TOPIC_TRENDS

    def run_enrichment() -> StepResult:
        changed_ids = lake.touched_keys_log(TICKETS).read() if touched_only else None
        changes = enrich(
            lake,
            lake.current(TICKETS) if tickets is None else tickets,
            classifier,
            changed_ids,
        )
        enriched = table.read()
        if publish_trends and touched_only and mart.table(lake).exists():
            days = [row.day for row in affected_days(changes).collect()]
            gold.restate(lake, mart, table.read_days(days), days)
        elif publish_trends:
            gold.publish(lake, mart, mart.build(enriched, lake.current))
        total_count, classified_count = compute_aggregate(
            enriched.select("topic"), "array(count(*), count(topic))"
        )
        return StepResult(
            total_count,
            total_count,
            f"Classified with {classifier.name}",
            rejected_count=total_count - classified_count,
        )

    return {STEP_NAME: run_enrichment}
