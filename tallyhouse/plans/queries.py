"""Entry points that run all or part of the batch job on a directory of raw feed tables.

Each writes to a new lake in the cluster's shared directory and returns rows read back from it.
"""

import operator
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import (
    ASSIGNMENTS,
    BATCH_ID,
    EVENT_NAMES,
    EVENTS,
    FEEDS,
    LATE_DROP_SUFFIX,
    LINEAGE_COLUMNS,
    LOADED_AT,
    POSITION_COLUMNS,
    SUBSCRIPTIONS,
    TICKETS,
    EXTRA_COLUMNS,
    USERS,
    Feed,
)
from tallyhouse.functions.text import trimmed
from tallyhouse.operators.cleaning import quarantined_rows
from tallyhouse.operators.frames import count_all, union_by_name
from tallyhouse.operators.merge import (
    INSERTED,
    KEPT,
    REMOVED,
    UNCHANGED,
    UPDATED,
    diff_snapshots,
)
from tallyhouse.operators.skew import build_bloom_splitter
from tallyhouse.operators.validation import ERRORS_COLUMN, is_valid
from tallyhouse.operators.versions import latest_versions
from tallyhouse.plans import bronze, enrichment, erasure, gold, reporting, silver
from tallyhouse.plans.audit import Run, StepFailedError
from tallyhouse.plans.batch import BatchJob
from tallyhouse.quality.checks import run_checks_by_drop
from tallyhouse.quality.profiles import identity
from tallyhouse.session import run_concurrently, materialize, create_local_df
from tallyhouse.sources.dataset import Dataset, batch_ids
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.table import KeyedTable
from tallyhouse.support.classifier import (
    PREDICTION_COLUMNS,
    Classifier,
    FallbackClassifier,
)
from tallyhouse.support.keywords import KeywordClassifier
from tallyhouse.support.providers import create_classifier, with_requests
from tallyhouse.support.replies import ReplyLogClassifier

REVISED_EVENTS = EVENTS.with_field("event_value", required=True).with_field(
    "event_name", allowed=(*EVENT_NAMES, "archive_board", "rename_layer")
)


def full_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job once per pending batch on top of the existing history, and return the summary log."""
    lake, landing, pending_batches = _build_lake_with_pending_drops(
        Dataset(spark, data_dir)
    )
    job = BatchJob(lake, landing)
    for batch_id in pending_batches:
        job.run(batch_id)
    return lake.summary_log.read().select("batch_id", "asset_name", "row_count")


def resume_failed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a classifier outage, resume the run with the keyword classifier, and return the audit trail."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    with suppress(StepFailedError):
        BatchJob(lake, dataset, _FailingClassifier()).run(_get_latest_batch_id(dataset))
    run = BatchJob(lake, dataset, KeywordClassifier()).resume()
    audit_trail = run.entries(lake.audit_log).filter("step_name != 'setup_workspace'")
    return audit_trail.select(
        "attempt", "step_name", "status", "input_count", "output_count"
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each pending batch into bronze and return the input and resulting table row counts per batch and feed."""
    lake, landing, pending_batches = _build_lake_with_pending_drops(
        Dataset(spark, data_dir)
    )
    for batch_id in pending_batches:
        Run.start(lake, batch_id).stage(
            bronze.build_ingest_steps(lake, landing, batch_id)
        )
    loads = lake.audit_log.read().filter(F.col("step_name").startswith("bronze_"))
    return loads.selectExpr(
        "batch_id", "step_name", "status", "input_count", "output_count AS bronze_rows"
    )


def ingest_lineage(
    spark: SparkSession,
    data_dir: str,
    loaded_at: datetime = datetime(2026, 4, 11, tzinfo=UTC),
) -> DataFrame:
    """Load the pending event files into bronze and return each record with its lineage and unknown columns."""
    lake = Lake.scratch(spark, clock=lambda: loaded_at)
    files = (
        Dataset(spark, data_dir)
        .table("drop_files")
        .filter(F.col("entity") == EVENTS.name)
    )
    bronze.load(lake, EVENTS, Landing.scratch(spark).deliver(files).read(EVENTS))
    return lake.raw(EVENTS).select(
        *EVENTS.columns, _format_extra_columns(), BATCH_ID, "_source_file", LOADED_AT
    )


def record_provenance(
    spark: SparkSession,
    data_dir: str,
    first_load: datetime = datetime(2026, 4, 11, tzinfo=UTC),
) -> DataFrame:
    """Load pending batches with timestamps an hour apart; return the lineage of each silver and quarantined record."""
    files = Dataset(spark, data_dir).table("drop_files")
    base_lake = Lake.scratch(spark)
    landing = Landing.scratch(spark).deliver(files)
    feeds = [replace(feed, keeps_unknown_columns=True) for feed in FEEDS]
    for hour_offset, batch_id in enumerate(batch_ids(files, "batch_id")):
        lake = replace(
            base_lake,
            clock=partial(operator.add, first_load, timedelta(hours=hour_offset)),
        )
        run = Run.start(lake, batch_id)
        run.stage(bronze.build_ingest_steps(lake, landing, batch_id, feeds))
        run.stage(silver.steps(run, lake, [batch_id], feeds))
    provenance_columns = (BATCH_ID, "_source_file", LOADED_AT, _format_extra_columns())
    return union_by_name(
        table.read().select(
            F.lit(layer).alias("layer"), *identity(feed), *provenance_columns
        )
        for feed in feeds
        for layer, table in (
            ("silver", base_lake.silver(feed)),
            ("quarantine", base_lake.quarantine(feed)),
        )
    )


def rule_change_backfill(
    spark: SparkSession, data_dir: str, new_rules: Feed = REVISED_EVENTS
) -> DataFrame:
    """Revalidate all stored events against new rules, restate feature adoption, and return the changed events."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    # An event's current row can only change if one of its versions is valid under one rule set but not the other.
    split = build_bloom_splitter(
        dataset.raw(EVENTS)
        .filter(is_valid(EVENTS) != is_valid(new_rules))
        .select(*EVENTS.key)
    )

    def rebuild_and_get_candidates(feed: Feed) -> DataFrame:
        run = Run.start(lake)
        run.stage(silver.steps(run, dataset, feeds=[feed], from_scratch=True))
        run.stage(gold.steps(run, marts=[gold.FEATURE_ADOPTION]))
        _, candidates = split(
            lake.current(feed).select(
                "event_id", "event_name", "event_ts", *LINEAGE_COLUMNS
            )
        )
        return candidates

    old_snapshot = materialize(rebuild_and_get_candidates(EVENTS))
    changes = diff_snapshots(
        old_snapshot, rebuild_and_get_candidates(new_rules), EVENTS.key
    ).filter(F.col("change") != UNCHANGED)
    old_columns = (
        "before._batch_id AS old_batch_id",
        "before.event_name AS old_event_name",
    )
    return changes.selectExpr(
        "event_id",
        "change",
        *old_columns,
        "after._batch_id",
        "after.event_name",
        "after.event_ts",
    )


def user_erasure(
    spark: SparkSession, data_dir: str, role: str = "deactivated"
) -> DataFrame:
    """Build a lake, erase every user who ever had ``role``, and return each table's row counts before and after."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    classifier = KeywordClassifier()
    run = Run.start(lake)
    run.stage(bronze.build_import_steps(lake, dataset) | silver.steps(run, dataset))
    run.stage(gold.steps(run) | enrichment.steps(lake, classifier))
    layers = {
        "bronze": lake.bronze,
        "silver": lake.silver,
        "quarantine": lake.quarantine,
    }
    user_feeds = [feed for feed in FEEDS if "user_id" in feed.columns]
    tables = {
        f"{layer}_{feed.name}": get_table(feed)
        for layer, get_table in layers.items()
        for feed in user_feeds
    }
    tables[f"silver_{TICKETS.name}_enriched"] = lake.enriched_tickets
    tables |= {mart.name: mart.table(lake) for mart in gold.MARTS}

    counts_before = count_all(*(table.read() for table in tables.values()))
    erasure.erase_users(
        lake, dataset.raw(USERS).filter(trimmed("role") == role), classifier
    )
    counts_after = count_all(*(table.read() for table in tables.values()))
    updated_counts = count_all(
        *(
            mart.last_changes(lake).read().filter(F.col("change") == UPDATED)
            for mart in gold.MARTS
        )
    )
    restated_counts = {
        mart.name: count for mart, count in zip(gold.MARTS, updated_counts)
    }
    rows = [
        {
            "table_name": name,
            "rows_before": rows_before,
            "rows_after": rows_after,
            "restated_rows": restated_counts.get(name),
        }
        for name, rows_before, rows_after in zip(tables, counts_before, counts_after)
    ]
    return create_local_df(
        spark,
        rows,
        "table_name string, rows_before bigint, rows_after bigint, restated_rows bigint",
    )


def idempotent_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all events, replay the latest and earliest batches, and return the final row counts per batch."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    events = dataset.raw(EVENTS)
    run_concurrently(
        spark,
        [
            partial(bronze.load, lake, EVENTS, events),
            partial(silver.rebuild, lake, EVENTS, events),
        ],
    )
    batches = batch_ids(events)
    for load_no, batch_id in enumerate(batches[-1:] + batches[:1], start=1):
        bronze.load(lake, EVENTS, events.filter(F.col(BATCH_ID) == batch_id))
        silver.upsert_drops(lake, EVENTS, lake.raw(EVENTS), [batch_id], load_no)
    stored_rows = union_by_name(
        [
            lake.raw(EVENTS).selectExpr(BATCH_ID, "true AS bronze_rows"),
            lake.quarantine(EVENTS)
            .read()
            .selectExpr(BATCH_ID, "true AS quarantined_rows"),
            lake.current(EVENTS).selectExpr(
                BATCH_ID,
                "true AS silver_rows",
                "event_name = 'publish' AS publish_events",
            ),
        ]
    )
    counts = (F.count_if(name).alias(name) for name in stored_rows.columns[1:])
    return stored_rows.groupBy(F.col(BATCH_ID).alias("batch_id")).agg(*counts)


def keyed_upsert(
    spark: SparkSession, data_dir: str, updates_from: str = "2026-01-01"
) -> DataFrame:
    """Write raw subscriptions from the older batches, upsert the newer batches, and return the resulting table."""
    raw = Dataset(spark, data_dir).raw(SUBSCRIPTIONS)
    schema = f"{SUBSCRIPTIONS.raw_schema}, batch_id string, action string"
    table = KeyedTable(
        spark,
        Lake.scratch(spark).path("bronze", "latest_plans"),
        schema,
        keys=SUBSCRIPTIONS.key,
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        has_key = F.isnotnull("subscription_id")
        deduplicated = latest_versions(
            df.filter(has_key), SUBSCRIPTIONS.key
        ).unionByName(df.filter(~has_key))
        return deduplicated.withColumnRenamed(BATCH_ID, "batch_id")

    is_update = F.col(BATCH_ID) >= updates_from
    table.overwrite(
        deduplicate(raw.filter(~is_update)).withColumn("action", F.lit(KEPT))
    )
    table.upsert(deduplicate(raw.filter(is_update)))
    return table.read()


def silver_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all five feeds and reconcile input row counts with current, quarantined and superseded rows."""
    run = Run.start(Lake.scratch(spark))
    run.stage(silver.steps(run, Dataset(spark, data_dir)))
    return run.entries(run.lake.audit_log).selectExpr(
        "step_name",
        "input_count",
        "output_count",
        "rejected_count AS quarantined_rows",
        "input_count - output_count - rejected_count AS superseded_rows",
    )


def silver_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver product events table: typed, validated and deduplicated by event ID."""
    return _build_silver_table(Dataset(spark, data_dir), EVENTS)


def silver_users_workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver users table, with emails masked and names replaced."""
    return _build_silver_table(Dataset(spark, data_dir), USERS)


def silver_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver subscriptions table, with the latest valid record for each subscription."""
    return _build_silver_table(Dataset(spark, data_dir), SUBSCRIPTIONS)


def silver_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver assignments table, with one variant per experiment and user."""
    return _build_silver_table(Dataset(spark, data_dir), ASSIGNMENTS)


def silver_support_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver tickets table, with cleaned text and a content hash."""
    return _build_silver_table(Dataset(spark, data_dir), TICKETS)


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each feed's quarantine table and return all rejected rows with their validation errors."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)

    def write_quarantine(feed: Feed) -> DataFrame:
        table = lake.quarantine(feed)
        table.overwrite(quarantined_rows(dataset.raw(feed), feed))
        email_columns = ["email"] if "email" in feed.columns else []
        return table.read().select(
            *identity(feed), BATCH_ID, "_line_no", ERRORS_COLUMN, *email_columns
        )

    rejected_rows = union_by_name(
        run_concurrently(spark, [partial(write_quarantine, feed) for feed in FEEDS])
    )
    return rejected_rows.withColumnsRenamed(
        {BATCH_ID: "batch_id", "_line_no": "line_no"}
    )


def daily_product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily active users, active workspaces and publish events, with the current revenue snapshot."""
    return _build_gold_table(Dataset(spark, data_dir), gold.DAILY_PRODUCT_METRICS)


def activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily workspace counts for each activation stage."""
    return _build_gold_table(Dataset(spark, data_dir), gold.ACTIVATION_FUNNEL)


def feature_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily user, workspace and event counts for each feature."""
    return _build_gold_table(Dataset(spark, data_dir), gold.FEATURE_ADOPTION)


def workspace_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish workspace retention rates by cohort month and activity month."""
    return _build_gold_table(Dataset(spark, data_dir), gold.WORKSPACE_RETENTION)


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish per-variant counts of users who generated and who published in their workspace after assignment."""
    return _build_gold_table(Dataset(spark, data_dir), gold.EXPERIMENT_READOUT)


def support_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily total and negative ticket counts and mean confidence per topic, using the keyword classifier."""
    dataset = Dataset(spark, data_dir)
    return _build_gold_table(
        dataset,
        gold.SUPPORT_TOPIC_TRENDS,
        KeywordClassifier().classify(dataset.current(TICKETS)),
    )


def gold_refresh(
    spark: SparkSession, data_dir: str, new_from: str = "2026-04-01"
) -> DataFrame:
    """Build the event marts from the older batches, refresh them with the newer ones, and count rows by change type."""
    dataset = Dataset(spark, data_dir)
    feeds = (EVENTS, SUBSCRIPTIONS, ASSIGNMENTS)
    new_batches = batch_ids(
        union_by_name(dataset.raw(feed).select(BATCH_ID) for feed in feeds).filter(
            F.col(BATCH_ID) >= new_from
        )
    )
    lake = _build_lake_incrementally(dataset, new_batches, feeds, gold.EVENT_MARTS)
    change = F.col("change")
    counts = [
        F.count_if(change == change_type).alias(f"{change_type}_rows")
        for change_type in (INSERTED, UPDATED, REMOVED, UNCHANGED)
    ]
    counts.append(F.count_if(change != REMOVED).alias("output_count"))
    return union_by_name(
        mart.last_changes(lake).read().agg(F.lit(mart.name).alias("step_name"), *counts)
        for mart in gold.EVENT_MARTS
    )


def late_arrival_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the most recent late-arriving batch to the feature adoption mart and return the restated metrics."""
    dataset = Dataset(spark, data_dir)
    mart = gold.FEATURE_ADOPTION
    late_batches = batch_ids(
        dataset.raw(EVENTS).filter(F.col(BATCH_ID).endswith(LATE_DROP_SUFFIX))
    )
    lake = _build_lake_incrementally(dataset, late_batches[-1:], [EVENTS], [mart])
    restated_rows = mart.last_changes(lake).read().filter(F.col("change") != UNCHANGED)
    count_columns = ("unique_users", "unique_workspaces", "event_count")
    return restated_rows.select(
        *mart.keys,
        "change",
        *(
            F.zeroifnull(f"before.{name}").alias(f"old_{name}")
            for name in count_columns
        ),
        *(F.zeroifnull(f"after.{name}").alias(name) for name in count_columns),
    )


def enrich_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every ticket with a topic, sentiment, severity, confidence and summary using the keyword classifier."""
    return _build_enriched_table(Dataset(spark, data_dir), KeywordClassifier()).select(
        "ticket_id", *PREDICTION_COLUMNS
    )


def classify_with_provider(
    spark: SparkSession, data_dir: str, provider: str = "in_process", address: str = ""
) -> DataFrame:
    """Classify every ticket through a JSON provider and return each request with its stored prediction."""
    enriched = _build_enriched_table(
        Dataset(spark, data_dir), create_classifier(provider, address)
    )
    return with_requests(enriched).select("ticket_id", "request", *PREDICTION_COLUMNS)


def logged_reply_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich tickets from an external classifier's reply log, falling back to keyword rules when it has no topic."""
    dataset = Dataset(spark, data_dir)
    enriched = _build_enriched_table(
        dataset,
        FallbackClassifier(
            ReplyLogClassifier(dataset.table("provider_replies")), KeywordClassifier()
        ),
    )
    return enriched.selectExpr(
        "ticket_id", "_classifier AS classifier", *PREDICTION_COLUMNS
    )


def enrichment_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back from the external classifier to keyword rules, rerun only enrichment, and diff the topic trends."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    mart = gold.SUPPORT_TOPIC_TRENDS
    run = Run.start(lake)
    run.stage(silver.steps(run, dataset, feeds=[TICKETS]))
    for classifier in (
        ReplyLogClassifier(dataset.table("provider_replies")),
        KeywordClassifier(),
    ):
        BatchJob(lake, dataset, classifier).run_step(enrichment.STEP_NAME)

    def build_metric_columns(side: str, prefix: str) -> list[Column]:
        counts = [
            F.zeroifnull(f"{side}.{name}").alias(prefix + name)
            for name in ("ticket_count", "negative_ticket_count")
        ]
        return [
            *counts,
            F.col(f"{side}.avg_confidence").alias(f"{prefix}avg_confidence"),
        ]

    diff = mart.last_changes(lake).read()
    return diff.select(
        *mart.keys,
        "change",
        *build_metric_columns("before", "old_"),
        *build_metric_columns("after", ""),
    )


def incremental_enrichment(
    spark: SparkSession, data_dir: str, new_from: str = "2026-03-01"
) -> DataFrame:
    """Enrich tickets from older batches, add the rest incrementally, and report whether each was reclassified."""
    lake = Lake.scratch(spark)
    raw = Dataset(spark, data_dir).raw(TICKETS)
    classifier = KeywordClassifier()
    enrichment.enrich(
        lake,
        silver.build_rows_with_audit_columns(
            lake, TICKETS, raw.filter(F.col(BATCH_ID) < new_from)
        ),
        classifier,
    )
    actions = enrichment.enrich(
        lake, silver.build_rows_with_audit_columns(lake, TICKETS, raw), classifier
    )
    tickets = (
        lake.enriched_tickets.read()
        .join(actions, "ticket_id", "left")
        .fillna(enrichment.REUSED, "action")
    )
    return tickets.select("ticket_id", "action", "feedback_hash", *PREDICTION_COLUMNS)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the required tables, run the five standard quality checks, and log PASS, WARN or FAIL for each."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    run = Run.start(lake, _get_latest_batch_id(dataset))
    run.stage(silver.steps(run, dataset, feeds=(EVENTS, USERS, SUBSCRIPTIONS, TICKETS)))
    run.stage(
        gold.steps(run, marts=[gold.DAILY_PRODUCT_METRICS])
        | enrichment.steps(lake, KeywordClassifier(), publish_trends=False)
    )
    run.stage({reporting.QUALITY_STEP: partial(reporting.check_lake, run)})
    return run.entries(lake.quality_log).select(
        "check_name", "target_name", "status", "observed_value", "batch_id"
    )


def quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the quality log with three checks per historical batch and return it in chronological order."""
    dataset = Dataset(spark, data_dir)
    run = Run.start(Lake.scratch(spark))
    reporting.log_checks(
        run,
        run_checks_by_drop(
            dataset.raw(USERS), dataset.raw(SUBSCRIPTIONS), dataset.raw(EVENTS)
        ),
    )
    history = run.lake.quality_log.read().orderBy(
        "checked_at", "batch_id", "check_name"
    )
    return history.select(
        "batch_id", "check_name", "status", F.col("observed_value").cast("bigint")
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all six gold tables and log their row counts."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    events = materialize(
        dataset.current(EVENTS).select(
            "event_ts", "user_id", "workspace_id", "event_name"
        )
    )
    tickets = KeywordClassifier().classify(dataset.current(TICKETS))
    run = Run.start(lake, _get_latest_batch_id(dataset))
    run.stage(
        gold.backfill_steps(lake, events, dataset.current, gold.EVENT_MARTS)
        | gold.backfill_steps(
            lake, tickets, dataset.current, [gold.SUPPORT_TOPIC_TRENDS]
        )
    )
    run.stage({reporting.SUMMARY_STEP: partial(reporting.log_summary, run)})
    return run.entries(lake.summary_log).select("batch_id", "asset_name", "row_count")


class _FailingClassifier:
    """Classifier stub that simulates an outage."""

    name = "outage"

    def classify(self, tickets: DataFrame) -> DataFrame:
        raise ConnectionError("The classifier is unavailable.")


def _format_extra_columns() -> Column:
    pairs = F.transform(
        F.sort_array(F.map_entries(EXTRA_COLUMNS)),
        lambda entry: F.concat_ws("=", entry.key, entry.value),
    )
    return F.array_join(pairs, ";").alias("extra_columns")


def _get_latest_batch_id(dataset: Dataset) -> str:
    return dataset.raw(EVENTS).agg(F.max(BATCH_ID)).first()[0]


def _build_lake_with_pending_drops(dataset: Dataset) -> tuple[Lake, Landing, list[str]]:
    """Return a lake with the history loaded into bronze, a landing area with the pending files, and their batch IDs."""
    lake = Lake.scratch(dataset.spark)
    landing = Landing.scratch(dataset.spark)
    files = dataset.table("drop_files")
    import_history = partial(
        Run.start(lake).stage, bronze.build_import_steps(lake, dataset)
    )
    run_concurrently(dataset.spark, [import_history, partial(landing.deliver, files)])
    return lake, landing, batch_ids(files, "batch_id")


def _build_silver_table(dataset: Dataset, feed: Feed) -> DataFrame:
    run = Run.start(Lake.scratch(dataset.spark))
    run.stage(silver.steps(run, dataset, feeds=[feed]))
    return run.lake.current(feed).drop(*POSITION_COLUMNS, *silver.AUDIT_COLUMNS)


def _build_gold_table(
    dataset: Dataset, mart: gold.Mart, facts: DataFrame | None = None
) -> DataFrame:
    lake = Lake.scratch(dataset.spark)
    facts = dataset.current(EVENTS) if facts is None else facts
    Run.start(lake).stage(gold.backfill_steps(lake, facts, dataset.current, [mart]))
    return mart.table(lake).read()


def _build_enriched_table(dataset: Dataset, classifier: Classifier) -> DataFrame:
    lake = Lake.scratch(dataset.spark)
    tickets = silver.build_rows_with_audit_columns(lake, TICKETS, dataset.raw(TICKETS))
    Run.start(lake).stage(
        enrichment.steps(lake, classifier, tickets, publish_trends=False)
    )
    return lake.enriched_tickets.read()


def _build_lake_incrementally(
    dataset: Dataset,
    batches: Sequence[str],
    feeds: Sequence[Feed],
    marts: Sequence[gold.Mart],
) -> Lake:
    """Build a lake without ``batches``, then apply them in a regular incremental run."""
    lake = Lake.scratch(dataset.spark)
    in_initial_load = ~F.col(BATCH_ID).isin(*batches)
    run_concurrently(
        dataset.spark,
        [
            partial(
                silver.rebuild, lake, feed, dataset.raw(feed).filter(in_initial_load)
            )
            for feed in feeds
        ],
    )
    initial_run = Run.start(lake)
    initial_run.stage(gold.steps(initial_run, marts=marts))

    incremental_run = Run.start(lake, max(batches, default=initial_run.batch_id))
    incremental_run.stage(silver.steps(incremental_run, dataset, batches, feeds))
    incremental_run.stage(
        gold.steps(incremental_run, touched_days_only=True, marts=marts)
    )
    return lake
