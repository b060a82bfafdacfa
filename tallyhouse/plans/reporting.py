"""End-of-run reporting: log quality check results and gold table row counts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import EVENTS, SUBSCRIPTIONS, USERS
from tallyhouse.operators.frames import count_all, observe_aggregate
from tallyhouse.plans import gold
from tallyhouse.plans.audit import StepResult, Run, Step
from tallyhouse.quality.checks import run_standard_checks
from tallyhouse.session import create_local_df

QUALITY_STEP = "quality_validation"
SUMMARY_STEP = "export_summary"


def check_lake(run: Run) -> StepResult:
    """Run the standard quality checks on the stored tables and log the results. Missing tables are treated as empty."""
    lake = run.lake
    results = run_standard_checks(
        users=lake.current(USERS),
        subscriptions=lake.current(SUBSCRIPTIONS),
        events=lake.current(EVENTS),
        rejected_events=lake.quarantine(EVENTS).read(),
        daily_metrics=gold.DAILY_PRODUCT_METRICS.table(lake).read(),
        enriched_tickets=lake.enriched_tickets.read(),
    )
    return log_checks(run, results)


def log_checks(run: Run, results: DataFrame) -> StepResult:
    """Append check results to the quality log, using the run's batch ID if they have no ``batch_id`` column."""
    run_metadata = {"run_no": F.lit(run.number), "checked_at": run.lake.now()}
    if "batch_id" not in results.columns:
        run_metadata["batch_id"] = F.lit(run.batch_id)
    entries, get_counts = observe_aggregate(
        results.withColumns(run_metadata), "array(count(*), count_if(status = 'FAIL'))"
    )
    run.lake.quality_log.append(entries)
    check_count, failed_count = get_counts()
    return StepResult(
        check_count, check_count, f"{failed_count} of {check_count} checks failed"
    )


def log_summary(run: Run) -> StepResult:
    """Append each gold table's row count to the summary log."""
    lake = run.lake
    counts = count_all(*(mart.table(lake).read() for mart in gold.MARTS))
    run_metadata = {
        "run_no": run.number,
        "batch_id": run.batch_id,
        "generated_at": lake.clock(),
    }
    entries = [
        run_metadata
        | {
            "asset_name": mart.name,
            "row_count": count,
            "notes": f"Stored in {mart.table(lake).path}",
        }
        for mart, count in zip(gold.MARTS, counts)
    ]
    lake.summary_log.append(
        create_local_df(lake.spark, entries, lake.summary_log.schema).coalesce(1)
    )
    return StepResult(len(gold.MARTS), len(gold.MARTS), "Counted the gold tables")


def steps(run: Run) -> dict[str, Step]:
    return {
        QUALITY_STEP: partial(check_lake, run),
        SUMMARY_STEP: partial(log_summary, run),
    }
