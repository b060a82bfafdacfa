"""Register the lake's tables in the Spark catalog for SQL users and BI tools."""

from collections.abc import Collection

from tallyhouse.feeds import FEEDS, Feed
from tallyhouse.plans.audit import StepResult
from tallyhouse.plans.gold import MARTS
from tallyhouse.sources.lake import Lake


def register(lake: Lake, prefix: str, feeds: Collection[Feed] = FEEDS) -> StepResult:
    """Register every existing table as ``<prefix>_<layer>.<table>``, or refresh its catalog entry."""
    tables_by_layer = {
        "bronze": [lake.bronze(feed) for feed in feeds],
        "silver": [*(lake.silver(feed) for feed in feeds), lake.enriched_tickets],
        "quarantine": [lake.quarantine(feed) for feed in feeds],
        "gold": [mart.table(lake) for mart in MARTS],
        "ops": [lake.audit_log, lake.quality_log, lake.summary_log],
    }
    registered_count = 0
    for layer, tables in tables_by_layer.items():
        lake.spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(?)", [f"{prefix}_{layer}"]
        )
        for table in tables:
            if table.exists():
                table.register(f"{prefix}_{layer}.{table.path.rsplit('/', 1)[1]}")
                registered_count += 1
    return StepResult(
        registered_count, registered_count, f"Registered tables under {prefix}"
    )
