"""Gold layer: published metric tables."""

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import date
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame

from tallyhouse.experiments.conversions import build_readout
from tallyhouse.feeds import ASSIGNMENTS, EVENTS, SUBSCRIPTIONS, Feed
from tallyhouse.functions.periods import is_in_dates
from tallyhouse.operators.frames import count_all, observe_aggregate, union_by_name
from tallyhouse.operators.merge import UNCHANGED, diff_snapshots
from tallyhouse.plans.audit import StepResult, Run, Step
from tallyhouse.plans.silver import days_touched_by
from tallyhouse.revenue.snapshot import with_revenue_snapshot
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.table import DatedTable, Table
from tallyhouse.support.trends import topic_trends
from tallyhouse.usage.activity import daily_activity
from tallyhouse.usage.adoption import feature_adoption
from tallyhouse.usage.funnels import daily_funnel
from tallyhouse.usage.retention import workspace_retention

# Returns the silver rows for a feed.
CurrentRowsReader = Callable[[Feed], DataFrame]


@dataclass(frozen=True)
class Mart:
    """The schema and transformations that define a gold table.

    ``aggregate`` computes its rows from facts (events or enriched tickets), and ``finish`` adds columns that
    are constant across rows. If each row depends on only one day's facts, ``day`` names the date column.
    """

    name: str
    key_schema: str
    value_schema: str
    aggregate: Callable[[DataFrame, CurrentRowsReader], DataFrame]
    finish: Callable[[DataFrame, CurrentRowsReader], DataFrame] = lambda df, _: df
    day: str | None = None

    @property
    def keys(self) -> list[str]:
        return [column.split()[0] for column in self.key_schema.split(",")]

    def build(self, facts: DataFrame, read_current: CurrentRowsReader) -> DataFrame:
        return self.finish(self.aggregate(facts, read_current), read_current)

    def table(self, lake: Lake) -> Table:
        path = lake.path("gold", self.name)
        schema = f"{self.key_schema}, {self.value_schema}"
        if self.day:
            return DatedTable(
                lake.spark, path, schema, keys=tuple(self.keys), dated_by=self.day
            )
        return Table(lake.spark, path, schema)

    def last_changes(self, lake: Lake) -> Table:
        """Return the change log of the latest refresh, with ``before`` and ``after`` values for each key."""
        value_struct = f"struct<{self.value_schema}>"
        schema = f"{self.key_schema}, change string, before {value_struct}, after {value_struct}"
        return lake.table("ops", f"{self.name}_changes", schema)


DAILY_PRODUCT_METRICS = Mart(
    "gold_daily_product_metrics",
    "metric_date date",
    """active_users bigint, active_workspaces bigint, publish_events bigint,
       paid_workspaces bigint, monthly_recurring_revenue bigint""",
    aggregate=lambda events, _: daily_activity(events),
    finish=lambda daily_metrics, read_current: with_revenue_snapshot(
        daily_metrics, read_current(SUBSCRIPTIONS)
    ),
    day="metric_date",
)
ACTIVATION_FUNNEL = Mart(
    "gold_activation_funnel",
    "metric_date date",
    """signup_workspaces bigint, created_project_workspaces bigint, uploaded_asset_workspaces bigint,
       generated_asset_workspaces bigint, published_workspaces bigint""",
    aggregate=lambda events, _: daily_funnel(events),
    day="metric_date",
)
FEATURE_ADOPTION = Mart(
    "gold_feature_adoption",
    "metric_date date, event_name string",
    "unique_users bigint, unique_workspaces bigint, event_count bigint",
    aggregate=lambda events, _: feature_adoption(events),
    day="metric_date",
)
WORKSPACE_RETENTION = Mart(
    "gold_workspace_retention",
    "cohort_month string, activity_month string",
    "retained_workspaces bigint, cohort_size bigint, retention_rate double",
    aggregate=lambda events, _: workspace_retention(events),
)
EXPERIMENT_READOUT = Mart(
    "gold_experiment_readout",
    "experiment_id string, experiment_name string, variant string",
    "assigned_users bigint, generated_users bigint, published_users bigint, publish_conversion_rate double",
    aggregate=lambda events, read_current: build_readout(
        read_current(ASSIGNMENTS), events
    ),
)
SUPPORT_TOPIC_TRENDS = Mart(
    "gold_support_topic_trends",
    "feedback_date date, topic string",
    "ticket_count bigint, negative_ticket_count bigint, avg_confidence double",
    aggregate=lambda enriched_tickets, _: topic_trends(enriched_tickets),
    day="feedback_date",
)

EVENT_MARTS = (
    DAILY_PRODUCT_METRICS,
    ACTIVATION_FUNNEL,
    FEATURE_ADOPTION,
    WORKSPACE_RETENTION,
    EXPERIMENT_READOUT,
)
MARTS = (*EVENT_MARTS, SUPPORT_TOPIC_TRENDS)


def publish(lake: Lake, mart: Mart, df: DataFrame) -> int:
    """Replace the mart's contents with ``df`` and return the row count.

    An existing table is first diffed against ``df`` by key, and the diff is written to the change log. This keeps
    the table intact while ``df`` is computed and removes groups that corrections left empty. For daily tables,
    only months with changes are rewritten; files for other months are not modified.
    """
    table = mart.table(lake)
    change_log = mart.last_changes(lake)
    if not table.exists():
        df, row_count = observe_aggregate(df)
        table.overwrite(df)
        return row_count()

    def get_new_snapshot(changes: DataFrame) -> DataFrame:
        return changes.filter("after IS NOT NULL").select(*mart.keys, "after.*")

    diff = diff_snapshots(table.read(), df, mart.keys)
    if not isinstance(table, DatedTable):
        diff, row_count = observe_aggregate(diff, "count(after)")
        change_log.overwrite(diff)
        table.overwrite(get_new_snapshot(change_log.read()))
        return row_count()

    changed_days_expr = (
        f"collect_set(if(change != '{UNCHANGED}', CAST({mart.day} AS string), NULL))"
    )
    diff, get_metrics = observe_aggregate(
        diff, f"struct(count(after) AS row_count, {changed_days_expr} AS days)"
    )
    change_log.overwrite(diff)
    row_count, changed_days = get_metrics()
    table.replace_periods(
        get_new_snapshot(change_log.read()),
        [date.fromisoformat(day) for day in changed_days],
    )
    return row_count


def restate(
    lake: Lake, mart: Mart, affected_facts: DataFrame, days: Collection[date]
) -> int:
    """Recompute the given days of a daily table using only the facts for those days."""
    unaffected_rows = mart.table(lake).read().filter(~is_in_dates(mart.day, days))
    restated_rows = mart.aggregate(affected_facts, lake.current)
    return publish(
        lake,
        mart,
        mart.finish(union_by_name([unaffected_rows, restated_rows]), lake.current),
    )


def steps(
    run: Run, touched_days_only: bool = False, marts: Iterable[Mart] = EVENT_MARTS
) -> dict[str, Step]:
    """Return one step per mart that refreshes it from the lake's silver tables.

    Daily tables can be limited to the days affected by this run's silver step. Other tables are always
    rebuilt, since a single late event can change a cohort or add a conversion to an old assignment.
    """
    lake = run.lake
    get_events = _memoize(partial(lake.current, EVENTS))
    get_event_count = _memoize(lambda: count_all(get_events())[0])
    get_affected_days = _memoize(partial(days_touched_by, lake, EVENTS, run.number))
    get_affected_events = _memoize(
        lambda: lake.silver(EVENTS).read_days(get_affected_days())
    )

    def refresh(mart: Mart) -> StepResult:
        if touched_days_only and mart.day and mart.table(lake).exists():
            output_count = restate(
                lake, mart, get_affected_events(), get_affected_days()
            )
            return StepResult(
                get_event_count(), output_count, "Restated the touched days"
            )
        output_count = publish(lake, mart, mart.build(get_events(), lake.current))
        return StepResult(get_event_count(), output_count, "Built from all events")

    return {mart.name: partial(refresh, mart) for mart in marts}


def backfill_steps(
    lake: Lake, facts: DataFrame, read_current: CurrentRowsReader, marts: Iterable[Mart]
) -> dict[str, Step]:
    """Return one backfill step per mart. Silver rows need not be persisted, and facts are counted in the same pass."""

    def backfill(mart: Mart) -> StepResult:
        observed_facts, get_fact_count = observe_aggregate(facts)
        output_count = publish(lake, mart, mart.build(observed_facts, read_current))
        return StepResult(get_fact_count(), output_count, "Built from raw history")

    return {mart.name: partial(backfill, mart) for mart in marts}


def _memoize[T](compute: Callable[[], T]) -> Callable[[], T]:
    """Return a thread-safe getter that calls ``compute`` on first use and caches the result."""
    lock, cached_compute = Lock(), cache(compute)

    def get_value() -> T:
        with lock:
            return cached_compute()

    return get_value
