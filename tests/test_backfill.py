"""Tests for the rule-change backfill diff. All records are synthetic."""

from tallyhouse.feeds import EVENTS
from tallyhouse.plans import queries
from tests import awkward_data
from tests.costs import measure_job_metrics
from tests.rows import make_event, tuples


def test_backfill_compares_only_events_affected_by_rule_change(spark, tmp_path):
    events = [
        make_event(
            f"E{n}", "2026-03-02T12:00:00Z", event_value="1", batch_id="1", line_no=n
        )
        for n in range(1_000)
    ]
    events[7]["event_value"] = None
    changes_df = queries.rule_change_backfill(
        spark, awkward_data.write({EVENTS.name: events}, tmp_path)
    )
    assert measure_job_metrics(spark, changes_df.collect).shuffled_rows < 10
    assert tuples(changes_df, "event_id", "change") == [("E7", "removed")]
