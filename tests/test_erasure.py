"""Tests for user erasure with up-to-date and stale silver tables. All records are synthetic."""

from pathlib import Path

import pytest

from tallyhouse.feeds import EVENTS
from tallyhouse.operators import skew
from tallyhouse.plans import bronze, silver
from tallyhouse.plans.audit import Run
from tallyhouse.plans.erasure import erase_users
from tallyhouse.support.keywords import KeywordClassifier
from tests.rows import make_event, make_df, raw, tuples


@pytest.mark.parametrize(
    "behind, broadcast_bytes", [(False, 0), (True, skew.BROADCAST_BYTES)]
)
def test_erasure_rewrites_only_affected_partitions_unless_silver_is_stale(
    spark, lake, monkeypatch, behind, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    events = [
        make_event("apart", "2026-03-01T12:00:00Z"),
        make_event("corrected", "2026-03-02T12:00:00Z"),
        make_event("corrected", "2026-03-03T12:00:00Z", user="Gone", batch_id="b"),
        make_event("beside", "2026-03-04T12:00:00Z"),
        make_event("own", "2026-03-04T12:00:00Z", user="gone"),
        make_event("own", "2026-03-04T12:00:00Z", user=" "),
        make_event("ownerless", "2026-03-04T12:00:00Z", user=None),
        make_event(None, "2026-03-04T12:00:00Z", user=None),
    ]
    bronze.load(lake, EVENTS, raw(spark, EVENTS, *events))
    run = Run.start(lake)
    run.stage(silver.steps(run, lake, feeds=[EVENTS]))
    if behind:
        bronze.load(
            lake,
            EVENTS,
            raw(
                spark,
                EVENTS,
                make_event("waiting", "2026-03-05T12:00:00Z", batch_id="c"),
            ),
        )
    (unaffected_file,) = Path(lake.silver(EVENTS).path).glob("*=2026-03-01/*.parquet")

    erase_users(lake, make_df(spark, "user_id string", ("gone",)), KeywordClassifier())

    expected = [("apart", "a"), ("beside", "a"), ("corrected", "a")] + [
        ("waiting", "c")
    ] * behind
    assert tuples(lake.current(EVENTS), "event_id", "_batch_id") == expected
    assert tuples(lake.quarantine(EVENTS).read(), "event_id") == [
        (None,),
        ("ownerless",),
    ]
    assert unaffected_file.exists() != behind
