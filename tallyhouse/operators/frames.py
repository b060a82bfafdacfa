"""Stacking frames, and measuring them with few or no extra jobs."""

from collections.abc import Callable, Iterable
from contextlib import suppress
from functools import cache, reduce
from threading import Thread
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

OBSERVATION_WAIT_SECONDS = 60


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of all frames, by column name. Columns that a frame lacks are null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def count_all(*frames: DataFrame) -> list[int]:
    """The row counts of several frames, from a single job."""
    places = union_by_name(
        rows.selectExpr(f"{place} AS place") for place, rows in enumerate(frames)
    )
    return compute_aggregate(
        places,
        f"array({', '.join(f'count_if(place = {place})' for place in range(len(frames)))})",
    )


def compute_aggregate(rows: DataFrame, aggregate: Column | str) -> Any:
    """An aggregate over all rows, without the shuffle and second job of ``agg``."""
    watched, value = observe_aggregate(rows, aggregate)
    watched.write.format("noop").save(mode="append")
    return value()


def observe_aggregate(
    rows: DataFrame, aggregate: Column | str = "count(*)"
) -> tuple[DataFrame, Callable[[], Any]]:
    """The same rows, and a function that tells the aggregate once an action has consumed them.

    An observation can get lost: adaptive execution drops branches that can't add to the result, and a busy
    application drops events. The aggregate is then computed by a job of its own.
    """
    observation, reported = Observation(), {}
    aggregate = F.expr(aggregate) if isinstance(aggregate, str) else aggregate

    def wait_for_report() -> None:
        with suppress(Py4JJavaError):
            reported.update(observation.get)

    @cache
    def value() -> Any:
        waiting = Thread(target=wait_for_report, daemon=True)
        waiting.start()
        waiting.join(OBSERVATION_WAIT_SECONDS)
        return reported["value"] if reported else rows.select(aggregate).first()[0]

    return rows.observe(observation, aggregate.alias("value")), value
