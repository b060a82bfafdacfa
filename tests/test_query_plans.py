"""Test the physical plan properties that determine whether queries scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tallyhouse.__main__ import discover_entry_points
from tallyhouse.sources.landing import Landing
from tallyhouse.usage.queries import daily_activity

ANALYTICS_QUERIES = {
    name: query
    for name, query in discover_entry_points().items()
    if query.__module__.split(".")[1]
    in ("operators", "quality", "usage", "revenue", "experiments", "support")
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(ANALYTICS_QUERIES))
def test_no_cross_joins_python_udfs_or_unpartitioned_windows(
    spark, awkward, monkeypatch, name
):
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df: df)
    plan = get_executed_plan(ANALYTICS_QUERIES[name](spark, awkward))
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)
    assert not re.search(r"Window .*\n(.* Sort .*\n)?.* Exchange SinglePartition", plan)


def test_current_rows_are_pruned_and_deduplicated_before_the_shuffle(spark, awkward):
    pre_shuffle_plan = get_executed_plan(daily_activity(spark, awkward)).split(
        "Exchange hashpartitioning(event_id"
    )[1]
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)
    assert "project_id" not in pre_shuffle_plan


@pytest.mark.parametrize(
    "name", ["csv_drop_scan", "ingest_lineage", "keyed_upsert", "quality_report"]
)
def test_loading_and_publishing_avoid_python_udfs_on_remote_storage(
    spark, awkward, tmp_path, monkeypatch, name
):
    def capture_plans(write_method):
        def write(self, *args, **kwargs):
            plans.append(get_executed_plan(self._df))
            return write_method(self, *args, **kwargs)

        return write

    plans, mount_table = [], name.replace("_", "-")
    spark.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./all", tmp_path.as_uri()
    )
    monkeypatch.setattr(
        Landing,
        "scratch",
        lambda session: Landing(session, f"viewfs://{mount_table}/all/landing"),
    )
    for method in ("parquet", "text"):
        monkeypatch.setattr(
            DataFrameWriter, method, capture_plans(getattr(DataFrameWriter, method))
        )
    discover_entry_points()[name](spark, awkward)
    assert plans
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython", "".join(plans)
    )
