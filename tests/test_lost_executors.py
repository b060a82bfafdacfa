"""Test that query results are unaffected by executor loss."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tallyhouse.__main__ import discover_entry_points
from tests.comparison import assert_same_rows


def simulate_executor_loss(spark) -> None:
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name",
    ["collaborator_influence", "collaboration_groups", "ticket_activity_context"],
)
def test_executor_loss_after_each_checkpoint_does_not_change_results(
    spark, awkward, monkeypatch, name
):
    query = discover_entry_points()[name]
    checkpoint = DataFrame.checkpoint

    def checkpoint_with_executor_loss(df: DataFrame) -> DataFrame:
        checkpointed_df = checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    expected = query(spark, awkward).toArrow()
    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_with_executor_loss)
    assert_same_rows(query(spark, awkward), expected)
