"""Test rewriting date partitions when rows are replaced or removed."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import skew
from tallyhouse.sources import table as tables
from tests.costs import measure_job_metrics
from tests.rows import tuples


def make_versioned_df(spark, start: int, end: int, version: int):
    return spark.range(start, end).selectExpr(
        "id", "DATE '2026-03-02' AS due", f"{version} AS version"
    )


@pytest.fixture
def table(spark, tmp_path) -> tables.DatedTable:
    dated_table = tables.DatedTable(
        spark,
        str(tmp_path),
        "id bigint, due date, version int",
        keys=("id",),
        dated_by="due",
    )
    dated_table.append(make_versioned_df(spark, 0, 5_000, 1))
    return dated_table


@pytest.mark.parametrize("broadcast_bytes", [0, skew.BROADCAST_BYTES])
def test_unchanged_rows_are_not_shuffled(spark, table, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    changes = table.changes(make_versioned_df(spark, 0, 10, 2), F.lit(True))
    assert measure_job_metrics(spark, lambda: table.apply(changes)).shuffled_rows < 100
    assert tuples(table.read().groupBy("version").count()) == [(1, 4_990), (2, 10)]


def test_partition_with_too_many_files_is_compacted(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "FILES_PER_PERIOD", 1)
    table.append(make_versioned_df(spark, 5_000, 5_010, 1))
    table.apply(table.changes(make_versioned_df(spark, 0, 10, 2), F.lit(True)))
    assert len(list(Path(table.path).rglob("*.parquet"))) == 1
    assert tuples(table.read().groupBy("version").count()) == [(1, 5_000), (2, 10)]


def test_daily_partitions_are_written_without_buffering(spark, tmp_path):
    schema = "id bigint, due timestamp"
    daily_table = tables.DatedTable(
        spark, str(tmp_path), schema, keys=("id",), dated_by="due", grain="day"
    )
    df = spark.range(3_000).selectExpr(
        "id", "timestamp_seconds(id % 3 * 86400 + id) AS due"
    )
    assert (
        measure_job_metrics(spark, lambda: daily_table.overwrite(df)).task_memory == 0
    )
    assert tuples(daily_table.read()) == tuples(df)
    assert len(list(tmp_path.rglob("*.parquet"))) == 3
