"""Tests for table write modes, including which data files they leave untouched."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import skew
from tallyhouse.session import new_scratch_path, get_shared_dir
from tallyhouse.sources.table import DatedTable, KeyedTable, Table, affected_days
from tests.rows import make_df, tuples


def files(table: Table, partition_prefix: str) -> set[Path]:
    return set(Path(table.path).glob(f"*={partition_prefix}*/*.parquet"))


def test_missing_table_reads_as_empty_and_empty_append_is_noop(spark, tmp_path):
    table = Table(spark, str(tmp_path / "log"), "id bigint, note string")
    assert table.read().dtypes == [("id", "bigint"), ("note", "string")]
    entry_df = make_df(spark, "note string, id int", ("first", 1))
    for df in (entry_df, table.empty(), entry_df):
        table.append(df)
        table.create_if_absent()
    assert tuples(table.read()) == [(1, "first")] * 2


def test_replace_partitions_preserves_other_partitions(spark, tmp_path):
    schema = "n int, part string"
    table = Table(spark, str(tmp_path / "table"), schema, partition_by="part")
    table.overwrite(make_df(spark, schema, (1, "007"), (2, "b"), (3, "../c")))
    untouched_files = files(table, "007")
    table.replace_partitions(
        make_df(spark, schema, (4, "b")), including=["b", "../c", "never written"]
    )
    assert tuples(table.read()) == [(1, "007"), (4, "b")]
    assert files(table, "007") == untouched_files


def test_upsert_creates_table_is_idempotent_and_preserves_other_buckets(
    spark, tmp_path
):
    schema = "id int, value string"
    table = KeyedTable(
        spark, str(tmp_path / "table"), schema, keys=("id",), buckets=101
    )
    table.upsert(make_df(spark, schema, (1, "a"), (2, "b")))
    initial_files = files(table, "")
    for _ in range(2):
        table.upsert(make_df(spark, schema, (2, None), (3, "c")))
    with pytest.raises(ValueError, match="repeat a key"):
        table.upsert(make_df(spark, schema, (4, "d"), (4, "e")))
    assert tuples(table.read()) == [(1, "a"), (2, None), (3, "c")]
    assert len(initial_files & files(table, "")) == 1


def test_overwrite_writes_one_file_per_partition_and_inserts_do_not_rewrite_it(
    spark, tmp_path
):
    table = DatedTable(
        spark,
        str(tmp_path / "t"),
        "id bigint, due date",
        keys=("id",),
        dated_by="due",
        grain="day",
    )
    table.overwrite(
        spark.range(0, 300, 1, 32).selectExpr(
            "id", "make_date(2026, 3, id % 3 + 1) AS due"
        )
    )
    day1_files, day2_files, day3_files = (
        files(table, f"2026-03-0{day}") for day in "123"
    )
    assert len(day1_files) == len(day2_files) == len(day3_files) == 1
    table.apply(
        table.changes(
            spark.range(1).selectExpr("id", "DATE '2026-03-02' AS due"), F.lit(True)
        )
    )
    assert not day1_files & files(table, "")
    assert day2_files < files(table, "2026-03-02")
    assert day3_files == files(table, "2026-03-03")
    assert tuples(table.read().groupBy("due").count(), "count") == [
        (99,),
        (100,),
        (101,),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, skew.BROADCAST_BYTES])
def test_merge_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)

    def make_dated_df(*rows):
        return make_df(spark, "id int, due string, version int", *rows).withColumn(
            "due", F.to_date("due")
        )

    table = DatedTable(
        spark,
        str(tmp_path / "t"),
        "id int, due date, version int",
        keys=("id",),
        dated_by="due",
    )
    table.overwrite(
        make_dated_df(
            (1, "2026-01-05", 5),
            (2, "2026-02-05", 1),
            (3, "2026-03-05", 1),
            (4, "2026-03-06", 9),
        )
    )
    january_files = files(table, "2026-01")

    updates_df = make_dated_df(
        (1, "2026-01-06", 4), (2, "2026-04-01", 2), (5, "2026-04-02", 1)
    )
    is_newer = F.expr("new.version > old.version")
    keys_df = make_df(spark, "id int", *zip([1, 2, 4, 4, 5, None]))
    changes = table.changes(
        updates_df, is_newer, retract=F.expr("old.version = 9"), keys_at_stake=keys_df
    )
    table.apply(changes)

    due_by_id = dict(tuples(table.read(), "id", "due"))
    assert due_by_id == {
        1: "2026-01-05",
        2: "2026-04-01",
        3: "2026-03-05",
        5: "2026-04-02",
    }
    assert tuples(affected_days(changes)) == [
        ("2026-02-05",),
        ("2026-03-06",),
        ("2026-04-01",),
        ("2026-04-02",),
    ]
    assert tuples(
        table.read_days([row.day for row in affected_days(changes).collect()]), "id"
    ) == [(2,), (5,)]
    assert files(table, "2026-01") == january_files


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "lake").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))
