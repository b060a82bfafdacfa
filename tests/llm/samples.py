"""Small test corpora. All texts, names, addresses and numbers are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo yu zé ñá öl".split()
)

# Nulls, empty and blank texts, a duplicate row, an ID with two texts, and one- to four-byte UTF-8 characters.
EDGE_CASE_ROWS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\r\n\n"),
    (-2, "Twice the same row, with enough words in it to fill more than fifty bytes."),
    (-2, "Twice the same row, with enough words in it to fill more than fifty bytes."),
    (-1, "one id"),
    (-1, "two texts \x00 ÄÖ 語 😀"),
    (
        None,
        "Twice the same row, with enough words in it to fill more than fifty bytes.",
    ),
    (None, None),
]


def words(rng: random.Random, count: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)
    )


def documents(
    spark: SparkSession, rows: list[tuple], **constant_columns: object
) -> DataFrame:
    """Build a three-partition DataFrame of (doc_id, text) rows, with a constant column per keyword argument."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **{
            name: pa.repeat(value, len(rows))
            for name, value in constant_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def sorted_rows(rows: DataFrame | list) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
