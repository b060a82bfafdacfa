"""Keeping joins even when one key holds much of the data."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.operators.frames import count_all
from tallyhouse.session import materialize

SALT = "_salt"
BROADCAST_BYTES = 64 * 2**20
HOT_ROWS = 50_000
SIEVE_WORDS = 2**20
HASHES_PER_TASK = 500_000
# A key of HOT_ROWS rows is in this sample about 100 times.
HOT_SAMPLE, HOT_IN_SAMPLE = 0.002, 10


def total_bytes(columns: Sequence[str], where: str = "true") -> Column:
    """An aggregate: roughly the memory that these columns of the matching rows take in a hash table; 0 without any."""
    as_text = F.concat_ws("", *(F.col(name).cast("string") for name in columns))
    return total(
        F.when(F.expr(where), F.octet_length(as_text) + 16 * (len(columns) + 2))
    )


def measure_bytes(rows: DataFrame) -> int:
    """The :func:`total_bytes` of whole rows. Runs a job."""
    return rows.agg(total_bytes(rows.columns)).first()[0]


def is_broadcastable(rows: DataFrame, size_in_bytes: int | None = None) -> bool:
    """Whether the rows may be broadcast. Their size is measured here, unless it is given."""
    return (
        measure_bytes(rows) if size_in_bytes is None else size_in_bytes
    ) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame, size_in_bytes: int | None = None) -> DataFrame:
    """Mark a join side for broadcast if it :func:`is_small`; otherwise the join shuffles."""
    return F.broadcast(rows) if is_broadcastable(rows, size_in_bytes) else rows


def build_bloom_splitter(
    keys: DataFrame,
) -> Callable[[DataFrame], tuple[DataFrame, DataFrame]]:
    """Split any rows, where they lie, into those that surely have none of the ``keys`` and those that may have one.

    The keys become a Bloom filter of at most ``SIEVE_WORDS`` rows, so any number of them can be broadcast. More keys
    only put more rows into the second part. Key columns must have the same names and types on both sides.
    """
    return _bloom_splitter_from_hashes(
        F.xxhash64(*keys.columns), keys.select(F.xxhash64(*keys.columns).alias("_hash"))
    )


def build_duplicate_key_splitter(
    keys: DataFrame,
) -> Callable[[DataFrame], tuple[DataFrame, DataFrame]]:
    """A :func:`sieve` of the keys that occur more than once. Only their hashes are shuffled to find them.

    Most keys occur once, so counting ahead of the shuffle would only fill a task's memory. All hashes are dealt into
    parts of about ``HASHES_PER_TASK`` and counted there. Hot keys would flood their part; a sample already proves
    that they repeat, so they skip the shuffle.
    """
    hashed = F.xxhash64(*keys.columns)
    hashes = keys.select(hashed.alias("_hash"))
    (size,) = count_all(keys)
    if size <= HASHES_PER_TASK:
        return _bloom_splitter_from_hashes(hashed, _frequent_hashes(hashes, 1))
    hot = materialize(
        _frequent_hashes(hashes.sample(HOT_SAMPLE, seed=0), HOT_IN_SAMPLE)
    )
    others = hashes.join(broadcast_if_small(hot), "_hash", "left_anti")
    dealt = others.repartition(math.ceil(size / HASHES_PER_TASK), "_hash")
    return _bloom_splitter_from_hashes(hashed, hot.union(_frequent_hashes(dealt, 1)))


def _frequent_hashes(hashes: DataFrame, times: int) -> DataFrame:
    return (
        hashes.groupBy("_hash").count().filter(F.col("count") > times).select("_hash")
    )


def _bloom_splitter_from_hashes(
    hashed: Column, members: DataFrame
) -> Callable[[DataFrame], tuple[DataFrame, DataFrame]]:
    def bits(value: Column) -> Column:
        first, second, third = (
            F.call_function("shiftleft", F.expr("1L"), _extract_six_bits(value, at))
            for at in (40, 46, 52)
        )
        return first.bitwiseOR(second).bitwiseOR(third)

    words = members.groupBy(F.pmod("_hash", SIEVE_WORDS).alias("_word"))
    words = F.broadcast(
        materialize(words.agg(F.bit_or(bits(F.col("_hash"))).alias("_bits")))
    )
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bits(hashed)) == bits(hashed)

    def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        marked = rows.join(words, F.pmod(hashed, SIEVE_WORDS) == F.col("_word"), "left")
        return marked.filter(~may_match).drop("_word", "_bits"), marked.filter(
            may_match
        ).drop("_word", "_bits")

    return split


def _extract_six_bits(value: Column, start: int) -> Column:
    return F.shiftright(value, start).bitwiseAND(63).cast("int")


def salted(
    facts: DataFrame, dimension: DataFrame, key: str, spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join with an extra key ``_salt``, which keeps one ``key``'s facts from meeting in one task.

    A small dimension is broadcast, and the facts stay where they are. Otherwise the facts of each hot key are split
    into parts of about ``HOT_ROWS``, and only those keys' rows of the dimension are repeated.
    """
    dimension = materialize(dimension)
    if is_broadcastable(dimension):
        return facts.withColumn(SALT, F.lit(0)), F.broadcast(
            dimension.withColumn(SALT, F.lit(0))
        )
    hot = (
        facts.groupBy(key)
        .agg(F.ceil(F.count("*") / HOT_ROWS).alias("_ways"))
        .filter("_ways > 1")
    )
    hot = broadcast_if_small(materialize(hot))
    ways = F.coalesce("_ways", F.lit(1))
    return (
        facts.join(hot, key, "left")
        .withColumn(SALT, F.pmod(F.xxhash64(spread_by), ways))
        .drop("_ways"),
        dimension.join(hot, key, "left")
        .withColumn(SALT, F.explode(F.sequence(F.lit(0), ways - 1)))
        .drop("_ways"),
    )


def make_lookup_join(
    per_key: DataFrame, key: str, size: str, hot_rows: int = HOT_ROWS
) -> Callable[[DataFrame], DataFrame]:
    """An inner join of any rows with ``per_key``: a stored frame with one row per key, and its ``size`` in rows.

    Hot keys are few, so their rows are matched by broadcast and stay where they are. Only the others shuffle.
    """
    hot = per_key.filter(F.col(size) > hot_rows)
    hot_bytes = measure_bytes(hot)
    hot = broadcast_if_small(hot, hot_bytes)

    def join(rows: DataFrame) -> DataFrame:
        if not hot_bytes:
            return rows.join(per_key, key)
        return (
            rows.join(hot, key, "left_anti")
            .join(per_key, key)
            .unionByName(rows.join(hot, key))
        )

    return join
