"""Pack documents into training sequences of several allowed lengths, using best-fit decreasing bin packing."""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import dealt, required_partitions, apply_to_groups
from tallyhouse.session import materialize_as_parquet

# Training cost by sequence length, in tokens: fixed overhead, a linear per-token term and a quadratic attention term.
DEFAULT_COSTS = {
    length: 128 + length + length**2 / 32768 for length in (512, 1024, 2048, 4096, 8192)
}
PIECE_WEIGHT = 16


def pack(
    docs: DataFrame,
    tokens_col: str = "token_ids",
    costs: Mapping[int, float] = DEFAULT_COSTS,
    shard_tokens: int = 2**22,
) -> DataFrame:
    """Pack all tokens into sequences whose ``capacity`` is a key of ``costs``, aiming for a low total cost.

    ``tokens_col`` names a column of token ids, or of token counts to compute only the packing plan. Documents are
    split only if they exceed the largest capacity. Returns one row per chunk, grouped by sequence and in order:
    ``doc_id``, its ``start`` in the document, ``n_tokens``, ``token_ids`` if given, ``sequence_id``, ``capacity`` and
    its ``position`` in the sequence. Chunks are hashed into shards of about ``shard_tokens`` that are packed
    independently, so the result doesn't depend on input partitioning and a large source or document doesn't cause skew.

    A row with null or no tokens produces one empty chunk. Duplicate rows and null ids are packed like any others, and
    ties go to the smaller id. Other columns are ignored, and empty input produces empty output.
    """
    if not costs or min(costs) < 1:
        raise ValueError("Give at least one capacity, and only positive ones.")
    max_capacity = max(costs)
    has_ids = docs.select(tokens_col).dtypes[0][1].startswith("array")
    length = F.greatest(
        F.size("tokens") if has_ids else F.col("tokens"), F.lit(0)
    ).cast("long")
    pieces = materialize_as_parquet(
        docs.select("doc_id", F.col(tokens_col).alias("tokens"))
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    F.lit(0), F.greatest(length - 1, F.lit(0)), F.lit(max_capacity)
                )
            ),
        )
        .select(
            "doc_id",
            "start",
            F.least(length - F.col("start"), F.lit(max_capacity)).alias("n_tokens"),
            *[
                F.slice("tokens", F.col("start").cast("int") + 1, max_capacity).alias(
                    "token_ids"
                )
            ]
            * has_ids,
        )
    )
    n_shards = required_partitions(
        pieces.agg(F.sum(F.col("n_tokens") + PIECE_WEIGHT)).first()[0], shard_tokens
    )
    sharded = pieces.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "start", "n_tokens"), n_shards)
    )
    schema = f"{pieces.schema.toNullable().toDDL()}, sequence_id long, capacity long, position long"
    return apply_to_groups(
        dealt(sharded, "shard", n_groups=n_shards),
        partial(_pack_shard, costs=dict(costs)),
        schema,
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Assign each item to the tightest-fitting open bin. Returns item bins, item positions and bin capacities.

    A new bin gets the capacity with the lowest cost per token, counting only the remaining tokens that could fill it.
    Finally, each bin is downsized to the cheapest capacity that holds its contents.
    """
    open_bins: list[tuple[int, int]] = []
    loads, bins, positions, remaining = [], [], [], sum(sizes)
    for size in sizes:
        if (best_fit := bisect_left(open_bins, (size, 0))) < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit)
        else:
            candidates = [
                (cost / min(cap, max(remaining, 1)), cap)
                for cap, cost in costs.items()
                if cap >= size
            ]
            free_space = min(candidates)[1]
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        positions.append(loads[bin_id])
        loads[bin_id] += size
        remaining -= size
        insort(open_bins, (free_space - size, bin_id))
    return (
        bins,
        positions,
        [
            min((cost, cap) for cap, cost in costs.items() if cap >= load)[1]
            for load in loads
        ],
    )


def _pack_shard(pieces: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    pieces = pieces.sort_by(
        [("n_tokens", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
    )
    bins, positions, capacities = map(
        np.array, pack_best_fit(pieces["n_tokens"].to_pylist(), costs)
    )
    packed = (
        pieces.drop_columns("shard")
        .append_column("sequence_id", [pieces["shard"][0].as_py() << 32 | bins])
        .append_column("capacity", [capacities[bins]])
        .append_column("position", [positions])
    )
    return packed.take(np.argsort(bins, kind="stable"))
