"""Line-level deduplication: drop lines shared by many documents, such as menus, cookie notices and licence lines.

Lines are counted by their 128-bit hashes. The counts are stored in shards of flat arrays indexed by a minimal perfect
hash, and then looked up for each document. Individual lines are shuffled and joined only as hashes, never as text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyhouse.llm import perfect_hash
from tallyhouse.llm.perfect_hash import CountTable
from tallyhouse.llm.tasks import (
    make_batch_udf,
    configure_workers,
    required_partitions,
    apply_to_cogroups,
    expand_struct,
)
from tallyhouse.operators.frames import observe_aggregate
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.session import materialize_as_parquet

BYTES_PER_LINE = 13
PROBE_SCHEMA = "row long, high long, low long"
CLEANED_SCHEMA = "text string, n_lines long, n_dropped long"


@dataclass(frozen=True)
class LineIndex:
    """Document frequency of each line. A shard is stored as one row of arrays plus its replication factor, ``ways``."""

    shards: DataFrame
    n_shards: int
    n_lines: int


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    shard_lines: int = 2**19,
    broadcast_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Drop ``text`` lines found in at least ``min_documents`` documents, and add ``n_lines`` and ``n_dropped``.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z. Blank lines are
    always kept. An index of up to ``broadcast_bytes`` is broadcast to avoid shuffling the documents. For a larger
    index, line hashes are shuffled to its shards instead; the result is the same.

    Null or empty text counts as one empty line and is returned as an empty string; long texts are not truncated.
    Every row counts as a document, including duplicates and regardless of id. Other columns pass through, and empty
    input produces empty output.
    """
    index = build_line_index(docs, min(min_documents, 2), shard_lines)
    if index.n_lines * BYTES_PER_LINE <= broadcast_bytes:
        return _drop_lines_by_broadcast(docs, index, min_documents)
    return _drop_lines_by_shuffle(docs, index, min_documents)


def build_line_index(
    docs: DataFrame, min_count: int = 2, shard_lines: int = 2**19
) -> LineIndex:
    """Build a sharded index of each line's document frequency.

    By default, lines found in only one document are omitted to save space, since their absence implies their count.
    """
    configure_workers(docs.sparkSession)
    counts = (
        _build_probes(docs.selectExpr("0L AS row", "text"))
        .groupBy("high", "low")
        .count()
    )
    counts, get_unindexed_count = observe_aggregate(
        counts, f"sum(if(count < {min_count}, count, 0))"
    )
    indexed_counts = materialize_as_parquet(counts.filter(F.col("count") >= min_count))
    n_lines = indexed_counts.count()
    n_shards = required_partitions(n_lines, shard_lines)
    misses_per_shard = required_partitions(get_unindexed_count(), n_shards)

    def build_shard(lines: pa.Table) -> pa.Table:
        line_counts = lines["count"].to_numpy()
        n_replicas = required_partitions(
            int(line_counts.sum()) + misses_per_shard, 2 * shard_lines
        )
        table = CountTable.build(_keys(lines), line_counts)
        return pa.table(
            {"shard": lines["shard"][:1], "ways": [n_replicas], **table.to_row()}
        )

    by_shard = indexed_counts.withColumn("shard", F.pmod("high", n_shards)).groupBy(
        "shard"
    )
    shards = by_shard.applyInArrow(
        build_shard, f"shard long, ways long, {perfect_hash.COUNT_TABLE_SCHEMA}"
    )
    return LineIndex(materialize_as_parquet(shards), n_shards, n_lines)


class _LineBatch:
    """A batch of texts split into lines, with a hash key (two 64-bit integers) for each non-blank line."""

    def __init__(self, texts: pa.Array):
        self.of_text = [
            (text or b"").split(b"\n") for text in texts.cast(pa.binary()).to_pylist()
        ]
        self.counts = np.array([len(lines) for lines in self.of_text], np.int64)
        trimmed = [line.strip() for lines in self.of_text for line in lines]
        self.keyed = np.flatnonzero([bool(line) for line in trimmed])
        digests = b"".join(xxh3_128_digest(line.lower()) for line in trimmed if line)
        self.keys = np.frombuffer(digests, "<u8").reshape(-1, 2)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)[self.keyed]

    def without(self, is_common: np.ndarray) -> pa.StructArray:
        """Drop the lines flagged by the per-key ``is_common`` mask and return ``CLEANED_SCHEMA`` structs."""
        keep_mask = np.ones(self.counts.sum(), bool)
        keep_mask[self.keyed[is_common]] = False
        keep_flags = iter(keep_mask.tolist())
        texts = [
            b"\n".join(compress(lines, islice(keep_flags, len(lines))))
            for lines in self.of_text
        ]
        columns = [
            pa.array(texts, pa.string()),
            self.counts,
            np.bincount(self.rows[is_common], minlength=len(texts)),
        ]
        return pa.StructArray.from_arrays(columns, ["text", "n_lines", "n_dropped"])


def _drop_lines_by_broadcast(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    shards = index.shards.toArrow()
    tables = {
        shard: CountTable.from_row(shards.slice(row, 1))
        for row, shard in enumerate(shards["shard"].to_pylist())
    }
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(tables)
    clean = partial(
        _drop_lines_by_count,
        tables=broadcast_tables,
        n_shards=index.n_shards,
        min_documents=min_documents,
    )
    return expand_struct(
        docs, make_batch_udf(docs.sparkSession, clean, CLEANED_SCHEMA)("text")
    )


def _drop_lines_by_count(
    texts: pa.Array, tables: Broadcast, n_shards: int, min_documents: int
) -> pa.Array:
    lines = _LineBatch(texts)
    shard_ids = lines.keys[:, 0].astype(np.int64) % n_shards
    counts = np.zeros(len(lines.keys), np.int32)
    for shard, table in tables.value.items():
        key_indices = np.flatnonzero(shard_ids == shard)
        counts[key_indices] = table.probe(lines.keys[key_indices])
    return lines.without(counts >= min_documents)


def _drop_lines_by_shuffle(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Drop common lines by shuffling line hashes to the index shards, replicating hot shards to reduce skew.

    Matches identify lines by key, so collisions on the ``row`` hash are safe.
    """
    key_columns = [name for name in ("doc_id", "text") if name in docs.columns]
    rows = docs.select(
        F.xxhash64(*key_columns).alias("row"), F.struct("*").alias("doc")
    )
    probes = (
        _build_probes(rows.select("row", "doc.text"))
        .withColumn("shard", F.pmod("high", index.n_shards))
        .join(broadcast_if_small(index.shards.select("shard", "ways")), "shard")
        .selectExpr(
            "shard AS probed_shard",
            "pmod(row, ways) AS probed_way",
            "row",
            "high",
            "low",
        )
    )
    replicas = index.shards.withColumn("way", F.expr("explode(sequence(0L, ways - 1))"))

    def probe_shard(shard_probes: pa.Table, shard: pa.Table) -> pa.Table:
        counts = CountTable.from_row(shard).probe(_keys(shard_probes))
        return shard_probes.select(["row", "high", "low"]).filter(
            counts >= min_documents
        )

    hits = apply_to_cogroups(
        probes.groupBy("probed_shard", "probed_way"),
        replicas.groupBy("shard", "way"),
        probe_shard,
        PROBE_SCHEMA,
    )
    common = materialize_as_parquet(
        hits.groupBy("row").agg(F.collect_set(F.array("high", "low")).alias("common"))
    )
    cleaned = F.col("doc").withField(
        "text", F.arrow_udf(_drop_lines_by_key, CLEANED_SCHEMA)("doc.text", "common")
    )
    return expand_struct(
        rows.join(common, "row", "left").select(cleaned.alias("doc")).select("doc.*"),
        F.col("text"),
    )


def _drop_lines_by_key(texts: pa.Array, common: pa.Array) -> pa.Array:
    lines = _LineBatch(texts)
    common_keys = {tuple(key) for keys in common.to_pylist() for key in keys or ()}
    return lines.without(
        np.array(
            [tuple(key) in common_keys for key in lines.keys.view(np.int64).tolist()],
            bool,
        )
    )


def _build_probes(texts: DataFrame) -> DataFrame:
    """Return the distinct line keys of each ``text``, paired with its ``row``."""

    def extract_distinct_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = _LineBatch(batch["text"])
            high, low = lines.keys.view(np.int64).T
            probes = pa.table({"row": lines.rows, "high": high, "low": low})
            probes = probes.group_by(probes.column_names, use_threads=False).aggregate(
                []
            )
            yield from probes.set_column(
                0, "row", batch["row"].take(probes["row"])
            ).to_batches()

    return texts.mapInArrow(extract_distinct_keys, PROBE_SCHEMA)


def _keys(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()]).view(
        np.uint64
    )
