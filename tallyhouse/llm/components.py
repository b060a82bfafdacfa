"""Connected components of a graph with 64-bit node IDs, computed entirely on the executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import configure_workers, required_partitions
from tallyhouse.session import materialize_as_parquet

STAR_EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 500_000


def find_component_roots(
    edges: DataFrame, task_links: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each node to its root, the smallest node in its connected component. Roots have no row of their own.

    Input edges point from a ``node`` to a smaller ``root``. Each iteration assigns about ``task_links`` edges per
    task, partitioning by the larger endpoint to limit skew from high-degree nodes. Each task contracts its edges
    into stars, and pointer jumping then attaches each star to its root's parent. Every iteration is materialized.
    """
    configure_workers(edges.sparkSession)
    edges = materialize_as_parquet(edges)
    while (
        n_partitions := required_partitions(
            edges.count(), min(task_links, EDGES_PER_TASK)
        )
    ) > 1:
        stars = materialize_as_parquet(
            edges.repartition(n_partitions, "node").mapInArrow(
                _contract_batches, STAR_EDGE_SCHEMA
            )
        )
        parents = stars.groupBy("node").agg(
            F.min("root").alias("parent"), F.count("*").alias("n_parents")
        )
        parents = materialize_as_parquet(parents)
        with_parents = stars.join(
            parents.selectExpr("node AS root", "parent"), "root", "left"
        )
        if (
            parents.filter("n_parents > 1").isEmpty()
            and with_parents.filter("parent IS NOT NULL").isEmpty()
        ):
            return stars
        edges = materialize_as_parquet(
            with_parents.selectExpr("node", "coalesce(parent, root) AS root")
        )
    return materialize_as_parquet(
        edges.coalesce(1).mapInArrow(_contract_batches, STAR_EDGE_SCHEMA)
    )


def contract_edges(edge_blocks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract ``(2, n)`` edge arrays into stars of the same connectivity, about ``EDGES_PER_TASK`` edges at a time."""
    buffer, n_edges = [], 0
    for block in edge_blocks:
        if block.size:
            buffer.append(block)
            n_edges += block.shape[1]
        if n_edges > EDGES_PER_TASK:
            yield _build_star_edges(np.concatenate(buffer, axis=1))
            buffer, n_edges = [], 0
    if buffer:
        yield _build_star_edges(np.concatenate(buffer, axis=1))


def _contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_edges(
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    )


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
    is_child = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_child], "root": nodes[roots[is_child]]})
