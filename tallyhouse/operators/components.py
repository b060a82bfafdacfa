"""Connected components by iterative graph contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import observe_aggregate
from tallyhouse.operators.skew import make_lookup_join
from tallyhouse.session import materialize_as_parquet, create_local_df


def connected_components(edges: DataFrame, max_driver_edges: int = 1_000) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with a representative node of its ``component``.

    Each iteration merges nodes with a neighbour and drops the resulting self-loops. The graph shrinks by a
    constant factor on average, so even a long chain takes O(log n) iterations, each cheaper than the last.
    Every iteration is materialized, which truncates the query plan and survives executor loss.
    Once at most ``max_driver_edges`` edges remain, they are resolved in memory on the driver.

    Node ids are strings. Nodes that only have a self-loop are omitted.
    """
    mappings = []
    edges, edge_count = _deduplicate_edges(edges)
    while edge_count > max_driver_edges or not mappings:
        mapping = materialize_as_parquet(_merge_neighbours(edges, seed=len(mappings)))
        with_component = make_lookup_join(mapping, "node", "degree")
        partly_relabelled = with_component(edges.toDF("node", "other")).selectExpr(
            "component AS a", "other AS node"
        )
        edges, edge_count = _deduplicate_edges(
            with_component(partly_relabelled).selectExpr("a", "component AS b")
        )
        mappings.append(mapping.select("node", "component"))

    labels = _resolve_on_driver(edges)
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = joined.selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicates, and return the materialized edges and their count."""
    unique, get_count = observe_aggregate(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    return materialize_as_parquet(unique), get_count()


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-ranked neighbour by seeded hash, or to that neighbour's own pick.

    Taking the lower-ranked of the two gives mutual picks the same label and contracts a star in one iteration.
    Both sides of the join are plain scans, so AQE can split the skewed partitions caused by high-degree nodes.
    """

    def build_sort_key(node_column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_column).alias("rank"),
            F.col(node_column).alias("id"),
        )

    min_neighbours = materialize_as_parquet(
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(
            F.min(build_sort_key("neighbour"))["id"].alias("pick"),
            F.count("*").alias("degree"),
        )
    )
    joined = min_neighbours.join(
        min_neighbours.selectExpr("node AS pick", "pick AS next_pick"), "pick"
    )
    return joined.select(
        "node",
        F.least(build_sort_key("pick"), build_sort_key("next_pick"))["id"].alias(
            "component"
        ),
        "degree",
    )


def _resolve_on_driver(edges: DataFrame) -> DataFrame:
    parents: dict[str, str] = {}

    def find_root(node: str) -> str:
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for a, b in edges.collect():
        parents[find_root(a)] = find_root(b)
    labels = [{"node": node, "component": find_root(node)} for node in parents]
    return create_local_df(edges.sparkSession, labels, "node string, component string")
