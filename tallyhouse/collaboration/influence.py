"""PageRank on the bipartite user-project graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import observe_aggregate, union_by_name
from tallyhouse.operators.skew import HOT_ROWS, make_lookup_join
from tallyhouse.session import materialize


def compute_influence_scores(
    memberships: DataFrame,
    damping: float = 0.85,
    tolerance: float = 5e-4,
    shard_size: int = HOT_ROWS,
) -> DataFrame:
    """Return each user's project count and PageRank score, solving ``score = 1 - damping + damping * inflow``.

    Users distribute their score evenly across their projects, and each project redistributes its total evenly
    across its members. The relative error of every score is within ``tolerance``: it is bounded by the maximum
    absolute residual divided by ``1 - damping``.

    The system's eigenvalues are real and lie between ``1 - damping`` and 1, so Chebyshev iteration (Saad,
    Iterative Methods for Sparse Linear Systems, 12.3) converges in far fewer passes than power iteration.
    Only shared projects are iterated over: a single-member project returns its contribution unchanged, and a
    user with no shared projects scores 1.
    """
    shared_projects = materialize(
        memberships.groupBy("project_id")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    shared_memberships = make_lookup_join(
        shared_projects, "project_id", "members", shard_size
    )(memberships)
    users = materialize(
        union_by_name([memberships, shared_memberships.select("user_id", "members")])
        .groupBy("user_id")
        .agg(
            F.count("project_id").alias("projects"), F.count("members").alias("shared")
        )
    )
    collaborators = users.filter("shared > 0")
    edges = materialize(
        make_lookup_join(collaborators, "user_id", "shared", shard_size)(
            shared_memberships
        )
    )
    to_projects = _ShardedEdges(edges, "user_id", "shared", "project_id", shard_size)
    to_users = _ShardedEdges(edges, "project_id", "members", "user_id", shard_size)

    center, radius = 1 - damping / 2, damping / 2
    step, rho = F.col("step"), F.col("rho")
    inflow = F.col("amount") + step * (1 - F.col("shared") / F.col("projects"))
    residual = F.col("residual") - step + damping * inflow
    next_rho = F.coalesce(1 / (2 * center / radius - rho), F.lit(radius / center))
    updates = {
        "score": F.col("score") + step,
        "residual": residual,
        "step": F.coalesce(
            next_rho * (rho * step + 2 * residual / radius), residual / center
        ),
        "rho": next_rho,
    }
    total_amount = F.sum("amount").alias("amount")
    state_aggs = [F.max(name).alias(name) for name in ("projects", "shared", *updates)]

    # The first step moves the score from 0 to the initial guess of 1, which yields the initial residual.
    state = collaborators.selectExpr(
        "*",
        "0D AS score",
        f"{1 - damping}D AS residual",
        "1D AS step",
        "double(NULL) AS rho",
    )
    error_bound = 1.0
    try:
        while error_bound > tolerance:
            user_contribs = to_projects.send(state, "step / projects")
            project_totals = user_contribs.groupBy("project_id").agg(
                total_amount, F.expr("count(*) AS members")
            )
            project_contribs = to_users.send(project_totals, "amount / members")
            user_totals = (
                union_by_name([state, project_contribs])
                .groupBy("user_id")
                .agg(total_amount, *state_aggs)
            )
            state, get_max_residual = observe_aggregate(
                user_totals.withColumns(updates).drop("amount"),
                "coalesce(max(abs(residual)), 0)",
            )
            state = materialize(state)
            error_bound = get_max_residual() / (1 - damping)
    finally:
        to_projects.release()
        to_users.release()
    isolated_users = users.filter("shared = 0").selectExpr(
        "user_id", "projects", "1D AS score"
    )
    return state.select(*isolated_users.columns).union(isolated_users)


class _ShardedEdges:
    """Directed edges, partitioned by source and cached so that each iteration shuffles only the node amounts.

    To handle skew, a source whose ``degree`` exceeds ``shard_size`` has its edges salted into shards of about that
    size. A project shared by a third of all users, for example, is spread across the cluster.
    """

    def __init__(
        self, edges: DataFrame, source: str, degree: str, target: str, shard_size: int
    ) -> None:
        self._shards = F.ceil(F.col(degree) / shard_size)
        self._is_sharded = not edges.filter(self._shards > 1).isEmpty()
        self._keys = [source, "shard"] if self._is_sharded else [source]
        sharded_edges = edges.withColumn(
            "shard", F.pmod(F.xxhash64(target), self._shards)
        )
        partitioned_edges = sharded_edges.select(*self._keys, target).repartition(
            *self._keys
        )
        self._edges = partitioned_edges.sortWithinPartitions(*self._keys).persist()

    def send(self, sources: DataFrame, amount_expr: str) -> DataFrame:
        """Return one row per edge with its target and ``amount_expr`` evaluated on its source node."""
        if self._is_sharded:
            sources = sources.withColumn(
                "shard", F.explode(F.sequence(F.lit(0), self._shards - 1))
            )
        amounts = sources.selectExpr(*self._keys, f"{amount_expr} AS amount")
        return self._edges.join(amounts.hint("merge"), self._keys).drop(*self._keys)

    def release(self) -> None:
        self._edges.unpersist()
