"""Cluster bootstrap confidence intervals. Workspaces are resampled because conversions within one are correlated."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCHEMA = """
    experiment_id string, variant string, assigned_users bigint, workspaces bigint,
    conversion_rate double, std_error double, ci_low double, ci_high double"""


def bootstrap_by_workspace(
    conversions: DataFrame,
    goal: str = "published",
    num_resamples: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Return each variant's conversion rate with its bootstrap standard error and 95% confidence interval.

    Workspaces with the same assigned and converted user counts are interchangeable, so Spark aggregates each
    variant to a histogram of those two counts, and a resample is one multinomial draw from it. This is the
    exact bootstrap, at a cost that scales with the number of distinct count pairs rather than workspaces.
    """

    def bootstrap_arm(arm_key: tuple[pa.Scalar, ...], histogram: pa.Table) -> pa.Table:
        experiment_id, variant = (part.as_py() for part in arm_key)
        histogram = histogram.sort_by(
            [("assigned", "ascending"), ("converted", "ascending")]
        )
        assigned, converted, counts = (
            histogram[name].to_numpy() for name in ("assigned", "converted", "count")
        )
        rng = np.random.default_rng(
            [seed, zlib.crc32(f"{experiment_id}/{variant}".encode())]
        )
        draws = (
            rng.multinomial(counts.sum(), counts / counts.sum())
            for _ in range(num_resamples)
        )
        rates = np.array([draw @ converted / (draw @ assigned) for draw in draws])
        row = {
            "experiment_id": experiment_id,
            "variant": variant,
            "assigned_users": counts @ assigned,
            "workspaces": counts.sum(),
            "conversion_rate": counts @ converted / (counts @ assigned),
            "std_error": rates.std(ddof=1),
            "ci_low": np.percentile(rates, 2.5),
            "ci_high": np.percentile(rates, 97.5),
        }
        return pa.Table.from_pylist([row])

    arm_columns = ["experiment_id", "variant"]
    return (
        conversions.groupBy(*arm_columns, "workspace_id")
        .agg(F.count("*").alias("assigned"), F.count_if(goal).alias("converted"))
        .groupBy(*arm_columns, "assigned", "converted")
        .count()
        .groupBy(*arm_columns)
        .applyInArrow(bootstrap_arm, _SCHEMA)
    )
