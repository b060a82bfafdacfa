"""Tests comparing collaboration graph results with set-based connected components and a dense linear solve."""

import numpy as np
import pandas as pd
import pytest

from tallyhouse.collaboration.influence import compute_influence_scores
from tests.comparison import expected_result
from tests.rows import make_df, tuples


def load_memberships(folder: str) -> pd.DataFrame:
    return (
        expected_result("silver_app_events", folder)
        .to_pandas()[["user_id", "project_id"]]
        .dropna()
        .drop_duplicates()
    )


def assert_matches_exact_solution(scores_df, memberships: pd.DataFrame) -> None:
    incidence = pd.crosstab(memberships.user_id, memberships.project_id)
    matrix = incidence.to_numpy(float)
    transition_matrix = (matrix / matrix.sum(axis=0)) @ (matrix.T / matrix.sum(axis=1))
    exact_scores = np.linalg.solve(
        np.eye(len(matrix)) - 0.85 * transition_matrix, np.full(len(matrix), 0.15)
    )
    rows = tuples(scores_df)
    assert [row[:2] for row in rows] == list(incidence.sum(axis=1).items())
    assert [row[2] for row in rows] == pytest.approx(exact_scores.tolist(), rel=1e-3)


@pytest.mark.parametrize("tables", ["awkward", "sample", "empty"])
@pytest.mark.parametrize("name", ["collaboration_groups"])
def test_groups_match_connected_components(result, folder):
    groups = []
    for users in load_memberships(folder).groupby("project_id").user_id.agg(set):
        overlapping = [group for group in groups if group[0] & users]
        merged = (
            users.union(*(members for members, _ in overlapping)),
            1 + sum(num_projects for _, num_projects in overlapping),
        )
        groups = [group for group in groups if group not in overlapping] + [merged]
    expected = [
        (user, min(members), len(members), num_projects)
        for members, num_projects in groups
        for user in members
    ]
    assert tuples(result) == sorted(expected)


@pytest.mark.parametrize("tables", ["sample", "empty"])
@pytest.mark.parametrize("name", ["collaborator_influence"])
def test_influence_matches_exact_solution(result, folder):
    assert_matches_exact_solution(result, load_memberships(folder))


def test_influence_with_sharded_high_degree_nodes(spark):
    edges = [(f"U{n}", "everyone's") for n in range(60)] + [("loner", "own")]
    edges += [(user, f"P{n}") for n in range(40) for user in ("robot", f"U{n}")] + [
        ("U1", "private")
    ]
    scores_df = compute_influence_scores(
        make_df(spark, "user_id string, project_id string", *edges), shard_size=7
    )
    assert_matches_exact_solution(
        scores_df, pd.DataFrame(edges, columns=["user_id", "project_id"])
    )
