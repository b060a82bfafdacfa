"""Attribute conversions to features by their removal effect in a Markov chain of session paths."""

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.session import create_local_df
from tallyhouse.usage.sessions import END, START

_SCHEMA = """
    event_name string, base_probability double, success_probability double,
    probability_without double, removal_effect double"""


def removal_effects(transitions: DataFrame, goal: str = "publish") -> DataFrame:
    """Compute, per feature, the relative drop in the probability of reaching ``goal`` if all paths through it fail.

    ``transitions`` is the output of ``event_transitions``. Its states are the allowed event names, so it
    has fewer than 100 rows at any scale, and the chain is solved exactly on the driver.
    """
    transition_rows = transitions.select(
        "from_event", "to_event", "probability"
    ).collect()
    features = sorted({row.from_event for row in transition_rows} - {START, goal})
    state_idx = {
        state: index for index, state in enumerate([START, *features, goal, END])
    }
    transition_matrix = np.zeros((len(state_idx), len(state_idx)))
    for source, target, probability in transition_rows:
        transition_matrix[state_idx[source], state_idx[target]] = probability

    def solve_conversion_probs(blocked: str = END) -> np.ndarray:
        """Return each state's probability of reaching the goal, treating the goal and ``blocked`` as absorbing."""
        matrix = transition_matrix.copy()
        matrix[[state_idx[goal], state_idx[blocked]]] = 0
        identity = np.eye(len(state_idx))
        reaches_goal = np.linalg.matrix_power(identity + matrix > 0, len(state_idx))[
            :, state_idx[goal]
        ]
        return np.where(
            reaches_goal,
            np.linalg.solve(identity - matrix, identity[state_idx[goal]]),
            0,
        ).clip(0, 1)

    conversion_probs = solve_conversion_probs()
    base_prob = float(conversion_probs[state_idx[START]])
    rows = []
    for feature in features:
        prob_without_feature = min(
            float(solve_conversion_probs(blocked=feature)[state_idx[START]]), base_prob
        )
        rows.append(
            {
                "event_name": feature,
                "base_probability": base_prob,
                "success_probability": float(conversion_probs[state_idx[feature]]),
                "probability_without": prob_without_feature,
                "removal_effect": (
                    1 - prob_without_feature / base_prob if base_prob else None
                ),
            }
        )
    return create_local_df(transitions.sparkSession, rows, _SCHEMA)
