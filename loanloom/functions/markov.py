"""Small Markov chains, one per row, with each matrix stored as a row-major nested array of doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    coalesce,
    element_at,
    least,
    lit,
    sequence,
    size,
    transform,
    try_divide,
    when,
    zip_with,
)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normalize_transitions(moves: Column, origin: Column) -> Column:
    """Normalize a state's outgoing transitions to sum to 1. A state with no transitions is absorbing."""
    return transform(
        moves,
        lambda weight, dest: coalesce(
            try_divide(weight, _array_sum(moves)), (dest == origin).cast("double")
        ),
    )


def _zero_out_state(moves: Column, state: Column) -> Column:
    return transform(
        moves, lambda weight, dest: when(dest == state, 0.0).otherwise(weight)
    )


def transition_matrix(counts: Column) -> Column:
    """Convert transition counts to probabilities. A state with no observed transitions is absorbing."""
    return transform(counts, _normalize_transitions)


def project_state_distribution(
    initial_dist: Column, matrix: Column, steps: int
) -> Column:
    """Return the expected state distribution after each of 1 to ``steps`` transitions from ``initial_dist``."""

    def apply_transition(dist: Column) -> Column:
        return transform(
            dist,
            lambda _, dest: _array_sum(
                zip_with(dist, matrix, lambda mass, row: mass * row[dest])
            ),
        )

    distributions = aggregate(
        sequence(lit(1), lit(steps)),
        array(initial_dist).cast("array<array<double>>"),
        lambda acc, _: array_append(acc, apply_transition(element_at(acc, -1))),
    )
    return F.slice(distributions, 2, steps)


def hitting_probabilities_within(matrix: Column, target: int, steps: int) -> Column:
    """Return each state's probability of reaching state index ``target`` within ``steps`` transitions."""

    def extend_horizon(hit_probs: Column, _: Column) -> Column:
        def compute_hit_prob(row: Column, state: Column) -> Column:
            return when(state == target, 1.0).otherwise(
                _array_sum(zip_with(row, hit_probs, lambda x, y: x * y))
            )

        return transform(matrix, compute_hit_prob)

    initial_probs = transform(
        matrix, lambda _, state: (state == target).cast("double")
    ).cast("array<double>")
    return aggregate(sequence(lit(1), lit(steps)), initial_probs, extend_horizon)


def hitting_probabilities(matrix: Column, target: int) -> Column:
    """Return each state's probability of reaching state index ``target`` over an infinite horizon.

    Uses state elimination: transitions into each non-target state are redistributed to its
    successors. This computes the limit directly and involves no subtraction, so an unreachable
    target has a probability of exactly 0.
    """

    def eliminate_state(current_matrix: Column, state: Column) -> Column:
        exit_probs = _normalize_transitions(
            _zero_out_state(current_matrix[state], state), state
        )

        def redistribute(row: Column) -> Column:
            return zip_with(
                _zero_out_state(row, state),
                exit_probs,
                lambda p, p_exit: p + row[state] * p_exit,
            )

        return transform(current_matrix, redistribute)

    non_target_states = array_remove(sequence(lit(0), size(matrix) - 1), target)
    reduced_matrix = aggregate(
        non_target_states, matrix.cast("array<array<double>>"), eliminate_state
    )
    return transform(
        reduced_matrix,
        lambda row, state: when(state == target, 1.0).otherwise(
            least(row[target], lit(1.0))
        ),
    )
