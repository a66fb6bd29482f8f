"""Bradley-Terry strengths: a beats b with probability s(a) / (s(a) + s(b)).

As a prior, every player gets one extra win and one extra loss against an opponent of strength 1,
which makes the maximum of the likelihood unique and finite. The prior is weak relative to millions
of games, so the classic fixed-point iteration converges slowly and Newton's method with conjugate
gradients is used instead. The games stay on the cluster; as with any linear model, the solver holds
only a few values per player.

To reduce the number of passes, each also aggregates a small coarse model, in which the most active
players are kept separate and the rest are pooled. Solving it exactly preconditions conjugate gradients.
"""

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crashworks.operators.aggregates import sum_by

logger = logging.getLogger(__name__)

COARSE_PLAYERS = 1_024

_MAX_NEWTON_STEPS = 200
# After a step this small, the remaining error is about its square, or its size times the CG tolerance.
_NEWTON_TOLERANCE = 1e-6
_CG_TOLERANCE = 1e-2


class _GameAggregates(NamedTuple):
    """Per-player wins minus expected wins, variance and information-vector product, plus the coarse model's variances."""

    surplus: np.ndarray
    variance: np.ndarray
    response: np.ndarray
    coarse_variance: np.ndarray


def fit_strengths(
    games: DataFrame, num_players: int, coarse_players: int = COARSE_PLAYERS
) -> np.ndarray:
    """Fit each player's strength from materialised rows of ``winner``, ``loser`` and ``n``.

    Players are numbered from 0, ideally most active first. ``coarse_players`` affects only the number of passes.
    """
    ratings = np.zeros(num_players)
    coarse_ids = np.minimum(np.arange(num_players), coarse_players - 1)
    if not num_players:
        return ratings
    # At equal ratings, surplus and variance give the win and loss counts, whose log odds are a good initial estimate.
    initial = _aggregate_games(games, ratings, ratings, coarse_ids)
    ratings = np.log(
        (2 * initial.variance + initial.surplus + 1)
        / (2 * initial.variance - initial.surplus + 1)
    )
    for _ in range(_MAX_NEWTON_STEPS):
        step = _newton_step(games, ratings, coarse_ids)
        max_change = max(np.abs(step).max(), np.ptp(step))
        logger.debug("A Newton step moves ratings by up to %.2g.", max_change)
        if max_change < _NEWTON_TOLERANCE:
            return np.exp(ratings + step)
        # This damping always increases a logistic likelihood, so no line search is needed.
        ratings += step * np.log1p(max_change) / max_change
    raise ArithmeticError(f"The strengths did not settle in {_MAX_NEWTON_STEPS} steps.")


def _newton_step(
    games: DataFrame, ratings: np.ndarray, coarse_ids: np.ndarray
) -> np.ndarray:
    """Solve ``information @ step = gradient`` with preconditioned conjugate gradients."""
    step = np.zeros_like(ratings)
    aggregates = _aggregate_games(games, ratings, step, coarse_ids)
    prior_win_prob = 1 / (1 + np.exp(-ratings))
    prior_variance = 2 * prior_win_prob * (1 - prior_win_prob)
    pair_variance = aggregates.coarse_variance + aggregates.coarse_variance.T
    coarse_information = (
        np.diag(pair_variance.sum(axis=1) + np.bincount(coarse_ids, prior_variance))
        - pair_variance
    )
    is_pooled = np.bincount(coarse_ids)[coarse_ids] > 1

    def apply_preconditioner(gradient: np.ndarray) -> np.ndarray:
        diagonal_term = is_pooled * gradient / (aggregates.variance + prior_variance)
        return (
            np.linalg.solve(coarse_information, np.bincount(coarse_ids, gradient))[
                coarse_ids
            ]
            + diagonal_term
        )

    residual = aggregates.surplus + 1 - 2 * prior_win_prob
    direction = apply_preconditioner(residual)
    error = initial_error = residual @ direction
    for _ in range(2 * len(ratings)):
        if error <= _CG_TOLERANCE**2 * initial_error:
            break
        matvec = (
            _aggregate_games(games, ratings, direction, coarse_ids).response
            + prior_variance * direction
        )
        step_size = error / (direction @ matvec)
        step = step + step_size * direction
        residual = residual - step_size * matvec
        preconditioned_residual = apply_preconditioner(residual)
        error, previous_error = residual @ preconditioned_residual, error
        direction = preconditioned_residual + (error / previous_error) * direction
    return step


def _aggregate_games(
    games: DataFrame, ratings: np.ndarray, direction: np.ndarray, coarse_ids: np.ndarray
) -> _GameAggregates:
    """Aggregate the games in one pass. Each task packs its sums into one vector and emits the non-zero entries."""
    num_players = len(ratings)
    coarse_size = coarse_ids[-1] + 1
    num_slots = 3 * num_players + coarse_size**2

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        winner, loser, count = (
            batch[name].to_numpy() for name in ("winner", "loser", "n")
        )
        loss_prob = 1 / (1 + np.exp(ratings[winner] - ratings[loser]))
        variance = count * loss_prob * (1 - loss_prob)
        terms = [
            (count * loss_prob, -1),
            (variance, 1),
            (variance * (direction[winner] - direction[loser]), -1),
        ]
        player_sums = [
            np.bincount(winner, term, num_players)
            + sign * np.bincount(loser, term, num_players)
            for term, sign in terms
        ]
        return np.concatenate(
            [
                *player_sums,
                np.bincount(
                    coarse_ids[winner] * coarse_size + coarse_ids[loser],
                    variance,
                    coarse_size**2,
                ),
            ]
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        subtotal = sum(map(aggregate_batch, batches), np.zeros(num_slots))
        yield pa.record_batch(
            {"slot": np.flatnonzero(subtotal), "value": subtotal[subtotal != 0]}
        )

    slot_sums = sum_by(
        games.mapInArrow(aggregate_partition, "slot long, value double"),
        "slot",
        measures=["value"],
    ).toArrow()
    total = np.bincount(
        slot_sums["slot"].to_numpy(), slot_sums["value"].to_numpy(), num_slots
    )
    return _GameAggregates(
        *total[: 3 * num_players].reshape(3, num_players),
        total[3 * num_players :].reshape(coarse_size, coarse_size),
    )
