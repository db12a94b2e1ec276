"""Balanced sampling by the cube method (Deville and Tillé, "Efficient balanced sampling", 2004).

Each unit has an inclusion probability and a row of ``totals``, the balancing variables whose sums
the sample should reproduce: word count in the first column and document count in the second.
"""

from __future__ import annotations

import numpy as np

LANDING_UNITS = 12

_ROUNDING_TOLERANCE = 1e-9


def find_undecided_units(probabilities: np.ndarray) -> np.ndarray:
    """Return the indices of units whose inclusion probability is strictly between 0 and 1."""
    return np.flatnonzero((probabilities > 0) & (probabilities < 1))


def run_flight_phase(
    probabilities: np.ndarray, totals: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Decide all but at most ``LANDING_UNITS`` units, preserving totals and unit expectations.

    Each step moves through the null space of the balancing constraints until a probability reaches
    0 or 1. It moves the largest undecided unit and compensates with the others, which leaves the
    small units for the landing phase.
    """
    result = probabilities.astype(float)
    units = find_undecided_units(result)
    units = units[np.argsort(-totals[units, 0], kind="stable")]
    probs, unit_totals = result[units], totals[units]
    while len(units) > LANDING_UNITS:
        direction = _find_balanced_direction(probs, unit_totals)
        up_rate = direction / (1 - probs)
        down_rate = direction / probs
        pos_step = 1 / max(up_rate.max(), -down_rate.min())
        neg_step = 1 / max(down_rate.max(), -up_rate.min())
        probs += direction * (
            pos_step if rng.random() * (pos_step + neg_step) < neg_step else -neg_step
        )
        is_undecided = np.abs(probs - 0.5) < 0.5 - _ROUNDING_TOLERANCE
        result[units[~is_undecided]] = probs[~is_undecided] > 0.5
        units = units[is_undecided]
        probs = probs[is_undecided]
        unit_totals = unit_totals.compress(is_undecided, axis=0)
    result[units] = probs
    return result


def _find_balanced_direction(probs: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Project the first movable unit onto the null space, down-weighting nearly decided units."""
    std_devs = np.sqrt(probs * (1 - probs))
    basis: list[np.ndarray] = []
    for constraint in totals.T * std_devs:
        residual = constraint - sum(axis * (axis @ constraint) for axis in basis)
        if (squared_norm := residual @ residual) > 1e-18 * (constraint @ constraint):
            basis.append(residual / np.sqrt(squared_norm))
    pivot_unit = next(
        unit
        for unit in range(len(probs))
        if sum(axis[unit] ** 2 for axis in basis) < 1 - 1e-6
    )
    direction = -sum(axis * axis[pivot_unit] for axis in basis)
    direction[pivot_unit] += 1
    return direction * std_devs


def run_landing_phase(
    probabilities: np.ndarray, totals: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Decide the few units left by the flight phase by enumerating every possible rounding.

    The rounding with the lowest error in the totals is chosen, weighting each document of error as
    about a twentieth of the mean word count. Ties are broken at random, in proportion to each
    rounding's probability.
    """
    result = probabilities.copy()
    units = find_undecided_units(probabilities)
    if len(units):
        candidates = np.arange(2 ** len(units))[:, None] >> np.arange(len(units)) & 1
        word_errors, doc_errors = np.abs((candidates - result[units]) @ totals[units]).T
        costs = (
            word_errors
            + doc_errors * (1 + totals[units, 0].sum() / totals[units, 1].sum()) / 20
        )
        candidates = candidates[costs <= costs.min() + 1e-6]
        likelihood = np.where(candidates, result[units], 1 - result[units]).prod(axis=1)
        result[units] = rng.choice(candidates, p=likelihood / likelihood.sum())
    return result
