"""The cube method of balanced sampling (Deville and Tillé, Biometrika 2004) for two totals.

The sampling units are documents in descending order of size, each with an inclusion probability.
The balancing totals are the expected number of documents and the expected number of tokens.
"""

from collections import deque
from collections.abc import Sequence
from itertools import product
from random import Random

EPSILON = 1e-9
LANDING_ATTEMPTS = 64


def run_flight_phase(
    sizes: Sequence[int], probs: Sequence[float], rng: Random, max_undecided: int = 2
) -> list[float]:
    """Move inclusion probabilities to 0 or 1 until at most ``max_undecided`` remain fractional.

    Both totals and each unit's expectation are preserved. Each step moves three units along the
    null space of the two constraints until one is decided. Picking the two largest and the
    smallest decides large units early, so the units left undecided are small.
    """
    probs = [_snap_probability(prob) for prob in probs]
    undecided = deque(unit for unit, prob in enumerate(probs) if 0 < prob < 1)
    while len(undecided) > max_undecided:
        units = first, second, last = (
            undecided.popleft(),
            undecided.popleft(),
            undecided.pop(),
        )
        a, b, c = sizes[first], sizes[second], sizes[last]
        direction = (b - c, c - a, a - b) if a != c else (1, -1, 0)
        active_units = [(unit, coeff) for unit, coeff in zip(units, direction) if coeff]
        forward = min(
            ((coeff > 0) - probs[unit]) / coeff for unit, coeff in active_units
        )
        backward = min(
            (probs[unit] - (coeff < 0)) / coeff for unit, coeff in active_units
        )
        step = forward if rng.random() * (forward + backward) < backward else -backward
        for unit, coeff in active_units:
            probs[unit] = _snap_probability(probs[unit] + step * coeff)
        undecided.extendleft(unit for unit in (second, first) if 0 < probs[unit] < 1)
        if 0 < probs[last] < 1:
            undecided.append(last)
    return probs


def run_landing_phase(
    sizes: Sequence[int], probs: Sequence[float]
) -> tuple[float, list[float]]:
    """Round undecided units to best match the token total. Return the token error and sample."""
    undecided = [unit for unit, prob in enumerate(probs) if 0 < prob < 1]

    def compute_errors(outcome: Sequence[float]) -> tuple[float, float]:
        diffs = [
            (sizes[unit], selected - probs[unit])
            for unit, selected in zip(undecided, outcome)
        ]
        return abs(sum(size * diff for size, diff in diffs)), abs(
            sum(diff for _, diff in diffs)
        )

    best = min(product((0.0, 1.0), repeat=len(undecided)), key=compute_errors)
    rounded = dict(zip(undecided, best))
    return compute_errors(best)[0], [
        rounded.get(unit, prob) for unit, prob in enumerate(probs)
    ]


def draw_balanced_sample(
    sizes: Sequence[int], probs: Sequence[float], rng: Random, tolerance: float
) -> list[float]:
    """Run the flight and landing phases, retrying while the error exceeds ``tolerance`` tokens.

    Returns the best of up to ``LANDING_ATTEMPTS`` samples. If a few large units rule out a sample
    that is both unbiased and balanced, balance takes priority.
    """
    attempts = []
    while len(attempts) < LANDING_ATTEMPTS and (
        not attempts or attempts[-1][0] > tolerance
    ):
        attempts.append(run_landing_phase(sizes, run_flight_phase(sizes, probs, rng)))
    return min(attempts, key=lambda attempt: attempt[0])[1]


def _snap_probability(prob: float) -> float:
    return 0.0 if prob < EPSILON else 1.0 if prob > 1 - EPSILON else prob
