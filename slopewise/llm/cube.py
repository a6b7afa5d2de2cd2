"""Flight and landing phases of the cube method, for sampling balanced on row and word counts."""

from collections.abc import Sequence
from itertools import product

import numpy as np

N_CONSTRAINTS = 2
_TOLERANCE = 1e-12
_MIN_SPEED = 1e-7


def run_longest_first_flight(
    probs: Sequence[float],
    rows: Sequence[int],
    words: Sequence[int],
    draws: Sequence[float],
    *,
    will_land: bool = False,
) -> list[float]:
    """Start the flight phase with one step per draw, pivoting on the longest adjustable unit.

    Each change to the pivot is offset by small changes to all shorter units. Long units are thus
    decided first, so rounding the remaining units at landing adds little word count error.

    Expected inclusion probabilities are preserved unless `will_land` is set. In that case, the step
    direction is chosen to avoid a pivot outcome that the other units combined could not offset.
    """
    probs, rows, words = (np.array(values, float) for values in (probs, rows, words))
    active = np.argsort(-words, kind="stable")
    draws = list(draws)
    while draws and len(active := active[probs[active] % 1 > 0]) > N_CONSTRAINTS:
        p, sizes = probs[active], words[active]
        direction = _project_first_axis(p, rows[active], sizes)
        if direction[0] < _MIN_SPEED:
            active = active[1:]
            continue
        max_forward = 1 / np.max(direction / ((direction > 0) - p))
        max_backward = 1 / np.max(direction / (p - (direction < 0)))
        is_forward = draws.pop() * (max_forward + max_backward) < max_backward
        included_words = p @ sizes
        excluded_words = (1 - p) @ sizes
        if will_land and sizes[0] > min(included_words, excluded_words):
            is_forward = included_words > excluded_words
        p += direction * (max_forward if is_forward else -max_backward)
        probs[active] = np.where(np.minimum(p, 1 - p) < _TOLERANCE, np.rint(p), p)
    return probs.tolist()


def run_flight_phase(
    probs: Sequence[float],
    rows: Sequence[int],
    words: Sequence[int],
    draws: Sequence[float],
) -> list[float]:
    """Resolve all but at most two inclusion probabilities to 0 or 1 (Chauvet and Tillé, 2006).

    Each step moves three undecided units along the null space of the constraints until one is
    decided, preserving expected row and word counts. A uniform draw picks the sign of the step so
    that each unit's expected inclusion probability is unchanged.
    """
    probs, active = list(probs), []
    for unit, draw in enumerate(draws):
        active = [i for i in (*active, unit) if 0 < probs[i] < 1]
        if len(active) <= N_CONSTRAINTS:
            continue
        direction = {
            i: coef for i, coef in _null_vector(active, rows, words).items() if coef
        }
        max_forward = min(
            ((coef > 0) - probs[i]) / coef for i, coef in direction.items()
        )
        max_backward = min(
            (probs[i] - (coef < 0)) / coef for i, coef in direction.items()
        )
        step = (
            max_forward
            if draw * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        for active_unit, coef in direction.items():
            prob = probs[active_unit] + step * coef
            is_decided = min(prob, 1 - prob) < _TOLERANCE
            probs[active_unit] = float(round(prob)) if is_decided else prob
    return probs


def run_landing_phase(
    probs: Sequence[float], rows: Sequence[int], words: Sequence[int]
) -> list[float]:
    """Round the undecided probabilities, minimizing word count error and then row count error."""
    undecided = [unit for unit, prob in enumerate(probs) if 0 < prob < 1]

    def compute_imbalance(assignment: dict[int, float]) -> list[float]:
        return [
            abs(
                sum(
                    (value - probs[unit]) * sizes[unit]
                    for unit, value in assignment.items()
                )
            )
            for sizes in (words, rows)
        ]

    vertices = product((0.0, 1.0), repeat=len(undecided))
    best = min(
        (dict(zip(undecided, v, strict=True)) for v in vertices), key=compute_imbalance
    )
    return [best.get(unit, prob) for unit, prob in enumerate(probs)]


def _project_first_axis(
    probs: np.ndarray, rows: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """Project the first unit's axis onto the null space. Probabilities near 0 or 1 change least."""
    variance = probs * (1 - probs)
    direction = np.zeros(len(probs))
    direction[0] = 1.0
    # With integer counts, this is exactly zero where the constraints are parallel.
    residual = words * rows[-1] - rows * words[-1]
    residual -= rows * (variance @ (residual * rows)) / (variance @ rows**2)
    for constraint in (rows, residual):
        if squared_norm := variance @ constraint**2:
            direction -= variance * constraint * (constraint[0] / squared_norm)
    return direction


def _null_vector(
    units: Sequence[int], rows: Sequence[int], words: Sequence[int]
) -> dict[int, int]:
    """Return the constraints' cross product, or a two-unit null vector if they are parallel."""
    a, b, c = units
    rotations = ((a, b, c), (b, c, a), (c, a, b))
    cross = {i: rows[j] * words[k] - rows[k] * words[j] for i, j, k in rotations}
    return cross if any(cross.values()) else {a: rows[b], b: -rows[a]}
