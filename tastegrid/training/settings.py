"""SGD training settings, validated on construction."""

from __future__ import annotations

import math
from dataclasses import dataclass

from tastegrid.functions.randomness import DEFAULT_SEED

# Default hyperparameters for model size, training schedule and regularisation.
DEFAULT_RANK = 100
DEFAULT_BLOCKS = 16
DEFAULT_ITERATIONS = 20
DEFAULT_STEP_DECAY = 0.5
DEFAULT_PENALTY = 0.02
DEFAULT_STEP_OFFSET = 100.0

CHOICES = {
    "strata": ("rotate", "resample"),
    "schedule": ("sweep", "update"),
    "start": ("means", "uniform"),
    "id_domain": ("rated", "dense"),
    "steps": ("guarded", "plain"),
    "visit_order": ("random", "arrival"),
    "precision": ("single", "double"),
}

# Settings that apply exact textbook SGD updates in a reproducible order.
PLAIN_METHOD_SETTINGS = {
    "strata": "resample",
    "schedule": "update",
    "start": "uniform",
    "steps": "plain",
    "visit_order": "arrival",
    "precision": "double",
    "split_above": 0,
}


@dataclass(frozen=True)
class SgdSettings:
    """Hyperparameters for minimising the sum of squared errors with L2 regularisation.

    The model depends only on these settings and the ratings, not on partitioning or cluster size.

    Attributes:
        rank: Number of latent factors per vector.
        blocks: Blocks per side, and therefore the maximum parallelism for training one model.
        iterations: Number of iterations; see ``strata``.
        step_decay: Decay exponent of the step size.
        penalty: L2 regularisation weight on the sum of all squared vector values.
        strata: With ``rotate``, an iteration is an epoch that processes every rating once. With
            ``resample``, it draws new blocks and uses the ratings whose user and item blocks match.
        schedule: With ``sweep``, the step size is scaled to the scores and decays per epoch. With
            ``update``, it is ``(step_offset + updates so far) ** -step_decay``.
        step_offset: See ``schedule``.
        start: With ``means``, vectors are initialised to predict each id's mean score. With
            ``uniform``, their values are sampled between 0 and ``start_limit``.
        start_limit: See ``start``. Initial predictions are about ``rank * start_limit ** 2 / 4``.
        id_domain: With ``rated``, only ids present in the ratings get a vector. With ``dense``,
            every id from 0 to the maximum also gets one.
        steps: With ``guarded``, steps are clipped so that a prediction does not overshoot its
            score. With ``plain``, steps are not clipped.
        visit_order: Process a cell's ratings in a fixed ``random`` order, or by ``arrival``
            (ascending ``rating_id``).
        precision: Floating-point precision. ``single`` halves the data shuffled per pass.
        split_above: An id is trained as one replica per this many ratings. With 0, no id is
            replicated and every update sees all earlier ones.
        merge_every: Replicas are averaged at this interval in epochs, and at the end. ``blocks``
            resampled iterations count as one epoch.
        seed: Random seed for vector initialisation, block assignment and rating order.
    """

    rank: int = DEFAULT_RANK
    blocks: int = DEFAULT_BLOCKS
    iterations: int = DEFAULT_ITERATIONS
    step_decay: float = DEFAULT_STEP_DECAY
    penalty: float = DEFAULT_PENALTY
    strata: str = "rotate"
    schedule: str = "sweep"
    step_offset: float = DEFAULT_STEP_OFFSET
    start: str = "means"
    start_limit: float = 1.0
    id_domain: str = "rated"
    steps: str = "guarded"
    visit_order: str = "random"
    precision: str = "single"
    split_above: int = 2048
    merge_every: int = 5
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        _require_positive_ints(self, "rank", "blocks", "iterations", "merge_every")
        _require_non_negative(
            self, "step_decay", "penalty", "step_offset", "start_limit", "split_above"
        )
        for name, choices in CHOICES.items():
            if getattr(self, name) not in choices:
                raise ValueError(f"{name} must be one of {', '.join(choices)}")


@dataclass(frozen=True)
class DeterministicSettings:
    """Settings for deterministic training, whose result can be reproduced independently.

    An id's block is the id modulo ``blocks``, iteration ``t`` trains on stratum ``t`` modulo
    ``blocks``, and a cell is processed by ascending ``rating_id``. After ``T`` updates in earlier
    iterations, update ``k`` of a cell uses the step size ``(step_offset + T + k) ** -step_decay``.
    """

    blocks: int = DEFAULT_BLOCKS
    penalty: float = DEFAULT_PENALTY
    step_offset: float = DEFAULT_STEP_OFFSET
    step_decay: float = DEFAULT_STEP_DECAY

    def __post_init__(self) -> None:
        _require_positive_ints(self, "blocks")
        _require_non_negative(self, "step_decay", "penalty", "step_offset")


def _require_positive_ints(settings: object, *names: str) -> None:
    for name in names:
        value = getattr(settings, name)
        if not isinstance(value, int) or value < 1:
            raise ValueError(f"{name} must be a positive integer, not {value!r}")


def _require_non_negative(settings: object, *names: str) -> None:
    for name in names:
        value = getattr(settings, name)
        if not (math.isfinite(value) and value >= 0):
            raise ValueError(f"{name} must be finite and not negative, not {value!r}")
