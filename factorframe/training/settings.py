"""Hyperparameters and exceptions for gradient descent training."""

from __future__ import annotations

import math
from dataclasses import dataclass
from numbers import Integral, Real

# The step size at step n is (STEP_OFFSET + n) ** -beta.
STEP_OFFSET = 100


class InvalidSettings(ValueError):
    """A setting is missing or out of range."""


class Diverged(ArithmeticError):
    """Training produced non-finite values."""


@dataclass(frozen=True)
class Settings:
    """Hyperparameters of a training run. Together with the observations and their order, they determine the model.

    Attributes:
        rank: the number of latent factors per vector.
        num_blocks: the number of blocks per axis, and therefore of tasks that train in parallel.
        epochs: the number of passes over all observations.
        beta: the decay exponent of the step size.
        penalty: the L2 regularization weight (lambda) in the objective.
        seed: the random seed for vector initialization and any shuffling.
        nonnegative: whether to clip negative values to zero after every step.
        step_size: a constant step size that overrides the decay schedule.
    """

    rank: int = 10
    num_blocks: int = 2
    epochs: int = 30
    beta: float = 0.6
    penalty: float = 0.1
    seed: int = 42
    nonnegative: bool = False
    step_size: float | None = None

    def __post_init__(self) -> None:
        for name, minimum in (("rank", 1), ("num_blocks", 1), ("epochs", 0)):
            value = getattr(self, name)
            if not isinstance(value, Integral) or value < minimum:
                raise InvalidSettings(
                    f"{name} must be a whole number of at least {minimum}, not {value!r}"
                )
        for name in (
            ("beta", "penalty")
            if self.step_size is None
            else ("beta", "penalty", "step_size")
        ):
            value = getattr(self, name)
            if not isinstance(value, Real) or not math.isfinite(value) or value < 0:
                raise InvalidSettings(
                    f"{name} must be a finite number of at least 0, not {value!r}"
                )

    def first_step(self, n_obs: int, epoch: int, stratum: int) -> int:
        """Return the starting step number for every block of a stratum, treating all strata as equal in size."""
        return epoch * n_obs + n_obs * stratum // self.num_blocks

    def size_of_step(self, step_no):
        """Return the step size for ``step_no``, which may be a scalar, an array or a column."""
        return (
            (step_no + STEP_OFFSET) ** -float(self.beta)
            if self.step_size is None
            else self.step_size
        )
