"""Convergence checks for iterative training. Failure to converge raises an error."""

from __future__ import annotations

# Iteration limit to prevent endless training, set well above what any model in the library needs.
GIVE_UP_AFTER = 10_000


class ConvergenceError(RuntimeError):
    """Raised when training does not converge within ``GIVE_UP_AFTER`` iterations."""


def require_convergence(algorithm: str, iterations: int) -> None:
    """Raise ``ConvergenceError`` if training reached the iteration limit."""
    if iterations >= GIVE_UP_AFTER:
        raise ConvergenceError(
            f"{algorithm} did not converge in {iterations} iterations."
        )
