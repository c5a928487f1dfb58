"""Exceptions for expected job failures."""


class DataQualityError(Exception):
    """Raised when rows violate an enforced data quality rule."""


class JobsFailedError(Exception):
    """Raised when one or more independent jobs fail. The remaining jobs still run to completion."""

    def __init__(self, failures: dict[str, BaseException]):
        super().__init__(
            "; ".join(f"{name}: {error}" for name, error in failures.items())
        )
        self.failures = failures


class ConcurrentWriteError(Exception):
    """Raised when another writer commits to the same table or cursor first."""


class ConvergenceError(Exception):
    """Raised when a model fit does not converge within tolerance, making its results unreliable."""
