"""Post-write validation checks that a job runs on its own output."""

from __future__ import annotations


class VerificationError(RuntimeError):
    """Raised when the data read back does not match what the job intended to write."""


def require_equal(description: str, actual: object, expected: object) -> None:
    """Raise :class:`VerificationError` unless ``actual`` equals ``expected``."""
    if actual != expected:
        raise VerificationError(f"{description}: found {actual}, expected {expected}")
