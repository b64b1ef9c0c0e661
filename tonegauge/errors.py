"""Exceptions for expected job failures."""


class TonegaugeError(Exception):
    """Base exception; the CLI prints its message and exits with status 1."""


class ValidationError(TonegaugeError, ValueError):
    """A table failed at least one quality check."""


class SingleClassError(TonegaugeError):
    """The training data lacks toxic or non-toxic examples, so no classifier can be fitted."""

    def __init__(
        self, message: str = "training needs both toxic and non-toxic comments"
    ):
        super().__init__(message)


class NoEligibleRunError(TonegaugeError):
    """No training run produced a true positive on the validation split."""


class ModelNotFound(TonegaugeError):
    """The registry has no model with the requested version or stage."""
