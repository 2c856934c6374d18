"""Exceptions for errors that the caller can fix."""


class UsageError(ValueError):
    """Raised when a job receives an unknown name or incompatible arguments."""
