"""Exceptions for data quality and model training failures."""


class DataQualityError(ValueError):
    """Raised in strict mode when input is malformed or a data quality check fails."""


class ConvergenceError(RuntimeError):
    """Raised when a model does not converge within the iteration limit."""
