"""Exceptions that callers can handle separately from invalid arguments and Spark failures."""


class DataQualityError(Exception):
    """Raised when input data is invalid. Not retryable until the data is corrected."""
