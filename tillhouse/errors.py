"""Exceptions that callers are expected to handle."""


class DataError(ValueError):
    """Raised when a correctly configured step cannot process its input data."""


class TableExistsError(RuntimeError):
    """Raised when the table to be created already exists. No changes are made."""


class TableNotFoundError(LookupError):
    """Raised when a required table does not exist."""
