"""Exceptions for missing or invalid job input."""


class InputError(Exception):
    """Raised when a job cannot run on the given input."""


class MissingInputError(InputError):
    """A file or table that a job needs does not exist, or was never finished."""


class SchemaError(InputError):
    """Raised when a file or table is missing required columns."""
