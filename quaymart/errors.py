"""Exceptions raised when a job fails validation or reconciliation."""


class SchemaValidationError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong data type."""


class ReconciliationError(RuntimeError):
    """Raised when two tables fail a reconciliation check."""
