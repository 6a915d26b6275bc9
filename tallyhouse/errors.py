"""Exceptions raised when a job's preconditions are not met."""


class ReconciliationError(Exception):
    """Base class for errors that an operator can act on without a stack trace."""


class MissingInputError(ReconciliationError):
    """A table or a dated snapshot is missing or was only partially written."""


class SchemaMismatchError(ReconciliationError):
    """An input is missing a declared column or has a column of the wrong type."""


class UnmappedGameError(ReconciliationError):
    """A strict rebuild found bets whose game type is not mapped to a wallet."""


class OutOfOrderError(ReconciliationError):
    """A day or batch is not the next one in sequence for its history table."""
