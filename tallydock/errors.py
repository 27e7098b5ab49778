"""Exceptions that jobs raise for data and table errors."""

from __future__ import annotations

from pyspark.sql import DataFrame


class LoadError(Exception):
    """Base class of every error in this package."""


class MalformedCsvError(LoadError):
    """A file contains a record that cannot be parsed into the expected fields."""


class ConstraintError(LoadError):
    """A value violates a column constraint, or a key is null or duplicated."""


class GroupsRejectedError(ConstraintError):
    """The database rejected rows and nothing was stored. ``causes`` maps groups to error messages."""

    def __init__(self, causes: dict[int, str]):
        super().__init__(f"the database refused rows of {len(causes)} groups")
        self.causes = causes


class TableError(LoadError):
    """A table is missing, or its schema does not match the columns a job writes."""


class WriteConflictError(LoadError):
    """A concurrent writer modified data that the transaction depended on. Nothing was stored."""


class VerificationError(LoadError):
    """The data read back does not match the data written."""


class FailedFilesError(LoadError):
    """A strict load rejected some files. The other files were stored.

    ``failures`` contains the ledger row of every rejected file, with its cause.
    """

    def __init__(self, message: str, failures: DataFrame):
        super().__init__(message)
        self.failures = failures
