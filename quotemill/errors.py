"""Exceptions raised to abort a job."""


class QuotemillError(Exception):
    """Base class for all quotemill exceptions."""


class EmptyInputError(QuotemillError):
    """A job's input was empty, so no output was written."""


class MissingTableError(QuotemillError):
    """A table that an upstream job should have written does not exist."""


class QualityError(QuotemillError):
    """An enforced data-quality check failed."""


class IncompleteWriteError(QuotemillError):
    """A write was interrupted, so the table may contain partial data."""
