"""User-facing exceptions for invalid job input."""


class InputError(ValueError):
    """A job cannot run because its input is invalid."""


class MissingColumnsError(InputError):
    """A table is missing required columns."""


class UnreadableExportError(InputError):
    """An export contains a value that cannot be parsed as its column's type."""


class NotEnoughTrainingDataError(InputError):
    """There are too few training rows or SKUs to fit or validate a model."""


class IncompleteOutputError(InputError):
    """A table or model is missing or was only partially written."""
