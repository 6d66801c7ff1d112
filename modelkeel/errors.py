"""Job exceptions that let callers distinguish invalid input from cluster failures."""


class InvalidInputError(ValueError):
    """The arguments or the input table are invalid for the job."""


class NoDataError(InvalidInputError):
    """A required input is missing or empty."""


class TooManyFailuresError(InvalidInputError):
    """Too many rows were dropped or failed for the output to be reliable."""
