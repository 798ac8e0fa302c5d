"""User-facing exceptions raised by jobs."""


class InputError(ValueError):
    """Raised when a job's input or setting is missing or invalid."""
