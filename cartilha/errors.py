"""Errors that callers are expected to handle."""


class MissingTableError(FileNotFoundError):
    """Raised when a job's input table has not been written yet."""

    def __init__(self, location: str):
        super().__init__(
            f"No table can be read at {location}. Run the job that writes it first."
        )


class NotATableError(FileExistsError):
    """Raised instead of overwriting an output location that contains something other than a previous output."""

    def __init__(self, location: str, unexpected_entry: str):
        super().__init__(
            f"Refusing to replace {location}: {unexpected_entry} is not part of a table."
        )
