"""Custom exceptions raised by jobs."""


class InputError(ValueError):
    """The input is invalid: it has a missing column, a duplicate key, or too few rows."""


class MissingDataError(FileNotFoundError):
    """An input table, saved model or published report was not found at the expected path."""


class DivergenceError(ArithmeticError):
    """A recursive forecast diverged to non-finite values."""
