"""Exceptions raised for invalid job input."""

from collections.abc import Sequence


class InputError(ValueError):
    """Base class for errors caused by invalid input rather than by a runtime failure."""


class MissingInputError(InputError):
    """The input path does not exist."""


class MalformedInputError(InputError):
    """An input line cannot be parsed without data loss."""


class EmptyCohortError(InputError):
    """The cohort has no students."""

    def __init__(self, message: str = "The cohort has no students."):
        super().__init__(message)


class MissingColumnsError(InputError):
    """The cohort is missing columns required to compute advice."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"The cohort lacks required columns: {', '.join(columns)}.")
        self.columns = tuple(columns)


class EmptyFeatureError(InputError):
    """A feature is null for every student, so its missing values cannot be imputed."""


class TooFewStudentsError(InputError):
    """The cohort is too small to compare clusterings."""


class RuleBaseError(InputError):
    """A rule base cannot be evaluated; ``status`` identifies the type of error."""

    def __init__(self, status: str, message: str):
        super().__init__(message)
        self.status = status


class LimitExceededError(InputError):
    """Data that must fit in a single process, such as a model, exceeds its size limit."""
