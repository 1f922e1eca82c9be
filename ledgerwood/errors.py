"""Exceptions for input and configuration problems that the user can fix."""


class LedgerwoodError(Exception):
    """Base class for this library's exceptions."""


class SchemaMismatchError(LedgerwoodError):
    """A dataset's schema doesn't match the feature group or a model's signature."""


class ModelNotFoundError(LedgerwoodError):
    """A model URI doesn't resolve to a registered version."""


class IncompleteModelError(LedgerwoodError):
    """A version is registered, but its model artifacts are missing or incomplete."""


class EmptyTrainingSetError(LedgerwoodError):
    """The training set has no labelled rows."""


class SizeLimitExceededError(LedgerwoodError):
    """An object needed by every task, such as a model or column list, exceeds its size limit."""
