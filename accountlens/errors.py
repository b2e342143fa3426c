"""Exceptions for job failures that the user can act on."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class AccountLensError(Exception):
    """Base class for all input and output errors raised by the library."""


class MissingSourceError(AccountLensError, FileNotFoundError):
    """A source was not found in the data folder under any of its accepted names."""


class UnreadableSourceError(AccountLensError):
    """A source file exists but cannot be read."""


class MissingColumnError(AccountLensError):
    """A source is missing a required column."""


class NotPublishedError(AccountLensError, FileNotFoundError):
    """A required result has not been published yet."""


class PublishError(AccountLensError):
    """A result could not be written."""


class SkippedIncrementError(AccountLensError, ValueError):
    """An increment was submitted before the previous one was applied."""


@contextmanager
def reported_as(kind: type[AccountLensError], doing: str) -> Iterator[None]:
    """Re-raise Spark exceptions as ``kind``, with the root cause's message prefixed by ``doing``."""
    try:
        yield
    except PySparkException as error:
        raise kind(f"{doing}: {error}") from error
    except Py4JJavaError as error:
        cause = error.java_exception
        while cause.getCause() is not None:
            cause = cause.getCause()
        raise kind(f"{doing}: {cause.getMessage()}") from error
