"""Exceptions raised by jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException


class JobError(Exception):
    """A job step failed. ``seller`` is set when the failure was traced to one seller's rows."""

    def __init__(self, step: str, reason: str, seller: str | None = None) -> None:
        self.step = step
        self.reason = reason
        self.seller = seller
        seller_suffix = "" if seller is None else f" for seller {seller!r}"
        super().__init__(f"step {step!r} failed{seller_suffix}: {reason}")


class SchemaMismatchError(JobError):
    """The input is missing a column required by the step."""


class ComputationError(JobError):
    """The step failed for a reason other than a missing column."""


class MissingTableError(JobError):
    """A table was requested before the job that builds it had run."""


class EmptyLoadError(JobError):
    """A load found no listings for any seller."""


class BadDeliveryError(JobError):
    """Some deliveries could not be read. The rest are still loaded, unless the load is a full overwrite."""


class DataTestError(JobError):
    """Data tests failed during a strict build."""


@contextmanager
def named_step(step: str) -> Iterator[None]:
    """Re-raise any exception from the block as a :class:`JobError` that identifies the step."""
    try:
        yield
    except JobError:
        raise
    except Exception as error:
        condition = (
            error.getCondition() if isinstance(error, AnalysisException) else None
        )
        is_missing_column = (condition or "").startswith("UNRESOLVED_")
        raise (SchemaMismatchError if is_missing_column else ComputationError)(
            step, str(error)
        ) from error
