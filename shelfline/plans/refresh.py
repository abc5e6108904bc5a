"""Weekly refresh: run batch ingestion, streaming ingestion or both, then rebuild and test the warehouse."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfline.cleaning.cleaner import Cleaner
from shelfline.errors import BadDeliveryError, DataTestError, SchemaMismatchError
from shelfline.functions.redaction import redact_message
from shelfline.operators.concurrency import run_for_each
from shelfline.plans.batch_load import load_listings
from shelfline.plans.lake import Lake
from shelfline.plans.stream_load import load_stream
from shelfline.plans.warehouse_build import Warehouse, build_warehouse
from shelfline.settings import Clock
from shelfline.sources.csv_files import Deliveries

log = logging.getLogger(__name__)

BATCH, STREAMING = "batch", "streaming"
MODES = (BATCH, STREAMING)


class StageOutcome(NamedTuple):
    """Result of one stage attempt. ``error`` is ``None`` on success, otherwise a message with secrets redacted."""

    stage: str
    attempt: int
    error: str | None


def log_outcome(outcome: StageOutcome) -> None:
    """Log a stage's outcome. This is the default notification callback."""
    if outcome.error is None:
        log.info("stage %s succeeded at attempt %d", outcome.stage, outcome.attempt)
    else:
        log.error("stage %s failed at attempt %d: %s", *outcome)


def choose_modes(requested: Sequence[str] | None, scheduled: bool) -> list[str]:
    """Resolve the ingest modes, defaulting to streaming for scheduled runs and batch for manual runs."""
    modes = list(dict.fromkeys(requested or [STREAMING if scheduled else BATCH]))
    if unknown_modes := [mode for mode in modes if mode not in MODES]:
        raise ValueError(
            f"unknown ingest mode {unknown_modes[0]!r}; choose from {', '.join(MODES)}"
        )
    return modes


@dataclass(frozen=True)
class RefreshPipeline:
    """Pipeline that refreshes a lake's staging table, bronze table and warehouse.

    Every stage is idempotent, so failed stages can be retried without duplicating rows.

    Attributes:
        sources: maps each mode to a function returning its input: raw listings or the decoded stream.
        notify: callback invoked with the outcome of every attempt, e.g. for chat or paging alerts.
        strict: fail the refresh if data tests fail.
        clock: provides the current time for each micro-batch.
    """

    lake: Lake
    cleaner: Cleaner
    sources: Mapping[str, Callable[[], DataFrame | Deliveries]]
    notify: Callable[[StageOutcome], None] = log_outcome
    retries: int = 3
    retry_delay: timedelta = timedelta(minutes=5)
    strict: bool = False
    clock: Clock | None = None

    def run(
        self, modes: Sequence[str] | None = None, scheduled: bool = False
    ) -> Warehouse:
        """Run ingestion and, if every mode succeeds, rebuild the warehouse from the full staging table.

        Bad deliveries do not block other sellers: :class:`BadDeliveryError` is deferred until after the rebuild.
        """
        lake, cleaner = self.lake, self.cleaner
        stages = {
            BATCH: lambda: load_listings(self.sources[BATCH](), lake.staging, cleaner),
            STREAMING: lambda: load_stream(
                self.sources[STREAMING](), lake, cleaner, clock=self.clock
            ),
        }

        def ingest(mode: str) -> BadDeliveryError | None:
            try:
                self._attempt(mode, stages[mode])
            except BadDeliveryError as delivery_error:
                return delivery_error
            return None

        delivery_errors = run_for_each(
            lake.spark, choose_modes(modes, scheduled), ingest
        )
        warehouse = self._attempt("warehouse", self._rebuild)
        if delivery_error := delivery_errors.get(BATCH):
            raise delivery_error
        return warehouse

    def _rebuild(self) -> Warehouse:
        staging_df = self.lake.staging.read()
        return build_warehouse(
            staging_df,
            self.lake.folder("warehouse"),
            self.cleaner.settings,
            self.strict,
        )

    def _attempt[T](
        self, stage: str, run_stage: Callable[[], T], attempt: int = 1
    ) -> T:
        try:
            result = run_stage()
        except Exception as error:
            self._report(StageOutcome(stage, attempt, redact_message(str(error))))
            if attempt > self.retries or isinstance(
                error, SchemaMismatchError | BadDeliveryError | DataTestError
            ):
                raise
        else:
            self._report(StageOutcome(stage, attempt, None))
            return result
        time.sleep(self.retry_delay.total_seconds())
        return self._attempt(stage, run_stage, attempt + 1)

    def _report(self, outcome: StageOutcome) -> None:
        try:
            self.notify(outcome)
        except Exception:
            log.exception("could not report the outcome of stage %s", outcome.stage)
