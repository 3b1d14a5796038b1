"""Checkpointing of job progress, so that a restarted job can resume."""

import hashlib
import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame

from deskwatch.sources.files import Location
from deskwatch.sources.fingerprints import EMPTY_FINGERPRINT
from deskwatch.sources.scratch import scratch_scope
from deskwatch.sources.warehouse import Warehouse

# A failure loses at most one step's work, but every step rescans inputs not partitioned by date.
DAYS_PER_STEP = 45

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """One run of a job.

    Attributes:
        id: the run identifier, stable across restarts.
        resumed: whether an earlier attempt at this run was interrupted.
    """

    id: str
    folder: Location
    resumed: bool = False

    def step_through(
        self,
        stage: str,
        fingerprints: Mapping[date, str],
        action: Callable[[Sequence[date]], object],
        days_per_step: int = DAYS_PER_STEP,
    ) -> None:
        """Run ``action`` on the pending days in batches, checkpointing after each batch.

        ``fingerprints`` maps each day to a fingerprint of its input. A completed day is reprocessed
        if its input has changed or been removed. An interrupted batch is also rerun, so ``action``
        must be idempotent.
        """
        checkpoint_dir = self.folder / "done" / stage
        checkpoints = [name.split("_") for name in checkpoint_dir.names()]
        completed = {
            date.fromisoformat(day): fingerprint for _, day, fingerprint in checkpoints
        }
        fingerprints = dict.fromkeys(completed, EMPTY_FINGERPRINT) | dict(fingerprints)
        pending_days = sorted(
            day for day in fingerprints if fingerprints[day] != completed.get(day)
        )
        for days in batched(pending_days, days_per_step):
            with scratch_scope():
                action(days)
            for day in days:
                (
                    checkpoint_dir / f"{len(checkpoints):09}_{day}_{fingerprints[day]}"
                ).create()
            _logger.info(
                "%s: %s is done from %s to %s", self.id, stage, days[0], days[-1]
            )

    def take_on(self, days: Iterable[date]) -> None:
        """Register days that this run must process, even if it is restarted with other input."""
        for day in days:
            (self.folder / "days" / str(day)).create()

    def days(self) -> list[date]:
        """Return all days registered with ``take_on``."""
        return [date.fromisoformat(name) for name in (self.folder / "days").names()]

    def table(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Compute and persist a DataFrame once per run, so a restart reads the same snapshot."""
        location = self.folder / name
        if not location.exists():
            with scratch_scope():
                location.publish(compute().write.parquet)
        return location.spark.read.parquet(location.pattern)


@contextmanager
def resumable_run(warehouse: Warehouse, job: str, *parameters: object) -> Iterator[Run]:
    """Resume the unfinished run of ``job`` with these parameters, or start a new one.

    A run that was interrupted before it changed anything is abandoned, because its intermediate
    results may be stale.
    """
    warehouse.prepare()
    digest = hashlib.sha256(repr(parameters).encode()).hexdigest()[:16]
    runs_dir = warehouse.root / "runs" / f"{job}-{digest}"
    run_count = len(runs_dir.names())
    run = Run(f"{runs_dir.name}-{run_count}", runs_dir / str(run_count), resumed=True)
    if not _is_partially_applied(run, warehouse):
        run = Run(
            f"{runs_dir.name}-{run_count + 1}", (runs_dir / str(run_count + 1)).create()
        )
    _logger.info("%s %s", "Resuming" if run.resumed else "Starting", run.id)
    yield run
    (run.folder / "finished").create()


def _is_partially_applied(run: Run, warehouse: Warehouse) -> bool:
    markers = run.folder.names()
    has_started = "done" in markers or "days" in markers
    has_side_effects = has_started or any(
        table.has_change(run.id) for table in warehouse.tables
    )
    return has_side_effects and "finished" not in markers
