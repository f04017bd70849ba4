"""Track each job's last run status and completed steps in the table store's metadata."""

import logging
import time
import uuid
from collections.abc import Callable
from typing import TypeVar

from creditloom.sources.store import TableStore

log = logging.getLogger(__name__)

Result = TypeVar("Result")
RUNNING = "running"
FAILED = "failed"
SUCCEEDED = "succeeded"


def get_last_run(store: TableStore, job: str) -> dict | None:
    """Return the ``id``, ``status`` and ``error`` of the job's last run. A killed run still shows as running."""
    return last_runs(store).get(job)


def last_runs(store: TableStore) -> dict[str, dict]:
    """Return the last run of every job that has written to the store. See ``get_last_run``."""
    return {
        key.removesuffix("/run"): metadata
        for key, metadata in store.notes.items()
        if key.endswith("/run")
    }


class Run:
    """Context manager that tracks a single job run. Steps must be idempotent.

    With ``resume``, an unsuccessful previous run is resumed and its completed steps are skipped.
    """

    def __init__(self, store: TableStore, job: str, *, resume: bool = False) -> None:
        self._store = store
        self._job = job
        last_run = get_last_run(store, job)
        self.is_resumed = (
            resume and last_run is not None and last_run["status"] != SUCCEEDED
        )
        self._id = last_run["id"] if self.is_resumed else uuid.uuid4().hex

    def has_finished(self, step: str) -> bool:
        return self._store.notes.get(f"{self._job}/step/{step}") == self._id

    def step(self, step: str, action: Callable[[], Result]) -> Result | None:
        """Run the action and return its result, or return None if this run has already completed the step."""
        if self.has_finished(step):
            log.info("%s: %s was finished before", self._job, step)
            return None
        start_time = time.monotonic()
        result = action()
        self._store.commit(notes={f"{self._job}/step/{step}": self._id})
        log.info("%s: %s took %.1f s", self._job, step, time.monotonic() - start_time)
        return result

    def __enter__(self) -> "Run":
        self._record(RUNNING, None)
        return self

    def __exit__(
        self, kind: type | None, exc: BaseException | None, _traceback: object
    ) -> None:
        if exc is None:
            self._record(SUCCEEDED, None)
        else:
            self._record(FAILED, f"{kind.__name__}: {exc}".splitlines()[0])

    def _record(self, status: str, error: str | None) -> None:
        self._store.commit(
            notes={
                f"{self._job}/run": {"id": self._id, "status": status, "error": error}
            }
        )
