"""Stage completion tracking for resumable, long-running jobs."""

import json
from collections.abc import Callable

from wattloom.home import Home
from wattloom.sources.files import Folder

_COMPLETE = "complete"


class JobRun:
    """A job run that resumes the last run in `home` if it is incomplete, or starts a new one."""

    def __init__(self, home: Home, job_name: str):
        runs_dir = Folder(home.spark, f"{home.path}/progress/{job_name}")
        last_run = runs_dir.last_name("*")
        run_number = (
            1
            if last_run is None
            else int(last_run) + runs_dir.has(f"{last_run}/{_COMPLETE}")
        )
        self.name = f"{job_name}_{run_number}"
        self._finished = Folder(home.spark, f"{runs_dir.path}/{run_number:08}")

    def finish(self, *stages: Callable[[], dict | None]) -> dict:
        """Run the stages in order, skipping those already completed in this run.

        An interrupted stage restarts from the beginning, so each must be idempotent. A stage may
        return a small dict of metrics; the result merges those of all stages, even skipped ones.
        """
        metrics = {}
        for stage in stages:
            if not self._finished.has(stage.__name__):
                self._finished.create_text(stage.__name__, json.dumps(stage() or {}))
            metrics.update(json.loads(self._finished.read_text(stage.__name__)))
        self._finished.create_text(_COMPLETE, "")
        return metrics
