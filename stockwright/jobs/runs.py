"""What makes a job restartable: it is logged, published as a whole, and done only once."""

import getpass
import inspect
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass, field
from datetime import datetime
from functools import wraps
from hashlib import sha256
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from stockwright.sources.run_log import FAILED, SKIPPED, SUCCEEDED
from stockwright.sources.scratch import scratch_scope
from stockwright.sources.warehouse import Draft, Mark, Warehouse


class ReusedRunError(ValueError):
    """A job was given a finished run together with other arguments than it had then."""


def running_user() -> str:
    try:
        return getpass.getuser()
    except (KeyError, OSError):
        # Containers often run under a user id that has no name.
        return "unknown"


@dataclass(frozen=True)
class Run:
    """One run of a job. Starting a job again with an equal time and label is a restart.

    ``at`` is the time that the job stamps on what it writes. ``label`` tells apart runs of one job
    within the same second.
    """

    at: datetime = field(default_factory=datetime.now)
    user: str = field(default_factory=running_user)
    label: str = ""

    def batch_id(self, prefix: str) -> str:
        """The id under which the run is logged, such as ``SD_20250915020000``."""
        return "_".join(filter(None, [prefix, f"{self.at:%Y%m%d%H%M%S}", self.label]))


def run_once(
    warehouse: Warehouse,
    job: str,
    batch_id: str,
    mark: Mark,
    work: Callable[[Draft], None],
) -> None:
    """Do the work on a draft and publish it, unless an earlier attempt has. Log the attempt."""
    entry = warehouse.run_log.start(job, batch_id)
    status = FAILED
    try:
        draft = warehouse.draft()
        if done := warehouse.finished(mark.work):
            if done != mark:
                raise ReusedRunError(
                    f"{mark.work} was done with ({done.arguments}); "
                    f"give ({mark.arguments}) a run with another time or label"
                )
            status = SKIPPED
            return
        with scratch_scope(warehouse.spark):
            work(draft)
        warehouse.publish(draft, mark)
        status = SUCCEEDED
    finally:
        warehouse.run_log.close(entry, status)


def restartable(batch_prefix: str = "RUN") -> Callable[[Callable], Callable]:
    """Make a job of a function that takes a ``Draft`` and a ``Run``.

    Called with a ``Warehouse`` in place of the draft, the job is logged under its name and runs
    through ``run_once``. Called with a draft, it becomes part of the caller's changes.

    A restart must have the same arguments. A DataFrame counts as the same if it reads the same
    files or, without any, holds the same rows.
    """

    def decorate(work: Callable) -> Callable:
        @wraps(work)
        def job(target: Warehouse | Draft, run: Run, *args, **kwargs) -> None:
            if isinstance(target, Draft):
                work(target, run, *args, **kwargs)
                return
            name = work.__name__
            batch_id = run.batch_id(batch_prefix)
            call = inspect.signature(work).bind(target, run, *args, **kwargs)
            mark = Mark(f"{name}/{batch_id}", _describe_arguments(call))
            run_once(
                target,
                name,
                batch_id,
                mark,
                lambda draft: work(draft, run, *args, **kwargs),
            )

        return job

    return decorate


def _describe_arguments(call: inspect.BoundArguments) -> str:
    def describe(value: Any) -> str:
        if isinstance(value, DataFrame):
            return _describe_rows(value)
        return str(sorted(value) if isinstance(value, set) else value)

    call.apply_defaults()
    _, _, *own = call.arguments.items()
    return ", ".join(f"{name}={describe(value)}" for name, value in own)


def _describe_rows(rows: DataFrame) -> str:
    if files := sorted(rows.inputFiles()):
        return f"<{len(files)} files, {sha256(repr(files).encode()).hexdigest()[:16]}>"
    count, digest = rows.agg(
        F.count("*"), F.sum(xxhash64("*").cast("decimal(20,0)"))
    ).first()
    return f"<{count} rows, {digest}>"


def run_concurrently(tables: Draft, *steps: Callable[[], Any]) -> list:
    """Run steps that write different tables at the same time, and return their results.

    A job's smaller writes then use the executors that its larger ones leave idle.
    """
    with_job_properties = inheritable_thread_target(tables.spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [
            pool.submit(copy_context().run, with_job_properties(step)) for step in steps
        ]
    return [step.result() for step in running]
