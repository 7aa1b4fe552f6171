"""Jobs made of several steps: one after the other, or side by side."""

import json
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from time import sleep
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from riskfuse import filesystem

log = logging.getLogger(__name__)

Step = Callable[[], Any]


def run_concurrently(spark: SparkSession, *steps: Step) -> list[Any]:
    """Run independent steps at once, so that their Spark jobs share the cluster; return their results."""
    with ThreadPoolExecutor() as pool:
        running = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [step.result() for step in running]


def _run_with_retries(step: Step, retries: int, delay: float) -> Any:
    for _ in range(retries):
        try:
            return step()
        except Exception:
            log.warning(
                "step %s failed and is tried again in %g s",
                step.__name__,
                delay,
                exc_info=True,
            )
        sleep(delay)
    return step()


def _count_completed_steps(notice: dict[str, Any] | None, names: list[str]) -> int:
    """How many steps the run that left this notice completed, if that run is unfinished."""
    if not notice or notice["status"] == "success":
        return 0
    return min(
        names.index(notice["step"]) + (notice["status"] == "stopped"), len(names) - 1
    )


def run_steps(
    spark: SparkSession,
    steps: Sequence[Step],
    notices: str,
    retries: int = 0,
    stop_after: str | None = None,
    resume: bool = False,
    retry_delay: float = 0,
) -> Any:
    """Run the steps in order, then leave a notice of the outcome as JSON in the folder ``notices``.

    Steps go by their function's name and must be safe to repeat. One that still fails after its
    retries, each ``retry_delay`` seconds later, ends the run with its error. ``resume`` skips the steps
    that the last run completed before it failed or was stopped. The result is that of the last step, or
    None after ``stop_after``.
    """
    names = [step.__name__ for step in steps]
    if stop_after not in (None, *names):
        raise ValueError(f"cannot stop after {stop_after!r}; the steps are {names}")

    def notify(status: str, step: Step, error: str | None = None) -> None:
        now = datetime.now(UTC)
        notice = json.dumps(
            {
                "status": status,
                "step": step.__name__,
                "error": error,
                "at": now.isoformat(),
            }
        )
        filesystem.write_text_atomically(
            spark, f"{notices}/{now:%Y%m%dT%H%M%S.%f}Z.json", notice
        )
        log.info("%s: %s", notices, notice)

    done = (
        _count_completed_steps(filesystem.read_last_json(spark, notices), names)
        if resume
        else 0
    )
    for step in steps[done:]:
        try:
            result = _run_with_retries(step, retries, retry_delay)
        except Exception as error:
            notify("failure", step, str(error))
            raise
        if step.__name__ == stop_after:
            notify("stopped", step)
            return None
    notify("success", steps[-1])
    return result
