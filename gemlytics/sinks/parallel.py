"""Running several independent writes of one cached result at the same time.

Each write is its own Spark job.  Submitting them together lets the scheduler
fill the cluster with all of their tasks instead of waiting for the smallest
job's stragglers six times over.  The first error is raised after all writes
have finished.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor


def run_concurrently(writes: Sequence[Callable[[], None]], max_parallel: int = 8) -> None:
    if len(writes) <= 1:
        for w in writes:
            w()
        return
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(writes))) as pool:
        futures = [pool.submit(w) for w in writes]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
