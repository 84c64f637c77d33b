"""Running many small, independent Spark writes concurrently from the driver."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Callable, Iterable, TypeVar

T = TypeVar("T")

#: Concurrent small jobs; each one is a metadata-sized write (an empty folder).
MAX_CONCURRENT_JOBS = 16


def run_all(action: Callable[[T], None], items: Iterable[T], workers: int = MAX_CONCURRENT_JOBS) -> None:
    """Apply ``action`` to every item, several Spark jobs at a time; errors propagate."""
    items = list(items)
    if not items:
        return
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        for future in [pool.submit(action, item) for item in items]:
            future.result()
