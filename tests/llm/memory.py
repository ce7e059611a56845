"""Measuring the working memory of code that runs inside tasks."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable


def measure_peak_bytes(work: Callable[[], object]) -> int:
    """The most that Python and NumPy have allocated at one time during ``work``. Arrow's buffers are not seen."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
