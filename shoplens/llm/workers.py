"""Memory of the Python workers, which Spark keeps running for later tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def return_memory() -> None:
    """Give memory that this process has freed back to the system; both Arrow and the C library keep it otherwise."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def returns_memory(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """For functions given to mapInArrow: an idle worker then holds little beside the memory of the next task."""
    @wraps(run)
    def tidy(batches: Batches) -> Batches:
        try:
            yield from run(batches)
        finally:
            return_memory()

    return tidy
