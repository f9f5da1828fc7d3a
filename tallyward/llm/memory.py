"""Limits on Python worker memory, which is outside the executor heap and is neither tracked nor spilled by Spark."""

import ctypes
import sys

import pyarrow as pa

from tallyward.runtime import BATCH_BYTES, limit_batches

__all__ = ["BATCH_BYTES", "limit_batches", "release_freed_memory"]


def release_freed_memory() -> None:
    """Return unused allocator memory to the OS. Python workers are reused, so it would otherwise outlive the task."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
