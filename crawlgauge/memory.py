"""Memory management for Spark's Python processes."""

import ctypes
import sys

import pyarrow as pa


def release_free_memory() -> None:
    """Release unused pages cached by the allocators to the operating system.

    Spark reuses Python workers across tasks and stages. Without this, each worker would stay at
    the peak memory usage of its largest batch, even while idle. The same applies to the driver
    process after it has fitted a model.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.pythonapi, "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))
