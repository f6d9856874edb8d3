"""Release unused Python worker memory between tasks."""

from __future__ import annotations

import ctypes
import platform
import weakref

import pyarrow as pa
from pyspark import TaskContext


def release_memory_after_task() -> None:
    """Register a finalizer that returns this worker's freed memory to the OS after the task ends.

    Spark reuses Python workers across tasks. Without this, each worker would retain its peak
    memory on top of whatever the executor runs next.
    """
    task_context = TaskContext.get()
    if task_context is not None and not hasattr(task_context, "memory_release"):
        task_context.memory_release = weakref.finalize(task_context, _release_memory)


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
