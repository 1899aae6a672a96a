"""Utilities for reducing Python worker memory usage between job steps."""

import ctypes
import sys
from collections.abc import Callable
from functools import wraps

import pyarrow as pa


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system.

    Spark reuses its Python workers, and the two allocators can't reuse each other's freed memory.
    Without this, every worker, busy or idle, retains the sum of both allocators' peak usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def releases_memory(function: Callable) -> Callable:
    """Decorate `function` to call `release_memory` after it returns and its locals are freed."""

    @wraps(function)
    def wrapper(*args):
        result = function(*args)
        release_memory()
        return result

    return wrapper
