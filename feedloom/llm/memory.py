"""Release unused memory to the operating system after a computation finishes."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable
from functools import wraps
from typing import Any, TypeVar

import pyarrow as pa

Result = TypeVar("Result")


def releases_memory(job: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate a job that allocates large arrays in this process so that unused memory is released when it returns.

    Arrow and glibc cache freed blocks for reuse. A process that only submits Spark jobs afterwards never reuses
    them, and would otherwise hold them until it exits.
    """

    @wraps(job)
    def wrapper(*args: Any, **kwargs: Any) -> Result:
        result = job(*args, **kwargs)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(ctypes.c_size_t(0))
        return result

    return wrapper
