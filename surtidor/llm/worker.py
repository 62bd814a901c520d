"""What a Python worker keeps between tasks: objects such as a loaded tokenizer, but no memory it has freed."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from types import ModuleType
from typing import Any

import pyarrow as pa

_SHELF = "surtidor_worker_objects"


def kept(key: str, make: Callable[[], Any]) -> Any:
    """The object kept under ``key`` in this worker process, made on first use."""
    shelf = sys.modules.setdefault(_SHELF, ModuleType(_SHELF)).__dict__
    if key not in shelf:
        shelf[key] = make()
    return shelf[key]


def give_back_memory() -> None:
    """Return freed memory to the system. Workers live on beside the executor, which needs it for the next stage."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def lean(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function over a task's batches that gives back its memory at the end."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        give_back_memory()

    return whole
