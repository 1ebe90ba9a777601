"""Release unused Python worker memory between groups."""

import inspect
from collections.abc import Callable
from functools import wraps

import pyarrow as pa


def releases_memory(step: Callable) -> Callable:
    """Decorate a UDF to return unused memory to the OS when it finishes.

    Spark reuses idle Python workers. Without this, each would retain its peak memory footprint,
    so an executor's usage would be the sum of its workers' peaks.
    """

    def grouped_wrapper(table):
        result = step(table)
        _release_unused_memory()
        return result

    def cogrouped_wrapper(left, right):
        result = step(left, right)
        _release_unused_memory()
        return result

    def iterator_wrapper(batches):
        yield from step(batches)
        _release_unused_memory()

    # Preserve the function's arity, which Spark uses to decide what arguments to pass.
    if len(inspect.signature(step).parameters) == 2:
        return wraps(step)(cogrouped_wrapper)
    return wraps(step)(
        iterator_wrapper if inspect.isgeneratorfunction(step) else grouped_wrapper
    )


def _release_unused_memory() -> None:
    # Include the system pool because NumPy arrays use the same allocator.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
