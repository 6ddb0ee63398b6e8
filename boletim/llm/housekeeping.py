"""Giving back memory and disk that finished work no longer needs."""

from __future__ import annotations

import ctypes
import functools
import gc
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession


def tidy(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Let a task's Python worker return its free memory to the system when the task ends.

    Spark keeps idle workers for a minute.  Each would hold on to the memory of its last task, and
    an executor can have several next to the ones at work.
    """

    @functools.wraps(work)
    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
        if trim:
            trim(0)

    return run


def drop_old_shuffles(spark: SparkSession) -> None:
    """Have Spark remove the shuffle files of steps whose results are checkpointed.

    It does so when the driver's JVM collects its garbage, which a large heap can put off until
    several copies of all texts lie on the executors' disks.  Some files are let go only by a later
    collection, after the cleaner has worked off the ones before.
    """
    for pause in (0.5, 0.5, 0):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(pause)
