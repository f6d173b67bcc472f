"""SparkSession setup and helpers for running Spark jobs concurrently."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 10

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads and micro-batches repeat the same plans, so reuse generated code instead of recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Config key for the maximum number of open files per write task, and the value ``unsorted_writes`` sets.
CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters", "64"

# Number of active ``unsorted_writes`` contexts per session. Contexts in different threads may overlap.
_unsorted_write_ref_counts: Counter[SparkSession] = Counter()
_unsorted_write_lock = Lock()


def build_session(
    app_name: str = "cupel",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. The library's results do not depend on these settings."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Read a size config value such as '128MB' and return it in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent writers, so write tasks keep one file open per partition instead of sorting rows.

    Beyond the ``CONCURRENT_WRITERS_CONF`` limit, a task sorts its remaining rows. An existing session setting is kept.
    """
    with _unsorted_write_lock:
        if (
            owns_conf := spark in _unsorted_write_ref_counts
            or spark.conf.get(CONCURRENT_WRITERS_CONF[0], None) is None
        ):
            spark.conf.set(*CONCURRENT_WRITERS_CONF)
            _unsorted_write_ref_counts[spark] += 1
    try:
        yield
    finally:
        if owns_conf:
            with _unsorted_write_lock:
                _unsorted_write_ref_counts[spark] -= 1
                if not _unsorted_write_ref_counts[spark]:
                    del _unsorted_write_ref_counts[spark]
                    spark.conf.unset(CONCURRENT_WRITERS_CONF[0])


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently, and return the results in input order.

    This lets small datasets use the cores that a large one leaves idle. All jobs run to completion
    before the first failure is raised.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
