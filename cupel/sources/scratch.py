"""Scratch storage in the cluster's shared checkpoint folder."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cupel.errors import CupelError
from cupel.sources import storage

# Root folder of each session's active ``disposable_scratch`` context. Each micro-batch has its own session.
_temporary_roots: dict[SparkSession, str] = {}


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new path under ``spark.checkpoint.dir``, which every executor can reach and which outlives each of them."""
    return storage.join(_scratch_root(spark), f"{label}-{uuid.uuid4().hex}")


def temporary_scratch_folder(
    spark: SparkSession, label: str
) -> AbstractContextManager[str]:
    """Return a context manager for a ``scratch_folder`` that is deleted on exit."""
    return storage.transient_folder(spark, _scratch_root(spark), label)


@contextmanager
def disposable_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect all scratch data written in this context to a new folder, and delete that folder on exit.

    A job's result is evaluated lazily and may read its scratch tables, so write or show it inside the context.
    """
    previous_root = _temporary_roots.get(spark)
    with temporary_scratch_folder(spark, "run") as folder:
        _temporary_roots[spark] = folder
        try:
            yield
        finally:
            del _temporary_roots[spark]
            if previous_root:
                _temporary_roots[spark] = previous_root


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    This truncates the lineage, survives executor loss, and gives downstream joins accurate size statistics.
    """
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, label), observation.get


def _scratch_root(spark: SparkSession) -> str:
    return _temporary_roots.get(spark) or _shared_folder(spark)


def _shared_folder(spark: SparkSession) -> str:
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise CupelError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_temp_folder().name


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a local temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="cupel-", ignore_cleanup_errors=True)
