"""A bronze-to-gold load that can resume after an interruption, skipping completed datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cupel.datasets import SERVED_DATASETS, Dataset
from cupel.gold.views import GoldSchema
from cupel.session import run_concurrently
from cupel.silver.layer import SilverLayer
from cupel.sources import storage
from cupel.sources.tables import create_local_df

_RUN = "run-"
_ATTEMPTED = "attempted-in-"
_FINISHED = "finished-in-"


class LoadProgress:
    """Tracks the runs of a single load with empty marker files under ``root``. Each new load needs its own root."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root

    def begin_run(self) -> int:
        """Record the start of a run and return its number."""
        run_number = max(storage.numbered(self._spark, self._root, _RUN), default=0) + 1
        storage.mark(self._spark, storage.join(self._root, f"{_RUN}{run_number}"))
        return run_number

    def record_attempt(self, dataset: Dataset, run_number: int) -> None:
        """Record that the given run started loading ``dataset``."""
        storage.mark(
            self._spark,
            storage.join(self._root, dataset.name, f"{_ATTEMPTED}{run_number}"),
        )

    def record_finish(self, dataset: Dataset, run_number: int) -> None:
        """Record that the given run finished loading ``dataset``."""
        storage.mark(
            self._spark,
            storage.join(self._root, dataset.name, f"{_FINISHED}{run_number}"),
        )

    def attempts(self, dataset: Dataset) -> int:
        """Return the number of runs that attempted to load ``dataset``."""
        return len(
            storage.numbered(
                self._spark, storage.join(self._root, dataset.name), _ATTEMPTED
            )
        )

    def finished_in(self, dataset: Dataset) -> int | None:
        """Return the number of the run that loaded ``dataset``, or None if it is unfinished."""
        return min(
            storage.numbered(
                self._spark, storage.join(self._root, dataset.name), _FINISHED
            ),
            default=None,
        )


def resume_load(
    bronze: str,
    silver: SilverLayer,
    gold: GoldSchema,
    progress: LoadProgress,
    datasets: Sequence[Dataset] = SERVED_DATASETS,
) -> list[str]:
    """Load the datasets not marked as finished in ``progress``, in order, and return their names.

    Each attempt writes its own snapshot, so partial output from an interrupted attempt is never read.
    The views are updated only after all datasets have finished.
    """
    run_number = progress.begin_run()
    pending_datasets = [
        dataset for dataset in datasets if progress.finished_in(dataset) is None
    ]
    for dataset in pending_datasets:
        progress.record_attempt(dataset, run_number)
        silver.load(dataset, dataset.bronze_rows(silver.spark, bronze), "replace")
        progress.record_finish(dataset, run_number)
    gold.publish(silver, datasets)
    return [dataset.name for dataset in pending_datasets]


def build_progress_report(
    gold: GoldSchema,
    progress: LoadProgress,
    datasets: Sequence[Dataset] = SERVED_DATASETS,
) -> DataFrame:
    """Report the finishing run, attempt count and view row count for each dataset of a completed load."""

    def build_report_row(dataset: Dataset) -> tuple:
        return (
            dataset.name,
            progress.finished_in(dataset),
            progress.attempts(dataset),
            gold.read(dataset.name).count(),
        )

    rows = run_concurrently(gold.spark, build_report_row, datasets)
    return create_local_df(
        gold.spark,
        rows,
        "dataset string, finished_in_run int, attempts int, row_count bigint",
    )
