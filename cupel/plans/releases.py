"""Atomic refresh of all silver datasets while analysts query the gold views.

Updating seven views one at a time would let a query join new sales to old customers. Instead, each
view selects its snapshot through the single-row view ``live_release``, the only view a refresh alters.
Spark resolves a view once per query and constant-folds the value into a partition filter, so a query
reads the files of exactly one release.
"""

from collections.abc import Sequence

from cupel.datasets import SERVED_DATASETS, Dataset
from cupel.errors import CupelError
from cupel.gold.views import GoldSchema
from cupel.session import run_concurrently
from cupel.silver.layer import RowSource, SilverLayer
from cupel.sources.table_folders import OpenFolder


def enable_release_views(
    silver: SilverLayer, gold: GoldSchema, datasets: Sequence[Dataset] = SERVED_DATASETS
) -> None:
    """Bind the views to the live release, starting from the current silver data. Later publishes keep this binding."""
    if open_folder_names := [
        dataset.name
        for dataset in datasets
        if isinstance(silver.folder(dataset.name), OpenFolder)
    ]:
        raise CupelError(
            f"a release needs snapshots, but {', '.join(open_folder_names)} are open folders"
        )
    gold.publish(silver, datasets, by_release=True)


def publish_release(
    source: RowSource,
    silver: SilverLayer,
    gold: GoldSchema,
    datasets: Sequence[Dataset] = SERVED_DATASETS,
) -> dict[str, int]:
    """Write a new snapshot of every dataset, switch all views atomically, and return the snapshot numbers.

    The datasets' columns must not change. If any write fails, readers are unaffected.
    """
    enable_release_views(silver, gold, datasets)
    snapshot_numbers = {
        dataset.name: silver.folder(dataset.name).next_number() for dataset in datasets
    }

    def write_snapshot(dataset: Dataset) -> None:
        silver.prepare(dataset, source(dataset), "replace", same_columns=True)

    run_concurrently(silver.spark, write_snapshot, datasets)
    silver.record_release(snapshot_numbers)
    gold.publish(silver, datasets)
    return snapshot_numbers
