"""Rollback of a load that replaced a dataset with bad data."""

import logging

from cupel.datasets import Dataset
from cupel.gold.views import GoldSchema
from cupel.silver.layer import SilverLayer

log = logging.getLogger(__name__)


def roll_back(silver: SilverLayer, gold: GoldSchema, dataset: Dataset) -> None:
    """Restore a silver dataset and its view to the snapshot before the last replacement; fast regardless of data size.

    Appends don't create snapshots and can't be rolled back. Rolling back a purge restores the purged rows.
    """
    restored_snapshot = silver.folder(dataset.name).roll_back()
    gold.publish(silver, [dataset])
    log.info("silver %s is back at %s", dataset.name, restored_snapshot)
