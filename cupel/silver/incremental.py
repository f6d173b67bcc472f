"""Incremental loads that process only new bronze files.

Progress is tracked by file rather than by date, so late-arriving orders are always picked up. It is stored with the
data, so an interrupted run creates no duplicates, and full loads, streams and maintenance jobs can run in between.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cupel.datasets import SALES, Dataset
from cupel.errors import RewrittenSourceError
from cupel.functions.dates import read_date
from cupel.silver.layer import SilverLayer
from cupel.sources import storage
from cupel.sources.csv_files import list_csv_files
from cupel.sources.tables import create_local_df, union_all

LOAD_NO_COLUMN = "load_no"

_FINISHED_MARKER_PREFIX = "_finished-load-"


def read_unloaded_rows(
    dataset: Dataset,
    files: Sequence[str],
    silver: SilverLayer,
    read_files: Callable[..., DataFrame] | None = None,
    loaded_sources: Sequence[Row] | None = None,
) -> DataFrame | None:
    """Return the source rows in ``files`` not yet loaded to silver, or None if every file is fully loaded.

    ``read_files`` reads a subset of the files and defaults to the bronze CSV reader.
    If the folder's ``sources`` are already collected, pass them as ``loaded_sources`` to avoid rereading them.
    """
    read_files = read_files or (lambda paths: dataset.file_rows(silver.spark, paths))
    if not files or not silver.folder(dataset.name).exists():
        return read_files(files) if files else None
    if loaded_sources is None:
        incoming_df = create_local_df(
            silver.spark, [(path,) for path in files], "source string"
        )
        loaded_sources = (
            silver.folder(dataset.name)
            .sources()
            .join(incoming_df, "source", "semi")
            .collect()
        )
    loaded_years_by_file: dict[str, set[int | None]] = {path: set() for path in files}
    for path, year in loaded_sources:
        if path in loaded_years_by_file:
            loaded_years_by_file[path].add(year)
    # A regular load covers the whole file (year is None), while a backfill covers only its own year.
    pending_files = {
        path: years for path, years in loaded_years_by_file.items() if None not in years
    }

    def read_excluding_years(years: frozenset[int]) -> DataFrame:
        df = read_files(
            [
                path
                for path, loaded_years in pending_files.items()
                if loaded_years == years
            ]
        )
        return (
            df.where(~F.zeroifnull(F.year(read_date("order_date"))).isin(*years))
            if years
            else df
        )

    return (
        union_all(
            map(read_excluding_years, set(map(frozenset, pending_files.values())))
        )
        if pending_files
        else None
    )


def was_loaded_from(files: Sequence[str], loaded_sources: Sequence[Row]) -> bool:
    """Return whether a folder's ``loaded_sources`` are non-empty and all appear in ``files``."""
    return bool(loaded_sources) and set(files).issuperset(
        row.source for row in loaded_sources
    )


def check_no_rewritten_exports(
    dataset: Dataset, files: Sequence[str], silver: SilverLayer
) -> None:
    """Raise an error if ``files`` include the first delivery of an export that was rewritten after being loaded."""
    first_delivery_pattern = r"\A(.*)/delivery-1/part-\d+-([0-9a-f-]{36})"

    def extract_write_ids(sources_df: DataFrame, id_column: str) -> DataFrame:
        export_path, write_id = (
            F.regexp_extract("source", first_delivery_pattern, group)
            for group in (1, 2)
        )
        return (
            sources_df.select(export_path.alias("export"), write_id.alias(id_column))
            .where("export != ''")
            .distinct()
        )

    if (
        first_deliveries := [(path,) for path in files if "/delivery-1/" in path]
    ) and silver.folder(dataset.name).exists():
        incoming_df = create_local_df(silver.spark, first_deliveries, "source string")
        loaded_df = silver.folder(dataset.name).sources()
        if (
            conflict := extract_write_ids(incoming_df, "new")
            .join(extract_write_ids(loaded_df, "old"), "export")
            .where("new != old")
            .first()
        ):
            raise RewrittenSourceError(
                f"{conflict.export} was landed anew since it was loaded; replace {dataset.name}"
            )


def load_new_sales(bronze: str, silver: SilverLayer) -> DataFrame:
    """Append all bronze sales rows not yet loaded to silver and return the full dataset.

    If this job created the dataset, each row has a ``load_no`` identifying the run that added it. An
    interrupted run reuses its number when restarted.
    """
    spark = silver.spark
    folder = silver.folder(SALES.name)
    load_no = (
        max(storage.numbered(spark, folder.root, _FINISHED_MARKER_PREFIX), default=0)
        + 1
    )
    files = list_csv_files(spark, [SALES.bronze_pattern(bronze)])
    check_no_rewritten_exports(SALES, files, silver)
    new_df = read_unloaded_rows(SALES, files, silver)
    is_initial_load = not folder.exists()
    if new_df is not None or is_initial_load:
        new_df = SALES.no_rows(spark) if new_df is None else new_df
        include_load_no = (
            is_initial_load or LOAD_NO_COLUMN in folder.layout().schema.names
        )
        silver.load(
            SALES,
            new_df,
            "append",
            further={LOAD_NO_COLUMN: F.lit(load_no)} if include_load_no else None,
        )
    storage.mark(
        spark, storage.join(folder.root, f"{_FINISHED_MARKER_PREFIX}{load_no}")
    )
    return silver.read(SALES)
