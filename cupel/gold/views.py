"""The gold schema: named SQL views over silver directories. No data is copied."""

import hashlib
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel.datasets import SERVED_DATASETS, Dataset, filter_served_datasets
from cupel.functions.text import quote_name, quote_sql_literal
from cupel.session import run_concurrently
from cupel.silver.layer import SilverLayer
from cupel.sources import storage
from cupel.sources.scratch import scratch_folder
from cupel.sources.snapshots import SNAPSHOT_COLUMN
from cupel.sources.tables import union_all

LIVE_RELEASE = "live_release"


class GoldSchema:
    """A schema of views in the session catalog, created if it does not exist."""

    def __init__(self, spark: SparkSession, name: str = "gold"):
        self.spark = spark
        self.name = name
        # An in-memory catalog ends with the session, so it should not leave a warehouse directory behind.
        is_persistent = spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
        location = (
            ""
            if is_persistent
            else f"LOCATION {quote_sql_literal(scratch_folder(spark, 'schema'))}"
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_name(name)} {location}")

    def identifier(self, view: str) -> str:
        """Return the quoted, schema-qualified name of ``view``."""
        return f"{quote_name(self.name)}.{quote_name(view)}"

    def read(self, view: str) -> DataFrame:
        """Read ``view`` as a DataFrame."""
        return self.spark.table(self.identifier(view))

    def define(self, view: str, query: str) -> None:
        """Create or update a view. An existing view is altered, because replacing it would briefly drop it."""
        command = "ALTER" if self.has(view) else "CREATE"
        self.spark.sql(f"{command} VIEW {self.identifier(view)} AS {query}")

    def serve_folder(self, view: str, path: str) -> None:
        """Define a view over all rows and columns of a Parquet directory, including files appended later."""
        self.define(view, f"SELECT * FROM {self.folder_scan(path)}")

    def serve_folders(
        self, view: str, paths: Sequence[str], schema: StructType
    ) -> None:
        """Define a view over Parquet directories on one file system, or an empty view with ``schema`` if there are none."""
        if not paths:
            null_columns = ", ".join(
                f"NULL::{field.dataType.simpleString()} AS {quote_name(field.name)}"
                for field in schema
            )
            self.define(view, f"SELECT {null_columns} WHERE false")
            return
        parent = posixpath.commonprefix(paths).rpartition("/")[0]
        relative_paths = ",".join(path.removeprefix(f"{parent}/") for path in paths)
        self.serve_folder(
            view, storage.join(storage.literal(parent), "{" + relative_paths + "}")
        )

    def folder_scan(self, path: str) -> str:
        """Return a SQL table reference for the Parquet directory ``path``."""
        return f"parquet.{quote_name(storage.qualify_path(self.spark, path))}"

    def serve_text_columns(self, view: str, path: str, columns: Sequence[str]) -> None:
        """Define a view over the string ``columns`` of all Parquet files under ``path``. Files may lack some columns.

        A direct scan would infer the schema from a single file, so an external table declares it instead.
        """
        name = f"{view}_files"
        table = self.identifier(name)
        location = quote_sql_literal(storage.qualify_path(self.spark, path))
        if self.has(name):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
            existing_columns = self.read(name).columns
            if new_columns := [
                column for column in columns if column not in existing_columns
            ]:
                self.spark.sql(
                    f"ALTER TABLE {table} ADD COLUMNS ({_build_string_columns_ddl(new_columns)})"
                )
        else:
            self.spark.sql(
                f"CREATE TABLE {table} ({_build_string_columns_ddl(columns)}) USING parquet "
                f"OPTIONS (recursiveFileLookup true) LOCATION {location}"
            )
        self.spark.catalog.refreshTable(table)
        self.define(view, f"SELECT {', '.join(map(quote_name, columns))} FROM {table}")

    def publish(
        self,
        silver: SilverLayer,
        datasets: Sequence[Dataset] = SERVED_DATASETS,
        by_release: bool = False,
    ) -> list[str]:
        """Publish a view for each served dataset and return the view names. Call again after replacing a dataset."""
        names = [dataset.name for dataset in filter_served_datasets(datasets)]
        self.serve(silver, names, by_release)
        return names

    def serve(
        self, silver: SilverLayer, names: Sequence[str], by_release: bool = False
    ) -> None:
        """Point the views ``names`` at their current silver snapshots. If any dataset is missing, no view changes.

        Once a layer is served ``by_release``, it stays in that mode so that all its views switch atomically.
        Retries if silver changes concurrently, so a slow caller cannot leave a stale view.
        """
        served_snapshots = None
        while True:
            release_views = self._followers(silver)
            if (
                snapshots := silver.current_snapshots(
                    dict.fromkeys([*names, *release_views])
                )
            ) == served_snapshots:
                return
            if by_release or release_views:
                self._follow_release(silver, snapshots)
            else:
                run_concurrently(
                    self.spark,
                    lambda name: self.serve_folder(name, silver.folder(name).current()),
                    names,
                )
            served_snapshots = snapshots

    def _followers(self, silver: SilverLayer) -> list[str]:
        """Return the names of the views that track the live release of ``silver``."""
        columns = self.read(LIVE_RELEASE).columns if self.has(LIVE_RELEASE) else []
        return columns[1:] if columns[:1] == [self._layer_mark(silver)] else []

    def _layer_mark(self, silver: SilverLayer) -> str:
        return (
            "layer_"
            + hashlib.sha256(
                storage.qualify_path(self.spark, silver.root).encode()
            ).hexdigest()[:16]
        )

    def _follow_release(self, silver: SilverLayer, snapshots: dict[str, int]) -> None:
        def define_release_view(name: str) -> None:
            folder = silver.folder(name)
            folder.set_aside_other_layouts()
            self.define(
                name,
                f"SELECT * EXCEPT ({SNAPSHOT_COLUMN}) FROM {self.folder_scan(folder.root)} "
                f"WHERE {SNAPSHOT_COLUMN} = (SELECT {quote_name(name)} FROM {self.identifier(LIVE_RELEASE)})",
            )

        snapshot_columns = ", ".join(
            f"{snapshot_id} AS {quote_name(name)}"
            for name, snapshot_id in sorted(snapshots.items())
        )
        self.define(
            LIVE_RELEASE,
            f"SELECT true AS {self._layer_mark(silver)}, {snapshot_columns}",
        )
        run_concurrently(self.spark, define_release_view, snapshots)

    def describe(self, views: Sequence[str]) -> DataFrame:
        """Return each view's qualified name, column names and row count, using a single query."""
        selects = (
            f"SELECT {quote_sql_literal(f'{self.name}.{view}')} AS view_name, "
            f"{quote_sql_literal(','.join(self.read(view).columns))} AS column_names, "
            f"count(*) AS row_count FROM {self.identifier(view)}"
            for view in views
        )
        return self.spark.sql(" UNION ALL ".join(selects))

    def count_nulls(self, views: Sequence[str]) -> DataFrame:
        """Return the row count and null count for each column of each view, scanning each view once."""

        def count_non_nulls(view: str) -> DataFrame:
            df = self.read(view)
            map_entries = ", ".join(
                f"{quote_sql_literal(name)}, count({quote_name(name)})"
                for name in df.columns
            )
            counts_df = df.selectExpr(
                quote_sql_literal(view), "count(*)", f"map({map_entries})"
            )
            return counts_df.toDF("view_name", "row_count", "filled")

        column_counts_df = union_all(
            run_concurrently(self.spark, count_non_nulls, views)
        ).selectExpr("*", "explode(filled)")
        return column_counts_df.selectExpr(
            "view_name",
            "key AS column_name",
            "row_count",
            "row_count - value AS null_count",
        )

    def has(self, name: str) -> bool:
        """Return whether the schema contains a view or table called ``name``."""
        # A lookup by schema and name does not resolve the view, so it works even if the view's directory was deleted.
        return self.spark._jsparkSession.catalog().tableExists(self.name, name)


def gold_views_publish(
    spark: SparkSession, data_dir: str, silver: str | None = None
) -> DataFrame:
    """Load the datasets in ``data_dir`` into silver, create or update their views, and return a summary of each view."""
    layer = SilverLayer(spark, silver)
    gold = GoldSchema(spark)
    layer.load_tables(data_dir)
    gold.publish(layer)
    # Every later run publishes over existing views, so publish again and report on that state.
    return gold.describe(gold.publish(layer))


def _build_string_columns_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"{quote_name(name)} string" for name in names)
