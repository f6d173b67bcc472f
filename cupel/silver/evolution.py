"""Schema evolution for uploads: a silver dataset that stores every column as a string and adds new ones on arrival."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.bronze.uploads import (
    classify_lines,
    get_field_by_name,
    is_sales_file,
    read_upload_lines,
    filter_record_lines,
    materialize_headers,
)
from cupel.functions.text import column, empty_to_null
from cupel.gold.views import GoldSchema
from cupel.silver.layer import SilverLayer
from cupel.sources import storage
from cupel.sources.scratch import temporary_scratch_folder
from cupel.sources.snapshots import SnapshotFolder
from cupel.sources.tables import read_parquet, create_local_df

UPLOAD_FIELDS = "upload_fields"

VALID_NAME_PATTERN = r"\A[a-z0-9_]+\z"

_COLUMNS_SCHEMA = "column_name string, first_load int"


class EvolvingUploads:
    """Numbered loads of uploaded files, with metadata tracking which load introduced each column.

    Loads are append-only and never rewrite earlier files. Readers use the recorded schema, which
    avoids merging all Parquet footers; a column missing from a file is read as null.
    """

    def __init__(
        self, silver: SilverLayer, gold: GoldSchema, name: str = UPLOAD_FIELDS
    ):
        self._gold, self._name = gold, name
        self._root = storage.join(silver.root, name)
        self._record = SnapshotFolder(
            silver.spark, storage.join(self._root, "_columns")
        )

    def columns(self) -> dict[str, int]:
        """Map each column name to the load that introduced it, oldest first."""
        column_rows = (
            self._record.read(_COLUMNS_SCHEMA).collect()
            if self._record.exists()
            else []
        )
        return dict(
            sorted(column_rows, key=lambda row: (row.first_load, row.column_name))
        )

    def append(
        self, load_no: int, classified_df: DataFrame, headers_df: DataFrame
    ) -> None:
        """Append the classified lines of the files in ``headers_df`` and refresh the view.

        Load numbers must increase; an already completed load is skipped.
        """
        sales_headers_df, columns = headers_df.where(is_sales_file()), self.columns()
        names_df = (
            sales_headers_df.select(F.explode("names").alias("name"))
            .where(F.col("name").rlike(VALID_NAME_PATTERN))
            .distinct()
        )
        if load_no > self._record.progress() and (
            incoming_columns := sorted(row.name for row in names_df.collect())
        ):
            values_df = filter_record_lines(classified_df).select(
                *(get_field_by_name(name).alias(name) for name in incoming_columns)
            )
            values_df = values_df.withColumns(
                {name: empty_to_null(column(name)) for name in incoming_columns}
            )
            with storage.swapping_in(
                headers_df.sparkSession, self._root
            ) as staging_dir:
                values_df.write.parquet(storage.join(staging_dir, f"load-{load_no}"))
            columns |= {
                name: load_no for name in incoming_columns if name not in columns
            }
            columns_df = create_local_df(
                headers_df.sparkSession, columns.items(), _COLUMNS_SCHEMA
            )
            self._record.replace(columns_df.coalesce(1), load_no)
        if columns:
            self._gold.serve_text_columns(self._name, self._root, list(columns))

    def column_report(self) -> DataFrame:
        """Report each column's first load, with row and non-null counts queried from the view."""
        columns, report_rows = self.columns(), []
        if columns:
            values_df = self._gold.read(self._name).selectExpr("posexplode(array(*))")
            counts_by_pos = {
                pos: counts
                for pos, *counts in values_df.groupBy("pos")
                .agg(F.count("*"), F.count("col"))
                .collect()
            }
            report_rows = [
                (*entry, *counts_by_pos.get(pos, (0, 0)))
                for pos, entry in enumerate(columns.items())
            ]
        return create_local_df(
            self._record.spark,
            report_rows,
            f"{_COLUMNS_SCHEMA}, row_count bigint, filled_count bigint",
        )


def silver_schema_evolution(
    spark: SparkSession, data_dir: str, silver: str | None = None
) -> DataFrame:
    """Append uploads one arrival year at a time, and report each column's first year and completeness."""
    lines_df = read_upload_lines(spark, data_dir)
    headers_df = materialize_headers(lines_df).withColumn("year", F.year("arrived_at"))
    dataset = EvolvingUploads(SilverLayer(spark, silver), GoldSchema(spark))
    with temporary_scratch_folder(spark, "records") as staging_dir:
        # Parse the lines once and partition by year, so each load reads only its own partition.
        parsed_df = filter_record_lines(classify_lines(lines_df, headers_df)).select(
            "kind", "names", "fields", "year"
        )
        parsed_df.write.partitionBy("year").parquet(staging_dir)
        staged_df = read_parquet(spark, staging_dir, parsed_df.schema)
        for year in sorted(
            row.year for row in headers_df.select("year").distinct().collect()
        ):
            dataset.append(
                year,
                *(df.where(F.col("year") == year) for df in (staged_df, headers_df)),
            )
    return dataset.column_report().withColumnRenamed("first_load", "first_load_year")
