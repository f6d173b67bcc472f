"""CLI command registry. Each command takes a SparkSession and its arguments, and returns a report DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cupel.commands import inspection, loading, serving, streams, upkeep

COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "load": loading.load_command,
    "daily": loading.daily_command,
    "land": loading.land_command,
    "fetch": loading.fetch_command,
    "infer": inspection.infer_command,
    "lines": inspection.lines_command,
    "silver": loading.silver_command,
    "resume": loading.resume_command,
    "release": loading.release_command,
    "increment": loading.increment_command,
    "uploads": loading.uploads_command,
    "merge-sales": upkeep.merge_sales_command,
    "merge-customers": upkeep.merge_customers_command,
    "purge": upkeep.purge_command,
    "backfill": upkeep.backfill_command,
    "compact": upkeep.compact_command,
    "cluster": upkeep.cluster_command,
    "changes": inspection.changes_command,
    "rollback": upkeep.rollback_command,
    "superseded": inspection.superseded_command,
    "publish": serving.publish_command,
    "sql": serving.sql_command,
    "preview": inspection.preview_command,
    "reconcile": inspection.reconcile_command,
    "stream": streams.stream_command,
    "run": serving.run_command,
}
