"""Command-line interface. Each command runs one job and prints its report, or writes it to ``--out``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from cupel.commands import COMMANDS
from cupel.commands.streams import STREAMS
from cupel.datasets import read_definitions
from cupel.errors import CupelError
from cupel.jobs import JOBS
from cupel.session import build_session
from cupel.sources.csv_files import csv_errors_explained
from cupel.sources.scratch import disposable_scratch


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    return key, value


_KEY_VALUE_ARG_OPTIONS = {
    "type": _parse_key_value,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}

# argparse settings for each command parameter. Parameters with a default become optional flags.
_PARAMETER_OPTIONS = {
    "source": {"help": "location that the manifest's addresses are relative to"},
    "base_url": {"help": "URL that the manifest's addresses are relative to"},
    "manifest": {"help": "JSON manifest"},
    "bronze": {"help": "bronze location"},
    "silver": {"help": "silver location"},
    "files": {"help": "folder of CSV files, or a name pattern"},
    "updates": {"help": "Parquet file or folder of customer updates"},
    "inbox": {"help": "where the files arrive"},
    "target": {"help": "folder that the job keeps up to date"},
    "progress": {
        "help": "folder that records this load's progress; take a new one for a new load"
    },
    "dataset": {"help": "name of a silver dataset"},
    "columns": {"nargs": "+", "help": "columns to order by, the most filtered first"},
    "statement": {"help": "SQL query"},
    "batch_no": {
        "type": int,
        "help": "number of the delivery; give the same one to repeat it",
    },
    "year": {"type": int, "help": "order year to rebuild (default: all)"},
    "job": {"choices": sorted(JOBS), "metavar": "job", "help": "one of: %(choices)s"},
    "feed": {
        "choices": sorted(STREAMS),
        "metavar": "feed",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "bronze location, or folder of <table>.parquet source tables"},
    "datasets": {
        "type": read_definitions,
        "help": "JSON file of your own dataset definitions",
    },
    "mode": {"choices": ("replace", "append"), "help": "default: %(default)s"},
    "strict_dates": {
        "action": "store_true",
        "help": "fail on an unreadable date instead of loading null",
    },
    "require_sources": {
        "action": "store_true",
        "help": "fail on a missing export instead of leaving it out",
    },
    "open_folders": {
        "action": "store_true",
        "help": "keep new datasets as plain Parquet folders for other engines",
    },
    "only_absent": {
        "action": "store_true",
        "help": "keep the files that bronze already has",
    },
    "file_bytes": {"type": int, "help": "target file size (default: %(default)s)"},
    "every": {"help": "keep running and look for files this often, such as '1 minute'"},
    "option": {
        **_KEY_VALUE_ARG_OPTIONS,
        "help": "a parameter of the job, such as top=20 or silver=/lake/silver",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per ``COMMANDS`` function, derived from its signature and docstring."""
    parser = argparse.ArgumentParser(
        prog="cupel", description="Bronze, silver and gold layers for retail data."
    )
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="command")
    for name, handler in COMMANDS.items():
        description = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        for parameter in list(inspect.signature(handler).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(
                    parameter.name, **_PARAMETER_OPTIONS[parameter.name]
                )
            else:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    **{
                        "default": parameter.default,
                        **_PARAMETER_OPTIONS[parameter.name],
                    },
                )
        subparser.add_argument(
            "--out", help="write the whole result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            help="rows to print without --out (default: %(default)s)",
        )
        subparser.add_argument(
            "--conf", **_KEY_VALUE_ARG_OPTIONS, help="a Spark or storage setting"
        )
    return parser


def _strip_jvm_stacktrace(error: Exception) -> str:
    return str(error).partition("JVM stacktrace:")[0].strip()


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in ``argv`` and return the exit status."""
    args = vars(build_parser().parse_args(argv))
    command, output_path, num_rows, settings = (
        args.pop(name) for name in ("command", "out", "show", "conf")
    )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cupel").setLevel(logging.INFO)
    spark = build_session(settings=dict(settings))
    try:
        with disposable_scratch(spark), csv_errors_explained():
            result_df = COMMANDS[command](spark, **args)
            if output_path:
                result_df.write.parquet(output_path)
            else:
                result_df.show(num_rows, truncate=False)
    except (CupelError, AnalysisException) as error:
        print(f"cupel: {_strip_jvm_stacktrace(error)}", file=sys.stderr)
        return 1
    return 0
