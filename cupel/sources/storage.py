"""File system utilities for any storage the Spark session can access (HDFS, S3, ABFS, GCS, local).

These helpers handle only paths, sizes, marker files and small metadata files. Nothing is ever deleted except a
``transient_folder``, which is cleaned up by the context manager that owns it.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import unquote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# Archive folder for replaced data. Spark readers ignore names with a leading underscore.
REPLACED = "_replaced"

_SCHEME_AND_AUTHORITY = re.compile(r"([A-Za-z][\w+.-]*:(//[^/]*)?)?")


class DiskUsage(NamedTuple):
    """File count and total size of a path."""

    files: int
    bytes: int


def join(folder: str, *names: str) -> str:
    """Join ``folder`` and ``names`` into a single path."""
    return "/".join([str(folder).rstrip("/"), *names])


def literal(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, which resolves the same way on every node."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Convert a fully qualified ``path`` to a percent-encoded URI, the form Spark reports for input files."""
    return _hadoop_path(spark, path).toUri().toString()


def from_uri(uri: str) -> str:
    """Decode a ``uri`` reported by Spark into a normalized path."""
    return unquote(uri).replace(":///", ":/", 1)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``, without expanding globs."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_children(
    spark: SparkSession, folder: str, pattern: str = "[^_.]*"
) -> list[str]:
    """Return the sorted names in ``folder`` that match ``pattern``. The default excludes hidden entries."""
    return [
        path.rpartition("/")[2]
        for path in glob_paths(spark, join(literal(folder), pattern))
    ]


def numbered(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the integer suffixes of the ``<prefix><N>`` entries in ``folder``, in ascending order."""
    suffixes = (
        name.removeprefix(prefix) for name in list_children(spark, folder, prefix + "*")
    )
    return sorted(
        int(suffix) for suffix in suffixes if suffix.removeprefix("-").isdecimal()
    )


def get_disk_usage(spark: SparkSession, path: str) -> DiskUsage:
    """Return the file count and total size of a file or folder, including subfolders."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return DiskUsage(summary.getFileCount(), summary.getLength())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    fs, source_path = _resolve_fs_and_path(spark, source)
    _, target_path = _resolve_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path`` if it is missing. An empty file cannot be partially written."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.create(hadoop_path, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file under a temporary name, then rename it to ``path``. Fail if ``path`` exists."""
    temp_path = join(path.rpartition("/")[0], f"_incoming-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    return read_first_bytes(spark, path, (1 << 31) - 1).decode()


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read up to ``count`` bytes from the start of a file."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(count))


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the non-hidden contents of ``source`` into ``target``, merging subfolders. Safe to retry if interrupted."""
    for name in list_children(spark, source):
        if exists(spark, join(target, name)):
            move_files(spark, join(source, name), join(target, name))
        else:
            move(spark, join(source, name), join(target, name))


@contextmanager
def transient_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a unique temporary folder path under ``parent`` and delete the folder on exit."""
    folder = join(parent, f"{label}-{uuid.uuid4().hex}")
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def swapping_in(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging folder. On success, its subfolders replace those of the same name in ``folder``.

    Spark's overwrite mode deletes existing data before the new data is committed. Here, existing data stays in
    place until the write completes and is then archived under ``REPLACED``, subject to the owner's retention policy.
    """
    with transient_folder(spark, folder, "_incoming") as staging_dir:
        yield staging_dir
        for name in list_children(spark, staging_dir):
            if exists(spark, join(folder, name)):
                set_aside(spark, folder, [name])
            move(spark, join(staging_dir, name), join(folder, name))


def set_aside(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Archive the named children of ``folder`` under ``REPLACED``, which hides them from readers."""
    archive_dir = join(folder, REPLACED, uuid.uuid4().hex)
    for name in names:
        move(spark, join(folder, name), join(archive_dir, name))


def _resolve_fs_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    return _file_system(spark, _SCHEME_AND_AUTHORITY.match(path).group()), _hadoop_path(
        spark, path
    )


@lru_cache(maxsize=16)
def _file_system(spark: SparkSession, store: str) -> JavaObject:
    """Return the Hadoop ``FileSystem`` for ``store``, using the session's credentials.

    The result is cached because each lookup copies the entire Hadoop configuration.
    """
    return _hadoop_path(spark, f"{store}/").getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return _path_class(spark)(path)


@lru_cache(maxsize=16)
def _path_class(spark: SparkSession) -> JavaClass:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")
