"""Filesystem operations that the DataFrame API does not provide.

These use the Hadoop FileSystem API, so they work on any storage the cluster can read. They never
delete anything except temporary directories they created.
"""

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

COMPLETE_MARKER = "_COMPLETE"


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted files and directories that match a path or glob pattern."""
    fs, hadoop_path = _locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def iter_data_files(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Lazily yield the files Spark would read at or below a path or glob pattern."""
    fs, hadoop_path = _locate(spark, pattern)
    for status in fs.globStatus(hadoop_path) or []:
        root = status.getPath().toString()
        listing = fs.listFiles(status.getPath(), True)
        while listing.hasNext():
            path = listing.next().getPath().toString()
            if not re.search("/[_.]", path.removeprefix(root)):
                yield path


def first_input_file(spark: SparkSession, pattern: str) -> str:
    """Return the first file from :func:`iter_data_files`, or raise ``FileNotFoundError``."""
    for path in iter_data_files(spark, pattern):
        return path
    raise FileNotFoundError(f"no input files at {pattern}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file written by :func:`write_text`."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file. The destination must not already exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.rename(hadoop_path, _locate(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete it recursively on exit."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so the driver and executors resolve the same location."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def open_in_task(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a full URI. Python workers have no Hadoop client."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def is_readable_in_tasks(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`open_in_task` supports the filesystem of ``path``."""
    try:
        open_in_task(qualify_path(spark, path))
    except (OSError, pa.ArrowException):
        return False
    return True


def find_last_sequence_number(
    spark: SparkSession, path_of: Callable[[int], str]
) -> int:
    """Return the highest sequence number whose path exists, or 0 if there is none.

    Uses exponential search to avoid a directory listing, so numbers must be contiguous from 1.
    """
    upper = 1
    while exists(spark, path_of(upper)):
        upper *= 2
    search_range = range(upper // 2 + 1, upper)
    return upper // 2 + bisect_left(
        search_range, True, key=lambda n: not exists(spark, path_of(n))
    )


def next_version(spark: SparkSession, root: str) -> int:
    """Return the version after the highest ``v<number>-<kind>`` in ``root``, committed or not."""
    return 1 + max(
        map(parse_version, matching_paths(spark, f"{root}/v[0-9]*-*")), default=0
    )


def version_folder(root: str, version: int, kind: str) -> str:
    """Build the path of a version directory."""
    return f"{root}/v{version:09d}-{kind}"


def parse_version(folder: str) -> int:
    """Parse the version number from a version directory's path."""
    return int(folder.rpartition("/v")[2].partition("-")[0])


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Commit a version directory with an empty marker file. Readers skip uncommitted versions."""
    fs, marker = _locate(spark, f"{folder}/{COMPLETE_MARKER}")
    fs.create(marker, False).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a version directory has been committed."""
    return exists(spark, f"{folder}/{COMPLETE_MARKER}")


def list_complete_versions(spark: SparkSession, root: str) -> list[str]:
    """List the committed version directories in ``root``, oldest first."""
    markers = matching_paths(spark, f"{root}/v[0-9]*-*/{COMPLETE_MARKER}")
    return [marker.rpartition("/")[0] for marker in markers]
