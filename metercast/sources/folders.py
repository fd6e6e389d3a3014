"""File and directory utilities for any Hadoop-compatible file system."""

import uuid
from bisect import bisect
from collections.abc import Callable, Container, Iterable
from contextlib import closing

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _locate(spark, location)
    return file_system.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a directory."""
    file_system, path = _locate(spark, location)
    return file_system.isDirectory(path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    file_system, path = _locate(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory contains Spark's ``_SUCCESS`` marker."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_complete_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of subdirectories that contain a ``_SUCCESS`` marker."""
    locations = (f"{folder}/{name}" for name in children(spark, folder))
    return [location for location in locations if is_complete(spark, location)]


def partitions(
    spark: SparkSession, data_sets: Iterable[str], column: str, wanted: Container[int]
) -> list[str]:
    """Return the datasets' partition paths whose integer ``column`` value is in ``wanted``."""
    return [
        f"{folder}/{name}"
        for folder in data_sets
        for name in children(spark, folder)
        if name.startswith(f"{column}=")
        and int(name.removeprefix(f"{column}=")) in wanted
    ]


def count_numbered_entries(spark: SparkSession, folder: str) -> int:
    """Count entries named 1, 2, 3, ... by binary search, with a fixed number of existence checks."""
    file_system, path = _locate(spark, folder)

    def is_missing(number: int) -> bool:
        return not file_system.exists(path.suffix(f"/{number}"))

    return 0 if is_missing(1) else bisect(range(1, 2**31), False, key=is_missing)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file into a string."""
    file_system, path = _locate(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically. Raise ``FileExistsError`` if it already exists."""
    file_system, path = _locate(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path)) as stream:
        stream.write(text.encode())
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"another job has written {location}")


def publish(
    spark: SparkSession, folder: str, name: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` on a staging directory, then rename it to ``<folder>/<name>``.

    Readers never see partial output. Any previous version is archived in ``<folder>/superseded``.
    """
    archive_path = f"{folder}/superseded/{name}-{uuid.uuid4().hex}"
    write(f"{archive_path}-next")
    file_system, target = _locate(spark, f"{folder}/{name}")
    moves = (
        [(target, _locate(spark, archive_path)[1])]
        if file_system.exists(target)
        else []
    )
    for source, destination in [
        *moves,
        (_locate(spark, f"{archive_path}-next")[1], target),
    ]:
        if not file_system.rename(source, destination):
            raise OSError(f"could not move {source} to {destination}")
