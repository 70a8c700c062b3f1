"""Hadoop file system helpers for listings, moves and small text file I/O.

Endpoints and credentials come from the session's ``spark.hadoop.*`` settings.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so readers resolve it consistently."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob characters such as ``*``, ``[`` and ``{`` so Spark reads the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def walk_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Recursively yield each file's relative path, such as "/a/b", and size in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)

    def walk(parent: JavaObject, prefix: str) -> Iterator[tuple[str, int]]:
        for status in fs.listStatus(parent):
            path = status.getPath()
            relative_path = f"{prefix}/{path.getName()}"
            yield from (
                walk(path, relative_path)
                if status.isDirectory()
                else [(relative_path, status.getLen())]
            )

    return walk(hadoop_path, "") if fs.exists(hadoop_path) else iter(())


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. The target must not already exist."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not move {source} to {target}")


def merge(spark: SparkSession, source: str, target: str) -> None:
    """Recursively merge ``source`` into ``target``, moving each new folder in a single rename."""
    if not is_folder(spark, target):
        move(spark, source, target)
        return
    for name in list_names(spark, source):
        merge(spark, f"{source}/{name}", f"{target}/{name}")


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file or folder, within or across file systems."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    if not file_util.copy(
        *_get_filesystem_and_path(spark, source),
        *_get_filesystem_and_path(spark, target),
        False,
        hadoop_conf,
    ):
        raise OSError(f"Could not copy {source} to {target}")


def read_last_file(spark: SparkSession, folder: str, suffix: str) -> str | None:
    """Read the file with the given suffix whose name sorts last, or return None if none match.

    Only that file name is fetched from the JVM, regardless of how many files match.
    """
    fs, pattern = _get_filesystem_and_path(spark, f"{escape_glob(folder)}/*{suffix}")
    matches = fs.globStatus(pattern)
    return (
        read_text(spark, f"{folder}/{matches[-1].getPath().getName()}")
        if matches
        else None
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file.

    Raises:
        FileExistsError: If the path already exists. The existing file is left unchanged.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = f"{qualify_path(spark, parent)}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only if this process created it and all of its files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
