"""File system utilities built on the Hadoop FileSystem API and Spark's Hadoop configuration."""

import re
import uuid
from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

PARQUET_SUFFIX = ".parquet"


def join(folder: str, *names: str) -> str:
    """Join path components onto a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def decode_uri(uri: str) -> str:
    """Decode a percent-encoded URI, such as a row's ``_metadata.file_path``."""
    return unquote(uri)


def get_relative_path(spark: SparkSession, path: str, folder: str) -> str:
    """Return ``path`` relative to its ancestor directory ``folder``."""
    return "/".join(path.split("/")[depth(spark, folder) - depth(spark, path) :])


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern, sorted and relative to it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, join(escape_glob(folder), pattern))
    pattern_depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )
    return sorted("/".join(path.split("/")[-pattern_depth:]) for path in matches)


def contains_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a Parquet file or contains a committed one at any depth."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return False
    root = qualify_path(spark, path)
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        file_path = files.next().getPath().toString()
        if file_path.endswith(PARQUET_SUFFIX) and not re.search(
            "/[._]", file_path[len(root) :]
        ):
            return True
    return False


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, such as a report or a marker file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing one."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, source_path = _resolve_hadoop_path(spark, path)
    _, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {path} to {target}")


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = join(parent, f"{label}-{uuid.uuid4().hex}")
    make_folder(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a directory created by ``make_temporary_folder`` in this run; raise for any other."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.cancelDeleteOnExit(hadoop_path):
        raise ValueError(f"{path} is no temporary folder of this run")
    fs.delete(hadoop_path, True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", str(path))


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
