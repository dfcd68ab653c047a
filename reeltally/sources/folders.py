"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def join(folder: str, *names: str) -> str:
    """Join path segments onto a folder, which may be a local path or a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def uri_to_literal_path(uri: str) -> str:
    """Decode a URI reported by Spark and escape glob characters so it matches only that file."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the folder's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under the folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def create(spark: SparkSession, folder: str) -> None:
    """Create the folder if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which is atomic on every file system; fail if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file if the path does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())


def create_temp_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted when the application exits; fail if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_owned_folder(
    spark: SparkSession, folder: str, on_exit: bool = False
) -> None:
    """Delete a folder created by the current run, immediately or when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if on_exit:
        fs.deleteOnExit(hadoop_path)
    else:
        fs.delete(hadoop_path, True)
