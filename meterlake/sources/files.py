"""File utilities for any storage Spark can access, built on the Hadoop FileSystem API."""

from __future__ import annotations

import time
from collections.abc import Callable
from contextlib import closing
from urllib.parse import quote

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's config."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def make_arrow_path_resolver(spark: SparkSession, root: str) -> Callable[[str], tuple]:
    """Return a function that resolves a URI under ``root`` to a PyArrow file system and path.

    The function runs in tasks, accepts Hadoop-style URIs, and needs only PyArrow on executors.
    """
    file_system, _ = resolve_hadoop_path(spark, root)
    s3_options = (
        build_s3_options(file_system.getConf().get)
        if file_system.getScheme() == "s3a"
        else None
    )

    def resolve_path(uri: str) -> tuple:
        from pyarrow import fs

        if s3_options:
            return fs.S3FileSystem(**s3_options), uri.partition("://")[2]
        return fs.FileSystem.from_uri(quote(uri, safe=":/@"))

    return resolve_path


def build_s3_options(get_conf: Callable[[str], str | None]) -> dict[str, str]:
    """Build PyArrow ``S3FileSystem`` options from a bucket's S3A settings."""
    s3a_keys = {
        "endpoint_override": "endpoint",
        "region": "endpoint.region",
        "access_key": "access.key",
        "secret_key": "secret.key",
        "session_token": "session.token",
    }
    options = {option: get_conf(f"fs.s3a.{key}") for option, key in s3a_keys.items()}
    options["scheme"] = (
        "http" if get_conf("fs.s3a.connection.ssl.enabled") == "false" else "https"
    )
    return {option: value for option, value in options.items() if value}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def find_existing_paths(
    spark: SparkSession, directory: str, names: list[str]
) -> list[str]:
    """Return the full paths of the ``names`` that exist in ``directory``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    return [
        f"{directory}/{name}"
        for name in names
        if file_system.exists(hadoop_path.suffix(f"/{name}"))
    ]


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or ``[]`` if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def get_mtime_millis(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds, by the storage system's clock."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file. Empty files appear atomically on any storage, so can be markers."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def set_mtimes_in_name_order(spark: SparkSession, directory: str) -> None:
    """Set the modification times of a directory's files one second apart, in name order."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    now = int(time.time())
    for age_seconds, name in enumerate(reversed(list_directory(spark, directory))):
        file_system.setTimes(
            hadoop_path.suffix(f"/{name}"), (now - age_seconds) * 1000, -1
        )
