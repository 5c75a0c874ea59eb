"""File listing and small-file I/O on any file system available through the session's Hadoop configuration."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from shoptrail.errors import MissingInputError


@dataclass(frozen=True)
class StoredFile:
    """A file found by :func:`walk`."""

    path: str
    """Path relative to the listed folder, with ``/`` as the separator."""
    location: str
    size: int


def _get_hadoop_class(spark: SparkSession, class_name: str) -> Any:
    return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")


def locate(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = _get_hadoop_class(spark, "fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    fs, path = locate(spark, location)
    return fs.exists(path)


def total_size(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, path = locate(spark, location)
    return fs.getContentSummary(path).getLength()


def uri(spark: SparkSession, location: str) -> str:
    """Return a listed file's URI as Spark reports it in ``_metadata.file_path``."""
    return _get_hadoop_class(spark, "fs.Path")(location).toUri().toString()


def _list_children(spark: SparkSession, folder: str) -> list:
    fs, path = locate(spark, folder)
    if not fs.exists(path):
        raise MissingInputError(f"The folder {folder} does not exist")
    return list(fs.listStatus(path))


def list_subfolders(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return a mapping of name to location for the immediate subfolders of ``folder``."""
    paths = [
        child.getPath()
        for child in _list_children(spark, folder)
        if child.isDirectory()
    ]
    return dict(sorted((path.getName(), path.toString()) for path in paths))


def walk(spark: SparkSession, folder: str, prefix: str = "") -> Iterator[StoredFile]:
    """Recursively yield every file under a folder, including the empty and hidden files that Spark's readers skip."""
    for child in _list_children(spark, folder):
        location = child.getPath().toString()
        path = prefix + location.rpartition("/")[2]
        if child.isDirectory():
            yield from walk(spark, location, f"{path}/")
        else:
            yield StoredFile(path, location, child.getLen())


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that the location is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def read_json(spark: SparkSession, location: str) -> dict:
    """Read a small JSON document."""
    fs, path = locate(spark, location)
    if not fs.exists(path):
        raise MissingInputError(f"The file {location} does not exist")
    with closing(fs.open(path)) as stream:
        return json.loads(
            _get_hadoop_class(spark, "io.IOUtils").readFullyToByteArray(stream)
        )


def write_text(
    spark: SparkSession, location: str, text: str, *, replace: bool = False
) -> None:
    """Write a small text file in place."""
    fs, path = locate(spark, location)
    with closing(fs.create(path, replace)) as stream:
        stream.write(text.encode())


def write_json(
    spark: SparkSession, location: str, document: dict, *, replace: bool = True
) -> None:
    """Write a small JSON document atomically.

    With ``replace=False`` the call fails if the document already exists.
    """
    text = json.dumps(document, indent=2, ensure_ascii=False)
    fs, path = locate(spark, location)
    if not fs.getConf().get(f"fs.AbstractFileSystem.{fs.getUri().getScheme()}.impl"):
        # Some object store connectors cannot rename over an existing file, but their writes are atomic on close.
        write_text(spark, location, text, replace=replace)
        return

    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    write_text(spark, temp_path.toString(), text)
    rename_enum = _get_hadoop_class(spark, "fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
    file_context = _get_hadoop_class(spark, "fs.FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    file_context.rename(fs.makeQualified(temp_path), fs.makeQualified(path), options)
