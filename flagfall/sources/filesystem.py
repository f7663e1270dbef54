"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, folder: str, pattern: str):
    """Return glob matches as a Java array, so large listings stay in the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{literal_glob(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def literal_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def contains_path(spark: SparkSession, folder: str, path: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""
    folder_uri, path_uri = (
        qualify_path(spark, name).rstrip("/") + "/" for name in (folder, path)
    )
    return path_uri.startswith(folder_uri)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under a folder that match a glob pattern. Intended for small listings."""
    return [status.getPath().toString() for status in _glob(spark, folder, pattern)]


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path under a folder matches a glob pattern."""
    return len(_glob(spark, folder, pattern)) > 0


def all_entries_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether every entry in a folder matches a glob pattern. True for an empty or missing folder."""
    return len(_glob(spark, folder, pattern)) == len(_glob(spark, folder, "*"))


def stamp(spark: SparkSession, path: str) -> list[list]:
    """Return the name, size and modification time of a file or a small folder's entries, for change detection."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(
        [status.getPath().getName(), status.getLen(), status.getModificationTime()]
        for status in statuses
    )


def read_parquet_summary(spark: SparkSession, path: str) -> tuple[str, int]:
    """Read the schema string and row count from a Parquet file's footer."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    source = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(hadoop_path, fs.getConf())
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
        source
    )
    try:
        return (
            reader.getFileMetaData().getSchema().getFields().toString(),
            reader.getRecordCount(),
        )
    finally:
        reader.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file. Raise ``ValueError`` if it is corrupt."""
    return read_bytes(spark, path).decode()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    except Py4JJavaError as error:
        if "ChecksumException" in str(error):
            raise ValueError(f"{path} does not match its checksum") from error
        raise
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.draft"
    write_text(spark, temp_path, text)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(_get_fs_and_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"could not create {path}")


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy ``source`` to ``target``, overwriting any existing file."""
    source_fs, source_path = _get_fs_and_path(spark, source)
    target_fs, target_path = _get_fs_and_path(spark, target)
    spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
        source_fs.open(source_path),
        target_fs.create(target_path, True),
        target_fs.getConf(),
        True,
    )


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new hidden staging folder under ``parent``. Only that folder is deleted on exit."""
    folder = f"{parent}/_staging-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)
