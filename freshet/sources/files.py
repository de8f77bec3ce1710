"""File utilities built on the Hadoop FileSystem API, so they also support HDFS and object stores."""

import hashlib
import json
from contextlib import closing
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Directories with more entries than this are listed by Spark rather than iterated on the driver.
_MAX_DRIVER_LISTING_ENTRIES = 200

# Exceptions raised when reading a file that is being overwritten or whose write was interrupted.
_PARTIAL_READ_ERRORS = ("ChecksumException", "EOFException", "FileNotFoundException")


class FileSummary(NamedTuple):
    """Data file count, total and largest file size in bytes, and a hash of the file metadata."""

    files: int
    size: int
    largest: int
    digest: str


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or directory in epoch milliseconds."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it doesn't already exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.createNewFile(hadoop_path)


def summarize_files(spark: SparkSession, path: str) -> FileSummary:
    """Summarize data files at ``path`` by name, size and modification time without opening them."""
    fs, hadoop_path = _locate(spark, path)
    entries = fs.listStatus(hadoop_path)
    if len(entries) > _MAX_DRIVER_LISTING_ENTRIES or any(
        entry.isDirectory() for entry in entries
    ):
        files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        digest = "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
        sizes = ("coalesce(sum(length), 0)", "coalesce(max(length), 0)")
        return FileSummary(*files_df.selectExpr("count(*)", *sizes, digest).first())
    metadata = (
        (e.getPath().getName(), e.getLen(), e.getModificationTime()) for e in entries
    )
    data_files = sorted(
        entry for entry in metadata if not entry[0].startswith(("_", "."))
    )
    sizes = [size for _, size, _ in data_files]
    digest = hashlib.blake2b(repr(data_files).encode(), digest_size=8).hexdigest()
    return FileSummary(len(data_files), sum(sizes), max(sizes, default=0), digest)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create or overwrite a small JSON file."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(value, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file, returning None if it is missing or partially written."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    try:
        with closing(fs.open(hadoop_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in _PARTIAL_READ_ERRORS:
            return None
        raise
