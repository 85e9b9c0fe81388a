"""File system utilities for shared storage, using the session's Hadoop configuration.

Output is never deleted or overwritten. New versions are written alongside old ones under a
higher number, so an interrupted job cannot corrupt data that readers are using.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import ArrowException, fs
from pyspark.sql import SparkSession

from formcast.session import is_local


def get_shared_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every executor can reach.

    A local session without the setting gets a temporary folder. A cluster must name its own.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="formcast-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path under the shared root."""
    return f"{get_shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory under the shared root and delete it on exit."""
    folder = new_scratch_path(spark, purpose)
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    hadoop_fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        hadoop_fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves identically in every process."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified path to an Arrow file system and path, since tasks have no session."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


def is_arrow_accessible(folder: str) -> bool:
    """Check whether Arrow can access an existing, fully qualified directory; some storage is Hadoop-only."""
    try:
        arrow_fs, arrow_path = resolve_arrow_path(folder)
        return arrow_fs.get_file_info(arrow_path).type == fs.FileType.Directory
    except (ArrowException, OSError):
        return False


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_fs.mkdirs(hadoop_path)


def list_suffixes(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """List the entry names that start with ``prefix``, with it removed. Empty if ``folder`` is missing."""
    hadoop_fs, pattern = _resolve_hadoop_path(spark, f"{folder}/{prefix}*")
    return [
        entry.getPath().getName().removeprefix(prefix)
        for entry in hadoop_fs.globStatus(pattern)
    ]


def list_entry_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the numbers of the entries named ``<prefix><number>``, in ascending order."""
    return sorted(map(int, list_suffixes(spark, folder, prefix)))


def next_numbered_path(spark: SparkSession, folder: str, prefix: str) -> str:
    """Return the path of the next ``<prefix><number>`` entry, starting from 1."""
    return f"{folder}/{prefix}{max(list_entry_numbers(spark, folder, prefix), default=0) + 1}"


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file or directory to its final path, which must not already exist."""
    hadoop_fs, target = _resolve_hadoop_path(spark, path)
    hadoop_fs.mkdirs(target.getParent())
    if hadoop_fs.exists(target):
        raise FileExistsError(f"{path} already exists; is another job writing there?")
    if not hadoop_fs.rename(_resolve_hadoop_path(spark, staging_path)[1], target):
        raise OSError(f"could not publish {staging_path} as {path}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file by writing to a staging path and renaming it."""
    staging_path = f"{path.rpartition('/')[0]}/.staged-{uuid.uuid4().hex}"
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = hadoop_fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    publish(spark, staging_path, path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = hadoop_fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
