"""Path utilities for the cluster's shared file system."""

from __future__ import annotations

import atexit
import posixpath
import re
import tempfile
import uuid
from contextlib import closing
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession


class Location:
    """A path on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/") or "/"

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, posixpath.join(self.path, name))

    def __str__(self) -> str:
        return self.path

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self.hadoop()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self.hadoop()
        return file_system.isFile(path)

    def resolve(self, path: str) -> Location:
        """Resolve ``path`` relative to this folder, unless it is absolute or a URI."""
        return Location(self.spark, path) if re.match(r"\w+:/", path) else self / path

    def extent(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes for this path."""
        file_system, path = self.hadoop()
        summary = file_system.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def holds_parquet(self) -> bool:
        """Check whether this file, or the folder's first non-hidden, non-empty file, is Parquet."""
        file_system, path = self.hadoop()
        files = file_system.listFiles(path, True)
        while files.hasNext():
            file = files.next()
            if file.getLen() and not file.getPath().getName().startswith(("_", ".")):
                with closing(file_system.open(file.getPath())) as stream:
                    return stream.readNBytes(4) == b"PAR1"
        return False

    def absolute(self) -> str:
        """Return the absolute path without the scheme and host."""
        file_system, path = self.hadoop()
        return file_system.makeQualified(path).toUri().getPath()

    def matches(self, pattern: str) -> list[str]:
        """List the paths under this folder that match a glob pattern."""
        file_system, path = Location(
            self.spark, f"{escape_glob(self.path)}/{pattern}"
        ).hadoop()
        return [
            status.getPath().toString() for status in file_system.globStatus(path) or []
        ]

    def make_folder(self) -> None:
        file_system, path = self.hadoop()
        file_system.mkdirs(path)

    def read_text(self) -> str:
        file_system, path = self.hadoop()
        with closing(file_system.open(path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str, replace: bool = False) -> None:
        self.write_bytes(text.encode(), replace)

    def write_bytes(self, content: bytes, replace: bool = False) -> None:
        """Write a small file. Fails if the file already exists, unless ``replace`` is set."""
        file_system, path = self.hadoop()
        with closing(file_system.create(path, replace)) as stream:
            stream.write(content)


def escape_glob(path: str) -> str:
    """Escape characters in a path that Spark readers would interpret as glob syntax."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def get_shared_root(spark: SparkSession) -> Location:
    """The library's corner of the folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that setting out. It gets a temporary folder,
    which goes when the program ends.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = Path(_get_local_root().name).as_uri()
    return Location(spark, root) / "chronofleet"


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    folder = tempfile.TemporaryDirectory(
        prefix="chronofleet-", ignore_cleanup_errors=True
    )
    atexit.register(folder.cleanup)
    return folder


def get_job_folder(
    spark: SparkSession, output_path: str | None, job_name: str
) -> Location:
    """Return a job's folder for tables and checkpoints: ``output_path`` or a new shared folder.

    Rerunning a job with the same folder resumes or overwrites its previous output. Any other
    non-empty folder is rejected, so a job can never overwrite data it did not write.
    """
    if output_path is None:
        folder = get_shared_root(spark) / f"{job_name}-{uuid.uuid4().hex}"
    else:
        folder = Location(spark, output_path)
    job_marker = folder / f"_job_{job_name}"
    if not job_marker.exists():
        if folder.is_file() or folder.matches("*"):
            raise FileExistsError(
                f"{folder} is neither empty nor a folder of the job {job_name}."
            )
        job_marker.write_text("")
    return folder
