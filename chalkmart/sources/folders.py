"""Hadoop file system helpers for small files, temporary directories and checkpoints."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._to_path(self.path))

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the folder does not exist."""
        folder_path = self._to_path(self.path)
        if not self._files.exists(folder_path):
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(folder_path)
        ]

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._to_path(self.path, name))

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._files.getContentSummary(self._to_path(self.path)).getLength()

    def read_file(self, name: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._files.open(self._to_path(self.path, name))) as stream:
            return bytes(stream.readAllBytes())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._to_path(self.path, f"_{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(content)
        target_path = self._to_path(self.path, name)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, purpose: str) -> Iterator["Folder"]:
        """Yield a temporary folder on shared storage and delete it on exit."""
        folder = cls(spark, new_shared_folder(spark, purpose))
        try:
            yield folder
        finally:
            folder._files.delete(folder._to_path(folder.path), True)


def shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach: `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder until Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _local_temp_dir().name
    if checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return root


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="chalkmart-", ignore_cleanup_errors=True)


def new_shared_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique folder path under the shared root."""
    return f"{shared_root(spark).rstrip('/')}/chalkmart-{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    shared_root(df.sparkSession)
    return df.checkpoint()
