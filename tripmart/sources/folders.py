"""Manage folders and small text files on any storage accessible to the Spark session."""

import tempfile
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri = self._path.toString()

    def exists(self) -> bool:
        """Return whether the path exists and is a folder."""
        return self._fs.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry called `name`."""
        return self._fs.exists(self._path_class(self._path, name))

    def size_bytes(self) -> int:
        """Return the total size of all files in the folder and its subfolders."""
        return self._fs.getContentSummary(self._path).getLength()

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder. Use only on subfolders created by this run."""
        self._fs.delete(self._path_class(self._path, name), True)

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._path_class(self._path, f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._path_class(self._path, name)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.uri}/{name} was written by another run")

    def new_session_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        path = self._path_class(self._path, f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(path)
        self._fs.deleteOnExit(path)
        return path.toString()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which is shared by all executors.

    The folder is under `spark.checkpoint.dir`, which may be left unset only in local mode.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = Folder(spark, tempfile.gettempdir()).new_session_folder("tripmart")
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty temporary folder on shared storage for one job's files."""
    return Folder(spark, get_checkpoint_folder(spark)).new_session_folder(prefix)
