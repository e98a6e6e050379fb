"""Utilities for small metadata files and scratch space on the cluster's shared file system."""

import copy
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_scratch_scope: ContextVar["Folder | None"] = ContextVar("scratch_scope", default=None)


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path, child._hadoop_path = (
            f"{self.path}/{name}",
            self._hadoop_path.suffix(f"/{name}"),
        )
        return child

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def holds(self, name: str) -> bool:
        return (self / name).exists()

    def create(self) -> "Folder":
        self._files.mkdirs(self._hadoop_path)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        statuses = self._files.listStatus(self._hadoop_path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def children(self) -> list["Folder"]:
        return [self / name for name in self.names()]

    def rename_to(self, target: "Folder") -> None:
        """Rename this file or folder to `target`, which must not exist."""
        if target.exists() or not self._files.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_file = self / f".{name}-{uuid.uuid4().hex}"
        stream = self._files.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename_to(self / name)

    def read_text(self, name: str) -> str:
        stream = self._files.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def append_parquet(self, writer: DataFrameWriter) -> None:
        """Append the output of `writer` as Parquet files.

        Spark's append mode would also commit any files a killed job left in `_temporary`, duplicating rows when the
        job restarts. To avoid this, each write is staged in its own hidden folder.
        """
        with self.working_child("_append") as temp_dir:
            writer.parquet((temp_dir / "rows").path)
            (temp_dir / "rows").move_files_to(self)

    def new_child(self, purpose: str) -> "Folder":
        """Create a uniquely named subfolder."""
        return (self / f"{purpose}-{uuid.uuid4().hex}").create()

    def session_child(self, purpose: str) -> "Folder":
        """Create a temporary subfolder that is deleted when the application exits."""
        child = self.new_child(purpose)
        self._files.deleteOnExit(child._hadoop_path)
        return child

    @contextmanager
    def working_child(self, purpose: str) -> Iterator["Folder"]:
        """Create a temporary subfolder and delete it when the context exits, even on error."""
        child = self.new_child(purpose)
        try:
            yield child
        finally:
            self._files.delete(child._hadoop_path, True)

    def move_files_to(self, target: "Folder") -> None:
        """Merge the contents into `target`, skipping Spark's marker files. Rerunning resumes an interrupted move."""
        for name in self.names():
            if name.startswith("_"):
                continue
            if target.holds(name):
                (self / name).move_files_to(target / name)
            else:
                (self / name).rename_to(target / name)


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(
            Folder(spark, f"file:{tempfile.gettempdir()}")
            .session_child("hazecast")
            .path
        )
        path = sc.getCheckpointDir()
    return Folder(spark, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the context's scratch space on exit, so that it doesn't accumulate in long-running applications."""
    with get_shared_folder(spark).working_child("hazecast-scope") as folder:
        token = _scratch_scope.set(folder)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage, deleted when the current scope (or else the application) exits."""
    if scope_dir := _scratch_scope.get():
        return scope_dir.new_child(purpose).path
    return get_shared_folder(spark).session_child(f"hazecast-{purpose}").path


def materialize(
    rows: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Write `rows` to shared scratch space and read them back, so they are computed once and survive executor loss."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, purpose)}/rows"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)
