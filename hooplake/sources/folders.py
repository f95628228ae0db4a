"""Path helpers for any file system Spark is configured to access: local disk, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def file_path() -> Column:
    """Return the URL-decoded path of each row's source file."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )


class Folder:
    """A Hadoop path wrapper for metadata operations that the DataFrame API doesn't provide."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self.system = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.hadoop_path = self.system.makeQualified(unqualified_path)
        self.path: str = self.hadoop_path.toString()

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def child(self, name: str) -> Folder:
        """Return the child path with the given name, whether or not it exists."""
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self.system.exists(self.hadoop_path)

    def children(self) -> list[Folder]:
        """List this directory's immediate children, or return an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            self.child(status.getPath().getName())
            for status in self.system.listStatus(self.hadoop_path)
        ]

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_file = self.child(f"{name}.partial")
        target_file = self.child(name)
        stream = self.system.create(temp_file.hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.system.rename(temp_file.hadoop_path, target_file.hadoop_path):
            raise OSError(f"Could not create {target_file.path}")

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self.system.open(self.child(name).hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
