"""Helpers to stream from, list and publish directories on any Hadoop file system."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

_MAX_BATCH_BYTES = 64 * 2**30


def stream_reader(
    spark: SparkSession, options: Mapping[str, str | int]
) -> DataStreamReader:
    """Create a file stream reader with a default micro-batch size limit that `options` can override."""
    rate_limit = (
        {}
        if "maxFilesPerTrigger" in options
        else {"maxBytesPerTrigger": _MAX_BATCH_BYTES}
    )
    return spark.readStream.options(**{**rate_limit, **options})


class Folder:
    """A path on cluster storage, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._hadoop_path)

    def absolute(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._files.makeQualified(self._hadoop_path).depth()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM to keep the number of Py4J calls constant.
        jvm = self.spark._jvm
        statuses = self._files.listStatus(self._hadoop_path)
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def create(self) -> None:
        """Create this directory if it does not exist."""
        self._files.mkdirs(self._hadoop_path)

    def touch(self) -> None:
        """Create an empty file at this path if it does not exist."""
        self._files.createNewFile(self._hadoop_path)

    def publish_as(self, target: "Folder") -> None:
        """Publish this directory with a single rename to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def create_temporary(self) -> None:
        """Create this directory, which must not exist, and delete it when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._files.deleteOnExit(self._hadoop_path)
