"""Directory listings and small marker files, using the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(path).getFileSystem(hadoop_conf)
        self._root = self._files.makeQualified(self._hadoop_path(path))

    @property
    def name(self) -> str:
        """The final path component."""
        return self._root.getName()

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._root.toString()

    def parent(self) -> "Folder":
        """Return the parent directory."""
        return Folder(self._spark, self._root.getParent().toString())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._root)

    def is_file(self) -> bool:
        """Return whether the path is an existing file."""
        return self.exists() and self._files.getFileStatus(self._root).isFile()

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._files.getContentSummary(self._root).getLength()

    def contains(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._files.exists(self._hadoop_path(self._root, name))

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._root)
        ]

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file, creating the directory if needed."""
        stream = self._files.create(self._hadoop_path(self._root, name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        source, target = (
            self._hadoop_path(self._root, entry) for entry in (temp_name, name)
        )
        if not self._files.rename(source, target):
            raise OSError(f"cannot publish {self.uri}/{name}")

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Only pass a name that the caller has just generated."""
        self._files.delete(self._hadoop_path(self._root, name), True)


def claim_output_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` after checking that an overwrite can only delete these jobs' earlier output.

    A new or empty directory is claimed with a hidden sibling marker file, which survives a failed
    write. Any other unmarked path, such as an input passed by mistake, raises ``FileExistsError``.
    """
    folder = Folder(spark, path)
    parent = folder.parent()
    marker = f".{folder.name}.tallyhouse"
    if not parent.contains(marker):
        if folder.names():
            raise FileExistsError(
                f"{path} holds files that no job wrote, so it is not replaced"
            )
        parent.write_text(marker, "")
    return path
