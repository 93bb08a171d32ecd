"""Directory operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

SERIAL_DIGITS = 8


class Folder:
    """Hadoop FileSystem wrapper for a path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_hadoop = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._to_hadoop(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, for tasks that open files directly."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    @property
    def qualified(self) -> str:
        """The fully qualified path, in the form expected by Spark readers and the catalog."""
        return self._files.makeQualified(self._location).toString()

    def child(self, name: str) -> str:
        """Return the path of an entry in this directory."""
        return f"{self.path}/{name}"

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._location)

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._to_hadoop(self.child(name)))

    def bytes_in(self, name: str) -> int:
        """Return the total size of an entry in bytes, including nested files."""
        return self._files.getContentSummary(
            self._to_hadoop(self.child(name))
        ).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def numbered(self) -> list[str]:
        """Return the entry names that start with a serial number, oldest first."""
        return [name for name in self.names() if name[:SERIAL_DIGITS].isdecimal()]

    def next_serial(self) -> str:
        """Return the next serial number, starting at 1 and zero-padded so names sort in order."""
        serials = (int(name[:SERIAL_DIGITS]) for name in self.numbered())
        return str(max(serials, default=0) + 1).zfill(SERIAL_DIGITS)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._to_hadoop(self.child(name)), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small text file atomically by renaming a temporary file."""
        self.write_text(f"{name}.pending", text)
        self.rename(f"{name}.pending", name)

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._to_hadoop(self.child(name)))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> str:
        """Rename an entry and return its new path. The target must not already exist."""
        source, target = (
            self._to_hadoop(self.child(entry)) for entry in (name, new_name)
        )
        if self.has(new_name) or not self._files.rename(source, target):
            raise OSError(f"Could not rename {self.child(name)} to {new_name}.")
        return self.child(new_name)

    def delete(self) -> None:
        """Delete the directory recursively. Use only on directories created by the current run."""
        self._files.delete(self._location, True)
