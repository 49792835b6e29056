"""File operations that Spark does not expose, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A directory, which may not exist yet, on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._new_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._own_entries: set[str] = set()

    def absolute(self) -> str:
        """Return the fully qualified path, resolving a relative path against the working directory."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_local(self) -> bool:
        """Return whether the path is on a local or locally mounted file system."""
        return self._files.getUri().getScheme() == "file"

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._path).getLength()

    def entries(self) -> dict[str, float]:
        """Map the name of each direct child to its modification time in epoch seconds."""
        if not self.exists():
            return {}
        statuses = self._files.listStatus(self._path)
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in statuses
        }

    def names_like(self, pattern: str) -> list[str]:
        """List the names of direct children that match a glob ``pattern``."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._path, self._new_filter(pattern))
        return [status.getPath().getName() for status in statuses]

    def any_file(self) -> str | None:
        """Return the path of one file directly in this directory, if any, without a full listing."""
        if not self.exists():
            return None
        statuses = self._files.listStatusIterator(self._path)
        return statuses.next().getPath().toString() if statuses.hasNext() else None

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def move_entry(self, name: str, destination: "Folder") -> None:
        """Move the entry ``name`` into ``destination``."""
        if not self._files.rename(self._child(name), destination._child(name)):
            raise OSError(
                f"Could not move {name} from {self._path} to {destination._path}."
            )

    def create_subfolder(self, name: str) -> str:
        """Create a subdirectory and return its path. Fail if it already exists."""
        if self._files.exists(self._child(name)) or not self._files.mkdirs(
            self._child(name)
        ):
            raise FileExistsError(
                f"Could not make a new folder {name} in {self._path}."
            )
        self._own_entries.add(name)
        return self._child(name).toString()

    def create_marker(self, name: str) -> None:
        """Create an empty marker file. Fail if it already exists."""
        if not self._files.createNewFile(self._child(name)):
            raise FileExistsError(f"{self._path} already has an entry {name}.")
        self._own_entries.add(name)

    def write_file(self, name: str, content: bytes) -> str:
        """Write a small file and return its fully qualified path. Fail if it already exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self._files.makeQualified(self._child(name)).toString()

    def touch_marker(self, name: str) -> None:
        """Update the modification time of a marker file."""
        self._files.create(self._child(name), True).close()

    def remove_own_entries(self) -> None:
        """Delete only the marker files and subdirectories created by this instance."""
        while self._own_entries:
            self._files.delete(self._child(self._own_entries.pop()), True)

    def _child(self, name: str):
        return self._new_path(self._path, name)
