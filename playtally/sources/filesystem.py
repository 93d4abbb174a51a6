"""Basic file operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def without_wildcards(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return "".join("\\" + char if char in "*?[]{}\\" else char for char in path)


class FileSystem:
    """Wrapper around the Hadoop FileSystem for a location. Deletion is deliberately unsupported."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path exists and is a file."""
        return self.exists(path) and self._fs.getFileStatus(self._path(path)).isFile()

    def holds_flat_files(self, path: str, extension: str) -> bool:
        """Return whether the path is a file or directly contains files with the extension."""
        return self.is_file(path) or bool(self.glob(path, f"*.{extension}"))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        if not self._fs.mkdirs(self._path(path)):
            raise OSError(f"Could not create {path}")

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target's parent must exist."""
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def glob(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths that match the pattern, relative to `directory`."""
        depth = pattern.count("/") + 1
        statuses = (
            self._fs.globStatus(self._path(f"{without_wildcards(directory)}/{pattern}"))
            or []
        )
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def files_and_bytes(self, directory: str) -> tuple[int, int]:
        """Return the recursive file count and total bytes, including hidden and empty files."""
        if not self.exists(directory):
            return 0, 0
        summary = self._fs.getContentSummary(self._path(directory))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
