"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can read."""

import re
from collections.abc import Callable, Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_FILE_STATUS_PATTERN = re.compile(
    r"\{path=(.*?); isDirectory=(?:true|false; length=(\d+))", re.DOTALL
)
_FOLDERS_PER_LISTING = 100


class SharedPath:
    """A file or folder on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def mounted_at(self) -> str | None:
        """Return the local file system path, or None if it is only accessible through Hadoop."""
        uri = self._fs.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def walk(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the path and size of every file, listing folders in batches."""
        split = getattr(self._spark._jvm, "java.util.regex.Pattern").compile("\0").split
        to_paths = getattr(
            self._spark._jvm, "org.apache.hadoop.util.StringUtils"
        ).stringToPath
        to_string = getattr(
            self._spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString
        folders = [str(self)]
        while folders:
            batch = "\0".join(folders[-_FOLDERS_PER_LISTING:])
            del folders[-_FOLDERS_PER_LISTING:]
            # Fetch the listing as a single string to avoid a Py4J round trip per field.
            listing = to_string(self._fs.listStatus(to_paths(split(batch))))
            for path, size in _FILE_STATUS_PATTERN.findall(listing):
                if size:
                    yield path, int(size)
                else:
                    folders.append(path)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this file or folder. Never overwrites an existing target."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(
                f"{target} was written by another job in the meantime"
            )

    def name_parts(self, rename_fn: Callable[[str], str]) -> None:
        """Rename the part files that Spark's text sink wrote to this folder using ``rename_fn``."""
        for path, _ in self.walk():
            folder, _, name = path.rpartition("/")
            if name.startswith("part-"):
                new_path = f"{folder}/{rename_fn(name.removesuffix('.txt'))}"
                SharedPath(self._spark, path).move_to(SharedPath(self._spark, new_path))

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def create_text(self, text: str) -> None:
        """Create a text file atomically via write and rename. Never overwrites an existing file."""
        temp_path = self._path.suffix(f".{uuid4().hex}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(f"{self} was written by another job in the meantime")


class TemporaryFolder(SharedPath):
    """A new, uniquely named folder that is deleted on ``discard`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        super().__init__(spark, f"{parent}/wardlens-{purpose}-{uuid4().hex}")
        self.create_folder()
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


def count_input_files(df: DataFrame) -> int:
    """Return ``len(df.inputFiles())`` without transferring the file names to Python."""
    return len(df._jdf.inputFiles())
