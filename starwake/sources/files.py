"""File listing and small metadata file I/O on the session's Hadoop file system."""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._new_path = self._java("org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self.fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri = self.fs.makeQualified(path).toString().removesuffix("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def path(self, name: str = "") -> JavaObject:
        """Return the Hadoop path of an entry, or of the folder itself by default."""
        return self._new_path(self / name)

    def exists(self, name: str = "") -> bool:
        """Return whether an entry exists, checking the folder itself by default."""
        return self.fs.exists(self.path(name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self.fs.getContentSummary(self.path(name)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self.fs.globStatus(self.path(pattern))
        if not statuses:
            return []
        # Py4J transfers one "{path,path,...}" string much faster than thousands of objects.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(f",{listing[1:-1]}".split(f",{self.uri}/")[1:])

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self.fs.open(self.path(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, overwriting any existing content."""
        stream = self.fs.create(self.path(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically. Raise FileExistsError if it already exists."""
        temp_name = f"{name}.draft-{uuid4().hex}"
        self.write_text(temp_name, text)
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str, overwrite: bool = False) -> None:
        """Rename an entry. The destination must not exist unless ``overwrite`` is set."""
        src, dst = self.path(name), self.path(new_name)
        if not self.fs.exists(dst):
            if not self.fs.rename(src, dst):
                raise OSError(f"could not rename {self / name} to {new_name}")
        elif overwrite:
            rename_option = self._java("org.apache.hadoop.fs.Options$Rename")
            options = self._gateway.new_array(rename_option, 1)
            options[0] = rename_option.OVERWRITE
            context_cls = self._java("org.apache.hadoop.fs.FileContext")
            context_cls.getFileContext(self.fs.getUri(), self.fs.getConf()).rename(
                src, dst, options
            )
        else:
            raise FileExistsError(self / new_name)

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._gateway.jvm, class_name)
