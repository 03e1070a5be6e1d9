"""Folder operations on any file system accessible to the Spark session."""

import os
import re
import shutil
import uuid
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Override the file stream defaults, which skip subfolders and files that arrive over a week late.
ALL_FILES_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class Folder:
    """Directory listing and small-file I/O through the session's Hadoop file system.

    Local listings and renames bypass Hadoop to avoid multiple JVM calls per file.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(hadoop_path).toString().rstrip("/")
        self.is_local = self.path.startswith("file:")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _at(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")

    @cached_property
    def _directory(self) -> str:
        """The path without its URI scheme, for local file system calls."""
        return self._at().toUri().getPath()

    def create(self) -> None:
        self._files.mkdirs(self._at())

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List entries in the folder or a subfolder, excluding those Spark treats as hidden."""
        if self.is_local and os.path.isdir(
            directory := f"{self._directory}/{subfolder}"
        ):
            names = os.listdir(directory)
        else:
            statuses = (
                self._files.listStatus(self._at(subfolder))
                if self.exists(subfolder)
                else []
            )
            names = [status.getPath().getName() for status in statuses]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, name: str = "") -> int:
        """Return the total size of a file or directory tree in bytes."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def file_size(self, name: str) -> int | None:
        """Return the file size in bytes, or ``None`` if the entry is not a file."""
        status = self._files.getFileStatus(self._at(name))
        return status.getLen() if status.isFile() else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        try:
            if self.is_local:
                # Use a hard link, since a local rename would overwrite a concurrent writer's file.
                os.link(
                    *(
                        self._at(file_name).toUri().getPath()
                        for file_name in (temp_name, name)
                    )
                )
            elif not self._rename(temp_name, self, name):
                raise OSError(f"cannot create {self.path}/{name}")
        except (OSError, Py4JJavaError) as error:
            if self.exists(name):
                raise FileExistsError(f"{self.path}/{name}") from error
            raise
        finally:
            self._files.delete(self._at(temp_name), False)

    def _rename(self, name: str, target: "Folder", new_name: str) -> bool:
        return self._files.rename(self._at(name), target._at(new_name))


class ManagedFolder(Folder):
    """A uniquely named folder owned by this process. Only managed folders support deletion."""

    def __init__(self, parent: Folder, label: str):
        self.name = f"{label}-{uuid.uuid4().hex[:16]}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._at(), True)

    def hand_over(self, name: str, target: Folder, new_name: str) -> None:
        """Publish a fully written file by moving it to ``target`` as ``new_name``."""
        if self.is_local and target.is_local:
            # Hadoop's rename would also move the checksum file, so later edits would fail validation.
            if os.path.exists(destination := f"{target._directory}/{new_name}"):
                raise FileExistsError(f"cannot create {target.path}/{new_name}")
            shutil.move(f"{self._directory}/{name}", destination)
        elif target.exists(new_name) or not self._rename(name, target, new_name):
            raise OSError(f"cannot create {target.path}/{new_name}")

    def remove_at_exit(self) -> None:
        self.create()
        self._files.deleteOnExit(self._at())
