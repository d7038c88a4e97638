"""A data source that reads any folder of files as a table: ``spark.read.format("file_folder").load(path)``.

Spark's own file sources skip empty files and names that start with ``_`` or
``.``; this one lists every regular file directly in the folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "path string, name string, size bigint, modified timestamp"
#: Bytes of files that a task reads, and files whatever their size.
TASK_BYTES, TASK_FILES = 64 << 20, 10_000
#: Bytes of contents that go to Spark together.
BATCH_BYTES = 8 << 20


class Files(InputPartition):
    def __init__(self, files: list[tuple]) -> None:
        self.files = files


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


class FolderReader(DataSourceReader):
    def __init__(self, path: str, contents: bool) -> None:
        self.path, self.contents = path, contents

    def partitions(self) -> list[Files]:
        """Files dealt to tasks by size; without contents, by number alone."""
        system, folder = opened(self.path)
        parts, held = [Files([])], 0
        for info in system.get_file_info(fs.FileSelector(folder)):
            if info.type != fs.FileType.File:
                continue
            cost = info.size if self.contents else 0
            if parts[-1].files and (held + cost > TASK_BYTES or len(parts[-1].files) >= TASK_FILES):
                parts.append(Files([]))
                held = 0
            parts[-1].files.append((info.path, info.base_name, info.size, info.mtime))
            held += cost
        return parts

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = opened(self.path)
        names = ["path", "name", "size", "modified"] + ["content"] * self.contents
        kinds = [pa.string(), pa.string(), pa.int64(), pa.timestamp("us", "UTC")] + [pa.binary()] * self.contents
        rows, held = [], 0
        for file in partition.files:
            if self.contents:
                with system.open_input_stream(file[0]) as stream:
                    file = (*file, stream.read())
                held += len(file[-1])
            rows.append(file)
            if held >= BATCH_BYTES:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                rows, held = [], 0
        if rows:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


class FileFolder(DataSource):
    """Options: ``path``, and ``contents`` (``true`` adds a column with each file's bytes)."""

    @classmethod
    def name(cls) -> str:
        return "file_folder"

    def _contents(self) -> bool:
        return self.options.get("contents", "false").lower() == "true"

    def schema(self) -> str:
        return SCHEMA + (", content binary" if self._contents() else "")

    def reader(self, schema) -> FolderReader:
        return FolderReader(self.options["path"], self._contents())


def register(spark: SparkSession) -> None:
    """Make the source known to the session by its name."""
    spark.dataSource.register(FileFolder)
