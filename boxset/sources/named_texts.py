"""A Spark data source for text files whose names matter.

Spark's own file sources take names that begin with ``_`` or ``.`` for hidden
files and skip them. Image ids may begin so, and their label files must be read
like all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from boxset.sinks.named_files import filesystem_of

FILES_PER_TASK = 2_000


@dataclass
class _Files(InputPartition):
    names: list[str]


class _NamedTextReader(DataSourceReader):
    def __init__(self, folder: str, suffix: str) -> None:
        self.folder, self.suffix = folder, suffix

    def partitions(self) -> list[_Files]:
        from pyarrow import fs
        storage, root = filesystem_of(self.folder)
        root = root.rstrip("/") + "/"
        found = storage.get_file_info(fs.FileSelector(root, recursive=True))
        names = sorted(f.path.removeprefix(root) for f in found if f.is_file and f.path.endswith(self.suffix))
        return [_Files(names[i : i + FILES_PER_TASK]) for i in range(0, len(names), FILES_PER_TASK)] or [_Files([])]

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        storage, root = filesystem_of(self.folder)
        for i in range(0, len(partition.names), 100):
            names, texts = partition.names[i : i + 100], []
            for name in names:
                with storage.open_input_stream(f"{root.rstrip('/')}/{name}") as file:
                    texts.append(file.read().decode("utf-8", "replace"))
            yield pa.record_batch({"name": pa.array(names, pa.string()), "value": pa.array(texts, pa.string())})


class NamedTexts(DataSource):
    """``name`` (path within the folder) and ``value`` of every file that ends in the option ``suffix``."""

    @classmethod
    def name(cls) -> str:
        return "named_texts"

    def schema(self) -> str:
        return "name string, value string"

    def reader(self, schema) -> DataSourceReader:
        return _NamedTextReader(self.options["path"], self.options.get("suffix", ".txt"))


def read_named_texts(spark: SparkSession, folder: str, suffix: str = ".txt") -> DataFrame:
    """All text files of a folder and the folders in it, whatever their names begin with."""
    spark.dataSource.register(NamedTexts)
    return spark.read.format("named_texts").option("suffix", suffix).load(folder)
