"""Exact deduplication by a Grace hash table.

Texts are dealt to partitions by their digest. Each task keeps the distinct
texts of its partition in a hash table with open addressing (Python's dict)
that compares complete texts. When the table outgrows its memory, the
partition is dealt out again to spill files by the next digits of the digest,
and each file is treated the same way, until every part fits. Copies are
merged once before the shuffle, so a text with countless copies reaches its
partition as a few rows.
"""

from __future__ import annotations

import os
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxset.session import read_table

SPACE = r"[\x20\x09-\x0D]+"
TABLE_BYTES = 64 << 20
FAN_OUT = 16
_ENTRY_BYTES = 300  # of a table's slot, its digest and its counts
_SCHEMA = "digest binary, content string, keep_id long, group_size long"


class _Table:
    """Distinct contents with the smallest id and the number of their rows."""

    def __init__(self) -> None:
        self.rows: dict[str, tuple[bytes, int | None, int]] = {}
        self.bytes = 0

    def add(self, digest: bytes, content: str, first: int | None, count: int) -> None:
        known = self.rows.get(content)
        if known is None:
            self.bytes += 2 * len(content) + _ENTRY_BYTES
        else:
            ids = [x for x in (first, known[1]) if x is not None]
            first, count = min(ids, default=None), count + known[2]
        self.rows[content] = (digest, first, count)

    def take(self) -> Iterator[tuple]:
        for content, (digest, first, count) in self.rows.items():
            yield digest, content, first, count
        self.__init__()


def _merge(rows: Iterable[tuple], table_bytes: int, level: int = 0) -> Iterator[tuple]:
    """One row per distinct content, in memory of about ``table_bytes``."""
    table, rows = _Table(), iter(rows)
    for row in rows:
        table.add(*row)
        if table.bytes > table_bytes and len(table.rows) > 1 and level < 60:
            break
    else:
        yield from table.take()
        return
    with tempfile.TemporaryDirectory() as folder:
        names = [os.path.join(folder, str(i)) for i in range(FAN_OUT)]
        files = [open(name, "wb") for name in names]
        for part in (table.take(), rows):
            for row in part:
                digit = row[0][level // 2] >> (4 * (level % 2)) & 15
                pickle.dump(row, files[digit])
        for file in files:
            file.close()
        for name in names:
            yield from _merge(_spilled(name), table_bytes, level + 1)


def _spilled(name: str) -> Iterator[tuple]:
    with open(name, "rb") as file:
        while True:
            try:
                yield pickle.load(file)
            except EOFError:
                return


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterable[tuple], with_content: bool) -> Iterator[pa.RecordBatch]:
    types = [pa.binary(), pa.string(), pa.int64(), pa.int64()]
    names = ["digest", "content", "keep_id", "group_size"]
    held, size = [], 0
    for row in rows:
        held.append(row if with_content else (row[0], None, *row[2:]))
        size += 100 + len(row[1]) * with_content
        if size > 4 << 20:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def group_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Group documents whose texts are equal up to white space.

    Returns ``doc_id``, ``keep_id`` (the smallest id of the group),
    ``group_size``, ``kept`` and ``text_sha256`` for every input row. Null text
    counts as empty. A row without an id is kept only if no row of its group
    has one; rows that repeat the id which stays are all kept.
    """
    content = F.regexp_replace(F.coalesce(F.col(f"`{text}`"), F.lit("")), SPACE, " ")
    keyed = docs.select(F.col(f"`{key}`").cast("long").alias("doc_id"), content.alias("content"))
    keyed = keyed.withColumn("digest", F.unhex(F.sha2("content", 256)))

    def merge_some(batches):
        """Copies within one stretch of the input; the full table is simply passed on."""
        def passed():
            table = _Table()
            for row in _rows(batches):
                table.add(*row)
                if table.bytes > table_bytes:
                    yield from table.take()
            yield from table.take()
        yield from _batches(passed(), True)

    merged = keyed.select("digest", "content", "doc_id", F.lit(1).cast("long")).mapInArrow(
        merge_some, _SCHEMA)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = merged.repartition(parts, "digest").mapInArrow(
        lambda batches: _batches(_merge(_rows(batches), table_bytes), False), _SCHEMA)
    return (keyed.select("doc_id", "digest").join(groups.drop("content"), "digest")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts over the whole corpus."""
    return group_copies(read_table(spark, tables_dir, "documents"))
