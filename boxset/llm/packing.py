"""Harmonic packing of tokenised documents into training sequences.

Documents that fit a sequence are dealt to classes by the reciprocal of their
share of it: class k holds lengths from 1/(k+1) to 1/k of the capacity, and k
documents fill one sequence. Longer documents have to be cut anyway; they are
cut so that they fill what the classes leave open, and whole sequences after
that. Every task packs its own documents, so nothing is shuffled.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxset.llm.tokens import TokenEncoder
from boxset.session import read_table

CAPACITY = 2048
END_OF_DOCUMENT = 1
BLOCK_TOKENS = 4 << 20
_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
           "sequence_id long, offset long, ids array<int>")


def _fill_classes(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each document, and what every sequence leaves open."""
    slots = capacity // lengths
    order = np.lexsort((lengths, slots))
    k = slots[order]
    first = np.flatnonzero(np.r_[True, k[1:] != k[:-1]])
    rank = np.arange(len(k)) - np.repeat(first, np.diff(np.r_[first, len(k)]))
    new = rank % k == 0
    bins = np.cumsum(new) - 1
    before = np.cumsum(lengths[order]) - lengths[order]
    sequence, offset = np.empty(len(k), np.int64), np.empty(len(k), np.int64)
    sequence[order], offset[order] = bins, before - before[new][bins]
    return sequence, offset, capacity - np.bincount(bins, lengths[order]).astype(np.int64)


def _last_cuts(rest: int) -> list[int]:
    """Cut a rest shorter than a sequence into powers of two, which need no padding."""
    return [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack_lengths(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, ...]:
    """Cut and place documents of the given lengths, all at least 1.

    Returns per piece: document, start within it, length, sequence, offset.
    No sequence is padded unless its length is a power of two."""
    order = np.argsort(-lengths, kind="stable")
    total = np.cumsum(lengths[order])
    low, high = int((lengths > capacity).sum()), len(lengths)
    while low < high:  # as few cut documents as fill all gaps
        middle = (low + high) // 2
        gaps = _fill_classes(lengths[order[middle:]], capacity)[2].sum() if middle < len(order) else 0
        enough = (total[middle - 1] if middle else 0) >= gaps
        low, high = (low, middle) if enough else (middle + 1, high)
    cut, whole = order[:high], order[high:]
    sequence, offset, gaps = _fill_classes(lengths[whole], capacity) if len(whole) else (
        np.zeros(0, np.int64),) * 3
    placed = [whole, np.zeros(len(whole), np.int64), lengths[whole], sequence, offset]
    if not len(cut):
        return tuple(placed)
    supply = int(lengths[cut].sum())
    gap_at = np.flatnonzero(gaps)
    rest = supply - int(gaps.sum())
    sizes = np.r_[gaps[gap_at], np.full(rest // capacity, capacity), _last_cuts(rest % capacity)]
    sizes = sizes.astype(np.int64)
    room = np.r_[gap_at, len(gaps) + np.arange(len(sizes) - len(gap_at))]
    begin = np.r_[capacity - gaps[gap_at], np.zeros(len(sizes) - len(gap_at), np.int64)]
    ends, doc_ends = np.cumsum(sizes), np.cumsum(lengths[cut])
    stops = np.union1d(ends, doc_ends)
    starts = np.r_[0, stops[:-1]]
    doc, slot = np.searchsorted(doc_ends, starts, "right"), np.searchsorted(ends, starts, "right")
    filled = [cut[doc], starts - (doc_ends - lengths[cut])[doc], stops - starts, room[slot],
              begin[slot] + starts - (ends - sizes)[slot]]
    return tuple(np.concatenate([a, b]).astype(np.int64) for a, b in zip(placed, filled, strict=True))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, key: str = "doc_id",
                   text: str = "text", capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Tokenise and pack documents; one row per piece.

    ``tokenizer_dir`` holds the vocabulary file ``byte_bpe_50k.tiktoken`` and
    defaults to the environment variable TOKENIZER_DIR. Every document ends
    with the token 1, so an empty or null text is one token. ``ids`` are the
    piece's tokens (null without ``with_ids``), ``ids_crc32`` their checksum as
    little-endian 32-bit numbers. Repeated rows are packed each time.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def pack(batches):
        encoder = TokenEncoder(folder)
        sequences = TaskContext.get().partitionId() << 36
        held: list[tuple] = []
        size = 0

        def packed():
            nonlocal sequences
            names = pa.concat_arrays([x[0] for x in held])
            ids = np.concatenate([x[1] for x in held])
            lengths = np.concatenate([x[2] for x in held])
            doc, start, length, sequence, offset = pack_lengths(lengths, capacity)
            at = (np.cumsum(lengths) - lengths)[doc] + start
            view = memoryview(ids.view(np.uint8))
            sums = [zlib.crc32(view[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
            for i in range(0, len(doc), 20_000):
                part = slice(i, i + 20_000)
                pieces = pa.nulls(len(doc[part]), pa.list_(pa.int32()))
                if with_ids:
                    pieces = pa.array([ids[a : a + n] for a, n in zip(at[part], length[part])],
                                      pa.list_(pa.int32()))
                yield pa.record_batch(
                    [names.take(pa.array(doc[part])), pa.array(start[part]), pa.array(length[part]),
                     pa.array(sums[part], pa.int64()), pa.array(lengths[doc[part]]),
                     pa.array(sequences + sequence[part]), pa.array(offset[part]), pieces],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
                     "ids"])
            sequences += int(sequence.max()) + 1

        for batch in batches:
            for first, ids, lengths in encoder.encode(batch.column(1), END_OF_DOCUMENT):
                held.append((batch.column(0).slice(first, len(lengths)), ids, lengths))
                size += len(ids)
                if size >= BLOCK_TOKENS:
                    yield from packed()
                    held, size = [], 0
        if held:
            yield from packed()

    return docs.select(F.col(f"`{key}`").cast("long"), F.col(f"`{text}`")).mapInArrow(pack, _SCHEMA)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document of the corpus lies in the training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"), with_ids=False).drop("ids")
