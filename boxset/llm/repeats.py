"""Removal of repeated byte strings by suffix arrays.

Every string of ``min_bytes`` bytes is assigned to the smallest hash of the
short strings in it, its anchor; equal strings have equal anchors. Stretches
of text whose anchor occurs more than once are cut out and meet by anchor.
There a suffix array with common-prefix lengths is built over them and scanned
with a stack for the intervals of its prefix tree. An interval whose
occurrences are preceded by different bytes is a maximal repeat; all its
occurrences but the first in the corpus are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxset.llm.texthash import mix, rolling_hashes, slices, text_bytes
from boxset.session import read_table

MIN_BYTES = 100
ANCHOR_BYTES = 32
MAX_STARTS = 64
BLOCK_BYTES = 4 << 20


def anchor_stretches(data: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Anchor, row, first start within the row and number of starts of each stretch.

    Also whether the anchor stands in the stretch twice: then it may repeat itself."""
    k = min(ANCHOR_BYTES, size)
    hashes = least = mix(rolling_hashes(data, k)) if len(data) >= size else np.zeros(0, np.uint64)
    span, width = 1, size - k + 1
    n = len(data) - size + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if n > 0 and span < width:
        least = np.minimum(least[:n], least[width - span : width - span + n])
    starts = np.maximum(np.diff(rows) - size + 1, 0)
    row = np.repeat(np.arange(len(starts)), starts)
    start = np.arange(len(row)) - np.repeat(np.cumsum(starts) - starts, starts)
    anchor = least[rows[row] + start]
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])][: len(row)])
    anchor, count = anchor[new], np.diff(np.r_[new, len(row)])
    at, met = rows[row[new]] + start[new], np.zeros(len(new), np.int64)
    hashes = np.r_[hashes, np.zeros(2 * width, np.uint64)]
    for i in range(2 * width):  # the first one comes within a width, the second a width later at most
        met += (hashes[at + i] == anchor) & (i < count + width - 1)
    return anchor, row[new], start[new], count, met > 1


def _find_anchors(batches, size: int) -> Iterator[pa.RecordBatch]:
    """Stretches by anchor. Of an anchor met again here, all but one row are dealt out evenly."""
    for batch in batches:
        for first, part in slices(batch.column(1), 2 << 20):
            anchor, row, start, count, twice = anchor_stretches(*text_bytes(part), size)
            _, once, back, times = np.unique(anchor, return_index=True, return_inverse=True,
                                             return_counts=True)
            extra = times[back] > 1
            sure = extra | twice
            extra[once] = False
            deal = np.where(extra, mix(anchor + np.arange(len(anchor), dtype=np.uint64)), anchor)
            yield pa.record_batch(
                [pa.array(deal.view(np.int64)), pa.array(anchor.view(np.int64)),
                 batch.column(0).slice(first, len(part)).take(pa.array(row)),
                 pa.array(start << 32 | count << 1 | sure)], ["deal", "anchor", "doc_id", "place"])


def _keep_repeated(batches) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by anchor, those whose anchor occurs again or is known to."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        deal, anchor = (batch.column(i).to_numpy() for i in (0, 1))
        sure = batch.column(3).to_numpy() & 1 == 1
        same = (deal[1:] == deal[:-1]) & (anchor[1:] == anchor[:-1])
        keep = sure | np.r_[False, same] | np.r_[same, False]
        place = batch.column(3).to_numpy() | keep
        last = batch.num_rows - 1  # the next batch may repeat it
        yield pa.record_batch([batch.column(1), batch.column(2), batch.column(3)],
                              ["anchor", "doc_id", "place"]).slice(0, last).filter(pa.array(keep[:last]))
        held = pa.record_batch([*(batch.column(i).slice(last, 1) for i in range(3)),
                                pa.array(place[last:])], batch.schema.names)
    if held is not None and held.column(3)[0].as_py() & 1:
        yield pa.record_batch([held.column(i) for i in (1, 2, 3)], ["anchor", "doc_id", "place"])


def _cut_stretches(batches, size: int) -> Iterator[pa.RecordBatch]:
    """The text of repeated stretches.

    Of equal ones met here only the first keeps its text; the others are known
    to be repeats and come as merged ranges without text. Stretches with many
    starts are periodic; they are cut so that their suffixes stay short."""
    names = ["anchor", "doc_id", "start", "end", "text"]
    for batch in batches:
        seen: set[bytes] = set()
        rows: list[tuple] = []
        held = 0
        docs, texts, places = batch.columns
        data, bounds = text_bytes(texts)
        anchors, places, ends = (*(x.to_numpy() for x in places.flatten().flatten()),
                                 np.cumsum(places.value_lengths().to_numpy()))
        for i in np.argsort(docs.to_numpy(), kind="stable").tolist():
            doc, view = docs[i].as_py(), memoryview(data[bounds[i] : bounds[i + 1]])
            own = slice(ends[i - 1] if i else 0, ends[i])
            order = np.argsort(places[own])
            begin = stop = 0  # of the known repeat at hand
            for place, anchor in zip(places[own][order].tolist(), anchors[own][order].tolist()):
                start, last = place >> 32, (place >> 32) + (place >> 1 & 0x7FFFFFFF)
                for at in range(start, last, MAX_STARTS):
                    end = min(at + MAX_STARTS, last) + size - 1
                    piece = bytes(view[at:end])
                    if piece not in seen:
                        seen.add(piece)
                        rows.append((anchor, doc, at, end, piece))
                        held += len(piece)
                    elif begin < stop and at <= stop:
                        stop = end
                    else:
                        if begin < stop:
                            rows.append((hash((doc, begin)), doc, begin, stop, None))
                        begin, stop = at, end
            if begin < stop:
                rows.append((hash((doc, begin)), doc, begin, stop, None))
            if held > 16 << 20:
                yield _record(rows, names)
                rows, seen, held = [], set(), 0
        if rows:
            yield _record(rows, names)


def _record(rows: list, names: list[str]) -> pa.RecordBatch:
    kinds = {"text": pa.binary()}
    return pa.record_batch([pa.array(x, kinds.get(name, pa.int64()))
                            for x, name in zip(zip(*rows), names, strict=True)], names)


def suffix_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes data[start:end]; also the common prefix of each with the one before.

    Suffixes are sorted by eight bytes at a time; only those still equal go on."""
    padded = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    word = np.zeros(len(data) + 1, np.uint64)
    for i in range(8):
        word = word << np.uint64(8) | padded[i : i + len(word)]
    length = ends - starts

    def key(suffix: np.ndarray, depth: int) -> np.ndarray:
        left = np.clip(length[suffix] - depth, 0, 8)
        cut = (8 * (8 - left)).astype(np.uint64)
        value = word[np.minimum(starts[suffix] + depth, len(data))]
        return np.where(left > 0, value >> np.minimum(cut, 63) << np.minimum(cut, 63), 0)

    order = np.arange(len(starts))
    prefix = np.zeros(len(starts), np.int64)
    active = np.arange(len(starts))  # places in the order that are still tied with a neighbour
    run = np.zeros(len(starts), np.int64)
    depth = 0
    while len(active):
        value = key(order[active], depth)
        tied = run[1:] == run[:-1]
        mixed = np.flatnonzero(tied & (value[1:] < value[:-1]))
        if len(mixed):  # sort the runs that are out of order
            unsorted = np.zeros(run[-1] + 1, bool)
            unsorted[run[mixed]] = True
            own = np.flatnonzero(unsorted[run])
            again = own[np.lexsort((value[own], run[own])) if depth else np.argsort(value[own])]
            order[active[own]], value[own] = order[active[again]], value[again]
        same = tied & (value[1:] == value[:-1])
        new = np.flatnonzero(tied & ~same) + 1
        apart = value[new] ^ value[new - 1]
        common = np.zeros(len(new), np.int64)
        for i in range(1, 8):
            common += apart >> np.uint64(64 - 8 * i) == 0
        prefix[active[new]] = depth + common
        depth += 8
        prefix[active[1:][same]] = depth
        run = np.cumsum(np.r_[True, ~same])
        unread = np.bincount(run, length[order[active]] > depth)[run] > 0
        going = (np.r_[False, same] | np.r_[same, False]) & unread
        active, run = active[going], run[going]
    prefix[1:] = np.minimum(prefix[1:], np.minimum(length[order[1:]], length[order[:-1]]))
    return order, prefix


def maximal_repeats(order: np.ndarray, prefix: np.ndarray, before: np.ndarray,
                    size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Length and occurrences (suffix numbers) of every maximal repeat of at least ``size``.

    ``before`` is the byte left of each suffix, or a number of its own where
    that is unknown. The stack holds the open intervals of the prefix tree."""
    hit = prefix >= size
    begin = np.flatnonzero(hit & ~np.r_[False, hit[:-1]]) - 1
    if not len(begin):
        return
    end = np.flatnonzero(hit & ~np.r_[hit[1:], False]) + 1
    left = before[order]
    bounds = np.c_[begin, end].ravel()
    tail = np.r_[left, left[-1:]]
    diverse = np.minimum.reduceat(tail, bounds)[::2] != np.maximum.reduceat(tail, bounds)[::2]
    for a, b in zip(begin[diverse].tolist(), end[diverse].tolist(), strict=True):
        stack: list[tuple[int, int]] = []
        for i, common in enumerate([*prefix[a + 1 : b].tolist(), 0], a + 1):
            first = i - 1
            while stack and stack[-1][0] > common:
                length, first = stack.pop()
                own = left[first:i]
                if (own != own[0]).any():
                    yield length, order[first:i]
            if common >= size and (not stack or stack[-1][0] < common):
                stack.append((common, first))


def later_occurrences(data: np.ndarray, offsets: np.ndarray, count: np.ndarray, size: int) -> np.ndarray:
    """For stretches in corpus order: bytes from each start that occurred before (0: none).

    A start within a longer repeat is covered by the first start of that repeat."""
    starts = np.repeat(offsets[:-1] - (np.cumsum(count) - count), count) + np.arange(count.sum())
    stretch = np.repeat(np.arange(len(count)), count)
    ends = offsets[1:][stretch]
    first = starts == offsets[:-1][stretch]
    before = np.where(first, 256 + stretch, data[starts - 1])
    covered = np.zeros(len(starts), np.int64)
    order, prefix = suffix_array(data, starts, ends)
    for length, found in maximal_repeats(order, prefix, before, size):
        later = found[found != found.min()]
        covered[later] = np.maximum(covered[later], length)
    return covered


def _remove_repeats(batches, size: int) -> Iterator[pa.RecordBatch]:
    """Removed ranges; stretches arrive sorted by anchor, then in corpus order."""
    names = ["doc_id", "start", "end"]

    def solve(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
        """Removed ranges, and the stretches that hold something new."""
        place = sorted(range(len(rows)), key=lambda i: rows[i][1:3])
        rows = [rows[i] for i in place]
        data = np.frombuffer(b"".join(r[4] for r in rows), np.uint8)
        offsets = np.r_[0, np.cumsum([len(r[4]) for r in rows])]
        count = np.array([r[3] - r[2] - size + 1 for r in rows])
        covered = later_occurrences(data, offsets, count, size)
        ends = np.cumsum(count)
        hits = np.flatnonzero(covered)
        owner = np.searchsorted(ends, hits, "right")
        start = hits - (ends - count)[owner]
        out = [(rows[o][1], rows[o][2] + s, rows[o][2] + s + n)
               for o, s, n in zip(owner.tolist(), start.tolist(), covered[hits].tolist(), strict=True)]
        whole = set(owner[(start == 0) & (covered[hits] == np.diff(offsets)[owner])].tolist())
        return out, [r for i, r in enumerate(rows) if i not in whole]

    held: list[tuple] = []
    size_held, limit = 0, BLOCK_BYTES
    for batch in batches:
        known = []
        for row in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            if row[4] is None:
                known.append(row[1:4])
                continue
            if size_held > limit:
                out, fresh = solve(held)
                known.extend(out)
                held = [r for r in fresh if r[0] == row[0]]  # its anchor goes on
                size_held = sum(len(r[4]) for r in held)
                limit = BLOCK_BYTES + 2 * size_held
            held.append(row)
            size_held += len(row[4])
        if known:
            yield _record(known, names)
    if held and (out := solve(held)[0]):
        yield _record(out, names)


def _kept_text(batches) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"]
    for batch in batches:
        rows = []
        for doc, text, ranges in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()),
                                     batch.column(2).to_pylist(), strict=True):
            view = memoryview(text.as_buffer()) if text.is_valid else memoryview(b"")
            spans: list[list[int]] = []
            for x in sorted((r["start"], min(r["end"], len(view))) for r in ranges or ()):
                if spans and x[0] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], x[1])
                else:
                    spans.append(list(x))
            digest, at = hashlib.sha256(), 0
            for a, b in spans:
                digest.update(view[at:a])
                at = b
            digest.update(view[at:])
            rows.append((doc, len(view), sum(b - a for a, b in spans), len(spans), digest.hexdigest(), spans))
        if rows:
            kinds = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.list_(pa.int64()))]
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), kinds, strict=True)], names)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove every byte covered by a string of ``min_bytes`` that also starts earlier.

    Earlier means in a document with a smaller id, or further left in the same
    one. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``,
    ``kept_sha256`` (of the remaining bytes) and ``spans`` (removed ranges) for
    every input row. Null text counts as empty. Rows without an id keep all
    their text and no other row is compared with them. Rows that repeat an id
    count as one document.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(f"`{key}`"), F.col(f"`{text}`"))
    if texts.dtypes != [("doc_id", "bigint"), ("text", "string")]:
        texts = texts.toDF("doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long"))
    # all three joins below read the texts from one and the same exchange
    by_id = texts.where("doc_id IS NOT NULL").repartition(parts, "doc_id")
    copies = _copies(texts.where("doc_id IS NOT NULL"), min_bytes)
    others = by_id.join(copies.hint("shuffle_hash"), "doc_id", "left").where("end IS NULL")
    anchors = others.select("doc_id", "text").mapInArrow(
        lambda b: _find_anchors(b, min_bytes), "deal long, anchor long, doc_id long, place long")
    repeated = (anchors.repartition(parts, "deal").sortWithinPartitions("deal", "anchor")
                .mapInArrow(_keep_repeated, "anchor long, doc_id long, place long"))
    places = repeated.groupBy("doc_id").agg(F.collect_set(F.struct("anchor", "place")).alias("places"))
    stretches = by_id.join(places.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "places")
    stretches = stretches.mapInArrow(lambda b: _cut_stretches(b, min_bytes),
                                     "anchor long, doc_id long, start long, end long, text binary")
    ranges = (stretches.repartition(parts, "anchor").sortWithinPartitions("anchor")
              .mapInArrow(lambda b: _remove_repeats(b, min_bytes), "doc_id long, start long, end long"))
    ranges = (ranges.unionByName(copies).groupBy("doc_id")
              .agg(F.collect_list(F.struct("start", "end")).alias("ranges")))
    found = by_id.join(ranges.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "ranges")
    unnamed = texts.where("doc_id IS NULL").select("doc_id", "text", F.lit(None).alias("ranges"))
    return found.unionByName(unnamed).mapInArrow(
        _kept_text, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                    "spans array<array<long>>")


def _copies(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Whole texts that an earlier document holds, as ranges; the search can leave them out."""
    same = ["length", "h1", "h2"]
    keyed = texts.select("doc_id", F.octet_length("text").alias("length"), F.xxhash64("text").alias("h1"),
                         F.xxhash64(F.lit(1), "text").alias("h2")).where(F.col("length") >= min_bytes)
    first = (keyed.groupBy(*same).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where("first < last").drop("last"))
    return keyed.join(first, same).where("doc_id > first").select(
        "doc_id", F.lit(0).cast("long").alias("start"), F.col("length").cast("long").alias("end"))


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document of the corpus keeps once repeated strings are removed."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).drop("spans")
