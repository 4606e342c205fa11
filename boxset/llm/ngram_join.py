"""Similarity join of documents by the Jaccard similarity of their word n-grams.

MinHash signatures are cut into bands; documents that agree on a whole band
meet in a bucket. The number of bands follows from the recall wanted at the
threshold. Every pair that meets is verified on the full n-gram sets. Copies
are represented by one of them. Large buckets are dealt out in blocks, and
tasks return link counts and joined groups, never rows of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxset.llm.components import connected_groups
from boxset.llm.texthash import mix, range_hashes, slices, text_bytes, words
from boxset.session import read_table, stage

N_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
BLOCK = 256


def choose_bands(threshold: float, recall: float, max_hashes: int = 80) -> tuple[int, int]:
    """Bands and rows per band: as many rows as still reach the recall at the threshold."""
    best = (max_hashes, 1)
    for rows in range(1, 13):
        agree = threshold**rows
        bands = math.ceil(math.log(1 - recall) / math.log(1 - agree)) if agree < 1 else 1
        if bands * rows <= max_hashes:
            best = (bands, rows)
    return best


def ngram_hashes(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all n-grams, their row offsets, and the words per row.

    A shorter text is one n-gram of all its words; one without words has none."""
    data, rows = text_bytes(column)
    start, end, first = words(data, rows)
    hashes = range_hashes(data, start, end)
    count = np.diff(first)
    grams = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    offsets = np.r_[0, np.cumsum(grams)]
    at = np.repeat(first[:-1] - offsets[:-1], grams) + np.arange(offsets[-1])
    last = np.repeat(first[1:], grams)
    out = np.zeros(len(at), np.uint64)
    hashes = np.r_[hashes, np.zeros(n, np.uint64)]
    for k in range(n):
        out = mix(out * np.uint64(3) + np.where(at + k < last, hashes[at + k], np.uint64(k)))
    return out, offsets, count


def _sketches(batches, n: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for first, part in slices(batch.column(1), 2 << 20):
            grams, offsets, count = ngram_hashes(part, n)
            full = np.flatnonzero(np.diff(offsets))
            keys = np.zeros((len(part), bands), np.uint64)
            digest = np.zeros((2, len(part)), np.uint64)
            if len(full):
                begin = offsets[full]
                place = np.arange(len(grams), dtype=np.uint64) - np.repeat(
                    offsets[:-1], np.diff(offsets)).astype(np.uint64)
                digest[0, full] = np.add.reduceat(mix(grams + place), begin)
                digest[1, full] = np.add.reduceat(mix(grams ^ mix(place + np.uint64(7))), begin)
                for band in range(bands):
                    key = np.full(len(full), band, np.uint64)
                    for factor in factors[band * rows : (band + 1) * rows]:
                        least = np.minimum.reduceat((grams * factor) >> np.uint64(16), begin)
                        key = mix(key * np.uint64(5) + least)
                    keys[full, band] = key
            yield pa.record_batch(
                [batch.column(0).slice(first, len(part)), pa.array(count),
                 *(pa.array(x.view(np.int64)) for x in digest),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * bands, pa.int32()),
                                          pa.array(keys.ravel().view(np.int64)))],
                ["doc_id", "n_words", "d1", "d2", "bands"])


def _gram_sets(batches, n: int) -> Iterator[pa.RecordBatch]:
    """The sorted distinct n-grams of each document as raw 64-bit numbers."""
    for batch in batches:
        for first, part in slices(batch.column(1), 4 << 20):
            grams, offsets, _ = ngram_hashes(part, n)
            sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.record_batch([batch.column(0).slice(first, len(part)), pa.array(sets, pa.binary())],
                                  ["rep", "grams"])


def link_block(sets: list[np.ndarray], bands: np.ndarray, band: int, side: np.ndarray | None,
               threshold: float) -> np.ndarray:
    """Matrix of the similar pairs whose first common band is ``band``.

    With ``side``, which tells two blocks apart, only pairs across them count."""
    sizes = np.array([len(x) for x in sets])
    starts = np.cumsum(sizes) - sizes
    _, number = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(number.max() + 1, np.int32)
    linked = np.zeros((len(sets), len(sets)), bool)
    for i in range(len(sets) - 1):
        own = number[starts[i] : starts[i] + sizes[i]]
        later = np.arange(i + 1, len(sets))
        if side is not None:
            later = later[side[later] != side[i]]
        later = later[np.minimum(sizes[later], sizes[i]) >= threshold * np.maximum(sizes[later], sizes[i])]
        equal = bands[later] == bands[i]
        later = later[equal.any(1) & (equal.argmax(1) == band)]
        if not len(later):
            continue
        marked[own] = 1
        if 4 * len(later) > len(sets):
            common = np.add.reduceat(marked[number], starts)[later]
        else:
            common = np.array([marked[number[starts[j] : starts[j] + sizes[j]]].sum() for j in later])
        marked[own] = 0
        similar = common >= threshold * (sizes[i] + sizes[later] - common) - 1e-9
        linked[i, later[similar]] = linked[later[similar], i] = True
    return linked


def _group_roots(linked: np.ndarray) -> np.ndarray:
    """The first member of each one's connected group."""
    root = np.arange(len(linked))
    reach = linked | np.eye(len(linked), dtype=bool)
    while True:
        least = np.where(reach, root, len(root)).min(1)
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _verify(batches, threshold: float) -> Iterator[pa.RecordBatch]:
    """Links within each unit of work; units arrive sorted and one after another."""
    names = ["rep", "links", "linked_copies", "root"]
    out: list[tuple] = []

    def unit(rows: list[tuple]) -> None:
        if len(rows) < 2:
            return
        rows.sort(key=lambda r: r[2])
        sets = [np.frombuffer(r[5], np.uint64) for r in rows]
        copies = np.array([r[3] for r in rows])
        band, _, low, high = rows[0][0]
        side = np.array([r[1] for r in rows]) if low != high else None
        linked = link_block(sets, np.array([r[4] for r in rows]), band, side, threshold)
        root = _group_roots(linked)
        for i in np.flatnonzero(linked.any(1)):
            out.append((rows[i][2], int(linked[i].sum()), int(copies[linked[i]].sum()), rows[root[i]][2]))

    held: list[tuple] = []
    for batch in batches:
        for *key, side, rep, copies, bands, grams in zip(*(x.to_pylist() for x in batch.columns)):
            if held and held[0][0] != key:
                unit(held)
                held = []
            held.append((key, side, rep, copies, bands, grams))
        if len(out) > 10_000:
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*out)], names)
            out.clear()
    unit(held)
    if out:
        yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*out)], names)


def join_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = N_WORDS,
                 threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Find all documents whose sets of word n-grams have at least this similarity.

    Returns per distinct id: ``doc_id``, ``class_id`` (the smallest id of its
    group of linked documents), ``copy_of`` (the smallest id with the same
    words), ``n_links`` (other texts it is linked to), ``n_linked_docs`` (other
    documents, copies included) and ``n_words``. Words are compared as they
    stand, white space aside. Documents without words (null, empty or blank)
    are linked to nothing. Rows without an id are left out; rows that repeat an
    id count once, with the text that has most words.
    """
    bands, rows = choose_bands(threshold, recall)
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(f"`{key}`").cast("long").alias("doc_id"),
                        F.col(f"`{text}`").alias("text")).where("doc_id IS NOT NULL")
    sketches = stage(texts.mapInArrow(
        lambda b: _sketches(b, n, bands, rows),
        "doc_id long, n_words long, d1 long, d2 long, bands array<long>"), "sketches")
    classes = stage(sketches.where("n_words > 0").groupBy("d1", "d2").agg(
        F.min("doc_id").alias("rep"), F.count_distinct("doc_id").alias("copies"),
        F.first("bands").alias("bands")), "texts")
    member = classes.select("rep", "copies", "bands", F.posexplode("bands").alias("band", "bucket"))
    buckets = (member.groupBy("band", "bucket").agg(
        F.count("*").alias("members"), F.sum(F.xxhash64("rep").cast("decimal(20)")).alias("who"))
        .where("members > 1")
        # buckets with the same members differ in nothing but the band: the first is enough
        .groupBy("who", "members").agg(F.min(F.struct("band", "bucket")).alias("b"))
        .select("b.*", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")))
    member = stage(member.join(buckets, ["band", "bucket"]), "bucket-members")
    sets = texts.join(member.select(F.col("rep").alias("doc_id")).distinct(), "doc_id").select(
        "doc_id", "text").mapInArrow(lambda b: _gram_sets(b, n), "rep long, grams binary")
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    units = member.withColumn("side", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    units = units.select("band", "bucket", F.least("side", "other").alias("low"),
                         F.greatest("side", "other").alias("high"), "side", "rep", "copies", "bands")
    work = ["band", "bucket", "low", "high"]
    links = stage(units.join(sets, "rep").select(*work, "side", "rep", "copies", "bands", "grams")
                  .repartition(parts, *work).sortWithinPartitions(*work)
                  .mapInArrow(lambda b: _verify(b, threshold),
                              "rep long, links long, linked_copies long, root long"), "links")
    groups = connected_groups(links.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("rep").agg(F.sum("links").alias("links"),
                                      F.sum("linked_copies").alias("linked_copies"))
    classes = (classes.drop("bands").join(counts, "rep", "left")
               .join(groups.withColumnRenamed("node", "rep"), "rep", "left"))
    found = sketches.drop("bands").join(classes, ["d1", "d2"], "left")
    return found.select(
        "doc_id", F.coalesce("group", "rep", "doc_id").alias("class_id"),
        F.coalesce("rep", "doc_id").alias("copy_of"), F.coalesce("links", F.lit(0)).alias("n_links"),
        (F.coalesce("linked_copies", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_linked_docs"),
        "n_words")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole corpus."""
    return join_similar(read_table(spark, tables_dir, "documents"))
