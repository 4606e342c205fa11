"""Phrases whose words stand together far more often than chance would have it.

The documents are dealt to a fixed number of shards, and each shard is mined on
its own first: a phrase that is frequent in the whole corpus reaches an equal
share of the support in one shard at least, so the union of what is frequent in
some shard misses none. Only those candidates are then counted over all
documents. A shard grows with the corpus; as many tasks as it needs count its
phrases in blocks of bounded size. Lengths go up one by one, since a phrase
cannot be more frequent than the shorter ones inside it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxset.llm.texthash import mix, range_hashes, slices, text_bytes, words
from boxset.session import read_table, stage

#: With the usual support of 100, a phrase must occur four times in some shard.
SHARDS = 25
BLOCK_WORDS = 1 << 20
#: A filter has 16 bits for each of its phrases, up to 32 MB in all. A fuller one only lets more rows pass.
FILTER_BITS = 1 << 28
#: Characters that end a piece of text, as line feeds; A to Z in lower case.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[ord(x) for x in ".,;:!?"]] = 10
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: How strongly two parts attract each other; products of counts may pass 64 bits.
SCORE = "(CAST(1000 * a AS DECIMAL(38, 0)) * total) DIV (CAST(l AS DECIMAL(38, 0)) * r)"


class _Block:
    """Words of one language in order, with the text they stand in."""

    def __init__(self, lang: str) -> None:
        self.lang, self.size = lang, 0
        self.held: list[tuple[np.ndarray, ...]] = []

    def add(self, texts: pa.Array) -> None:
        data, rows = text_bytes(texts)
        data = _FOLD[data]
        start, end, first = words(data, rows)
        breaks = np.cumsum((data >= 10) & (data <= 13), dtype=np.int32)[start]
        joined = np.zeros(len(start), bool)  # whether the next word follows in the same piece
        joined[:-1] = breaks[1:] == breaks[:-1]
        joined[first[1:][first[1:] > 0] - 1] = False
        self.held.append((data, start, end, range_hashes(data, start, end), joined))
        self.size += len(start)

    def close(self) -> None:
        begin = np.cumsum([0, *[len(x[0]) for x in self.held]])
        self.data = np.concatenate([x[0] for x in self.held])
        self.start, self.end = (np.concatenate([x[k] + at for x, at in zip(self.held, begin)]) for k in (1, 2))
        salt = np.uint64(zlib.crc32(self.lang.encode()) << 32)
        self.word = mix(np.concatenate([x[3] for x in self.held]) + salt)
        self.joined = np.concatenate([x[4] for x in self.held])
        self.held = []

    def phrases(self, size: int, shorter: _Filter | None) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and first words of all phrases of a size, as far as ``shorter`` holds their parts."""
        hashes, whole = self.word, np.ones(len(self.word), bool)
        for k in range(1, size):
            whole_longer = whole[:-1] & self.joined[k - 1 : k - 1 + max(0, len(whole) - 1)]
            if shorter is not None and k == size - 1:
                known = shorter.holds(hashes, whole)
                whole_longer &= known[:-1] & known[1:]
            hashes, whole = mix(hashes[:-1] * _STEP + self.word[k:]), whole_longer
        at = np.flatnonzero(whole)
        return hashes[at], at

    def text(self, at: int, size: int) -> str:
        phrase = self.data[self.start[at] : self.end[at + size - 1]].tobytes()
        return b" ".join(phrase.split()).decode("utf-8", "replace")


class _Filter:
    """A set of phrase hashes as bits, two for each; it may hold a few more than it was given."""

    def __init__(self, bits: np.ndarray) -> None:
        self.bits, self.mask = bits, np.uint64(len(bits) * 64 - 1)

    def holds(self, hashes: np.ndarray, among: np.ndarray | None = None) -> np.ndarray:
        found = np.ones(len(hashes), bool) if among is None else among.copy()
        for shift in (0, 32):
            at = np.flatnonzero(found)
            bit = hashes[at] >> np.uint64(shift) & self.mask
            found[at] = (self.bits[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)
                         ).astype(bool)
        return found


def _send_filter(hashes: DataFrame):
    """The filter of a column ``hash``, sent to all executors; its size is bounded."""
    spark = hashes.sparkSession
    bits = min(FILTER_BITS, max(1 << 12, 1 << (16 * hashes.count()).bit_length()))
    spots = hashes.select(F.explode(F.array(*[
        F.shiftrightunsigned("hash", shift).bitwiseAND(F.lit(bits - 1)) for shift in (0, 32)])).alias("bit"))
    words = (spots.groupBy(F.shiftright("bit", 6).alias("at"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toArrow())
    table = np.zeros(bits // 64, np.uint64)
    table[words.column("at").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return spark.sparkContext.broadcast(table)


def _by_block(texts: DataFrame, use: Callable[[_Block], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply a function to each task's words, in blocks of one language and bounded size."""
    def run(batches):
        blocks: dict[str, _Block] = {}
        for batch in batches:
            langs = batch.column(0)
            for lang in langs.unique().to_pylist():
                of_lang = batch.column(1).filter(pc.equal(langs, lang))
                for _, part in slices(of_lang):
                    block = blocks.setdefault(lang, _Block(lang))
                    block.add(part)
                    if block.size >= BLOCK_WORDS:
                        block.close()
                        yield from use(blocks.pop(lang))
        for block in blocks.values():
            block.close()
            yield from use(block)

    return texts.mapInArrow(run, schema)


def _count(size: int, only) -> Callable[[_Block], Iterator[pa.RecordBatch]]:
    """Count the phrases of a size that a filter holds, or all."""
    def use(block):
        hashes, at = block.phrases(size, None)
        if only is not None:
            some = _Filter(only.value).holds(hashes)
            hashes, at = hashes[some], at[some]
        found, first, counts = np.unique(hashes, return_index=True, return_counts=True)
        for i in range(0, len(found), 50_000):
            part = slice(i, i + 50_000)
            yield pa.record_batch({
                "lang": pa.array([block.lang] * len(found[part]), pa.string()),
                "phrase": pa.array([block.text(x, size) for x in at[first[part]].tolist()], pa.string()),
                "hash": found[part].view(np.int64), "n": counts[part].astype(np.int64)})
    return use


def _mine(size: int, shorter) -> Callable[[_Block], Iterator[pa.RecordBatch]]:
    """Hashes and counts of a block's phrases, for the shard that its task belongs to."""
    def use(block):
        shard = TaskContext.get().partitionId() % SHARDS
        hashes, _ = block.phrases(size, _Filter(shorter.value))
        found, counts = np.unique(hashes, return_counts=True)
        for i in range(0, len(found), 100_000):
            part = slice(i, i + 100_000)
            yield pa.record_batch({"shard": np.full(len(found[part]), shard, np.int32),
                                   "hash": found[part].view(np.int64), "n": counts[part].astype(np.int64)})
    return use


def _frequent_in_a_shard(counts: DataFrame, min_count: int) -> DataFrame:
    """Hashes that reach an equal share of the support in some shard."""
    return (counts.groupBy("shard", "hash").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= -(-min_count // SHARDS)).select("hash").distinct())


def frequent_phrases(docs: DataFrame, min_count: int = 100, max_words: int = 5, text: str = "text",
                     lang: str = "lang") -> tuple[DataFrame, dict[str, int]]:
    """All phrases of up to ``max_words`` words with at least ``min_count`` occurrences in their language.

    Returns ``lang``, ``phrase`` (words joined by one space), ``words`` and ``n``,
    and the number of word occurrences per language. Phrases never cross one of
    ``.,;:!?`` or a line end. Letters A to Z count as lower case. Null text is
    empty, a null language is ``und``. ``docs`` is read twice per length."""
    texts = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    rows = "lang string, phrase string, hash long, n long"
    add_up = lambda df: df.groupBy("lang", "phrase", "hash").agg(F.sum("n").alias("n"))
    found = stage(add_up(_by_block(texts, _count(1, None), rows)), "words")
    totals = {r["lang"]: r["n"] for r in found.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    levels = [found.where(F.col("n") >= min_count)]
    texts = texts.coalesce(1 + sum(totals.values()) // BLOCK_WORDS)
    for size in range(2, max_words + 1):
        shorter = _send_filter(levels[-1].select("hash"))
        mined = _by_block(texts, _mine(size, shorter), "shard int, hash long, n long")
        candidates = _send_filter(stage(_frequent_in_a_shard(mined, min_count), "phrase-candidates"))
        counted = add_up(_by_block(texts, _count(size, candidates), rows)).where(F.col("n") >= min_count)
        levels.append(stage(counted, "phrases"))
        shorter.destroy()
        candidates.destroy()
    every = levels[0].withColumn("words", F.lit(1))
    for size, level in enumerate(levels[1:], 2):
        every = every.unionByName(level.withColumn("words", F.lit(size)))
    return every.drop("hash"), totals


def mine_collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000,
                      text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language whose parts attract each other most.

    A phrase of a occurrences that is cut into parts of l and r occurrences scores
    1000 * a * n / (l * r), rounded down, among n words; the cut with the lowest
    score counts, of equal ones the first. Phrases that occur only inside one
    longer frequent phrase are left out. Returns ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` and ``score``; ties go to the more frequent phrase,
    then by its bytes. See ``frequent_phrases`` for words and odd rows; without
    frequent phrases the result is empty."""
    found, totals = frequent_phrases(docs, min_count, max_words, text, lang)
    spark = docs.sparkSession
    sizes = spark.createDataFrame(list(totals.items()), "lang string, total long")
    split = F.split("phrase", " ")
    part = lambda first, length: F.array_join(F.slice(split, first, length), " ")
    longer = found.where("words > 1")
    cuts = longer.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.transform(
        F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(
            k.alias("k"), part(F.lit(1), k).alias("left"),
            part(k + 1, F.col("words") - k).alias("right")))).alias("cut")).select("lang", "phrase", "a", "cut.*")
    side = lambda name, n: found.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    lowest = (cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"])
              .join(sizes, "lang").withColumn("score", F.expr(SCORE))
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "total")).alias("best"))
              .select("lang", "phrase", "best.*"))
    inside = longer.where("words > 2").select("lang", F.col("n").alias("around"), F.explode(F.array(
        part(F.lit(1), F.col("words") - 1), part(F.lit(2), F.col("words") - 1))).alias("phrase"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    free = lowest.join(inside, ["lang", "phrase"], "left").where("around IS NULL OR around < a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                    F.col("total").alias("n"), "score"))


def corpus_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language of the corpus."""
    return mine_collocations(read_table(spark, tables_dir, "documents").select("lang", "text"))
