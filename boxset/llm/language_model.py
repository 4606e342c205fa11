"""A hashed maximum-entropy language model.

A word's probability is that of its class after the words before it, times
its own share of the class. The class is predicted by a softmax over hashed
features: the words at distances one to three and the pair just before. Tasks
train on their own documents by gradient steps and their weights are
averaged. A word's share of its class comes from counts over all training
documents; the most frequent words travel to the tasks as a table of fixed
size, all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxset.llm.texthash import mix, range_hashes, slices, text_bytes, words
from boxset.session import read_table, stage

CLASSES = 64
#: Classes of one frequent word each; the rest hold words with alike endings.
OWN_CLASSES = 24
BUCKETS = 1 << 14
FEATURES = 4
HEAD_WORDS = 400_000
STEP_TOKENS = 4096
_END = np.uint64(0x5EED0FE2D0C5)
_END_CLASS = OWN_CLASSES


@dataclass
class Tokens:
    """Hashes and ending classes of the tokens of some documents, each closed by an end."""

    word: np.ndarray
    ending: np.ndarray
    first: np.ndarray


def read_tokens(column: pa.Array) -> Iterator[tuple[int, Tokens]]:
    """Tokens of a text column in stretches, with the first row of each."""
    for row, part in slices(column, 1 << 20):
        data, rows = text_bytes(part)
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        start, end, first = words(data, rows)
        hashes = range_hashes(data, start, end)
        tail = data[end - 1].astype(np.uint64) * np.uint64(256) + data[np.maximum(end - 2, start)]
        ending = mix(tail + np.uint64(1)) % np.uint64(CLASSES - OWN_CLASSES - 1) + np.uint64(_END_CLASS + 1)
        at = np.arange(len(start)) + np.repeat(np.arange(len(part)), np.diff(first))
        word = np.full(len(start) + len(part), _END)
        classes = np.full(len(word), _END_CLASS, np.uint8)
        word[at], classes[at] = hashes, ending
        yield row, Tokens(word, classes, first + np.arange(len(part) + 1))


def _count_words(batches):
    """Distinct words of a task's documents with their numbers, merged as they come."""
    names = ["word", "ending", "n"]

    def merged(held):
        word, ending, n = (np.concatenate(x) for x in zip(*held))
        word, at, back = np.unique(word, return_index=True, return_inverse=True)
        return word, ending[at], np.bincount(back, n).astype(np.int64)

    def record(word, ending, n):
        return pa.record_batch([pa.array(word.view(np.int64)), pa.array(ending.astype(np.int32)),
                                pa.array(n)], names)

    held, size = [], 0
    for batch in batches:
        for _, tokens in read_tokens(batch.column(0)):
            held.append(merged([(tokens.word, tokens.ending, np.ones(len(tokens.word)))]))
            size += len(held[-1][0])
            if size > 1_000_000:
                held = [merged(held)]
                size = len(held[0][0])
                if size > 600_000:
                    yield record(*held[0])
                    held, size = [], 0
    if held:
        yield record(*merged(held))


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending`` (class by its last letters) and ``n`` of all tokens."""
    return (texts.mapInArrow(_count_words, "word long, ending int, n long")
            .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


@dataclass
class Vocabulary:
    """Frequent words, and the sums over all words that scores need."""

    word: np.ndarray
    n: np.ndarray
    own: np.ndarray
    class_log: np.ndarray
    tokens: int
    distinct: int

    def find(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words in the table, and whether they are there."""
        if not len(self.word):
            return np.zeros(len(word), np.int64), np.zeros(len(word), bool)
        at = np.minimum(np.searchsorted(self.word, word), len(self.word) - 1)
        return at, self.word[at] == word

    def classes(self, tokens: Tokens) -> np.ndarray:
        """Each token's class: its own if it is very frequent, else that of its ending."""
        if not len(self.own):
            return tokens.ending
        at = np.minimum(np.searchsorted(self.own, tokens.word), len(self.own) - 1)
        return np.where(self.own[at] == tokens.word, at, tokens.ending).astype(np.uint8)


def build_vocabulary(counts: DataFrame, head_words: int = HEAD_WORDS) -> Vocabulary:
    """Collect the frequent words, ``head_words`` at most, and sums by class."""
    level = F.floor(F.log2("n") * 8)
    sizes = sorted(((r["level"], r["words"]) for r in counts.groupBy(level.alias("level")).agg(
        F.count("*").alias("words")).collect()), reverse=True)
    held, least = 0, float("inf")
    for at, size in sizes:
        held += size
        if held > head_words:
            break
        least = at
    head = counts.where(level >= least).select("word", "n").toPandas() if least < float("inf") else None
    word = head["word"].to_numpy(np.int64).view(np.uint64) if head is not None else np.zeros(0, np.uint64)
    n = head["n"].to_numpy(np.int64) if head is not None else np.zeros(0, np.int64)
    order = np.argsort(word)
    word, n = word[order], n[order]
    frequent = [i for i in np.argsort(-n, kind="stable")[: OWN_CLASSES + 1] if word[i] != _END]
    own = np.sort(word[frequent[:OWN_CLASSES]])
    rest = counts.where(~F.col("word").isin([int(x) for x in own.view(np.int64)])) if len(own) else counts
    total, seen = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in rest.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        total[row["ending"]], seen[row["ending"]] = row["n"], row["v"]
    tokens, distinct = int(total.sum()), int(seen.sum())
    mass = total + 0.5 * (seen + 1)
    mass[_END_CLASS] = total[_END_CLASS] + 0.5
    for i, x in enumerate(own):
        count = int(n[np.searchsorted(word, x)])
        mass[i], tokens, distinct = count + 0.5, tokens + count, distinct + 1
    return Vocabulary(word, n, own, np.log10(mass), tokens, distinct)


def context_features(tokens: Tokens) -> np.ndarray:
    """Hashed features of what stands before each token, a row per feature."""
    word, place = tokens.word, np.arange(len(tokens.word))
    inside = place - np.repeat(tokens.first[:-1], np.diff(tokens.first))
    before = []
    for distance in (1, 2, 3):
        x = np.zeros(len(word), np.uint64)
        x[distance:] = word[:-distance]
        before.append(np.where(inside >= distance, x, np.uint64(distance)))
    hashed = [mix(x + np.uint64(i)) for i, x in enumerate(before)]
    hashed.append(mix(hashed[0] * np.uint64(3) + hashed[1]))
    return (np.stack(hashed) % np.uint64(BUCKETS)).astype(np.int32)


def class_log_probabilities(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Natural logarithms of all classes' probabilities, a row per token."""
    scores = weights[features[0]]
    for x in features[1:]:
        scores += weights[x]
    scores -= scores.max(1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def train_steps(weights: np.ndarray, squares: np.ndarray, features: np.ndarray,
                classes: np.ndarray, rate: float = 0.3) -> None:
    """Gradient steps over the tokens; each feature's step shrinks as its gradients add up."""
    for i in range(0, len(classes), STEP_TOKENS):
        own, truth = features[:, i : i + STEP_TOKENS], classes[i : i + STEP_TOKENS]
        slope = np.exp(class_log_probabilities(weights, own))
        slope[np.arange(len(truth)), truth] -= 1
        flat = own.ravel()
        order = np.argsort(flat, kind="stable")
        bucket = flat[order]
        first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        sums = np.add.reduceat(slope[order % len(truth)], first)
        at = bucket[first]
        squares[at] += (sums * sums).mean(1)
        weights[at] -= rate * sums / np.sqrt(squares[at] + 1e-3)[:, None]


def train_classes(texts: DataFrame, vocabulary: Vocabulary, rounds: int = 1) -> np.ndarray:
    """Weights of the class softmax, trained on all texts.

    In each round every task starts from the common weights and trains on its
    documents; the results are averaged by number of tokens, in parts of the
    weights, so that no task holds more than a few parts."""
    spark = texts.sparkSession
    weights = np.zeros((BUCKETS, CLASSES), np.float32)
    parts = 32
    for _ in range(rounds):
        known = spark.sparkContext.broadcast((weights, vocabulary))

        def train(batches, known=known):
            start, vocabulary = known.value
            own, squares, seen = start.copy(), np.zeros(BUCKETS, np.float32), 0
            for batch in batches:
                for _, tokens in read_tokens(batch.column(0)):
                    train_steps(own, squares, context_features(tokens), vocabulary.classes(tokens))
                    seen += len(tokens.word)
            if seen:
                yield pa.record_batch([pa.array(range(parts), pa.int32()),
                                       pa.array([float(seen)] * parts),
                                       pa.array([x.tobytes() for x in np.split(own, parts)])],
                                      ["part", "tokens", "weights"])

        def average(batches):
            sums: dict[int, list] = {}
            for batch in batches:
                for part, n, raw in zip(*(x.to_pylist() for x in batch.columns)):
                    known = sums.setdefault(part, [0.0, 0.0])
                    known[0] += n
                    known[1] = known[1] + n * np.frombuffer(raw, np.float32).astype(np.float64)
            for part, (n, total) in sums.items():
                yield pa.record_batch([pa.array([part], pa.int32()), pa.array([n]),
                                       pa.array([(total / n).astype(np.float32).tobytes()])],
                                      ["part", "tokens", "weights"])

        schema = "part int, tokens double, weights binary"
        rows = (texts.mapInArrow(train, schema).repartition(parts, "part")
                .mapInArrow(average, schema).select("part", "weights").collect())
        for row in rows:
            weights.reshape(parts, -1)[row["part"]] = np.frombuffer(row["weights"], np.float32)
    return weights


def _score(known, batches):
    """Per document: sums over frequent words and classes, and its other words."""
    weights, vocabulary = known.value
    log_n = np.log10(vocabulary.n + 0.5)
    number = TaskContext.get().partitionId() << 36
    for batch in batches:
        for row, tokens in read_tokens(batch.column(1)):
            classes = vocabulary.classes(tokens)
            chosen = np.empty(len(classes))
            features = context_features(tokens)
            for i in range(0, len(classes), STEP_TOKENS):
                part = slice(i, i + STEP_TOKENS)
                logs = class_log_probabilities(weights, features[:, part])
                chosen[part] = logs[np.arange(len(logs)), classes[part]]
            chosen = chosen / np.log(10) - vocabulary.class_log[classes]
            at, there = vocabulary.find(tokens.word)
            frequent = np.where(there, log_n[at], 0.0) if len(log_n) else np.zeros(len(at))
            first = tokens.first[:-1]
            rare = np.r_[0, np.cumsum(~there)][tokens.first]
            n = len(first)
            yield pa.record_batch([
                pa.array(number + np.arange(n)), batch.column(0).slice(row, n),
                pa.array(np.diff(tokens.first)), pa.array(np.add.reduceat(frequent, first)),
                pa.array(np.add.reduceat(there.astype(np.int64), first)),
                pa.array(np.add.reduceat(chosen, first)),
                pa.ListArray.from_arrays(pa.array(rare, pa.int32()),
                                         pa.array(tokens.word[~there].view(np.int64)))],
                ["row", "doc_id", "n_tokens", "frequent_log", "n_frequent", "class_log", "rare"])
            number += n


def score_documents(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text",
                    head_words: int = HEAD_WORDS, rounds: int = 1) -> DataFrame:
    """Train on the documents that are not held out and score all.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (by word counts alone) and ``score``, both
    log10 probabilities of the whole text. Tokens are words in lower case (A to
    Z) and one end per document; null text counts as empty. Repeated rows are
    trained on and scored each time. Without training documents every word is
    unknown.
    """
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("doc_id"),
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    train = rows.where(~F.col("held_out")).select("text")
    counts = stage(count_words(train), "word-counts")
    vocabulary = build_vocabulary(counts, head_words)
    known = docs.sparkSession.sparkContext.broadcast(
        (train_classes(train, vocabulary, rounds), vocabulary))
    scored = stage(rows.select("doc_id", "text").mapInArrow(
        lambda batches: _score(known, batches),
        "row long, doc_id long, n_tokens long, frequent_log double, n_frequent long, "
        "class_log double, rare array<long>"), "document-scores")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.sum(F.log10(F.col("n") + 0.5)).alias("rare_log"),
                                F.count("*").alias("n_rare")))
    n_known = F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))
    logs = (F.col("frequent_log") + F.coalesce("rare_log", F.lit(0.0))
            + (F.col("n_tokens") - n_known) * float(np.log10(0.5)))
    mass = float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", n_known.alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * mass).alias("base_score"),
        (logs + F.col("class_log")).alias("score"))


def scored_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of them, by checksum of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = score_documents(read_table(spark, tables_dir, "documents"), held_out)
    return scores.withColumn("held_out", F.coalesce(held_out, F.lit(False))).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
