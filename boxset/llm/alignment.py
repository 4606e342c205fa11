"""Alignment of two tokenizers over the same texts.

Token ids of one vocabulary say nothing in another. What both share is the
text: two tokens are linked where their bytes overlap, and where tokens of both
end at the same byte the text falls into groups that translate as a whole.

Tasks align blocks of whole documents. Counts of linked id pairs over all
documents are summed per block first, so that a pair crosses the network once a
block, not once an occurrence.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxset.llm.texthash import range_hashes, slices, text_bytes
from boxset.llm.tokens import load_encoding
from boxset.session import read_table, stage

BLOCK_BYTES = 1 << 20
MAX_PARTS = 600_000
#: An id pair as one number: first id times this, plus second id.
PAIR_BASE = 1 << 16
#: Decimal digits of every id: how many, and each from the last one on.
_DIGITS = np.array([len(str(i)) for i in range(PAIR_BASE)])
_DIGIT = [(48 + np.arange(PAIR_BASE) // 10**k % 10).astype(np.uint8) for k in range(5)]
_SCHEMA = ("block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, "
           "n_links array<long>, groups_sha256 array<string>, groups array<string>, "
           "pair array<long>, docs array<long>, doc_pairs array<int>, link_pair binary, link_times binary")
_ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
            "count_sum long, groups_sha256 string, groups string")


def _visible(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each position is no white space."""
    last, second, third = (np.where(at >= k, data[np.maximum(at - k, 0)], 0) for k in (1, 2, 3))
    wide = ((second == 0xC2) & ((last == 0x85) | (last == 0xA0))
            | (third == 0xE1) & (second == 0x9A) & (last == 0x80)
            | (third == 0xE2) & (second == 0x80) & ((last <= 0x8A) | (last == 0xA8) | (last == 0xA9) | (last == 0xAF))
            | (third == 0xE2) & (second == 0x81) & (last == 0x9F)
            | (third == 0xE3) & (second == 0x80) & (last == 0x80))
    return (last > 32) & (last != 0x7F) & ~wide


def _cuts(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where parts start that both tokenizers treat alike wherever they stand.

    No token of either holds a space, tab or line feed behind another character.
    The first tokenizer takes white space in runs, so nothing is cut behind any."""
    at = np.flatnonzero((data == 32) | (data == 9) | (data == 10))
    cut = np.zeros(len(data), bool)
    cut[at[_visible(data, at)]] = True
    cut[rows[:-1][np.diff(rows) > 0]] = True
    return np.flatnonzero(cut)


class _Tokens:
    """Ids and byte lengths of the parts seen so far, one flat array each."""

    def __init__(self) -> None:
        self.ids, self.sizes = np.zeros(1 << 20, np.int32), np.zeros(1 << 20, np.int32)
        self.ends = np.zeros(1, np.int64)

    def add(self, ids: np.ndarray, sizes: np.ndarray, count: np.ndarray) -> None:
        at = self.ends[-1]
        end = at + len(ids)
        while end > len(self.ids):
            self.ids, self.sizes = (np.concatenate([x, np.zeros_like(x)]) for x in (self.ids, self.sizes))
        self.ids[at:end], self.sizes[at:end] = ids, sizes
        self.ends = np.concatenate([self.ends, at + np.cumsum(count)])

    def take(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and byte lengths of all tokens of the parts in order, and tokens per part."""
        begin = self.ends[parts]
        count = self.ends[parts + 1] - begin
        at = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
        return self.ids[at], self.sizes[at], count


class TwoTokenizers:
    """Encodes texts, each behind one space, by both vocabularies of a folder."""

    def __init__(self, folder: str) -> None:
        self.first = load_encoding(folder)
        self.second = sentencepiece.SentencePieceProcessor(
            model_file=os.path.join(folder, "piece_bpe_32k.model"))
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        entries = ([self.first.decode_single_token_bytes(i) for i in range(self.first.n_vocab)],
                   [bytes([int(x[3:5], 16)]) if self.second.is_byte(i) else x.replace("▁", " ").encode()
                    for i, x in enumerate(pieces)])
        self.entries = [(x, np.array(list(map(len, x)), np.int32)) for x in entries]
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.sides = _Tokens(), _Tokens()
        self.same = np.zeros(0, bool)

    def _learn(self, parts: list[bytes]) -> None:
        """Encode new parts, all in one text as long as that gives the text back."""
        joined = b"".join(parts)
        text = joined.decode("utf-8", "replace")
        # the control character merges with nothing; it takes the space that the model puts in front
        found = self.first.encode_ordinary(text), self.second.encode("\x01" + text)[2:]
        same = all(b"".join([x[i] for i in ids]) == joined for ids, (x, _) in zip(found, self.entries))
        if not same and len(parts) > 1:
            half = len(parts) // 2
            self._learn(parts[:half])
            self._learn(parts[half:])
            return
        stops = np.cumsum(list(map(len, parts)))
        for ids, side, (_, sizes) in zip(found, self.sides, self.entries):
            ids = np.array(ids, np.int32)
            last = np.searchsorted(np.cumsum(sizes[ids]), stops, "right") if same else np.array([len(ids)])
            side.add(ids, sizes[ids], np.diff(last, prepend=0))
        self.same = np.concatenate([self.same, np.full(len(parts), same)])

    def parts(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and number of each part of the texts."""
        if len(self.known) > MAX_PARTS:
            self.forget()
        starts = _cuts(data, rows)
        ends = np.r_[starts[1:], len(data)].astype(np.int64)
        hashes, where, back = np.unique(range_hashes(data, starts, ends) + (ends - starts).astype(np.uint64),
                                        return_index=True, return_inverse=True)
        names = hashes.tolist()
        numbers = np.array([self.known.get(h, -1) for h in names], np.int64)
        new = np.flatnonzero(numbers < 0)
        # a part that ends in white space joins no other
        alone = ~_visible(data, ends[where[new]])
        new = np.concatenate([new[~alone], new[alone]])
        parts = [data[i:j].tobytes() for i, j in zip(starts[where[new]].tolist(), ends[where[new]].tolist())]
        together = len(new) - int(alone.sum())
        if together:
            self._learn(parts[:together])
        for part in parts[together:]:
            self._learn([part])
        numbers[new] = len(self.known) + np.arange(len(new))
        self.known.update(zip(hashes[new].tolist(), numbers[new].tolist()))
        return starts, numbers[back]


def _covering(tokens: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """For each token, the other side's token that covers its first byte."""
    return pd.merge_asof(tokens[["doc", "at"]], others, on="at", by="doc")["token"].to_numpy()


def _write_groups(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray,
                  rows: int, doc_a: np.ndarray) -> list[bytes]:
    """Each document's groups as text: ``a1,a2|b1;a3|b2,b3``."""
    n = int(group_a[-1]) + 1 if len(a) else 0
    before_a = np.cumsum(np.bincount(group_a, minlength=n))
    before_b = np.r_[0, np.cumsum(np.bincount(group_b, minlength=n))]
    at_a = np.arange(len(a)) + before_b[group_a]
    at_b = np.arange(len(b)) + before_a[group_b]
    number, mark = np.empty(len(a) + len(b), np.int32), np.empty(len(a) + len(b), np.uint8)
    number[at_a], number[at_b] = a, b
    mark[at_a] = np.where(np.r_[group_a[1:] != group_a[:-1], True][: len(a)], ord("|"), ord(","))
    mark[at_b] = np.where(np.r_[group_b[1:] != group_b[:-1], True][: len(b)], ord(";"), ord(","))
    digits = _DIGITS[number]
    ends = np.cumsum(digits + 1)
    out = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    out[ends - 1] = mark
    for k in range(5):
        some = np.flatnonzero(digits > k)
        out[ends[some] - 2 - k] = _DIGIT[k][number[some]]
    # a document's text starts with its first group's first token of the first side
    first = np.searchsorted(doc_a, np.arange(rows + 1))
    begins = np.r_[0, ends][np.r_[at_a, len(number)][first]]
    data = out.tobytes()
    return [data[i : max(i, j - 1)] for i, j in zip(begins[:-1].tolist(), begins[1:].tolist())]


def _align(tokenizers: TwoTokenizers, texts: pa.Array, with_groups: bool) -> dict[str, list]:
    """Align one block of texts; see ``align_tokenizers``."""
    data, rows = text_bytes(texts)
    starts, parts = tokenizers.parts(data, rows)
    doc = np.searchsorted(rows, starts, "right") - 1
    failed = np.unique(doc[~tokenizers.same[parts]])
    good = ~np.isin(doc, failed)
    starts, parts, doc = starts[good], parts[good], doc[good]
    sides = []
    for tokens in tokenizers.sides:
        ids, sizes, count = tokens.take(parts)
        skipped = np.repeat(starts - np.r_[0, np.cumsum(np.add.reduceat(sizes, np.cumsum(count) - count))[:-1]],
                            count) if len(parts) else np.zeros(0, np.int64)
        ends = np.cumsum(sizes) + skipped
        sides.append((ids, np.repeat(doc, count), ends - sizes, ends))
    (a, doc_a, start_a, end_a), (b, doc_b, start_b, end_b) = sides
    frames = [pd.DataFrame({"doc": d, "at": s, "token": np.arange(len(s))})
              for d, s in ((doc_a, start_a), (doc_b, start_b))]
    over_a, over_b = _covering(*frames), _covering(*frames[::-1])
    more = start_a[over_b] != start_b  # equal starts are found from both sides
    left = np.r_[np.arange(len(a)), over_b[more]]
    right = np.r_[over_a, np.flatnonzero(more)]
    shared = np.zeros(len(data) + 1, bool)
    shared[end_a] = True
    common = end_b[shared[end_b]]
    shared[:] = False
    shared[common] = True
    groups = np.cumsum(shared, dtype=np.int32)
    in_doc, times = np.unique(doc_a[left] << 32 | a[left].astype(np.int64) * PAIR_BASE | b[right],
                              return_counts=True)
    doc_of = in_doc >> 32
    pairs, link_pair = np.unique(in_doc & 0xFFFFFFFF, return_inverse=True)
    written = _write_groups(a, b, groups[end_a - 1], groups[end_b - 1], len(texts), doc_a)
    per_doc = lambda x: np.bincount(x, minlength=len(texts)).tolist()
    return {"n_a": per_doc(doc_a), "n_b": per_doc(doc_b), "n_groups": per_doc(np.searchsorted(rows, common) - 1),
            "n_links": per_doc(doc_a[left]),
            "groups_sha256": [hashlib.sha256(x).hexdigest() if x else "" for x in written],
            "groups": [x.decode() for x in written] if with_groups else [None] * len(texts),
            "pair": pairs.tolist(), "docs": np.bincount(link_pair, minlength=len(pairs)).tolist(),
            "doc_pairs": per_doc(doc_of), "link_pair": link_pair.astype(np.uint32).tobytes(),
            "link_times": times.astype(np.uint32).tobytes()}


def _blocks(docs: DataFrame, folder: str, with_groups: bool) -> DataFrame:
    """One row per block of documents: its alignments, and in how many of them each id pair is linked."""
    def align(batches):
        tokenizers = TwoTokenizers(folder)
        block = TaskContext.get().partitionId() << 32
        schema = None
        for batch in batches:
            for first, texts in slices(batch.column(1), BLOCK_BYTES):
                names = batch.column(0).slice(first, len(texts))
                texts = pc.fill_null(texts, "")
                texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
                row = {"block": block, "doc_id": names.to_pylist()} | _align(tokenizers, texts, with_groups)
                if schema is None:
                    schema = _arrow_schema(_SCHEMA)
                yield pa.RecordBatch.from_pylist([row], schema)
                block += 1

    return docs.mapInArrow(align, _SCHEMA)


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    kinds |= {f"array<{k}>": pa.list_(v) for k, v in kinds.items()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, ddl.split(", "))])


def _sum_links(batches):
    """From blocks and the counts of their pairs to one row per document."""
    schema = _arrow_schema(_ALIGNED)
    for batch in batches:
        for row in batch.to_pylist():
            pair = np.frombuffer(row["link_pair"], np.uint32)
            times = np.frombuffer(row["link_times"], np.uint32).astype(np.int64)
            count = np.array(row["count"] or [], np.int64)
            best = np.array(row["best"] or [], bool)
            doc = np.repeat(np.arange(len(row["doc_id"])), row["doc_pairs"])
            sums, hits = (np.zeros(len(row["doc_id"]), np.int64) for _ in range(2))
            np.add.at(sums, doc, count[pair] * times)
            np.add.at(hits, doc, best[pair] * times)
            row |= {"count_sum": sums.tolist(), "n_best": hits.tolist()}
            yield pa.RecordBatch.from_pydict({x: row[x] for x in schema.names}, schema)


def align_tokenizers(docs: DataFrame, tokenizer_dir: str | None = None, key: str = "doc_id",
                     text: str = "text", with_groups: bool = True) -> DataFrame:
    """Align the tokens of two vocabularies over every whole text; one row per input row.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken`` (side a) and
    ``piece_bpe_32k.model`` (side b) and defaults to the environment variable
    TOKENIZER_DIR. Both encode the text behind one space; strings of special
    tokens are plain text.

    Returns the key as ``doc_id``, tokens per side (``n_a``, ``n_b``),
    ``n_groups`` (stretches between bytes where tokens of both sides end),
    ``n_links`` (overlapping tokens), ``n_best`` (links whose id pair is linked in
    more documents than any other pair of its first id, ties included),
    ``count_sum`` (over all links, the documents that link the pair),
    ``groups`` (``a1,a2|b1;a3|b2,b3``; null without ``with_groups``) and its
    SHA-256. Null and empty texts, and texts that a vocabulary cannot give back
    byte by byte, have no tokens, zeros and an empty digest. Rows that repeat an
    id count as documents of their own. A task holds about forty times the bytes
    of one block of 1 MB, or of one text longer than that.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    chosen = docs.select(F.col(f"`{key}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    blocks = stage(_blocks(chosen, folder, with_groups), "token-links")
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pair", "docs"))).select("block", "pos", "col.*")
    counts = pairs.groupBy("pair").agg(F.sum("docs").alias("count"))
    first = F.shiftright("pair", 16).alias("first")
    most = counts.groupBy(first).agg(F.max("count").alias("most"))
    counts = (counts.withColumn("first", first).join(most, "first")
              .select("pair", "count", (F.col("count") == F.col("most")).alias("best")))
    known = (pairs.join(counts, "pair").groupBy("block")
             .agg(F.sort_array(F.collect_list(F.struct("pos", "count", "best"))).alias("found"))
             .select("block", F.col("found.count").alias("count"), F.col("found.best").alias("best")))
    whole = blocks.drop("pair", "docs").join(known, "block", "left")
    return whole.mapInArrow(_sum_links, _ALIGNED)


def aligned_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document of the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return align_tokenizers(docs, with_groups=False).drop("groups")
