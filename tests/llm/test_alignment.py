"""Token alignment against a plain walk over both token lists."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from boxset.llm import alignment

#: Made up for the test: white space of all kinds, control strings, scripts and rare characters.
TEXTS = [None, "", " ", "a", "  b", "x \n y", "x  y 　 z", "tab\t\tq \r\n\r\n z){\r\n",
         "<|endoftext|> <s> </s>\n\n", "▁ odd", "fine before ▁ and after", "\x00 \x01\x01 a",
         "é ñ 漢字 😀👍🏽 x", "don't we'll  I'M", "a" * 3000, "\x1c a \x1d", "﻿x", "a\x85 b\x85\nc",
         "the old house. The old house!", "the old house. The old house!", "word  word \nend"]


def byte_characters():
    """The characters that stand for bytes in the first vocabulary's file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@pytest.fixture(scope="module")
def encode():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    table = byte_characters()

    def run(text):
        a = [(i, bytes(table[c] for c in first.id_to_token(i)))
             for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = []
        for i in second.encode(text):
            piece = second.id_to_piece(i)
            byte = re.fullmatch("<0x(..)>", piece)
            b.append((i, bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()))
        whole = (" " + text).encode()
        same = text and all(b"".join(t for _, t in side) == whole for side in (a, b))
        return (a, b) if same else ([], [])
    return run


def spans(tokens):
    at, out = 0, []
    for i, piece in tokens:
        out.append((i, at, at + len(piece)))
        at += len(piece)
    return out


def expected(texts, encode):
    found, counts = [], Counter()
    for text in texts:
        a, b = map(spans, encode(text or ""))
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        counts.update(set(links))
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups, before = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for i, _, e in side if before < e <= end) for side in (a, b)))
            before = end
        found.append((len(a), len(b), len(groups), links, ";".join(groups)))
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return [(n_a, n_b, n, len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "", groups)
            for n_a, n_b, n, links, groups in found]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, pair string, block int")


@pytest.mark.parametrize("block", [1 << 20, 40])
def test_alignment_equals_plain_walk(spark, encode, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block)
    rows = alignment.align_tokenizers(frame(spark, TEXTS).repartition(3)).collect()
    got = {r["doc_id"]: tuple(r)[1:] for r in rows}
    assert len(rows) == len(TEXTS)
    for i, want in enumerate(expected(TEXTS, encode)):
        assert got[i] == want, TEXTS[i]


def test_remembered_parts_do_not_change_results(monkeypatch, encode):
    import pyarrow as pa
    monkeypatch.setattr(alignment, "MAX_PARTS", 3)
    tokenizers = alignment.TwoTokenizers(os.environ["TOKENIZER_DIR"])
    texts = [t for t in TEXTS if t] * 2
    for text, want in zip(texts, expected(texts, encode)):
        got = alignment._align(tokenizers, pa.array([" " + text]), True)
        assert (got["n_a"], got["n_b"], got["groups"]) == ([want[0]], [want[1]], [want[-1]])


def test_empty_table_and_missing_ids(spark):
    assert alignment.align_tokenizers(frame(spark, [])).collect() == []
    rows = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    assert [r["count_sum"] for r in alignment.align_tokenizers(rows).collect()] == [6, 6, 6]
