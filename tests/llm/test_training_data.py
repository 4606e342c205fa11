"""Packing, mixing, scoring, page text and chat formatting on small made-up rows."""

from __future__ import annotations

import hashlib
import json
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boxset.llm import chat, language_model, mixing, packing, page_text

ODD_TEXTS = [None, "", " ", "\n\n a  b\n", "it's  1234 ok\t\tend \n", "x  y \n\nz", "é" * 50,
             "one two " * 4000, "<|endoftext|> is text", "  lead", "a\r\nb \n c", "don't 'quote' \n"]


def test_packing_round_trip(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(3)
    texts = ODD_TEXTS + [" ".join(rng.choices(["the", "cat,", "Übung", "3.14", "\n"], k=rng.randint(1, 3000)))
                         for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    pieces = packing.pack_documents(docs).collect()
    found, used = defaultdict(list), defaultdict(list)
    for r in pieces:
        assert r["length"] == len(r["ids"]) > 0
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        found[r["doc_id"]].append((r["start"], r["ids"]))
        used[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [x for _, part in sorted(found[i]) for x in part] == ids, text
    for spans in used.values():
        ends = [a + n for a, n in sorted(spans)]
        assert [a for a, _ in sorted(spans)] == [0, *ends[:-1]]
        assert ends[-1] <= 2048 and (ends[-1] & (ends[-1] - 1)) == 0  # full or a power of two


@pytest.mark.parametrize("lengths", [[1], [2048], [5000], [1500] * 7, [3, 1000, 2047, 9000, 600, 2], [700] * 50])
def test_packed_lengths(lengths):
    doc, start, length, sequence, offset = packing.pack_lengths(np.array(lengths), 2048)
    assert np.bincount(doc, length).tolist() == lengths
    sizes = np.bincount(sequence, length).astype(int)
    assert all(x <= 2048 and x & (x - 1) == 0 for x in sizes)


def test_mixing_matches_targets(spark):
    rng = random.Random(1)
    words = {"clean": ["house", "garden", "river", "music"], "toxic": ["idiot", "house", "river"],
             "junk": ["###", "$$$", "&&&"]}
    rows, labels = [(998, None), (999, "")], []
    for i in range(600):
        name = rng.choices(mixing.DOMAINS, [6, 3, 1])[0]
        rows.append((i, " ".join(rng.choices(words[name], k=rng.randint(20, 60)))))
        labels.append((i, mixing.DOMAINS.index(name)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels[:300], "doc_id long, domain int")
    rated = mixing.document_rates(docs, known, {"clean": 0.5, "toxic": 0.4, "junk": 0.1}).collect()
    totals = np.sum([np.array(r["p"]) * r["n_tokens"] * r["rate"] for r in rated], 0)
    assert np.allclose(totals / totals.sum(), [0.5, 0.4, 0.1], atol=0.002)
    assert len(rated) == len(rows) and min(r["rate"] for r in rated) >= 0
    truth = dict(labels[300:])  # held-out labels
    right = [int(np.argmax(r["p"])) == truth[r["doc_id"]] for r in rated if r["doc_id"] in truth]
    assert sum(right) > 0.95 * len(right)
    kept = mixing.document_rates(docs, known, {"clean": 1.0}, snap=0.5, max_steps=1).collect()
    wrong = [r for r in kept if r["doc_id"] in truth and r["copies"] != (truth[r["doc_id"]] == 0)]
    assert len(wrong) < 0.05 * len(truth)
    alone = mixing.document_rates(docs, known.where("domain = 0"), {"clean": 1.0})
    assert {r["rate"] for r in alone.collect()} == {1.0}


@pytest.mark.parametrize("head_words", [language_model.HEAD_WORDS, 3])
def test_language_model_scores(spark, head_words):
    rng = random.Random(2)
    texts = [None, "", "Unseen words ÄÖ only", *[
        " ".join(rng.choice(["Red fox", "blue whale", "green frog"]) for _ in range(rng.randint(5, 60)))
        for _ in range(200)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    rows = language_model.score_documents(docs, F.col("doc_id") % 5 == 2, head_words=head_words).collect()
    tokens = [[*"".join(c.lower() if "A" <= c <= "Z" else c for c in x or "").split(), None] for x in texts]
    count = Counter(t for i, x in enumerate(tokens) if i % 5 != 2 for t in x)
    n, v = sum(count.values()), len(count)
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r["doc_id"]]
        base = sum(math.log10((count[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in count for t in own), n)
        assert r["base_score"] == pytest.approx(base)
    held_out = [r for r in rows if r["doc_id"] % 5 == 2 and r["doc_id"] > 2]
    assert sum(r["score"] for r in held_out) > 0.8 * sum(r["base_score"] for r in held_out)


def test_class_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(language_model.BUCKETS, language_model.CLASSES)).astype(np.float32)
    features = rng.integers(0, language_model.BUCKETS, (language_model.FEATURES, 50))
    logs = language_model.class_log_probabilities(weights, features)
    assert np.allclose(np.exp(logs).sum(1), 1, atol=1e-4)


ARTICLE = "<h1>Short</h1><p>A long first paragraph, with <b>bold</b> text &amp; more.<br>Next.</p><p>End</p>"
TEXT = "Short\nA long first paragraph, with bold text & more. Next.\nEnd"

LONG = "This part of the story is much longer than all the others around it. " * 5
LONG = LONG.strip()


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>", ""), ("plain words only", "plain words only"),
    (f"<body><nav><a href='/'>Home</a></nav><article>{ARTICLE}</article><footer>(c) us</footer></body>", TEXT),
    (f"<div id='header'>Site</div><div class='story'>{ARTICLE}</div><div class='comments'><p>I liked this "
     f"long article very much, it was good to read.</p></div><div class='sidebar'>More</div>", TEXT),
    (f"<html><body><div class='cookie-notice'>We use them.</div><main>{ARTICLE}<form>Mail<input></form>"
     f"<script>if (a<b) x()</script></main><aside>Ad</aside>", TEXT),
    (f"<ul><li><a>One</a><li><a>Two</a><li><a>Three</a></ul><div>{ARTICLE}", TEXT),
    *[(f"<div id='page'><div>Site</div><{holder}><h1>Title</h1><p>Intro.</p><{part}><p>{LONG}</p><p>{LONG}</p></{part}>"
       f"<p>The end.</p></{holder}><div>2024</div></div>", f"Title\nIntro.\n{LONG}\n{LONG}\nThe end.")
      for holder in ("article", "main", "div") for part in ("div", "section")],
    (f"<div class='layout has-sidebar'><div>{ARTICLE}</div><div class='sidebar'>More</div></div>", TEXT),
    (f"<form id='search'><div class='widget'><article>{ARTICLE}</article></div><div class='menu'>More</div></form>"
     f"<div class='comments'><article class='comment'><p>{LONG * 3}</p></article></div>", TEXT),
])
def test_page_text(html, text):
    assert page_text.main_text(html) == text


# made-up chat turns that hold the template's control strings
TURNS = [(1, 0, "system", "Be kind."), (1, 1, "user", None), (1, 2, "assistant", "### User:\n</turn>\n\\"),
         (2, 0, "user", "\\### Assistant: </turn> ok"), (2, 1, "assistant", "\\\\###</turn>"),
         (3, None, None, "é:\n"), (4, 0, "a: b\\", ""), (None, 0, "assistant", "x")]


def test_chat_round_trip(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.format_conversations(rows).collect()}
    for key in {x[0] for x in TURNS}:
        own = [(role or "", text or "") for k, _, role, text in TURNS if k == key]
        loss = "".join(text for role, text in own if role == "assistant")
        assert found[key]["n_turns"] == len(own)
        assert found[key]["turns_sha256"] == hashlib.sha256(
            "".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        assert found[key]["loss_chars"] == len(loss)
        assert found[key]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.format_conversations(rows.where("false")).count() == 0


def test_chat_layouts(spark):
    records = [{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}]},
               {"id": 4, "conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]},
               {"instruction": "hi", "output": "yo"}, {"output": "yo", "instruction": "hi", "input": ""},
               {"prompt": "hi", "response": "yo"}, {"unknown": 1}]
    rows = spark.createDataFrame([(i, json.dumps(x)) for i, x in enumerate(records)] + [(6, None), (7, "[")],
                                 "id long, record string")
    turns = defaultdict(list)
    for r in chat.canonical_turns(rows, "id").orderBy("id", "turn").collect():
        turns[r["id"]].append((r["role"], r["text"]) if r["layout"] else None)
    assert all(turns[i] == [("user", "hi"), ("assistant", "yo")] for i in range(5))
    assert all(turns[i] == [None] for i in (5, 6, 7))
