"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

from boxset.llm import phrases

SCHEMA = "lang string, text string, phrase int, n string, score string"


def count_all(rows, max_words):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, max_words + 1)
                          for i in range(len(words) - k + 1))
    return counts, totals


def expected(rows, min_count, max_words, top):
    counts, totals = count_all(rows, max_words)
    frequent = {p: a for p, a in counts.items() if a >= min_count and len(p) > 2}
    covered = set()
    for (lang, *words), a in frequent.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                part = (lang, *words[i : i + k])
                if a >= frequent[part]:
                    covered.add(part)
    found = {}
    for (lang, *words), a in frequent.items():
        if (lang, *words) in covered:
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, *words[:k]], counts[lang, *words[k:]]
            cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
            for lang, best in found.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1)}


def sample_rows(n=400, seed=3):
    """Made-up texts of few words, so that many phrases repeat, and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["The", "old", "Cat", "sat", "ébène", "Ärger", "on", "a", "mat", "x-y", "\x1c", " "]
    rows = [(None, None), ("en", ""), ("en", " \t "), ("", "a a a a a a a"), ("fr", "one\x0btwo,three"),
            ("en", "a " * 700), (None, "old Cat\tsat  on. old cat sat on"), ("en", "solo")]
    for _ in range(n):
        words = rng.choices(vocabulary, weights=range(12, 0, -1), k=rng.randint(1, 30))
        gaps = rng.choices([" ", "  ", "\t", ", ", "\n", "! "], weights=[20, 2, 1, 2, 1, 1], k=len(words))
        rows.append((rng.choice(["en", "en", "de", None]), "".join(w + g for w, g in zip(words, gaps))))
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA)


def test_collocations_equal_plain_counts(spark):
    rows = sample_rows()
    for parts, min_count, top in ((1, 5, 2000), (7, 12, 9)):
        got = phrases.mine_collocations(frame(spark, rows).repartition(parts), min_count, 5, top).collect()
        assert {tuple(r) for r in got} == expected(rows, min_count, 5, top)
        assert len(got) == len({tuple(r) for r in got})


def test_shards_lose_no_frequent_phrase(spark):
    """What is frequent in some shard covers all that is frequent overall, and not everything."""
    rng = random.Random(2)
    rows = [(rng.randrange(phrases.SHARDS), h, 1) for h in range(300) for _ in range(h)]
    found = phrases._frequent_in_a_shard(spark.createDataFrame(rows, "shard int, hash long, n long"), 100)
    hashes = {r["hash"] for r in found.collect()}
    assert set(range(100, 300)) <= hashes and len(hashes) < 290


def test_counts_beyond_64_bits(spark):
    """Products of counts as large as those of a very large corpus stay exact."""
    a, n, l, r = 10**9 + 7, 10**13 + 11, 10**9 + 9, 10**10 + 33
    row = spark.createDataFrame([(a, n, l, r)], "a long, total long, l long, r long")
    assert row.selectExpr(phrases.SCORE).first()[0] == 1000 * a * n // (l * r)


def test_empty_table(spark):
    assert phrases.mine_collocations(frame(spark, []), 2).collect() == []
