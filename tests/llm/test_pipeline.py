"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentences(rng: random.Random, n: int) -> list[str]:
    word = lambda: "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 8)))
    return [" ".join(word() for _ in range(rng.randint(8, 14))).capitalize() + "." for _ in range(n)]


def documents(spark):
    """Fifty texts of their own, near copies of the first ten, and odd rows."""
    rng = random.Random(11)
    own = [sentences(rng, 20) for _ in range(50)]
    texts = {i: "\n".join(x) for i, x in enumerate(own)}
    for i in range(10):
        words = " ".join(own[i]).split(" ")
        words[rng.randrange(len(words))] = "changed"
        words[rng.randrange(len(words))] = "altered"
        texts[100 + i] = " ".join(words)
    texts |= {200: None, 201: "", 202: texts[49]}
    rows = [(i, x, "en", None, None) for i, x in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), texts


def test_nothing_is_left_of_near_copies(spark):
    docs, texts = documents(spark)
    for name, stage in corpus_pipeline.STAGES[:3]:
        columns = docs.columns
        docs = stage(spark, docs, "")
        assert docs.columns == columns, name
    kept = {r["doc_id"]: r for r in docs.collect()}
    assert set(kept) == set(range(50))
    assert all(r["text"] == texts[i] and r["n_chars"] == len(texts[i]) for i, r in kept.items())


@pytest.mark.parametrize("at", range(3))
def test_stages_take_empty_tables(spark, at):
    assert corpus_pipeline.STAGES[at][1](spark, spark.createDataFrame([], SCHEMA), "").collect() == []
