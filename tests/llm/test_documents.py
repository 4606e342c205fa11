"""Operators on whole documents against plain Python versions of the same rules."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from boxset.llm import exact_dedup, line_dedup, ngram_join, quality, repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LINE = "the cat of the house saw a bird in the old garden today."


def frame(spark, texts, **more):
    """Documents numbered by position, with columns whose names operators also use."""
    rows = [(i, x, f"s{i % 3}", True, -1) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, quality boolean, n_words int"
                                 ).repartition(3)


def sample_texts(seed: int = 1) -> list[str | None]:
    """Made-up texts with shared passages, copies, near copies and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéüß", k=rng.randint(2, 7))) for _ in range(60)]
    line = lambda n: " ".join(rng.choices(vocabulary, k=n)) + "."
    passage = [line(9) for _ in range(5)]
    texts: list[str | None] = [None, "", " \n\t ", "word", "a b c d", "ab " * 300, "x" * 350, "   "]
    for _ in range(25):
        own = [line(rng.randint(3, 15)) for _ in range(rng.randint(1, 8))]
        if rng.random() < 0.5:
            at, first = rng.randint(0, len(own)), rng.randint(0, 2)
            own[at:at] = passage[first : first + rng.randint(1, 5)]
        texts.append("\n".join(own))
    texts += [texts[10], texts[10].replace(" ", "\n "), texts[12] + " \n"]
    for _ in range(12):  # near copies of one text
        words = texts[15].split(" ") * 3
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    return texts


def repeat_words(words):
    found = defaultdict(list)
    for i in range(len(words) - 2):
        found[tuple(words[i : i + 3])].append(i)
    return len({i + k for at in found.values() if len(at) > 1 for i in at for k in range(3)})


def test_quality_measures(spark):
    texts = [*sample_texts(), "a a a a b a a", f"{LINE}\n{LINE}\n\n{LINE} | # é"]
    rows = {r["doc"]["doc_id"]: r["quality"] for r in quality.clean_lines(frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text = text or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        got = rows[i]
        assert got["n_words"] == len(words)
        assert got["word_chars"] == sum(map(len, words))
        assert got["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert got["n_dup_lines"] == len(lines) - len(set(lines))
        assert got["n_repeat_words"] == repeat_words(words)
        assert got["base_failed"] == (len(words) < 50 or 100 * repeat_words(words) > 50 * len(words))


def test_quality_verdict_removes_lines_first(spark):
    rng = random.Random(5)
    good = "\n".join(" ".join(f"w{rng.randrange(900)}" for _ in range(12)) + "." for _ in range(8))
    menu = "Home | News | Sport | Weather | Contact | About us."
    shout = "BUY!! NOW!! CHEAP!! BOOTS!! FOR!! ALL!!"
    texts = [good, f"{good}\n{menu}", f"{menu}\n{shout}\n" * 9]
    rows = {r["doc"]["doc_id"]: r["quality"]
            for r in quality.clean_lines(frame(spark, texts)).where("quality.n_words > 0").collect()}
    assert rows[0]["kept"] and rows[0]["clean_text"] == good
    assert rows[1]["kept"] and rows[1]["clean_text"] == good
    assert not rows[2]["kept"] and rows[2]["lost"] > 0.9


def test_quality_keeps_whole_sentences(spark):
    """Wrapped lines, long lines that mention a page's policies, and other scripts' full stops."""
    rng = random.Random(6)
    words = [f"w{rng.randrange(900)}" for _ in range(160)]
    wrapped = "\n".join(" ".join(words[i : i + 16]) for i in range(0, 160, 16)) + "."
    policy = " ".join(words[:80]) + ", says the privacy policy, " + " ".join(words[80:]) + "."
    hindi = "\n".join(" ".join(words[i : i + 9]).replace("w", "क") + "।" for i in range(0, 160, 9))
    texts = [wrapped, policy, hindi, f"{policy}\nRead our privacy policy.\nHome News Sport\n\nMore News\n{wrapped}"]
    rows = {r["doc"]["doc_id"]: r["quality"] for r in quality.clean_lines(frame(spark, texts)).collect()}
    assert [rows[i]["clean_text"] for i in range(3)] == texts[:3]
    assert all(rows[i]["kept"] for i in range(3))
    assert rows[3]["clean_text"] == f"{policy}\n\n{wrapped}"


def removed_bytes(texts, size):
    seen, out = set(), []
    for text in texts:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - size + 1):
            piece = raw[i : i + size]
            if piece in seen:
                gone[i : i + size] = b"\1" * size
            seen.add(piece)
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out.append((len(raw), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("size", [100, 40])
@pytest.mark.parametrize("block", [1 << 22, 2000])
def test_repeated_strings(spark, size, block, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block)
    texts = [x for seed in (1, 2) for x in sample_texts(seed)]
    rows = {r["doc_id"]: tuple(r)[1:5] for r in repeats.remove_repeats(frame(spark, texts), min_bytes=size).collect()}
    assert [rows[i] for i in range(len(texts))] == removed_bytes(texts, size)


@pytest.mark.parametrize("period", [60, 68, 69, 70, 137])
def test_line_repeated_in_one_text(spark, period):
    """Lines of any length that repeat themselves behind other text."""
    rng = random.Random(period)
    letters = lambda n: "".join(rng.choices("abcdefghij klmnop", k=n))
    texts = [letters(rng.randint(150, 400)) + (letters(period - 1) + "\n") * rng.randint(3, 6) + letters(200)
             for _ in range(20)]
    rows = {r["doc_id"]: tuple(r)[1:5] for r in repeats.remove_repeats(frame(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == removed_bytes(texts, 100)


def test_suffix_array_and_repeats():
    import numpy as np

    data = np.frombuffer(b"banana bandana cabana banana\0\0", np.uint8)
    starts, ends = np.arange(len(data)), np.full(len(data), len(data))
    order, prefix = repeats.suffix_array(data, starts, ends)
    suffixes = [data.tobytes()[i:] for i in order]
    assert [x.ljust(40, b"\0") for x in suffixes] == sorted(x.ljust(40, b"\0") for x in suffixes)
    before = np.r_[256, data[:-1].astype(int)]
    found = {data.tobytes()[at[0] : at[0] + n]: len(at)
             for n, at in repeats.maximal_repeats(order, prefix, before, 4)}
    assert found == {b"ana ": 3, b" banana": 2, b" bana": 2} or found[b"banana"] == 2


@pytest.mark.parametrize("table_bytes", [exact_dedup.TABLE_BYTES, 2000])
def test_exact_groups(spark, table_bytes):
    texts = sample_texts() + ["same text"] * 40
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", x or "") for x in texts]
    rows = {r["doc_id"]: r for r in exact_dedup.group_copies(frame(spark, texts), table_bytes=table_bytes).collect()}
    sizes = Counter(normal)
    assert len(rows) == len(texts)
    for i, text in enumerate(normal):
        assert rows[i]["keep_id"] == normal.index(text)
        assert rows[i]["group_size"] == sizes[text]
        assert rows[i]["kept"] == (normal.index(text) == i)
        assert rows[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def grams(text):
    words = WORD.findall(text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [ngram_join.BLOCK, 3])
def test_similar_groups(spark, block, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    texts = sample_texts()
    sets = [grams(x) for x in texts]
    linked = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
              if i != j and a and len(a & b) >= 0.8 * len(a | b)}
    group = list(range(len(texts)))
    for _ in texts:
        for i, j in linked:
            group[i] = group[j] = min(group[i], group[j])
    rows = {r["doc_id"]: r for r in ngram_join.join_similar(frame(spark, texts)).collect()}
    assert {i: rows[i]["class_id"] for i in rows} == dict(enumerate(group))
    assert {i: rows[i]["n_linked_docs"] for i in rows} == {
        i: sum(a == i for a, _ in linked) for i in range(len(texts))}


def test_band_choice():
    bands, rows = ngram_join.choose_bands(0.8, 0.9999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.9999 and bands * rows <= 80


def test_line_windows(spark):
    texts = sample_texts()
    seen, expected = set(), []
    for text in texts:
        pieces = [(i, x) for i, line in enumerate((text or "").split("\n"))
                  for x in re.split(r"(?<=[^.]{20}\. )", line)]
        at = [i for i, (_, x) in enumerate(pieces) if WORD.search(x)]
        gone = set()
        for i in range(len(at) - 2):
            window = tuple(pieces[k][1].strip(" ") for k in at[i : i + 3])
            gone |= set(at[i : i + 3]) if window in seen else set()
            seen.add(window)
        lines = defaultdict(str)
        for i, (line, x) in enumerate(pieces):
            if i not in gone:
                lines[line] += x
        expected.append("\n".join(lines.values()))
    rows = {r["doc"]["doc_id"]: r["clean_text"] for r in line_dedup.drop_repeated_lines(frame(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == expected


def test_repeated_passage_inside_long_lines(spark):
    passage = ("The old mill stood by the river for years. Nobody in the village knew who owned it! "
               "Then a letter came from far away. ")
    names = "It was signed by J. R. R. Smith of the northern county office."
    texts = [f"This is how the first story begins. {passage}It ends here.",
             f"Another story has its own first words. {passage}{names}\nIts last line.",
             f"{passage}", f"A third text is about another matter entirely. {names}"]
    rows = {r["doc"]["doc_id"]: r for r in line_dedup.drop_repeated_lines(frame(spark, texts)).collect()}
    assert [rows[i]["clean_text"] for i in range(4)] == [
        texts[0], f"Another story has its own first words. {names}\nIts last line.", "", texts[3]]
    assert [rows[i]["n_removed"] for i in range(4)] == [0, 1, 1, 0]


@pytest.mark.parametrize("operator", [
    quality.clean_lines, line_dedup.drop_repeated_lines, exact_dedup.group_copies,
    ngram_join.join_similar, repeats.remove_repeats])
def test_odd_tables(spark, operator):
    """Empty tables, rows without an id and repeated rows."""
    empty = frame(spark, ["x"]).where("false")
    assert operator(empty).count() == 0
    rows = frame(spark, [LINE * 3, LINE * 3, "b"]).withColumn(
        "doc_id", F.when(F.col("text") != "b", F.col("doc_id")))
    twice = rows.unionByName(rows)
    assert operator(twice).count() == (4 if operator is ngram_join.join_similar else 6)
