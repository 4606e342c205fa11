"""Line-first cleaning of documents.

Lines that look like navigation or shouting, lines drowned in symbols, lines
that say little but known boilerplate and lines without sentence punctuation
are removed. Punctuation is judged over runs of wrapped lines. A document that loses too much of its text this way
is rejected as a whole. Everything is a built-in column function, so one scan
does the work and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxset.llm.rows import settled
from boxset.session import read_table

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Full stops of many scripts; Thai and Lao write none, so their letters count.
SENTENCE_END = r"[.!?…。！？｡．।॥؟۔։።፧။។៕།᠃\p{IsThai}\p{IsLao}]"
#: Line breaks that end a run: behind a short line, behind a sentence, or before a blank line.
RUN_BREAK = r"\n(?:(?<![^\n]{40}\n)|(?<=[.!?…。！？।][\"'”’)\]]?\r?\n)|(?=[\x20\x09\x0B-\x0D]*(?:\n|$)))"
SEPARATORS = r"[|»›•·]"
SHOUTS = r"!!"
#: Phrases of page furniture; a line of which one is a quarter says little else.
BOILERPLATE = (r"(?i)all rights reserved|cookie (policy|settings|consent)|accept (all )?cookies"
               r"|privacy policy|terms of (use|service)|enable javascript|lorem ipsum"
               r"|click here|skip to (main )?content|subscribe to our newsletter")


def _removed(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, ""))


def _has_sentences(run: Column) -> Column:
    """Blank runs pass: they hold no text that could be lost."""
    return run.rlike(SENTENCE_END) | ~run.rlike(WORD)


def _line_passes(line: Column) -> Column:
    """Blank lines pass, too."""
    n_words = F.regexp_count(line, F.lit(WORD))
    prose = ((F.regexp_count(line, F.lit(SEPARATORS)) * 4 < n_words + 4)
             & (F.regexp_count(line, F.lit(SHOUTS)) * 3 < n_words + 3)
             & (F.regexp_count(line, F.lit(SYMBOLS)) * 10 < F.length(line) + 10)
             & ~(line.rlike(BOILERPLATE)
                 & (F.length(F.regexp_replace(line, BOILERPLATE, "")) * 4 <= F.length(line) * 3)))
    return prose | (n_words == 0)


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``_repeat``: words in three-word windows that occur twice or more.

    Window hashes are sorted as plain longs whose low bits hold the position;
    only windows whose high bits meet again are compared by their full hash.
    """
    def window(i: Column) -> Column:
        return F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))

    def high(x: Column) -> Column:
        return F.call_function("shiftright", x, F.col("_bits"))

    def meets(array: str, x: Column, i: Column, key) -> Column:
        before, after = F.get(array, i - 1), F.get(array, i + 1)
        return (F.coalesce(key(before) == key(x), F.lit(False))
                | F.coalesce(key(after) == key(x), F.lit(False)))

    positions = F.when(F.size("_words") >= 3, F.sequence(F.lit(0), F.size("_words") - 3)
                       ).otherwise(F.array().cast("array<int>"))
    df = df.withColumn("_bits", F.length(F.bin(F.size("_words"))))
    df = df.withColumn("_keys", F.sort_array(F.transform(positions, lambda i: (
        F.call_function("shiftleft", window(i), F.col("_bits")).bitwiseOR(i.cast("long"))))))
    df = df.withColumn("_keys", F.filter("_keys", lambda x, i: meets("_keys", x, i, high)))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1
    df = df.withColumn("_full", F.sort_array(F.transform("_keys", lambda x: F.struct(
        window(x.bitwiseAND(mask).cast("int")).alias("h"),
        x.bitwiseAND(mask).cast("int").alias("i")))))
    df = df.withColumn("_full", F.filter("_full", lambda x, i: meets(
        "_full", x, i, lambda y: y.getField("h"))))
    return df.withColumn("_repeat", F.size(F.array_distinct(F.flatten(F.transform(
        "_full", lambda x: F.array(x.getField("i"), x.getField("i") + 1, x.getField("i") + 2))))))


def clean_lines(docs: DataFrame, text: str = "text", max_lost: float = 0.3,
                min_words: int = 50) -> DataFrame:
    """Clean each document line by line.

    Returns ``doc`` (the input row) and ``quality``, a struct of ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``lost`` (share of characters in removed lines), ``kept``
    and ``clean_text``. Null text counts as empty; an empty document has no
    words and is rejected. Repeated rows are judged alike.
    """
    df = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                     F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"))
    df = df.withColumns({"_words": F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)),
                         "_lines": F.split("_text", "\n", -1)})
    df = _repeated_words(df)
    df = df.withColumns({
        "_full_lines": F.filter("_lines", lambda line: line.rlike(WORD)),
        "_prose": F.array_join(F.filter(F.split("_text", RUN_BREAK, -1), _has_sentences), "\n")})
    df = df.withColumn("_clean", F.array_join(F.filter(F.split("_prose", "\n", -1), _line_passes), "\n"))
    n_words = F.size("_words").cast("long")
    failed = (n_words < min_words) | (F.col("_repeat") * F.lit(100) > n_words * 50)
    lost = 1 - _removed(F.col("_clean"), SPACE) / F.greatest(F.col("_chars"), F.lit(1))
    df = df.withColumn("_chars", _removed(F.col("_text"), SPACE)).withColumn("_lost", lost)
    return settled(df.select("doc", F.struct(
        n_words.alias("n_words"),
        F.col("_chars").cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_full_lines") - F.size(F.array_distinct("_full_lines"))).cast("long")
        .alias("n_dup_lines"),
        F.col("_repeat").cast("long").alias("n_repeat_words"),
        failed.alias("base_failed"),
        F.col("_lost").alias("lost"),
        (~failed & (F.col("_lost") <= max_lost)).alias("kept"),
        F.col("_clean").alias("clean_text")).alias("quality")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document of the corpus."""
    judged = clean_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed", "kept", "lost"]
    return judged.select("doc.doc_id", *[f"quality.{c}" for c in measures])
