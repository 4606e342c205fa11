"""Removal of passages that repeat across the corpus, by windows of three sentences.

Lines are split further where sentences end, so that a passage is found
wherever its lines break. Each run of three consecutive pieces with text is
hashed. Of equal windows the first one (smallest document id, then first
position) stays; the pieces that the others cover are removed. Windows
overlap, so a repeated passage of any length from three pieces on is found as
the union of its windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxset.llm.rows import settled
from boxset.session import read_table, stage

WITH_TEXT = r"[^\x20\x09-\x0D]"
#: Where sentences end inside a line. A mark that soon follows another one, as in initials, ends none.
SENTENCE_BREAK = (r"(?<=[.!?…][\"'”’)\]]?[\x20\x09])(?<=[^.!?…]{20}[.!?…][\"'”’)\]]?[\x20\x09])"
                  r"|(?<=[。！？।])(?<=[^。！？।]{8}[。！？।])")


def _pieces(text: Column) -> Column:
    """The sentences of a text in order, each with the number of its line."""
    return F.flatten(F.transform(F.split(text, "\n", -1), lambda line, i: F.transform(
        F.split(line, SENTENCE_BREAK, -1), lambda x: F.struct(i.alias("line"), x.alias("text")))))


def _windows(docs: DataFrame) -> DataFrame:
    """One row per window: two independent hashes, the document and the first piece.

    Only pieces with text are counted."""
    def pieces(i):
        return [F.get("piece", i + k) for k in range(3)]

    df = docs.where("_id IS NOT NULL").select("_id", F.transform(F.filter(
        _pieces(F.col("_text")), lambda x: x["text"].rlike(WITH_TEXT)),
        lambda x: F.trim(x["text"])).alias("piece"))
    df = df.select("_id", F.when(F.size("piece") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("piece") - 3), lambda i: F.struct(
            F.xxhash64(*pieces(i)).alias("h1"), F.xxhash64(F.lit(1), *pieces(i)).alias("h2")))).alias("window"))
    # written once, since the first windows and their repeats are both found from it
    return (stage(df, "line-windows").select("_id", F.posexplode("window").alias("at", "w"))
            .select("_id", "at", "w.*"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove later occurrences of repeated windows of three sentences or lines.

    Returns ``doc`` (the input row), ``n_lines``, ``n_removed`` (lines that
    lost text) and ``clean_text``. Null text counts as empty. Rows without an
    id stay as they are. Rows that repeat an id count as one document and lose
    the same pieces. Documents with fewer than three pieces never lose any.
    """
    df = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                     F.col(f"`{key}`").alias("_id"),
                     F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"))
    windows = _windows(df.select("_id", "_text"))
    place = F.struct("_id", "at")
    first = (windows.groupBy("h1", "h2")
             .agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where("first != last").select("h1", "h2", "first"))
    removed = (windows.join(first, ["h1", "h2"]).where(place != F.col("first"))
               .groupBy("_id").agg(F.collect_list("at").alias("removed")))
    df = df.join(removed.hint("shuffle_hash"), "_id", "left")
    df = df.withColumn("_pieces", F.when(F.col("removed").isNotNull(), _pieces(F.col("_text"))))
    df = df.withColumn("_at", F.filter(F.transform("_pieces", lambda x, i: F.when(
        x["text"].rlike(WITH_TEXT), i)), lambda i: i.isNotNull()))
    df = df.withColumn("_gone", F.array_distinct(F.flatten(F.transform("removed", lambda i: F.array(
        *[F.get("_at", i + k) for k in range(3)])))))
    df = df.withColumn("_kept", F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("_pieces") - 1), "_gone"),
        lambda i: F.get("_pieces", i)))
    joined = F.array_join(F.transform("_kept", lambda x, i: F.concat(
        F.when(F.get("_kept", i - 1)["line"] != x["line"], "\n").otherwise(""), x["text"])), "")
    lines = F.array_distinct(F.transform("_gone", lambda i: F.get("_pieces", i)["line"]))
    found = F.col("removed").isNotNull()
    return settled(df.select(
        "doc", F.size(F.split("_text", "\n", -1)).alias("n_lines"),
        F.when(found, F.size(lines)).otherwise(0).alias("n_removed"),
        F.when(found, joined).otherwise(F.col("_text")).alias("clean_text")))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the corpus without the passages that an earlier one holds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc.doc_id", "n_lines", "n_removed",
                                            F.col("clean_text").alias("text"))
