"""From a raw corpus to training sequences.

Cleans documents line by line, removes repeated passages, keeps one document
of each near-duplicate group, mixes the domains and packs what is left. Every
stage takes the documents that the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxset.llm.line_dedup import drop_repeated_lines
from boxset.llm.mixing import corpus_labels, document_rates
from boxset.llm.ngram_join import join_similar
from boxset.llm.packing import pack_documents
from boxset.llm.quality import clean_lines
from boxset.session import new_output_dir, read_table


def _with_text(df: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The documents' own columns with a new text and its length."""
    new = {"text": text, "n_chars": F.length(text)}
    return df.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in columns])


def clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove bad lines; documents that lose too much go."""
    judged = clean_lines(docs).where("quality.kept")
    return _with_text(judged, docs.columns, F.col("quality.clean_text"))


def drop_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds.

    Documents that lose more than half of their text go: what is left of them are
    the fragments in which a near copy differs from its original."""
    cleaned = drop_repeated_lines(docs)
    left = cleaned.where((F.col("n_removed") == 0) | F.col("clean_text").rlike(r"[^\x20\x09-\x0D]")
                         & (2 * F.length("clean_text") >= F.length("doc.text")))
    return _with_text(left, docs.columns, F.col("clean_text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    dropped = join_similar(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep clean text at its full rate and no toxic or junk text."""
    rates = document_rates(docs, corpus_labels(spark, tables_dir), {"clean": 1.0}, snap=0.5,
                           max_steps=1)
    return docs.join(rates.where("copies = 0").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences for training, one row per piece of a document."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", clean),
    ("line dedup", drop_passages),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing to target weights", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the corpus, each written to the shared folder."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = new_output_dir(spark, "corpus-pipeline")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
