"""Mixing domains to target weights with soft membership.

A classifier fitted on the labelled documents gives every document a
probability for each domain. Document rates are then fitted so that the
expected tokens of each domain match the targets: projected-gradient least
squares, in which every step is one distributed sum over all documents and
rates never fall below zero. A step changes a document's rate only through
its probabilities, so the steps themselves are a few numbers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxset.llm.rows import settled
from boxset.session import read_table, stage

WORD = r"[^\x20\x09-\x0D]+"
DOMAINS = ("clean", "toxic", "junk")
#: Signs whose share of the text tells menus, shouting and symbol noise from prose.
SIGNS = (r"[#*$%&]", r"[|]", r"!!", r"[A-Z]")
#: The first five letters of a word.
STEM = r"(\p{L}{1,5}+)\p{L}*+"
#: The classifier knows this many of the most frequent stems.
VOCABULARY = 32_768
MAX_LABELLED = 20_000
_FIT_TASKS = 8


def label_domain(quality: Column, toxic: Column) -> Column:
    """The domain of a labelled document."""
    return F.when(quality == 0, 2).when(toxic == 1, 1).when(quality == 1, 0)


def _features(df: DataFrame) -> DataFrame:
    """Add what the classifier sees of ``_text``: word stems, shares of signs, and variety.

    Stems are the first letters of words, so that inflected forms count as one."""
    chars = F.length("_text") + 1
    df = df.withColumns({
        "_stems": F.regexp_extract_all(F.lower("_text"), F.lit(STEM), F.lit(1)),
        **{f"_sign{i}": F.least(F.lit(1.0), 10 * F.regexp_count("_text", F.lit(x)) / chars)
           for i, x in enumerate(SIGNS)}})
    return df.withColumn("_variety", F.size(F.array_distinct("_stems")) / (F.size("_stems") + 1))


def fit_domains(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                max_labelled: int = MAX_LABELLED) -> PipelineModel:
    """Fit the domain classifier on about ``max_labelled`` labelled documents at most.

    ``labels`` has ``doc_id`` and ``domain``, a position in ``DOMAINS``; rows
    without a domain are left out. The sample is chosen by a hash of the id.
    Its features are written once, since fitting passes over them many times."""
    labels = labels.where("domain IS NOT NULL AND doc_id IS NOT NULL")
    share = min(1.0, max_labelled / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    train = docs.select(F.col(f"`{key}`").alias("doc_id"),
                        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text")
                        ).join(F.broadcast(chosen.select("doc_id", "domain")), "doc_id")
    train = stage(_features(train).drop("doc_id", "_text"), "domain-features").coalesce(_FIT_TASKS)
    # the empty stem, which no text holds, keeps the vocabulary of wordless texts from being empty
    vocabulary = CountVectorizer(inputCol="_stems", outputCol="_counts", vocabSize=VOCABULARY).fit(
        train.select(F.array_append("_stems", "").alias("_stems")))
    return Pipeline(stages=[
        vocabulary,
        Normalizer(inputCol="_counts", outputCol="_tf"),
        VectorAssembler(inputCols=["_tf", *[f"_sign{i}" for i in range(len(SIGNS))], "_variety"],
                        outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="domain", probabilityCol="_p",
                           family="multinomial", maxIter=25, regParam=1e-3, elasticNetParam=1.0),
    ]).fit(train.withColumn("domain", F.col("domain").cast("double")))


def _membership(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``n_tokens`` and ``p``, the probabilities of the domains, for ``_text``."""
    model.stages[-1].setPredictionCol("").setRawPredictionCol("")
    # the model knows only domains up to the last one it saw
    missing = F.array_repeat(F.lit(0.0), len(DOMAINS))
    return model.transform(_features(df)).withColumns({
        "p": F.slice(F.concat(vector_to_array("_p"), missing), 1, len(DOMAINS)),
        "n_tokens": F.regexp_count("_text", F.lit(WORD)).cast("long")})


@dataclass(frozen=True)
class Rates:
    """Fitted rates: start at one and take the steps in order, never below zero."""

    steps: tuple[tuple[float, ...], ...]

    def of(self, p: Column) -> Column:
        return reduce(lambda rate, step: F.greatest(F.lit(0.0), rate - _dot(p, step)),
                      self.steps, F.lit(1.0))


def _dot(p: Column, weights: Sequence[float]) -> Column:
    return reduce(Column.__add__, (p[i] * float(w) for i, w in enumerate(weights)))


def fit_rates(members: DataFrame, weights: Mapping[str, float], total: float | None = None,
              max_steps: int = 12, tolerance: float = 1e-4) -> Rates:
    """Fit rates for documents with ``n_tokens`` and ``p`` to the domains' weights.

    ``total`` is the number of tokens wanted; by default as many as the
    documents hold without repeating any domain that has a weight. The
    gradient is scaled by the domains' joint token sums, a small matrix, so a
    few steps suffice. A domain cannot vanish while the others hold traces of
    it: to drop one, take a single step, which leaves the others near 1; more
    steps would concentrate the mixture on the few documents without traces."""
    k = len(DOMAINS)
    wanted = np.array([weights.get(x, 0.0) for x in DOMAINS])
    steps: list[tuple[float, ...]] = []
    for _ in range(max_steps):
        df = members.select("n_tokens", "p", Rates(tuple(steps)).of(F.col("p")).alias("r"))
        p, n, active = F.col("p"), F.col("n_tokens"), (F.col("r") > 0).cast("double")
        row = df.agg(
            *[F.sum(n * F.col("r") * p[i]).alias(f"t{i}") for i in range(k)],
            *[F.sum(n * active * p[i] * p[j]).alias(f"m{i}_{j}") for i in range(k) for j in range(k)]
        ).first()
        now = np.array([row[f"t{i}"] or 0.0 for i in range(k)])
        joint = np.array([[row[f"m{i}_{j}"] or 0.0 for j in range(k)] for i in range(k)])
        if not now.sum():
            break
        if total is None:
            held = wanted > 0
            total = float((now[held] / (wanted[held] / wanted.sum())).min()) if held.any() else 0.0
        error = now - total * wanted / max(wanted.sum(), 1e-12)
        if np.abs(error).max() <= tolerance * max(total, 1.0):
            break
        steps.append(tuple(np.linalg.solve(joint + np.eye(k) * (1e-9 * now.sum() + 1e-9), error)))
    return Rates(tuple(steps))


def copies(rate: Column, key: Column, snap: float = 0.0) -> Column:
    """Whole copies with the rate as their mean, fixed by a hash of the key.

    Rates within ``snap`` of a whole number are rounded to it."""
    chance = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return F.when(F.abs(rate - F.round(rate)) <= snap, F.round(rate)).otherwise(
        F.floor(rate + chance)).cast("long")


def document_rates(docs: DataFrame, labels: DataFrame, weights: Mapping[str, float],
                   key: str = "doc_id", text: str = "text", total: float | None = None,
                   snap: float = 0.0, max_steps: int = 12) -> DataFrame:
    """The rate at which the target mixture uses each document.

    Returns ``doc_id``, ``n_tokens``, ``p`` (probabilities in the order of
    ``DOMAINS``), ``rate`` and ``copies``. Null text counts as empty; such
    documents have no tokens. Without usable labels of two domains every
    document keeps the rate 1. Repeated rows get equal rates and copies.
    """
    usable = labels.where("domain IS NOT NULL").select("domain").distinct().count() > 1
    df = docs.select(F.col(f"`{key}`").alias("doc_id"),
                     F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"))
    if not usable:
        return df.select("doc_id", F.regexp_count("_text", F.lit(WORD)).cast("long").alias("n_tokens"),
                         F.lit(None).cast("array<double>").alias("p"), F.lit(1.0).alias("rate"),
                         F.lit(1).cast("long").alias("copies"))
    members = stage(_membership(df, fit_domains(docs, labels, key, text))
                    .select("doc_id", "n_tokens", "p"), "domain-members")
    rated = members.withColumn("rate", fit_rates(members, weights, total, max_steps).of(F.col("p")))
    return settled(rated.withColumn("copies", copies(F.col("rate"), F.col("doc_id"), snap)))


def corpus_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id`` and ``domain`` of the labelled documents."""
    labels = read_table(spark, tables_dir, "labels")
    return labels.select("doc_id", label_domain(F.col("quality"), F.col("toxic")).alias("domain"))


def mixed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates of all documents for a mixture of 95 % clean, 4 % toxic and 1 % junk text."""
    rated = document_rates(read_table(spark, tables_dir, "documents"), corpus_labels(spark, tables_dir),
                           {"clean": 0.95, "toxic": 0.04, "junk": 0.01})
    return rated.select("doc_id", "n_tokens", *[F.get("p", F.lit(i)).alias(f"p_{x}")
                                                for i, x in enumerate(DOMAINS)], "rate", "copies")
