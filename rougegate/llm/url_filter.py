"""Filtering web addresses: a list of rules, and a classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host
and path, trained from a small table of labelled addresses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UrlRule:
    """Holds for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def text(self) -> str:
        return self.host + self.path


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path; both are empty for null or an address without ``://``."""
    part = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
            for k in (1, 2)]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part[0], capitals, capitals.lower()), part[1]


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as text, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(rule.text)).otherwise(found)
    return found


def with_rules(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits and whether it allows."""
    host, path = split_url(F.col("url"))
    allowed = [r.text for r in rules if r.allow]
    return (pages.select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumn("allow", F.when(F.col("rule").isNotNull(), F.col("rule").isin(allowed))))


def _letters(pages: DataFrame) -> DataFrame:
    """Characters of host and path, marked so that the two have their own n-grams."""
    marked = F.concat(F.lit("^"), "host", F.lit(" "), "path", F.lit("$"))
    return pages.withColumn("_letters", F.split(marked, ""))


def train_classifier(labelled: DataFrame, features: int = 1 << 14, max_rows: int = 20_000):
    """Fits ``allow`` on at most ``max_rows`` rows of ``host``, ``path`` and ``allow``.

    The rows are chosen by a hash of host and path, and are the same in every
    run.  Returns None where only one of the two labels occurs.
    """
    rows = _letters(labelled.select("host", "path", F.col("allow").cast("double").alias("_label"))
                    .dropna().distinct().orderBy(F.xxhash64("host", "path"), "host", "path")
                    .limit(max_rows)).cache()
    try:
        if rows.select("_label").distinct().count() < 2:
            return None
        grams = [stage for n in (2, 3, 4) for stage in (
            NGram(n=n, inputCol="_letters", outputCol=f"_grams{n}"),
            HashingTF(numFeatures=features, binary=True, inputCol=f"_grams{n}",
                      outputCol=f"_hashed{n}"))]
        joined = VectorAssembler(inputCols=[f"_hashed{n}" for n in (2, 3, 4)], outputCol="_features")
        fit = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.001,
                                 maxIter=30, standardization=False, predictionCol="_predicted",
                                 probabilityCol="_probability", rawPredictionCol="_raw")
        return Pipeline(stages=[*grams, joined, fit]).fit(rows)
    finally:
        rows.unpersist()


def judge_urls(pages: DataFrame, rules: list[UrlRule], labelled: DataFrame | None = None,
               threshold: float = 0.5) -> DataFrame:
    """Adds ``score`` and ``verdict`` to the result of :func:`with_rules`.

    A rule's word is final.  Other addresses are allowed if the classifier
    gives them at least ``threshold``.  Without ``labelled`` it learns from
    the pages that a rule decides.  If there is nothing to learn from, other
    addresses are allowed.  Repeated rows and null ids stay.
    """
    ruled = with_rules(pages, rules)
    model = train_classifier(ruled if labelled is None else labelled)
    if model is None:
        scored = ruled.withColumn("score", F.lit(1.0))
    else:
        scored = model.transform(_letters(ruled)).withColumn(
            "score", vector_to_array("_probability")[1])
    allow = F.coalesce("allow", F.col("score") >= threshold)
    return scored.select("page_id", "host", "path", "rule", "score",
                         F.when(allow, "allow").otherwise("block").alias("verdict"))
